-- Each run's default objective over the five scored tables, with its direction.
WITH rv AS (
    SELECT DISTINCT pred_id, run_id, label, prediction FROM reg_scores
    WHERE label IS NOT NULL AND prediction IS NOT NULL AND NOT isnan(label) AND NOT isnan(prediction)
),
reg AS (SELECT 'regression' AS family, run_id, 'rmse' AS metric, sqrt(avg((label - prediction) * (label - prediction))) AS value FROM rv GROUP BY run_id),
bv AS (
    SELECT DISTINCT score_id, run_id, label, score FROM bin_scores
    WHERE label IS NOT NULL AND score IS NOT NULL AND NOT isnan(score)
),
bs AS (
    SELECT run_id, score, sum(CASE WHEN label > 0.5 THEN 1 ELSE 0 END)::DOUBLE AS pos, sum(CASE WHEN label > 0.5 THEN 0 ELSE 1 END)::DOUBLE AS neg
    FROM bv GROUP BY run_id, score
),
bc AS (
    SELECT *, sum(pos) OVER (PARTITION BY run_id ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tp,
           sum(pos) OVER (PARTITION BY run_id) AS total_pos, sum(neg) OVER (PARTITION BY run_id) AS total_neg
    FROM bs
),
bin AS (
    SELECT 'binary' AS family, run_id, 'areaUnderROC' AS metric,
           CASE WHEN max(total_neg) = 0 THEN 1.0 WHEN max(total_pos) = 0 THEN 0.0
                ELSE sum(neg * (2 * tp - pos)) / (2 * max(total_pos) * max(total_neg)) END AS value
    FROM bc GROUP BY run_id
),
mv AS (
    SELECT DISTINCT pred_id, run_id, label, prediction FROM mc_scores
    WHERE label IS NOT NULL AND prediction IS NOT NULL AND NOT isnan(label) AND NOT isnan(prediction)
),
mtot AS (SELECT run_id, count(*) AS total FROM mv GROUP BY run_id),
mlab AS (SELECT run_id, label, count(*) AS n, count(*) FILTER (WHERE prediction = label) AS tp FROM mv GROUP BY run_id, label),
mpred AS (SELECT run_id, prediction AS label, count(*) AS predicted FROM mv GROUP BY run_id, prediction),
mr AS (
    SELECT mlab.run_id, n, mtot.total,
           CASE WHEN coalesce(mpred.predicted, 0) = 0 THEN 0.0 ELSE tp::DOUBLE / mpred.predicted END AS pr, tp::DOUBLE / n AS rc
    FROM mlab JOIN mtot ON mlab.run_id = mtot.run_id LEFT JOIN mpred ON mpred.run_id = mlab.run_id AND mpred.label = mlab.label
),
mc AS (
    SELECT 'multiclass' AS family, run_id, 'f1' AS metric,
           sum(n::DOUBLE / total * CASE WHEN pr + rc = 0 THEN 0.0 ELSE 2 * pr * rc / (pr + rc) END) AS value
    FROM mr GROUP BY run_id
),
lv AS (SELECT DISTINCT row_id, run_id, label, prediction FROM ml_scores WHERE label IS NOT NULL AND prediction IS NOT NULL),
ml AS (
    SELECT 'multilabel' AS family, run_id, 'f1Measure' AS metric,
           avg(CASE WHEN len(label) + len(prediction) = 0 THEN 'NaN'::DOUBLE
                    ELSE 2.0 * coalesce(list_sum(list_transform(list_distinct(label),
                        lambda e: least(len(list_filter(label, lambda x: x = e)), len(list_filter(prediction, lambda x: x = e))))), 0)
                         / (len(label) + len(prediction)) END) AS value
    FROM lv GROUP BY run_id
),
kv AS (SELECT DISTINCT query_id, run_id, label, prediction FROM rank_lists WHERE label IS NOT NULL AND prediction IS NOT NULL),
kq AS (SELECT query_id, run_id, len(list_distinct(label)) AS r FROM kv),
kp AS (SELECT query_id, unnest(prediction) AS item, generate_subscripts(prediction, 1) AS pos, label FROM kv),
kh AS (SELECT query_id, pos, CASE WHEN list_contains(label, item) THEN 1 ELSE 0 END AS hit FROM kp),
kc AS (SELECT *, sum(hit) OVER (PARTITION BY query_id ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS hh FROM kh),
ks AS (SELECT query_id, sum(hit * hh::DOUBLE / pos) AS ap FROM kc GROUP BY query_id),
rk AS (
    SELECT 'ranking' AS family, kq.run_id, 'meanAveragePrecision' AS metric,
           avg(CASE WHEN r = 0 THEN 0.0 ELSE coalesce(ap, 0) / r END) AS value
    FROM kq LEFT JOIN ks ON kq.query_id = ks.query_id GROUP BY kq.run_id
),
u AS (SELECT * FROM reg UNION ALL SELECT * FROM bin UNION ALL SELECT * FROM mc UNION ALL SELECT * FROM ml UNION ALL SELECT * FROM rk)
SELECT family, run_id, metric, value, metric <> 'rmse' AS larger_is_better FROM u
