-- Weighted exact areas per run: counts are weight sums; negative weights
-- excluded, null weight = 1; scores of weight 0 are thresholds too.
WITH v AS (
    SELECT DISTINCT score_id, run_id, label, score, coalesce(weight, 1.0) AS wt FROM bin_scores
    WHERE label IS NOT NULL AND score IS NOT NULL AND NOT isnan(score) AND (weight IS NULL OR weight >= 0)
),
s AS (
    SELECT run_id, score, sum(CASE WHEN label > 0.5 THEN wt ELSE 0 END) AS pos,
           sum(CASE WHEN label > 0.5 THEN 0 ELSE wt END) AS neg
    FROM v GROUP BY run_id, score
),
c AS (
    SELECT *, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp,
           sum(pos) OVER (PARTITION BY run_id) AS total_pos, sum(neg) OVER (PARTITION BY run_id) AS total_neg
    FROM s WINDOW w AS (PARTITION BY run_id ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
t AS (
    SELECT *, lag(tp, 1, 0) OVER w2 AS tp0, lag(fp, 1, 0) OVER w2 AS fp0, row_number() OVER w2 AS nr
    FROM c WINDOW w2 AS (PARTITION BY run_id ORDER BY score DESC)
),
a AS (
    SELECT run_id, max(total_pos) AS total_pos, max(total_neg) AS total_neg,
           sum((fp - fp0) * (tp + tp0)) AS roc2,
           sum(CASE WHEN tp - tp0 > 0 THEN (tp - tp0) * (tp / (tp + fp) + CASE WHEN nr = 1 THEN tp / (tp + fp) WHEN tp0 + fp0 = 0 THEN 1 ELSE tp0 / (tp0 + fp0) END) ELSE 0 END) AS pr2
    FROM t GROUP BY run_id
)
SELECT run_id, total_pos + total_neg AS weight_sum,
       CASE WHEN total_neg = 0 THEN 1.0 WHEN total_pos = 0 THEN 0.0 ELSE roc2 / (2 * total_pos * total_neg) END AS area_under_roc,
       CASE WHEN total_pos = 0 THEN 0.0 ELSE pr2 / (2 * total_pos) END AS area_under_pr
FROM a WHERE total_pos + total_neg > 0
