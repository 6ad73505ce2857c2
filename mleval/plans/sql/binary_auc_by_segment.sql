-- Exact ROC and PR areas per (run, segment); a null segment is its own group.
WITH v AS (
    SELECT DISTINCT score_id, run_id, segment, label, score FROM bin_scores
    WHERE label IS NOT NULL AND score IS NOT NULL AND NOT isnan(score)
),
s AS (
    SELECT run_id, segment, score, sum(CASE WHEN label > 0.5 THEN 1 ELSE 0 END)::DOUBLE AS pos,
           sum(CASE WHEN label > 0.5 THEN 0 ELSE 1 END)::DOUBLE AS neg
    FROM v GROUP BY run_id, segment, score
),
c AS (
    SELECT *, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp,
           sum(pos) OVER (PARTITION BY run_id, segment) AS total_pos, sum(neg) OVER (PARTITION BY run_id, segment) AS total_neg
    FROM s WINDOW w AS (PARTITION BY run_id, segment ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
t AS (
    SELECT *, lag(tp, 1, 0) OVER w2 AS tp0, lag(fp, 1, 0) OVER w2 AS fp0
    FROM c WINDOW w2 AS (PARTITION BY run_id, segment ORDER BY score DESC)
),
a AS (
    SELECT run_id, segment, max(total_pos) AS total_pos, max(total_neg) AS total_neg,
           sum((fp - fp0) * (tp + tp0)) AS roc2,
           sum((tp - tp0) * (tp / (tp + fp) + CASE WHEN tp0 + fp0 = 0 THEN tp / (tp + fp) ELSE tp0 / (tp0 + fp0) END)) AS pr2
    FROM t GROUP BY run_id, segment
)
SELECT run_id, segment, CAST(total_pos + total_neg AS BIGINT) AS "rows", CAST(total_pos AS BIGINT) AS positives,
       CASE WHEN total_neg = 0 THEN 1.0 WHEN total_pos = 0 THEN 0.0 ELSE roc2 / (2 * total_pos * total_neg) END AS area_under_roc,
       CASE WHEN total_pos = 0 THEN 0.0 ELSE pr2 / (2 * total_pos) END AS area_under_pr
FROM a
