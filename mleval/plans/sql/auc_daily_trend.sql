-- Exact ROC area per run and UTC day of scored_at.
WITH v AS (
    SELECT DISTINCT score_id, run_id, label, score, CAST(timezone('UTC', scored_at) AS DATE) AS day FROM bin_scores
    WHERE label IS NOT NULL AND score IS NOT NULL AND NOT isnan(score)
),
s AS (
    SELECT run_id, day, score, sum(CASE WHEN label > 0.5 THEN 1 ELSE 0 END)::DOUBLE AS pos,
           sum(CASE WHEN label > 0.5 THEN 0 ELSE 1 END)::DOUBLE AS neg
    FROM v GROUP BY run_id, day, score
),
c AS (
    SELECT *, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp,
           sum(pos) OVER (PARTITION BY run_id, day) AS total_pos, sum(neg) OVER (PARTITION BY run_id, day) AS total_neg
    FROM s WINDOW w AS (PARTITION BY run_id, day ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
t AS (
    SELECT *, lag(tp, 1, 0) OVER w2 AS tp0, lag(fp, 1, 0) OVER w2 AS fp0
    FROM c WINDOW w2 AS (PARTITION BY run_id, day ORDER BY score DESC)
),
a AS (
    SELECT run_id, day, max(total_pos) AS total_pos, max(total_neg) AS total_neg, sum((fp - fp0) * (tp + tp0)) AS roc2
    FROM t GROUP BY run_id, day
)
SELECT run_id, day, CAST(total_pos + total_neg AS BIGINT) AS "rows", CAST(total_pos AS BIGINT) AS positives,
       CASE WHEN total_neg = 0 THEN 1.0 WHEN total_pos = 0 THEN 0.0 ELSE roc2 / (2 * total_pos * total_neg) END AS area_under_roc
FROM a
