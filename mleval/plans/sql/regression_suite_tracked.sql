-- Full regression suite per run of reg_scores, centred sums in two passes.
WITH v AS (
    SELECT DISTINCT pred_id, run_id, label, prediction
    FROM reg_scores
    WHERE label IS NOT NULL AND prediction IS NOT NULL AND NOT isnan(label) AND NOT isnan(prediction)
),
m AS (
    SELECT run_id, count(*) AS n, sum((label - prediction) * (label - prediction)) AS sse,
           sum(abs(label - prediction)) AS sae, avg(label) AS ybar
    FROM v GROUP BY run_id
),
c AS (
    SELECT v.run_id, sum((v.label - m.ybar) * (v.label - m.ybar)) AS sst,
           sum((v.prediction - m.ybar) * (v.prediction - m.ybar)) AS ssp
    FROM v JOIN m ON v.run_id = m.run_id GROUP BY v.run_id
),
w AS (
    SELECT m.run_id, sqrt(sse / n) AS rmse, sse / n AS mse,
           CASE WHEN sst = 0 AND sse = 0 THEN 'NaN'::DOUBLE WHEN sst = 0 THEN '-Infinity'::DOUBLE ELSE 1 - sse / sst END AS r2,
           sae / n AS mae, ssp / n AS var
    FROM m JOIN c ON m.run_id = c.run_id
)
SELECT run_id, 'eval/' || metric AS key, metric, CAST(NULL AS DOUBLE) AS label, value
FROM w UNPIVOT INCLUDE NULLS (value FOR metric IN (rmse, mse, r2, mae, var))
