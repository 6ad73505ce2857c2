-- Regression suite per (run, segment); a null segment is its own group.
WITH v AS (
    SELECT DISTINCT pred_id, run_id, segment, label, prediction
    FROM reg_scores
    WHERE label IS NOT NULL AND prediction IS NOT NULL AND NOT isnan(label) AND NOT isnan(prediction)
),
m AS (
    SELECT run_id, segment, count(*) AS n, sum((label - prediction) * (label - prediction)) AS sse,
           sum(abs(label - prediction)) AS sae, avg(label) AS ybar
    FROM v GROUP BY run_id, segment
),
c AS (
    SELECT v.run_id, v.segment, sum((v.label - m.ybar) * (v.label - m.ybar)) AS sst,
           sum((v.prediction - m.ybar) * (v.prediction - m.ybar)) AS ssp
    FROM v JOIN m ON v.run_id = m.run_id AND v.segment IS NOT DISTINCT FROM m.segment
    GROUP BY v.run_id, v.segment
)
SELECT m.run_id, m.segment, m.n AS "rows", sqrt(sse / n) AS rmse, sse / n AS mse,
       CASE WHEN sst = 0 AND sse = 0 THEN 'NaN'::DOUBLE WHEN sst = 0 THEN '-Infinity'::DOUBLE ELSE 1 - sse / sst END AS r2,
       sae / n AS mae, ssp / n AS var
FROM m JOIN c ON m.run_id = c.run_id AND m.segment IS NOT DISTINCT FROM c.segment
