-- Weighted regression suite per run; negative weights excluded, null weight = 1.
WITH v AS (
    SELECT DISTINCT pred_id, run_id, label, prediction, coalesce(weight, 1.0) AS wt
    FROM reg_scores
    WHERE label IS NOT NULL AND prediction IS NOT NULL AND NOT isnan(label) AND NOT isnan(prediction)
      AND (weight IS NULL OR weight >= 0)
),
m AS (
    SELECT run_id, sum(wt) AS wsum, sum(wt * label) / sum(wt) AS ybar, sum(wt * wt) AS w2,
           sum(wt * (label - prediction) * (label - prediction)) AS sse, sum(wt * abs(label - prediction)) AS sae
    FROM v GROUP BY run_id HAVING sum(wt) > 0
),
c AS (
    SELECT v.run_id, sum(wt * (v.label - m.ybar) * (v.label - m.ybar)) AS sst,
           sum(wt * (v.prediction - m.ybar) * (v.prediction - m.ybar)) AS ssp
    FROM v JOIN m ON v.run_id = m.run_id GROUP BY v.run_id
),
f AS (SELECT m.*, c.sst, c.ssp, (wsum - 1) / (wsum - w2 / wsum) AS cfac FROM m JOIN c ON m.run_id = c.run_id)
SELECT run_id, wsum AS weight_sum, sqrt(sse / wsum) AS rmse, sse / wsum AS mse,
       CASE WHEN cfac * sst = 0 AND sse = 0 THEN 'NaN'::DOUBLE WHEN cfac * sst = 0 THEN '-Infinity'::DOUBLE
            ELSE 1 - sse / (cfac * sst) END AS r2,
       sae / wsum AS mae, ssp / wsum AS var
FROM f
