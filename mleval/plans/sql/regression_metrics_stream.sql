-- Final state of the streamed regression metrics: rows, rmse, mse, mae per run.
WITH v AS (
    SELECT DISTINCT pred_id, run_id, label, prediction FROM reg_scores
    WHERE label IS NOT NULL AND prediction IS NOT NULL AND NOT isnan(label) AND NOT isnan(prediction)
)
SELECT run_id, count(*) AS "rows", sqrt(avg((label - prediction) * (label - prediction))) AS rmse,
       avg((label - prediction) * (label - prediction)) AS mse, avg(abs(label - prediction)) AS mae
FROM v GROUP BY run_id
