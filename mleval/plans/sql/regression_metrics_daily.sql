-- rmse and mae per run and UTC day of scored_at.
WITH v AS (
    SELECT DISTINCT pred_id, run_id, label, prediction, scored_at
    FROM reg_scores
    WHERE label IS NOT NULL AND prediction IS NOT NULL AND NOT isnan(label) AND NOT isnan(prediction)
)
SELECT run_id, CAST(timezone('UTC', scored_at) AS DATE) AS day, count(*) AS "rows",
       sqrt(avg((label - prediction) * (label - prediction))) AS rmse, avg(abs(label - prediction)) AS mae
FROM v GROUP BY 1, 2
