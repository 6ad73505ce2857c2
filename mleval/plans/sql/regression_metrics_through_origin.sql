-- r2 against zero: 1 - sum((y - p)^2) / sum(y^2) per run.
WITH v AS (
    SELECT DISTINCT pred_id, run_id, label, prediction
    FROM reg_scores
    WHERE label IS NOT NULL AND prediction IS NOT NULL AND NOT isnan(label) AND NOT isnan(prediction)
),
m AS (SELECT run_id, sum((label - prediction) * (label - prediction)) AS sse, sum(label * label) AS syy FROM v GROUP BY run_id)
SELECT run_id,
       CASE WHEN syy = 0 AND sse = 0 THEN 'NaN'::DOUBLE WHEN syy = 0 THEN '-Infinity'::DOUBLE ELSE 1 - sse / syy END AS r2_through_origin
FROM m
