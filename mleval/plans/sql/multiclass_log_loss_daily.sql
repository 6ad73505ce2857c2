-- Mean clipped log loss per run and UTC day over rows with probabilities.
WITH v AS (
    SELECT DISTINCT pred_id, run_id, label, prediction, probability, scored_at FROM mc_scores
    WHERE label IS NOT NULL AND prediction IS NOT NULL AND NOT isnan(label) AND NOT isnan(prediction) AND probability IS NOT NULL
)
SELECT run_id, CAST(timezone('UTC', scored_at) AS DATE) AS day, count(*) AS "rows",
       avg(-ln(least(greatest(probability[CAST(label AS INTEGER) + 1], 1e-15), 1 - 1e-15))) AS log_loss
FROM v GROUP BY 1, 2
