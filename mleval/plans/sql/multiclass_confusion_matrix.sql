-- Row count per run for every occurring (label, prediction) pair.
WITH v AS (
    SELECT DISTINCT pred_id, run_id, label, prediction FROM mc_scores
    WHERE label IS NOT NULL AND prediction IS NOT NULL AND NOT isnan(label) AND NOT isnan(prediction)
)
SELECT run_id, label, prediction, count(*) AS "rows" FROM v GROUP BY run_id, label, prediction
