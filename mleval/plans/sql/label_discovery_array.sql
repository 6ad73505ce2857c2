-- Distinct elements of the true tag arrays per run.
SELECT DISTINCT run_id, unnest(label) AS label FROM ml_scores WHERE label IS NOT NULL
