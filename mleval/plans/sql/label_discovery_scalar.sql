-- Distinct non-null true classes per run.
SELECT DISTINCT run_id, label FROM mc_scores WHERE label IS NOT NULL
