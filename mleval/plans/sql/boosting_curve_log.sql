-- One value per (run, split, metric, step) from replayed round histories:
-- the record with the greatest round reaching a step wins.
WITH d AS (SELECT DISTINCT * FROM boost_log),
e AS (SELECT run_id, split, metric, "round", unnest(history) AS value, generate_subscripts(history, 1) - 1 AS step FROM d),
r AS (SELECT *, row_number() OVER (PARTITION BY run_id, split, metric, step ORDER BY "round" DESC, value DESC NULLS LAST) AS rn FROM e)
SELECT run_id, split, metric, CAST(step AS BIGINT) AS step, value FROM r WHERE rn = 1
