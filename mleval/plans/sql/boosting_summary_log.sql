-- Rounds, last value, best step and best value per (run, split, metric).
WITH d AS (SELECT DISTINCT * FROM boost_log),
e AS (SELECT run_id, split, metric, "round", unnest(history) AS value, generate_subscripts(history, 1) - 1 AS step FROM d),
r AS (SELECT *, row_number() OVER (PARTITION BY run_id, split, metric, step ORDER BY "round" DESC, value DESC NULLS LAST) AS rn FROM e),
c AS (SELECT run_id, split, metric, step, value FROM r WHERE rn = 1),
last AS (
    SELECT run_id, split, metric, step + 1 AS rounds, value AS last_value FROM (
        SELECT *, row_number() OVER (PARTITION BY run_id, split, metric ORDER BY step DESC) AS rn FROM c
    ) WHERE rn = 1
),
best AS (
    SELECT run_id, split, metric, step AS best_step, value AS best_value FROM (
        SELECT *, row_number() OVER (
            PARTITION BY run_id, split, metric
            ORDER BY CASE WHEN lower(metric) IN ('auc', 'aucpr', 'map', 'ndcg', 'pre') THEN -value ELSE value END, step) AS rn
        FROM c WHERE value IS NOT NULL AND NOT isnan(value)
    ) WHERE rn = 1
)
SELECT last.run_id, last.split, last.metric, CAST(rounds AS BIGINT) AS rounds, last_value, CAST(best_step AS BIGINT) AS best_step, best_value
FROM last LEFT JOIN best ON best.run_id = last.run_id AND best.split = last.split AND best.metric = last.metric
