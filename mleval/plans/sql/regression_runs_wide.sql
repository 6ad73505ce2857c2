-- Latest logged eval/ regression metrics per run, one column each.
WITH d AS (SELECT DISTINCT * FROM metric_log WHERE key IN ('eval/rmse', 'eval/mse', 'eval/r2', 'eval/mae', 'eval/var')),
l AS (
    SELECT run_id, key, value FROM (
        SELECT run_id, key, value, row_number() OVER (PARTITION BY run_id, key ORDER BY logged_at DESC, value DESC NULLS LAST) AS rn FROM d
    ) WHERE rn = 1
)
SELECT run_id,
       max(value) FILTER (WHERE key = 'eval/rmse') AS rmse, max(value) FILTER (WHERE key = 'eval/mse') AS mse,
       max(value) FILTER (WHERE key = 'eval/r2') AS r2, max(value) FILTER (WHERE key = 'eval/mae') AS mae,
       max(value) FILTER (WHERE key = 'eval/var') AS var
FROM l GROUP BY run_id
