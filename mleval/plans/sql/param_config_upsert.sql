-- Current value per (run, param key): latest non-null value, ties to the
-- greatest text; all-null keys keep a null value and their last time.
WITH d AS (SELECT DISTINCT * FROM param_log),
nn AS (
    SELECT run_id, key, value_json, logged_at,
           row_number() OVER (PARTITION BY run_id, key ORDER BY logged_at DESC, value_json DESC) AS rn
    FROM d WHERE value_json IS NOT NULL
),
k AS (SELECT run_id, key, max(logged_at) AS last_at FROM d GROUP BY run_id, key)
SELECT k.run_id, k.key, split_part(k.key, '.', 1) AS stage_class, substr(k.key, instr(k.key, '.') + 1) AS param,
       nn.value_json, coalesce(nn.logged_at, k.last_at) AS logged_at
FROM k LEFT JOIN nn ON nn.run_id = k.run_id AND nn.key = k.key AND nn.rn = 1
