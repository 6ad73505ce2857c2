-- Param keys that differ between a sweep's runs or are missing in some.
WITH latest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
                   PARTITION BY run_id
                   ORDER BY logged_at DESC, CASE WHEN status IN ('finished', 'failed', 'crashed') THEN 1 ELSE 0 END DESC, status DESC,
                            project DESC, name DESC, sweep_id DESC, candidate DESC, fold DESC, tags DESC, notes DESC) AS rn,
               min(logged_at) OVER (PARTITION BY run_id) AS first_logged_at,
               max(logged_at) OVER (PARTITION BY run_id) AS last_logged_at
        FROM run_log
    ) WHERE rn = 1
),
cv AS (SELECT run_id, sweep_id FROM latest WHERE sweep_id IS NOT NULL AND candidate IS NOT NULL AND fold IS NOT NULL),
p AS (
    SELECT run_id, key, value_json FROM (
        SELECT run_id, key, value_json, row_number() OVER (PARTITION BY run_id, key ORDER BY logged_at DESC, value_json DESC) AS rn
        FROM (SELECT DISTINCT * FROM param_log) WHERE value_json IS NOT NULL
    ) WHERE rn = 1
),
size AS (SELECT sweep_id, count(*) AS n FROM cv GROUP BY sweep_id),
k AS (
    SELECT cv.sweep_id, p.key, count(DISTINCT p.value_json) AS "values", count(DISTINCT cv.run_id) AS with_key
    FROM cv JOIN p ON p.run_id = cv.run_id GROUP BY cv.sweep_id, p.key
)
SELECT k.sweep_id, k.key, k."values", size.n - k.with_key AS missing
FROM k JOIN size ON size.sweep_id = k.sweep_id WHERE k."values" > 1 OR size.n - k.with_key > 0
