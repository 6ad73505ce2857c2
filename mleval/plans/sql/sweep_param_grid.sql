-- regParam of each candidate's fold runs, one row per distinct value.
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
cv AS (SELECT run_id, sweep_id, candidate FROM latest WHERE sweep_id IS NOT NULL AND candidate IS NOT NULL AND fold IS NOT NULL),
reg AS (
    SELECT run_id, value_json FROM (
        SELECT run_id, value_json, row_number() OVER (PARTITION BY run_id ORDER BY logged_at DESC, value_json DESC) AS rn
        FROM (SELECT DISTINCT * FROM param_log) WHERE key LIKE '%.regParam' AND value_json IS NOT NULL
    ) WHERE rn = 1
)
SELECT cv.sweep_id, cv.candidate, reg.value_json, count(*) AS runs
FROM cv LEFT JOIN reg ON reg.run_id = cv.run_id GROUP BY 1, 2, 3
