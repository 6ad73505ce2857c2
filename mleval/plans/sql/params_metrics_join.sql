-- Each cross-validation run's regParam beside its latest objective score.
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
cv AS (SELECT run_id, sweep_id, candidate, fold FROM latest WHERE sweep_id IS NOT NULL AND candidate IS NOT NULL AND fold IS NOT NULL),
reg AS (
    SELECT run_id, value_json FROM (
        SELECT run_id, value_json, row_number() OVER (PARTITION BY run_id ORDER BY logged_at DESC, value_json DESC) AS rn
        FROM (SELECT DISTINCT * FROM param_log) WHERE key LIKE '%.regParam' AND value_json IS NOT NULL
    ) WHERE rn = 1
),
obj AS (
    SELECT DISTINCT * FROM metric_log
    WHERE key IN ('eval/rmse', 'eval/areaUnderROC', 'eval/f1', 'eval/f1Measure', 'eval/meanAveragePrecision')
),
runkey AS (SELECT run_id, max(key) AS okey FROM obj GROUP BY run_id),
sc AS (
    SELECT run_id, value AS score FROM (
        SELECT run_id, value, row_number() OVER (PARTITION BY run_id ORDER BY logged_at DESC, value DESC) AS rn FROM obj
    ) WHERE rn = 1
),
j AS (SELECT cv.*, runkey.okey, sc.score, reg.value_json FROM cv LEFT JOIN runkey ON runkey.run_id = cv.run_id
      LEFT JOIN sc ON sc.run_id = cv.run_id LEFT JOIN reg ON reg.run_id = cv.run_id),
sk AS (SELECT sweep_id, max(okey) AS skey FROM j GROUP BY sweep_id)
SELECT j.run_id, j.sweep_id, j.candidate, j.fold, TRY_CAST(j.value_json AS DOUBLE) AS reg_param,
       replace(coalesce(j.okey, sk.skey), 'eval/', '') AS metric, j.score
FROM j JOIN sk ON sk.sweep_id = j.sweep_id
