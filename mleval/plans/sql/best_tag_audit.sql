-- Does the run tagged best refit the candidate the fold scores favour?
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
obj AS (
    SELECT DISTINCT * FROM metric_log
    WHERE key IN ('eval/rmse', 'eval/areaUnderROC', 'eval/f1', 'eval/f1Measure', 'eval/meanAveragePrecision')
),
runkey AS (SELECT run_id, max(key) AS okey FROM obj GROUP BY run_id),
sc AS (
    SELECT run_id, value AS score FROM (
        SELECT run_id, value, row_number() OVER (PARTITION BY run_id ORDER BY logged_at DESC, value DESC) AS rn
        FROM obj WHERE value IS NOT NULL AND NOT isnan(value)
    ) WHERE rn = 1
),
cvs AS (SELECT cv.*, runkey.okey, sc.score FROM cv LEFT JOIN runkey ON runkey.run_id = cv.run_id LEFT JOIN sc ON sc.run_id = cv.run_id),
sweepkey AS (SELECT sweep_id, max(okey) AS skey FROM cvs GROUP BY sweep_id),
summary AS (
    SELECT cvs.sweep_id, candidate, count(score) AS folds,
           replace(coalesce(max(okey), max(sweepkey.skey)), 'eval/', '') AS metric,
           avg(score) AS mean, stddev_pop(score) AS std
    FROM cvs JOIN sweepkey ON sweepkey.sweep_id = cvs.sweep_id GROUP BY cvs.sweep_id, candidate
),
best AS (
    SELECT sweep_id, candidate AS best_candidate, metric, mean FROM (
        SELECT *, row_number() OVER (PARTITION BY sweep_id ORDER BY CASE WHEN metric = 'rmse' THEN mean ELSE -mean END, candidate) AS rn
        FROM summary WHERE mean IS NOT NULL
    ) WHERE rn = 1
),
tagged AS (SELECT sweep_id, min(candidate) AS tagged_candidate FROM latest WHERE sweep_id IS NOT NULL AND list_contains(tags, 'best') GROUP BY sweep_id)
SELECT coalesce(best.sweep_id, tagged.sweep_id) AS sweep_id, best.best_candidate, tagged.tagged_candidate,
       coalesce(best.best_candidate = tagged.tagged_candidate, false) AS agrees
FROM best FULL OUTER JOIN tagged ON best.sweep_id = tagged.sweep_id
