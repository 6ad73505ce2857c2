-- Fold runs per sweep by latest status, completeness and refit runs.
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
cv AS (SELECT * FROM latest WHERE sweep_id IS NOT NULL AND candidate IS NOT NULL AND fold IS NOT NULL),
agg AS (
    SELECT sweep_id, count(DISTINCT candidate) AS candidates, count(DISTINCT fold) AS folds, count(*) AS runs,
           count(*) FILTER (WHERE status = 'finished') AS finished, count(*) FILTER (WHERE status = 'failed') AS failed,
           count(*) FILTER (WHERE status = 'crashed') AS crashed, count(*) FILTER (WHERE status = 'running') AS running,
           count(DISTINCT (candidate, fold)) FILTER (WHERE status = 'finished') AS cells
    FROM cv GROUP BY sweep_id
),
refit AS (SELECT sweep_id, count(*) AS refit_runs FROM latest WHERE sweep_id IS NOT NULL AND list_contains(tags, 'best') GROUP BY sweep_id)
SELECT agg.sweep_id, candidates, folds, runs, finished, failed, crashed, running, cells = candidates * folds AS complete,
       coalesce(refit.refit_runs, 0) AS refit_runs
FROM agg LEFT JOIN refit ON refit.sweep_id = agg.sweep_id
