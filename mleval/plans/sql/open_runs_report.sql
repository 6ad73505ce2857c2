-- Runs whose latest status is running, with start, last activity and points.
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
m AS (SELECT run_id, count(*) AS points, max(logged_at) AS last_metric FROM (SELECT DISTINCT * FROM metric_log) GROUP BY run_id)
SELECT l.run_id, l.project, l.first_logged_at AS started_at, greatest(l.last_logged_at, m.last_metric) AS last_activity,
       coalesce(m.points, 0) AS points
FROM latest l LEFT JOIN m ON m.run_id = l.run_id WHERE l.status = 'running'
