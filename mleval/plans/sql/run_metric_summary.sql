-- Per (run, key): points, NaN points, range, last value and last log time.
WITH d AS (SELECT DISTINCT * FROM metric_log),
a AS (
    SELECT run_id, key, count(*) AS points, count(*) FILTER (WHERE value IS NULL OR isnan(value)) AS nan_points,
           min(value) FILTER (WHERE value IS NOT NULL AND NOT isnan(value)) AS min_value,
           max(value) FILTER (WHERE value IS NOT NULL AND NOT isnan(value)) AS max_value,
           max(logged_at) AS last_logged_at
    FROM d GROUP BY run_id, key
),
l AS (
    SELECT run_id, key, value AS last_value,
           row_number() OVER (PARTITION BY run_id, key ORDER BY step DESC NULLS LAST, logged_at DESC, value DESC NULLS LAST) AS rn
    FROM d
)
SELECT a.run_id, a.key, points, nan_points, min_value, max_value, l.last_value, last_logged_at
FROM a JOIN l ON l.run_id = a.run_id AND l.key = a.key AND l.rn = 1
