-- Distinct metric_log rows with keys split into prefix, metric and label.
WITH d AS (SELECT DISTINCT * FROM metric_log),
p AS (
    SELECT *, CASE WHEN instr(key, '/') > 0 THEN split_part(key, '/', 1) END AS prefix,
           CASE WHEN instr(key, '/') > 0 THEN substr(key, instr(key, '/') + 1) END AS rest
    FROM d
),
q AS (
    SELECT *, CASE WHEN rest IS NULL THEN key WHEN instr(rest, ':') > 0 THEN regexp_replace(rest, ':[^:]*$', '') ELSE rest END AS metric,
           CASE WHEN instr(rest, ':') > 0 THEN TRY_CAST(regexp_extract(rest, ':([^:]*)$', 1) AS DOUBLE) END AS label
    FROM p
)
SELECT run_id, key,
       CASE WHEN label IS NOT NULL THEN prefix || '/' || metric || ':' || CAST(label AS VARCHAR) ELSE key END AS norm_key,
       prefix, metric, label, step, value, logged_at
FROM q
