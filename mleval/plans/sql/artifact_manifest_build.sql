-- One manifest row per (run, artifact, version).
WITH d AS (SELECT DISTINCT * FROM artifact_log),
f AS (
    SELECT run_id, artifact, version, rel_path, max(type) AS type, max(size) AS size,
           bool_or(sha256 IS NULL) AS missing, max(logged_at) AS logged_at
    FROM d GROUP BY run_id, artifact, version, rel_path
),
v AS (
    SELECT run_id, artifact, version, max(type) AS type, count(*) AS files, sum(size)::BIGINT AS total_size,
           count(*) FILTER (WHERE missing) AS missing_checksums, max(logged_at) AS logged_at
    FROM f GROUP BY run_id, artifact, version
)
SELECT *, version = max(version) OVER (PARTITION BY run_id, artifact) AS is_latest FROM v
