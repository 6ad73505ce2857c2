-- Objective of every finished run beside that of the last baseline run of its
-- project that started strictly earlier.
WITH latest AS (
    SELECT run_id, lower(regexp_replace(project, '^\s+|\s+$', '', 'g')) AS project, tags, status FROM run_log
    QUALIFY row_number() OVER (
        PARTITION BY run_id ORDER BY logged_at DESC, coalesce(status IN ('finished', 'failed', 'crashed'), false) DESC, status DESC NULLS LAST,
                                     project DESC NULLS LAST, name DESC NULLS LAST, sweep_id DESC NULLS LAST) = 1
),
started AS (SELECT run_id, min(logged_at) AS started_at FROM run_log GROUP BY run_id),
score AS (
    SELECT run_id, split_part(key, '/', 2) AS metric, value AS score FROM metric_log
    WHERE key IN ('eval/rmse', 'eval/areaUnderROC', 'eval/f1', 'eval/f1Measure', 'eval/meanAveragePrecision') AND value IS NOT NULL AND NOT isnan(value)
    QUALIFY row_number() OVER (PARTITION BY run_id, key ORDER BY logged_at DESC, value DESC) = 1
),
run AS (
    SELECT run_id, project, started_at, metric, score, coalesce(list_contains(tags, 'baseline'), false) AS is_baseline
    FROM latest JOIN started USING (run_id) JOIN score USING (run_id) WHERE status = 'finished'
),
pair AS (
    SELECT r.run_id, r.metric, r.score, b.run_id AS baseline_run_id, b.score AS baseline_score
    FROM run r LEFT JOIN run b
      ON b.is_baseline AND b.metric = r.metric AND b.project IS NOT DISTINCT FROM r.project AND b.started_at < r.started_at
    QUALIFY row_number() OVER (PARTITION BY r.run_id, r.metric ORDER BY b.started_at DESC NULLS LAST, b.run_id) = 1
)
SELECT run_id, metric, score, baseline_run_id, baseline_score, score - baseline_score AS change,
       CASE WHEN metric = 'rmse' THEN score > baseline_score ELSE score < baseline_score END AS worse
FROM pair
