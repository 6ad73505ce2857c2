-- Rows per (table, run, reason) an evaluation rejects or collapses.
WITH reg AS (
    SELECT 'reg_scores' AS "table", run_id,
           count(*) - count(DISTINCT pred_id) AS repeated,
           count(DISTINCT pred_id) FILTER (WHERE label IS NULL) AS null_label,
           count(DISTINCT pred_id) FILTER (WHERE prediction IS NULL) AS null_prediction,
           count(DISTINCT pred_id) FILTER (WHERE isnan(label) OR isnan(prediction)) AS nan_value,
           count(DISTINCT pred_id) FILTER (WHERE weight < 0) AS negative_weight
    FROM reg_scores GROUP BY run_id
),
bin AS (
    SELECT 'bin_scores' AS "table", run_id,
           count(*) - count(DISTINCT score_id) AS repeated,
           count(DISTINCT score_id) FILTER (WHERE label IS NULL) AS null_label,
           count(DISTINCT score_id) FILTER (WHERE score IS NULL) AS null_prediction,
           count(DISTINCT score_id) FILTER (WHERE isnan(label) OR isnan(score)) AS nan_value,
           count(DISTINCT score_id) FILTER (WHERE weight < 0) AS negative_weight
    FROM bin_scores GROUP BY run_id
),
mc AS (
    SELECT 'mc_scores' AS "table", run_id,
           count(*) - count(DISTINCT pred_id) AS repeated,
           count(DISTINCT pred_id) FILTER (WHERE label IS NULL) AS null_label,
           count(DISTINCT pred_id) FILTER (WHERE prediction IS NULL) AS null_prediction,
           count(DISTINCT pred_id) FILTER (WHERE isnan(label) OR isnan(prediction)) AS nan_value,
           count(DISTINCT pred_id) FILTER (WHERE weight < 0) AS negative_weight
    FROM mc_scores GROUP BY run_id
),
ml AS (
    SELECT 'ml_scores' AS "table", run_id,
           count(*) - count(DISTINCT row_id) AS repeated,
           count(DISTINCT row_id) FILTER (WHERE label IS NULL) AS null_label,
           count(DISTINCT row_id) FILTER (WHERE prediction IS NULL) AS null_prediction,
           0 AS nan_value, 0 AS negative_weight
    FROM ml_scores GROUP BY run_id
),
rk AS (
    SELECT 'rank_lists' AS "table", run_id,
           count(*) - count(DISTINCT query_id) AS repeated,
           count(DISTINCT query_id) FILTER (WHERE label IS NULL) AS null_label,
           count(DISTINCT query_id) FILTER (WHERE prediction IS NULL) AS null_prediction,
           0 AS nan_value, 0 AS negative_weight
    FROM rank_lists GROUP BY run_id
),
u AS (SELECT * FROM reg UNION ALL SELECT * FROM bin UNION ALL SELECT * FROM mc UNION ALL SELECT * FROM ml UNION ALL SELECT * FROM rk)
SELECT "table", run_id, reason, CAST("rows" AS BIGINT) AS "rows"
FROM u UNPIVOT ("rows" FOR reason IN (repeated, null_label, null_prediction, nan_value, negative_weight))
WHERE "rows" > 0
