-- Weighted F-measure with beta 2 and f1 per run.
WITH v AS (
    SELECT DISTINCT pred_id, run_id, label, prediction FROM mc_scores
    WHERE label IS NOT NULL AND prediction IS NOT NULL AND NOT isnan(label) AND NOT isnan(prediction)
),
tot AS (SELECT run_id, count(*) AS total FROM v GROUP BY run_id),
lab AS (SELECT run_id, label, count(*) AS n, count(*) FILTER (WHERE prediction = label) AS tp FROM v GROUP BY run_id, label),
pred AS (SELECT run_id, prediction AS label, count(*) AS predicted FROM v GROUP BY run_id, prediction),
r AS (
    SELECT lab.run_id, n, tot.total,
           CASE WHEN coalesce(pred.predicted, 0) = 0 THEN 0.0 ELSE tp::DOUBLE / pred.predicted END AS pr,
           tp::DOUBLE / n AS rc
    FROM lab JOIN tot ON lab.run_id = tot.run_id LEFT JOIN pred ON pred.run_id = lab.run_id AND pred.label = lab.label
)
SELECT run_id,
       sum(n::DOUBLE / total * CASE WHEN 4 * pr + rc = 0 THEN 0.0 ELSE 5 * pr * rc / (4 * pr + rc) END) AS weighted_f_measure,
       sum(n::DOUBLE / total * CASE WHEN pr + rc = 0 THEN 0.0 ELSE 2 * pr * rc / (pr + rc) END) AS f1
FROM r GROUP BY run_id
