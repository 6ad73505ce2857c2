-- Per-class report per run over every class occurring as a valid label.
WITH v AS (
    SELECT DISTINCT pred_id, run_id, label, prediction FROM mc_scores
    WHERE label IS NOT NULL AND prediction IS NOT NULL AND NOT isnan(label) AND NOT isnan(prediction)
),
tot AS (SELECT run_id, count(*) AS total FROM v GROUP BY run_id),
lab AS (SELECT run_id, label, count(*) AS support, count(*) FILTER (WHERE prediction = label) AS tp FROM v GROUP BY run_id, label),
pred AS (SELECT run_id, prediction AS label, count(*) AS predicted FROM v GROUP BY run_id, prediction),
cls AS (
    SELECT lab.run_id, lab.label, support, tp, coalesce(pred.predicted, 0) - tp AS fp, tot.total
    FROM lab JOIN tot ON lab.run_id = tot.run_id
    LEFT JOIN pred ON pred.run_id = lab.run_id AND pred.label = lab.label
),
r AS (
    SELECT *, CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp::DOUBLE / (tp + fp) END AS precision, tp::DOUBLE / support AS recall,
           CASE WHEN total - support = 0 THEN 'NaN'::DOUBLE ELSE fp::DOUBLE / (total - support) END AS fpr
    FROM cls
)
SELECT run_id, label, support, tp, fp, precision, recall,
       CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f_measure, fpr
FROM r
