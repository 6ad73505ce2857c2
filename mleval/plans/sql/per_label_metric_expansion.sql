-- Five per-label multiclass metrics per run over the labels 0.0 .. 6.0;
-- null where the run has no such true label.
WITH v AS (
    SELECT DISTINCT pred_id, run_id, label, prediction FROM mc_scores
    WHERE label IS NOT NULL AND prediction IS NOT NULL AND NOT isnan(label) AND NOT isnan(prediction)
),
tot AS (SELECT run_id, count(*) AS total FROM v GROUP BY run_id),
lab AS (SELECT run_id, label, count(*) AS n, count(*) FILTER (WHERE prediction = label) AS tp FROM v GROUP BY run_id, label),
pred AS (SELECT run_id, prediction AS label, count(*) AS predicted FROM v GROUP BY run_id, prediction),
r AS (
    SELECT lab.run_id, lab.label,
           CASE WHEN coalesce(pred.predicted, 0) = 0 THEN 0.0 ELSE tp::DOUBLE / pred.predicted END AS pr,
           tp::DOUBLE / n AS rc,
           CASE WHEN tot.total - n = 0 THEN 'NaN'::DOUBLE ELSE (coalesce(pred.predicted, 0) - tp)::DOUBLE / (tot.total - n) END AS fpr
    FROM lab JOIN tot ON lab.run_id = tot.run_id LEFT JOIN pred ON pred.run_id = lab.run_id AND pred.label = lab.label
),
f AS (
    SELECT run_id, label, rc AS truePositiveRateByLabel, fpr AS falsePositiveRateByLabel, pr AS precisionByLabel,
           rc AS recallByLabel, CASE WHEN pr + rc = 0 THEN 0.0 ELSE 2 * pr * rc / (pr + rc) END AS fMeasureByLabel
    FROM r
),
grid AS (
    SELECT tot.run_id, g.label
    FROM tot CROSS JOIN (SELECT unnest([0.0, 1.0, 2.0, 3.0, 4.0, 5.0, 6.0])::DOUBLE AS label) g
),
full_rows AS (SELECT grid.run_id, grid.label, f.* EXCLUDE (run_id, label) FROM grid LEFT JOIN f ON f.run_id = grid.run_id AND f.label = grid.label)
SELECT run_id, metric, label, value
FROM full_rows UNPIVOT INCLUDE NULLS (value FOR metric IN (truePositiveRateByLabel, falsePositiveRateByLabel, precisionByLabel,
                                                           recallByLabel, fMeasureByLabel))
