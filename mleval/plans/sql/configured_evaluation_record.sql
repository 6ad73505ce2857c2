-- Record of each run after an evaluation with beta 0.5, eps 0.001, weights and
-- the classes 0, 1, 2 and 9: metrics with values, settings as JSON text.
WITH v AS (
    SELECT DISTINCT pred_id, run_id, label, prediction, probability, coalesce(weight, 1.0) AS wt FROM mc_scores
    WHERE label IS NOT NULL AND prediction IS NOT NULL AND NOT isnan(label) AND NOT isnan(prediction)
      AND (weight IS NULL OR weight >= 0)
),
ll AS (
    SELECT run_id,
           sum(CASE WHEN probability IS NULL THEN NULL
                    ELSE wt * -ln(least(greatest(probability[CAST(label AS INTEGER) + 1], 0.001), 1 - 0.001)) END)
           / nullif(sum(CASE WHEN probability IS NULL THEN 0 ELSE wt END), 0) AS logloss
    FROM v GROUP BY run_id
),
lab AS (SELECT run_id, label, sum(wt) AS n, sum(CASE WHEN prediction = label THEN wt ELSE 0 END) AS tp FROM v GROUP BY run_id, label),
tot AS (SELECT run_id, sum(n) AS total FROM lab GROUP BY run_id),
pred AS (SELECT run_id, prediction AS label, sum(wt) AS predicted FROM v GROUP BY run_id, prediction),
r AS (
    SELECT lab.run_id, lab.label, n, tp, tot.total,
           CASE WHEN coalesce(pred.predicted, 0) = 0 THEN 0.0 ELSE tp / pred.predicted END AS pr,
           CASE WHEN n = 0 THEN 'NaN'::DOUBLE ELSE tp / n END AS rc,
           CASE WHEN tot.total - n = 0 THEN 'NaN'::DOUBLE ELSE (coalesce(pred.predicted, 0) - tp) / (tot.total - n) END AS fpr
    FROM lab JOIN tot ON lab.run_id = tot.run_id LEFT JOIN pred ON pred.run_id = lab.run_id AND pred.label = lab.label
),
f AS (SELECT *, CASE WHEN pr + rc = 0 THEN 0.0 ELSE 2 * pr * rc / (pr + rc) END AS f,
             CASE WHEN pr + rc = 0 THEN 0.0 ELSE 1.25 * pr * rc / (0.25 * pr + rc) END AS fb FROM r),
overall AS (
    SELECT f.run_id,
           sum(n / f.total * f) AS f1,
           sum(tp) / max(f.total) AS accuracy,
           sum(n / f.total * pr) AS weightedPrecision,
           sum(n / f.total * rc) AS weightedRecall,
           sum(n / f.total * rc) AS weightedTruePositiveRate,
           sum(n / f.total * fpr) AS weightedFalsePositiveRate,
           sum(n / f.total * fb) AS weightedFMeasure,
           max(ll.logloss) AS logLoss,
           1 - sum(tp) / max(f.total) AS hammingLoss
    FROM f JOIN ll ON f.run_id = ll.run_id GROUP BY f.run_id
),
listed AS (SELECT run_id, unnest([0.0, 1.0, 2.0, 9.0])::DOUBLE AS label FROM overall),
per AS (
    SELECT listed.run_id, listed.label, rc AS truePositiveRateByLabel, fpr AS falsePositiveRateByLabel, pr AS precisionByLabel,
           rc AS recallByLabel, fb AS fMeasureByLabel
    FROM listed LEFT JOIN f ON f.run_id = listed.run_id AND f.label = listed.label
),
setting AS (
    SELECT * FROM (VALUES ('labelCol', '"label"'), ('predictionCol', '"prediction"'), ('probabilityCol', '"probability"'), ('weightCol', '"weight"'),
                          ('beta', '0.5'), ('eps', '0.001'), ('metricName', '"weightedFMeasure"')) t(name, setting)
)
SELECT run_id, 'holdout/' || metric AS key, value, CAST(NULL AS VARCHAR) AS setting
FROM overall UNPIVOT INCLUDE NULLS (value FOR metric IN (f1, accuracy, weightedPrecision, weightedRecall, weightedTruePositiveRate,
                                                         weightedFalsePositiveRate, weightedFMeasure, logLoss, hammingLoss))
UNION ALL
SELECT run_id, 'holdout/' || metric || ':' || CAST(label AS VARCHAR) AS key, value, NULL
FROM per UNPIVOT INCLUDE NULLS (value FOR metric IN (truePositiveRateByLabel, falsePositiveRateByLabel, precisionByLabel,
                                                     recallByLabel, fMeasureByLabel))
UNION ALL
SELECT run_id, 'MulticlassClassificationEvaluator.' || name, NULL, setting FROM overall CROSS JOIN setting
