-- All fourteen multiclass metrics per run, per-label ones for every true class.
WITH v AS (
    SELECT DISTINCT pred_id, run_id, label, prediction, probability FROM mc_scores
    WHERE label IS NOT NULL AND prediction IS NOT NULL AND NOT isnan(label) AND NOT isnan(prediction)
),
tot AS (
    SELECT run_id, count(*) AS total,
           avg(CASE WHEN probability IS NULL THEN NULL
                    ELSE -ln(least(greatest(probability[CAST(label AS INTEGER) + 1], 1e-15), 1 - 1e-15)) END) AS logloss
    FROM v GROUP BY run_id
),
lab AS (SELECT run_id, label, count(*) AS n, count(*) FILTER (WHERE prediction = label) AS tp FROM v GROUP BY run_id, label),
pred AS (SELECT run_id, prediction AS label, count(*) AS predicted FROM v GROUP BY run_id, prediction),
r AS (
    SELECT lab.run_id, lab.label, n, tp, tot.total,
           CASE WHEN coalesce(pred.predicted, 0) = 0 THEN 0.0 ELSE tp::DOUBLE / pred.predicted END AS pr,
           tp::DOUBLE / n AS rc,
           CASE WHEN tot.total - n = 0 THEN 'NaN'::DOUBLE ELSE (coalesce(pred.predicted, 0) - tp)::DOUBLE / (tot.total - n) END AS fpr
    FROM lab JOIN tot ON lab.run_id = tot.run_id LEFT JOIN pred ON pred.run_id = lab.run_id AND pred.label = lab.label
),
f AS (SELECT *, CASE WHEN pr + rc = 0 THEN 0.0 ELSE 2 * pr * rc / (pr + rc) END AS f FROM r),
overall AS (
    SELECT f.run_id,
           sum(n::DOUBLE / f.total * f) AS f1,
           sum(tp)::DOUBLE / max(f.total) AS accuracy,
           sum(n::DOUBLE / f.total * pr) AS weightedPrecision,
           sum(n::DOUBLE / f.total * rc) AS weightedRecall,
           sum(n::DOUBLE / f.total * rc) AS weightedTruePositiveRate,
           sum(n::DOUBLE / f.total * fpr) AS weightedFalsePositiveRate,
           sum(n::DOUBLE / f.total * f) AS weightedFMeasure,
           max(tot.logloss) AS logLoss,
           1 - sum(tp)::DOUBLE / max(f.total) AS hammingLoss
    FROM f JOIN tot ON f.run_id = tot.run_id GROUP BY f.run_id
),
per AS (
    SELECT run_id, label, rc AS truePositiveRateByLabel, fpr AS falsePositiveRateByLabel, pr AS precisionByLabel,
           rc AS recallByLabel, f AS fMeasureByLabel
    FROM f
)
SELECT run_id, 'eval/' || metric AS key, metric, CAST(NULL AS DOUBLE) AS label, value
FROM overall UNPIVOT INCLUDE NULLS (value FOR metric IN (f1, accuracy, weightedPrecision, weightedRecall, weightedTruePositiveRate,
                                                         weightedFalsePositiveRate, weightedFMeasure, logLoss, hammingLoss))
UNION ALL
SELECT run_id, 'eval/' || metric || ':' || CAST(label AS VARCHAR) AS key, metric, label, value
FROM per UNPIVOT INCLUDE NULLS (value FOR metric IN (truePositiveRateByLabel, falsePositiveRateByLabel, precisionByLabel,
                                                     recallByLabel, fMeasureByLabel))
