-- All twelve multilabel metrics per run, per-label ones for every true tag.
WITH v AS (SELECT DISTINCT row_id, run_id, label, prediction FROM ml_scores WHERE label IS NOT NULL AND prediction IS NOT NULL),
rw AS (
    SELECT run_id, label, prediction, len(label) AS y, len(prediction) AS p,
           coalesce(list_sum(list_transform(list_distinct(label),
               lambda e: least(len(list_filter(label, lambda x: x = e)), len(list_filter(prediction, lambda x: x = e))))), 0) AS i
    FROM v
),
tags AS (
    SELECT run_id, unnest(list_distinct(list_concat(label, prediction))) AS l, label, prediction FROM v
),
times AS (
    SELECT run_id, l, len(list_filter(label, lambda x: x = l)) AS a, len(list_filter(prediction, lambda x: x = l)) AS b FROM tags
),
tag AS (
    SELECT run_id, l, sum(least(a, b))::BIGINT AS tp, sum(b - least(a, b))::BIGINT AS fp, sum(a - least(a, b))::BIGINT AS fn
    FROM times GROUP BY run_id, l HAVING sum(a) > 0
),
nl AS (SELECT run_id, count(*) AS nlabels FROM tag GROUP BY run_id),
overall AS (
    SELECT rw.run_id,
           avg(CASE WHEN label = prediction THEN 1.0 ELSE 0.0 END) AS subsetAccuracy,
           avg(CASE WHEN y + p - i = 0 THEN 'NaN'::DOUBLE ELSE i::DOUBLE / (y + p - i) END) AS accuracy,
           CASE WHEN count(*) * max(coalesce(nl.nlabels, 0)) = 0 THEN
                    (CASE WHEN sum(y + p - 2 * i) = 0 THEN 'NaN'::DOUBLE ELSE 'Infinity'::DOUBLE END)
                ELSE sum(y + p - 2 * i)::DOUBLE / (count(*) * max(coalesce(nl.nlabels, 0))) END AS hammingLoss,
           avg(CASE WHEN p = 0 THEN 0.0 ELSE i::DOUBLE / p END) AS precision,
           avg(CASE WHEN y = 0 THEN 'NaN'::DOUBLE ELSE i::DOUBLE / y END) AS recall,
           avg(CASE WHEN y + p = 0 THEN 'NaN'::DOUBLE ELSE 2.0 * i / (y + p) END) AS f1Measure,
           CASE WHEN sum(p) = 0 THEN 'NaN'::DOUBLE ELSE sum(i)::DOUBLE / sum(p) END AS microPrecision,
           CASE WHEN sum(y) = 0 THEN 'NaN'::DOUBLE ELSE sum(i)::DOUBLE / sum(y) END AS microRecall,
           CASE WHEN sum(y) + sum(p) = 0 THEN 'NaN'::DOUBLE ELSE 2.0 * sum(i) / (sum(y) + sum(p)) END AS microF1Measure
    FROM rw LEFT JOIN nl ON rw.run_id = nl.run_id GROUP BY rw.run_id
),
per AS (
    SELECT run_id, l AS label,
           CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp::DOUBLE / (tp + fp) END AS precisionByLabel,
           tp::DOUBLE / (tp + fn) AS recallByLabel
    FROM tag
),
perf AS (
    SELECT *, CASE WHEN precisionByLabel + recallByLabel = 0 THEN 0.0
                   ELSE 2 * precisionByLabel * recallByLabel / (precisionByLabel + recallByLabel) END AS f1MeasureByLabel
    FROM per
)
SELECT run_id, 'eval/' || metric AS key, metric, CAST(NULL AS DOUBLE) AS label, value
FROM overall UNPIVOT INCLUDE NULLS (value FOR metric IN (subsetAccuracy, accuracy, hammingLoss, precision, recall, f1Measure,
                                                         microPrecision, microRecall, microF1Measure))
UNION ALL
SELECT run_id, 'eval/' || metric || ':' || CAST(label AS VARCHAR) AS key, metric, label, value
FROM perf UNPIVOT INCLUDE NULLS (value FOR metric IN (precisionByLabel, recallByLabel, f1MeasureByLabel))
