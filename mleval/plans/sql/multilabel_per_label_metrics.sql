-- Per-tag tp, fp, fn, precision, recall and F1 per run, over true tags.
WITH v AS (SELECT DISTINCT row_id, run_id, label, prediction FROM ml_scores WHERE label IS NOT NULL AND prediction IS NOT NULL),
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
per AS (
    SELECT run_id, l AS label, tp, fp, fn
    FROM tag
),
r AS (
    SELECT *, CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp::DOUBLE / (tp + fp) END AS precision, tp::DOUBLE / (tp + fn) AS recall FROM per
)
SELECT run_id, label, tp, fp, fn, precision, recall,
       CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1
FROM r
