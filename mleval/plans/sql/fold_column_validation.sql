-- Distinct row_ids per fold value, null included, always folds 0, 1 and 2.
WITH c AS (SELECT fold, count(DISTINCT row_id) AS n FROM train_rows GROUP BY fold),
e AS (SELECT unnest([0, 1, 2]) AS fold)
SELECT coalesce(c.fold, e.fold) AS fold, coalesce(c.n, 0) AS "rows", coalesce(coalesce(c.fold, e.fold) BETWEEN 0 AND 2, false) AS valid
FROM c FULL OUTER JOIN e ON c.fold = e.fold
