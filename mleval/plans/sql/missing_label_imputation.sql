-- Own label, or that of the ridge line which a single hold-out selects.
WITH r AS (
    SELECT DISTINCT row_id, CASE WHEN NOT isnan(x) THEN x END AS x, CASE WHEN NOT isnan(label) THEN label END AS label FROM train_rows
),
u AS (
    SELECT *, ('0x' || substr(md5(CAST(row_id AS VARCHAR)), 1, 8))::UBIGINT / 4294967296.0 < 0.75 AS is_train
    FROM r WHERE x IS NOT NULL AND label IS NOT NULL
),
cands AS (SELECT unnest([0.0, 1000.0, 10000.0]) AS reg),
fit AS (SELECT covar_pop(x, label) / var_pop(x) AS b, stddev_pop(label) AS sy, avg(x) AS mx, avg(label) AS my FROM u WHERE is_train),
val AS (
    SELECT reg, avg((label - my - b / (1 + reg / sy) * (x - mx)) ** 2) AS mse FROM u CROSS JOIN fit CROSS JOIN cands WHERE NOT is_train GROUP BY reg
),
best AS (SELECT reg FROM val ORDER BY mse, reg LIMIT 1),
refit AS (
    SELECT b / (1 + reg / sy) AS slope, my - b / (1 + reg / sy) * mx AS intercept
    FROM best CROSS JOIN (SELECT covar_pop(x, label) / var_pop(x) AS b, stddev_pop(label) AS sy, avg(x) AS mx, avg(label) AS my FROM u)
)
SELECT row_id, coalesce(label, intercept + slope * x) AS label, label IS NULL AND x IS NOT NULL AS imputed FROM r CROSS JOIN refit
