-- Single hold-out selection: rows with md5 fraction < 0.75 train each line.
WITH u AS (
    SELECT DISTINCT row_id, x, label,
           ('0x' || substr(md5(CAST(row_id AS VARCHAR)), 1, 8))::UBIGINT / 4294967296.0 < 0.75 AS is_train
    FROM train_rows WHERE x IS NOT NULL AND label IS NOT NULL
),
cands AS (SELECT * FROM (VALUES (0, 0.0), (1, 1000.0), (2, 10000.0)) t(candidate, reg_param)),
fit AS (SELECT covar_pop(x, label) AS cxy, var_pop(x) AS vx, stddev_pop(label) AS sy, avg(x) AS mx, avg(label) AS my FROM u WHERE is_train),
lines AS (
    SELECT candidate, reg_param, slope, my - slope * mx AS intercept FROM (
        SELECT candidate, reg_param, mx, my, CASE WHEN vx > 0 AND sy > 0 THEN cxy / vx / (1 + reg_param / sy) END AS slope
        FROM fit CROSS JOIN cands
    )
),
val AS (
    SELECT l.candidate, l.reg_param, sqrt(avg((u.label - (l.intercept + l.slope * u.x)) * (u.label - (l.intercept + l.slope * u.x)))) AS validation_rmse
    FROM lines l CROSS JOIN u WHERE NOT u.is_train GROUP BY l.candidate, l.reg_param
)
SELECT candidate, reg_param, validation_rmse,
       row_number() OVER (ORDER BY validation_rmse, candidate) = 1 AS is_best
FROM val
