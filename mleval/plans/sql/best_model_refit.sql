-- The best candidate refit on all usable rows, with its in-sample suite.
WITH u AS (SELECT DISTINCT row_id, x, label, fold FROM train_rows WHERE x IS NOT NULL AND label IS NOT NULL AND fold IN (0, 1, 2)),
folds AS (SELECT unnest([0, 1, 2]) AS f),
cands AS (SELECT * FROM (VALUES (0, 0.0), (1, 1000.0), (2, 10000.0)) t(candidate, reg_param)),
fit AS (
    SELECT f, covar_pop(x, label) AS cxy, var_pop(x) AS vx, stddev_pop(label) AS sy, avg(x) AS mx, avg(label) AS my
    FROM folds JOIN u ON u.fold <> folds.f GROUP BY f
),
lines AS (
    SELECT f, candidate, reg_param, slope, my - slope * mx AS intercept FROM (
        SELECT f, candidate, reg_param, mx, my, CASE WHEN vx > 0 AND sy > 0 THEN cxy / vx / (1 + reg_param / sy) END AS slope
        FROM fit CROSS JOIN cands
    )
),
scored AS (SELECT l.f, l.candidate, l.reg_param, u.label, l.intercept + l.slope * u.x AS p FROM lines l JOIN u ON u.fold = l.f),
hold AS (SELECT f, avg(label) AS ybar FROM u JOIN folds ON u.fold = folds.f GROUP BY f),
matrix AS (
    SELECT s.f AS fold, s.candidate, s.reg_param, count(*) AS n, sum((s.label - s.p) * (s.label - s.p)) AS sse,
           sum(abs(s.label - s.p)) AS sae, sum((s.label - h.ybar) * (s.label - h.ybar)) AS sst, sum((s.p - h.ybar) * (s.p - h.ybar)) AS ssp
    FROM scored s JOIN hold h ON h.f = s.f GROUP BY s.f, s.candidate, s.reg_param
),
summ AS (SELECT candidate, reg_param, avg(sqrt(sse / n)) AS mean_rmse, stddev_pop(sqrt(sse / n)) AS std_rmse FROM matrix GROUP BY candidate, reg_param),
best AS (SELECT candidate, reg_param FROM summ ORDER BY mean_rmse, candidate LIMIT 1),
allfit AS (SELECT covar_pop(x, label) AS cxy, var_pop(x) AS vx, stddev_pop(label) AS sy, avg(x) AS mx, avg(label) AS my FROM u),
refit AS (
    SELECT best.reg_param, slope, my - slope * mx AS intercept FROM (
        SELECT best.reg_param, mx, my, CASE WHEN vx > 0 AND sy > 0 THEN cxy / vx / (1 + best.reg_param / sy) END AS slope
        FROM allfit CROSS JOIN best
    ) best
),
ins AS (
    SELECT r.reg_param, r.slope, r.intercept, count(*) AS n,
           sum((u.label - (r.intercept + r.slope * u.x)) * (u.label - (r.intercept + r.slope * u.x))) AS sse,
           sum(abs(u.label - (r.intercept + r.slope * u.x))) AS sae,
           sum((u.label - a.my) * (u.label - a.my)) AS sst,
           sum((r.intercept + r.slope * u.x - a.my) * (r.intercept + r.slope * u.x - a.my)) AS ssp
    FROM u CROSS JOIN refit r CROSS JOIN allfit a GROUP BY r.reg_param, r.slope, r.intercept
)
SELECT reg_param, slope, intercept, sqrt(sse / n) AS rmse, sse / n AS mse,
       CASE WHEN sst = 0 AND sse = 0 THEN 'NaN'::DOUBLE WHEN sst = 0 THEN '-Infinity'::DOUBLE ELSE 1 - sse / sst END AS r2,
       sae / n AS mae, ssp / n AS var
FROM ins
