-- The ridge-line cross-validation per category value (null its own group).
WITH u AS (
    SELECT DISTINCT row_id, category, x, label, fold FROM train_rows
    WHERE x IS NOT NULL AND label IS NOT NULL AND fold IN (0, 1, 2)
),
folds AS (SELECT unnest([0, 1, 2]) AS f),
cats AS (SELECT DISTINCT category FROM u),
cands AS (SELECT * FROM (VALUES (0, 0.0), (1, 1000.0), (2, 10000.0)) t(candidate, reg_param)),
fit AS (
    SELECT c.category, folds.f, count(u.x) AS n_train, covar_pop(u.x, u.label) AS cxy, var_pop(u.x) AS vx, stddev_pop(u.label) AS sy,
           avg(u.x) AS mx, avg(u.label) AS my
    FROM cats c CROSS JOIN folds
    LEFT JOIN u ON u.category IS NOT DISTINCT FROM c.category AND u.fold <> folds.f
    GROUP BY c.category, folds.f
),
hold AS (
    SELECT c.category, folds.f, count(u.x) AS n_hold
    FROM cats c CROSS JOIN folds LEFT JOIN u ON u.category IS NOT DISTINCT FROM c.category AND u.fold = folds.f
    GROUP BY c.category, folds.f
),
lines AS (
    SELECT fit.category, fit.f, candidate, reg_param, slope, my - slope * mx AS intercept,
           fit.n_train > 0 AND hold.n_hold > 0 AS usable
    FROM (
        SELECT fit.*, candidate, reg_param, CASE WHEN vx > 0 AND sy > 0 THEN cxy / vx / (1 + reg_param / sy) END AS slope
        FROM fit CROSS JOIN cands
    ) fit JOIN hold ON hold.category IS NOT DISTINCT FROM fit.category AND hold.f = fit.f
),
scores AS (
    SELECT l.category, l.f, l.candidate, l.reg_param, l.usable,
           sqrt(avg((u.label - (l.intercept + l.slope * u.x)) * (u.label - (l.intercept + l.slope * u.x)))) AS rmse,
           bool_and(l.slope IS NOT NULL) AS fitted
    FROM lines l LEFT JOIN u ON u.category IS NOT DISTINCT FROM l.category AND u.fold = l.f
    GROUP BY l.category, l.f, l.candidate, l.reg_param, l.usable
),
summ AS (
    SELECT category, candidate, reg_param, count(*) FILTER (WHERE usable) AS folds,
           CASE WHEN count(*) FILTER (WHERE usable) > 0 AND bool_and(fitted) FILTER (WHERE usable) THEN avg(rmse) FILTER (WHERE usable) END AS mean_rmse,
           CASE WHEN count(*) FILTER (WHERE usable) > 0 AND bool_and(fitted) FILTER (WHERE usable) THEN stddev_pop(rmse) FILTER (WHERE usable) END AS std_rmse
    FROM scores GROUP BY category, candidate, reg_param
),
best AS (
    SELECT category, candidate AS best FROM (
        SELECT *, row_number() OVER (PARTITION BY category ORDER BY mean_rmse, candidate) AS rn FROM summ WHERE mean_rmse IS NOT NULL
    ) WHERE rn = 1
)
SELECT s.category, s.candidate, s.reg_param, s.folds, s.mean_rmse, s.std_rmse, coalesce(s.candidate = b.best, false) AS is_best
FROM summ s LEFT JOIN best b ON b.category IS NOT DISTINCT FROM s.category
