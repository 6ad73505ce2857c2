"""Regression metrics: rmse, mse, r2, mae and explained variance.

With label y, prediction p, weight w (1 when unweighted), W = sum(w) and the
label mean ybar = sum(w*y) / W:

* mse  = sum(w (y - p)^2) / W, rmse = sqrt(mse)
* mae  = sum(w |y - p|) / W
* var  = sum(w (p - ybar)^2) / W, centred on the *label* mean
* r2   = 1 - sum(w (y - p)^2) / (c * sum(w (y - ybar)^2)), where
  c = (W - 1) / (W - sum(w^2) / W) is 1 when unweighted; through the origin
  the denominator is sum(w y^2). A zero denominator gives -Infinity, or NaN
  when every error is 0 too.

All five come from a single grouped aggregation. Unweighted, centred sums use
Spark's numerically stable `var_pop`; weighted ones are sums around a constant
near the mean, which one small query over the labels finds first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mleval.functions.columns import NAN, NEG_INF

# Metric names of the regression family, as Spark ML's evaluator names them.
METRICS = ("rmse", "mse", "r2", "mae", "var")


def _r2(sse, sst):
    return (
        F.when((sst == 0) & (sse == 0), F.lit(NAN))
        .when(sst == 0, F.lit(NEG_INF))
        .otherwise(1.0 - sse / sst)
    )


def regression_suite(y: Column, p: Column, through_origin: bool = False) -> Column:
    """Row count and unweighted metrics of one prediction column, as a struct
    of aggregates. Many predictions can share one pass over the rows."""
    rows = F.count(F.lit(1))
    n = rows.cast("double")
    sse = F.sum((y - p) * (y - p))
    sst = F.sum(y * y) if through_origin else F.var_pop(y) * n
    return F.struct(
        rows.alias("rows"),
        n.alias("weight_sum"),
        F.sqrt(sse / n).alias("rmse"),
        (sse / n).alias("mse"),
        _r2(sse, sst).alias("r2"),
        (F.sum(F.abs(y - p)) / n).alias("mae"),
        (F.var_pop(p) + (F.avg(p) - F.avg(y)) ** 2).alias("var"),
    )


def regression_metrics(
    df: DataFrame,
    by: Sequence[str] = (),
    label: str = "label",
    prediction: str = "prediction",
    weight: str | None = None,
    through_origin: bool = False,
) -> DataFrame:
    """(by..., rows, weight_sum, rmse, mse, r2, mae, var) per group.

    Rows must already be valid (label and prediction numbers, weights >= 0).
    """
    by = list(by)
    y = F.col(label).cast("double")
    p = F.col(prediction).cast("double")
    if weight is None:
        return df.groupBy(*by).agg(regression_suite(y, p, through_origin).alias("__suite")).select(*by, "__suite.*")

    w = F.col(weight).cast("double")
    # Sums are taken around the overall mean label, which keeps their differences accurate.
    centre = F.lit(float(df.agg(F.avg(y)).first()[0] or 0.0))
    dy, dp = y - centre, p - centre
    agg = df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(w).alias("weight_sum"),
        F.sum(w * w).alias("__w2"),
        F.sum(w * (y - p) * (y - p)).alias("__sse"),
        F.sum(w * F.abs(y - p)).alias("__sae"),
        F.sum(w * dy).alias("__wy"),
        F.sum(w * dy * dy).alias("__wyy"),
        F.sum(w * dp).alias("__wp"),
        F.sum(w * dp * dp).alias("__wpp"),
        F.sum(w * y * y).alias("__syy"),
        F.min(F.when(w > 0, y)).alias("__low"),
        F.max(F.when(w > 0, y)).alias("__high"),
    ).filter(F.col("weight_sum") > 0)
    W = F.col("weight_sum")
    c = F.when(W - F.col("__w2") / W == 0, F.lit(NAN)).otherwise((W - 1.0) / (W - F.col("__w2") / W))
    ybar = F.col("__wy") / W
    spread = F.when(F.col("__low") == F.col("__high"), 0.0).otherwise(F.greatest(F.col("__wyy") - F.col("__wy") * ybar, F.lit(0.0)))
    ssp = F.greatest(F.col("__wpp") - 2.0 * ybar * F.col("__wp") + W * ybar * ybar, F.lit(0.0))
    sst = F.col("__syy") if through_origin else c * spread
    return agg.select(
        *by,
        "rows",
        "weight_sum",
        F.sqrt(F.col("__sse") / W).alias("rmse"),
        (F.col("__sse") / W).alias("mse"),
        _r2(F.col("__sse"), sst).alias("r2"),
        (F.col("__sae") / W).alias("mae"),
        (ssp / W).alias("var"),
    )
