"""Running totals in descending score order, safe against hot groups.

Threshold metrics (ROC and PR curves, their areas, binned areas) need, for
every distinct score of a group, the totals over all scores at or above it.
The obvious `sum().over(Window.partitionBy(group).orderBy(score))` sends every
distinct score of a group to one task, so one model run holding a third of the
data would run on a single core and may not fit in its memory.

Instead the scores are dealt out by range of (group, score), so a large group
spreads over many partitions, and every partition holds a stretch of
consecutive scores. The totals of the stretches give the offset of each one;
inside a stretch a window adds the scores up. Stretches get smaller with more
shuffle partitions, whatever the data size or skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mleval.operators.joins import join_on
from mleval.operators.materialize import materialize


def running_totals_desc(df: DataFrame, by: Sequence[str], score: str, values: Sequence[str]) -> DataFrame:
    """Add `cum_<v>` (sum of v over rows of the group with score >= this row's)
    and `tot_<v>` (sum of v over the group) for each value column.

    `df` must hold at most one row per (by, score); aggregate ties first.
    Scores must not be null or NaN. The dealt rows are written once, because
    the borders of the stretches come from a sample and must not change
    between the branches that read them.
    """
    by, values = list(by), list(values)
    dealt = df.repartitionByRange(*by, F.col(score).desc()).withColumn("__stretch", F.spark_partition_id())
    rows = materialize(dealt)

    group = Window.partitionBy(*by)
    earlier = group.orderBy("__stretch").rowsBetween(Window.unboundedPreceding, -1)
    stretches = rows.groupBy(*by, "__stretch").agg(*[F.sum(v).alias(v) for v in values])
    stretches = stretches.select(
        *by,
        "__stretch",
        *[F.coalesce(F.sum(v).over(earlier), F.lit(0)).alias(f"__before_{v}") for v in values],
        *[F.sum(v).over(group).alias(f"tot_{v}") for v in values],
    )

    inner = Window.partitionBy(*by, "__stretch").orderBy(F.col(score).desc()).rowsBetween(Window.unboundedPreceding, 0)
    return join_on(rows, stretches, [*by, "__stretch"]).select(
        *df.columns,
        *[(F.col(f"__before_{v}") + F.sum(v).over(inner)).alias(f"cum_{v}") for v in values],
        *[F.col(f"tot_{v}") for v in values],
    )


def latest_before(events: DataFrame, marked: DataFrame, by: Sequence[str], at: str) -> DataFrame:
    """Join every event with the last marked row of its group that is strictly
    earlier: an as-of join, with null columns where there is none.

    `marked` has one row per (by, at), and its other columns are added. Earlier
    marked rows are counted with running totals, so that the pair is found by an
    equal number, and a group with most of the events spreads over many tasks."""
    by = list(by)
    times = events.select(*by, at, F.lit(0).cast("long").alias("__marks"))
    times = times.unionByName(marked.select(*by, at, F.lit(1).cast("long").alias("__marks")))
    times = running_totals_desc(times.groupBy(*by, at).agg(F.max("__marks").alias("__marks")), by, at, ["__marks"])
    times = times.select(*by, at, "__marks", (F.col("tot___marks") - F.col("cum___marks")).alias("__earlier"))
    numbered = join_on(marked, times.filter("__marks = 1").drop("__marks"), [*by, at]).withColumn("__earlier", F.col("__earlier") + 1)
    return join_on(join_on(events, times.drop("__marks"), [*by, at]), numbered.drop(at), [*by, "__earlier"], "left").drop("__earlier")
