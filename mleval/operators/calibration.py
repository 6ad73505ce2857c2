"""Calibration maps: from model scores to probabilities.

Of all functions that never fall as the score rises, the calibration map is the
one with the least squared error against the observed labels. It is a staircase,
and the value of a step is the share of positives among its rows. The steps are
found by pooling: wherever the share does not rise from one block of scores to
the next, the two become one block. The order of pooling does not matter, so it
happens in stretches of neighbouring scores first. Only the blocks left there, far
fewer than scores, are pooled again across neighbouring stretches, until each group
has its map. A model run with most of the rows thus spreads over many tasks.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mleval.operators.joins import join_on
from mleval.operators.materialize import materialize
from mleval.operators.prefix import running_totals_desc

# functions that run in Python workers travel with the plan, so executors need no copy of this package
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: So many neighbouring stretches are pooled by one task.
NEIGHBOURS = 32
BLOCK = {"first_score": pa.float64(), "last_score": pa.float64(), "rows": pa.int64(), "positives": pa.int64()}


def add_block(steps: list[tuple], first: float, last: float, rows: int, positives: int) -> None:
    """Put the next higher block on a staircase, pooled with the steps below it
    whose share of positives is not smaller. Shares compare as whole numbers."""
    while steps and steps[-1][3] * rows >= positives * steps[-1][2]:
        first, _, more, more_positives = steps.pop()
        rows, positives = rows + more, positives + more_positives
    steps.append((first, last, rows, positives))


def _pool(keys: int):
    """Staircase of every group in rows sorted by group and score. The first
    `keys` columns name the group; `stretch` tells the task that pooled it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        group, steps, schema = None, [], None

        def staircase() -> pa.RecordBatch:
            named = [pa.array([value] * len(steps), schema.field(i).type) for i, value in enumerate(group)]
            blocks = [pa.array(column, kind) for column, kind in zip(zip(*steps), BLOCK.values())]
            return pa.RecordBatch.from_arrays([*named, pa.array([task] * len(steps), pa.int32()), *blocks], names=[*schema.names[:keys], "stretch", *BLOCK])

        for batch in batches:
            schema = batch.schema
            for *own, first, last, rows, positives in zip(*(column.to_pylist() for column in batch.columns)):
                if own != group:
                    if steps:
                        yield staircase()
                    group, steps = own, []
                add_block(steps, first, last, rows, positives)
        if steps:
            yield staircase()

    return run


def fit_calibration(counts: DataFrame, by: Sequence[str], score: str = "score") -> DataFrame:
    """Calibration map of each group from its distinct scores.

    `counts` has one row per (by, score), no null or NaN scores, with `rows` and
    `positives`. Returns one row per step: by..., `step` (from 1 by rising score),
    `first_score`, `last_score`, `rows`, `positives` and `calibrated`."""
    by = list(by)
    kinds = dict(counts.dtypes)
    schema = ", ".join(f"`{c}` {kinds[c]}" for c in by) + ", stretch int, first_score double, last_score double, rows long, positives long"
    blocks = counts.select(*by, F.col(score).cast("double").alias("first_score"), F.col(score).cast("double").alias("last_score"), "rows", "positives")
    dealt = blocks.repartitionByRange(*by, "first_score").sortWithinPartitions(*by, "first_score")
    pooled = materialize(dealt.mapInArrow(_pool(len(by)), schema), "calibration")
    last = pooled.agg(F.max("stretch")).first()[0] or 0
    while last:
        # neighbouring stretches meet in one task
        near = pooled.withColumn("stretch", F.expr(f"int(stretch div {NEIGHBOURS})"))
        near = near.repartition(*by, "stretch").sortWithinPartitions(*by, "stretch", "first_score")
        groups = near.select(*by, F.col("stretch").alias("near"), *BLOCK).mapInArrow(_pool(len(by) + 1), schema.replace("stretch int", "near int, stretch int"))
        pooled = materialize(groups.withColumn("stretch", F.col("near")).drop("near"), "calibration")
        last //= NEIGHBOURS
    step = F.row_number().over(Window.partitionBy(*by).orderBy("first_score"))
    return pooled.select(*by, step.alias("step"), *BLOCK, (F.col("positives") / F.col("rows")).alias("calibrated"))


def calibrate(scored: DataFrame, steps: DataFrame, by: Sequence[str], score: str = "score") -> DataFrame:
    """Add `calibrated` to rows with scores: the value of the highest step of
    their group that starts at or below the score, or the lowest step for scores
    below all. Rows of groups without a map, and null or NaN scores, get null.

    The steps below a score are counted with running totals, which finds the
    step by an equal number instead of a comparison of ranges."""
    by = list(by)
    value = F.col(score).cast("double")
    points = scored.filter(value.isNotNull() & ~F.isnan(value)).select(*by, value.alias("__score"), F.lit(0).cast("long").alias("__starts"))
    starts = steps.select(*by, F.col("first_score").alias("__score"), F.lit(1).cast("long").alias("__starts"))
    places = points.unionByName(starts).groupBy(*by, "__score").agg(F.max("__starts").alias("__starts"))
    places = running_totals_desc(places, by, "__score", ["__starts"])
    below = F.greatest(F.lit(1).cast("long"), F.col("tot___starts") - F.col("cum___starts") + F.col("__starts"))
    places = join_on(places.select(*by, "__score", below.cast("int").alias("step")), steps.select(*by, "step", "calibrated"), [*by, "step"])
    found = join_on(scored.withColumn("__score", value), places.drop("step"), [*by, "__score"], "left")
    return found.drop("__score")
