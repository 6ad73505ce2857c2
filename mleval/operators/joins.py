"""Joins on grouping keys that may be null, and tasks of a bounded size.

Group keys such as a channel segment may be null, and a null segment is a
group of its own. A plain equi-join drops such rows, so keys are matched with
the null-safe `<=>` operator, which Spark still plans as a hash or sort-merge
equi-join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

#: About so many narrow rows reach one task.
TASK_ROWS = 500_000


def join_on(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on `keys` treating null as a value; keeps one copy of each key."""
    keys = list(keys)
    if not keys:
        raise ValueError("join_on needs at least one key")
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"__right_{k}")
    cond = [left[k].eqNullSafe(renamed[f"__right_{k}"]) for k in keys]
    out = left.join(renamed, cond, how)
    if how in ("right", "right_outer", "full", "outer", "full_outer"):
        from pyspark.sql import functions as F

        for k in keys:
            out = out.withColumn(k, F.coalesce(left[k], renamed[f"__right_{k}"]))
    return out.drop(*[f"__right_{k}" for k in keys])


def dealt(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """Deal `df` out by `keys` to as many tasks as a table of `rows` rows needs.

    Spark sizes the tasks after a shuffle by compressed bytes. Narrow rows of
    numbers shrink so much that one task may get many millions of them, which
    take far more memory once they are sorted or grouped."""
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, 1 + rows // TASK_ROWS)
    return df.repartition(tasks, *keys)
