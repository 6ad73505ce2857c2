"""Current state from append-only tracking logs.

Clients append a row per state change, config upload or metric value; later
rows supersede earlier ones and rows may arrive late or twice. The current
view is a grouped `max` over a struct whose leading fields are the ordering
(time first, then tie-breakers) and whose trailing fields are the payload, so
the reduction is deterministic, independent of row order, and runs with
map-side partial aggregation: a run with millions of log rows never lands on
one task, and re-merging rows already merged changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FINAL_STATUSES = ("finished", "failed", "crashed")
RUN_FIELDS = ("project", "name", "sweep_id", "candidate", "fold", "tags", "notes", "status")


def is_final(status: Column) -> Column:
    return F.coalesce(status.isin(*FINAL_STATUSES), F.lit(False))


def latest_run_state(run_log: DataFrame) -> DataFrame:
    """One row per run_id: the row with the greatest logged_at; among rows tied
    there a final status beats running, then the greatest status text, then
    any one of them (the greatest remaining payload, deterministically).

    Columns: run_id, project, name, sweep_id, candidate, fold, tags, notes,
    status, first_logged_at, last_logged_at.
    """
    state = F.struct(
        F.col("logged_at").alias("t"),
        is_final(F.col("status")).alias("final"),
        F.col("status").alias("s"),
        *[F.col(c).alias(f"p_{c}") for c in RUN_FIELDS],
    )
    first = F.col("logged_at")
    if "first_logged_at" in run_log.columns:
        first = F.coalesce(F.col("first_logged_at"), first)
    agg = run_log.groupBy("run_id").agg(
        F.max(state).alias("__st"),
        F.min(first).alias("first_logged_at"),
        F.max("logged_at").alias("last_logged_at"),
    )
    return agg.select(
        "run_id",
        *[F.col(f"__st.p_{c}").alias(c) for c in RUN_FIELDS],
        "first_logged_at",
        "last_logged_at",
    )


def cv_runs(latest: DataFrame) -> DataFrame:
    """Cross-validation runs: latest state has sweep_id, candidate and fold."""
    return latest.filter(F.col("sweep_id").isNotNull() & F.col("candidate").isNotNull() & F.col("fold").isNotNull())


def has_tag(tags: Column, tag: str) -> Column:
    """Exact text match of one tag; null or empty tag lists never match."""
    return F.coalesce(F.array_contains(tags, F.lit(tag)), F.lit(False))


def latest_param_values(param_log: DataFrame) -> DataFrame:
    """One row per (run_id, key): the non-null value_json with the greatest
    logged_at (ties: greatest text) and its time; when every value is null,
    value_json is null and logged_at the key's greatest logged_at.

    Columns: run_id, key, stage_class, param, value_json, logged_at.
    """
    pick = F.when(F.col("value_json").isNotNull(), F.struct(F.col("logged_at").alias("t"), F.col("value_json").alias("v")))
    agg = param_log.groupBy("run_id", "key").agg(F.max(pick).alias("__p"), F.max("logged_at").alias("__t"))
    return agg.select(
        "run_id",
        "key",
        F.substring_index("key", ".", 1).alias("stage_class"),
        F.col("key").substr(F.instr("key", ".") + 1, F.length("key")).alias("param"),
        F.col("__p.v").alias("value_json"),
        F.coalesce(F.col("__p.t"), F.col("__t")).alias("logged_at"),
    )


def latest_metric_value(metric_log: DataFrame, keys: list[str] | None = None, skip_nan: bool = False) -> DataFrame:
    """One row per (run_id, key): value of the row with the greatest logged_at,
    ties going to the largest value (NaN sorts above every number, null
    below). With skip_nan, NaN and null values are ignored.

    Columns: run_id, key, value, logged_at.
    """
    rows = metric_log
    if keys is not None:
        rows = rows.filter(F.col("key").isin(*keys))
    if skip_nan:
        rows = rows.filter(F.col("value").isNotNull() & ~F.isnan("value"))
    pick = F.struct(F.col("logged_at").alias("t"), F.col("value").alias("v"))
    agg = rows.groupBy("run_id", "key").agg(F.max(pick).alias("__m"))
    return agg.select("run_id", "key", F.col("__m.v").alias("value"), F.col("__m.t").alias("logged_at"))


def metrics_wide(metric_log: DataFrame, columns: dict[str, str]) -> DataFrame:
    """One row per run that logged any of the keys, one column per key
    (`columns` maps key -> column name) holding the value with the greatest
    logged_at, ties to the largest value; null where a key was not logged.
    A single grouped aggregation with conditional maxima, no pivot pass."""
    rows = metric_log.filter(F.col("key").isin(*columns))
    pick = lambda key: F.max(F.when(F.col("key") == key, F.struct(F.col("logged_at").alias("t"), F.col("value").alias("v"))))
    agg = rows.groupBy("run_id").agg(*[pick(k).alias(f"__{i}") for i, k in enumerate(columns)])
    return agg.select("run_id", *[F.col(f"__{i}.v").alias(name) for i, name in enumerate(columns.values())])
