"""Experiment tracking as Parquet tables under one shared root folder.

A run is a model fit or an evaluation; the store keeps what runs report:

* `runs`      state changes of runs (latest state per run wins on read)
* `metrics`   metric values, optionally by step
* `params`    configuration values as JSON text
* `artifacts` files of saved models, with size and checksum
* `quarantine` scored rows an evaluation rejected, with the reasons

Every write is one batch folder `<table>/batch=<id>` written in overwrite
mode, so writers never share Spark's temporary commit folder (concurrent jobs
are safe) and re-writing a batch id after a failure replaces it instead of
adding a copy. Readers reduce the appended batches: the latest state of a run,
the latest value of a param, distinct metric rows. The root comes from the
caller, from `spark.mleval.trackingRoot`, or from the cluster's shared
`spark.checkpoint.dir`; only a local-mode session without either gets a
fresh temporary folder, and a cluster never does.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from mleval.functions.keys import parse_metric_key
from mleval.operators.joins import join_on
from mleval.operators.materialize import shared_root
from mleval.sinks import compaction

RUNS_SCHEMA = (
    "run_id STRING, project STRING, name STRING, sweep_id STRING, candidate INT, fold INT, "
    "tags ARRAY<STRING>, notes STRING, status STRING, logged_at TIMESTAMP, first_logged_at TIMESTAMP"
)
METRICS_SCHEMA = (
    "run_id STRING, key STRING, norm_key STRING, prefix STRING, metric STRING, label DOUBLE, "
    "step BIGINT, value DOUBLE, logged_at TIMESTAMP"
)
PARAMS_SCHEMA = "run_id STRING, key STRING, stage_class STRING, param STRING, value_json STRING, logged_at TIMESTAMP"
ARTIFACTS_SCHEMA = (
    "run_id STRING, artifact STRING, type STRING, version INT, uri STRING, rel_path STRING, size BIGINT, "
    "sha256 STRING, logged_at TIMESTAMP"
)
SCHEMAS = {"runs": RUNS_SCHEMA, "metrics": METRICS_SCHEMA, "params": PARAMS_SCHEMA, "artifacts": ARTIFACTS_SCHEMA}

FINAL_STATUSES = ("finished", "failed", "crashed")


def resolve_root(spark: SparkSession, root: str | None = None) -> str:
    """The shared folder that holds the tracking tables."""
    if root:
        return root.rstrip("/")
    configured = spark.conf.get("spark.mleval.trackingRoot", None)
    if configured:
        return configured.rstrip("/")
    return f"{shared_root(spark)}/mleval-tracking"


def new_batch_id() -> str:
    return uuid.uuid4().hex[:16]


def _stamp(logged_at) -> Column:
    return F.current_timestamp() if logged_at is None else F.lit(logged_at).cast("timestamp")


class TrackingStore:
    """Append-only tracking tables with reduce-on-read views."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = resolve_root(spark, root)
        self.written: dict[str, set[str]] = {}  # batches of this store object by table

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    # -- raw batches -------------------------------------------------------
    def append(self, table: str, df: DataFrame, batch_id: str | None = None) -> str:
        """Write one batch of rows; returns the batch folder."""
        batch_id = batch_id or new_batch_id()
        target = self.path(table, f"batch={batch_id}")
        if "run_id" in df.columns:
            # Rows of a run sit together inside each file, so the per-file
            # min/max statistics let run_id filters skip row groups.
            df = df.sortWithinPartitions("run_id")
        df.write.mode("overwrite").parquet(target)
        self.written.setdefault(table, set()).add(f"batch={batch_id}")
        return target

    def compact(self, table: str) -> int:
        """Bring a table of many small batches into few files while others write
        and read; batches that this object wrote are removed then. Returns the
        number of files."""
        return compaction.compact(self.spark, self.path(table), self.written.setdefault(table, set()))

    def footprint(self, table: str) -> DataFrame:
        """What a table holds of each run: rows, first and last log time, and the
        number of data files that a reader of the table opens."""
        rows = self.read(table)
        held = rows.groupBy("run_id").agg(F.count("*").alias("rows"), F.min("logged_at").alias("first_logged_at"), F.max("logged_at").alias("last_logged_at"))
        return held.select(F.lit(table).alias("table"), "*", F.lit(len(rows.inputFiles())).cast("long").alias("files"))

    def read(self, table: str) -> DataFrame:
        """All rows of a table (empty with its schema when nothing was written)."""
        schema = SCHEMAS.get(table)
        try:
            folders = compaction.current_folders(self.spark, self.path(table))
            if folders is None:
                df = self.spark.read.option("basePath", self.path(table)).parquet(self.path(table, "batch=*"))
            else:
                df = self.spark.read.parquet(*folders)
            return df.drop("batch") if schema is None else df.select(*[c.strip().split(" ")[0] for c in schema.split(", ") if c])
        except AnalysisException:
            if schema is None:
                raise
            return self.spark.createDataFrame([], schema)

    def unseen(self, table: str, rows: DataFrame) -> DataFrame:
        """The rows that a table does not hold yet, each once. Appending them
        makes a repeated load add nothing."""
        rows = rows.distinct()
        # only stored rows of the incoming runs can match, so the wide comparison reads no others
        stored = self.read(table).select(*rows.columns).join(rows.select("run_id").distinct(), "run_id", "left_semi")
        return join_on(rows, stored.distinct(), rows.columns, "left_anti")

    def append_many(self, writes: list[tuple[str, DataFrame]], batch_id: str | None = None) -> list[str]:
        """Write several independent batches at once: each is its own Spark
        job, submitted from its own driver thread so they run concurrently."""
        from concurrent.futures import ThreadPoolExecutor

        from pyspark import inheritable_thread_target

        batch_id = batch_id or new_batch_id()
        with ThreadPoolExecutor(max_workers=max(1, len(writes))) as pool:
            futures = [pool.submit(inheritable_thread_target(self.spark)(self.append), table, df, batch_id) for table, df in writes]
            return [f.result() for f in futures]

    # -- typed rows --------------------------------------------------------
    @staticmethod
    def metric_rows(rows: DataFrame, logged_at=None) -> DataFrame:
        """run_id, key, value (and optional step) as metrics-table rows."""
        if "step" not in rows.columns:
            rows = rows.withColumn("step", F.lit(None).cast("long"))
        parsed = parse_metric_key(F.col("key"))
        return rows.select(
            F.col("run_id").cast("string"),
            F.col("key").cast("string"),
            parsed["norm_key"].alias("norm_key"),
            parsed["prefix"].alias("prefix"),
            parsed["metric"].alias("metric"),
            parsed["label"].alias("label"),
            F.col("step").cast("long"),
            F.col("value").cast("double"),
            _stamp(logged_at).alias("logged_at"),
        )

    @staticmethod
    def param_rows(rows: DataFrame, logged_at=None) -> DataFrame:
        """run_id, key, value_json as params-table rows."""
        return rows.select(
            F.col("run_id").cast("string"),
            F.col("key").cast("string"),
            F.substring_index("key", ".", 1).alias("stage_class"),
            F.expr("substr(key, instr(key, '.') + 1)").alias("param"),
            F.col("value_json").cast("string"),
            _stamp(logged_at).alias("logged_at"),
        )

    @staticmethod
    def run_rows(rows: DataFrame, logged_at=None) -> DataFrame:
        """Any subset of the runs columns (run_id and status required) as runs-table rows."""
        cols = []
        for spec in RUNS_SCHEMA.split(", "):
            name, typ = spec.split(" ", 1)
            if name == "logged_at":
                value = F.col("logged_at") if "logged_at" in rows.columns else _stamp(logged_at)
            elif name in rows.columns:
                value = F.col(name)
            else:
                value = F.lit(None)
            cols.append(value.cast(typ).alias(name))
        return rows.select(*cols)

    # -- typed writers -----------------------------------------------------
    def log_metrics(self, rows: DataFrame, logged_at=None, batch_id: str | None = None) -> str:
        """rows: run_id, key, value and optionally step. Keys are parsed into
        prefix, metric and label, and normalised (labels written as doubles)."""
        return self.append("metrics", self.metric_rows(rows, logged_at), batch_id)

    def log_params(self, rows: DataFrame, logged_at=None, batch_id: str | None = None) -> str:
        """rows: run_id, key ('<StageClass>.<param>'), value_json."""
        return self.append("params", self.param_rows(rows, logged_at), batch_id)

    def log_runs(self, rows: DataFrame, logged_at=None, batch_id: str | None = None) -> str:
        """rows: any subset of the runs columns; run_id and status required."""
        return self.append("runs", self.run_rows(rows, logged_at), batch_id)

    def log_artifacts(self, rows: DataFrame, logged_at=None, batch_id: str | None = None) -> str:
        cols = []
        for spec in ARTIFACTS_SCHEMA.split(", "):
            name, typ = spec.split(" ", 1)
            if name == "logged_at":
                value = F.col("logged_at") if "logged_at" in rows.columns else _stamp(logged_at)
            else:
                value = F.col(name) if name in rows.columns else F.lit(None)
            cols.append(value.cast(typ).alias(name))
        return self.append("artifacts", rows.select(*cols), batch_id)

    def quarantine(self, rejected: DataFrame, batch_id: str | None = None) -> str:
        """Store rejected rows with their reasons, grouped by source table."""
        batch_id = batch_id or new_batch_id()
        target = self.path("quarantine", f"batch={batch_id}")
        rejected.withColumn("quarantined_at", F.current_timestamp()).write.mode("overwrite").parquet(target)
        return target

    # -- reduced views -----------------------------------------------------
    # Each view takes an optional filter that is applied to the raw batches
    # before any reduction, so it reaches the Parquet scan (pushed-down
    # predicates, row-group pruning) and only the matching runs are reduced.
    # Filter on run-level columns (run_id, sweep_id): every row of a run carries them.
    def metrics(self, where: Column | None = None) -> DataFrame:
        rows = self.read("metrics")
        return (rows if where is None else rows.filter(where)).distinct()

    def runs(self, where: Column | None = None) -> DataFrame:
        from mleval.operators.latest import latest_run_state

        rows = self.read("runs")
        return latest_run_state(rows if where is None else rows.filter(where))

    def params(self, where: Column | None = None) -> DataFrame:
        from mleval.operators.latest import latest_param_values

        rows = self.read("params")
        return latest_param_values(rows if where is None else rows.filter(where))

    def runs_with_tag(self, tag: str) -> DataFrame:
        return self.runs().filter(F.array_contains(F.coalesce("tags", F.array().cast("array<string>")), tag))


def settings_rows(runs: DataFrame, settings: Iterable[tuple[str, str]]) -> DataFrame:
    """One params row per (run, setting): the fixed settings list is expanded
    per run with `explode`, not joined."""
    pairs = F.array(*[F.struct(F.lit(k).alias("key"), F.lit(v).alias("value_json")) for k, v in settings])
    return runs.select("run_id", F.explode(pairs).alias("__s")).select("run_id", "__s.key", "__s.value_json")
