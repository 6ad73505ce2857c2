"""Structured Streaming jobs over the tracking logs and scored tables.

Each job reads a table as an unbounded file stream (oldest files first, up to
`FILES_PER_BATCH` files per micro-batch), keeps its progress in a checkpoint under the tracking
root, and writes every micro-batch into its own folder named after the epoch.
A replayed epoch after a failure overwrites its own folder, so the sinks are
exactly-once; restarting from the checkpoint continues where the last run
stopped. Jobs run with `availableNow` and return the resulting table.

* metric_stream_ingest: re-sent metric rows are dropped across batches by
  streaming de-duplication (state keyed by the whole row, no time limit, so
  late rows are never dropped), keys are parsed, rows appended to `metrics`.
* run_status_stream_upsert: each batch upserts its rows' latest state per run
  into the store's `runs` table; the runs view reduces all batches with the
  same latest-state rule, so a late row older than the stored state never wins.
* regression_metrics_stream / binary_auc_stream: ids delivered twice are
  dropped across batches, running sums per run (or per run and score) are
  streaming aggregates in update mode; the final metrics are computed from
  the maintained totals and equal the batch metrics over all rows.

Streaming state lives in the RocksDB state store, which spills to local disk
and checkpoints to the shared folder, so de-duplication state larger than
executor memory is fine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from mleval.functions.columns import is_number
from mleval.operators.binary import areas_from_curve, threshold_curve
from mleval.operators.latest import latest_run_state
from mleval.plans.logs import RUN_COLUMNS, parsed_metric_rows
from mleval.plans.selection import derived_id
from mleval.sinks.store import TrackingStore
from mleval.sources.tables import table_path

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
# Every job's result is independent of how files are grouped into micro-batches
# (de-duplication and latest-state rules are order-free), so batches can be large.
FILES_PER_BATCH = 32
STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """`<data_dir>/<name>.parquet` as a file stream, oldest files first.

    The table may be one Parquet file or a folder of part files that grows
    as new files land; the schema is taken from the files present now."""
    path = table_path(data_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir.rstrip("/"))


def _job_dir(store: TrackingStore, job: str, data_dir: str) -> str:
    return store.path("streams", f"{job}-{derived_id(job, data_dir)}")


def _run(spark: SparkSession, df: DataFrame, mode: str, handler, checkpoint: str) -> None:
    previous = spark.conf.get(STATE_STORE_CONF, None)
    spark.conf.set(STATE_STORE_CONF, ROCKSDB)
    try:
        query = (
            df.writeStream.outputMode(mode)
            .foreachBatch(handler)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
    finally:
        if previous is None:
            spark.conf.unset(STATE_STORE_CONF)
        else:
            spark.conf.set(STATE_STORE_CONF, previous)
    query.awaitTermination()


def _read_batches(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """All `batch=<id>` folders under `folder`, with `batch` as a column."""
    try:
        return spark.read.option("basePath", folder).parquet(f"{folder}/batch=*")
    except AnalysisException:
        return spark.createDataFrame([], schema)


def metric_stream_ingest(spark: SparkSession, data_dir: str, tracking_root: str | None = None) -> DataFrame:
    """Ingest metric_log as a stream into the metrics table: re-sent rows are
    dropped across batches, keys parsed; resumes from its checkpoint."""
    store = TrackingStore(spark, tracking_root)
    job = _job_dir(store, "metric_stream_ingest", data_dir)
    source = stream_table(spark, data_dir, "metric_log").dropDuplicates()
    tag = job.rsplit("/", 1)[-1]

    def handle(batch: DataFrame, epoch: int) -> None:
        parsed_metric_rows(batch).write.mode("overwrite").parquet(store.path("metrics", f"batch=stream-{tag}-{epoch}"))

    _run(spark, source, "append", handle, f"{job}/checkpoint")
    rows = _read_batches(spark, store.path("metrics"), "run_id STRING, batch STRING")
    return rows.filter(F.col("batch").startswith(f"stream-{tag}-")).drop("batch")


def run_status_stream_upsert(spark: SparkSession, data_dir: str, tracking_root: str | None = None) -> DataFrame:
    """Maintain the runs table from run_log read as a stream: each micro-batch
    upserts the latest state of its runs into the store's runs table; the
    table's view keeps, per run, the latest state over everything merged, so
    a late row older than the stored state never wins."""
    store = TrackingStore(spark, tracking_root)
    job = _job_dir(store, "run_status_stream_upsert", data_dir)
    tag = job.rsplit("/", 1)[-1]
    source = stream_table(spark, data_dir, "run_log")

    def handle(batch: DataFrame, epoch: int) -> None:
        reduced = latest_run_state(batch).withColumnRenamed("last_logged_at", "logged_at")
        store.append("runs", store.run_rows(reduced), f"stream-{tag}-{epoch}")

    _run(spark, source, "append", handle, f"{job}/checkpoint")
    rows = _read_batches(spark, store.path("runs"), "run_id STRING, batch STRING")
    merged = latest_run_state(rows.filter(F.col("batch").startswith(f"stream-{tag}-")))
    return merged.select(*RUN_COLUMNS)


def regression_metrics_stream(spark: SparkSession, data_dir: str, tracking_root: str | None = None) -> DataFrame:
    """Running rows, rmse, mse and mae per run over reg_scores read as a
    stream, each pred_id counted once across batches."""
    store = TrackingStore(spark, tracking_root)
    job = _job_dir(store, "regression_metrics_stream", data_dir)
    sink = f"{job}/totals"
    source = stream_table(spark, data_dir, "reg_scores")
    valid = source.filter(is_number("label") & is_number("prediction")).select("pred_id", "run_id", "label", "prediction")
    err = F.col("label") - F.col("prediction")
    totals = valid.dropDuplicates(["pred_id"]).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(err * err).alias("sse"), F.sum(F.abs(err)).alias("sae")
    )

    def handle(batch: DataFrame, epoch: int) -> None:
        batch.withColumn("epoch", F.lit(epoch).cast("long")).write.mode("overwrite").parquet(f"{sink}/batch={epoch}")

    _run(spark, totals, "update", handle, f"{job}/checkpoint")
    rows = _read_batches(spark, sink, "run_id STRING, rows BIGINT, sse DOUBLE, sae DOUBLE, epoch BIGINT")
    latest = rows.groupBy("run_id").agg(F.max(F.struct("epoch", "rows", "sse", "sae")).alias("__t"))
    n = F.col("__t.rows").cast("double")
    return latest.select(
        "run_id",
        F.col("__t.rows").alias("rows"),
        F.sqrt(F.col("__t.sse") / n).alias("rmse"),
        (F.col("__t.sse") / n).alias("mse"),
        (F.col("__t.sae") / n).alias("mae"),
    )


def binary_auc_stream(spark: SparkSession, data_dir: str, tracking_root: str | None = None) -> DataFrame:
    """Exact ROC and PR areas per run over bin_scores read as a stream: the
    positive and negative counts per (run, distinct score) are maintained as
    streaming state, each score_id counted once across batches."""
    store = TrackingStore(spark, tracking_root)
    job = _job_dir(store, "binary_auc_stream", data_dir)
    sink = f"{job}/score_counts"
    source = stream_table(spark, data_dir, "bin_scores")
    valid = source.filter(F.col("label").isNotNull() & is_number("score")).select("score_id", "run_id", "label", "score")
    positive = F.col("label") > 0.5
    counts = valid.dropDuplicates(["score_id"]).groupBy("run_id", "score").agg(
        F.sum(F.when(positive, 1.0).otherwise(0.0)).alias("pos"),
        F.sum(F.when(positive, 0.0).otherwise(1.0)).alias("neg"),
        F.count(F.lit(1)).alias("n"),
    )

    def handle(batch: DataFrame, epoch: int) -> None:
        batch.withColumn("epoch", F.lit(epoch).cast("long")).write.mode("overwrite").parquet(f"{sink}/batch={epoch}")

    _run(spark, counts, "update", handle, f"{job}/checkpoint")
    rows = _read_batches(spark, sink, "run_id STRING, score DOUBLE, pos DOUBLE, neg DOUBLE, n BIGINT, epoch BIGINT")
    latest = rows.groupBy("run_id", "score").agg(F.max(F.struct("epoch", "pos", "neg", "n")).alias("__c"))
    latest = latest.select("run_id", "score", "__c.pos", "__c.neg", "__c.n")
    areas = areas_from_curve(threshold_curve(latest, ["run_id"]), ["run_id"])
    return areas.select("run_id", "rows", "area_under_roc", "area_under_pr")
