"""Boosting jobs: learning curves from callback logs and from fitted models.

`boosting_curve_log` and `boosting_summary_log` read what a training
callback sent (boost_log, one record per round replaying the whole history)
and store one metric row per (run, split, metric, step) plus end-of-training
summaries. `gbt_boosting_curve_fit` and `gbt_custom_metric_curve` fit Spark's
gradient-boosted trees on train_rows and trace the loss and the regression
suite for every round on the training and hold-out parts.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mleval.operators.boosting import curve_from_model, curve_from_records, curve_summary
from mleval.operators.materialize import materialize
from mleval.plans.selection import data_fingerprint, derived_id, usable_rows
from mleval.sinks.store import TrackingStore, new_batch_id
from mleval.sources.tables import read_table


def boosting_curve_log(spark: SparkSession, data_dir: str, tracking_root: str | None = None) -> DataFrame:
    """One value per (run, split, metric, round) from replayed callback
    histories, appended to the metrics table as step series `<split>/<metric>`.
    Logging the same records again replaces the series."""
    store = TrackingStore(spark, tracking_root)
    records = read_table(spark, data_dir, "boost_log")
    curve = curve_from_records(records)
    target = store.path("boosting_curves", f"batch={new_batch_id()}")
    curve.write.mode("overwrite").parquet(target)
    written = spark.read.parquet(target)
    store.log_metrics(
        written.select("run_id", F.concat_ws("/", "split", "metric").alias("key"), "step", "value"),
        batch_id=derived_id("boosting-curve", data_dir, data_fingerprint(records)),
    )
    return written


def boosting_summary_log(spark: SparkSession, data_dir: str, tracking_root: str | None = None) -> DataFrame:
    """Rounds completed, last value, best round and best value per (run,
    split, metric), recorded as summary metrics of each run. Logging the same
    records again replaces them."""
    store = TrackingStore(spark, tracking_root)
    records = read_table(spark, data_dir, "boost_log")
    summary = curve_summary(curve_from_records(records))
    target = store.path("boosting_summaries", f"batch={new_batch_id()}")
    summary.write.mode("overwrite").parquet(target)
    written = spark.read.parquet(target)
    fields = ["rounds", "last_value", "best_step", "best_value"]
    entries = F.array(
        *[F.struct(F.concat(F.col("split"), F.lit("/"), F.col("metric"), F.lit(f".{f}")).alias("key"), F.col(f).cast("double").alias("value")) for f in fields]
    )
    rows = written.select("run_id", F.explode(entries).alias("__e")).select("run_id", "__e.key", "__e.value")
    rounds = written.groupBy("run_id").agg(F.max("rounds").cast("double").alias("value")).select(
        "run_id", F.lit("num_boosted_rounds").alias("key"), "value"
    )
    store.log_metrics(rows.unionByName(rounds), batch_id=derived_id("boosting-summary", data_dir, data_fingerprint(records)))
    return written


# ---------------------------------------------------------------------------
# Fitted gradient-boosted trees
# ---------------------------------------------------------------------------


def _gbt_parts(spark: SparkSession, data_dir: str, max_iter: int, holdout_fold: int = 0):
    raw = read_table(spark, data_dir, "train_rows")
    rows = materialize(usable_rows(raw, columns=("row_id", "x", "z", "label", "fold"), require=("x", "z", "label")))
    rows = VectorAssembler(inputCols=["x", "z"], outputCol="features").transform(rows)
    train = rows.filter(F.col("fold") != holdout_fold)
    valid = rows.filter(F.col("fold") == holdout_fold)
    model = GBTRegressor(featuresCol="features", labelCol="label", maxIter=max_iter, maxDepth=3, seed=42).fit(train)
    return model, train, valid


def gbt_boosting_curve_fit(
    spark: SparkSession, data_dir: str, tracking_root: str | None = None, max_iter: int = 20, holdout_fold: int = 0
) -> DataFrame:
    """Fit GBT on the training folds of train_rows and record, per round, the
    training loss and the regression suite on the training and hold-out parts.

    Columns: split, step, rows, loss, rmse, mse, r2, mae, var."""
    store = TrackingStore(spark, tracking_root)
    model, train, valid = _gbt_parts(spark, data_dir, max_iter, holdout_fold)
    curve = curve_from_model(model, {"train": train, "validation": valid})
    losses = []
    for split, part in (("train", train), ("validation", valid)):
        for step, loss in enumerate(model.evaluateEachIteration(part, "squared")):
            losses.append((split, step, float(loss)))
    loss_df = spark.createDataFrame(losses, "split STRING, step BIGINT, loss DOUBLE")
    out = curve.join(F.broadcast(loss_df), ["split", "step"], "left").select(
        "split", "step", "rows", "loss", "rmse", "mse", "r2", "mae", "var"
    )
    target = store.path("boosting_fits", f"batch={new_batch_id()}")
    out.write.mode("overwrite").parquet(target)
    written = spark.read.parquet(target)
    run_id = derived_id("gbt", data_dir, max_iter, holdout_fold)
    metrics = ["loss", "rmse", "mse", "r2", "mae", "var"]
    entries = F.array(*[F.struct(F.concat(F.col("split"), F.lit(f"/{m}")).alias("key"), F.col(m).alias("value")) for m in metrics])
    store.log_metrics(written.select(F.lit(run_id).alias("run_id"), "step", F.explode(entries).alias("__e")).select("run_id", "__e.key", "step", "__e.value"))
    store.log_runs(spark.createDataFrame([(run_id, "gbt-curves", f"GBTRegressor-{max_iter}", "finished")], "run_id STRING, project STRING, name STRING, status STRING"))
    return written


def gbt_custom_metric_curve(spark: SparkSession, data_dir: str, max_iter: int = 20, holdout_fold: int = 0) -> DataFrame:
    """Per-round hold-out curve of suite metrics other than the training
    loss (mae, r2, rmse, var) for a GBT model fit on the other folds."""
    model, _, valid = _gbt_parts(spark, data_dir, max_iter, holdout_fold)
    curve = curve_from_model(model, {"validation": valid})
    return curve.select("step", "rows", "mae", "r2", "rmse", "var")
