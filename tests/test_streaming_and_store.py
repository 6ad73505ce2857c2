"""Streaming jobs survive a stop and restart, with input arriving in several
files; tracking tables round-trip and merge idempotently."""

from __future__ import annotations

import datetime as dt
import math
import os
import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from mleval.operators import binary, regression
from mleval.plans import logs, scored
from mleval.sinks.store import TrackingStore
from mleval.streaming import jobs


def split_table(spark, src_dir: str, dst_dir: Path, name: str, parts: int, keep: int):
    """Write `name` as `parts` files ordered by time; copy only the first `keep`
    into the folder the stream reads (the rest arrive later)."""
    df = spark.read.parquet(f"{src_dir}/{name}.parquet")
    staged = dst_dir / "staged" / name
    df.repartitionByRange(parts, "logged_at" if "logged_at" in df.columns else "scored_at").write.mode("overwrite").parquet(str(staged))
    files = sorted(p for p in staged.iterdir() if p.suffix == ".parquet")
    target = dst_dir / "data" / f"{name}.parquet"
    target.mkdir(parents=True, exist_ok=True)
    for f in files[:keep]:
        shutil.copy(f, target / f.name)
    return files[keep:], target


def rows_of(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def same(a, b):
    assert len(a) == len(b)
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert (math.isnan(u) and math.isnan(v)) or math.isclose(u, v, rel_tol=1e-9), (x, y)
            else:
                assert u == v, (x, y)


@pytest.mark.parametrize(
    "job,table,batch,cols",
    [
        (jobs.regression_metrics_stream, "reg_scores", None, ["run_id", "rows", "rmse", "mse", "mae"]),
        (jobs.binary_auc_stream, "bin_scores", None, ["run_id", "rows", "area_under_roc", "area_under_pr"]),
        (jobs.run_status_stream_upsert, "run_log", logs.run_registry_upsert, ["run_id", "status", "first_logged_at", "last_logged_at"]),
        (jobs.metric_stream_ingest, "metric_log", logs.metric_history_ingest, ["run_id", "key", "norm_key", "step", "logged_at"]),
    ],
)
def test_stream_restart_equals_batch(spark, sf001, tmp_path, job, table, batch, cols):
    later, target = split_table(spark, sf001, tmp_path, table, parts=4, keep=2)
    root = str(tmp_path / "tracking")
    data_dir = str(tmp_path / "data")
    job(spark, data_dir, tracking_root=root)  # first run sees half the files
    for f in later:  # the rest arrive while the job is stopped
        shutil.copy(f, target / f.name)
    resumed = job(spark, data_dir, tracking_root=root)
    again = job(spark, data_dir, tracking_root=root)  # nothing new: same state
    full_dir = str(tmp_path / "full")
    Path(full_dir).mkdir()
    spark.read.parquet(str(target)).write.parquet(f"{full_dir}/{table}.parquet")
    if batch is not None:
        expected_df = batch(spark, full_dir, tracking_root=str(tmp_path / "batch-tracking"))
    elif table == "reg_scores":
        expected_df = regression.regression_metrics(scored.valid_regression_rows(spark, full_dir), ["run_id"])
    else:
        expected_df = binary.binary_areas(scored.valid_binary_rows(spark, full_dir), ["run_id"])
    same(rows_of(resumed, cols), rows_of(expected_df, cols))
    same(rows_of(again, cols), rows_of(resumed, cols))


def test_run_upsert_never_lets_older_rows_win(spark, tracking_root):
    store = TrackingStore(spark, tracking_root)
    schema = "run_id STRING, project STRING, name STRING, status STRING, logged_at TIMESTAMP"
    feb, jan = dt.datetime(2026, 2, 1), dt.datetime(2026, 1, 1)
    store.log_runs(spark.createDataFrame([("r1", "p", "n", "finished", feb)], schema))
    store.log_runs(spark.createDataFrame([("r1", "p", "n", "running", jan)], schema))
    store.log_runs(spark.createDataFrame([("r1", "p", "n", "running", feb)], schema))
    state = store.runs().collect()
    assert len(state) == 1 and state[0].status == "finished"
    assert str(state[0].first_logged_at).startswith("2026-01-01")


def test_metric_ingest_is_idempotent(spark, sf001, tracking_root):
    store = TrackingStore(spark, tracking_root)
    log = spark.read.parquet(f"{sf001}/metric_log.parquet")
    logs.ingest_metric_rows(store, log)
    n = store.read("metrics").count()
    logs.ingest_metric_rows(store, log)
    assert store.read("metrics").count() == n == log.distinct().count()


def test_metric_keys_are_parsed_and_normalised(spark, tracking_root):
    store = TrackingStore(spark, tracking_root)
    rows = [("r", "eval/precisionByLabel:1", 0.5), ("r", "eval/precisionByLabel:1.0", 0.5), ("r", "k", 10.0), ("r", "train/rmse", 2.0)]
    store.log_metrics(spark.createDataFrame(rows, "run_id string, key string, value double"))
    got = {r.key: (r.norm_key, r.prefix, r.metric, r.label) for r in store.metrics().collect()}
    assert got["eval/precisionByLabel:1"] == ("eval/precisionByLabel:1.0", "eval", "precisionByLabel", 1.0)
    assert got["eval/precisionByLabel:1.0"][0] == "eval/precisionByLabel:1.0"
    assert got["k"] == ("k", None, "k", None)
    assert got["train/rmse"] == ("train/rmse", "train", "rmse", None)


def test_tracked_suite_records_metrics_params_and_quarantine(spark, sf001, tracking_root):
    result = scored.regression_suite_tracked(spark, sf001, tracking_root)
    store = TrackingStore(spark, tracking_root)
    assert store.read("metrics").count() == result.count() > 0
    params = store.params().filter(F.col("key") == "RegressionEvaluator.metricName").collect()
    assert params and all(p.value_json == '"rmse"' for p in params)
    quarantined = spark.read.parquet(store.path("quarantine"))
    assert quarantined.filter(F.array_contains("reasons", "null_label")).count() > 0


def test_stream_ingest_returns_only_its_own_batches(spark, sf001, tracking_root):
    # other metric batches already in the same store must not leak into the result
    scored.regression_suite_tracked(spark, sf001, tracking_root)
    logs.metric_history_ingest(spark, sf001, tracking_root)
    streamed = jobs.metric_stream_ingest(spark, sf001, tracking_root=tracking_root)
    assert streamed.count() == spark.read.parquet(f"{sf001}/metric_log.parquet").distinct().count()


class _Conf:
    def __init__(self, values):
        self.values = dict(values)

    def get(self, key, default=None):
        return self.values.get(key, default)

    def set(self, key, value):
        self.values[key] = value


class _Session:
    def __init__(self, values):
        self.conf = _Conf(values)
        self.sparkContext = SimpleNamespace(master=values.get("spark.master", "yarn"), getCheckpointDir=lambda: None)


def test_tracking_root_resolution():
    from mleval.sinks.store import resolve_root

    assert resolve_root(_Session({}), "s3a://b/t/") == "s3a://b/t"
    assert resolve_root(_Session({"spark.mleval.trackingRoot": "hdfs:///t"})) == "hdfs:///t"
    assert resolve_root(_Session({"spark.checkpoint.dir": "hdfs:///ck/"})) == "hdfs:///ck/mleval-tracking"
    local = _Session({"spark.master": "local[2]"})
    first = resolve_root(local)
    # one folder per session; the first write makes the tracking folder in it
    assert os.path.isdir(os.path.dirname(first)) and resolve_root(local) == first
    with pytest.raises(ValueError):
        resolve_root(_Session({"spark.master": "yarn"}))


def test_objective_per_run_from_suite(spark, sf001, tracking_root):
    result = scored.regression_suite_tracked(spark, sf001, tracking_root)
    objectives = scored.run_objectives(result, "regression").collect()
    assert objectives and all(o.metric == "rmse" and o.larger_is_better is False for o in objectives)
    assert len({o.run_id for o in objectives}) == len(objectives) == result.select("run_id").distinct().count()
