"""Log reports on small logs made up for these tests, with rows worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from mleval.plans import logs
from mleval.sinks.store import TrackingStore

RUN_LOG = (
    "run_id string, project string, name string, sweep_id string, candidate int, fold int, "
    "tags array<string>, notes string, status string, logged_at timestamp"
)


def at(hour):
    return dt.datetime(2026, 3, 1, hour)


@pytest.fixture()
def log_dir(spark, tmp_path):
    run = lambda name, sweep, candidate, fold, status, hour, tags=None: (name, "p", name, sweep, candidate, fold, tags, None, status, at(hour))
    runs = [
        run("a0", "s", 0, 0, "running", 1), run("a0", "s", 0, 0, "finished", 3),
        run("a1", "s", 0, 1, "finished", 4), run("a1", "s", 0, 1, "running", 2),  # the older row arrives late
        run("b0", "s", 1, 0, "running", 2), run("b0", "s", 1, 0, "finished", 2),  # a tie: the final state counts
        run("b1", "s", 1, 1, "running", 5),
        run("best", "s", 1, None, "finished", 6, ["best"]),
    ]
    metric = lambda name, value, hour, key="eval/rmse": (name, key, None, value, at(hour))
    metrics = [
        metric("a0", 4.0, 3), metric("a0", 2.0, 2),  # the later value counts
        metric("a1", 2.0, 4), metric("a1", 2.0, 4),
        metric("b0", 3.0, 2), metric("b0", float("nan"), 3),  # NaN is no score
        metric("b1", 3.0, 7), metric("b1", 3.0, 7),
        metric("best", 2.5, 6, "train/rmse"),
    ]
    spark.createDataFrame(runs, RUN_LOG).write.parquet(str(tmp_path / "run_log.parquet"))
    spark.createDataFrame(metrics, "run_id string, key string, step bigint, value double, logged_at timestamp").write.parquet(str(tmp_path / "metric_log.parquet"))
    params = [("a0", "Line.regParam", "0.5", at(1)), ("a0", "Line.regParam", "0.1", at(2)), ("a0", "Line.regParam", None, at(3))]
    spark.createDataFrame(params, "run_id string, key string, value_json string, logged_at timestamp").write.parquet(str(tmp_path / "param_log.parquet"))
    return str(tmp_path)


def test_open_runs(spark, log_dir):
    (row,) = logs.open_runs_report(spark, log_dir).collect()
    assert (row.run_id, row.started_at, row.last_activity, row.points) == ("b1", at(5), at(7), 1)


def test_tied_candidates_go_to_the_first(spark, log_dir):
    summary = {r.candidate: (r.folds, r["mean"], r["std"]) for r in logs.cv_summary_from_logs(spark, log_dir).collect()}
    assert summary == {0: (2, 3.0, 1.0), 1: (2, 3.0, 0.0)}
    assert [r.best_candidate for r in logs.sweep_best_candidate(spark, log_dir).collect()] == [0]
    (audit,) = logs.best_tag_audit(spark, log_dir).collect()
    assert tuple(audit) == ("s", 0, 1, False)
    (gap,) = logs.refit_gap_report(spark, log_dir).collect()
    assert (gap.run_id, gap.train_score, gap.cv_mean, gap.gap) == ("best", 2.5, 3.0, -0.5)


def test_completion_counts_current_states(spark, log_dir):
    (row,) = logs.sweep_completion_report(spark, log_dir).collect()
    assert (row.candidates, row.folds, row.runs, row.finished, row.running, row.complete, row.refit_runs) == (2, 2, 4, 3, 1, False, 1)


def test_upserts_add_nothing_when_repeated_and_keep_newer_states(spark, log_dir, tracking_root):
    store = TrackingStore(spark, tracking_root)
    store.log_runs(spark.createDataFrame([("b1", "crashed", at(9)), ("other", "running", at(1))], "run_id string, status string, logged_at timestamp"))
    for _ in range(2):
        states = {r.run_id: r.status for r in logs.run_registry_upsert(spark, log_dir, tracking_root).collect()}
        assert states == {"a0": "finished", "a1": "finished", "b0": "finished", "b1": "crashed", "best": "finished"}
        assert [r.value_json for r in logs.param_config_upsert(spark, log_dir, tracking_root).collect()] == ["0.1"]
    assert store.read("runs").count() == 7 and store.read("params").count() == 1
