"""Compacted tables hold every row once, whoever writes or stops meanwhile."""

from __future__ import annotations

import os

import pytest

from mleval.sinks import compaction
from mleval.sinks.store import TrackingStore


def notes(spark, *numbers):
    return spark.createDataFrame([(f"r{n % 3}", n) for n in numbers], "run_id string, n int").coalesce(1)


def held(store) -> list[int]:
    return sorted(r["n"] for r in store.read("notes").collect())


def test_compaction_keeps_every_row_once(spark, tmp_path):
    other, store = TrackingStore(spark, str(tmp_path)), TrackingStore(spark, str(tmp_path))
    other.append("notes", notes(spark, 100))
    for n in range(12):
        store.append("notes", notes(spark, n, n, n // 2), batch_id=f"b{n}")  # repeats within and across appends
    assert store.compact("notes") == 1
    assert held(store) == [*range(12), 100] and len(store.read("notes").inputFiles()) == 1
    # own batches are gone, those of others stay unread
    assert len([n for n in os.listdir(tmp_path / "notes") if n.startswith("batch=")]) == 1

    store.append("notes", notes(spark, 200))
    other.append("notes", notes(spark, 3), batch_id="b3")  # a replayed batch that the copy holds
    assert held(other) == [*range(12), 100, 200]
    assert other.compact("notes") == 1 and held(store) == [*range(12), 100, 200]
    assert len(store.read("notes").inputFiles()) == 1


def test_rows_written_during_a_compaction_and_stops_halfway(spark, tmp_path, monkeypatch):
    store = TrackingStore(spark, str(tmp_path))
    store.append("notes", notes(spark, 1, 2))
    publish = compaction._publish

    def stop(*_):  # the copy is complete, but not published
        store.append("notes", notes(spark, 3))
        assert held(store) == [1, 2, 3]
        raise KeyboardInterrupt

    monkeypatch.setattr(compaction, "_publish", stop)
    with pytest.raises(KeyboardInterrupt):
        store.compact("notes")
    assert held(store) == [1, 2, 3]

    monkeypatch.setattr(compaction, "_publish", lambda *snapshot: store.append("notes", notes(spark, 4)) and publish(*snapshot))
    store.compact("notes")
    monkeypatch.undo()
    assert held(store) == [1, 2, 3, 4]
    assert store.compact("notes") == 1 and held(store) == [1, 2, 3, 4]


def test_compacting_an_empty_table(spark, tmp_path):
    assert TrackingStore(spark, str(tmp_path)).compact("runs") == 0 and TrackingStore(spark, str(tmp_path)).runs().count() == 0
