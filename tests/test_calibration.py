"""Calibration maps equal a brute-force monotone fit however the rows are dealt,
and the as-of join behind baseline comparisons finds the right row."""

from __future__ import annotations

import random
from collections import defaultdict
from fractions import Fraction

import pytest

from mleval.operators import calibration
from mleval.operators.prefix import latest_before
from mleval.plans import scored
from mleval.sinks.store import TrackingStore


def monotone_fit(counts: list[tuple[int, int]]) -> list[float]:
    """The value at i is the largest minimum of the means of blocks around i."""
    mean = lambda a, b: Fraction(sum(p for _, p in counts[a : b + 1]), sum(n for n, _ in counts[a : b + 1]))
    size = range(len(counts))
    return [float(max(min(mean(a, b) for b in size if b >= i) for a in size if a <= i)) for i in size]


def score_rows() -> list[tuple]:
    """Made-up scores: one run with most rows, runs of one class, one of one row."""
    rng = random.Random(4)
    rows = []
    for run, count in (("big", 400), ("small", 12), (None, 30)):
        rows += [(run, s := rng.randint(0, 60) / 60, float(rng.random() < s * s)) for _ in range(count)]
    rows += [("positive", s / 7, 1.0) for s in range(5)] + [("negative", s / 7, 0.0) for s in range(5)] + [("single", 0.5, 1.0)]
    return [(i, *r) for i, r in enumerate(rows)]


@pytest.mark.parametrize("partitions", [1, 5, 40])
def test_maps_match_brute_force(spark, tmp_path, partitions):
    rows = score_rows()
    expected, groups = {}, defaultdict(lambda: defaultdict(lambda: [0, 0]))
    for _, run, score, label in rows:
        groups[run][score][0] += 1
        groups[run][score][1] += int(label)
    for run, counts in groups.items():
        ordered = sorted(counts)
        for score, value in zip(ordered, monotone_fit([tuple(counts[s]) for s in ordered])):
            expected[run, score] = (*counts[score], value)
    table = spark.createDataFrame(rows + rows[:9] + [(9000, "big", None, 1.0), (9001, "big", float("nan"), 1.0)], "score_id long, run_id string, score double, label double")
    table.repartition(3).write.parquet(f"{tmp_path}/bin_scores.parquet")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # so that stretches are many
    try:
        found = scored.score_calibration_map(spark, str(tmp_path), f"{tmp_path}/tracking").collect()
        later = spark.createDataFrame([("big", -1.0), ("big", 2.0), ("positive", 0.01), ("unknown", 0.5), ("big", None)], "run_id string, score double")
        steps = scored.saved_calibration(TrackingStore(spark, f"{tmp_path}/tracking"))
        later = {(r["run_id"], r["score"]): r["calibrated"] for r in calibration.calibrate(later, steps, ["run_id"]).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert {(r["run_id"], r["score"]): tuple(r)[2:] for r in found} == expected and len(found) == len(expected)
    big = sorted((s, v[2]) for (run, s), v in expected.items() if run == "big")
    assert later == {("big", -1.0): big[0][1], ("big", 2.0): big[-1][1], ("positive", 0.01): 1.0, ("unknown", 0.5): None, ("big", None): None}


def test_latest_before_is_strict_and_stays_in_its_group(spark):
    events = spark.createDataFrame([("a", 1), ("a", 5), ("a", 5), ("a", 6), ("a", 9), ("b", 9), (None, 9)], "g string, at int")
    marked = spark.createDataFrame([("a", 1, "x"), ("a", 5, "y"), (None, 2, "z")], "g string, at int, name string")
    found = latest_before(events, marked, ["g"], "at").select("g", "at", "name").collect()
    key = lambda r: tuple(str(v) for v in r)
    assert sorted(map(tuple, found), key=key) == sorted([("a", 1, None), ("a", 5, "x"), ("a", 5, "x"), ("a", 6, "y"), ("a", 9, "y"), ("b", 9, None), (None, 9, "z")], key=key)
