"""Logged metric values beside recomputed ones, NaN and infinities included."""

from __future__ import annotations

import datetime as dt
import math

from mleval.plans.scored import compare_with_logged, logged_metric_audit


def test_agreement_rules(spark):
    nan, inf, early, late = math.nan, math.inf, dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 2)
    cases = {  # metric: recomputed, logged (value, time), value that counts, agreement
        "equal": (2.0, [(2.0, early)], 2.0, True),
        "close": (2e6, [(2e6 + 1.9, early)], 2e6 + 1.9, True),
        "small": (0.0, [(2e-6, early)], 2e-6, False),
        "latest": (1.0, [(1.0, early), (3.0, late), (None, late)], 3.0, False),
        "tied": (1.0, [(1.0, early), (nan, early)], nan, False),
        "both_nan": (nan, [(nan, early)], nan, True),
        "ours_nan": (nan, [(1.0, early)], 1.0, False),
        "same_infinity": (inf, [(inf, early)], inf, True),
        "other_infinity": (inf, [(-inf, early)], -inf, False),
        "ours_infinite": (inf, [(1.0, early)], 1.0, False),
        "not_logged": (1.0, [(None, early)], None, None),
    }
    recomputed = spark.createDataFrame([("r", m, c[0]) for m, c in cases.items()], "run_id string, metric string, recomputed double")
    log = [("r", f"eval/{m}", v, t) for m, c in cases.items() for v, t in c[1]] + [("r", "train/not_logged", 1.0, early), ("other", "eval/equal", 9.0, late)]
    found = {r["metric"]: r for r in compare_with_logged(recomputed, spark.createDataFrame(log, "run_id string, key string, value double, logged_at timestamp")).collect()}
    for metric, (_, _, logged, agrees) in cases.items():
        same = found[metric]["logged"] == logged or (logged is not None and math.isnan(logged) and math.isnan(found[metric]["logged"]))
        assert same and found[metric]["agrees"] is agrees, metric
    assert found["latest"]["difference"] == 2 and found["not_logged"]["difference"] is None


def test_audit_covers_all_families(spark, odd_dir):
    rows = logged_metric_audit(spark, odd_dir).collect()
    assert {r["family"] for r in rows} == {"regression", "binary", "multiclass", "multilabel", "ranking"}
    assert len({(r["family"], r["run_id"], r["metric"]) for r in rows}) == len(rows)
    assert {r["metric"] for r in rows if r["family"] == "ranking"} == {"meanAveragePrecision", "meanAveragePrecisionAtK", "precisionAtK", "ndcgAtK", "recallAtK"}
