"""The skew-safe running totals equal a brute-force computation, whatever
the score distribution, skew, ties or partitioning; binned areas stay within
their error bound; plans carry no Python UDF and no unpartitioned window."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from mleval.operators import binary
from mleval.operators.prefix import running_totals_desc


def brute(rows):
    out = {}
    for g, s, v in rows:
        out[(g, s)] = sum(v2 for g2, s2, v2 in rows if g2 == g and s2 >= s)
    return out


@pytest.mark.parametrize("partitions", [1, 7])
def test_running_totals_match_brute_force(spark, partitions):
    rng = random.Random(partitions)
    scores = set()
    rows = []
    # a hot group holding most rows, a small group, a null group key; scores
    # spread over many magnitudes and signs, with ties between groups.
    for g, n in (("hot", 600), ("small", 30), (None, 20)):
        for _ in range(n):
            kind = rng.random()
            if kind < 0.3:
                s = rng.uniform(-1e6, 1e6)
            elif kind < 0.6:
                s = rng.uniform(0.4999, 0.5001)
            elif kind < 0.8:
                s = rng.choice([0.0, -0.0, 1.0, 1e-300, -1e-300, 5e300])
            else:
                s = round(rng.random(), 3)
            s = 0.0 if s == 0 else s
            if (g, s) in scores:
                continue
            scores.add((g, s))
            rows.append((g, s, float(rng.randrange(1, 5))))
    df = spark.createDataFrame(rows, "g string, score double, v double").repartition(partitions)
    out = running_totals_desc(df, ["g"], "score", ["v"])
    got = {(r.g, r.score): (r.cum_v, r.tot_v) for r in out.collect()}
    expected = brute(rows)
    totals = {}
    for g, _, v in rows:
        totals[g] = totals.get(g, 0.0) + v
    assert set(got) == set(expected)
    for key, value in expected.items():
        assert math.isclose(got[key][0], value, rel_tol=1e-12), key
        assert math.isclose(got[key][1], totals[key[0]], rel_tol=1e-12), key


def test_areas_do_not_depend_on_partitioning(spark):
    rng = random.Random(3)
    rows = [(rng.choice(["a", "b"]), float(rng.random() < 0.3), round(rng.random(), 3)) for _ in range(2000)]
    df = spark.createDataFrame(rows, "run_id string, label double, score double")
    a = sorted(binary.binary_areas(df.repartition(1), ["run_id"]).collect())
    b = sorted(binary.binary_areas(df.repartition(13, "score"), ["run_id"]).collect())
    for x, y in zip(a, b):
        assert x.run_id == y.run_id and math.isclose(x.area_under_roc, y.area_under_roc, rel_tol=1e-12)
        assert math.isclose(x.area_under_pr, y.area_under_pr, rel_tol=1e-12)


def test_binned_areas_within_bound(spark):
    rng = random.Random(11)
    rows = []
    for _ in range(20000):
        y = float(rng.random() < 0.35)
        rows.append(("r", y, min(1.0, max(0.0, rng.gauss(0.6 if y else 0.4, 0.2)))))
    # a heavy tie: one score carries many rows
    rows += [("r", float(rng.random() < 0.5), 0.5) for _ in range(3000)]
    df = spark.createDataFrame(rows, "run_id string, label double, score double")
    exact = binary.binary_areas(df, ["run_id"]).first()
    approx_ = binary.binned_areas(df, ["run_id"], num_bins=1000).first()
    share = exact.pos_weight / exact.rows
    m = min(share, 1 - share)
    assert abs(exact.area_under_roc - approx_.area_under_roc) <= 1 / (1000 * m)
    assert abs(exact.area_under_pr - approx_.area_under_pr) <= 2 / (1000 * m)
    few = spark.createDataFrame([("r", 1.0, 0.9), ("r", 0.0, 0.2), ("r", 1.0, 0.2)], "run_id string, label double, score double")
    assert binary.binned_areas(few, ["run_id"]).first().area_under_roc == binary.binary_areas(few, ["run_id"]).first().area_under_roc


def _plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_have_no_python_udf_or_global_window(spark, sf001):
    from mleval.plans import scored

    for fn in (scored.binary_auc_by_segment, scored.regression_metrics_by_segment, scored.ranking_metrics_k_sweep,
               scored.multilabel_per_label_metrics, scored.multiclass_per_label_metrics):
        plan = _plan_text(fn(spark, sf001))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, fn.__name__
        assert "SinglePartition" not in plan, fn.__name__


def test_scan_prunes_columns_and_pushes_filters(spark, sf001):
    from mleval.plans import scored

    plan = _plan_text(scored.regression_metrics_daily(spark, sf001))
    assert "ReadSchema: struct<pred_id:bigint,run_id:string,label:double,prediction:double,scored_at:timestamp>" in plan
    assert "PushedFilters: [IsNotNull(label), IsNotNull(prediction)" in plan


def test_binned_query_within_bound_on_tables(spark, sf001):
    from mleval.plans import scored

    exact = {r.run_id: r for r in binary.binary_areas(scored.valid_binary_rows(spark, sf001), ["run_id"]).collect()}
    binned = {r.run_id: r for r in scored.binary_auc_binned(spark, sf001).collect()}
    assert exact.keys() == binned.keys()
    for run, e in exact.items():
        share = e.pos_weight / e.rows
        m = min(share, 1 - share)
        if m == 0:
            assert (binned[run].area_under_roc, binned[run].area_under_pr) == (e.area_under_roc, e.area_under_pr)
            continue
        assert abs(binned[run].area_under_roc - e.area_under_roc) <= 1 / (1000 * m), run
        assert abs(binned[run].area_under_pr - e.area_under_pr) <= 2 / (1000 * m), run
        assert binned[run].rows == e.rows


def test_ungrouped_running_totals(spark):
    rows = [(float(s), float(v)) for s, v in [(0.3, 1), (0.9, 2), (-1.0, 3), (0.3 + 1e-12, 4), (5e8, 5)]]
    df = spark.createDataFrame(rows, "score double, v double")
    got = {r.score: r.cum_v for r in running_totals_desc(df, [], "score", ["v"]).collect()}
    assert got == {s: sum(v2 for s2, v2 in rows if s2 >= s) for s, _ in rows}


def test_binned_areas_keep_heavy_and_few_scores(spark):
    two = spark.createDataFrame([("r", 1.0 if i < 250 else 0.0, 0.9 if i == 999 else 0.5) for i in range(1000)], "run_id string, label double, score double")
    exact, binned = binary.binary_areas(two, ["run_id"]).first(), binary.binned_areas(two, ["run_id"]).first()
    assert (binned.area_under_roc, binned.area_under_pr) == (exact.area_under_roc, exact.area_under_pr)

    # 3,000 light scores around one that holds half of the rows
    rows = [("r", float(i % 3 == 0), i / 3000) for i in range(3000)] + [("r", float(i % 2), 0.50001) for i in range(3000)]
    heavy = spark.createDataFrame(rows, "run_id string, label double, score double")
    exact, binned = binary.binary_areas(heavy, ["run_id"]).first(), binary.binned_areas(heavy, ["run_id"]).first()
    share = sum(r[1] for r in rows) / len(rows)
    bound = 1 / (1000 * min(share, 1 - share))
    assert abs(binned.area_under_roc - exact.area_under_roc) <= bound and abs(binned.area_under_pr - exact.area_under_pr) <= 2 * bound
