"""Small hand-built inputs with known metric values, including edge cases."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from mleval.operators import binary, multiclass, multilabel, ranking, regression
from mleval.operators.suite import evaluate

REG_ROWS = [(1.0, 1.5, 1.0), (2.0, 1.0, 2.0), (4.0, 5.0, 1.0), (7.0, 6.0, 0.5), (-1.0, 0.0, 1.5)]
BIN_ROWS = [(1.0, 0.9, 1.0), (0.0, 0.9, 2.0), (1.0, 0.7, 1.0), (1.0, 0.6, 0.5), (0.0, 0.4, 1.0), (1.0, 0.4, 1.5), (0.0, 0.1, 1.0)]
MC_ROWS = [
    (0.0, 0.0, [0.7, 0.2, 0.1], 1.0),
    (0.0, 0.0, [0.5, 0.3, 0.2], 2.0),
    (0.0, 1.0, [0.3, 0.6, 0.1], 1.0),
    (1.0, 1.0, [0.1, 0.8, 0.1], 0.5),
    (1.0, 0.0, [0.6, 0.4, 0.0], 1.0),
    (2.0, 1.0, [0.2, 0.5, 0.3], 1.5),
    (2.0, 0.0, [1.0, 0.0, 0.0], 1.0),
]
ML_ROWS = [([0.0, 1.0], [0.0, 1.0]), ([0.0, 2.0], [2.0, 0.0]), ([1.0], []), ([2.0], [1.0, 2.0]), ([0.0, 1.0, 2.0], [0.0, 3.0])]
RANK_ROWS = [([1.0, 2.0, 3.0, 4.0], [1.0, 9.0, 2.0, 8.0, 3.0]), ([5.0], [7.0, 5.0]), ([], [1.0, 2.0]), ([6.0, 7.0], [])]


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def approx(v, expected, tol=1e-6):
    return math.isclose(v, expected, rel_tol=0, abs_tol=tol)


@pytest.fixture(scope="module")
def reg(spark):
    return spark.createDataFrame(REG_ROWS, "label double, prediction double, w double")


def test_regression_plain(reg):
    r = one(regression.regression_metrics(reg))
    assert approx(r.rmse, 0.921954) and approx(r.mse, 0.85) and approx(r.r2, 0.885753)
    assert approx(r.mae, 0.9) and approx(r["var"], 5.57)


def test_regression_weighted(reg):
    r = one(regression.regression_metrics(reg, weight="w"))
    assert approx(r.rmse, 0.935414) and approx(r.mse, 0.875) and approx(r.r2, 0.843919)
    assert approx(r.mae, 0.916667) and approx(r["var"], 4.208333)


def test_regression_through_origin(reg):
    r = one(regression.regression_metrics(reg, through_origin=True))
    assert approx(r.r2, 0.940141) and approx(r["var"], 5.57)


def test_regression_constant_label(spark):
    df = spark.createDataFrame([(2.0, 1.0), (2.0, 3.0)], "label double, prediction double")
    assert one(regression.regression_metrics(df)).r2 == float("-inf")
    perfect = spark.createDataFrame([(2.0, 2.0), (2.0, 2.0)], "label double, prediction double")
    assert math.isnan(one(regression.regression_metrics(perfect)).r2)


@pytest.fixture(scope="module")
def binr(spark):
    return spark.createDataFrame(BIN_ROWS, "label double, score double, w double").withColumn("g", F.lit(1))


def test_binary_plain(binr):
    r = one(binary.binary_areas(binr, ["g"]))
    assert approx(r.area_under_roc, 0.666667) and approx(r.area_under_pr, 0.625)


def test_binary_weighted(binr):
    r = one(binary.binary_areas(binr, ["g"], weight="w"))
    assert approx(r.area_under_roc, 0.515625) and approx(r.area_under_pr, 0.464782)


def test_binary_one_class(spark):
    pos = spark.createDataFrame([(1.0, 0.3, 1), (1.0, 0.8, 1)], "label double, score double, g int")
    neg = spark.createDataFrame([(0.0, 0.3, 1), (0.0, 0.8, 1)], "label double, score double, g int")
    p, n = one(binary.binary_areas(pos, ["g"])), one(binary.binary_areas(neg, ["g"]))
    assert (p.area_under_roc, p.area_under_pr) == (1.0, 1.0)
    assert (n.area_under_roc, n.area_under_pr) == (0.0, 0.0)


def test_binary_labels_above_half_are_positive(spark):
    two = spark.createDataFrame([(2.0, 0.9, 1), (0.0, 0.2, 1), (2.0, 0.1, 1)], "label double, score double, g int")
    one_ = spark.createDataFrame([(1.0, 0.9, 1), (0.0, 0.2, 1), (1.0, 0.1, 1)], "label double, score double, g int")
    assert one(binary.binary_areas(two, ["g"])) == one(binary.binary_areas(one_, ["g"]))


@pytest.fixture(scope="module")
def mc(spark):
    return spark.createDataFrame(MC_ROWS, "label double, prediction double, probability array<double>, w double")


def test_multiclass_plain(mc):
    overall, per = multiclass.multiclass_metrics(mc, probability="probability")
    r = one(overall)
    assert approx(r.f1, 0.359184) and approx(r.weightedFMeasure, 0.359184)
    assert approx(r.accuracy, 0.428571) and approx(r.weightedRecall, 0.428571) and approx(r.weightedTruePositiveRate, 0.428571)
    assert approx(r.weightedPrecision, 0.309524) and approx(r.weightedFalsePositiveRate, 0.328571)
    assert approx(r.logLoss, 5.590854) and approx(r.hammingLoss, 0.571429)
    by = {p.label: p for p in per.collect()}
    assert approx(by[0.0].truePositiveRateByLabel, 0.666667) and approx(by[1.0].recallByLabel, 0.5) and by[2.0].recallByLabel == 0
    assert approx(by[0.0].falsePositiveRateByLabel, 0.5) and approx(by[1.0].falsePositiveRateByLabel, 0.4)
    assert approx(by[0.0].precisionByLabel, 0.5) and approx(by[1.0].precisionByLabel, 0.333333) and by[2.0].precisionByLabel == 0
    assert approx(by[0.0].fMeasureByLabel, 0.571429) and approx(by[1.0].fMeasureByLabel, 0.4) and by[2.0].fMeasureByLabel == 0


def test_multiclass_weighted(mc):
    r = one(multiclass.multiclass_metrics(mc, probability="probability", weight="w")[0])
    assert approx(r.f1, 0.375) and approx(r.accuracy, 0.4375) and approx(r.weightedPrecision, 0.33125)
    assert approx(r.weightedFalsePositiveRate, 0.322115) and approx(r.logLoss, 5.039943) and approx(r.hammingLoss, 0.5625)


def test_multiclass_beta_two(mc):
    overall, per = multiclass.multiclass_metrics(mc, beta=2.0)
    r = one(overall)
    assert approx(r.f1, 0.359184) and approx(r.weightedFMeasure, 0.397727)
    assert approx({p.label: p for p in per.collect()}[0.0].fMeasureByLabel, 0.625)


def test_multiclass_one_class_fpr_is_nan(spark):
    df = spark.createDataFrame([(1.0, 1.0), (1.0, 0.0)], "label double, prediction double")
    assert math.isnan(one(multiclass.multiclass_metrics(df)[0]).weightedFalsePositiveRate)


def test_multiclass_given_labels_absent_gives_null(mc):
    long = evaluate(mc.withColumn("run_id", F.lit("r")), "multiclass", labels=[0.0, 7.0])
    rows = long.filter(F.col("metric") == "precisionByLabel").collect()
    assert {r.label: r.value for r in rows} == {0.0: 0.5, 7.0: None}


@pytest.fixture(scope="module")
def ml(spark):
    return spark.createDataFrame(ML_ROWS, "label array<double>, prediction array<double>")


def test_multilabel(ml):
    overall, per = multilabel.multilabel_metrics(ml)
    r = one(overall)
    assert approx(r.subsetAccuracy, 0.2) and approx(r.accuracy, 0.55) and approx(r.hammingLoss, 0.333333)
    assert approx(r.precision, 0.6) and approx(r.recall, 0.666667) and approx(r.f1Measure, 0.613333)
    assert approx(r.microPrecision, 0.75) and approx(r.microRecall, 0.666667) and approx(r.microF1Measure, 0.705882)
    by = {p.label: p for p in per.collect()}
    assert set(by) == {0.0, 1.0, 2.0}  # 3.0 is only predicted
    assert by[0.0].precisionByLabel == 1 and approx(by[1.0].precisionByLabel, 0.5) and by[2.0].precisionByLabel == 1
    assert by[0.0].recallByLabel == 1 and approx(by[1.0].recallByLabel, 0.333333) and approx(by[2.0].recallByLabel, 0.666667)
    assert by[0.0].f1MeasureByLabel == 1 and approx(by[1.0].f1MeasureByLabel, 0.4) and approx(by[2.0].f1MeasureByLabel, 0.8)


def test_multilabel_repeats_count_as_multiset(spark):
    df = spark.createDataFrame([([1.0, 1.0, 2.0], [1.0, 1.0, 1.0])], "label array<double>, prediction array<double>")
    r = one(multilabel.multilabel_metrics(df)[0])
    assert approx(r.accuracy, 0.5) and approx(r.precision, 0.666667) and approx(r.recall, 0.666667) and r.hammingLoss == 1


def test_multilabel_repeats_per_label(spark):
    df = spark.createDataFrame([([1.0, 2.0, 2.0], [1.0, 1.0, 2.0, 3.0]), ([1.0], [])], "label array<double>, prediction array<double>")
    tags = {r.label: (r.tp, r.fp, r.fn) for r in multilabel.multilabel_metrics(df)[1].collect()}
    assert tags == {1.0: (1, 1, 1), 2.0: (1, 0, 1)}  # tag 3 is no true tag


def test_multilabel_empty_arrays(spark):
    df = spark.createDataFrame([([], [])], "label array<double>, prediction array<double>")
    r = one(multilabel.multilabel_metrics(df)[0])
    assert math.isnan(r.accuracy) and math.isnan(r.recall) and math.isnan(r.f1Measure) and r.precision == 0


@pytest.fixture(scope="module")
def rank(spark):
    return spark.createDataFrame(RANK_ROWS, "label array<double>, prediction array<double>")


@pytest.mark.parametrize(
    "k,expected",
    [
        (3, dict(meanAveragePrecision=0.266667, meanAveragePrecisionAtK=0.263889, precisionAtK=0.25, ndcgAtK=0.333712, recallAtK=0.375)),
        (10, dict(meanAveragePrecision=0.266667, meanAveragePrecisionAtK=0.266667, precisionAtK=0.1, ndcgAtK=0.341880, recallAtK=0.4375)),
    ],
)
def test_ranking(rank, k, expected):
    r = one(ranking.ranking_metrics(rank, k=k))
    for name, value in expected.items():
        assert approx(r[name], value), name


def test_ranking_repeated_hits(spark):
    df = spark.createDataFrame([([1.0, 1.0, 2.0], [1.0, 1.0, 1.0])], "label array<double>, prediction array<double>")
    r = one(ranking.ranking_metrics(df, k=3))
    assert approx(r.meanAveragePrecision, 1.5) and approx(r.meanAveragePrecisionAtK, 1.5) and approx(r.recallAtK, 1.5)
    assert approx(r.precisionAtK, 1.0) and approx(r.ndcgAtK, 1.306574)


def test_ranking_short_list(spark):
    df = spark.createDataFrame([([1.0, 2.0, 3.0], [1.0])], "label array<double>, prediction array<double>")
    r = one(ranking.ranking_metrics(df, k=3))
    assert approx(r.ndcgAtK, 0.469279)
    for name in ("meanAveragePrecision", "meanAveragePrecisionAtK", "precisionAtK", "recallAtK"):
        assert approx(r[name], 0.333333), name


def test_suite_keys_and_cutoff_row(rank):
    long = evaluate(rank.withColumn("run_id", F.lit("r")), "ranking", k=3).collect()
    keys = {r.key for r in long}
    assert "k" in keys and "eval/ndcgAtK" in keys
    assert [r.value for r in long if r.key == "k"] == [3.0]


def test_weight_zero_below_the_first_weight_adds_nothing(binr, spark):
    zero = spark.createDataFrame([(1.0, 0.45, 0.0, 1), (0.0, 0.05, 0.0, 1)], "label double, score double, w double, g int")
    base = binr.select("label", "score", "w", "g")
    a = one(binary.binary_areas(base.unionByName(zero), ["g"], weight="w"))
    b = one(binary.binary_areas(base, ["g"], weight="w"))
    assert approx(a.area_under_roc, b.area_under_roc, 1e-12) and approx(a.area_under_pr, b.area_under_pr, 1e-12)


def test_weight_zero_on_top_is_a_threshold(spark):
    rows = [("a", 0.0, 0.9, 0.0), ("a", 1.0, 0.5, 1.0), ("a", 0.0, 0.5, 1.0), ("b", 1.0, 0.5, 1.0), ("b", 0.0, 0.5, 1.0)]
    df = spark.createDataFrame(rows, "g string, label double, score double, w double")
    areas = {r.g: r.area_under_pr for r in binary.binary_areas(df, ["g"], weight="w").collect()}
    # from (0, 1) to (1, 1/2), and from (0, 1/2) to (1, 1/2)
    assert areas == {"a": 0.75, "b": 0.5}


def test_class_without_weight_makes_averages_nan(spark):
    df = spark.createDataFrame([(0.0, 0.0, 2.0), (1.0, 0.0, 0.0)], "label double, prediction double, w double")
    overall, per_class = multiclass.multiclass_metrics(df, weight="w")
    r = one(overall)
    assert r.accuracy == 1 and r.weightedPrecision == 1 and all(math.isnan(r[m]) for m in ("f1", "weightedFMeasure", "weightedRecall", "weightedTruePositiveRate"))
    empty = one(per_class.filter("label = 1"))
    assert empty.precisionByLabel == 0 and math.isnan(empty.recallByLabel) and math.isnan(empty.fMeasureByLabel)


def test_log_loss_ignores_out_of_range_class(spark):
    df = spark.createDataFrame([(0.0, 0.0, [0.9, 0.1]), (3e10, 0.0, [0.5, 0.5])], "label double, prediction double, probability array<double>")
    r = one(multiclass.multiclass_metrics(df, probability="probability")[0])
    assert approx(r.logLoss, -math.log(0.9))
