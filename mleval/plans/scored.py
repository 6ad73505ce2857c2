"""Evaluation jobs over the scored-prediction tables.

Each job reads one or more scored tables from a data folder, keeps the valid
rows once per id, and computes metrics per model run (and per segment or day
where asked) as one Spark plan. The `*_suite_tracked` jobs also record what
they did in the tracking store: rejected rows with reasons, the metric values
under each run, and the evaluator settings as run params.
"""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mleval.functions.columns import utc_day
from mleval.operators import binary, calibration, multiclass, multilabel, ranking, regression
from mleval.operators.joins import join_on
from mleval.operators.labels import discover_labels
from mleval.operators.latest import latest_metric_value
from mleval.operators.materialize import materialize
from mleval.operators.multilabel import multiset_intersection_size
from mleval.operators.suite import (
    DEFAULT_OBJECTIVE,
    EVALUATOR_CLASS,
    evaluate,
    evaluator_settings,
    larger_is_better,
)
from mleval.sinks.store import TrackingStore, new_batch_id, settings_rows
from mleval.sources.tables import (
    FAMILY_TABLES,
    SCORED_TABLES,
    negative_weight_rows,
    read_table,
    rejected_rows,
    valid_rows,
    weight_or_one,
)

SUITE_COLUMNS = ["run_id", "key", "metric", "label", "value"]


# ---------------------------------------------------------------------------
# Valid rows of each scored table
# ---------------------------------------------------------------------------

def _valid(spark: SparkSession, data_dir: str, table: str, columns: list[str], non_negative_weight: bool = False) -> DataFrame:
    spec = SCORED_TABLES[table]
    return valid_rows(read_table(spark, data_dir, table), spec, columns, non_negative_weight)


def valid_regression_rows(spark, data_dir, extra=()):
    return _valid(spark, data_dir, "reg_scores", ["run_id", "label", "prediction", *extra])


def valid_binary_rows(spark, data_dir, extra=()):
    return _valid(spark, data_dir, "bin_scores", ["run_id", "label", "score", *extra])


def valid_multiclass_rows(spark, data_dir, extra=()):
    return _valid(spark, data_dir, "mc_scores", ["run_id", "label", "prediction", *extra])


def valid_multilabel_rows(spark, data_dir):
    return _valid(spark, data_dir, "ml_scores", ["run_id", "label", "prediction"])


def valid_ranking_rows(spark, data_dir):
    return _valid(spark, data_dir, "rank_lists", ["run_id", "label", "prediction"])


# ---------------------------------------------------------------------------
# Tracked suites
# ---------------------------------------------------------------------------

def track_suite(
    spark: SparkSession,
    data_dir: str,
    family: str,
    tracking_root: str | None = None,
    **options,
) -> DataFrame:
    """Evaluate every run of a family's scored table with the full suite and
    record it: rejected rows go to quarantine with their reasons, metric rows
    are appended under each run, and the evaluator settings (objective name
    included) become params of each run. Returns the metric rows, read back
    from the batch just written so the suite is computed once."""
    spec = FAMILY_TABLES[family]
    store = TrackingStore(spark, tracking_root)
    raw = read_table(spark, data_dir, spec.name)
    rejected = rejected_rows(raw, spec).withColumn("quarantined_at", F.current_timestamp())

    cols = ["run_id", "label", spec.prediction]
    if family == "multiclass":
        cols.append("probability")
    valid = valid_rows(raw, spec, cols)
    kwargs = dict(options)
    if family == "binary":
        kwargs["score"] = "score"
    if family == "multiclass":
        kwargs.setdefault("probability", "probability")
    metrics = evaluate(valid, family, ["run_id"], "eval/", **kwargs)

    # Quarantine and metric batches are independent jobs: write them together.
    batch = new_batch_id()
    _, metrics_path = store.append_many(
        [("quarantine", rejected), ("metrics", store.metric_rows(metrics.select("run_id", "key", "value")))], batch
    )
    result = spark.read.parquet(metrics_path)

    settings = evaluator_settings(family, **({"k": options["k"]} if "k" in options else {}))
    runs = result.select("run_id").distinct()
    store.log_params(settings_rows(runs, settings), batch_id=batch)
    return result.select(*SUITE_COLUMNS)


def run_objectives(metrics_long: DataFrame, family: str) -> DataFrame:
    """The objective value per run from a suite's rows: (run_id, metric, value, larger_is_better)."""
    metric = DEFAULT_OBJECTIVE[family]
    return (
        metrics_long.filter((F.col("metric") == metric) & F.col("label").isNull())
        .select("run_id", "metric", "value")
        .withColumn("larger_is_better", F.lit(larger_is_better(metric)))
    )


def regression_suite_tracked(spark: SparkSession, data_dir: str, tracking_root: str | None = None) -> DataFrame:
    """rmse, mse, r2, mae and var of every run in reg_scores, recorded per run."""
    return track_suite(spark, data_dir, "regression", tracking_root)


def binary_suite_tracked(spark: SparkSession, data_dir: str, tracking_root: str | None = None) -> DataFrame:
    """Exact ROC and PR areas of every run in bin_scores, recorded per run."""
    return track_suite(spark, data_dir, "binary", tracking_root)


def multiclass_suite_tracked(spark: SparkSession, data_dir: str, tracking_root: str | None = None) -> DataFrame:
    """All fourteen multiclass metrics (per-label ones for every true class) per run of mc_scores."""
    return track_suite(spark, data_dir, "multiclass", tracking_root)


def multilabel_suite_tracked(spark: SparkSession, data_dir: str, tracking_root: str | None = None) -> DataFrame:
    """All twelve multilabel metrics (per-label ones for every true tag) per run of ml_scores."""
    return track_suite(spark, data_dir, "multilabel", tracking_root)


def ranking_suite_tracked(spark: SparkSession, data_dir: str, tracking_root: str | None = None) -> DataFrame:
    """The five ranking metrics at cut-off 10 plus the cut-off itself, per run of rank_lists."""
    return track_suite(spark, data_dir, "ranking", tracking_root, k=10)


# ---------------------------------------------------------------------------
# Regression views
# ---------------------------------------------------------------------------

def regression_metrics_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regression suite per (run, channel segment) in one grouped pass."""
    rows = valid_regression_rows(spark, data_dir, ["segment"])
    out = regression.regression_metrics(rows, ["run_id", "segment"])
    return out.select("run_id", "segment", "rows", *regression.METRICS)


def regression_metrics_weighted(spark: SparkSession, data_dir: str, tracking_root: str | None = None) -> DataFrame:
    """Weighted regression suite per run; rows with a negative weight are
    quarantined, a null weight counts as 1."""
    spec = SCORED_TABLES["reg_scores"]
    raw = read_table(spark, data_dir, "reg_scores")
    TrackingStore(spark, tracking_root).quarantine(negative_weight_rows(raw, spec))
    rows = valid_rows(raw, spec, ["run_id", "label", "prediction", "weight"], non_negative_weight=True)
    rows = rows.withColumn("weight", weight_or_one())
    out = regression.regression_metrics(rows, ["run_id"], weight="weight")
    return out.filter(F.col("weight_sum") > 0).select("run_id", "weight_sum", *regression.METRICS)


def regression_metrics_through_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """r2 against zero instead of the label mean, for models without intercept."""
    rows = valid_regression_rows(spark, data_dir)
    out = regression.regression_metrics(rows, ["run_id"], through_origin=True)
    return out.select("run_id", F.col("r2").alias("r2_through_origin"))


def regression_metrics_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """rmse and mae per run and UTC day of scoring; late rows count on their own day."""
    rows = valid_regression_rows(spark, data_dir, ["scored_at"]).withColumn("day", utc_day("scored_at"))
    out = regression.regression_metrics(rows, ["run_id", "day"])
    return out.select("run_id", "day", "rows", "rmse", "mae")


# ---------------------------------------------------------------------------
# Binary views
# ---------------------------------------------------------------------------

def binary_auc_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC and PR areas per (run, segment) in one grouped computation."""
    rows = valid_binary_rows(spark, data_dir, ["segment"])
    out = binary.binary_areas(rows, ["run_id", "segment"])
    return out.select(
        "run_id", "segment", "rows", F.col("pos_weight").cast("long").alias("positives"), "area_under_roc", "area_under_pr"
    )


def binary_auc_weighted(spark: SparkSession, data_dir: str, tracking_root: str | None = None) -> DataFrame:
    """Weighted exact areas per run: positives and negatives sum weights;
    negative weights are quarantined and null weights count as 1. A row of
    weight 0 only adds its score to the thresholds."""
    spec = SCORED_TABLES["bin_scores"]
    raw = read_table(spark, data_dir, "bin_scores")
    TrackingStore(spark, tracking_root).quarantine(negative_weight_rows(raw, spec))
    rows = valid_rows(raw, spec, ["run_id", "label", "score", "weight"], non_negative_weight=True)
    rows = rows.withColumn("weight", weight_or_one())
    out = binary.binary_areas(rows, ["run_id"], weight="weight")
    return out.filter(F.col("weight_sum") > 0).select("run_id", "weight_sum", "area_under_roc", "area_under_pr")


def binary_auc_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC and PR areas from about 1000 score bins per run (exact when a run
    has fewer distinct scores)."""
    rows = valid_binary_rows(spark, data_dir)
    out = binary.binned_areas(rows, ["run_id"], num_bins=1000)
    return out.select("run_id", "rows", "area_under_roc", "area_under_pr")


def auc_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC area per run and UTC day of scoring."""
    rows = valid_binary_rows(spark, data_dir, ["scored_at"]).withColumn("day", utc_day("scored_at"))
    out = binary.binary_areas(rows, ["run_id", "day"])
    return out.select("run_id", "day", "rows", F.col("pos_weight").cast("long").alias("positives"), "area_under_roc")


def segment_model_leaderboard(spark: SparkSession, data_dir: str, min_rows: int = 100, top: int = 3) -> DataFrame:
    """Top runs per channel segment by exact ROC area, among runs with at
    least `min_rows` valid rows in the segment; ties go to the smaller run id."""
    rows = valid_binary_rows(spark, data_dir, ["segment"])
    areas = binary.binary_areas(rows, ["run_id", "segment"]).filter(F.col("rows") >= min_rows)
    w = Window.partitionBy("segment").orderBy(F.col("area_under_roc").desc(), F.col("run_id").asc())
    ranked = areas.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= top)
    return ranked.select("segment", F.col("rank").cast("int"), "run_id", "area_under_roc", "rows")


def roc_curve_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative true/false positives and rates per run at every distinct score."""
    return binary.roc_points(valid_binary_rows(spark, data_dir), ["run_id"])


def pr_curve_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall and F1 per run at every distinct score threshold."""
    return binary.pr_points(valid_binary_rows(spark, data_dir), ["run_id"])


def score_calibration_map(spark: SparkSession, data_dir: str, tracking_root: str | None = None) -> DataFrame:
    """Probability for every score of each run in bin_scores: the share of
    positives that the run's calibration map gives it, which never falls as the
    score rises. The maps are saved in the `calibration_maps` table;
    `saved_calibration` finds them again for scores to come."""
    rows = valid_binary_rows(spark, data_dir)
    positives = F.count_if(F.col("label") > 0.5).alias("positives")
    counts = materialize(rows.groupBy("run_id", "score").agg(F.count("*").alias("rows"), positives), "score-counts")
    steps = calibration.fit_calibration(counts, ["run_id"])
    saved = TrackingStore(spark, tracking_root).append("calibration_maps", steps.withColumn("fitted_at", F.current_timestamp()))
    return calibration.calibrate(counts, spark.read.parquet(saved), ["run_id"]).select("run_id", "score", "rows", "positives", "calibrated")


def saved_calibration(store: TrackingStore) -> DataFrame:
    """Steps of the latest calibration map of every run, for
    `operators.calibration.calibrate`."""
    steps = store.read("calibration_maps")
    latest = steps.groupBy("run_id").agg(F.max("fitted_at").alias("fitted_at"))
    return join_on(steps, latest, ["run_id", "fitted_at"]).drop("fitted_at")


# ---------------------------------------------------------------------------
# Multiclass views
# ---------------------------------------------------------------------------

def multiclass_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count per run for every occurring (true class, predicted class) pair."""
    rows = valid_multiclass_rows(spark, data_dir)
    return rows.groupBy("run_id", F.col("label").cast("double").alias("label"), F.col("prediction").cast("double").alias("prediction")).agg(
        F.count(F.lit(1)).alias("rows")
    )


def multiclass_per_label_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Support, tp, fp, precision, recall, F1 and FPR per run and true class."""
    rows = valid_multiclass_rows(spark, data_dir)
    _, per = multiclass.multiclass_metrics(rows, ["run_id"])
    return per.select(
        "run_id",
        "label",
        F.col("support").cast("long").alias("support"),
        F.col("tp_rows").cast("long").alias("tp"),
        F.col("fp_rows").cast("long").alias("fp"),
        F.col("precisionByLabel").alias("precision"),
        F.col("recallByLabel").alias("recall"),
        F.col("f1ByLabel").alias("f_measure"),
        F.col("falsePositiveRateByLabel").alias("fpr"),
    )


def multiclass_fbeta_two(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recall-leaning weighted F-measure (beta 2) beside f1 per run."""
    rows = valid_multiclass_rows(spark, data_dir)
    overall, _ = multiclass.multiclass_metrics(rows, ["run_id"], beta=2.0)
    return overall.select("run_id", F.col("weightedFMeasure").alias("weighted_f_measure"), "f1")


def multiclass_log_loss_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean log loss per run and UTC day over rows carrying probabilities."""
    rows = valid_multiclass_rows(spark, data_dir, ["probability", "scored_at"]).filter(F.col("probability").isNotNull())
    rows = rows.withColumn("day", utc_day("scored_at"))
    loss = multiclass.row_log_loss("label", "probability")
    return rows.groupBy("run_id", "day").agg(F.count(F.lit(1)).alias("rows"), F.avg(loss).alias("log_loss"))


def multiclass_suite_weighted(spark: SparkSession, data_dir: str, tracking_root: str | None = None) -> DataFrame:
    """Weighted multiclass suite per run; negative weights quarantined, null weights count as 1."""
    spec = SCORED_TABLES["mc_scores"]
    raw = read_table(spark, data_dir, "mc_scores")
    TrackingStore(spark, tracking_root).quarantine(negative_weight_rows(raw, spec))
    rows = valid_rows(raw, spec, ["run_id", "label", "prediction", "probability", "weight"], non_negative_weight=True)
    rows = rows.withColumn("weight", weight_or_one())
    return evaluate(rows, "multiclass", ["run_id"], probability="probability", weight="weight").select(*SUITE_COLUMNS)


def per_label_metric_expansion(spark: SparkSession, data_dir: str, labels=(0.0, 1.0, 2.0, 3.0, 4.0, 5.0, 6.0)) -> DataFrame:
    """The five per-label multiclass metrics per run over a given label list;
    labels a run never has give null values."""
    rows = valid_multiclass_rows(spark, data_dir)
    long = evaluate(rows, "multiclass", ["run_id"], labels=list(labels))
    return long.filter(F.col("metric").isin(*multiclass.PER_LABEL)).select("run_id", "metric", "label", "value")


def label_discovery_scalar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct non-null true classes per run of mc_scores."""
    return discover_labels(read_table(spark, data_dir, "mc_scores"), "label", ["run_id"])


# ---------------------------------------------------------------------------
# Multilabel and ranking views
# ---------------------------------------------------------------------------

def multilabel_per_label_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-tag tp, fp, fn, precision, recall and F1 per run of ml_scores."""
    rows = valid_multilabel_rows(spark, data_dir)
    _, per = multilabel.multilabel_metrics(rows, ["run_id"])
    return per.select(
        "run_id",
        "label",
        "tp",
        "fp",
        "fn",
        F.col("precisionByLabel").alias("precision"),
        F.col("recallByLabel").alias("recall"),
        F.col("f1MeasureByLabel").alias("f1"),
    )


def label_discovery_array(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct elements of the true tag arrays per run of ml_scores."""
    return discover_labels(read_table(spark, data_dir, "ml_scores"), "label", ["run_id"])


def ranking_metrics_k_sweep(spark: SparkSession, data_dir: str, ks=(1, 3, 5, 10, 20)) -> DataFrame:
    """MAP@k, precision@k, recall@k and NDCG@k per run for several cut-offs at once."""
    out = ranking.ranking_k_sweep(valid_ranking_rows(spark, data_dir), ["run_id"], list(ks))
    return out.withColumn("k", F.col("k").cast("int"))


# ---------------------------------------------------------------------------
# Across the five families
# ---------------------------------------------------------------------------

def objective_with_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's default objective metric, its value and its direction, over
    all five scored tables. Only the objective is computed for each family."""
    reg = regression.regression_metrics(valid_regression_rows(spark, data_dir), ["run_id"]).select(
        F.lit("regression").alias("family"), "run_id", F.lit("rmse").alias("metric"), F.col("rmse").alias("value")
    )
    binr = binary.binary_areas(valid_binary_rows(spark, data_dir), ["run_id"]).select(
        F.lit("binary").alias("family"), "run_id", F.lit("areaUnderROC").alias("metric"), F.col("area_under_roc").alias("value")
    )
    mc_overall, _ = multiclass.multiclass_metrics(valid_multiclass_rows(spark, data_dir), ["run_id"])
    mc = mc_overall.select(F.lit("multiclass").alias("family"), "run_id", F.lit("f1").alias("metric"), F.col("f1").alias("value"))
    ml_rows = valid_multilabel_rows(spark, data_dir)
    y, p = F.size("label"), F.size("prediction")
    i = multiset_intersection_size("label", "prediction")
    f1_row = F.when(y + p == 0, F.lit(float("nan"))).otherwise(2.0 * i / (y + p))
    ml = ml_rows.groupBy("run_id").agg(F.avg(f1_row).alias("value")).select(
        F.lit("multilabel").alias("family"), "run_id", F.lit("f1Measure").alias("metric"), "value"
    )
    rk_wide = ranking.ranking_metrics(valid_ranking_rows(spark, data_dir), ["run_id"], k=10)
    rk = rk_wide.select(
        F.lit("ranking").alias("family"), "run_id", F.lit("meanAveragePrecision").alias("metric"), F.col("meanAveragePrecision").alias("value")
    )
    out = reg.unionByName(binr).unionByName(mc).unionByName(ml).unionByName(rk)
    return out.withColumn("larger_is_better", F.col("metric") != "rmse")


def scored_rows_audit(spark: SparkSession, data_dir: str, tracking_root: str | None = None) -> DataFrame:
    """Rows per (table, run, reason) that an evaluation rejects or collapses:
    repeats beyond the first copy of an id, null labels or predictions, NaN
    values and negative weights. Rejected rows are written to quarantine."""
    store = TrackingStore(spark, tracking_root)
    parts = []
    quarantined = []
    for name, spec in SCORED_TABLES.items():
        raw = read_table(spark, data_dir, name)
        reasons = spec.audit_reasons()
        per_id = raw.groupBy("run_id", spec.id_col).agg(
            F.count(F.lit(1)).alias("__copies"),
            *[F.max(F.coalesce(c, F.lit(False)).cast("int")).alias(r) for r, c in reasons],
        )
        sums = per_id.groupBy("run_id").agg(
            F.sum(F.col("__copies") - 1).alias("repeated"),
            *[F.sum(r).alias(r) for r, _ in reasons],
        )
        names = ["repeated", *[r for r, _ in reasons]]
        entries = F.array(*[F.struct(F.lit(r).alias("reason"), F.col(r).cast("long").alias("rows")) for r in names])
        parts.append(sums.select(F.lit(name).alias("table"), "run_id", F.explode(entries).alias("__e")).select("table", "run_id", "__e.*"))
        rejected = rejected_rows(raw, spec, include_weight=True).select(
            "source_table", "run_id", F.col(spec.id_col).alias("row_id"), "reasons"
        )
        quarantined.append(rejected)
    all_rejected = quarantined[0]
    for q in quarantined[1:]:
        all_rejected = all_rejected.unionByName(q)
    store.quarantine(all_rejected)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.filter(F.col("rows") > 0)


# ---------------------------------------------------------------------------
# Records of evaluations
# ---------------------------------------------------------------------------

def record_evaluation(store: TrackingStore, rows: DataFrame, family: str, prefix: str, settings: dict, **options) -> DataFrame:
    """Evaluate every run in `rows` and return its record as the tracking tables
    hold it: a row per metric with its `value`, and one per evaluator setting
    with its JSON text as `setting`.

    `options` go to `evaluate`, `settings` name what the evaluator was set to."""
    batch = new_batch_id()
    suite = evaluate(rows, family, ["run_id"], prefix, **options)
    metrics = rows.sparkSession.read.parquet(store.log_metrics(suite.select("run_id", "key", "value"), batch_id=batch))
    given = [(f"{EVALUATOR_CLASS[family]}.{name}", json.dumps(value)) for name, value in settings.items()]
    params = rows.sparkSession.read.parquet(store.log_params(settings_rows(metrics.select("run_id").distinct(), given), batch_id=batch))
    return metrics.select("run_id", "key", "value", F.lit(None).cast("string").alias("setting")).unionByName(
        params.select("run_id", "key", F.lit(None).cast("double").alias("value"), F.col("value_json").alias("setting"))
    )


def configured_evaluation_record(spark: SparkSession, data_dir: str, tracking_root: str | None = None) -> DataFrame:
    """Evaluate every run of mc_scores with a recall-shy F-measure over weighted
    rows and four listed classes, and return its record, settings included. The
    objective is the row `holdout/weightedFMeasure`. Rows with a negative weight
    are quarantined, and a null weight counts as 1."""
    spec, raw, store = SCORED_TABLES["mc_scores"], read_table(spark, data_dir, "mc_scores"), TrackingStore(spark, tracking_root)
    store.quarantine(negative_weight_rows(raw, spec))
    rows = valid_rows(raw, spec, ["run_id", "label", "prediction", "probability", "weight"], non_negative_weight=True)
    options = {"weight": "weight", "probability": "probability", "beta": 0.5, "eps": 0.001}
    settings = {
        "labelCol": "label", "predictionCol": "prediction", "probabilityCol": options["probability"], "weightCol": options["weight"],
        "beta": options["beta"], "eps": options["eps"], "metricName": "weightedFMeasure",
    }
    return record_evaluation(store, rows.withColumn("weight", weight_or_one()), "multiclass", "holdout/", settings, labels=[0.0, 1.0, 2.0, 9.0], **options)


def compare_with_logged(recomputed: DataFrame, metric_log: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Put the latest logged `eval/` value beside each recomputed one.

    `recomputed` has run_id, metric and recomputed. Adds `logged`, `difference`
    and `agrees`: both NaN, the same infinity, or apart by at most `tolerance`
    times the value (times 1 for small ones). All three are null where nothing
    was logged."""
    logged = latest_metric_value(metric_log.filter(F.col("value").isNotNull() & F.col("key").startswith("eval/")))
    logged = logged.select("run_id", F.expr("substr(key, 6)").alias("metric"), F.col("value").alias("logged"))
    ours, theirs = F.col("recomputed"), F.col("logged")
    finite = lambda c: ~F.isnan(c) & (F.abs(c) < float("inf"))
    close = finite(ours) & finite(theirs) & (F.abs(theirs - ours) <= tolerance * F.greatest(F.lit(1.0), F.abs(ours)))
    # equal holds for two NaN and for equal infinities
    return recomputed.join(logged, ["run_id", "metric"], "left").select(
        *recomputed.columns, "logged", (theirs - ours).alias("difference"), F.when(theirs.isNotNull(), (theirs == ours) | close).alias("agrees")
    )


def logged_metric_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the whole-run metrics of every run from its scored rows, for all
    five families, and tell where the values that clients logged differ."""
    rows = {
        "regression": valid_regression_rows(spark, data_dir),
        "binary": valid_binary_rows(spark, data_dir),
        "multiclass": valid_multiclass_rows(spark, data_dir, ["probability"]),
        "multilabel": valid_multilabel_rows(spark, data_dir),
        "ranking": valid_ranking_rows(spark, data_dir),
    }
    suites = [
        evaluate(valid, family, **({"probability": "probability"} if family == "multiclass" else {})).select(F.lit(family).alias("family"), "run_id", "metric", "label", F.col("value").alias("recomputed"))
        for family, valid in rows.items()
    ]
    whole = reduce(DataFrame.unionByName, suites).filter("label IS NULL AND metric <> 'k' AND recomputed IS NOT NULL").drop("label")
    return compare_with_logged(whole, read_table(spark, data_dir, "metric_log"))
