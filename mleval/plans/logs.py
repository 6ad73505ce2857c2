"""Jobs over the append-only tracking logs written by clients.

run_log, metric_log, param_log, artifact_log and boost_log are what tracking
clients send: one row per state change, metric value, config value, artifact
file or boosting round. Rows arrive late or twice, and later rows supersede
earlier ones. These jobs reduce the logs to current state and build the
reports a team looks at: run registry, sweep progress and results, parameter
grids, artifact manifests and boosting curves.

All reductions are grouped aggregations (map-side partial aggregation, no
window over a whole run or sweep), so a run with millions of log rows does
not become one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mleval.functions.keys import parse_metric_key
from mleval.operators.joins import join_on
from mleval.operators.latest import (
    cv_runs,
    has_tag,
    latest_metric_value,
    latest_param_values,
    latest_run_state,
    metrics_wide,
)
from mleval.operators.materialize import materialize
from mleval.operators.prefix import latest_before
from mleval.operators.suite import larger_is_better
from mleval.sinks.store import TrackingStore, new_batch_id
from mleval.sources.tables import read_table

RUN_COLUMNS = [
    "run_id", "project", "name", "sweep_id", "candidate", "fold", "tags", "notes", "status",
    "first_logged_at", "last_logged_at",
]
# Objective key of each evaluator family, as the evaluation jobs log it.
OBJECTIVE_KEYS = ("eval/rmse", "eval/areaUnderROC", "eval/f1", "eval/f1Measure", "eval/meanAveragePrecision")


def _runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_run_state(read_table(spark, data_dir, "run_log"))


# ---------------------------------------------------------------------------
# Run registry
# ---------------------------------------------------------------------------

def run_registry_upsert(spark: SparkSession, data_dir: str, tracking_root: str | None = None) -> DataFrame:
    """Merge run_log into the runs table: one current row per run with its
    latest state and first and last log times. States that the table lacks are
    appended and its view reduces them by the same rule, so an older row never
    overwrites a newer state and merging again adds nothing. Returns the merged
    state of the runs in run_log."""
    store = TrackingStore(spark, tracking_root)
    current = _runs(spark, data_dir)
    rows = store.run_rows(current.withColumn("logged_at", F.col("last_logged_at")))
    store.append("runs", store.unseen("runs", rows))
    merged = store.runs().join(current.select("run_id"), "run_id", "left_semi")
    return merged.select(*RUN_COLUMNS)


def runs_with_tag(spark: SparkSession, data_dir: str, tag: str = "baseline") -> DataFrame:
    """Runs whose current tags contain exactly `tag` (case and blanks matter)."""
    runs = _runs(spark, data_dir)
    return runs.filter(has_tag(F.col("tags"), tag)).select("run_id", "project", "name", "status")


def best_run_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs currently tagged 'best' (refits of winning candidates)."""
    runs = _runs(spark, data_dir)
    return runs.filter(has_tag(F.col("tags"), "best")).select("run_id", "sweep_id", "candidate", "status")


def project_run_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of runs per project and current status, project text as logged."""
    runs = _runs(spark, data_dir)
    return runs.groupBy("project", "status").agg(F.count(F.lit(1)).alias("runs"))


def open_runs_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs whose current status is still running: start, last activity in
    any log, and number of metric points logged."""
    runs = _runs(spark, data_dir).filter(F.col("status") == "running")
    metrics = read_table(spark, data_dir, "metric_log").join(runs.select("run_id"), "run_id", "left_semi")
    activity = metrics.distinct().groupBy("run_id").agg(F.count(F.lit(1)).alias("points"), F.max("logged_at").alias("__m"))
    out = runs.join(activity, "run_id", "left")
    return out.select(
        "run_id",
        "project",
        F.col("first_logged_at").alias("started_at"),
        F.greatest("last_logged_at", "__m").alias("last_activity"),
        F.coalesce("points", F.lit(0).cast("long")).alias("points"),
    )


# ---------------------------------------------------------------------------
# Metrics and params
# ---------------------------------------------------------------------------

def parsed_metric_rows(metric_log: DataFrame) -> DataFrame:
    """Distinct metric_log rows with their keys split and labels normalised."""
    parsed = parse_metric_key(F.col("key"))
    return metric_log.distinct().select(
        "run_id",
        "key",
        parsed["norm_key"].alias("norm_key"),
        parsed["prefix"].alias("prefix"),
        parsed["metric"].alias("metric"),
        parsed["label"].alias("label"),
        F.col("step").cast("long"),
        F.col("value").cast("double"),
        "logged_at",
    )


def ingest_metric_rows(store: TrackingStore, rows: DataFrame, batch_id: str | None = None) -> str:
    """Append rows (metric_log columns) that the metrics table does not hold
    yet; running again over rows already loaded adds nothing."""
    fresh = store.unseen("metrics", rows.select("run_id", "key", "step", "value", "logged_at"))
    batch_id = batch_id or new_batch_id()
    target = store.path("metrics", f"batch={batch_id}")
    parsed_metric_rows(fresh).write.mode("overwrite").parquet(target)
    return target


def metric_history_ingest(spark: SparkSession, data_dir: str, tracking_root: str | None = None) -> DataFrame:
    """Load metric_log into the metrics table: re-sent rows dropped, keys split
    into prefix, metric and label, label spelling normalised."""
    store = TrackingStore(spark, tracking_root)
    log = read_table(spark, data_dir, "metric_log")
    ingest_metric_rows(store, log)
    return parsed_metric_rows(log)


def param_config_upsert(spark: SparkSession, data_dir: str, tracking_root: str | None = None) -> DataFrame:
    """Current configuration per run and param key, upserted into the params
    table: only values that it lacks are added. Returns the merged values of
    the runs in param_log."""
    store = TrackingStore(spark, tracking_root)
    columns = ["run_id", "key", "stage_class", "param", "value_json", "logged_at"]
    current = latest_param_values(read_table(spark, data_dir, "param_log")).select(*columns)
    store.append("params", store.unseen("params", current))
    return store.params().join(current.select("run_id", "key"), ["run_id", "key"], "left_semi").select(*columns)


def run_metric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (run, key): points, NaN points, range, last value and last log time."""
    rows = read_table(spark, data_dir, "metric_log").distinct()
    usable = F.col("value").isNotNull() & ~F.isnan("value")
    last = F.struct(F.col("step").alias("s"), F.col("logged_at").alias("t"), F.col("value").alias("v"))
    agg = rows.groupBy("run_id", "key").agg(
        F.count(F.lit(1)).alias("points"),
        F.sum(F.when(usable, 0).otherwise(1)).cast("long").alias("nan_points"),
        F.min(F.when(usable, F.col("value"))).alias("min_value"),
        F.max(F.when(usable, F.col("value"))).alias("max_value"),
        F.max(last).alias("__last"),
        F.max("logged_at").alias("last_logged_at"),
    )
    return agg.select(
        "run_id", "key", "points", "nan_points", "min_value", "max_value", F.col("__last.v").alias("last_value"), "last_logged_at"
    )


def regression_runs_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per run with its latest logged eval/ regression metrics as columns."""
    metrics = ("rmse", "mse", "r2", "mae", "var")
    return metrics_wide(read_table(spark, data_dir, "metric_log"), {f"eval/{m}": m for m in metrics})


# ---------------------------------------------------------------------------
# Sweeps
# ---------------------------------------------------------------------------

def run_objective_scores(runs: DataFrame, metric_log: DataFrame, skip_nan: bool = True) -> DataFrame:
    """Per run: its family objective key (`objective_key`) and its latest
    logged value (`score`), NaN and null skipped when asked."""
    obj = metric_log.filter(F.col("key").isin(*OBJECTIVE_KEYS))
    run_key = obj.groupBy("run_id").agg(F.max("key").alias("objective_key"))
    scores = latest_metric_value(obj, skip_nan=skip_nan)
    scores = scores.groupBy("run_id").agg(F.max(F.struct("logged_at", "value")).alias("__s"))
    out = runs.join(run_key, "run_id", "left")
    out = out.join(scores.select("run_id", F.col("__s.value").alias("score")), "run_id", "left")
    return out


def candidate_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (sweep_id, candidate) of cross-validation runs: folds with a score,
    objective metric, plain mean and population std of the scores."""
    runs = cv_runs(_runs(spark, data_dir)).select("run_id", "sweep_id", "candidate", "fold")
    metric_log = read_table(spark, data_dir, "metric_log")
    scored = run_objective_scores(runs, metric_log)
    sweep_key = scored.groupBy("sweep_id").agg(F.max("objective_key").alias("__sweep_key"))
    summary = scored.groupBy("sweep_id", "candidate").agg(
        F.count("score").alias("folds"),
        F.max("objective_key").alias("__key"),
        F.avg("score").alias("mean"),
        F.stddev_pop("score").alias("std"),
    )
    summary = summary.join(sweep_key, "sweep_id", "left")
    key = F.coalesce("__key", "__sweep_key")
    metric = F.regexp_replace(key, "^eval/", "")
    return summary.select(
        "sweep_id",
        "candidate",
        "folds",
        metric.alias("metric"),
        "mean",
        "std",
        (metric != "rmse").alias("larger_is_better"),
    )


def cv_summary_from_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-candidate mean and spread of each logged sweep's fold objective scores."""
    return candidate_summary(spark, data_dir)


def best_candidates(summary: DataFrame) -> DataFrame:
    """Winner per sweep by the metric's direction; ties to the lowest
    candidate; candidates without a mean are never chosen."""
    adjusted = F.when(F.col("larger_is_better"), -F.col("mean")).otherwise(F.col("mean"))
    pick = F.struct(adjusted.alias("a"), F.col("candidate").alias("c"), F.col("mean").alias("m"), F.col("metric").alias("k"))
    agg = summary.filter(F.col("mean").isNotNull()).groupBy("sweep_id").agg(F.min(pick).alias("__b"))
    return agg.select(
        "sweep_id", F.col("__b.c").alias("best_candidate"), F.col("__b.k").alias("metric"), F.col("__b.m").alias("mean")
    )


def sweep_best_candidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each logged sweep's winning candidate from its fold runs' objective scores."""
    return best_candidates(candidate_summary(spark, data_dir))


def best_tag_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Does the run tagged best refit the candidate the fold scores favour?"""
    best = best_candidates(candidate_summary(spark, data_dir)).select("sweep_id", "best_candidate")
    runs = _runs(spark, data_dir)
    tagged = (
        runs.filter(F.col("sweep_id").isNotNull() & has_tag(F.col("tags"), "best"))
        .groupBy("sweep_id")
        .agg(F.min("candidate").alias("tagged_candidate"))
    )
    out = best.join(tagged, "sweep_id", "full")
    agrees = F.coalesce(F.col("best_candidate") == F.col("tagged_candidate"), F.lit(False))
    return out.select("sweep_id", "best_candidate", "tagged_candidate", agrees.alias("agrees"))


def refit_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit in-sample objective against the cross-validated mean of the same
    candidate, per logged sweep."""
    runs = _runs(spark, data_dir)
    refit = (
        runs.filter(F.col("sweep_id").isNotNull() & has_tag(F.col("tags"), "best"))
        .groupBy("sweep_id")
        .agg(F.min(F.struct("run_id", "candidate")).alias("__r"))
        .select("sweep_id", F.col("__r.run_id").alias("run_id"), F.col("__r.candidate").alias("candidate"))
    )
    summary = candidate_summary(spark, data_dir)
    sweep_metric = summary.groupBy("sweep_id").agg(F.max("metric").alias("metric"))
    cv_mean = summary.select("sweep_id", "candidate", F.col("mean").alias("cv_mean"))
    out = refit.join(sweep_metric, "sweep_id", "inner")
    out = out.join(cv_mean, ["sweep_id", "candidate"], "left")
    metric_log = read_table(spark, data_dir, "metric_log").filter(F.col("key").startswith("train/"))
    train = latest_metric_value(metric_log, skip_nan=True).select("run_id", "key", F.col("value").alias("train_score"))
    out = out.withColumn("key", F.concat(F.lit("train/"), F.col("metric")))
    out = out.join(train, ["run_id", "key"], "left")
    out = out.filter(F.col("train_score").isNotNull() & F.col("cv_mean").isNotNull())
    return out.select(
        "sweep_id", "run_id", "candidate", "metric", "train_score", "cv_mean", (F.col("train_score") - F.col("cv_mean")).alias("gap")
    )


def sweep_completion_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per logged sweep: fold runs by current status and whether every
    (candidate, fold) cell has a finished run."""
    runs = _runs(spark, data_dir)
    cv = cv_runs(runs)
    status = lambda s: F.sum(F.when(F.col("status") == s, 1).otherwise(0)).cast("long")
    cells = cv.filter(F.col("status") == "finished").select("sweep_id", "candidate", "fold").distinct()
    finished_cells = cells.groupBy("sweep_id").agg(F.count(F.lit(1)).alias("__cells"))
    agg = cv.groupBy("sweep_id").agg(
        F.countDistinct("candidate").alias("candidates"),
        F.countDistinct("fold").alias("folds"),
        F.count(F.lit(1)).alias("runs"),
        status("finished").alias("finished"),
        status("failed").alias("failed"),
        status("crashed").alias("crashed"),
        status("running").alias("running"),
    )
    refits = (
        runs.filter(F.col("sweep_id").isNotNull() & has_tag(F.col("tags"), "best"))
        .groupBy("sweep_id")
        .agg(F.count(F.lit(1)).alias("refit_runs"))
    )
    out = agg.join(finished_cells, "sweep_id", "left")
    out = out.join(refits, "sweep_id", "left")
    complete = F.coalesce(F.col("__cells"), F.lit(0)) == F.col("candidates") * F.col("folds")
    return out.select(
        "sweep_id", "candidates", "folds", "runs", "finished", "failed", "crashed", "running",
        complete.alias("complete"), F.coalesce("refit_runs", F.lit(0).cast("long")).alias("refit_runs"),
    )


def _run_param(param_log: DataFrame, key_filter: Column) -> DataFrame:
    """Latest non-null value_json per run among keys matching `key_filter`
    (greatest logged_at, ties: greatest text)."""
    rows = param_log.filter(key_filter & F.col("value_json").isNotNull())
    agg = rows.groupBy("run_id").agg(F.max(F.struct("logged_at", "value_json")).alias("__p"))
    return agg.select("run_id", F.col("__p.value_json").alias("value_json"))


def sweep_param_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """regParam configured for each candidate's fold runs; disagreeing runs
    give several rows, runs without the key a null value."""
    cv = cv_runs(_runs(spark, data_dir)).select("run_id", "sweep_id", "candidate")
    reg = _run_param(read_table(spark, data_dir, "param_log"), F.col("key").endswith(".regParam"))
    out = cv.join(reg, "run_id", "left")
    return out.groupBy("sweep_id", "candidate", "value_json").agg(F.count(F.lit(1)).alias("runs"))


def sweep_varying_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Param keys whose value differs between a sweep's runs, or that some of
    its runs lack: the tuned dimensions of the grid."""
    cv = cv_runs(_runs(spark, data_dir)).select("run_id", "sweep_id")
    params = latest_param_values(read_table(spark, data_dir, "param_log").filter(F.col("value_json").isNotNull()))
    sweep_size = cv.groupBy("sweep_id").agg(F.count(F.lit(1)).alias("__runs"))
    per_key = cv.join(params.select("run_id", "key", "value_json"), "run_id")
    agg = per_key.groupBy("sweep_id", "key").agg(
        F.countDistinct("value_json").alias("values"), F.countDistinct("run_id").alias("__with")
    )
    out = agg.join(sweep_size, "sweep_id", "inner")
    out = out.withColumn("missing", F.col("__runs") - F.col("__with"))
    return out.filter((F.col("values") > 1) | (F.col("missing") > 0)).select("sweep_id", "key", "values", "missing")


def params_metrics_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cross-validation run's tuned regParam beside its objective score."""
    cv = cv_runs(_runs(spark, data_dir)).select("run_id", "sweep_id", "candidate", "fold")
    reg = _run_param(read_table(spark, data_dir, "param_log"), F.col("key").endswith(".regParam"))
    metric_log = read_table(spark, data_dir, "metric_log")
    scored = run_objective_scores(cv, metric_log, skip_nan=False)
    sweep_key = scored.groupBy("sweep_id").agg(F.max("objective_key").alias("__sweep_key"))
    out = scored.join(sweep_key, "sweep_id", "left")
    out = out.join(reg, "run_id", "left")
    metric = F.regexp_replace(F.coalesce("objective_key", "__sweep_key"), "^eval/", "")
    return out.select(
        "run_id", "sweep_id", "candidate", "fold",
        F.col("value_json").try_cast("double").alias("reg_param"),
        metric.alias("metric"),
        "score",
    )


# ---------------------------------------------------------------------------
# Artifacts
# ---------------------------------------------------------------------------

def artifact_manifest(artifact_log: DataFrame) -> DataFrame:
    """One row per (run_id, artifact, version): file count, bytes, missing
    checksums, type, last log time and whether it is the latest version."""
    files = artifact_log.dropDuplicates(["run_id", "artifact", "version", "rel_path"])
    agg = files.groupBy("run_id", "artifact", "version").agg(
        F.max("type").alias("type"),
        F.count(F.lit(1)).alias("files"),
        F.sum("size").cast("long").alias("total_size"),
        F.sum(F.when(F.col("sha256").isNull(), 1).otherwise(0)).cast("long").alias("missing_checksums"),
        F.max("logged_at").alias("logged_at"),
    )
    latest = agg.groupBy("run_id", "artifact").agg(F.max("version").alias("__latest"))
    out = join_on(agg, latest, ["run_id", "artifact"], "inner")
    return out.select(
        "run_id", "artifact", "version", "type", "files", "total_size", "missing_checksums", "logged_at",
        (F.col("version") == F.col("__latest")).alias("is_latest"),
    )


def artifact_manifest_build(spark: SparkSession, data_dir: str, tracking_root: str | None = None) -> DataFrame:
    """Build and store the manifest of every logged model artifact version;
    versions with missing checksums are flagged by a count above 0."""
    store = TrackingStore(spark, tracking_root)
    manifest = artifact_manifest(read_table(spark, data_dir, "artifact_log"))
    target = store.path("artifact_manifest", f"batch={new_batch_id()}")
    manifest.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


# ---------------------------------------------------------------------------
# Baselines
# ---------------------------------------------------------------------------

def baseline_comparison_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the objective of every finished run with the baseline in force:
    the run tagged `baseline` of the same project, upper or lower case and outer
    white space aside, that started last before it. `worse` tells whether the
    metric moved in the wrong direction; a run without a baseline has nulls."""
    project = F.lower(F.regexp_replace("project", r"^\s+|\s+$", ""))
    runs = _runs(spark, data_dir).filter("status = 'finished'")
    runs = runs.select("run_id", project.alias("project"), F.col("first_logged_at").alias("started_at"), has_tag(F.col("tags"), "baseline").alias("is_baseline"))
    scores = latest_metric_value(read_table(spark, data_dir, "metric_log"), list(OBJECTIVE_KEYS), skip_nan=True)
    scores = scores.select("run_id", F.substring_index("key", "/", -1).alias("metric"), F.col("value").alias("score"))
    scored = materialize(scores.join(runs, "run_id"), "scored-runs")

    place = ["project", "metric"]
    first = F.min(F.struct("run_id", "score"))  # of baselines that started together
    baselines = scored.filter("is_baseline").groupBy(*place, "started_at").agg(first.alias("b"))
    baselines = baselines.select(*place, "started_at", F.col("b.run_id").alias("baseline_run_id"), F.col("b.score").alias("baseline_score"))
    compared = latest_before(scored, baselines, place, "started_at").withColumn("change", F.col("score") - F.col("baseline_score"))
    smaller = [key.split("/")[1] for key in OBJECTIVE_KEYS if not larger_is_better(key.split("/")[1])]
    worse = F.when(F.col("metric").isin(*smaller), F.col("change") > 0).otherwise(F.col("change") < 0)
    return compared.select("run_id", "metric", "score", "baseline_run_id", "baseline_score", "change", worse.alias("worse"))
