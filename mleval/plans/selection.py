"""Model selection jobs on train_rows.

The standard workflow is k-fold cross-validation of a one-feature ridge line
(`label` on `x`) over a regParam grid, with one tracked run per (fold,
candidate), the best candidate refit on all usable rows in a run tagged
`best`, and the returned model scoring new rows.

Usable rows have x and label, a fold in 0..k-1, and count once per row_id;
the others are quarantined with a reason. The k x m fold fits are one
aggregation (`fold_moments`), the hold-out suites one more pass over the rows,
and everything that reaches the driver (coefficients, per-candidate means) is
bounded by the size of the grid, not by the data.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
from dataclasses import dataclass
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.ml.tuning import CrossValidatorModel, TrainValidationSplitModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mleval.functions.columns import hash_fold, hash_fraction
from mleval.operators import regression
from mleval.operators.joins import join_on
from mleval.operators.materialize import materialize
from mleval.operators.selection import (
    RidgeLineModel,
    RidgeLineRegression,
    fold_counts,
    fold_lines,
    fold_moments,
    holdout_suites,
    require_all_folds,
)
from mleval.operators.suite import larger_is_better
from mleval.sinks.store import TrackingStore, new_batch_id
from mleval.sources.tables import read_table

REG_PARAMS = (0.0, 1000.0, 10000.0)
FOLDS = (0, 1, 2)
PROJECT = "ridge-line-selection"
SUITE = regression.METRICS
RUN_SCHEMA = (
    "run_id STRING, project STRING, name STRING, sweep_id STRING, candidate INT, fold INT, "
    "tags ARRAY<STRING>, notes STRING, status STRING"
)


def _base36(n: int, width: int = 8) -> str:
    digits = "0123456789abcdefghijklmnopqrstuvwxyz"
    out = ""
    for _ in range(width):
        n, r = divmod(n, 36)
        out = digits[r] + out
    return out


def derived_id(*parts) -> str:
    """Stable 25-character base-36 id from the given parts, a whole md5's worth
    of bits, so that generated runs never share an id."""
    digest = hashlib.md5("|".join(str(p) for p in parts).encode()).hexdigest()
    return _base36(int(digest, 16), 25)


def data_fingerprint(rows: DataFrame) -> str:
    """Changes with any row's content, not with the order of the rows."""
    row_hash = F.xxhash64(*rows.columns).cast("decimal(20,0)")
    count, total = rows.agg(F.count("*"), F.sum(row_hash)).first()
    return f"{count}:{total}"


def refit_notes(candidate: int, metric: str, mean: float, folds) -> str:
    """What the best run of a sweep is, for readers of the runs table."""
    return f"candidate {candidate}, mean {metric} {mean:.6g} over {len(folds)} folds, refit on all folds"


def sweep_id_for(data_dir: str, rows: DataFrame, reg_params, folds, x: str = "x", label: str = "label") -> str:
    """Same id, and so a resumed sweep, only for the same data and grid."""
    return "sw-" + derived_id("ridge-line", data_dir, data_fingerprint(rows), tuple(reg_params), tuple(folds), x, label)


# ---------------------------------------------------------------------------
# Usable rows
# ---------------------------------------------------------------------------


def usable_rows(train_rows: DataFrame, folds=FOLDS, columns=("row_id", "x", "label", "fold"), require=("x", "label")) -> DataFrame:
    cond = F.col("fold").isin(*folds)
    for c in require:
        cond = cond & F.col(c).isNotNull()
    return train_rows.filter(F.coalesce(cond, F.lit(False))).select(*columns).dropDuplicates(["row_id"])


def rejected_training_rows(train_rows: DataFrame, folds=FOLDS, require=("x", "label")) -> DataFrame:
    reasons = [F.when(F.col(c).isNull(), F.lit(f"null_{c}")) for c in require]
    reasons.append(F.when(~F.coalesce(F.col("fold").isin(*folds), F.lit(False)), F.lit("fold_outside_range")))
    # the columns the sweep reads, so both passes scan the same narrow set
    tagged = train_rows.select("row_id", *require, "fold", F.array_compact(F.array(*reasons)).alias("reasons"))
    return tagged.filter(F.size("reasons") > 0).distinct().withColumn("source_table", F.lit("train_rows"))


# ---------------------------------------------------------------------------
# Tracked cross-validation of the ridge line
# ---------------------------------------------------------------------------


@dataclass
class SweepResult:
    sweep_id: str
    summary: DataFrame
    score_matrix: DataFrame
    best_candidate: int
    best_run_id: str
    model: CrossValidatorModel
    refit: DataFrame


def _suite_long(wide: DataFrame, keys: list[str], prefix: str) -> DataFrame:
    entries = F.array(*[F.struct(F.lit(f"{prefix}{m}").alias("key"), F.col(m).cast("double").alias("value")) for m in (*SUITE, "rows")])
    return wide.select(*keys, F.explode(entries).alias("__e")).select(*keys, "__e.*")


def _model_params(run_id: str, model: RidgeLineModel) -> list[tuple[str, str, str]]:
    prefix = model.uid.split("_")[0]
    out = []
    for p, v in model.extractParamMap().items():
        out.append((run_id, f"{prefix}.{p.name}", json.dumps(v)))
    return out


def ridge_line_cross_validation(
    spark: SparkSession,
    rows: DataFrame,
    sweep_id: str,
    store: TrackingStore,
    reg_params=REG_PARAMS,
    folds=FOLDS,
    x: str = "x",
    label: str = "label",
    collect_sub_models: bool = False,
    project: str = PROJECT,
) -> SweepResult:
    """k-fold cross-validation of the ridge line over `reg_params`, tracked.

    Each (fold, candidate) is a run with its params and full regression suite
    under `eval/`; runs of this sweep already finished in the store are not
    refit (resume after a stop). The per-candidate mean and population std
    of hold-out rmse are stored, the best candidate (smallest mean, ties to
    the lowest candidate) is refit on all rows in a run tagged `best` with its
    suite under `train/`, and a `CrossValidatorModel` is returned.
    """
    pairs = [(f, c) for f in folds for c in range(len(reg_params))]
    run_ids = {(f, c): derived_id(sweep_id, c, f) for f, c in pairs}
    done = {
        (r["fold"], r["candidate"])
        for r in store.runs(F.col("sweep_id") == sweep_id)
        .filter((F.col("status") == "finished") & F.col("fold").isNotNull())
        .select("fold", "candidate")
        .collect()
    }
    pending = [p for p in pairs if p not in done]
    ids = spark.createDataFrame([(f, c, run_ids[(f, c)]) for f, c in pairs], "fold INT, candidate INT, run_id STRING")

    if pending:
        pending_folds = sorted({f for f, _ in pending})
        moments = fold_moments(rows.withColumn("__all", F.lit(0)), ["__all"], pending_folds, x, label).drop("__all")
        lines = fold_lines(moments, [], reg_params).select("fold", "candidate", "reg_param", "slope", "intercept")
        coef_rows = [r for r in lines.collect() if (r["fold"], r["candidate"]) in pending]  # of folds x candidates rows
        wide = join_on(holdout_suites(rows, coef_rows, x, label), F.broadcast(ids), ["fold", "candidate"], "inner")

        started_at = dt.datetime.now(dt.timezone.utc)
        params = []
        for r in coef_rows:
            rid = run_ids[(r["fold"], r["candidate"])]
            model = RidgeLineModel(inputCol=x, labelCol=label, regParam=r["reg_param"], slope=r["slope"], intercept=r["intercept"])
            params += [(rid, k.replace("RidgeLineModel", "RidgeLineRegression"), v) for _, k, v in _model_params(rid, model)]
            params += [(rid, "CrossValidator.fold", json.dumps(r["fold"])), (rid, "CrossValidator.candidate", json.dumps(r["candidate"]))]
        metrics_rows = store.metric_rows(_suite_long(wide, ["run_id"], "eval/"))
        # Params and metrics are independent batches, written concurrently; the
        # finished states follow only once both are stored, so a resumed sweep
        # never trusts a run whose results are missing.
        store.append_many(
            [
                ("params", store.param_rows(spark.createDataFrame(params, "run_id STRING, key STRING, value_json STRING"))),
                ("metrics", metrics_rows),
            ]
        )
        finished_at = dt.datetime.now(dt.timezone.utc)
        states = []
        for f, c in pending:
            name = f"RidgeLineRegression-c{c}-f{f}"
            states.append((run_ids[(f, c)], project, name, sweep_id, c, f, [], None, "running", started_at))
            states.append((run_ids[(f, c)], project, name, sweep_id, c, f, [], None, "finished", finished_at))
        store.log_runs(spark.createDataFrame(states, RUN_SCHEMA + ", logged_at TIMESTAMP"))

    # Score matrix of the whole sweep, from the tracked fold runs.
    metrics = store.metrics(F.col("run_id").isin(*run_ids.values())).join(F.broadcast(ids), "run_id", "inner")
    keys = [f"eval/{m}" for m in (*SUITE, "rows")]
    pick = lambda k: F.max(F.when(F.col("key") == k, F.struct("logged_at", "value")))
    matrix = metrics.filter(F.col("key").isin(*keys)).groupBy("fold", "candidate").agg(*[pick(k).alias(k.split("/")[1]) for k in keys])
    regs = spark.createDataFrame([(c, float(r)) for c, r in enumerate(reg_params)], "candidate INT, reg_param DOUBLE")
    matrix = matrix.select("fold", "candidate", *[F.col(f"{m}.value").alias(m) for m in (*SUITE, "rows")])
    matrix = join_on(matrix, F.broadcast(regs), ["candidate"], "inner").select(
        "fold", "candidate", "reg_param", F.col("rows").cast("long").alias("rows"), *SUITE
    )
    matrix_rows = matrix.collect()  # folds x candidates rows
    matrix = spark.createDataFrame(matrix_rows, matrix.schema)

    # Per-candidate mean and population std of the hold-out objective.
    by_cand: dict[int, list[float]] = {c: [] for c in range(len(reg_params))}
    for r in matrix_rows:
        by_cand[r["candidate"]].append(r["rmse"])
    means, stds = [], []
    for c in range(len(reg_params)):
        vals = [v for v in by_cand[c] if v is not None]
        if len(vals) != len(folds) or not vals:
            means.append(None)
            stds.append(None)
            continue
        m = sum(vals) / len(vals)
        means.append(m)
        stds.append((sum((v - m) ** 2 for v in vals) / len(vals)) ** 0.5)
    sign = -1.0 if larger_is_better("rmse") else 1.0
    usable = [c for c in range(len(reg_params)) if means[c] is not None and means[c] == means[c]]
    if not usable:
        raise ValueError(f"sweep {sweep_id}: no candidate has a usable mean score")
    best = min(usable, key=lambda c: (sign * means[c], c))
    summary = spark.createDataFrame(
        [(c, float(reg_params[c]), means[c], stds[c], c == best) for c in range(len(reg_params))],
        "candidate INT, reg_param DOUBLE, mean_rmse DOUBLE, std_rmse DOUBLE, is_best BOOLEAN",
    )
    # Refit the winner on all usable rows, tracked as the best run.
    best_run = derived_id(sweep_id, "refit")
    refit_started = dt.datetime.now(dt.timezone.utc)
    estimator = RidgeLineRegression(inputCol=x, labelCol=label, regParam=float(reg_params[best]))
    best_model = estimator.fit(rows)
    fitted = best_model.transform(rows)
    refit_wide = regression.regression_metrics(fitted.withColumn("__all", F.lit(0)), ["__all"], label=label, prediction="prediction").drop("__all")
    refit_row = refit_wide.first()
    refit_metrics = [(best_run, f"train/{m}", float(refit_row[m]) if refit_row[m] is not None else None) for m in SUITE]
    refit_metrics += [(best_run, f"cv/mean_rmse:{c}", means[c]) for c in range(len(reg_params))]
    refit_metrics += [(best_run, f"cv/std_rmse:{c}", stds[c]) for c in range(len(reg_params))]
    store.append_many(
        [
            ("params", store.param_rows(spark.createDataFrame(_model_params(best_run, best_model), "run_id STRING, key STRING, value_json STRING"))),
            ("metrics", store.metric_rows(spark.createDataFrame(refit_metrics, "run_id STRING, key STRING, value DOUBLE"))),
            ("cv_summary", summary.withColumn("sweep_id", F.lit(sweep_id)).withColumn("metric", F.lit("rmse"))),
        ]
    )
    notes = refit_notes(best, "rmse", means[best], folds)
    refit_states = [
        (best_run, project, "RidgeLineRegression-best", sweep_id, best, None, ["best"], notes, status, at)
        for status, at in (("running", refit_started), ("finished", dt.datetime.now(dt.timezone.utc)))
    ]
    store.log_runs(spark.createDataFrame(refit_states, RUN_SCHEMA + ", logged_at TIMESTAMP"))

    sub_models = None
    if collect_sub_models:
        params = store.params(F.col("run_id").isin(*run_ids.values())).collect()
        by_run: dict[str, dict] = {}
        for p in params:
            by_run.setdefault(p["run_id"], {})[p["param"]] = json.loads(p["value_json"]) if p["value_json"] else None
        sub_models = []
        for f in folds:
            row = []
            for c in range(len(reg_params)):
                vals = by_run.get(run_ids[(f, c)], {})
                row.append(RidgeLineModel(inputCol=x, labelCol=label, regParam=float(reg_params[c]), slope=vals.get("slope"), intercept=vals.get("intercept")))
            sub_models.append(row)
    cv_model = CrossValidatorModel(best_model, [m if m is not None else float("nan") for m in means], sub_models, [s if s is not None else float("nan") for s in stds])
    refit = spark.createDataFrame(
        [(float(reg_params[best]), best_model.getSlope(), best_model.getIntercept(), *[refit_row[m] for m in SUITE])],
        "reg_param DOUBLE, slope DOUBLE, intercept DOUBLE, rmse DOUBLE, mse DOUBLE, r2 DOUBLE, mae DOUBLE, var DOUBLE",
    )
    return SweepResult(sweep_id, summary, matrix, best, best_run, cv_model, refit)


def run_ridge_sweep(spark: SparkSession, data_dir: str, tracking_root: str | None = None, collect_sub_models: bool = False) -> SweepResult:
    """Quarantine unusable train_rows and run the tracked ridge-line sweep."""
    from concurrent.futures import ThreadPoolExecutor

    from pyspark import inheritable_thread_target

    store = TrackingStore(spark, tracking_root)
    raw = read_table(spark, data_dir, "train_rows")
    rows = materialize(usable_rows(raw))  # the sweep reads them several times
    sweep = sweep_id_for(data_dir, rows, REG_PARAMS, FOLDS)
    # The quarantine write is an independent job: run it beside the sweep.
    with ThreadPoolExecutor(max_workers=1) as pool:
        quarantined = pool.submit(inheritable_thread_target(spark)(store.quarantine), rejected_training_rows(raw))
        result = ridge_line_cross_validation(spark, rows, sweep, store, collect_sub_models=collect_sub_models)
        quarantined.result()
    return result


def cross_validation_sweep(spark: SparkSession, data_dir: str, tracking_root: str | None = None) -> DataFrame:
    """Three-fold cross-validation of the ridge line over regParam 0, 1000,
    10000: mean and population std of hold-out rmse per candidate, best marked."""
    return run_ridge_sweep(spark, data_dir, tracking_root).summary


def cv_score_matrix(spark: SparkSession, data_dir: str, tracking_root: str | None = None) -> DataFrame:
    """Full hold-out regression suite of every (fold, candidate) pair."""
    return run_ridge_sweep(spark, data_dir, tracking_root).score_matrix


def best_model_refit(spark: SparkSession, data_dir: str, tracking_root: str | None = None) -> DataFrame:
    """The winning candidate refit on all usable rows and its in-sample suite."""
    return run_ridge_sweep(spark, data_dir, tracking_root).refit


def _scoring_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_table(spark, data_dir, "train_rows")
    return raw.filter(F.col("x").isNotNull()).select("row_id", "x").dropDuplicates(["row_id"])


def cv_best_model_scoring(spark: SparkSession, data_dir: str, tracking_root: str | None = None) -> DataFrame:
    """Score every row_id with non-null x by the model cross-validation returns."""
    sweep = run_ridge_sweep(spark, data_dir, tracking_root)
    return sweep.model.transform(_scoring_rows(spark, data_dir)).select("row_id", "prediction")


# ---------------------------------------------------------------------------
# Saved models as tracked artifacts
# ---------------------------------------------------------------------------


def stage_metadata(model) -> list[tuple[str, str, str, str]]:
    """(stage_path, stage_class, stage_uid, params as JSON) of every stage,
    nested pipelines expanded."""
    out = []

    def walk(stage, path):
        if isinstance(stage, PipelineModel):
            for i, s in enumerate(stage.stages):
                walk(s, f"{path}/{i}" if path else str(i))
            return
        params = {p.name: v for p, v in stage.extractParamMap().items()}
        cls = f"{type(stage).__module__}.{type(stage).__name__}"
        out.append((path or "0", cls, stage.uid, json.dumps(params, default=str, sort_keys=True)))

    walk(model, "")
    return out


def _model_files(spark: SparkSession, run_id: str, version: int, uri: str) -> DataFrame:
    """One row per file of a saved model, with size and checksum."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(uri)
    return files.select(
        F.lit(run_id).alias("run_id"),
        F.lit(f"spark-pipeline-{run_id}").alias("artifact"),
        F.lit("model").alias("type"),
        F.lit(version).alias("version"),
        F.lit(uri).alias("uri"),
        F.substring_index("path", uri.split(":")[-1].lstrip("/") + "/", -1).alias("rel_path"),
        F.col("length").alias("size"),
        F.sha2("content", 256).alias("sha256"),
    )


def log_models(spark: SparkSession, store: TrackingStore, models: dict) -> None:
    """Save the first model of each of some runs ({run_id: model}) and record
    their files in one batch. A model left by a stopped job is replaced."""
    parts = []
    for run_id, model in models.items():
        uri = store.path("models", f"spark-pipeline-{run_id}", "v0")
        pipeline = model if isinstance(model, PipelineModel) else PipelineModel(stages=[model])
        pipeline.write().overwrite().save(uri)
        parts.append(_model_files(spark, run_id, 0, uri))
    store.log_artifacts(reduce(DataFrame.unionByName, parts))


def logged_model_folders(store: TrackingStore, run_ids: list[str]) -> dict[str, str]:
    """Folder of the latest model of each run that has one."""
    rows = store.read("artifacts").filter(F.col("run_id").isin(run_ids) & (F.col("type") == "model"))
    latest = rows.groupBy("run_id").agg(F.max(F.struct("version", "uri")).alias("v"))
    return {r["run_id"]: r["v"]["uri"] for r in latest.collect()}


def log_model(spark: SparkSession, store: TrackingStore, run_id: str, model, version: int | None = None) -> DataFrame:
    """Save `model` under the tracking root and record it as artifact
    `spark-pipeline-<run_id>` of type `model`: one row per file with size and
    sha256 (computed by a distributed binaryFile scan), and each stage's
    class, uid and params as params of the run. `model` may also be the folder
    of a saved PipelineModel, which stays where it is. Returns the file rows."""
    artifact = f"spark-pipeline-{run_id}"
    existing = store.read("artifacts").filter((F.col("run_id") == run_id) & (F.col("artifact") == artifact))
    if version is None:
        last = existing.agg(F.max("version")).first()[0]
        version = 0 if last is None else last + 1
    if isinstance(model, str):
        uri, logged = model.rstrip("/"), PipelineModel.load(model)
    else:
        uri = store.path("models", artifact, f"v{version}")
        logged = model if isinstance(model, PipelineModel) else PipelineModel(stages=[model])
        logged.write().overwrite().save(uri)
    batch = new_batch_id()
    target = store.log_artifacts(_model_files(spark, run_id, version, uri), batch_id=batch)
    meta = stage_metadata(logged)
    params = []
    for path, cls, uid, params_json in meta:
        params += [
            (run_id, f"artifact.{artifact}.{path}.class", json.dumps(cls)),
            (run_id, f"artifact.{artifact}.{path}.uid", json.dumps(uid)),
            (run_id, f"artifact.{artifact}.{path}.params", params_json),
        ]
    store.log_params(spark.createDataFrame(params, "run_id STRING, key STRING, value_json STRING"), batch_id=batch)
    return spark.read.parquet(target)


def load_model(store: TrackingStore, run_id: str, version: int | None = None):
    """Load the logged model of a run (latest version by default)."""
    artifact = f"spark-pipeline-{run_id}"
    rows = store.read("artifacts").filter((F.col("run_id") == run_id) & (F.col("artifact") == artifact))
    if version is not None:
        rows = rows.filter(F.col("version") == version)
    row = rows.agg(F.max(F.struct("version", "uri")).alias("v")).first()["v"]
    if row is None:
        raise ValueError(f"no logged model for run {run_id}")
    return PipelineModel.load(row["uri"])


def model_artifact_log(spark: SparkSession, data_dir: str, tracking_root: str | None = None) -> DataFrame:
    """Save the refit best model as a tracked artifact: one row per file with
    size and checksum, stage metadata recorded as run params."""
    store = TrackingStore(spark, tracking_root)
    sweep = run_ridge_sweep(spark, data_dir, tracking_root)
    files = log_model(spark, store, sweep.best_run_id, sweep.model.bestModel)
    return files.select("run_id", "artifact", "type", "version", "rel_path", "size", "sha256")


def model_save_and_reload(spark: SparkSession, data_dir: str, tracking_root: str | None = None) -> DataFrame:
    """Save the refit best model as a tracked artifact, load it back and score
    every row_id with non-null x with the loaded model."""
    store = TrackingStore(spark, tracking_root)
    sweep = run_ridge_sweep(spark, data_dir, tracking_root)
    files = log_model(spark, store, sweep.best_run_id, sweep.model.bestModel)
    version = files.agg(F.max("version")).first()[0]
    loaded = load_model(store, sweep.best_run_id, version)
    return loaded.transform(_scoring_rows(spark, data_dir)).select("row_id", "prediction")


# ---------------------------------------------------------------------------
# Other selection jobs
# ---------------------------------------------------------------------------


def train_validation_split_sweep(spark: SparkSession, data_dir: str, train_ratio: float = 0.75) -> DataFrame:
    """Single hold-out selection: rows with md5 fraction of row_id below
    `train_ratio` train every candidate line, the rest validate it."""
    raw = read_table(spark, data_dir, "train_rows")
    rows = raw.filter(F.col("x").isNotNull() & F.col("label").isNotNull()).select("row_id", "x", "label").dropDuplicates(["row_id"])
    rows = rows.withColumn("fold", F.when(hash_fraction("row_id") < train_ratio, F.lit(1)).otherwise(F.lit(0)))
    # "fold 0" is the validation part: lines fit on fold != 0 are the training lines.
    moments = fold_moments(rows.withColumn("__all", F.lit(0)), ["__all"], [0]).drop("__all")
    lines = fold_lines(moments, [], REG_PARAMS).select("fold", "candidate", "slope", "intercept").collect()
    # One row per grid entry: collect them and mark the winner on the driver.
    reg_param = F.element_at(F.array(*[F.lit(float(r)) for r in REG_PARAMS]), F.col("candidate") + 1)
    cands = holdout_suites(rows, lines).select("candidate", reg_param.alias("reg_param"), F.col("rmse").alias("validation_rmse")).collect()
    usable = [r for r in cands if r.validation_rmse is not None and r.validation_rmse == r.validation_rmse]
    best = min(usable, key=lambda r: (r.validation_rmse, r.candidate)).candidate if usable else None
    return spark.createDataFrame(
        [(r.candidate, r.reg_param, r.validation_rmse, r.candidate == best) for r in sorted(cands, key=lambda r: r.candidate)],
        "candidate INT, reg_param DOUBLE, validation_rmse DOUBLE, is_best BOOLEAN",
    )


def ridge_line_holdout(
    spark: SparkSession,
    rows: DataFrame,
    store: TrackingStore,
    sweep_id: str,
    reg_params=REG_PARAMS,
    train_ratio: float = 0.75,
    project: str = "ridge-line-holdout",
) -> TrainValidationSplitModel:
    """Select a ridge line by a single hold-out and refit it on all rows.

    `rows` has row_id, x and label, none null. Rows whose md5 fraction of row_id
    is below `train_ratio` fit a line for each of `reg_params`, and the others
    score it. Every candidate is a finished run with its params and its suite
    under `eval/`; the one with the smallest rmse (the first among equals) is
    refitted in a run tagged `best`, with its suite under `train/`. The returned
    model scores new rows and has the candidates' validation scores."""
    held = F.when(hash_fraction("row_id") < train_ratio, 1).otherwise(0)
    split = materialize(rows.select("row_id", "x", "label", held.alias("fold")))  # lines of fold 0 are fitted on the rest
    moments = fold_moments(split.withColumn("__all", F.lit(0)), ["__all"], [0]).drop("__all")
    lines = fold_lines(moments, [], reg_params).select("candidate", "fold", "reg_param", "slope", "intercept").collect()
    scores = {r["candidate"]: r for r in holdout_suites(split, lines).collect()}
    rmse = [scores[c]["rmse"] if c in scores else None for c in range(len(reg_params))]
    usable = [c for c, v in enumerate(rmse) if v is not None and v == v]
    if not usable:
        raise ValueError("no candidate has a validation score; the table needs rows with x and label on both sides of the split")
    best = min(usable, key=lambda c: (rmse[c], c))
    model = RidgeLineRegression(regParam=float(reg_params[best])).fit(split)
    fitted = regression.regression_metrics(model.transform(split)).first()

    runs, params, metrics = [], [], []
    results = [(line["candidate"], "eval/", RidgeLineModel(regParam=line["reg_param"], slope=line["slope"], intercept=line["intercept"]), scores.get(line["candidate"])) for line in lines]
    for candidate, prefix, line, suite in [*results, (best, "train/", model, fitted)]:
        refit = prefix == "train/"
        run_id = derived_id(sweep_id, "refit" if refit else candidate)
        name = f"RidgeLineRegression-{'best' if refit else f'c{candidate}'}"
        runs.append((run_id, project, name, sweep_id, candidate, None, ["best"] if refit else [], None, "finished"))
        params += _model_params(run_id, line)
        metrics += [(run_id, f"{prefix}{m}", suite[m] if suite else None) for m in SUITE]
    store.append_many(
        [
            ("params", store.param_rows(spark.createDataFrame(params, "run_id STRING, key STRING, value_json STRING"))),
            ("metrics", store.metric_rows(spark.createDataFrame(metrics, "run_id STRING, key STRING, value DOUBLE"))),
        ]
    )
    store.log_runs(spark.createDataFrame(runs, RUN_SCHEMA))
    return TrainValidationSplitModel(model, [v if v is not None else float("nan") for v in rmse])


def missing_label_imputation(spark: SparkSession, data_dir: str, tracking_root: str | None = None) -> DataFrame:
    """Label of every row_id of train_rows: its own, or else what a ridge line
    selected by a single hold-out says about its x. NaN counts as missing, and a
    row that lacks both stays without a label."""
    number = lambda c: F.when(~F.isnan(c), F.col(c)).alias(c)
    rows = materialize(read_table(spark, data_dir, "train_rows").select("row_id", number("x"), number("label")).dropDuplicates(["row_id"]))
    sweep_id = "sw-" + derived_id("imputation", data_dir, data_fingerprint(rows), REG_PARAMS)
    model = ridge_line_holdout(spark, rows.dropna(), TrackingStore(spark, tracking_root), sweep_id)
    label = F.coalesce("label", "prediction")
    imputed = F.col("label").isNull() & F.col("prediction").isNotNull()
    return model.transform(rows).select("row_id", label.alias("label"), imputed.alias("imputed"))


def cross_validation_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three-fold ridge cross-validation run separately for every category
    value (exact text, null its own group) in one grouped aggregation: hold-out
    rmse comes from hold-out moments, so no join back to the rows is needed."""
    rows = usable_rows(read_table(spark, data_dir, "train_rows"), columns=("row_id", "category", "x", "label", "fold"))
    moments = fold_moments(rows, ["category"], FOLDS)
    lines = fold_lines(moments, ["category"], REG_PARAMS)
    # Every (category, candidate) gets a row; only folds with rows on both
    # sides count, and a category without such folds has folds = 0 and null scores.
    both = (F.col("train_n") > 0) & (F.col("hold_n") > 0)
    agg = lines.groupBy("category", "candidate", "reg_param").agg(
        F.sum(F.when(both, 1).otherwise(0)).cast("long").alias("folds"),
        F.sum(F.when(both & F.col("hold_rmse").isNotNull(), 1).otherwise(0)).alias("__scored"),
        F.avg(F.when(both, F.col("hold_rmse"))).alias("__mean"),
        F.stddev_pop(F.when(both, F.col("hold_rmse"))).alias("__std"),
    )
    complete = (F.col("folds") > 0) & (F.col("__scored") == F.col("folds"))
    agg = agg.select(
        "category", "candidate", "reg_param", "folds",
        F.when(complete, F.col("__mean")).alias("mean_rmse"),
        F.when(complete, F.col("__std")).alias("std_rmse"),
    )
    best = agg.filter(F.col("mean_rmse").isNotNull()).groupBy("category").agg(
        F.min(F.struct("mean_rmse", "candidate")).alias("__b")
    ).select("category", F.col("__b.candidate").alias("__best"))
    out = join_on(agg, best, ["category"], "left")
    is_best = F.coalesce(F.col("candidate") == F.col("__best"), F.lit(False))
    return out.select("category", "candidate", "reg_param", "folds", "mean_rmse", "std_rmse", is_best.alias("is_best"))


def kfold_assignment_hashed(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Fold of every distinct row_id from the md5 of the id, reproducible under
    any ordering or partitioning."""
    rows = read_table(spark, data_dir, "train_rows").select("row_id").distinct()
    return rows.withColumn("fold", hash_fold("row_id", k))


def fold_column_validation(spark: SparkSession, data_dir: str, tracking_root: str | None = None, k: int = 3) -> DataFrame:
    """Row counts per value of the user fold column (distinct row_ids) and which
    values are valid. Rows with a null or out-of-range fold are quarantined,
    and the report is appended to the `fold_reports` table. Then the job fails,
    naming them, if any of the folds 0..k-1 are empty."""
    raw = read_table(spark, data_dir, "train_rows")
    bad = raw.filter(~F.coalesce(F.col("fold").between(0, k - 1), F.lit(False)))
    bad = bad.dropDuplicates(["row_id"]).withColumn("reasons", F.array(F.lit("fold_outside_range"))).withColumn("source_table", F.lit("train_rows"))
    store = TrackingStore(spark, tracking_root)
    store.quarantine(bad)
    report = spark.read.parquet(store.append("fold_reports", fold_counts(raw, "row_id", "fold", k).select("fold", "rows", "valid")))
    require_all_folds(report, "fold", k)
    return report
