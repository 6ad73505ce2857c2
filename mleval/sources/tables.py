"""Reading the input tables and separating valid scored rows from rejects.

Scored tables hold one row per scored example of a model run. Clients may
deliver a row twice; copies are exact and share the row id, so a row counts
once per id. Rows that an evaluation cannot use are rejected with a reason
rather than silently skipped, so that they can be counted and quarantined.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F



def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One input table stored as `<data_dir>/<name>.parquet`."""
    return spark.read.parquet(table_path(data_dir, name))


@dataclass(frozen=True)
class ScoredTable:
    """How a scored table is keyed and which of its columns an evaluation uses."""

    name: str
    family: str
    id_col: str
    prediction: str
    scalar: bool  # label and prediction are numbers (else arrays)
    weighted: bool  # carries a weight column

    def reasons(self) -> list[tuple[str, Column]]:
        """(reason, condition) pairs that make a row unusable for the suite."""
        label, pred = F.col("label"), F.col(self.prediction)
        out = [("null_label", label.isNull()), ("null_prediction", pred.isNull())]
        if self.scalar:
            if self.family == "binary":
                nan = F.isnan(pred)
            else:
                nan = F.isnan(label) | F.isnan(pred)
            out.append(("nan_value", F.coalesce(nan, F.lit(False))))
        return out

    def audit_reasons(self) -> list[tuple[str, Column]]:
        """Reasons counted by the audit: every scalar NaN and negative weights too."""
        label, pred = F.col("label"), F.col(self.prediction)
        out = [("null_label", label.isNull()), ("null_prediction", pred.isNull())]
        if self.scalar:
            out.append(("nan_value", F.coalesce(F.isnan(label) | F.isnan(pred), F.lit(False))))
        if self.weighted:
            out.append(("negative_weight", F.coalesce(F.col("weight") < 0, F.lit(False))))
        return out


SCORED_TABLES = {
    "reg_scores": ScoredTable("reg_scores", "regression", "pred_id", "prediction", True, True),
    "bin_scores": ScoredTable("bin_scores", "binary", "score_id", "score", True, True),
    "mc_scores": ScoredTable("mc_scores", "multiclass", "pred_id", "prediction", True, True),
    "ml_scores": ScoredTable("ml_scores", "multilabel", "row_id", "prediction", False, False),
    "rank_lists": ScoredTable("rank_lists", "ranking", "query_id", "prediction", False, False),
}
FAMILY_TABLES = {t.family: t for t in SCORED_TABLES.values()}


def valid_condition(spec: ScoredTable) -> Column:
    cond = F.lit(True)
    for _, bad in spec.reasons():
        cond = cond & ~bad
    return cond


def valid_rows(df: DataFrame, spec: ScoredTable, columns: list[str] | None = None, non_negative_weight: bool = False) -> DataFrame:
    """Usable rows, one per id. Only the needed columns are read, and the
    validity filter runs before the de-duplication shuffle. Copies of an id
    are exact, so a hash `distinct` over the projected columns (id included)
    keeps one per id."""
    cond = valid_condition(spec)
    if non_negative_weight:
        cond = cond & F.coalesce(F.col("weight") >= 0, F.lit(True))
    cols = columns or df.columns
    if spec.id_col not in cols:
        cols = [spec.id_col, *cols]
    return df.filter(cond).select(*cols).distinct()


def rejected_rows(df: DataFrame, spec: ScoredTable, include_weight: bool = False) -> DataFrame:
    """Rows the suite rejects, one per distinct row, with their reasons.

    Only the identifying and evaluated columns are kept (id, run, label,
    prediction or score, and weight when weights are checked), so the scan
    reads the same narrow set of columns as the evaluation instead of the
    whole table."""
    reasons = spec.audit_reasons() if include_weight else spec.reasons()
    tags = F.array_compact(F.array(*[F.when(c, F.lit(r)) for r, c in reasons]))
    cols = [spec.id_col, "run_id", "label", spec.prediction] + (["weight"] if include_weight and spec.weighted else [])
    # copies of an id are exact, so a hash distinct keeps one per id
    rejected = df.select(*cols, tags.alias("reasons")).filter(F.size("reasons") > 0).distinct()
    return rejected.withColumn("source_table", F.lit(spec.name))


def negative_weight_rows(df: DataFrame, spec: ScoredTable) -> DataFrame:
    """Rows a weighted evaluation rejects for a negative weight, narrow as in
    `rejected_rows`."""
    cols = [spec.id_col, "run_id", "label", spec.prediction, "weight"]
    rows = df.filter(F.col("weight") < 0).select(*cols).distinct()
    return rows.withColumn("reasons", F.array(F.lit("negative_weight"))).withColumn("source_table", F.lit(spec.name))


def weight_or_one(weight: str = "weight") -> Column:
    """Null weight means 1."""
    return F.coalesce(F.col(weight).cast("double"), F.lit(1.0))
