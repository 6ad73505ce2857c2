"""Binary classification metrics: threshold curves and their areas.

Every distinct score is one threshold, taken in descending order, so rows with
equal scores move together and row order never matters. At threshold t the
true and false positives are the positive and negative (weights of) rows with
score >= t.

* areaUnderROC: trapezoid area over (FPR, TPR) from (0, 0) through every
  threshold to (1, 1).
* areaUnderPR: trapezoid area over (recall, precision) starting at
  (0, precision at the first threshold), without interpolation; it is not
  average precision. Scores whose rows all weigh 0 are thresholds too, and
  precision is 1 down to the first row with weight.

A group with only positives scores 1 on both areas, one with only negatives 0.

Plan: one aggregation to (group, score) -> (pos, neg) with map-side partial
aggregation, then the skew-safe running totals of `prefix.running_totals_desc`,
then one more aggregation. Each trapezoid only needs the running totals at its
own threshold, since the previous point is the running total minus the
threshold's own counts, so no lag window is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mleval.functions.columns import ratio
from mleval.operators.prefix import running_totals_desc


def score_counts(
    df: DataFrame,
    by: Sequence[str],
    label: str = "label",
    score: str = "score",
    weight: str | None = None,
) -> DataFrame:
    """(by..., score, pos, neg, n): weights (or counts) of positive and negative
    rows per distinct score. A row is positive when label > 0.5."""
    w = F.lit(1.0) if weight is None else F.col(weight).cast("double")
    positive = F.col(label) > 0.5
    return df.groupBy(*by, F.col(score).alias("score")).agg(
        F.sum(F.when(positive, w).otherwise(0.0)).alias("pos"),
        F.sum(F.when(positive, 0.0).otherwise(w)).alias("neg"),
        F.count(F.lit(1)).alias("n"),
    )


def threshold_curve(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Per (group, threshold): own counts, running totals and group totals.

    Columns: by..., score, pos, neg, n, cum_pos, cum_neg, cum_n, tot_pos, tot_neg, tot_n.
    """
    return running_totals_desc(counts, by, "score", ["pos", "neg", "n"])


def _roc_term():
    # Trapezoid between the previous point and this one:
    # d(FPR) * (TPR + TPR_prev) / 2 = neg * (2 * cum_pos - pos) / (2 * P * N)
    return F.col("neg") * (2.0 * F.col("cum_pos") - F.col("pos"))


def _pr_term():
    # d(recall) * (precision + precision_prev) / 2, with the previous point's
    # precision equal to this one's at the first threshold.
    prec = ratio(F.col("cum_pos"), F.col("cum_pos") + F.col("cum_neg"), 1.0)
    prev_total = (F.col("cum_pos") - F.col("pos")) + (F.col("cum_neg") - F.col("neg"))
    prev_prec = F.when(F.col("cum_n") <= F.col("n"), prec).when(prev_total <= 0, 1.0).otherwise((F.col("cum_pos") - F.col("pos")) / prev_total)
    return F.when(F.col("pos") == 0, F.lit(0.0)).otherwise(F.col("pos") * (prec + prev_prec) / 2.0)


def areas_from_curve(curve: DataFrame, by: Sequence[str]) -> DataFrame:
    """(by..., rows, positives, weight_sum, pos_weight, neg_weight, area_under_roc, area_under_pr)."""
    agg = curve.groupBy(*by).agg(
        F.sum(_roc_term()).alias("__roc"),
        F.sum(_pr_term()).alias("__pr"),
        F.first("tot_pos").alias("pos_weight"),
        F.first("tot_neg").alias("neg_weight"),
        F.first("tot_n").alias("rows"),
    )
    p, n = F.col("pos_weight"), F.col("neg_weight")
    roc = F.when(n <= 0, F.lit(1.0)).when(p <= 0, F.lit(0.0)).otherwise(F.col("__roc") / (2.0 * p * n))
    pr = F.when(p <= 0, F.lit(0.0)).otherwise(F.col("__pr") / p)
    return agg.select(
        *by,
        F.col("rows").cast("long").alias("rows"),
        "pos_weight",
        "neg_weight",
        (p + n).alias("weight_sum"),
        roc.alias("area_under_roc"),
        pr.alias("area_under_pr"),
    )


def binary_areas(
    df: DataFrame,
    by: Sequence[str],
    label: str = "label",
    score: str = "score",
    weight: str | None = None,
) -> DataFrame:
    """Exact ROC and PR areas per group over valid rows (score not null/NaN)."""
    counts = score_counts(df, by, label, score, weight)
    return areas_from_curve(threshold_curve(counts, by), by)


def roc_points(df: DataFrame, by: Sequence[str], label: str = "label", score: str = "score") -> DataFrame:
    """(by..., threshold, tp, fp, tpr, fpr) at every distinct score; a rate with
    a zero denominator is 0."""
    curve = threshold_curve(score_counts(df, by, label, score), by)
    return curve.select(
        *by,
        F.col("score").alias("threshold"),
        F.col("cum_pos").cast("long").alias("tp"),
        F.col("cum_neg").cast("long").alias("fp"),
        ratio(F.col("cum_pos"), F.col("tot_pos"), 0.0).alias("tpr"),
        ratio(F.col("cum_neg"), F.col("tot_neg"), 0.0).alias("fpr"),
    )


def pr_points(df: DataFrame, by: Sequence[str], label: str = "label", score: str = "score") -> DataFrame:
    """(by..., threshold, precision, recall, f1) at every distinct score."""
    curve = threshold_curve(score_counts(df, by, label, score), by)
    precision = F.col("cum_pos") / (F.col("cum_pos") + F.col("cum_neg"))
    recall = ratio(F.col("cum_pos"), F.col("tot_pos"), 0.0)
    out = curve.select(*by, F.col("score").alias("threshold"), precision.alias("precision"), recall.alias("recall"))
    f1 = ratio(2.0 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall"), 0.0)
    return out.withColumn("f1", f1)


def binned_areas(
    df: DataFrame,
    by: Sequence[str],
    label: str = "label",
    score: str = "score",
    num_bins: int = 1000,
    weight: str | None = None,
) -> DataFrame:
    """Approximate ROC and PR areas from at most about `num_bins` thresholds.

    A group with at most `num_bins` distinct scores keeps them all, so its
    areas are exact. In others, consecutive distinct scores in descending order
    are merged into bins of about 1/num_bins of the group's rows; a score with
    more rows than that is a bin of its own. Each bin acts as one threshold
    (the running totals at its last score). Bin totals per group are bounded
    by twice `num_bins`, so the window over bins is small whatever the data
    size.
    """
    counts = score_counts(df, by, label, score, weight).withColumn("d", F.lit(1))
    curve = running_totals_desc(counts, by, "score", ["pos", "neg", "n", "d"])
    width = F.greatest(F.col("tot_n") / float(num_bins), F.lit(1.0))
    # lighter scores that start in the same stretch come before a heavy one, those after it start in a later stretch
    merged = 2 * F.floor((F.col("cum_n") - F.col("n")) / width) + F.when(F.col("n") >= width, 1).otherwise(0)
    few = F.col("tot_d") <= num_bins
    binned = curve.withColumn("__bin", F.when(few, F.col("cum_n").cast("long")).otherwise(merged))
    bins = binned.groupBy(*by, "__bin").agg(
        F.max("cum_pos").alias("cum_pos"),
        F.max("cum_neg").alias("cum_neg"),
        F.max("cum_n").alias("cum_n"),
        F.first("tot_pos").alias("tot_pos"),
        F.first("tot_neg").alias("tot_neg"),
        F.first("tot_n").alias("tot_n"),
    )
    w = Window.partitionBy(*by).orderBy("__bin")
    bins = bins.withColumn("pos", F.col("cum_pos") - F.coalesce(F.lag("cum_pos").over(w), F.lit(0.0)))
    bins = bins.withColumn("neg", F.col("cum_neg") - F.coalesce(F.lag("cum_neg").over(w), F.lit(0.0)))
    bins = bins.withColumn("n", F.col("cum_n") - F.coalesce(F.lag("cum_n").over(w), F.lit(0)))
    return areas_from_curve(bins, by)
