"""Multilabel classification metrics over arrays of label ids.

Per row, y and p are the sizes of the true and predicted arrays and i the size
of their multiset intersection (repeated elements count as often as they occur
on both sides). N is the number of rows and L the number of distinct elements
of the group's true arrays.

* subsetAccuracy: share of rows whose arrays are equal, order included
* accuracy: mean of i / (y + p - i); hammingLoss: sum(y + p - 2i) / (N L)
* precision: mean of i / p (0 when p = 0); recall: mean of i / y;
  f1Measure: mean of 2i / (y + p)
* microPrecision sum(i) / sum(p); microRecall sum(i) / sum(y);
  microF1Measure 2 sum(i) / (sum(y) + sum(p))
* other 0/0 cases give NaN

Per true tag l: tp and fp count the occurrences of l in predictions of rows
whose truth has or lacks l; fn counts its occurrences in truths of rows whose
prediction lacks l. precisionByLabel = tp / (tp + fp), 0 if never predicted;
recallByLabel = tp / (tp + fn); f1MeasureByLabel is their harmonic mean, 0 when
both are 0.

Row-level terms are higher-order array expressions evaluated in the JVM. The
rows are read once: each is exploded into a row record and one record per
array element, and one aggregation with map-side partial aggregation sums
them, so a hot group never lands on one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mleval.functions.columns import NAN, ratio
from mleval.operators.materialize import materialize

# Metric names of the multilabel family, as Spark ML's evaluator names them.
METRICS = (
    "subsetAccuracy",
    "accuracy",
    "hammingLoss",
    "precision",
    "recall",
    "f1Measure",
    "precisionByLabel",
    "recallByLabel",
    "f1MeasureByLabel",
    "microPrecision",
    "microRecall",
    "microF1Measure",
)
# The per-label ones among them.
PER_LABEL = ("precisionByLabel", "recallByLabel", "f1MeasureByLabel")


def multiset_intersection_size(a: str | Column, b: str | Column) -> Column:
    """Size of the multiset intersection of two arrays."""
    a = F.col(a) if isinstance(a, str) else a
    b = F.col(b) if isinstance(b, str) else b
    return F.aggregate(
        F.array_distinct(a),
        F.lit(0),
        lambda acc, e: acc
        + F.least(F.size(F.filter(a, lambda x: x == e)), F.size(F.filter(b, lambda x: x == e))),
    )


def _nan_div(num: Column, den: Column) -> Column:
    return ratio(num, den, NAN)


def multilabel_metrics(
    df: DataFrame,
    by: Sequence[str] = (),
    label: str = "label",
    prediction: str = "prediction",
) -> tuple[DataFrame, DataFrame]:
    """Returns (overall, per_label) for valid rows (both arrays non-null).

    One pass: every row is exploded into one row record (its example-based
    terms) plus one record per tag it holds, and a single grouped aggregation
    sums them. A tag that a row holds a times in its label and b times in its
    prediction counts min(a, b) times as true positive, and the surplus on
    either side as false negatives or false positives. The
    aggregated table (groups x tags) is materialised and both outputs are
    derived from it."""
    by = list(by)
    if not by:
        overall, per_label = multilabel_metrics(df.withColumn("__all", F.lit(0)), ["__all"], label, prediction)
        return overall.drop("__all"), per_label.drop("__all")
    lab, pred = F.col(label), F.col(prediction)
    y, p = F.size(lab), F.size(pred)
    i = multiset_intersection_size(lab, pred)
    zero, one = F.lit(0).cast("long"), F.lit(1).cast("long")
    dzero = F.lit(0.0)

    def record(kind, cls, rows, subset, acc, prec, rec, f1, yy, pp, ii, tp, fp, fn, occ):
        return F.struct(
            F.lit(kind).alias("kind"), cls.cast("double").alias("cls"), rows.alias("rows"),
            subset.alias("subset"), acc.alias("acc"), prec.alias("prec"), rec.alias("rec"), f1.alias("f1"),
            yy.cast("long").alias("y"), pp.cast("long").alias("p"), ii.cast("long").alias("i"),
            tp.alias("tp"), fp.alias("fp"), fn.alias("fn"), occ.alias("occ"),
        )

    row_record = record(
        0, F.lit(None), one,
        (lab == pred).cast("double"), _nan_div(i, y + p - i), ratio(i, p, 0.0), _nan_div(i, y), _nan_div(2 * i, y + p),
        y, p, i, zero, zero, zero, zero,
    )

    def tag_record(e):
        times = lambda tags: F.size(F.filter(tags, lambda x: x == e)).cast("long")
        tp = F.least(times(lab), times(pred))
        return record(1, e, zero, dzero, dzero, dzero, dzero, dzero, zero, zero, zero, tp, times(pred) - tp, times(lab) - tp, times(lab))

    records = F.concat(F.array(row_record), F.transform(F.array_union(lab, pred), tag_record))
    exploded = df.select(*by, F.explode(records).alias("__r")).select(*by, "__r.*")
    sums = ["rows", "subset", "acc", "prec", "rec", "f1", "y", "p", "i", "tp", "fp", "fn", "occ"]
    agg = exploded.groupBy(*by, "kind", "cls").agg(*[F.sum(c).alias(c) for c in sums])
    is_tag = (F.col("kind") == 1) & (F.col("occ") > 0)
    agg = agg.withColumn("__nlabels", F.sum(F.when(is_tag, 1).otherwise(0)).over(Window.partitionBy(*by)))
    agg = materialize(agg)

    n = F.col("rows").cast("double")
    overall = agg.filter(F.col("kind") == 0).select(
        *by,
        "rows",
        (F.col("subset") / n).alias("subsetAccuracy"),
        (F.col("acc") / n).alias("accuracy"),
        _nan_div(F.col("y") + F.col("p") - 2 * F.col("i"), F.col("rows") * F.col("__nlabels")).alias("hammingLoss"),
        (F.col("prec") / n).alias("precision"),
        (F.col("rec") / n).alias("recall"),
        (F.col("f1") / n).alias("f1Measure"),
        _nan_div(F.col("i"), F.col("p")).alias("microPrecision"),
        _nan_div(F.col("i"), F.col("y")).alias("microRecall"),
        _nan_div(2 * F.col("i"), F.col("y") + F.col("p")).alias("microF1Measure"),
    )
    per_label = agg.filter(is_tag).select(*by, F.col("cls").alias("label"), "tp", "fp", "fn")
    prec = ratio(F.col("tp"), F.col("tp") + F.col("fp"), 0.0)
    rec = _nan_div(F.col("tp"), F.col("tp") + F.col("fn"))
    per_label = per_label.withColumn("precisionByLabel", prec).withColumn("recallByLabel", rec)
    pl, rl = F.col("precisionByLabel"), F.col("recallByLabel")
    per_label = per_label.withColumn("f1MeasureByLabel", ratio(2.0 * pl * rl, pl + rl, 0.0))
    return overall, per_label
