"""Multiclass classification metrics.

Everything derives from one grouped aggregation to the confusion matrix,
(group, label, prediction) -> weight, plus the log-loss sums, so the scored
rows are read once whatever the number of classes. The matrix has at most
classes^2 rows per group; the per-class reductions run on it.

For class l with true weight n, true positives tp and false positives fp, and
N the group's total weight:

* precision P = tp / (tp + fp), 0 when l is never predicted
* recall R = tp / n (also the true-positive rate)
* F_beta = (1 + b^2) P R / (b^2 P + R), 0 when P + R = 0
* FPR = fp / (N - n), NaN when the group has one class

Weighted averages run over classes occurring as a label with weight above 0,
with weights n / N. `f1` always uses beta = 1; `weightedFMeasure` uses beta.
logLoss is the weighted mean of -ln(clip(probability[label], eps, 1 - eps))
over rows carrying probabilities.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mleval.functions.columns import NAN, ratio
from mleval.operators.materialize import materialize

# Metric names of the multiclass family, as Spark ML's evaluator names them.
METRICS = (
    "f1",
    "accuracy",
    "weightedPrecision",
    "weightedRecall",
    "weightedTruePositiveRate",
    "weightedFalsePositiveRate",
    "weightedFMeasure",
    "truePositiveRateByLabel",
    "falsePositiveRateByLabel",
    "precisionByLabel",
    "recallByLabel",
    "fMeasureByLabel",
    "logLoss",
    "hammingLoss",
)
# The per-label ones among them.
PER_LABEL = ("truePositiveRateByLabel", "falsePositiveRateByLabel", "precisionByLabel", "recallByLabel", "fMeasureByLabel")


def row_log_loss(label: str, probability: str, eps: float = 1e-15):
    """-ln(clip(probability[label], eps, 1 - eps)); null without probabilities.

    `probability` is an array of doubles indexed by class id from 0.
    """
    q = F.try_element_at(F.col(probability), F.col(label).try_cast("int") + 1)
    clipped = F.least(F.greatest(q, F.lit(eps)), F.lit(1.0 - eps))
    return F.when(q.isNull(), F.lit(None).cast("double")).otherwise(-F.log(clipped))


def confusion(
    df: DataFrame,
    by: Sequence[str],
    label: str = "label",
    prediction: str = "prediction",
    probability: str | None = None,
    weight: str | None = None,
    eps: float = 1e-15,
) -> DataFrame:
    """(by..., label, prediction, weight, rows, loss_sum, loss_weight)."""
    w = F.lit(1.0) if weight is None else F.col(weight).cast("double")
    aggs = [F.sum(w).alias("weight"), F.count(F.lit(1)).alias("rows")]
    if probability is not None:
        loss = row_log_loss(label, probability, eps)
        aggs += [
            F.sum(w * loss).alias("loss_sum"),
            F.sum(F.when(loss.isNotNull(), w).otherwise(0.0)).alias("loss_weight"),
        ]
    else:
        aggs += [F.lit(None).cast("double").alias("loss_sum"), F.lit(0.0).alias("loss_weight")]
    return df.groupBy(*by, F.col(label).cast("double").alias("label"), F.col(prediction).cast("double").alias("prediction")).agg(*aggs)


def class_stats(cm: DataFrame, by: Sequence[str], beta: float = 1.0) -> DataFrame:
    """Per (group, true class): n, tp, fp, the group total and the per-class rates.

    A class counts if it is the label of any row. Where all its rows weigh 0,
    its recall is 0/0, NaN, and so are the averages that it enters.

    Each confusion-matrix cell (l, p, w) is exploded into a record for its
    true class l (n += w, tp += w when l = p, plus its log-loss sums) and one
    for its predicted class p (predicted += w), so a single aggregation gives
    every per-class count without joining the two sides."""
    by = list(by)
    same = F.col("label") == F.col("prediction")
    records = F.array(
        F.struct(
            F.col("label").alias("cls"),
            F.col("weight").alias("n"),
            F.when(same, F.col("weight")).otherwise(0.0).alias("tp"),
            F.lit(0.0).alias("predicted"),
            F.col("rows").alias("support_rows"),
            F.when(same, F.col("rows")).otherwise(0).alias("tp_rows"),
            F.lit(0).cast("long").alias("predicted_rows"),
            F.col("loss_sum").alias("loss_sum"),
            F.col("loss_weight").alias("loss_weight"),
        ),
        F.struct(
            F.col("prediction").alias("cls"),
            F.lit(0.0).alias("n"),
            F.lit(0.0).alias("tp"),
            F.col("weight").alias("predicted"),
            F.lit(0).cast("long").alias("support_rows"),
            F.lit(0).cast("long").alias("tp_rows"),
            F.col("rows").alias("predicted_rows"),
            F.lit(None).cast("double").alias("loss_sum"),
            F.lit(0.0).alias("loss_weight"),
        ),
    )
    exploded = cm.select(*by, F.explode(records).alias("__r")).select(*by, "__r.*")
    sums = ["n", "tp", "predicted", "support_rows", "tp_rows", "predicted_rows", "loss_sum", "loss_weight"]
    per = exploded.groupBy(*by, F.col("cls").alias("label")).agg(*[F.sum(c).alias(c) for c in sums])
    group = Window.partitionBy(*by)
    stats = per.select(
        "*",
        F.sum("n").over(group).alias("total"),
        F.sum("support_rows").over(group).alias("group_rows"),
        F.sum("loss_sum").over(group).alias("group_loss"),
        F.sum("loss_weight").over(group).alias("group_loss_weight"),
    ).filter(F.col("support_rows") > 0)
    stats = stats.withColumn("fp", F.col("predicted") - F.col("tp")).withColumn("fp_rows", F.col("predicted_rows") - F.col("tp_rows"))
    precision = ratio(F.col("tp"), F.col("tp") + F.col("fp"), 0.0)
    recall = ratio(F.col("tp"), F.col("n"), NAN)
    stats = stats.withColumn("precision", precision).withColumn("recall", recall)
    stats = stats.withColumn("fpr", ratio(F.col("fp"), F.col("total") - F.col("n"), NAN))
    b2 = beta * beta
    P, R = F.col("precision"), F.col("recall")
    stats = stats.withColumn("f1", ratio(2.0 * P * R, P + R, 0.0))
    stats = stats.withColumn("f_beta", ratio((1.0 + b2) * P * R, b2 * P + R, 0.0))
    return stats


def multiclass_metrics(
    df: DataFrame,
    by: Sequence[str] = (),
    label: str = "label",
    prediction: str = "prediction",
    probability: str | None = None,
    weight: str | None = None,
    beta: float = 1.0,
    eps: float = 1e-15,
) -> tuple[DataFrame, DataFrame]:
    """Returns (overall, per_class).

    overall: by..., rows, weight_sum and one column per whole-group metric.
    per_class: by..., label, and one column per per-label metric.
    """
    by = list(by)
    if not by:
        # One global group: a constant key keeps the per-group joins uniform.
        overall, per_class = multiclass_metrics(
            df.withColumn("__all", F.lit(0)), ["__all"], label, prediction, probability, weight, beta, eps
        )
        return overall.drop("__all"), per_class.drop("__all")
    # The confusion matrix (classes^2 rows per group) feeds three branches.
    cm = confusion(df, by, label, prediction, probability, weight, eps)
    # The per-class table feeds both outputs, so it is materialised once.
    stats = materialize(class_stats(cm, by, beta))
    share = ratio(F.col("n"), F.col("total"), NAN)
    overall = stats.groupBy(*by).agg(
        F.sum(share * F.col("f1")).alias("f1"),
        ratio(F.sum("tp"), F.first("total"), NAN).alias("accuracy"),
        F.sum(share * F.col("precision")).alias("weightedPrecision"),
        F.sum(share * F.col("recall")).alias("weightedRecall"),
        F.sum(share * F.col("fpr")).alias("weightedFalsePositiveRate"),
        F.sum(share * F.col("f_beta")).alias("weightedFMeasure"),
        F.first("total").alias("weight_sum"),
        F.first("group_rows").alias("rows"),
        F.first("group_loss").alias("__loss"),
        F.first("group_loss_weight").alias("__loss_w"),
    )
    overall = overall.withColumn("weightedTruePositiveRate", F.col("weightedRecall"))
    overall = overall.withColumn("hammingLoss", 1.0 - F.col("accuracy"))
    overall = overall.withColumn(
        "logLoss", F.when(F.col("__loss_w") > 0, F.col("__loss") / F.col("__loss_w")).otherwise(F.lit(None).cast("double"))
    ).drop("__loss", "__loss_w")
    per_class = stats.select(
        *by,
        "label",
        F.col("support_rows").alias("support"),
        F.col("tp_rows"),
        F.col("fp_rows"),
        F.col("n"),
        F.col("tp"),
        F.col("fp"),
        F.col("recall").alias("truePositiveRateByLabel"),
        F.col("fpr").alias("falsePositiveRateByLabel"),
        F.col("precision").alias("precisionByLabel"),
        F.col("recall").alias("recallByLabel"),
        F.col("f_beta").alias("fMeasureByLabel"),
        F.col("f1").alias("f1ByLabel"),
    )
    return overall, per_class
