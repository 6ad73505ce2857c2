"""Ranking metrics over recommendation lists.

One row is one query: `label` holds the relevant items, `prediction` the
recommended items, best first. r is the number of distinct relevant items;
hit(j) is 1 when the item at 1-based position j is relevant and
H(j) = hit(1) + ... + hit(j). A repeated recommended item is a hit each time,
so values may exceed 1. Every per-row score is 0 when r = 0; each metric is the
mean of its per-row score over all rows of the group.

* meanAveragePrecision: sum_j hit(j) H(j) / j over the whole list, / r
* meanAveragePrecisionAtK: the same sum for j <= k, / min(r, k)
* precisionAtK: H(k) / k, positions past the end of the list being misses
* recallAtK: H(k) / r
* ndcgAtK: sum_{j<=k} hit(j) / log(j + 1) over sum_{j<=min(r,k)} 1 / log(j + 1)

Per row, the relevant set and the 0/1 hit vector are computed once; a single
`aggregate` scan over the hit vector then yields every metric at every
cut-off, so the computation is two projections and one grouped average, and
several cut-offs cost one scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Metric names of the ranking family, as Spark ML's evaluator names them.
METRICS = ("meanAveragePrecision", "meanAveragePrecisionAtK", "precisionAtK", "ndcgAtK", "recallAtK")


def _scan(hits: Column, ks: Sequence[int]) -> Column:
    """One pass over a row's 0/1 hit vector: the whole-list AP sum and, for
    every cut-off k, the AP sum, the hit count and the DCG up to k."""
    fields = [F.lit(0).alias("j"), F.lit(0).alias("h"), F.lit(0.0).alias("ap")]
    for k in ks:
        fields += [F.lit(0.0).alias(f"ap{k}"), F.lit(0).alias(f"h{k}"), F.lit(0.0).alias(f"d{k}")]

    def step(acc, x):
        j = acc["j"] + 1
        h = acc["h"] + x
        gain = x * h / j
        out = [j.alias("j"), h.alias("h"), (acc["ap"] + gain).alias("ap")]
        for k in ks:
            inside = j <= k
            out += [
                (acc[f"ap{k}"] + F.when(inside, gain).otherwise(0.0)).alias(f"ap{k}"),
                F.when(inside, h).otherwise(acc[f"h{k}"]).alias(f"h{k}"),
                (acc[f"d{k}"] + F.when(inside, x / F.log(j + 1.0)).otherwise(0.0)).alias(f"d{k}"),
            ]
        return F.struct(*out)

    return F.aggregate(hits, F.struct(*fields), step)


def _ideal_dcg(m: Column) -> Column:
    positions = F.sequence(F.lit(1), F.greatest(m, F.lit(1)))
    total = F.aggregate(positions, F.lit(0.0), lambda acc, j: acc + 1.0 / F.log(j + 1.0))
    return F.when(m <= 0, F.lit(0.0)).otherwise(total)


def with_scan(df: DataFrame, label: str, prediction: str, ks: Sequence[int], keep: Sequence[str]) -> DataFrame:
    """Rows with `r` (distinct relevant items) and `__s` (the scan struct).

    The relevant set and the hit vector are computed once per row in a first
    projection, so the per-position lambdas never recompute them."""
    relevant = F.array_distinct(F.col(label))
    first = df.select(
        *keep,
        F.size(relevant).alias("r"),
        F.transform(F.col(prediction), lambda x: F.when(F.array_contains(relevant, x), 1).otherwise(0)).alias("__hits"),
    )
    return first.select(*keep, "r", _scan(F.col("__hits"), ks).alias("__s"))


def scores_at(k: int) -> dict[str, Column]:
    """Per-row scores at cut-off k from a `with_scan` row (0 when r = 0)."""
    r = F.col("r")
    s = F.col("__s")
    nonempty = r > 0
    zero = F.lit(0.0)
    return {
        "meanAveragePrecision": F.when(nonempty, s["ap"] / r).otherwise(zero),
        "meanAveragePrecisionAtK": F.when(nonempty, s[f"ap{k}"] / F.least(r, F.lit(k))).otherwise(zero),
        "precisionAtK": F.when(nonempty, s[f"h{k}"] / float(k)).otherwise(zero),
        "ndcgAtK": F.when(nonempty, s[f"d{k}"] / _ideal_dcg(F.least(r, F.lit(k)))).otherwise(zero),
        "recallAtK": F.when(nonempty, s[f"h{k}"] / r).otherwise(zero),
    }


def ranking_metrics(
    df: DataFrame,
    by: Sequence[str] = (),
    label: str = "label",
    prediction: str = "prediction",
    k: int = 10,
) -> DataFrame:
    """(by..., rows, and one column per ranking metric) at cut-off k."""
    scores = scores_at(k)
    return with_scan(df, label, prediction, [k], list(by)).groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.avg(c).alias(name) for name, c in scores.items()],
    )


def ranking_k_sweep(
    df: DataFrame,
    by: Sequence[str],
    ks: Sequence[int],
    label: str = "label",
    prediction: str = "prediction",
) -> DataFrame:
    """(by..., k, map_at_k, precision_at_k, recall_at_k, ndcg_at_k), one
    aggregation for all cut-offs, then unpivoted to one row per k."""
    aggs = []
    for k in ks:
        s = scores_at(k)
        aggs += [
            F.avg(s["meanAveragePrecisionAtK"]).alias(f"map_{k}"),
            F.avg(s["precisionAtK"]).alias(f"p_{k}"),
            F.avg(s["recallAtK"]).alias(f"r_{k}"),
            F.avg(s["ndcgAtK"]).alias(f"n_{k}"),
        ]
    wide = with_scan(df, label, prediction, list(ks), list(by)).groupBy(*by).agg(*aggs)
    per_k = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(k).alias("k"),
                    F.col(f"map_{k}").alias("map_at_k"),
                    F.col(f"p_{k}").alias("precision_at_k"),
                    F.col(f"r_{k}").alias("recall_at_k"),
                    F.col(f"n_{k}").alias("ndcg_at_k"),
                )
                for k in ks
            ]
        )
    )
    return wide.select(*by, per_k.alias("__k")).select(*by, "__k.*")
