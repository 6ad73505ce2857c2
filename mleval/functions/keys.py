"""Metric keys: `<prefix>/<metric>` or `<prefix>/<metric>:<label>`.

Clients write the prefix `eval/` (evaluation) or `train/` (in-sample refit),
and a per-label metric appends `:<label>` with the label written either as
`1` or `1.0`. Keys without a '/' (`k`, `validation`, `num_boosted_rounds`)
have no prefix and are their own metric. The normalised key writes the label
as a double, so both spellings of a label meet.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_metric_key(key: Column) -> dict[str, Column]:
    """prefix, metric, label (double) and norm_key of a metric key column."""
    has_slash = F.instr(key, "/") > 0
    prefix = F.when(has_slash, F.substring_index(key, "/", 1))
    rest = F.when(has_slash, key.substr(F.instr(key, "/") + 1, F.length(key)))
    after_colon = F.substring_index(rest, ":", -1)
    has_colon = F.instr(rest, ":") > 0
    metric_in_rest = F.when(has_colon, rest.substr(F.lit(1), F.length(rest) - F.length(after_colon) - 1)).otherwise(rest)
    metric = F.when(has_slash, metric_in_rest).otherwise(key)
    label = F.when(has_slash & has_colon, after_colon.try_cast("double"))
    norm_key = F.when(label.isNotNull(), F.concat(prefix, F.lit("/"), metric, F.lit(":"), label.cast("string"))).otherwise(key)
    return {"prefix": prefix, "metric": metric, "label": label, "norm_key": norm_key}


def metric_key(prefix: str, metric: Column, label: Column | None = None) -> Column:
    """`<prefix><metric>` or `<prefix><metric>:<label as double>`."""
    base = F.concat(F.lit(prefix), metric)
    if label is None:
        return base
    return F.when(label.isNull(), base).otherwise(F.concat(base, F.lit(":"), label.cast("double").cast("string")))
