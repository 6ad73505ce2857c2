"""Label domains: the values per-label metrics expand over.

A scalar truth column contributes its distinct non-null values (NaN counts as
one value); an array truth column contributes the distinct elements of its
non-null arrays. Predictions are never used, so a class that is only
predicted is not part of the domain. The domain stays a DataFrame, one row
per (group, label), and is never collected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType


def discover_labels(df: DataFrame, label: str = "label", by: Sequence[str] = ()) -> DataFrame:
    """(by..., label) for every distinct true label of each group."""
    by = list(by)
    if isinstance(df.schema[label].dataType, ArrayType):
        values = df.filter(F.col(label).isNotNull()).select(*by, F.explode(label).alias("label"))
    else:
        values = df.filter(F.col(label).isNotNull()).select(*by, F.col(label).alias("label"))
    return values.distinct()
