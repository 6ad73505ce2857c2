"""Helpers that several corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from mleval.operators.materialize import materialize as stored
from mleval.operators.materialize import shared_folder

__all__ = ["KEYS", "row_keys", "shared_folder", "stored"]


def row_keys(id_col: str, text_col: str) -> list[Column]:
    """Two hashes that name a row by its id and text together, never null.

    Rows that agree in both are copies and get the same result."""
    return [F.xxhash64(F.col(id_col)).alias("key1"), F.xxhash64(F.lit(1), F.col(id_col), F.col(text_col)).alias("key2")]


KEYS = ["key1", "key2"]
