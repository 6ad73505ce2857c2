"""Dropping lines that many documents repeat, with DataFrame functions only.

Lines are compared by a normalised key. Only pairs of hashes travel through
the shuffles: per document the distinct keys of its lines, then the few keys
over the threshold, and back to each document the keys it has to drop. The
text itself is split and put together again where it is read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mleval.llm.frames import KEYS, row_keys, stored

WHITE_SPACE = " \t\n\x0b\f\r"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def line_key(line: Column) -> Column:
    """The line without white space at its ends, A-Z lower-cased.

    `lower` is much faster than `translate`, and equal to it on ASCII text."""
    bare = F.btrim(line, F.lit(WHITE_SPACE))
    return F.when(F.octet_length(bare) == F.char_length(bare), F.lower(bare)).otherwise(F.translate(bare, UPPER, UPPER.lower()))


def _hashes(key: Column) -> Column:
    """128 bits that stand for a key."""
    return F.struct(F.xxhash64(key).alias("h1"), F.xxhash64(F.lit(1), key).alias("h2"))


def drop_common_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_documents: int = 3, min_chars: int = 20
) -> DataFrame:
    """Remove lines whose key has at least `min_chars` characters and occurs
    in at least `min_documents` documents, except from the document with the
    largest id among these.

    Returns all columns of `docs` with the text cleaned, plus `lines_before`
    and `lines_dropped` (existing columns of these names are replaced). A null
    or empty text is one empty line; null becomes an empty text. Every row
    counts as a document of its own; rows with the same id all keep the lines
    of the largest id. A row without id counts, but keeps a common line only
    if no row with it has an id. An empty table stays empty."""
    lines = F.split(F.coalesce(F.col(text_col), F.lit("")), "\n", -1)
    long_keys = F.filter(F.transform(lines, line_key), lambda key: F.char_length(key) >= min_chars)
    hashes = F.array_distinct(F.transform(long_keys, _hashes))
    seen = docs.select(F.col(id_col).alias("owner"), *row_keys(id_col, text_col), F.explode(hashes).alias("line"))
    seen = stored(seen, "lines")

    common = seen.groupBy("line").agg(F.count("*").alias("documents"), F.max("owner").alias("keeper"))
    common = common.filter(F.col("documents") >= min_documents).select("line", "keeper")
    drops = (
        seen.join(common, "line")
        .filter(~F.col("owner").eqNullSafe(F.col("keeper")))
        .groupBy(*KEYS)
        .agg(F.collect_set("line").alias("dropped"))
    )

    names = [c for c in docs.columns if c not in ("lines_before", "lines_dropped")]
    row = F.struct(*[F.col(c) for c in names]).alias("row")
    joined = docs.select(row, *row_keys(id_col, text_col)).join(drops, KEYS, "left")
    own = F.split(F.coalesce(F.col("row")[text_col], F.lit("")), "\n", -1)
    keep = F.filter(own, lambda line: ~F.array_contains(F.col("dropped"), _hashes(line_key(line))))
    kept = F.when(F.col("dropped").isNull(), own).otherwise(keep)
    return joined.select("row", F.size(own).alias("before"), kept.alias("kept")).select(
        *[F.array_join("kept", "\n").alias(c) if c == text_col else F.col("row")[c].alias(c) for c in names],
        F.col("before").cast("long").alias("lines_before"),
        (F.col("before") - F.size("kept")).cast("long").alias("lines_dropped"),
    )
