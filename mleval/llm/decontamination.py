"""Finding benchmark passages in documents by winnowing.

A fingerprint is the smallest hash of `gram` consecutive words within every
stretch that is as long as a window. Two texts that share a window therefore
share a fingerprint, though only about a fifth of the positions are kept.
Documents and benchmark items are joined on fingerprints; each hit is then
extended to the windows around it, which are compared in full.

A bitmap of the benchmark's fingerprints, of fixed size whatever the size of
the benchmark, keeps most fingerprints of clean documents out of the join.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mleval.llm.frames import KEYS, row_keys, stored
from mleval.llm.words import ALPHANUMERIC, U, hash_words, mix, split_words, text_slices, window_hashes, window_starts

BITMAP_BITS = 22
HITS = "array<struct<fingerprint:long,length:int,start:int,window1:long,window2:long>>"


def winnow(words: np.ndarray, first: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """First word of every window of `length` words, and the smallest hash of
    `gram` words in it."""
    starts = window_starts(first, length)
    grams = window_hashes(words, gram)
    least, size, reach = grams, 1, length - gram + 1
    while 2 * size <= reach:
        least = np.minimum(least[: len(least) - size], least[size:])
        size *= 2
    return starts, np.minimum(least[starts], least[starts + reach - size]) if len(starts) else grams[:0]


def _windows(words: np.ndarray, first: np.ndarray, length: int, gram: int, bitmap: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
    """(fingerprint, start, two hashes of the window) of the windows whose
    fingerprint is in the bitmap."""
    starts, prints = winnow(words, first, length, min(gram, length))
    prints = mix(prints ^ U(length))
    if bitmap is not None:
        slot = prints >> U(64 - BITMAP_BITS)
        hit = (bitmap[(slot >> U(3)).astype(np.int64)] >> (slot & U(7)).astype(np.uint8)) & 1 > 0
        starts, prints = starts[hit], prints[hit]
    if not len(starts):
        return prints, starts, prints, prints
    return prints, starts, window_hashes(words, length)[starts], window_hashes(words ^ U(0xA0761D6478BD642F), length)[starts]


def _item_windows(window: int, gram: int):
    def run(batches):
        for batch in text_slices(batches):
            words = split_words(batch.column("text"), ALPHANUMERIC, lower=True)
            hashes, first = hash_words(words), words.first
            for i, (a, b) in enumerate(zip(first[:-1], first[1:])):
                if b > a:
                    length = min(window, int(b - a))
                    prints, _, one, two = _windows(hashes[a:b], np.array([0, b - a]), length, gram)
                    longs = [pa.array(x.view(np.int64)) for x in (prints, one, two)]
                    item = pa.repeat(batch.column("item_id")[i], len(prints))
                    yield pa.RecordBatch.from_arrays([item, pa.repeat(pa.scalar(length, pa.int32()), len(prints)), *longs], names=["item_id", "length", "fingerprint", "window1", "window2"])

    return run


def _document_windows(lengths: list[int], gram: int, bitmap: np.ndarray):
    def run(batches):
        for batch in text_slices(batches):
            words = split_words(batch.column("text"), ALPHANUMERIC, lower=True)
            hashes, first = hash_words(words), words.first
            found = []
            for length in lengths:
                prints, starts, one, two = _windows(hashes, first, length, gram, bitmap)
                found.append((prints.view(np.int64), np.full(len(prints), length), starts, one.view(np.int64), two.view(np.int64)))
            columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64)] * 5
            order = np.argsort(columns[2], kind="stable")
            columns = [c[order] for c in columns]
            text = np.searchsorted(first, columns[2], side="right") - 1  # texts without words share their start with the next
            columns[2] = columns[2] - first[text]
            fields = [pa.array(c, kind) for c, kind in zip(columns, (pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int64()))]
            hits = pa.StructArray.from_arrays(fields, ["fingerprint", "length", "start", "window1", "window2"])
            offsets = np.searchsorted(text, np.arange(len(first)))
            kept = [batch.column(c) for c in ("doc_id", *KEYS)]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(np.diff(first)), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), hits)], names=["doc_id", *KEYS, "n_words", "hits"])

    return run


def benchmark_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    window: int = 13,
    gram: int = 6,
    min_hit_percent: int = 5,
) -> DataFrame:
    """Find every run of `window` words that a document shares with a
    benchmark item; an item with fewer words has to occur as a whole.

    Words are runs of letters, digits and non-ASCII characters, with A-Z
    lower-cased. Returns one row per input row: the id, `n_words`, `n_hit`
    (words inside shared runs), `items` (distinct ids of the items hit, null
    ids left out) and `contaminated` (at least `min_hit_percent` of the words
    are hit). Null and blank texts have no words and no hits, on either side.
    Repeated rows get equal results, other columns are ignored, and empty
    tables are allowed."""
    item_type = benchmark.schema[item_col].dataType.simpleString()
    items = benchmark.select(F.col(item_col).alias("item_id"), F.col(text_col).alias("text"))
    items = stored(
        items.mapInArrow(_item_windows(window, gram), f"item_id {item_type}, length int, fingerprint long, window1 long, window2 long").distinct(),
        "benchmark-windows",
    )
    lengths = sorted(r[0] for r in items.select("length").distinct().collect())  # at most `window` of them
    slots = items.select(F.shiftrightunsigned("fingerprint", 64 - BITMAP_BITS).alias("slot")).distinct().toArrow()  # at most 2 ** BITMAP_BITS
    bits = np.zeros(1 << BITMAP_BITS, dtype=np.uint8)
    bits[slots.column("slot").to_numpy()] = 1
    bitmap = np.packbits(bits, bitorder="little")

    id_type = docs.schema[id_col].dataType.simpleString()
    columns = docs.select(F.col(id_col).alias("doc_id"), *row_keys(id_col, text_col), F.col(text_col).alias("text"))
    found = stored(
        columns.mapInArrow(_document_windows(lengths, gram, bitmap), f"doc_id {id_type}, key1 long, key2 long, n_words long, hits {HITS}"),
        "document-windows",
    )
    candidates = found.filter(F.size("hits") > 0).select(*KEYS, F.explode("hits").alias("hit")).select(*KEYS, "hit.*")
    same = candidates.join(items, ["fingerprint", "length", "window1", "window2"])
    run = F.struct("start", "length")
    places = same.groupBy(*KEYS).agg(F.collect_set(run).alias("runs"), F.collect_set("item_id").alias("items"))
    words = F.array_distinct(F.flatten(F.transform("runs", lambda r: F.sequence(r["start"], r["start"] + r["length"] - 1))))
    places = places.select(*KEYS, F.size(words).cast("long").alias("n_hit"), "items")

    result = found.select("doc_id", *KEYS, "n_words").join(places, KEYS, "left")
    hit = F.coalesce("n_hit", F.lit(0))
    return result.select(
        F.col("doc_id").alias(id_col),
        "n_words",
        hit.alias("n_hit"),
        F.coalesce("items", F.array().cast(f"array<{item_type}>")).alias("items"),
        ((hit > 0) & (100 * hit >= min_hit_percent * F.col("n_words"))).alias("contaminated"),
    )
