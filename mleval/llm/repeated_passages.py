"""Removing passages that repeat word for word, by prefix-partitioned suffix
trees.

A suffix is the text from some word on. It is read at growing depths, and a
hash stands for all its words up to there. Sorting suffixes lays out their
tree: neighbours that agree to some depth lie under one inner node. The sorted order is cut into groups of similar
size, each of which holds the suffixes below a few prefixes; where a prefix is
frequent, longer ones divide it. Each group becomes a subtree of its own. Its
inner nodes at the depth of a whole window are the repeated passages.

Only suffixes that can repeat enter the trees. Every window contains its
smallest block hash, so a window repeats only if that hash occurs twice in the
corpus, which is counted first. Copies of a whole text enter once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mleval.llm.frames import stored
from mleval.llm.words import U, covered, hash_words, split_words, text_slices, window_hashes, window_starts

TEXT = ["text1", "text2"]


def _slide(values: np.ndarray, reach: int, best) -> np.ndarray:
    """`best` (minimum or maximum) of every `reach` consecutive values."""
    size, out = 1, values
    while 2 * size <= reach:
        out = best(out[: len(out) - size], out[size:])
        size *= 2
    n = max(0, len(values) - reach + 1)
    return best(out[:n], out[reach - size : reach - size + n])


def _smallest_blocks(hashes: np.ndarray, first: np.ndarray, window: int, block: int):
    """Block hashes, the starts of all windows, and the smallest hash in each."""
    blocks = window_hashes(hashes, block)
    starts = window_starts(first, window)
    least = _slide(blocks, window - block + 1, np.minimum)[starts] if len(starts) else blocks[:0]
    return blocks, starts, least


def _anchors(window: int, block: int):
    """For each text the smallest block hash of every window; one that lies at
    several places is listed twice."""
    reach = window - block + 1

    def run(batches):
        for batch in text_slices(batches):
            words = split_words(batch.column("text"))
            blocks, starts, least = _smallest_blocks(hash_words(words), words.first, window, block)
            # a block is the smallest of a window around it if the largest of their minima is its own hash
            padded = np.zeros(len(blocks) + 2 * (reach - 1), dtype=U)
            padded[starts + reach - 1] = least
            places = np.flatnonzero((_slide(padded, reach, np.maximum)[: len(blocks)] == blocks) & (blocks > 0))
            borders = np.searchsorted(places, words.first)
            lists = []
            for a, b in zip(borders[:-1], borders[1:]):
                values, counts = np.unique(blocks[places[a:b]], return_counts=True)
                lists.append(np.concatenate([values, values[counts > 1]]).view(np.int64))
            kept = [batch.column(c) for c in ("doc_id", *TEXT)]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(lists, pa.list_(pa.int64()))], names=["doc_id", *TEXT, "anchors"])

    return run


def _suffixes(window: int, block: int):
    """Suffixes whose window contains a recurring block: the text, the first
    word, and the path in the tree, which is the hashes of the first block, of
    two blocks and of the whole window."""

    def run(batches):
        # further copies of a text are left out; where ids are null they may stay, as copies repeat anyway
        owners = (b.filter(pc.fill_null(pc.equal(b.column("doc_id"), b.column("owner")), True)) for b in batches)
        for batch in text_slices(owners):
            words = split_words(batch.column("text"))
            hashes = hash_words(words)
            _, starts, least = _smallest_blocks(hashes, words.first, window, block)
            text = np.searchsorted(words.first, starts, side="right") - 1
            known = batch.column("anchors")
            borders = np.searchsorted(text, np.arange(batch.num_rows + 1))
            chosen = [np.isin(least[a:b], known[i].values.to_numpy().view(U)) for i, (a, b) in enumerate(zip(borders[:-1], borders[1:]))]
            own = np.concatenate(chosen) if chosen else np.zeros(0, bool)
            starts, text = starts[own], text[own]
            path = np.empty(len(starts), dtype=[("one", ">u4"), ("two", ">u4"), ("all", ">u8")])
            for part, depth, shift in (("one", block, 32), ("two", 2 * block, 32), ("all", window, 0)):
                path[part] = window_hashes(hashes, depth)[starts] >> U(shift) if len(starts) else 0
            columns = [batch.column(c).to_numpy()[text] for c in TEXT]
            binary = pa.FixedSizeBinaryArray.from_buffers(pa.binary(16), len(starts), [None, pa.py_buffer(path.tobytes())])
            arrays = [*map(pa.array, columns), pa.array((starts - words.first[text]).astype(np.int32)), binary.cast(pa.binary())]
            yield pa.RecordBatch.from_arrays(arrays, names=[*TEXT, "start", "path"])

    return run


def _deep_nodes(batches):
    """Walk the leaves of a subtree in order and return those below an inner
    node at full depth, that is, with a neighbour on the same path."""
    last = None  # the latest leaf; what follows decides about it
    for batch in batches:
        table = pa.Table.from_batches([last, batch] if last is not None else [batch]).combine_chunks()
        path = table.column("path").combine_chunks()
        same = np.asarray(pc.equal(path[1:], path[:-1]).to_numpy(zero_copy_only=False), dtype=bool)
        below = np.zeros(len(table), dtype=bool)
        below[1:] |= same
        below[:-1] |= same
        # a leaf that is carried over is known to repeat if its neighbour before it was equal
        if last is not None and carried:
            below[0] = True
        carried = bool(below[-1])
        yield from table.slice(0, len(table) - 1).filter(pa.array(below[:-1])).drop(["path"]).to_batches()
        last = table.slice(len(table) - 1).to_batches()[0]
    if last is not None and carried:
        yield from pa.Table.from_batches([last]).drop(["path"]).to_batches()


def _cut(window: int):
    """Keep the words outside the repeated windows."""

    def run(batches):
        for batch in text_slices(batches):
            words = split_words(batch.column("text"))
            data = words.data.tobytes()
            texts, counts = [], []
            for i, (a, b) in enumerate(zip(words.first[:-1], words.first[1:])):
                if batch.column("copies")[i].as_py() > 1 and b - a >= window:
                    gone = np.ones(b - a, dtype=bool)
                elif batch.column("starts")[i].is_valid:
                    gone = covered(batch.column("starts")[i].values.to_numpy(), window, b - a)
                else:
                    gone = np.zeros(b - a, dtype=bool)
                begin, end = words.begin[a:b][~gone].tolist(), words.end[a:b][~gone].tolist()
                texts.append(b" ".join([data[x:y] for x, y in zip(begin, end)]).decode())
                counts.append((b - a, int(gone.sum())))
            numbers = [pa.array([c[k] for c in counts], pa.int64()) for k in (0, 1)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string()), *numbers], names=["doc_id", "text", "n_words", "n_removed"])

    return run


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 35, block: int = 7) -> DataFrame:
    """Remove every word that lies in a run of `window` words which also starts
    anywhere else in the corpus, in the same document or another.

    Words are runs of non-space characters, compared as they are. All runs are
    judged on the input. Returns one row per input row: the id, the remaining
    words joined by single spaces, `n_words` and `n_removed`. Null and blank
    texts have no words and become empty; a repeated row is a second document.
    Other columns are ignored, and an empty table gives an empty result."""
    text_key = [F.xxhash64("text").alias("text1"), F.xxhash64(F.lit(1), F.col("text")).alias("text2")]
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")).select("doc_id", *text_key, "text")
    kind = texts.schema["doc_id"].dataType.simpleString()
    found = stored(texts.mapInArrow(_anchors(window, block), f"doc_id {kind}, text1 long, text2 long, anchors array<long>"), "anchors")

    # a text that occurs several times is represented by the row with the smallest id
    unique = found.groupBy(*TEXT).agg(F.count("*").alias("copies"), F.min("doc_id").alias("owner"), F.first("anchors").alias("anchors"))
    unique = stored(unique, "texts")
    places = unique.select(*TEXT, F.explode("anchors").alias("anchor"))
    recurring = places.groupBy("anchor").agg(F.count("*").alias("n")).filter("n > 1").select("anchor")
    repeats = places.join(recurring, "anchor").groupBy(*TEXT).agg(F.collect_set("anchor").alias("anchors"))

    # the texts are shuffled once for both joins
    sources = texts.join(repeats, TEXT).join(unique.select(*TEXT, "owner"), TEXT)
    suffixes = sources.mapInArrow(_suffixes(window, block), "text1 long, text2 long, start int, path binary")
    subtrees = suffixes.repartitionByRange("path").sortWithinPartitions("path")
    nodes = subtrees.mapInArrow(_deep_nodes, "text1 long, text2 long, start int")
    starts = nodes.groupBy(*TEXT).agg(F.collect_set("start").alias("starts"))

    marks = unique.select(*TEXT, "copies").join(starts, TEXT, "left").filter("copies > 1 or starts is not null")
    marked = texts.join(marks, TEXT, "left").select("doc_id", "text", F.coalesce("copies", F.lit(1)).alias("copies"), "starts")
    result = marked.mapInArrow(_cut(window), f"doc_id {kind}, text string, n_words long, n_removed long")
    return result.select(F.col("doc_id").alias(id_col), F.col("text").alias(text_col), "n_words", "n_removed")
