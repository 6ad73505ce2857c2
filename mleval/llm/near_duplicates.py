"""Near-duplicate documents by MinHash with tensored banding.

A document is the set of its distinct word shingles. Two collections of
`collections` half keys each, every one made of `half_rows` minhashes, give
`collections ** 2` hash tables: the key of table (i, j) joins half key i of
the left collection and half key j of the right one. Thus 2 * collections *
half_rows minhashes serve tables that would need the square of that number.

Documents that meet in a table are only candidates, which are compared on
their full sets in two passes. The first compares every document with the
smallest one that it meets, which finds most groups in linear work. The second
takes the tables that still hold several groups, and compares their members
across the groups; copies that are linked already are not compared again.
Members are cut into blocks of bounded size, one task per pair of blocks, and a
task returns a spanning forest of its links rather than the links.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mleval.llm.components import connected_components
from mleval.llm.frames import stored
from mleval.llm.words import U, hash_words, mix, split_words, text_slices, window_hashes

#: Shingles and documents that one side of a comparison task holds at most, by expectation.
BLOCK_SHINGLES = 400_000
BLOCK_DOCUMENTS = 2_000


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's shingles; a text with fewer words
    is one shingle, and one without words has none."""
    words = split_words(texts, lower=True)
    hashes, first = hash_words(words), words.first
    runs = window_hashes(hashes, size)
    out = []
    for a, b in zip(first[:-1], first[1:]):
        if b - a >= size:
            out.append(np.unique(runs[a : b - size + 1]))
        else:
            out.append(window_hashes(hashes[a:b], b - a) ^ U(1) if b > a else hashes[:0])
    return out


def half_keys(sets: list[np.ndarray], collections: int, half_rows: int) -> np.ndarray:
    """The 2 * collections half keys of each non-empty set."""
    flat = np.concatenate(sets)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    factors = np.random.default_rng(20).integers(1, 2**63, (2 * collections, half_rows), dtype=U) * U(2) + U(1)
    out = np.empty((len(sets), 2 * collections), dtype=U)
    for i, row in enumerate(factors):
        key = np.full(len(sets), i + 1, dtype=U)
        for factor in row:
            key = mix(key * U(0x9FB21C651E98DF25) + np.minimum.reduceat(flat * factor, starts))
        out[:, i] = key
    return out


def _signatures(shingle: int, collections: int, half_rows: int):
    def run(batches):
        for batch in text_slices(batches):
            sets = shingle_sets(batch.column("text"), shingle)
            full = [i for i, s in enumerate(sets) if len(s)]
            keys = np.zeros((len(sets), 2 * collections), dtype=U)
            same = np.zeros((2, len(sets)), dtype=U)
            if full:
                keys[full] = half_keys([sets[i] for i in full], collections, half_rows)
                for i in full:  # order does not matter for a sum
                    same[:, i] = mix(sets[i]).sum(), mix(sets[i] ^ U(0x5851F42D4C957F2D)).sum()
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(same[0].view(np.int64)),
                    pa.array(same[1].view(np.int64)),
                    pa.FixedSizeListArray.from_arrays(pa.array(keys.view(np.int64).ravel()), 2 * collections).cast(pa.list_(pa.int64())),
                ],
                names=["doc_id", "n_shingles", "set1", "set2", "half_keys"],
            )

    return run


def _spanning_links(threshold_percent: int):
    """Compare all sets of one group (two blocks, or one with itself)."""

    def run(table: pa.Table) -> pa.Table:
        nodes = table.column("node").to_numpy()
        order = np.argsort(nodes, kind="stable")
        nodes = nodes[order]
        shingles = table.column("shingles").combine_chunks()
        offsets = shingles.offsets.to_numpy()
        sizes = np.diff(offsets)
        position = np.empty(len(nodes), dtype=np.int64)
        position[order] = np.arange(len(nodes))
        owner = np.repeat(position, sizes)
        values = shingles.values.to_numpy()[offsets[0] : offsets[-1]]
        by_value = np.argsort(values, kind="stable")
        owner, values = owner[by_value], values[by_value]
        new = np.concatenate([[True], values[1:] != values[:-1]])
        column = np.cumsum(new) - 1
        shared = np.bincount(column)[column] > 1  # a shingle of one document can't be in an intersection
        owner, column = owner[shared], column[shared]
        common = np.zeros((len(nodes), len(nodes)), dtype=np.int32)
        at = 0
        while at < len(column):  # 1,024 shingles at a time, as a matrix of zeros and ones
            upto = int(np.searchsorted(column, column[at] + 1024))
            part = np.zeros((len(nodes), 1024), dtype=np.float32)
            part[owner[at:upto], column[at:upto] - column[at]] = 1
            np.add(common, part @ part.T, out=common, casting="unsafe")
            at = upto
        sizes = sizes[order].astype(np.int64)
        # whole numbers: 100 * common >= threshold * (size + other size - common)
        linked = np.stack([(100 + threshold_percent) * row.astype(np.int64) >= threshold_percent * (size + sizes) for row, size in zip(common, sizes)])
        np.fill_diagonal(linked, True)
        label = np.arange(len(nodes))
        while True:  # smallest reachable document of each
            low = np.array([label[row].min() for row in linked])
            low = low[low]
            if (low == label).all():
                break
            label = low
        moved = label != np.arange(len(nodes))
        return pa.table({"a": nodes[moved], "b": nodes[label[moved]]})

    return run


PLACES = "array<struct<clump:bigint,own:int,others:int,blocks:int>>"


def _with_sets(shingle: int):
    def run(batches):
        for batch in text_slices(batches):
            sets = shingle_sets(batch.column("text"), shingle)
            offsets = np.cumsum([0, *map(len, sets)])
            flat = np.concatenate(sets).view(np.int64) if sets else np.zeros(0, np.int64)
            lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(flat))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("places"), lists], names=["node", "places", "shingles"])

    return run


def _links(texts: DataFrame, members: DataFrame, shingle: int, threshold_percent: int) -> DataFrame:
    """Links (a, b) that connect the similar members of each clump.

    `members` has (clump, node, main, n_shingles). Main members are compared with
    the others, and the others with each other, so the work grows with the
    number of the others times that of all."""
    needed = lambda side: F.ceil(
        F.greatest(F.sum(F.when(side, F.col("n_shingles"))) / BLOCK_SHINGLES, F.count_if(side) / BLOCK_DOCUMENTS)
    ).cast("int")
    cut = members.groupBy("clump").agg(needed(~F.col("main")).alias("others"), needed(F.col("main")).alias("mains"))
    spread = lambda blocks: F.pmod(F.xxhash64("node"), F.col(blocks)).cast("int")
    own = F.when(F.col("main"), F.col("others") + spread("mains")).otherwise(spread("others"))
    place = F.struct("clump", own.alias("own"), "others", (F.col("others") + F.col("mains")).alias("blocks"))
    # a node is in as many clumps as it has tables at most
    places = members.join(cut, "clump").groupBy(F.col("node").alias("doc_id")).agg(F.collect_list(place).alias("places"))
    sets = texts.join(places, "doc_id").mapInArrow(_with_sets(shingle), f"node long, places {PLACES}, shingles array<long>")
    sets = sets.select("node", "shingles", F.explode("places").alias("place")).select("node", "shingles", "place.*")
    facing = F.when(F.col("own") < F.col("others"), F.col("blocks")).otherwise(F.col("others"))
    pairs = sets.select("*", F.explode(F.sequence(F.lit(0), facing - 1)).alias("other")).filter("own <> other")
    pairs = pairs.select("node", "clump", "shingles", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    return pairs.groupBy("clump", "i", "j").applyInArrow(_spanning_links(threshold_percent), "a long, b long")


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle: int = 5,
    threshold_percent: int = 80,
    collections: int = 14,
    half_rows: int = 3,
) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at
    least `threshold_percent`, directly or through others.

    Returns one row per input row: the id, `n_shingles`, `component_id` (the
    smallest id in the group, the document's own if it is alone) and `kept`
    (true for that document). Ids are whole numbers. At a similarity of 0.8 a
    link is missed with a probability under one in ten thousand, about
    2 * (1 - 0.8 ** half_rows) ** collections; higher similarities need fewer
    collections, lower ones more.

    Words are runs of non-space characters with A-Z lower-cased. Null, empty
    and blank texts have no shingles and are alone. Repeated rows are equal
    sets and share a group; rows that share an id are one document. A row
    without id joins a group but never names it; alone it has a null
    `component_id` and is kept. An empty table gives an empty result, and
    other columns are ignored."""
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    signed = stored(
        texts.mapInArrow(_signatures(shingle, collections, half_rows), "doc_id long, n_shingles long, set1 long, set2 long, half_keys array<long>"),
        "signatures",
    )
    # equal sets are one node, named by the smallest id
    same = ["set1", "set2"]
    nodes = stored(
        signed.filter("n_shingles > 0 and doc_id is not null").groupBy(*same, "n_shingles", "half_keys").agg(F.min("doc_id").alias("node")),
        "nodes",
    )

    # only half keys that several nodes share can be part of a shared table key
    halves = nodes.select("node", F.posexplode("half_keys").alias("side", "half"))
    shared = halves.groupBy("half").agg(F.count("*").alias("n")).filter("n > 1").select("half")
    left = F.when(F.col("side") < collections, F.col("half"))
    right = F.when(F.col("side") >= collections, F.col("half"))
    met = halves.join(shared, "half").groupBy("node").agg(F.collect_list(left).alias("left"), F.collect_list(right).alias("right"))
    tables = met.select("node", F.explode("left").alias("l"), "right").select("node", "l", F.explode("right").alias("r"))
    tables = stored(tables.select("node", F.xxhash64("l", "r").alias("table_key")), "tables")
    sizes = nodes.groupBy("node").agg(F.max("n_shingles").alias("n_shingles"))

    # every document against the smallest one that it meets
    first = tables.groupBy("table_key").agg(F.min("node").alias("clump"), F.count("*").alias("n")).filter("n > 1")
    stars = tables.join(first, "table_key").groupBy("node").agg(F.min("clump").alias("clump")).filter("node <> clump")
    stars = stored(stars.select("node", "clump", F.lit(True).alias("main")), "stars")
    centres = stars.select(F.col("clump").alias("node"), "clump", F.lit(False).alias("main")).distinct()
    found = connected_components(_links(texts, stars.unionByName(centres).join(sizes, "node"), shingle, threshold_percent))

    # tables that hold several groups: all others against the largest group and each other
    grouped = tables.join(found, "node", "left").select("table_key", "node", F.coalesce("component", "node").alias("group"))
    counts = grouped.groupBy("table_key", "group").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("node")).alias("members"))
    mixed = counts.groupBy("table_key").agg(
        F.max(F.struct("n", "group"))["group"].alias("largest"), F.count("*").alias("groups"), F.sum("n").alias("n"), F.bit_xor("members").alias("members")
    )
    # tables with the same members are compared once
    mixed = mixed.filter("groups > 1").groupBy("n", "members").agg(F.min(F.struct("table_key", "largest")).alias("table")).select("table.*")
    across = grouped.join(mixed, "table_key").select("node", F.col("table_key").alias("clump"), (F.col("group") == F.col("largest")).alias("main"))
    links = _links(texts, stored(across.join(sizes, "node"), "across"), shingle, threshold_percent)
    links = links.unionByName(found.select(F.col("node").alias("a"), F.col("component").alias("b")))
    groups = connected_components(links).withColumnRenamed("component", "group_id")

    named = nodes.join(groups, "node", "left").groupBy(*same).agg(F.min(F.coalesce("group_id", "node")).alias("component_id"))
    result = signed.join(named, same, "left").select(
        F.col("doc_id").alias(id_col), "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )
    return result.withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id")))
