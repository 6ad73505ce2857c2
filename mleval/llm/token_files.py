"""Token ids in files of directly addressable codes.

An id is cut into chunks of eight bits. Level 0 holds the lowest chunk of
every id, level 1 the next chunk of those ids that have one, and so on. A
bitmap on each level tells which ids continue, and a directory of ranks counts
the set bits before every 512th one. The chunk of id i on the next level is
therefore found by one rank, so any token is read without decoding others.

Files are Parquet tables that any Spark store can hold. A row is a segment: the
levels of about a million ids of whole documents, and where each document
starts. Segments are ordered by document id across all files.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from tokenizers import Tokenizer

from mleval.llm.pieces import PieceTable
from mleval.llm.words import text_slices

RANK_BITS = 512
SEGMENT_IDS = 1 << 20
#: Punctuation between a letter or digit and white space.
ENDING = re.compile(rb"[!#$%&*,.:;?|<>](?<=[A-Za-z0-9].)[!#$%&*,.:;?|<>]*(?=\s|$)")
LEVELS = "array<struct<chunks:binary,continues:binary,ranks:binary>>"


def pack(ids: np.ndarray) -> list[dict[str, bytes]]:
    """The levels of a sequence of ids."""
    levels, rest = [], ids.astype(np.uint32)
    while len(rest) or not levels:
        more = rest >= 256
        bits = np.packbits(more, bitorder="little")
        before = np.concatenate([[0], np.cumsum(more, dtype=np.int64)])[::RANK_BITS]
        levels.append({"chunks": (rest & 255).astype(np.uint8).tobytes(), "continues": bits.tobytes(), "ranks": before.astype("<u4").tobytes()})
        rest = rest[more] >> 8
    return levels


def read_ids(levels: list[dict[str, bytes]], places: np.ndarray) -> np.ndarray:
    """The ids at any places, in any order."""
    out, places, open_ = np.zeros(len(places), dtype=np.uint32), np.asarray(places, dtype=np.int64), np.arange(len(places))
    for depth, level in enumerate(levels):
        out[open_] |= np.frombuffer(level["chunks"], dtype=np.uint8)[places].astype(np.uint32) << (8 * depth)
        bits = np.frombuffer(level["continues"], dtype=np.uint8)
        more = bits[places >> 3] >> (places & 7) & 1 > 0
        open_, places = open_[more], places[more]
        if not len(places):
            break
        # rank: the directory, then the bits since its last entry
        start, size = places // RANK_BITS, RANK_BITS // 8
        partial = bits[places >> 3] & ((1 << (places & 7)) - 1).astype(np.uint8)
        inner = np.bitwise_count(partial).astype(np.int64)
        if len(places) * size < len(bits):
            at = start[:, None] * size + np.arange(size)
            since = np.bitwise_count(bits[np.minimum(at, len(bits) - 1)])
            inner += np.where(at < (places >> 3)[:, None], since, 0).sum(axis=1, dtype=np.int64)
        else:  # so many places that counting all bits once is less work
            counts = np.concatenate([[0], np.cumsum(np.bitwise_count(bits), dtype=np.int64)])
            inner += counts[places >> 3] - counts[start * size]
        places = np.frombuffer(level["ranks"], dtype="<u4")[start].astype(np.int64) + inner
    return out


def split_text(text: bytes | None) -> list[bytes]:
    """Words at white space, with the punctuation at their end as a word of its
    own and ASCII letters in lower case, which leaves fewer distinct words.

    Letters before a combining mark (its first byte is CC or CD) may form
    another character in lower case, so such texts keep theirs."""
    text = text or b""
    if b"\xcc" not in text and b"\xcd" not in text:
        text = text.lower()
    return ENDING.sub(rb" \g<0>", text).split()


def encode_words(tokenizer: Tokenizer, words: list[bytes]) -> list[list[int]]:
    """Ids of each word. All words are encoded as one text, which is faster; a
    line feed, which no word holds, is a token of its own behind each."""
    [encoding] = tokenizer.encode_batch_fast([b"".join(w + b"\n" for w in words).decode()], add_special_tokens=False)
    ids = encoding.ids
    ends = np.flatnonzero(np.array(ids) == tokenizer.token_to_id("\n")).tolist()
    return [ids[a:b] for a, b in zip([0, *(end + 1 for end in ends)], ends)]


@lru_cache(maxsize=1)
def word_table(model: str) -> PieceTable:
    """The words of a tokenizer. A Python worker keeps them for its next tasks."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(model)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.add_special_tokens(["\n"])
    return PieceTable(lambda words: encode_words(tokenizer, words))


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_file: str, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Encode every text with the `tokenizers` library, append `end_id`, and
    write all ids to `folder` in the order of the document ids.

    `tokenizer_file` has to ignore case, and to split texts at white space,
    which it drops, and between letters and punctuation, so that every distinct
    word is encoded once. Null and empty texts hold the end id
    only. Rows without id come first, rows with the same id follow in the
    order of their texts, and other columns are ignored."""
    with open(tokenizer_file, encoding="utf-8") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())  # a vocabulary, which no data make larger

    def run(batches):
        table, shard, segment = word_table(model.value), TaskContext.get().partitionId(), 0
        names, sizes, waiting, total = [], [], [], 0

        def flush():
            ids = np.concatenate(waiting)
            row = {"shard": shard, "segment": segment, "ids": len(ids), "levels": pack(ids), "doc_ids": list(names), "sizes": list(sizes)}
            names.clear(), sizes.clear(), waiting.clear()
            return pa.RecordBatch.from_pylist([row], schema=layout)

        for batch in text_slices(batches):
            texts = [split_text(t) for t in batch.column("text").cast(pa.binary()).to_pylist()]
            ids, starts = table.encode_texts(texts)
            for name, a, b in zip(batch.column("doc_id").to_pylist(), starts[:-1], starts[1:]):
                names.append(name)
                sizes.append(int(b - a) + 1)
                waiting.append(np.append(ids[a:b], np.uint32(end_id)))
                total += sizes[-1]
                if total >= SEGMENT_IDS:
                    yield flush()
                    segment, total = segment + 1, 0
        if names:
            yield flush()

    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = texts.schema["doc_id"].dataType.simpleString()
    schema = f"shard int, segment int, ids long, levels {LEVELS}, doc_ids array<{kind}>, sizes array<long>"
    layout = to_arrow_schema(docs.sparkSession.createDataFrame([], schema).schema)
    texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text").mapInArrow(run, schema).write.parquet(folder)


def read_token_files(spark: SparkSession, folder: str, doc_ids: list | None = None) -> DataFrame:
    """Every document of the files: `doc_id`, `start` (ids of all documents
    before it), `n_tokens` and `token_ids` (binary, little-endian unsigned
    32-bit integers).

    With `doc_ids`, only the documents with these ids (null is none) are
    decoded, from the segments that hold them."""
    files = spark.read.parquet(folder)
    wanted = None if doc_ids is None else set(doc_ids) - {None}
    sizes = files.select("shard", "segment", "ids")
    shards = sizes.groupBy("shard").agg(F.sum("ids").alias("all"))  # one row per file
    before = lambda column, window: F.coalesce(F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    shards = shards.select("shard", before("all", Window.orderBy("shard")).alias("shard_start"))
    segments = sizes.select("shard", "segment", before("ids", Window.partitionBy("shard").orderBy("segment")).alias("inner_start"))
    starts = segments.join(shards, "shard").select("shard", "segment", (F.col("shard_start") + F.col("inner_start")).alias("first"))

    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                names, sizes = row["doc_ids"], np.array(row["sizes"], dtype=np.int64)
                starts = np.cumsum(sizes) - sizes
                if wanted is not None:
                    own = [i for i, name in enumerate(names) if name in wanted]
                    names, sizes, starts = [names[i] for i in own], sizes[own], starts[own]
                inner = np.concatenate([[0], np.cumsum(sizes)])
                ids = read_ids(row["levels"], np.arange(inner[-1]) + np.repeat(starts - inner[:-1], sizes))
                tokens = [ids[a:b].astype("<u4").tobytes() for a, b in zip(inner[:-1], inner[1:])]
                columns = [pa.array(names, batch.schema.field("doc_ids").type.value_type), pa.array(row["first"] + starts), pa.array(sizes)]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(tokens, pa.binary())], names=["doc_id", "start", "n_tokens", "token_ids"])

    kind = files.schema["doc_ids"].dataType.elementType.simpleString()
    if wanted is not None:
        files = files.filter(F.arrays_overlap("doc_ids", F.array(*map(F.lit, wanted)).cast(f"array<{kind}>")))
    return files.join(starts, ["shard", "segment"]).mapInArrow(run, f"doc_id {kind}, start long, n_tokens long, token_ids binary")
