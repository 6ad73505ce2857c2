"""Quality rules for documents, led by cross-document line frequency.

Two groups of rules decide. Rules on a single document reject texts that are
very short or repeat themselves. The rule across documents finds boilerplate:
lines that many different texts of one host share. These lines are removed,
and a document that keeps too few words without them is rejected.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mleval.llm.frames import KEYS, row_keys, stored
from mleval.llm.words import U, byte_class, covered, hash_words, mix, split_words, text_slices, window_hashes

SYMBOLS = b"#*$%&|<>"
RESULTS = ["base_failed", "boilerplate_words", "kept"]
#: Lines are runs of anything but line feeds.
NO_FEED = byte_class(b"\n")
#: So many common lines are sent to every task; more are joined with the documents.
SENT_LINES = 1 << 18
FEATURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _measure(repeat_window: int, common: dict | None):
    """Features of each document, added to its columns. Given the common lines of
    each host (sorted keys and the documents that keep them), also the words and
    the places of the lines that the document loses, null if it loses none."""
    symbol = np.zeros(256, dtype=bool)
    symbol[list(SYMBOLS)] = True

    def repeated(words: np.ndarray) -> int:
        if len(words) <= repeat_window:
            return 0
        runs = window_hashes(words, repeat_window)
        _, group, count = np.unique(runs, return_inverse=True, return_counts=True)
        return int(covered(np.flatnonzero(count[group] > 1), repeat_window, len(words)).sum()) if len(count) < len(runs) else 0

    def run(batches):
        for batch in text_slices(batches):
            words, lines = split_words(batch.column("text")), split_words(batch.column("text"), NO_FEED)
            hashes, exact = hash_words(words), hash_words(lines)
            # characters are the bytes that do not continue one
            char = np.concatenate([[0], np.cumsum((words.data[:-8] & 0xC0) != 0x80)])
            sign = np.concatenate([[0], np.cumsum(symbol[words.data[:-8]])])
            with_words = np.unique(np.searchsorted(lines.begin, words.begin, side="right") - 1)
            of_text = np.searchsorted(with_words, lines.first)
            rows = []
            for i, (a, b) in enumerate(zip(words.first[:-1], words.first[1:])):
                own = exact[with_words[of_text[i] : of_text[i + 1]]]
                chars, signs = (int((x[words.end[a:b]] - x[words.begin[a:b]]).sum()) for x in (char, sign))
                rows.append((b - a, chars, signs, len(own) - len(np.unique(own)), repeated(hashes[a:b])))
            features = [pa.array([r[k] for r in rows], pa.int64()) for k in range(len(FEATURES))]
            names = [*batch.schema.names, *FEATURES]
            if common is not None:
                features += lost_lines(batch)
                names += ["boilerplate_words", "removed"]
            yield pa.RecordBatch.from_arrays([*batch.columns, *features], names=names)

    def lost_lines(batch: pa.RecordBatch) -> list[pa.Array]:
        found = []
        held = next(_lines([batch]))
        none = np.zeros(0, dtype=np.int64), []
        for doc_id, host, keys, words, places in zip(*(held.column(c) for c in ("doc_id", "host", "line_keys", "line_words", "line_places"))):
            lines, keepers = common.get(host.as_py(), none)
            own = keys.values.to_numpy()
            at = np.searchsorted(lines, own)
            shared = np.flatnonzero(at < len(lines))
            lost = [i for i in shared[lines[at[shared]] == own[shared]] if keepers[at[i]] != doc_id.as_py()]
            found.append((int(words.values.to_numpy()[lost].sum()), [n for i in lost for n in places[int(i)].as_py()]) if lost else (None, None))
        return [pa.array([f[0] for f in found], pa.int64()), pa.array([f[1] for f in found], pa.list_(pa.int32()))]

    return run


def _lines(batches):
    """The distinct lines with words of each document: their keys, the words in
    them, and their places."""
    for batch in text_slices(batches):
        lower, lines = split_words(batch.column("text"), lower=True), split_words(batch.column("text"), NO_FEED)
        # a line's key is the sequence of its lower-cased words
        line = np.searchsorted(lines.begin, lower.begin, side="right") - 1
        place = np.arange(len(line)) - np.searchsorted(line, line)
        part = mix(hash_words(lower) + place.astype(U) * U(0x9FB21C651E98DF25))
        with_words = np.unique(line)
        starts = np.searchsorted(line, with_words)
        keys = np.add.reduceat(part, starts) if len(line) else part
        sizes = np.diff(np.append(starts, len(line)))
        of_text = np.searchsorted(with_words, lines.first)
        # a line's number is that of the line feeds before it in its text
        feeds = np.concatenate([[0], np.cumsum(lower.data[:-8] == 10)])
        size = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
        before = feeds[np.concatenate([[0], np.cumsum(size, dtype=np.int64)])]
        number = feeds[lines.begin[with_words]]
        rows = []
        for i in range(batch.num_rows):
            own = slice(of_text[i], of_text[i + 1])
            distinct, group, count = np.unique(keys[own], return_inverse=True, return_counts=True)
            places = np.split((number[own] - before[i])[np.argsort(group, kind="stable")], np.cumsum(count)[:-1]) if len(group) else []
            rows.append((distinct.view(np.int64), np.bincount(group, sizes[own], len(distinct)).astype(np.int64), places))
        kinds = (pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.list_(pa.int32())))
        lists = [pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)]
        kept = [batch.column(c) for c in ("doc_id", "host", *KEYS)]
        yield pa.RecordBatch.from_arrays([*kept, *lists], names=["doc_id", "host", *KEYS, "line_keys", "line_words", "line_places"])


def _removed_lines(held: DataFrame, common: DataFrame) -> DataFrame:
    """Words and places of the common lines that each document loses."""
    row = [*KEYS, "host"]
    held = held.select("doc_id", *row, F.arrays_zip("line_keys", "line_words", "line_places").alias("own")).distinct()
    held = held.select("doc_id", *row, F.explode("own").alias("own"))
    held = held.select("doc_id", *row, F.col("own.line_keys").alias("line"), F.col("own.line_words").alias("words"), F.col("own.line_places").alias("places"))
    lost = held.join(common, ["host", "line"]).filter(~F.col("doc_id").eqNullSafe(F.col("origin")))
    return lost.groupBy(*row).agg(F.sum("words").alias("boilerplate_words"), F.flatten(F.collect_list("places")).alias("removed"))


def quality_rules(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    host_col: str = "source",
    min_words: int = 20,
    max_repeat_percent: int = 30,
    repeat_window: int = 8,
    min_line_texts: int = 20,
    line_share_percent: int = 10,
) -> DataFrame:
    """Measure every document, remove its boilerplate lines, and decide whether
    to keep it.

    A line is boilerplate if at least `min_line_texts` different texts of its
    host hold it and these are more than `line_share_percent` of the host's
    texts. Texts are counted by content, so exact copies count once and are
    left to de-duplication, and the document with the smallest id that holds a
    line keeps it, so that one of a group of near copies always stays. Lines
    are equal if their words are, with A-Z lower-cased.

    Returns all columns of `docs`, with the text without its boilerplate lines,
    and those that follow, which replace columns of the same name. They
    describe the text as it was: `n_words`, `word_chars` (code
    points in words), `n_symbols` (#*$%&|<>), `n_dup_lines` (lines with a word
    that equal an earlier line), `n_repeat_words` (words in runs of
    `repeat_window` words found twice or more); `base_failed` (fewer than
    `min_words` words, or over `max_repeat_percent` of them repeated);
    `boilerplate_words`; and `kept` (not failed, and at least `min_words`
    words are no boilerplate). Null and blank texts have no words and fail.
    Rows without a host form one host, repeated rows get equal results, and an
    empty table gives an empty result."""
    place = [*row_keys(id_col, text_col), F.coalesce(F.col(host_col).cast("string"), F.lit("")).alias("host")]
    columns = docs.select(F.col(id_col).alias("doc_id"), *place, F.col(text_col).cast("string").alias("text"))
    kind = docs.schema[id_col].dataType.simpleString()
    lines = f"doc_id {kind}, host string, key1 long, key2 long, line_keys array<long>, line_words array<long>, line_places array<array<int>>"
    held = stored(columns.mapInArrow(_lines, lines), "lines")

    # texts with equal lines are copies
    texts = held.filter("size(line_keys) > 0").groupBy("host", "line_keys", "line_words").agg(F.min("doc_id").alias("owner"))
    hosts = texts.groupBy("host").agg(F.count("*").alias("texts"))
    lines = texts.select("host", "owner", F.explode("line_keys").alias("line")).groupBy("host", "line")
    lines = lines.agg(F.count("*").alias("holders"), F.min("owner").alias("origin")).filter(F.col("holders") >= min_line_texts)
    common = lines.join(hosts, "host").filter(F.col("holders") * 100 > F.col("texts") * line_share_percent)
    common = stored(common.select("host", "line", "origin"), "common-lines")

    row = [*KEYS, "host"]
    names = [c for c in docs.columns if c not in (*FEATURES, *RESULTS)]
    others = F.struct(F.lit(0).alias("any"), *[c for c in names if c != text_col]).alias("row")
    texts = docs.select(F.col(id_col).alias("doc_id"), *place, others, F.col(text_col).cast("string").alias("text"))
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in texts.schema) + ", " + ", ".join(f"{c} long" for c in FEATURES)
    if common.count() <= SENT_LINES:
        # the texts are read again and stay where they are
        sent = {}
        for r in common.orderBy("host", "line").collect():
            own = sent.setdefault(r["host"], ([], []))
            own[0].append(r["line"])
            own[1].append(r["origin"])
        sent = {host: (np.array(keys, dtype=np.int64), keepers) for host, (keys, keepers) in sent.items()}
        judged = texts.mapInArrow(_measure(repeat_window, sent), kinds + ", boilerplate_words long, removed array<int>")
    else:
        judged = texts.mapInArrow(_measure(repeat_window, None), kinds).join(_removed_lines(held, common), row, "left")
    judged = judged.withColumn("boilerplate_words", F.coalesce("boilerplate_words", F.lit(0)))
    text = F.col("text")
    stay = lambda lines: F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("removed"))
    # within `transform` the text is split once, and each line is found by its number
    rest = F.transform(F.array(F.split(text, "\n", -1)), lambda lines: F.array_join(F.transform(stay(lines), lambda number: F.get(lines, number)), "\n"))
    cleaned = F.when(F.col("removed").isNull(), text).otherwise(rest[0])
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    kept = ~failed & (F.col("n_words") - F.col("boilerplate_words") >= min_words)
    return judged.select(
        *[(cleaned if c == text_col else F.col("row")[c]).alias(c) for c in names],
        *FEATURES,
        failed.alias("base_failed"),
        "boilerplate_words",
        kept.alias("kept"),
    )
