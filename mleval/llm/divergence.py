"""How the word use of a source differs from other sources of its language.

Every source gives each term of its language a share, and the divergence of two
sources is a sum over all terms, also those that one or both never use. Instead
of pairing the postings of each term, the terms of a language are dealt out, and
a task goes through its sources one by one: the terms of a source lead through a
term-major index to the other sources that use them, and what they add is
scattered into one dense row with a cell per source. Terms that a source does not
use all have the same share there, its zero baseline. They are added by their
number, so the index needs to hold only terms that occur. All arithmetic is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mleval.llm.frames import stored
from mleval.llm.words import byte_class, split_words, text_slices

#: Terms are runs of lower-case ASCII letters and non-ASCII characters.
LETTERS = byte_class([*range(0x00, 0x61), *range(0x7B, 0x80)])
#: Text bytes counted at once.
SLICE_BYTES = 1 << 23
#: Shares are whole numbers of this size at most, and one.
WHOLE = 1_000_000_000
#: About so many (term, source) counts reach one task.
TASK_COUNTS = 500_000


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and texts of each term by language and source, summed over
    a slice of texts. A row with an empty term stands for the source itself."""
    for batch in text_slices(batches, limit=SLICE_BYTES):
        words = split_words(batch.column("text"), LETTERS, lower=True)
        letters = words.data[:-8][LETTERS[words.data[:-8]]]
        borders = np.concatenate([[0], np.cumsum(words.end - words.begin)]).astype(np.int64)
        column = pa.Array.from_buffers(pa.large_binary(), len(words.begin), [None, pa.py_buffer(borders), pa.py_buffer(letters)])
        coded = column.dictionary_encode()
        term, terms = np.asarray(coded.indices, dtype=np.int64), len(coded.dictionary) + 1
        langs, sources = (batch.column(c).dictionary_encode() for c in ("lang", "source"))
        place = np.asarray(langs.indices, dtype=np.int64) * len(sources.dictionary) + np.asarray(sources.indices)

        text = np.repeat(np.arange(batch.num_rows), np.diff(words.first))
        held, count = np.unique(text * terms + term, return_counts=True)
        own, index = np.unique(place[held // terms] * terms + held % terms, return_inverse=True)
        places = np.unique(place)
        own = np.concatenate([own, places * terms + terms - 1])
        yield pa.RecordBatch.from_pydict(
            {
                "lang": langs.dictionary.take(pa.array(own // terms // len(sources.dictionary))),
                "source": sources.dictionary.take(pa.array(own // terms % len(sources.dictionary))),
                "term": pa.concat_arrays([coded.dictionary, pa.array([b""], pa.large_binary())]).cast(pa.large_string()).take(pa.array(own % terms)).cast(pa.string()),
                "n": np.concatenate([np.bincount(index, count), np.zeros(len(places))]).astype(np.int64),
                "texts": np.concatenate([np.bincount(index), np.zeros(len(places))]).astype(np.int64),
            }
        )


def _share(count: Column, size: Column, vocabulary: Column) -> Column:
    """One more than the share of a term in billionths, every term counted once
    more than it occurs; 1 where there are no terms."""
    total = (size + vocabulary).cast("decimal(20,0)")
    return F.when(total > 0, F.lit(1) + F.call_function("div", F.lit(WHOLE).cast("decimal(10,0)") * (count + 1).cast("decimal(20,0)"), total)).otherwise(F.lit(1).cast("long"))


def excess(p, q):
    """Squared difference of two shares in relation to the second, rounded down."""
    return (p - q) * (p - q) // q


def _source_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Divergence of every source from every other one over the terms dealt to
    this task. Rows without a term give the sources and their zero baselines."""
    table = pa.Table.from_batches(batches).combine_chunks()
    is_source = pc.is_null(table.column("term"))
    sources, counts = table.filter(is_source), table.filter(pc.invert(is_source))
    lang, names = sources.column("lang")[0], sources.column("source").combine_chunks()
    zero = sources.column("share").to_numpy()
    source = pc.index_in(counts.column("source"), value_set=names).to_numpy().astype(np.int64)
    share = counts.column("share").to_numpy()
    coded = counts.column("term").combine_chunks().dictionary_encode()
    term = np.asarray(coded.indices, dtype=np.int64)

    # the index by term: where the entries of each term start, and who holds them
    by_term = np.argsort(term, kind="stable")
    holders, holding = np.bincount(term, minlength=len(coded.dictionary)), source[by_term]
    start, held_share = np.cumsum(holders) - holders, share[by_term]
    by_source = np.argsort(source, kind="stable")
    used = np.bincount(source, minlength=len(names))
    end = np.cumsum(used)
    # terms of one source with equal shares differ in nothing else
    levels, alike = np.unique(np.stack([source, share]), axis=1, return_counts=True)

    for g in range(len(names)):
        own = by_source[end[g] - used[g] : end[g]]
        row = (len(holders) - used[g] - used) * excess(zero[g], zero)
        mine = levels[0] == g
        for value, times in zip(levels[1][mine], alike[mine]):
            row += times * excess(value, zero)
        np.add.at(row, levels[0], alike * excess(zero[g], levels[1]))
        # terms that both use were counted with baselines; put the real shares in their place
        size = holders[term[own]]
        entry = np.repeat(start[term[own]] - np.cumsum(size) + size, size) + np.arange(size.sum())
        peer, p, q = holding[entry], np.repeat(share[own], size), held_share[entry]
        np.add.at(row, peer, excess(p, q) - excess(p, zero[peer]) - excess(zero[g], q) + excess(zero[g], zero[peer]))
        others = pa.array(np.delete(np.arange(len(names)), g))
        yield pa.RecordBatch.from_pydict(
            {
                "lang": pa.repeat(lang, len(others)),
                "source": pa.repeat(names[g], len(others)),
                "item": names.take(others),
                "value": np.delete(row, g),
            }
        )


def source_divergence(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    source_col: str = "source",
    min_texts: int = 3,
    top_terms: int = 200,
) -> DataFrame:
    """Compare the sources of each language by the terms they use.

    Terms are runs of letters (A-Z, lower-cased, a-z and all non-ASCII
    characters) that at least `min_texts` texts of the language hold. The share
    of a term in a source is 1 + floor(10^9 (count + 1) / (size + vocabulary)),
    with the size counting the kept terms in the source and the vocabulary
    those of the language. A share p exceeds a share q by floor((p - q)^2 / q).

    Returns `lang`, `source`, `part`, `item`, `value` and `rank` (from 1 within a
    source and part, by falling value, then by item):

    * part `pair`: every other source of the language, with the excess of this
      source's shares over that one's, summed over all kept terms;
    * part `term`: the `top_terms` terms most typical of the source, by the
      excess of their share over that in the whole language.

    Null texts, languages and sources count as empty ones. Repeated rows are
    texts of their own. A source without terms takes part in the pairs; a
    language without kept terms has pairs of value 0. Texts of any length are
    read whole, and an empty table gives an empty result."""
    text = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for c, name in ((text_col, "text"), (lang_col, "lang"), (source_col, "source"))]
    counted = docs.select(*text).mapInArrow(_count_terms, "lang string, source string, term string, n long, texts long")
    counted = stored(counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("texts").alias("texts")), "terms")

    term = Window.partitionBy("lang", "term")
    kept = counted.filter("term <> ''").select(
        "lang", "source", "term", "n", F.sum("n").over(term).alias("total"), F.sum("texts").over(term).alias("spread"), F.min("source").over(term).alias("first")
    )
    kept = stored(kept.filter(F.col("spread") >= min_texts).drop("spread"), "kept-terms")
    langs = kept.groupBy("lang").agg(
        F.sum("n").alias("lang_size"), F.count_if(F.col("source") == F.col("first")).alias("vocabulary"), F.count("*").alias("entries")
    )
    sizes = kept.groupBy("lang", "source").agg(F.sum("n").alias("size"))
    sources = counted.filter("term = ''").select("lang", "source").join(sizes, ["lang", "source"], "left").join(langs, "lang", "left").na.fill(0)
    sources = stored(sources.withColumn("tasks", F.expr(f"1 + entries div {TASK_COUNTS}")), "sources")

    shares = kept.join(sources, ["lang", "source"]).withColumn("share", _share(F.col("n"), F.col("size"), F.col("vocabulary")))
    usual = _share(F.col("total"), F.col("lang_size"), F.col("vocabulary"))
    typical = shares.withColumn("usual", usual).filter("share > usual")
    typical = typical.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), F.expr("(share - usual) * (share - usual) div usual").alias("value"))

    dealt = shares.select("lang", F.expr("pmod(xxhash64(term), tasks)").alias("task"), "source", "term", "share")
    every = sources.select("lang", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tasks") - 1)).alias("task"), "source", F.lit(None).cast("string").alias("term"), _share(F.lit(0), F.col("size"), F.col("vocabulary")).alias("share"))
    rows = dealt.unionByName(every).groupBy("lang", "task").applyInArrow(_source_rows, "lang string, source string, item string, value long")
    pairs = rows.groupBy("lang", "source", "item").agg(F.sum("value").alias("value")).select("lang", "source", F.lit("pair").alias("part"), "item", "value")

    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", rank).unionByName(typical.withColumn("rank", rank).filter(F.col("rank") <= top_terms))
