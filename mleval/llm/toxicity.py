"""Toxicity scores from the nearest labelled examples.

Texts are TF-IDF vectors over the terms that tell the two labels apart. A term
is a word or the beginning of a longer one, which also finds new forms of a
known stem; its second and third occurrence in a text are terms of their own,
so that a single chance match weighs less than a repeated one. The examples lie in an inverted index cut into blocks; for every word and block it
knows the largest weight. A query adds these up to a bound for each block,
reads blocks from the highest bound down, and stops once no further block can
hold a nearer example. The cosines, and so the neighbours, are exact.

The neighbours vote with their cosine as weight.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mleval.llm.frames import stored
from mleval.llm.words import ALPHANUMERIC, U, hash_words, mix, split_words, text_slices

#: Examples in a block of the index.
BLOCK = 1024
#: Lengths in bytes of the beginnings of words, and how many occurrences count.
BEGINNINGS = range(3, 9)
OCCURRENCES = 3


@dataclass
class ExampleIndex:
    vocabulary: Vocabulary
    idf: np.ndarray
    masses: np.ndarray  # per distinct example vector: weight of labels 0 and 1
    evidence: np.ndarray  # smallest id with this vector
    postings: np.ndarray  # example numbers, by term
    weights: np.ndarray
    starts: np.ndarray  # first posting of each term and block
    highest: np.ndarray  # largest weight of each term and block
    blank: np.ndarray  # weight of labels 0 and 1 among examples without any of the terms
    prior: float

    def nearest(self, terms: np.ndarray, weights: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """The `count` examples with the highest cosine (the smaller number
        first among equals), without those that share no term."""
        bounds = weights @ self.highest[terms]
        found, cosines = np.zeros(0, dtype=np.int64), np.zeros(0)
        for block in np.argsort(-bounds, kind="stable"):
            if bounds[block] <= 0 or (len(cosines) == count and bounds[block] < cosines[-1] - 1e-9):
                break
            sums = np.zeros(BLOCK)
            for term, weight in zip(terms, weights):
                own = slice(self.starts[term, block], self.starts[term, block + 1])
                sums[self.postings[own] - block * BLOCK] += weight * self.weights[own]
            hits = np.flatnonzero(sums)
            found, cosines = np.append(found, hits + block * BLOCK), np.append(cosines, sums[hits])
            best = np.lexsort((found, -cosines.round(9)))[:count]
            found, cosines = found[best], cosines[best]
        return found, cosines

    def vote(self, terms: np.ndarray, count: int) -> tuple[float, list[int]]:
        """Share of label 1 among the neighbours, and the ids behind it."""
        if not len(terms):
            return float((self.blank[1] + self.prior) / (self.blank.sum() + 1)), []
        found, cosines = self.nearest(terms, _weights(terms, self.idf), count)
        votes = cosines @ self.masses[found]
        return float((votes[1] + self.prior) / (votes.sum() + 1)), self.evidence[found].tolist()


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words and beginnings of words, and the text of each."""
    found = split_words(texts, ALPHANUMERIC, lower=True)
    size = found.end - found.begin
    text = np.repeat(np.arange(len(texts)), np.diff(found.first))
    lanes = np.ndarray((len(found.data) - 7,), dtype="<u8", buffer=found.data, strides=(1,))[found.begin]
    hashes, owners = [hash_words(found)], [text]
    for n in BEGINNINGS:
        longer = size > n
        hashes.append(mix((lanes[longer] & U((1 << 8 * n) - 1)) + U(n << 56)))
        owners.append(text[longer])
    return np.concatenate(hashes), np.concatenate(owners)


def _counted_features(batches):
    for batch in text_slices(batches):
        hashes, owners = _features(batch.column("text"))
        order = np.lexsort((hashes, owners))
        hashes, borders = hashes[order], np.searchsorted(owners[order], np.arange(batch.num_rows + 1))
        sets = [np.unique(hashes[a:b], return_counts=True) for a, b in zip(borders[:-1], borders[1:])]
        features = pa.array([x.view(np.int64) for x, _ in sets], pa.list_(pa.int64()))
        counts = pa.array([np.minimum(n, OCCURRENCES) for _, n in sets], pa.list_(pa.int32()))
        yield pa.RecordBatch.from_arrays([batch.column("label"), features, counts], names=["label", "features", "counts"])


class Vocabulary:
    """Numbers the chosen (feature, occurrence) pairs."""

    def __init__(self, features: np.ndarray, occurrences: np.ndarray):
        self.features = np.unique(features)
        self.size = len(features)
        self.terms = np.full((len(self.features), OCCURRENCES + 1), -1)
        self.terms[np.searchsorted(self.features, features), occurrences] = np.arange(len(features))
        self.maybe = np.zeros(1 << 16, dtype=bool)  # by the highest bits of the hash
        self.maybe[(self.features >> U(48)).astype(np.int64)] = True

    def terms_of(self, texts: pa.Array) -> list[np.ndarray]:
        """The terms in each text, in ascending order."""
        out = [np.zeros(0, dtype=np.int64)] * len(texts)
        if not self.size:
            return out
        hashes, owners = _features(texts)
        likely = self.maybe[(hashes >> U(48)).astype(np.int64)]
        hashes, owners = hashes[likely], owners[likely]
        place = np.minimum(np.searchsorted(self.features, hashes), len(self.features) - 1)
        known = self.features[place] == hashes
        pairs, counts = np.unique(np.stack([owners[known], place[known]]), axis=1, return_counts=True)
        borders = np.searchsorted(pairs[0], np.arange(len(texts) + 1))
        for i in np.unique(pairs[0]):
            own = slice(borders[i], borders[i + 1])
            chosen = self.terms[pairs[1, own]]
            chosen = chosen[np.arange(OCCURRENCES + 1) <= counts[own, None]]
            out[i] = np.sort(chosen[chosen >= 0])
        return out


def _weights(terms: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """TF-IDF weights scaled to length one."""
    return idf[terms] / np.linalg.norm(idf[terms]) if len(terms) else idf[:0]


def fit(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    max_examples: int = 5_000,
    max_terms: int = 2_000,
    min_ratio: float = 30.0,
) -> ExampleIndex:
    """Build the index from `labels` (id and a label of 0 or 1; other values
    and null ids are left out).

    At most `max_examples` examples of each label are taken, those whose ids
    have the smallest hashes; their votes are scaled up to the number of
    labels. The vocabulary is the at most `max_terms` terms whose presence
    depends on the label with a likelihood ratio (G) of `min_ratio` or more. Document
    frequencies are counted over all of `docs`."""
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    usable = labels.select(F.col(id_col).alias("doc_id"), F.col(label_col).cast("int").alias("label")).filter("doc_id is not null and label in (0, 1)")
    totals = {r["label"]: r["count"] for r in usable.groupBy("label").count().collect()}
    by_hash = [usable.filter(F.col("label") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples) for k in (0, 1)]
    examples = stored(texts.join(by_hash[0].unionByName(by_hash[1]), "doc_id"), "examples")

    # terms that depend on the label, by the likelihood ratio of presence; copies of a text count once
    sets = examples.select("label", "text").mapInArrow(_counted_features, "label int, features array<long>, counts array<int>").distinct()
    sets = stored(sets, "example-features")
    taken = {r["label"]: r["count"] for r in sets.groupBy("label").count().collect()}
    n0, n1 = taken.get(0, 0), taken.get(1, 0)
    held = sets.select("label", F.explode(F.arrays_zip("features", "counts")).alias("f"))
    held = held.select("label", F.col("f.features").alias("feature"), F.explode(F.sequence(F.lit(1), F.col("f.counts"))).alias("occurrence"))
    seen = held.groupBy("feature", "occurrence").agg(F.sum(1 - F.col("label")).alias("a"), F.sum("label").alias("b"))
    a, b, both = F.col("a"), F.col("b"), F.lit(n0 + n1)
    x = lambda n: F.when(n > 0, n * F.log(n.cast("double"))).otherwise(0.0)
    ratio = x(a) + x(b) + x(n0 - a) + x(n1 - b) + x(both) - x(a + b) - x(both - a - b) - x(F.lit(n0)) - x(F.lit(n1))
    strong = seen.select("feature", "occurrence", (2 * ratio).alias("ratio")).filter(F.col("ratio") >= min_ratio)
    chosen = strong.orderBy(F.desc("ratio"), "feature", "occurrence").limit(max_terms).toArrow()
    vocabulary = Vocabulary(chosen.column("feature").to_numpy().view(U), chosen.column("occurrence").to_numpy())

    # in how many of all documents each of them occurs
    def occurrences(batches):
        count, size = np.zeros(vocabulary.size, dtype=np.int64), 0
        for batch in text_slices(batches):
            size += batch.num_rows
            for terms in vocabulary.terms_of(batch.column("text")):
                count[terms] += 1
        yield pa.RecordBatch.from_arrays([pa.array(range(-1, vocabulary.size), pa.int32()), pa.array([size, *count], pa.int64())], names=["term", "n"])

    sums = dict(texts.select("text").mapInArrow(occurrences, "term int, n long").groupBy("term").agg(F.sum("n")).collect())
    idf = np.log((1 + sums.get(-1, 0)) / (1 + np.array([sums.get(i, 0) for i in range(vocabulary.size)], dtype=float))) + 1

    sampled = {r["label"]: r["count"] for r in examples.groupBy("label").count().collect()}
    scale = [totals.get(k, 0) / max(1, sampled.get(k, 0)) for k in (0, 1)]
    return _index(examples.select("doc_id", "label", "text").toArrow(), vocabulary, idf, scale)


def _index(examples: pa.Table, vocabulary: Vocabulary, idf: np.ndarray, scale: list[float]) -> ExampleIndex:
    """Lay out the sampled examples; equal vectors become one entry."""
    vectors: dict[tuple[int, ...], list] = {}
    blank = np.zeros(2)
    for batch in text_slices(examples.to_batches()):
        rows = zip(batch.column("doc_id").to_pylist(), batch.column("label").to_pylist(), vocabulary.terms_of(batch.column("text")))
        for doc_id, label, terms in rows:
            if not len(terms):
                blank[label] += scale[label]
                continue
            entry = vectors.setdefault(tuple(terms.tolist()), [np.zeros(2), doc_id])
            entry[0][label] += scale[label]
            entry[1] = min(entry[1], doc_id)
    order = sorted(vectors)  # similar vectors share blocks
    blocks = -(-len(order) // BLOCK)
    term = np.array([t for terms in order for t in terms], dtype=np.int64)
    weight = np.array([x for terms in order for x in _weights(np.array(terms), idf)])
    example = np.repeat(np.arange(len(order)), [len(terms) for terms in order]).astype(np.int64)
    by_term = np.lexsort((example, term))
    term, weight, example = term[by_term], weight[by_term], example[by_term]
    cell = term * (blocks + 1) + example // BLOCK
    highest = np.zeros((vocabulary.size, blocks))
    np.maximum.at(highest, (term, example // BLOCK), weight)
    masses = np.array([vectors[v][0] for v in order]).reshape(-1, 2)
    total = masses.sum(axis=0) + blank
    starts = np.searchsorted(cell, np.arange(vocabulary.size * (blocks + 1))).reshape(vocabulary.size, blocks + 1)
    evidence = np.array([vectors[v][1] for v in order], dtype=object)
    return ExampleIndex(vocabulary, idf, masses, evidence, example, weight, starts, highest, blank, float(total[1] / max(1.0, total.sum())))


def score(docs: DataFrame, index: ExampleIndex, id_col: str = "doc_id", text_col: str = "text", neighbours: int = 15) -> DataFrame:
    """Score every text: `score` (0 to 1, the share of label 1 among the
    nearest examples), `predicted` (1 from 0.5 on) and `evidence` (ids of the
    neighbours, nearest first).

    Returns one row per input row with its id. Null and empty texts, and those
    without any term of the vocabulary, get the share of label 1 among the
    examples like them. Without any label the score is 0. Other columns are
    ignored."""

    def run(batches):
        known: dict[bytes, tuple] = {}
        for batch in text_slices(batches):
            rows = []
            for terms in index.vocabulary.terms_of(batch.column("text")):
                key = terms.tobytes()
                if key not in known:
                    if len(known) > 100_000:
                        known.clear()
                    known[key] = index.vote(terms, neighbours)
                rows.append(known[key])
            scores = pa.array([min(1.0, r[0]) for r in rows], pa.float64())
            evidence = pa.array([r[1] for r in rows], pa.list_(batch.schema.field("doc_id").type))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), scores, evidence], names=["doc_id", "score", "evidence"])

    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    scored = texts.mapInArrow(run, f"doc_id {kind}, score double, evidence array<{kind}>")
    return scored.select(F.col("doc_id").alias(id_col), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence")
