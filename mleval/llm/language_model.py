"""Scoring texts with a small neural language model learnt from a corpus.

The model is log-bilinear: the two words before a place each contribute a vector,
their sum is compared with the vector of every possible next word, and a softmax
over the products gives its probability. Frequent words have vectors of their own.
All others share one by their ending, and a word's share among those of equal
ending comes from its count, so that every word has a probability and these add
up to 1.

Training contrasts each word with noise drawn by frequency, which spares the sum
over all words. Every task trains on its own texts, and the vectors are averaged
after each round. Since a score is the sum of two products, the sums over all next
words are one matrix product of exponentials for all pairs of earlier words
together; they make the probabilities of the trained model exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mleval.llm.frames import stored
from mleval.llm.words import U, Words, hash_words, mix, split_words, text_slices

#: Vectors of frequent words, the end of a text first, and of endings.
OWN, ENDINGS = 512, 512
CLASSES = OWN + ENDINGS
#: Numbers in a vector.
SIZE = 32
#: Stands for the end of a text among the hashes of words.
END = 0
#: The most frequent words, at most so many, are looked up in each task; the counts of others are joined.
LOOKUP = 1 << 18
#: Text bytes handled at once.
SLICE_BYTES = 1 << 22
RESULTS = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]


@dataclass
class LanguageModel:
    """A trained model; its arrays have a fixed size, the counts are a table."""

    counts: DataFrame  # word (hash), n: every word of the training texts
    tokens: int
    words: int
    own: np.ndarray  # sorted hashes of the words with a vector of their own
    frequent: np.ndarray  # sorted hashes of the most frequent words
    frequent_counts: np.ndarray
    mass: np.ndarray  # counts of each class, every word counted once more
    vectors: np.ndarray  # of each class: as last word, as last but one, as next word; and a bias


def _endings(words: Words) -> np.ndarray:
    """A number for the last three bytes of each word."""
    last = lambda i: np.where(words.end - i >= words.begin, words.data[words.end - i], 0).astype(U)
    return (mix(last(1) | last(2) << U(8) | last(3) << U(16)) % U(ENDINGS)).astype(np.int64)


def _find(values: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each value in a sorted table, and whether it is there."""
    if not len(table):
        return np.zeros(len(values), dtype=np.int64), np.zeros(len(values), dtype=bool)
    place = np.minimum(np.searchsorted(table, values), len(table) - 1)
    return place, table[place] == values


def _classes(words: Words, hashes: np.ndarray, own: np.ndarray) -> np.ndarray:
    place, found = _find(hashes, own)
    return np.where(found, place + 1, OWN + _endings(words))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, limit=SLICE_BYTES):
        words = split_words(batch.column("text"), lower=True)
        distinct, first, count = np.unique(hash_words(words), return_index=True, return_counts=True)
        ending = _endings(words)[first]
        yield pa.RecordBatch.from_pydict(
            {
                "word": np.append(distinct, U(END)).view(np.int64),
                "ending": np.append(ending, -1).astype(np.int32),
                "n": np.append(count, batch.num_rows).astype(np.int64),
            }
        )


def _encode(own: np.ndarray, rounds: int):
    """Classes of the words of all texts, each text closed by its end and dealt
    to one of the rounds."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = 0
        for batch in text_slices(batches, limit=SLICE_BYTES):
            words = split_words(batch.column("text"), lower=True)
            classes = np.insert(_classes(words, hash_words(words), own), words.first[1:], 0).astype("<u2")
            number = (np.repeat(np.arange(batch.num_rows), np.diff(words.first) + 1) + seen) % rounds
            seen += batch.num_rows
            yield pa.RecordBatch.from_pydict(
                {"round": pa.array(range(rounds), pa.int32()), "classes": [classes[number == r].tobytes() for r in range(rounds)]}
            )

    return run


def _contexts(classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Classes of the last word and of the last but one before each place; an end
    (class 0) also hides what is before it."""
    last = np.concatenate([[0], classes[:-1]])
    return last, np.where(last == 0, 0, np.concatenate([[0], last[:-1]]))


def _train(model: np.ndarray, mass: np.ndarray, seed: int, rate: float, batch_size: int = 1024, noise: int = 64):
    """Noise-contrastive steps over the texts of a task; returns the changed
    vectors, multiplied by the number of its tokens."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        random, share = np.random.default_rng(seed), mass / mass.sum()
        upto, expected = np.cumsum(share), np.log(noise * share).astype(np.float32)
        last, before, following = (model[:, i * SIZE : (i + 1) * SIZE].astype(np.float32) for i in range(3))
        bias = model[:, -1].astype(np.float32)
        parts = [last, before, following, bias]
        steps = [np.full(p.shape, 1e-6, dtype=np.float32) for p in parts]
        cells = np.arange(SIZE)
        gather = lambda at, rows: np.bincount((at[:, None] * SIZE + cells).ravel(), rows.ravel(), CLASSES * SIZE).reshape(CLASSES, SIZE)
        tokens = 0
        for batch in batches:
            for text in batch.column("classes"):
                all_next = np.frombuffer(text.as_buffer(), dtype="<u2").astype(np.int64)
                contexts = _contexts(all_next)
                tokens += len(all_next)
                for at in range(0, len(all_next), batch_size):
                    a, b, word = (x[at : at + batch_size] for x in (*contexts, all_next))
                    drawn = np.minimum(np.searchsorted(upto, random.random(noise)), CLASSES - 1)
                    context, real, false = last[a] + before[b], following[word], following[drawn]
                    # how far each decision between text and noise is from certain
                    miss = 1 / (1 + np.exp(np.einsum("ij,ij->i", context, real) + bias[word] - expected[word]))
                    alarm = -1 / (1 + np.exp(expected[drawn] - bias[drawn] - context @ false.T))
                    change = miss[:, None] * real + alarm @ false
                    slopes = [gather(a, change), gather(b, change), gather(word, miss[:, None] * context), np.bincount(word, miss, CLASSES)]
                    np.add.at(slopes[2], drawn, alarm.T @ context)
                    np.add.at(slopes[3], drawn, alarm.sum(axis=0))
                    for part, step, slope in zip(parts, steps, slopes):
                        slope = (slope / len(word)).astype(np.float32)
                        step += slope * slope
                        part += rate * slope / np.sqrt(step)
        if tokens:
            rows = np.hstack([last, before, following, bias[:, None]]).astype(np.float64) * tokens
            yield pa.RecordBatch.from_pydict({"class": pa.array(range(CLASSES), pa.int32()), "tokens": np.full(CLASSES, tokens), "vector": rows.tolist()})

    return run


def fit(docs: DataFrame, text_col: str = "text", rounds: int = 4, rate: float = 0.1, seed: int = 1) -> LanguageModel:
    """Learn from all texts of a table, null ones as empty.

    Words are runs of anything but ASCII white space, with A-Z lower-cased. The
    texts are dealt to the rounds, so each is trained on once, at a step size
    that falls from `rate`. No texts give a model that knows no word."""
    texts = docs.select(F.col(text_col).alias("text"))
    counted = texts.mapInArrow(_count_words, "word long, ending int, n long")
    counts = stored(counted.groupBy("word").agg(F.min("ending").alias("ending"), F.sum("n").alias("n")), "word-counts")

    # counts in steps of 2^(1/16) find a limit that about LOOKUP words reach
    step = F.floor(16 * F.log2("n"))
    steps = counts.groupBy(step.alias("step")).agg(F.count("*").alias("words"), F.sum("n").alias("n")).orderBy(F.desc("step")).collect()
    total = np.cumsum([r["words"] for r in steps])
    lowest = min((r["step"] for r, upto in zip(steps, total) if upto <= LOOKUP), default=1 << 20)
    frequent = counts.filter(step >= int(lowest)).toArrow()
    word = frequent["word"].to_numpy().astype(np.int64).view(U)
    number, ending = frequent["n"].to_numpy().astype(np.int64), frequent["ending"].to_numpy()
    order = np.lexsort((word, -number))
    order = order[word[order] != U(END)][: OWN - 1]
    own = order[np.argsort(word[order])]

    mass = np.zeros(CLASSES)
    for r in counts.groupBy("ending").agg(F.sum(F.col("n") + 1).alias("mass")).collect():
        mass[OWN + r["ending"] if r["ending"] >= 0 else 0] = r["mass"]
    np.subtract.at(mass, OWN + ending[own], number[own] + 1)
    mass[1 : len(own) + 1] = number[own] + 1
    mass[OWN:] += 1  # a word that no text holds
    mass[0] = max(mass[0], 1)
    mass[len(own) + 1 : OWN] = 1e-9  # vectors that no word uses

    vectors = np.random.default_rng(seed).normal(0, 0.1, (CLASSES, 3 * SIZE + 1))
    vectors[:, -1] = np.log(mass / mass.sum())
    encoded = stored(texts.mapInArrow(_encode(word[own], rounds), "round int, classes binary"), "word-classes")
    for r in range(rounds):
        trained = encoded.filter(F.col("round") == r).mapInArrow(_train(vectors, mass, seed + r, rate / (r + 1)), "class int, tokens long, vector array<double>")
        mean = F.array(*[F.sum(F.col("vector")[i]) / F.sum("tokens") for i in range(3 * SIZE + 1)])
        for row in trained.groupBy("class").agg(mean.alias("vector")).collect():
            vectors[row["class"]] = row["vector"]

    by_word = np.argsort(word)
    tokens, words = sum(r["n"] for r in steps), int(total[-1]) if steps else 0
    return LanguageModel(counts.select("word", "n"), tokens, words, word[own], word[by_word], number[by_word], mass, vectors)


def next_word_tables(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(a, b, total): the natural log-probability of class k after the classes i
    and, before that, j is a[i, k] + b[j, k] - total[i, j]."""
    last, before, following = (vectors[:, i * SIZE : (i + 1) * SIZE] for i in range(3))
    a, b = last @ following.T + vectors[:, -1], before @ following.T
    top_a, top_b = a.max(axis=1, keepdims=True), b.max(axis=1, keepdims=True)
    return a, b, np.log(np.exp(a - top_a) @ np.exp(b - top_b).T) + top_a + top_b.T


def _score(own: np.ndarray, frequent: np.ndarray, frequent_counts: np.ndarray, mass: np.ndarray, vectors: np.ndarray):
    """What the vectors and the frequent words say about each text, and its
    other words with how often it holds them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b, total = next_word_tables(vectors)
        # a word with its own vector is all of its class
        share = np.log10(mass)
        key = TaskContext.get().partitionId() << 36
        for batch in text_slices(batches, limit=SLICE_BYTES):
            words = split_words(batch.column("text"), lower=True)
            hashes = hash_words(words)
            place, found = _find(hashes, frequent)
            count = np.where(found, frequent_counts[place], 0) if len(frequent) else np.zeros(len(hashes), dtype=np.int64)
            end_at, end_known = _find(np.array([END], dtype=U), frequent)
            end_count = int(frequent_counts[end_at[0]]) if end_known[0] else 0

            classes = np.insert(_classes(words, hashes, own), words.first[1:], 0)
            i, j = _contexts(classes)
            fit = (a[i, classes] + b[j, classes] - total[i, j]) / np.log(10) - share[classes]
            starts = words.first[:-1] + np.arange(batch.num_rows)
            text = np.repeat(np.arange(batch.num_rows), np.diff(words.first))
            sums = lambda values: np.bincount(text, values, batch.num_rows)

            rare, code = np.unique(hashes[~found], return_inverse=True)
            held, times = np.unique(text[~found] * max(1, len(rare)) + code, return_counts=True)
            borders = pa.array(np.searchsorted(held, np.arange(batch.num_rows + 1) * max(1, len(rare))), pa.int32())
            lists = [rare[held % max(1, len(rare))].view(np.int64), times.astype(np.int64)]
            columns = {
                "row": batch.column("row"),
                "key": key + np.arange(batch.num_rows),
                "n_tokens": np.diff(words.first) + 1,
                "known": sums(found).astype(np.int64) + int(end_count > 0),
                "logs": sums(np.log10(count + 1.0)) + np.log10(end_count + 1.0),
                "fit": np.add.reduceat(fit, starts),
                "rare": pa.ListArray.from_arrays(borders, pa.array(lists[0])),
                "times": pa.ListArray.from_arrays(borders, pa.array(lists[1])),
            }
            key += batch.num_rows
            yield pa.RecordBatch.from_pydict(columns)

    return run


def score(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Log-probability of every text, null ones as empty.

    Returns the columns of `docs` without the text, and `n_tokens` (words and the
    end of the text), `n_known` (those that the training texts hold),
    `train_tokens`, `base_score` (by word counts alone, each one more than counted,
    and one for unknown words) and `score` (of the neural model), both as decimal
    logarithms; they replace columns of the same name. Repeated rows get equal
    scores; texts of any length are read whole; an empty table gives an empty
    result."""
    names = [c for c in docs.columns if c not in (text_col, *RESULTS)]
    rows = docs.select(F.struct(F.lit(0).alias("__any"), *names).alias("row"), F.col(text_col).alias("text"))
    schema = f"row {rows.schema['row'].dataType.simpleString()}, key long, n_tokens long, known long, logs double, fit double, rare array<long>, times array<long>"
    judge = _score(model.own, model.frequent, model.frequent_counts, model.mass, model.vectors)
    scored = stored(rows.mapInArrow(judge, schema), "scored-texts")

    rare = scored.select("key", F.explode(F.arrays_zip("rare", "times")).alias("w")).select("key", F.col("w.rare").alias("word"), F.col("w.times").alias("times"))
    rare = rare.join(model.counts, "word")  # unknown words add log 1
    rare = rare.groupBy("key").agg(F.sum("times").alias("more"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("more_logs"))
    logs = F.col("logs") + F.coalesce("more_logs", F.lit(0.0))
    return scored.drop("rare", "times").join(rare, "key", "left").select(
        *[F.col("row")[c].alias(c) for c in names],
        "n_tokens",
        (F.col("known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        (logs - F.col("n_tokens") * F.lit(float(np.log10(model.tokens + model.words + 1)))).alias("base_score"),
        (logs + F.col("fit")).alias("score"),
    )
