"""Clustering, source comparison and language-model scores against brute-force
versions on small tables. All texts and vectors are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from mleval.llm import divergence, language_model, queries
from mleval.llm.centroids import cluster_vectors, inverse, nearest, transform
from mleval.llm.divergence import source_divergence

LOWER = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})
WORD = re.compile(r"[^\x20\x09-\x0D]+")
TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


# -- centroids ---------------------------------------------------------------


def brute_clusters(rows: list[tuple], clusters: int = 16, rounds: int = 3) -> list[tuple]:
    kept = [(i, v) for i, v in rows if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    points = [[math.floor(64 * x) for x in v] for _, v in kept]
    name = lambda n: (hashlib.sha256(f"1:{'' if kept[n][0] is None else kept[n][0]}".encode()).hexdigest(), transform(np.array([points[n]]))[0].tolist())
    centres = [points[n] for n in sorted(range(len(kept)), key=name)[:clusters]]
    square = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    assign = lambda: [min((square(p, c), k) for k, c in enumerate(centres)) for p in points]
    for _ in range(rounds):
        near = assign()
        for k in range(len(centres)):
            own = [p for p, (_, c) in zip(points, near) if c == k]
            if own:
                centres[k] = [sum(x) // len(own) for x in zip(*own)]
    near = assign()
    total = Counter()
    for d, k in near:
        total[k] += d
    return [(i, k, d, total[k], sum(total.values()), centres[k]) for (i, _), (d, k) in zip(kept, near)]


def vectors() -> list[tuple]:
    rng = random.Random(3)
    base = [[rng.uniform(-1, 1) for _ in range(64)] for _ in range(6)]
    rows = [(i, [x + rng.gauss(0, 0.2) for x in base[i % 6]]) for i in range(150)]
    rows += [(7, rows[7][1]), (None, rows[8][1]), (900, [0.0] * 64), (901, [0.0] * 64)]  # repeated, nameless and equal ones
    bad = [None, [], [0.5] * 63, [0.5] * 63 + [None], [0.5] * 63 + [float("nan")], [float("inf")] * 64, [0.5] * 128]
    return rows + [(1000 + i, v) for i, v in enumerate(bad)]


def test_clusters_match_brute_force(spark):
    # extra columns carry names that the result uses itself
    table = spark.createDataFrame([(i, v, "x", 1) for i, v in vectors()], "vec_id long, embedding array<double>, cluster string, row int").repartition(5)
    found = cluster_vectors(table)
    assert found.columns == ["vec_id", "row", "cluster", "distance", "cluster_inertia", "inertia", "centroid"]
    order = lambda r: (-1 if r[0] is None else r[0], *r[1:])
    assert sorted(map(order, map(tuple, found.drop("row").collect()))) == sorted(map(order, brute_clusters(vectors())))


@pytest.mark.parametrize("rows", [[], [(1, None)], vectors()[:3]])
def test_clusters_of_few_vectors(spark, rows):
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert sorted(map(tuple, cluster_vectors(table).collect())) == sorted(brute_clusters(rows))


def test_search_keeps_ties_and_transform_is_exact():
    rng = np.random.default_rng(5)
    points, centres = rng.integers(-3, 4, (500, 16)), rng.integers(-3, 4, (9, 16))
    centres[4] = centres[2]
    cluster, distance = nearest(transform(points), transform(centres))
    square = ((points[:, None] - centres[None]) ** 2).sum(axis=2)
    assert (cluster == square.argmin(axis=1)).all() and (distance == square.min(axis=1)).all()
    assert (inverse(transform(points)) == points).all()
    assert (transform(points)[:, 1] == points[:, :8].sum(axis=1) - points[:, 8:].sum(axis=1)).all()


# -- sources -------------------------------------------------------------------


def brute_divergence(rows: list[tuple]) -> list[tuple]:
    held, counts, out = {}, {}, []
    for text, lang, source in rows:
        terms = TERM.findall((text or "").translate(LOWER))
        counts.setdefault((lang or "", source or ""), Counter()).update(terms)
        held.setdefault(lang or "", Counter()).update(set(terms))
    excess = lambda p, q: (p - q) ** 2 // q
    for lang, texts in held.items():
        kept = [t for t, n in texts.items() if n >= 3]
        groups = {s: c for (g, s), c in counts.items() if g == lang}
        share = lambda c: [1 + 10**9 * (c[t] + 1) // (sum(c[k] for k in kept) + len(kept)) for t in kept]
        usual, shares = share(sum(groups.values(), Counter())), {s: share(c) for s, c in groups.items()}
        for s, own in shares.items():
            pairs = sorted((-sum(map(excess, own, other)), h) for h, other in shares.items() if h != s)
            typical = sorted((-excess(p, q), t) for p, q, t in zip(own, usual, kept) if groups[s][t] and p > q)[:200]
            for part, ranked in (("pair", pairs), ("term", typical)):
                out += [(lang, s, part, item, -value, n + 1) for n, (value, item) in enumerate(ranked)]
    return sorted(out)


def audited_texts() -> list[tuple]:
    rng = random.Random(11)
    words = ["".join(rng.choice("abcdeéÉXß") for _ in range(rng.randint(1, 3))) for _ in range(400)]
    text = lambda n: rng.choice([" ", "-", "1", "\n"]).join(rng.choice(words[: rng.choice([20, 400])]) for _ in range(n))
    rows = [(text(rng.randint(0, 60)), rng.choice(["en", "fr", None]), rng.choice(["a", "b", "c", None, "é"])) for _ in range(200)]
    rows += [rows[0], (None, "en", "silent"), ("", "en", "silent"), ("12 34", "xx", "p"), (None, "xx", "q"), ("lonely words", "yy", "r"), ("same " * 30_000, "en", "a")]
    return rows


@pytest.mark.parametrize("task_counts", [500_000, 50])
def test_source_divergence_matches_brute_force(spark, monkeypatch, task_counts):
    monkeypatch.setattr(divergence, "TASK_COUNTS", task_counts)
    docs = spark.createDataFrame([(*r, "x", 1) for r in audited_texts()], "text string, lang string, source string, term string, n int").repartition(4)
    assert sorted(map(tuple, source_divergence(docs).collect())) == brute_divergence(audited_texts())


def test_source_divergence_of_an_empty_table(spark):
    found = source_divergence(spark.createDataFrame([], "text string, lang string, source string"))
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"] and found.count() == 0


# -- language model ------------------------------------------------------------


def sentences(count: int, seed: int) -> list[str]:
    """Texts whose next word depends on the last one."""
    rng = random.Random(seed)
    follow = {a: random.Random(a).sample(range(40), 3) for a in range(40)}
    out = []
    for _ in range(count):
        word, text = rng.randrange(40), []
        for _ in range(60):
            text.append(f"w{word}")
            word = rng.choice(follow[word])
        out.append(" ".join(text))
    return out


@pytest.fixture(scope="module")
def trained(spark):
    return language_model.fit(spark.createDataFrame([(t,) for t in sentences(1500, 1)], "text string").repartition(2))


def test_base_scores_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(language_model, "LOOKUP", 30)  # so that most words take the way of rare ones
    rng = random.Random(2)
    learnt = [" ".join(f"{rng.choice('AbCé')}{min(int(rng.expovariate(0.05)), 300)}" for _ in range(80)) for _ in range(60)] + [None, "", "x" * 3000]
    texts = [*learnt[:20], learnt[0], None, "", " \n", "never seen Words", "unseen " * 20_000, "x" * 3000]
    count = Counter(w for t in learnt for w in [*WORD.findall((t or "").translate(LOWER)), None])
    total = sum(count.values()) + len(count) + 1
    model = language_model.fit(spark.createDataFrame([(t,) for t in learnt], "text string").repartition(3))
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "id long, text string, score string, key int").repartition(3)
    found = {r["id"]: r for r in language_model.score(docs, model).collect()}
    assert len(found) == len(texts) and found[0]["key"] == 1
    for i, text in enumerate(texts):
        tokens = [*WORD.findall((text or "").translate(LOWER)), None]
        base = sum(math.log10((count[w] + 1) / total) for w in tokens)
        assert (found[i]["n_tokens"], found[i]["n_known"], found[i]["train_tokens"]) == (len(tokens), sum(w in count for w in tokens), sum(count.values()))
        assert math.isclose(found[i]["base_score"], base, rel_tol=1e-9)
        assert math.isfinite(found[i]["score"]) and found[i]["score"] < 0


def test_model_learns_what_follows(spark, trained):
    fresh = sentences(50, 3)
    shuffled = [" ".join(random.Random(i).sample(t.split(), 60)) for i, t in enumerate(fresh)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(fresh + shuffled)], "id long, text string")
    rows = {r["id"]: r for r in language_model.score(docs, trained).collect()}
    mean = lambda ids, column: sum(rows[i][column] for i in ids) / len(ids)
    # of 40 words 3 can follow: clearly likelier than by their counts, and in order likelier than out of it
    assert mean(range(50), "score") > 0.8 * mean(range(50), "base_score")
    assert mean(range(50), "score") > mean(range(50, 100), "score") + 10


def test_probabilities_add_up_to_one(trained):
    a, b, total = language_model.next_word_tables(trained.vectors)
    for i, j in ((0, 0), (3, 7), (600, 2)):
        assert math.isclose(np.exp(a[i] + b[j] - total[i, j]).sum(), 1, rel_tol=1e-9)


def test_language_model_of_empty_tables(spark):
    none = spark.createDataFrame([], "id long, text string")
    model = language_model.fit(none)
    assert language_model.score(none, model).count() == 0
    row = language_model.score(spark.createDataFrame([(1, "a b"), (2, None)], none.schema), model).orderBy("id").first()
    assert (row["n_tokens"], row["n_known"], row["train_tokens"], row["base_score"]) == (3, 0, 0, 0.0)


# -- jobs ------------------------------------------------------------------------


def test_jobs_return_their_digests(spark, tmp_path):
    rows = [(i, t, lang, source) for i, (t, lang, source) in enumerate(audited_texts()[:60])]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(vectors(), "vec_id long, embedding array<double>").write.parquet(f"{tmp_path}/embeddings.parquet")
    assert sorted(map(tuple, queries.source_audit(spark, str(tmp_path)).collect())) == brute_divergence([r[1:] for r in rows])
    expected = [(*r[:5], hashlib.sha256(",".join(map(str, r[5])).encode()).hexdigest()) for r in brute_clusters(vectors())]
    order = lambda r: (-1 if r[0] is None else r[0], *r[1:])
    assert sorted(map(order, map(tuple, queries.vector_clusters(spark, str(tmp_path)).collect()))) == sorted(map(order, expected))
    scored = queries.language_model_scores(spark, str(tmp_path))
    assert scored.columns == ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    expected = spark.range(60).filter(F.crc32(F.col("id").cast("string").cast("binary")) % 7 == 2).count()
    assert scored.filter("held_out").count() == expected and scored.count() == 60
