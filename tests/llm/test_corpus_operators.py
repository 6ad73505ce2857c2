"""Corpus operators against brute-force versions on small texts.

All texts, labels and credentials here are made up for the tests."""

from __future__ import annotations

import inspect
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from mleval.llm import bpe, components, near_duplicates as similar, quality, stages, toxicity
from mleval.llm.decontamination import benchmark_overlaps
from mleval.llm.frames import stored
from mleval.llm.line_dedup import drop_common_lines
from mleval.llm.main_text import extract_main_text, main_lines, text_lines
from mleval.llm.near_duplicates import half_keys, near_duplicates
from mleval.llm.quality import quality_rules
from mleval.llm.repeated_passages import remove_repeated_passages
from mleval.llm.secrets import scan_versions
from mleval.llm.token_files import pack, read_ids, read_token_files, write_token_files

SCHEMA = "doc_id long, text string, source string, key1 string, text1 int, label string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def texts() -> dict[int | None, str | None]:
    rng = random.Random(7)
    prose = lambda n: " ".join("".join(rng.choice("abcdeé") for _ in range(4)) for _ in range(n))
    base, shared = prose(90), prose(45)
    edited = base.split()
    edited[40] = "changed"
    return {
        1: base, 2: base, 3: " ".join(edited), 4: prose(10) + " " + shared + "\nA line that many documents hold\n" + prose(30),
        5: shared + "\n  a LINE that many documents hold\t\n" + prose(20), 6: "A line that many documents hold\n" + prose(25),
        7: "", 8: None, 9: " \n\t ", 10: "one", 11: "spam " * 300, 12: "x" * 5000, 13: shared + " " + shared, None: prose(40),
    }


@pytest.fixture(scope="module")
def docs(spark):
    # extra columns carry names that the operators use themselves
    return spark.createDataFrame([(i, t, None if i == 3 else "host", "k", None, "x") for i, t in texts().items()], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df) -> dict:
    return {r["doc_id"]: r for r in df.collect()}


def test_repeated_passages(docs, empty):
    words = {i: WORD.findall(t or "") for i, t in texts().items()}
    count = Counter(tuple(w[j : j + 35]) for w in words.values() for j in range(len(w) - 34))
    found = by_id(remove_repeated_passages(docs))
    assert len(found) == len(words)
    for i, w in words.items():
        gone = {k for j in range(len(w) - 34) if count[tuple(w[j : j + 35])] > 1 for k in range(j, j + 35)}
        assert (found[i]["n_words"], found[i]["n_removed"]) == (len(w), len(gone))
        assert found[i]["text"] == " ".join(x for k, x in enumerate(w) if k not in gone)
    assert remove_repeated_passages(empty).count() == 0


def test_line_dedup(docs, empty):
    found = by_id(drop_common_lines(docs))
    assert [found[i]["lines_dropped"] for i in (4, 5, 6, 7, 8)] == [1, 1, 0, 0, 0]
    assert found[8]["text"] == "" and found[8]["lines_before"] == 1 and found[6]["text"] == texts()[6]
    assert drop_common_lines(empty).count() == 0


def test_near_duplicates(docs, empty):
    found = by_id(near_duplicates(docs, shingle=3, threshold_percent=85))
    assert [found[i]["component_id"] for i in (1, 2, 3, 4, 7, 8, 10, None)] == [1, 1, 1, 4, 7, 8, 10, None]
    assert found[7]["n_shingles"] == 0 and found[10]["n_shingles"] == 1 and found[None]["kept"] and not found[2]["kept"]
    twice = near_duplicates(docs.unionByName(docs)).groupBy("doc_id").agg(F.countDistinct("component_id").alias("n"), F.count("*").alias("rows"))
    assert all(r["rows"] == 2 and r["n"] <= 1 for r in twice.collect())
    assert near_duplicates(empty).count() == 0


@pytest.mark.parametrize("block", [2_000, 5])
def test_groups_within_one_template_match_brute_force(spark, monkeypatch, block):
    """Texts of one template that are alike to every degree, so that tables hold
    members of several groups, next to a large group of near copies."""
    monkeypatch.setattr(similar, "BLOCK_DOCUMENTS", block)
    rng = random.Random(5)
    template = [f"w{i}" for i in range(400)]
    rows = []
    for doc in range(90):
        words = list(template)
        if doc % 3:  # own endings of different lengths, shared by neighbours
            at = 400 - 10 * (doc % 23)
            words[at:] = [f"v{doc % 23}-{i}" for i in range(400 - at)]
        words[rng.randrange(380)] = f"x{doc}"
        rows.append((doc, " ".join(words)))
    sets = {doc: {tuple(text.split()[i : i + 3]) for i in range(398)} for doc, text in rows}
    component = {doc: doc for doc in sets}
    for a in sets:
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((component[a], component[b]))
                component = {doc: low if c == high else c for doc, c in component.items()}
    rng.shuffle(rows)
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), shingle=3, threshold_percent=85, collections=11)
    assert len(set(component.values())) > 5
    assert {r.doc_id: r.component_id for r in found.collect()} == component


def test_default_tables_find_pairs_at_the_default_threshold():
    pairs, default = 30_000, {k: p.default for k, p in inspect.signature(near_duplicates).parameters.items()}
    items = np.random.default_rng(5).integers(0, 2**63, (pairs, 50), dtype=np.uint64)
    count = default["collections"]
    # 40 of 50 items are shared, a similarity of 0.8
    a, b = (half_keys(list(items[:, own]), count, default["half_rows"]) for own in (slice(0, 45), [*range(40), *range(45, 50)]))
    met = (a[:, :count] == b[:, :count]).any(axis=1) & (a[:, count:] == b[:, count:]).any(axis=1)
    assert (~met).sum() <= pairs / 3_000


def test_decontamination(spark, docs, empty):
    passage = " ".join(texts()[4].split()[15:40])
    items = spark.createDataFrame([("long", passage), ("short", "One"), ("none", None), (None, "zzz zzz")], "item_id string, text string")
    found = by_id(benchmark_overlaps(docs, items))
    assert found[4]["n_hit"] == 25 and found[4]["items"] == ["long"] and found[4]["contaminated"]
    assert found[10]["items"] == ["short"] and found[10]["contaminated"] and not found[1]["contaminated"]
    assert found[8]["n_words"] == 0 and benchmark_overlaps(empty, items).count() == 0
    assert not any(r["contaminated"] for r in benchmark_overlaps(docs, items.limit(0)).collect())


@pytest.mark.parametrize("sent_lines", [quality.SENT_LINES, -1])
def test_quality_rules(spark, docs, empty, monkeypatch, sent_lines):
    monkeypatch.setattr(quality, "SENT_LINES", sent_lines)  # common lines are sent to the tasks, or joined
    found = by_id(quality_rules(docs))
    assert found[11]["n_repeat_words"] == 300 and not found[11]["kept"] and found[1]["kept"] and not found[8]["kept"]
    assert found[12]["word_chars"] == 5000 and quality_rules(empty).count() == 0
    # a boilerplate line leaves too few words in all documents but the first that holds it
    line = "this very line is repeated on every page of the host and says nothing at all about it"
    pages = spark.createDataFrame([(i, f"{line}\nword{i} other{i} third{i} fourth{i} fifth{i}", "h") for i in range(30)], "doc_id long, text string, source string")
    assert [r["doc_id"] for r in quality_rules(pages).filter("kept").collect()] == [0]


def test_boilerplate_lines_are_removed_from_the_text(spark, docs):
    story = lambda i: " ".join(f"word{i}x{k}" for k in range(25))
    rows = [(i, f"\n{story(i)}é\n\n Read MORE \n{story(-i - 1)}\nread more", "h", "en") for i in range(30)]
    pages = spark.createDataFrame([*rows, rows[3]], "doc_id long, text string, source string, lang string").repartition(3)
    found = quality_rules(pages)
    assert found.count() == 31 and found.columns[:4] == pages.columns
    expected = {i: text if i == 0 else f"\n{story(i)}é\n\n{story(-i - 1)}" for i, text, _, _ in rows}
    assert {r["doc_id"]: r["text"] for r in found.collect()} == expected
    kept = stages.good_documents(spark, pages, "")
    assert kept.columns == pages.columns and {r["doc_id"]: r["text"] for r in kept.collect()} == expected
    assert {i: r["text"] for i, r in by_id(quality_rules(docs)).items()} == texts()  # nothing to remove


def test_secret_ledger(spark, tmp_path):
    rows = [("a", 'é password = "abcdefgh1" x'), ("b", "AKIA" + "Z" * 12), ("c", "0f" * 16), ("d", None), ("e", "token=short"), (None, "0f" * 16)]
    ledger = str(tmp_path / "ledger")
    files = spark.createDataFrame(rows, "path string, text string")
    spans = lambda df: {r["path"]: [(f["kind"], f["start"], f["end"]) for f in r["findings"]] for r in df.collect()}
    expected = {"a": [("assign", 2, 23)], "b": [("access", 0, 16)], "c": [("hex", 0, 32)], "d": [], "e": [], None: [("hex", 0, 32)]}
    assert spans(scan_versions(files, ledger)) == expected
    assert spark.read.parquet(ledger).count() == 5  # equal contents are scanned once
    assert spans(scan_versions(files, ledger)) == expected
    assert spark.read.parquet(ledger).count() == 5  # and never again
    scan_versions(files, ledger, rule_version="2")
    assert spark.read.parquet(ledger).count() == 10


def test_bpe_equals_the_tokenizers_library(docs):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(file)
    odd = docs.select("doc_id", F.concat(F.coalesce("text", F.lit("")), F.lit("<|endoftext|>  it's 12é　\n\n字 ")).alias("text"))
    for row in bpe.decode(bpe.encode(odd, file), file).collect():
        assert np.frombuffer(row["token_ids"], "<u4").tolist() == library.encode(row["text"], add_special_tokens=False).ids
        assert row["decoded"] == row["text"]
    assert {r["n_tokens"] for r in bpe.encode(docs, file).filter("doc_id in (7, 8)").collect()} == {0}


def test_neighbouring_tokens_merge_as_their_text_does():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        model = file.read()
    vocabulary, rng = bpe.vocabulary_of(model), random.Random(5)
    assert vocabulary.ordered and bpe.piece_table(model) is bpe.piece_table(model)
    tokens = [t for t in rng.sample(sorted(vocabulary.ids), 2000) + [b"a", b"aa", b"e", b"ee", b"--", b"----"] if vocabulary.merge(t) == [t]]
    pairs = [(a, a) for a in tokens] + [(rng.choice(tokens), rng.choice(tokens)) for _ in range(3000)] + [pair for pair in vocabulary.ranks if rng.random() < 0.02]
    pairs += [(t[:i], t[i:]) for t in tokens for i in range(1, len(t)) if vocabulary.merge(t[:i]) == [t[:i]] and vocabulary.merge(t[i:]) == [t[i:]]]
    expected = [vocabulary.merge(a + b) == [a, b] for a, b in pairs]
    assert [vocabulary.stay_apart(a, b) for a, b in pairs] == expected and 0 < sum(expected) < len(pairs)


def test_token_files(spark, docs, tmp_path):
    from tokenizers import Tokenizer

    ids = np.random.default_rng(1).integers(0, 70_000, 5_000).astype(np.uint32)
    places = np.random.default_rng(2).permutation(5_000)
    assert (read_ids(pack(ids), places) == ids[places]).all()
    assert len(read_ids(pack(ids[:0]), places[:0])) == 0
    assert all(read_ids(pack(ids), places[i : i + 3]).tolist() == ids[places[i : i + 3]].tolist() for i in range(0, 5_000, 50))

    file, start = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), 0
    write_token_files(docs, str(tmp_path / "ids"), file, end_id=2)
    library, found = Tokenizer.from_file(file), by_id(read_token_files(spark, str(tmp_path / "ids")))
    for i, text in sorted(texts().items(), key=lambda x: (x[0] is not None, x[0])):
        expected = library.encode(text or "", add_special_tokens=False).ids + [2]
        assert np.frombuffer(found[i]["token_ids"], "<u4").tolist() == expected and found[i]["start"] == start
        start += len(expected)
    some = by_id(read_token_files(spark, str(tmp_path / "ids"), [5, 1, 99]))
    assert some == {i: found[i] for i in (1, 5)} and read_token_files(spark, str(tmp_path / "ids"), []).count() == 0


def test_main_text(spark):
    page = """<html><head><title>t</title><script>var a="<p>no</p>";</script></head><body><nav><a href=x>Menu</a></nav><div class="ad">Buy</div>
    <article><h1>A &amp; B</h1><p>First <b>bold</b>
    line.<p>To.</p><form>Name</form><div class="comments"><p>Reader says</p></div></article><footer>&copy; us</footer></body></html>"""
    plain = "<body><div><a href=1>Home</a></div><p>" + "words of the text " * 9 + "</p><p>" + "more of them " * 9 + "</p></body>"
    pages = spark.createDataFrame([(1, page), (2, None), (3, ""), (4, plain)], "page_id int, html string")
    found = {r["page_id"]: r["text"] for r in extract_main_text(pages).collect()}
    assert found == {1: "A & B\nFirst bold line.\nTo.", 2: "", 3: "", 4: ("words of the text " * 9).strip() + "\n" + ("more of them " * 9).strip()}


def main_text(page: str) -> list[str]:
    return main_lines(text_lines(page))


def test_marked_frames_and_unclosed_elements_keep_the_article():
    story = "A made-up story that goes on for quite some time. " * 4
    text = story.strip()
    assert main_text(f'<body><div class="layout has-sidebar"><article><p>{story}</article></div>') == [text]
    assert main_text(f'<form id="menu"><nav>Home</nav><main><p>{story}</main><div class="ad">Buy</div></form>') == [text]
    assert main_text(f'<div class="page sidebar-left"><p>{story}<p>{story}</div>') == [text, text]
    assert main_text(f'<article class="post social"><p class="notice">Note<p>{story}</article>') == [text]
    assert main_text(f'<article><ul><li class="menu-item">Menu<li>{story}</ul>{story}</article>') == [text, text]
    assert main_text(f'<article><section><p class="ad">Buy</section>{story}</article>') == [text]
    # an article among the parts that follow the text is no main text
    assert main_text(f'<article>{story}</article><div class="related"><article>Teaser</article></div>') == [text]


def test_words_in_a_class_do_not_remove_prose_from_an_article():
    story = "A made-up story that goes on for quite some time. " * 6
    text = story.strip()
    assert main_text(f'<article><p>{story}<p>{story}</p><section id="related-work"><p>{story}</section></article>') == [text] * 3
    assert main_text(f'<article><p>{story}</p><div class="related"><a href=x>{story}</a></div><div class="comments">{story}</div></article>') == [text]


def test_anchors_without_target_are_no_links():
    story = "A made-up story that goes on for quite some time. " * 4
    assert main_text(f"<body><a name=top><p>{story}</p><p>{story}</p></body>") == [story.strip()] * 2
    assert main_text(f"<body><div><a href=x>Home</div><p>{story}</p></body>")[-1] == story.strip()


def test_chains_need_few_rounds(spark, monkeypatch):
    rounds = []
    monkeypatch.setattr(components, "stored", lambda df, name: rounds.append(name) or stored(df, name))
    edges = spark.range(1000).selectExpr("id a", "id + 1 b").union(spark.createDataFrame([(5000, 4000), (4000, 4000)], "a long, b long"))
    found = {r["node"]: r["component"] for r in components.connected_components(edges).collect()}
    assert found == {**dict.fromkeys(range(1001), 0), 4000: 4000, 5000: 4000}
    assert rounds.count("nearest") < 20


def test_text_on_both_sides_of_short_blocks_and_links_is_kept():
    story = "A made-up story that goes on for quite some time. " * 4
    text, short, links = story.strip(), [f"Item {i}" for i in range(7)], [f"Link {i}" for i in range(7)]
    items = "<ul>" + "".join(f"<li>{x}" for x in short) + "</ul>"
    menu = "<ul>" + "".join(f"<li><a href=x>{x}</a>" for x in links) + "</ul>"
    assert main_text(f"<body><p>{story}</p>{items}<p>{story}</p>{items}<p>{story}</p>") == [text, *short, text, *short, text]
    assert main_text(f"<body>{menu}<div><p>{story}</p>{menu}<p>{story}</p></div>{menu}") == [text, *links, text]
    assert main_text(f"<div><p>{story}</p><p><a href=x>All of it is a link</a></p><p>{story}</p></div>") == [text, "All of it is a link", text]
    assert main_text(f"<div><p>{story}</p>{items}</div>{menu}") == [text, *short]
    # sections side by side belong together, the menu between them does not
    assert main_text(f"<div><section><p>{story}</p></section>{menu}<section><p>{story}</p></section></div>") == [text, text]
    # all articles of a page count
    assert main_text(f"<article>{story}</article>{items}<article>{story}</article>") == [text, text]


def test_toxicity_on_held_out_rows(spark, empty):
    rng, rows = random.Random(3), []
    for i in range(600):
        words = [rng.choice("river stone cloud table green paper".split()) + rng.choice("abc") for _ in range(30)]
        if i % 4 == 0:
            words[rng.randrange(30)] = rng.choice(["vilething", "vilestuff", "badword"])
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    rows += [(600, None, 0), (601, "", 0), (None, "badword", 1)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    index = toxicity.fit(table, table.filter("doc_id % 5 <> 0"))
    found = by_id(toxicity.score(table, index))
    assert all(found[i]["predicted"] == label for i, _, label in rows)
    assert found[0]["evidence"] and found[600]["score"] < 0.1
    nothing = toxicity.fit(empty, table.limit(0).select("doc_id", "toxic"))
    assert {r["predicted"] for r in toxicity.score(table, nothing).collect()} == {0}

    # the index finds the same neighbours as a comparison with every example
    dense = defaultdict(lambda: np.zeros(index.vocabulary.size))
    for term in range(index.vocabulary.size):
        for k in range(index.starts[term, 0], index.starts[term, -1]):
            dense[int(index.postings[k])][term] = index.weights[k]
    for example in list(dense)[:20]:
        terms = np.flatnonzero(dense[example])
        numbers, cosines = index.nearest(terms, dense[example][terms], 3)
        brute = sorted((-round(float(v @ dense[example]), 9), n) for n, v in dense.items() if v @ dense[example] > 0)[:3]
        assert numbers.tolist() == [n for _, n in brute] and np.allclose(cosines, [-c for c, _ in brute])


def test_words_split_for_the_token_table_keep_their_ids():
    from mleval.llm import token_files

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        model = file.read()
    tokenizer, table = token_files.Tokenizer.from_str(model), token_files.word_table(model)
    # made-up texts: combining marks, contractions, mixed and lone punctuation
    for text in ["", "J̌. A", "it's... x'S. 'll!", "a.. b.,;c d.\n", "Hi!… ok. x. y.", "Á. İx 12. 3,4. ). ...", "STOP! #1 & co."]:
        ids, _ = table.encode_texts([token_files.split_text(text.encode())])
        assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text


def test_word_tables_forget_rare_words_only():
    from mleval.llm.pieces import PieceTable

    encoded = []
    table = PieceTable(lambda words: encoded.extend(words) or [[len(w)] * len(w) for w in words], most=50)
    for i in range(30):
        rare = [f"rare{i}-{j}" for j in range(20)]
        ids, starts = table.encode_texts([["a", "the", *rare], [], ["the"]])
        assert ids.tolist() == [n for w in ["a", "the", *rare, "the"] for n in [len(w)] * len(w)]
        assert starts.tolist() == [0, len(ids) - 3, len(ids) - 3, len(ids)]
        assert len(table) <= 50 + 20
    assert encoded.count("a") == encoded.count("the") == 1 and len(encoded) == 602
