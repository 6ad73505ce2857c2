"""Corpus jobs over the tables of a data folder.

Every job is a function `(spark, data_dir)` that reads `<data_dir>/documents`
or `pages` in full, applies one operator with its production settings and
returns one row per document or page.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mleval.llm import bpe, language_model, toxicity
from mleval.llm.centroids import cluster_vectors
from mleval.llm.decontamination import benchmark_overlaps
from mleval.llm.divergence import source_divergence
from mleval.llm.frames import shared_folder
from mleval.llm.line_dedup import drop_common_lines
from mleval.llm.main_text import extract_main_text
from mleval.llm.near_duplicates import near_duplicates
from mleval.llm.quality import FEATURES, quality_rules
from mleval.llm.repeated_passages import remove_repeated_passages
from mleval.llm.secrets import RULES, scan_versions
from mleval.llm.token_files import read_token_files, write_token_files
from mleval.sources.tables import read_table


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85% of their three-word
    shingles; the document with the smallest id of each group is kept."""
    return near_duplicates(read_table(spark, data_dir, "documents"), shingle=3, threshold_percent=85, collections=11)


def common_lines_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the lines that three or more of them share, as counts
    and a digest of the remaining text."""
    cleaned = drop_common_lines(read_table(spark, data_dir, "documents"))
    return cleaned.select(
        "doc_id",
        F.col("lines_before").alias("n_lines"),
        F.col("lines_dropped").alias("n_dropped"),
        F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document, each taken as the only version of a file;
    the ledger of this run starts empty."""
    versions = read_table(spark, data_dir, "documents")
    found = scan_versions(versions, shared_folder(spark, "secret-ledger"), path_col="doc_id")
    count = lambda kind: F.size(F.filter("findings", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    spans = F.array_join(F.transform("findings", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select("doc_id", *[count(rule.kind) for rule in RULES], F.sha2(spans.cast("binary"), 256).alias("base_sha256"), spans.alias("spans"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality features of every document, whether to keep it, and a digest of
    its text without boilerplate lines; the host of a document is its source."""
    judged = quality_rules(read_table(spark, data_dir, "documents"))
    return judged.select("doc_id", *FEATURES, "base_failed", "kept", "boilerplate_words", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats benchmark items, and which ones."""
    found = benchmark_overlaps(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    items = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(items.cast("binary"), 256).alias("items_sha256"),
        "contaminated",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from four fifths of the labelled
    ones; the hash of the id sets the rest aside to measure the scores."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    scored = toxicity.score(docs, toxicity.fit(docs, labels.filter(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted", "evidence")


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def tokenizer_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte-level BPE ids of every document and the text they decode to, as
    digests."""
    file = tokenizer_path("byte_bpe_50k.json")
    encoded = bpe.encode(read_table(spark, data_dir, "documents").select("doc_id", "text"), file).drop("text")
    decoded = bpe.decode(encoded, file)
    return decoded.select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def token_file_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of all documents to files, read them back, and
    report the place and a checksum of every document."""
    folder = shared_folder(spark, "token-files")
    write_token_files(read_table(spark, data_dir, "documents"), folder, tokenizer_path("word_bpe_49k.json"), end_id=2)
    return read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def repeated_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without runs of 35 words that occur more than once, as counts
    and a digest of the remaining words."""
    cleaned = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster of every embedding and its squared distance to the centroid,
    which is named by a digest."""
    found = cluster_vectors(read_table(spark, data_dir, "embeddings"))
    components = F.concat_ws(",", F.col("centroid").cast("array<string>"))
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", F.sha2(components.cast("binary"), 256).alias("centroid_sha256"))


def source_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far every source of a language is from the others in its use of
    words, and the terms most typical of it."""
    return source_divergence(read_table(spark, data_dir, "documents"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document under a neural language model learnt
    from six sevenths of them; the hash of the id sets the rest aside."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    scored = language_model.score(docs, language_model.fit(docs.filter(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), *language_model.RESULTS)
