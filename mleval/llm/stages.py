"""The stages of the corpus pipeline.

A stage takes the session, the documents that the stage before it left, and
the folder of the input tables. All but the last return the columns of the
documents they got.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mleval.llm import bpe
from mleval.llm.decontamination import benchmark_overlaps
from mleval.llm.line_dedup import drop_common_lines
from mleval.llm.near_duplicates import near_duplicates
from mleval.llm.quality import quality_rules
from mleval.llm.queries import tokenizer_path
from mleval.sources.tables import read_table


def _only(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """Documents whose id is among the chosen ones; rows without id stay if a
    chosen row has none."""
    ids = chosen.select(F.col("doc_id").alias("chosen_id")).distinct()
    return docs.join(ids, F.col("doc_id").eqNullSafe(F.col("chosen_id")), "left_semi")


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality rules keep, without their boilerplate lines."""
    return quality_rules(docs).filter("kept").select(docs.columns)


def without_common_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without the lines that three or more of them share."""
    return drop_common_lines(docs).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of every group of near duplicates
    (five-word shingles, a similarity of 0.8 or more)."""
    return _only(docs, near_duplicates(docs).filter("kept"))


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are not contaminated by benchmark items."""
    return _only(docs, benchmark_overlaps(docs, read_table(spark, data_dir, "benchmark")).filter("not contaminated"))


def encoded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, next to its id, language and source. Each
    text is decoded again, and `round_trip` tells whether it came back whole."""
    file = tokenizer_path("byte_bpe_50k.json")
    tokens = bpe.decode(bpe.encode(docs, file), file)
    whole = F.coalesce("text", F.lit("")) == F.col("decoded")
    return tokens.select("doc_id", "lang", "source", "n_tokens", "token_ids", whole.alias("round_trip"))
