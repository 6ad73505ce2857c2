"""A training corpus from raw documents, stage by stage.

`STAGES` lists (name, function) pairs; each function takes the session, the
documents that the stage before it left, and the folder of the input tables.
Every stage is written as Parquet and read again before the next one starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mleval.llm import stages
from mleval.llm.frames import stored
from mleval.sources.tables import read_table

STAGES = [
    ("quality rules", stages.good_documents),
    ("line dedup", stages.without_common_lines),
    ("near duplicates", stages.one_of_each_group),
    ("benchmark decontamination", stages.without_benchmark_passages),
    ("token ids", stages.encoded),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the `documents` table and return the encoded corpus."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
