"""Writing an intermediate result that several branches of a plan read.

Spark re-executes a shared sub-plan once per consumer unless the consumers
happen to share an identical exchange. Tables read from several branches are
therefore written once as Parquet into the shared `spark.checkpoint.dir` and
read back: later stages read the files, lineage is cut, and a lost executor
costs nothing to recompute. Parquet keeps the write columnar and compressed,
which is much cheaper than an RDD checkpoint of rows.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str | None:
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    found = spark.sparkContext.getCheckpointDir()
    return found.rstrip("/") if found else None


def shared_root(spark: SparkSession) -> str:
    """The folder that the driver and all executors share.

    Only a session on a single machine may leave `spark.checkpoint.dir` out;
    it then gets one temporary folder for its life."""
    root = checkpoint_dir(spark)
    if root is None:
        master = spark.sparkContext.master
        if master != "local" and not master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="mleval-")
        spark.conf.set("spark.checkpoint.dir", root)
    return root


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new folder below the shared one for a table of this run, removed when
    the application ends."""
    folder = f"{shared_root(spark)}/{name}-{uuid.uuid4().hex}"
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(path)
    return folder


def materialize(df: DataFrame, name: str = "table") -> DataFrame:
    """Write `df` once to the shared folder and read it back."""
    folder = shared_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
