"""Compacting a tracking table while runs go on writing.

Every write is a folder of its own, so many small writes make a table slow to
read. `compact` copies all finished batches into a few files and then publishes a
snapshot: a small file that names the copy and the batches it stands for. Readers
take the copy and every batch that the latest snapshot does not name. As the
snapshot appears in one step, they see each row once at any time; batches written
meanwhile are not named and stay; and a compaction that stops halfway leaves only
a copy that nobody reads.
"""

from __future__ import annotations

import json
import math
import uuid

from pyspark.sql import DataFrame, SparkSession

SNAPSHOTS = "_snapshots"


def _file_system(spark: SparkSession, folder: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def _names(spark: SparkSession, folder: str) -> list[str]:
    files, path = _file_system(spark, folder)
    return sorted(f.getPath().getName() for f in files.listStatus(path)) if files.exists(path) else []


def _latest(spark: SparkSession, table: str) -> tuple[int, dict]:
    """Number and content of the latest snapshot; number 0 if there is none."""
    names = [n for n in _names(spark, f"{table}/{SNAPSHOTS}") if n.endswith(".json")]
    if not names:
        return 0, {"copy": None, "batches": []}
    files, path = _file_system(spark, f"{table}/{SNAPSHOTS}/{names[-1]}")
    stream = files.open(path)
    try:
        return int(names[-1].split(".")[0]), json.loads(spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def current_folders(spark: SparkSession, table: str) -> list[str] | None:
    """Folders that hold the rows of a compacted table, None for one that never
    was compacted."""
    number, snapshot = _latest(spark, table)
    if not number:
        return None
    replaced = set(snapshot["batches"])
    return [f"{table}/{n}" for n in _names(spark, table) if n == snapshot["copy"] or (n.startswith("batch=") and n not in replaced)]


def _publish(spark: SparkSession, table: str, number: int, copy: str, batches: list[str]) -> None:
    """Make a snapshot the latest one. It is written under another name first, so
    that no reader sees half of it."""
    files, draft = _file_system(spark, f"{table}/{SNAPSHOTS}/{copy}.draft")
    _, target = _file_system(spark, f"{table}/{SNAPSHOTS}/{number:08d}.json")
    stream = files.create(draft)
    stream.write(bytearray(json.dumps({"copy": copy, "batches": batches}).encode()))
    stream.close()
    if files.exists(target) or not files.rename(draft, target):
        raise RuntimeError(f"another compaction of {table} was faster")


def compact(spark: SparkSession, table: str, own: set[str] | None = None, file_bytes: int = 100 << 20) -> int:
    """Copy the rows of all finished batches of a table, exact repeats once, into
    files of about `file_bytes`. Returns the number of data files.

    `own` names the folders that the caller wrote itself. They are removed once
    a snapshot replaces them, and the new copy is added; those of other writers
    stay, but new readers leave them out. Writing a replaced batch again changes
    nothing. Run one compaction of a table at a time: a second one that finds a
    newer snapshot than it started from fails, and its copy is ignored."""
    own = set() if own is None else own
    number, snapshot = _latest(spark, table)
    finished = lambda name: "_SUCCESS" in _names(spark, f"{table}/{name}")
    fresh = [n for n in _names(spark, table) if n.startswith("batch=") and n not in set(snapshot["batches"]) and finished(n)]
    parts = [f"{table}/{n}" for n in [*fresh, *([snapshot["copy"]] if snapshot["copy"] else [])]]
    if not parts:
        return 0
    files, _ = _file_system(spark, table)
    size = sum(files.getContentSummary(_file_system(spark, p)[1]).getLength() for p in parts)
    count = max(1, math.ceil(size / file_bytes))
    copy = f"copy={uuid.uuid4().hex[:16]}"
    rows: DataFrame = spark.read.parquet(*parts).distinct().repartition(count)
    rows = rows.sortWithinPartitions("run_id") if "run_id" in rows.columns else rows
    rows.write.parquet(f"{table}/{copy}")
    _publish(spark, table, number + 1, copy, snapshot["batches"] + fresh)
    for name in own & {*fresh, snapshot["copy"]}:
        files.delete(_file_system(spark, f"{table}/{name}")[1], True)
    own.add(copy)
    return count
