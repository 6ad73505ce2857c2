"""Finding secrets in versioned files with an incremental ledger, using
DataFrame functions only.

Every version of every file is addressed by the SHA-256 of its content. The
ledger holds one row for each pair of a content and a rule version that was
scanned, with the findings. A run scans only the pairs that the ledger lacks,
adds them, and joins the findings back to all paths that ever held the
content. A file that was copied, moved or reverted is never scanned again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """A pattern whose leftmost, non-overlapping matches are secrets if the
    text of `group` has at least `min_chars` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_chars: int = 1


#: Assigned passwords and tokens, cloud access keys, long hexadecimal strings.
#: The minimum length of the last two is part of their pattern, which finds the same matches sooner.
RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", "AKIA[A-Z0-9]{12,}"),
    Rule("hex", "[0-9a-f]{32,}"),
)
RULE_VERSION = "1"
FINDINGS = "array<struct<start:int,rule:int,kind:string,end:int>>"


def matches(text: Column, rule: Rule, order: int) -> Column:
    """Spans of a rule's matches, in code points.

    Splitting at the pattern gives the text between the matches, so that the
    lengths of both add up to the positions."""
    none = F.array().cast(FINDINGS)
    found = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    between = F.slice(F.split(text, rule.pattern, -1), 1, F.size(found))
    pairs = F.zip_with(between, found, lambda gap, hit: F.struct(gap.alias("gap"), hit.alias("hit")))

    def step(state: Column, pair: Column) -> Column:
        begin = state["at"] + F.char_length(pair["gap"])
        end = begin + F.char_length(pair["hit"])
        secret = F.regexp_extract(pair["hit"], rule.pattern, rule.group) if rule.group else pair["hit"]
        span = F.struct(begin.alias("start"), F.lit(order).alias("rule"), F.lit(rule.kind).alias("kind"), end.alias("end"))
        added = F.when(F.char_length(secret) >= rule.min_chars, F.array(span)).otherwise(none)
        return F.struct(end.alias("at"), F.concat(state["spans"], added).cast(FINDINGS).alias("spans"))

    spans = F.aggregate(pairs, F.struct(F.lit(0).alias("at"), none.alias("spans")), step)["spans"]
    return F.when(text.rlike(rule.pattern), spans).otherwise(none)


def scan_versions(
    versions: DataFrame,
    ledger: str,
    path_col: str = "path",
    text_col: str = "text",
    rules: tuple[Rule, ...] = RULES,
    rule_version: str = RULE_VERSION,
) -> DataFrame:
    """Scan file versions for secrets and keep the ledger at `ledger`.

    `versions` holds a row for each version of a file; `ledger` is a folder of
    Parquet files, made by the first run. A change of `rules` needs a new
    `rule_version`.

    Returns one row per input row: the path, `content` (SHA-256) and
    `findings`, an array of (start, rule, kind, end) ordered by start, then by
    the order of the rules; positions are code points and `end` is exclusive.
    A null text counts as empty and has no findings. Repeated rows each get
    their row, null paths stay null, and other columns are ignored."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    addressed = versions.select(F.col(path_col), text.alias("body"), F.unhex(F.sha2(text.cast("binary"), 256)).alias("content"))
    unseen = addressed
    if (known := _ledger(versions.sparkSession, ledger)) is not None:
        unseen = addressed.join(known.filter(F.col("rule_version") == rule_version), "content", "left_anti")
    blobs = unseen.groupBy("content").agg(F.first("body").alias("body"))
    spans = F.array_sort(F.flatten(F.array(*[matches(F.col("body"), rule, i) for i, rule in enumerate(rules)])))
    blobs.select("content", F.lit(rule_version).alias("rule_version"), spans.alias("findings")).write.mode("append").parquet(ledger)

    current = _ledger(versions.sparkSession, ledger).filter((F.col("rule_version") == rule_version) & (F.size("findings") > 0))
    found = current.select("content", "findings").dropDuplicates(["content"])
    joined = addressed.select(path_col, "content").join(found, "content", "left")
    return joined.select(path_col, "content", F.coalesce("findings", F.array().cast(FINDINGS)).alias("findings"))


def _ledger(spark: SparkSession, folder: str) -> DataFrame | None:
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    if not path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
        return None
    return spark.read.schema(f"content binary, rule_version string, findings {FINDINGS}").parquet(folder)
