"""Column expressions shared by the metric operators.

Everything here returns a `Column` built from built-in Spark functions, so it
stays inside whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NAN = float("nan")
NEG_INF = float("-inf")


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(num: Column, den: Column, when_zero: float | Column | None) -> Column:
    """num / den, with `when_zero` where den is 0 (ANSI mode raises otherwise).

    The division is only evaluated on rows where den is not 0.
    """
    fallback = when_zero if isinstance(when_zero, Column) else F.lit(when_zero).cast("double")
    return F.when(den == 0, fallback).otherwise(num.cast("double") / den)


def is_number(c: str | Column) -> Column:
    """True when a double is neither null nor NaN."""
    c = col(c)
    return c.isNotNull() & ~F.isnan(c)


def utc_day(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(col(ts)) / F.lit(micros_per_day)).cast("int"))


def hash_unit(c: str | Column) -> Column:
    """First 8 hex digits of md5(text of c) as an unsigned 32-bit integer.

    Depends only on the value, so it is stable under any row order or
    partitioning, and both Spark and most SQL engines compute it alike.
    """
    text = col(c).cast("string")
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")


def hash_fold(c: str | Column, k: int) -> Column:
    """Fold in [0, k) from the md5 hash of a key."""
    return F.pmod(hash_unit(c), F.lit(k)).cast("int")


def hash_fraction(c: str | Column) -> Column:
    """md5-based pseudo-uniform value in [0, 1) of a key."""
    return hash_unit(c) / F.lit(float(2**32))
