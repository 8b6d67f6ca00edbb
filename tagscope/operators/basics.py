"""Generic, column-parameterised building blocks that the question jobs specialise.

Each is one or two DataFrame calls; they exist so that the same counting,
profiling and ranking steps can run on any key and value column (a year, an
hour, a tag; a score, a length) with the same plan properties: two-phase
aggregation, distinct counts that treat NULL as a value, and per-group
rankings that Spark pre-limits before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagscope.functions.calendar import creation_parts
from tagscope.functions.numbers import is_number, parse_number


def project(df: DataFrame, *cols: str, **aliases: str) -> DataFrame:
    """Keep ``cols`` and add ``new_name=old_name`` aliases, in that order."""
    return df.select(*cols, *[F.col(old).alias(new) for new, old in aliases.items()])


def in_years(df: DataFrame, years: Iterable[int], col: str = "year") -> DataFrame:
    """Rows whose year is one of ``years``; a NULL year never matches."""
    return df.where(F.col(col).isin([int(y) for y in years]))


def ordered(df: DataFrame, keys: list[Column | str], k: int | None = None) -> DataFrame:
    """Sort by ``keys`` and optionally keep the first ``k`` rows (a distributed top-k)."""
    result = df.orderBy(*keys)
    return result.limit(k) if k is not None else result


def counts_by(df: DataFrame, *cols: str, name: str = "count") -> DataFrame:
    """Rows per value combination of ``cols``, NULL forming its own group."""
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(name))


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    """The distinct values of ``col``, NULL included when present."""
    return df.select(col).distinct()


def distinct_counts(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """One row: the number of distinct values of each column, a NULL counting as one value.

    ``count_distinct(c)`` skips NULLs; counting distinct one-field structs does not.
    """
    return df.agg(*[F.count_distinct(F.struct(c)).alias(f"distinct_{c}") for c in cols])


def describe_numeric(df: DataFrame, col: str, prefix: str | None = None) -> DataFrame:
    """One typed row: count, mean, sample standard deviation, minimum, maximum of ``col``."""
    p = f"{prefix or col}_"
    return df.agg(
        F.count(col).alias(f"{p}count"),
        F.avg(col).alias(f"{p}mean"),
        F.stddev_samp(col).alias(f"{p}stddev"),
        F.min(col).alias(f"{p}min"),
        F.max(col).alias(f"{p}max"),
    )


def group_maxima(df: DataFrame, by: str = "year", value: str = "score") -> DataFrame:
    """The highest non-null ``value`` of each ``by`` group (NULL group included): by, max_<value>."""
    return df.groupBy(by).agg(F.max(value).alias(f"max_{value}"))


def matching_group_maxima(df: DataFrame, by: str = "year", value: str = "score") -> DataFrame:
    """Rows whose ``value`` equals the maximum of *any* ``by`` group (an uncorrelated ``IN``).

    Planned as a left-semi join against the maxima; Spark broadcasts that side
    only when its measured size is under the broadcast threshold.
    """
    maxima = group_maxima(df, by, value)
    column = f"max_{value}"
    maxima = maxima.where(F.col(column).isNotNull()).select(column)
    return df.join(maxima, df[value] == maxima[column], "left_semi")


def top_per_group(df: DataFrame, by: str = "year", value: str = "score") -> DataFrame:
    """Rows holding their ``by`` group's highest ``value``, ties kept; NULL keys and values excluded."""
    window = Window.partitionBy(by).orderBy(F.desc(value))
    scored = df.where(F.col(by).isNotNull() & F.col(value).isNotNull())
    return scored.withColumn("_r", F.rank().over(window)).where(F.col("_r") == 1).drop("_r")


def with_calendar_parts(df: DataFrame, col: str = "creation_date", strict: bool = False) -> DataFrame:
    """Add year, month and hour cut from the written instant in ``col`` (NULL when unreadable)."""
    staged = df.withColumn("_parts", creation_parts(col))
    if strict:
        message = F.concat(F.lit(f"unreadable {col}: "), F.coalesce(F.col(col), F.lit("NULL")))
        staged = staged.withColumn("_parts", F.when(F.col("_parts.valid"), F.col("_parts")).otherwise(F.raise_error(message)))
    return staged.withColumns({
        "year": F.col("_parts.year"), "month": F.col("_parts.month"), "hour": F.col("_parts.hour"),
    }).drop("_parts")


def with_double(df: DataFrame, col: str, strict: bool = False) -> DataFrame:
    """Replace the number text in ``col`` with its double value (NULL, or a failure when strict)."""
    value = parse_number(col)
    if strict:
        message = F.concat(F.lit(f"unreadable {col}: "), F.coalesce(F.col(col), F.lit("NULL")))
        value = F.when(is_number(col), value).otherwise(F.raise_error(message))
    return df.withColumn(col, value)
