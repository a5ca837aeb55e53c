"""Duplicate handling for feeds that repeat rows.

Few rows of such feeds are copies, so rows are dealt by key before they are compared: the figures
that tell copies from conflicts take several times the memory of a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def exact_distinct(df: DataFrame) -> DataFrame:
    """One row per distinct row, all columns compared, nulls equal."""
    return df.distinct()


def _agreement(df: DataFrame, key: str):
    """Aggregates that tell whether all rows of a key agree, using only
    primitive (hash-aggregatable) functions: per column min, max and non-null
    count, plus the row count."""
    others = [c for c in df.columns if c != key]
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(others):
        aggs += [F.min(c).alias(f"_lo{i}"), F.max(c).alias(f"_hi{i}"),
                 F.count(c).alias(f"_n{i}")]
    same = F.lit(True)
    for i, _ in enumerate(others):
        lo, hi, n = F.col(f"_lo{i}"), F.col(f"_hi{i}"), F.col(f"_n{i}")
        same = same & ((n == 0) | ((n == F.col("_rows")) & (lo == hi)))
    return others, aggs, same


def single_version_rows(df: DataFrame, key: str) -> DataFrame:
    """Keep keys whose rows are all identical, one row each; drop conflicting keys.

    Exact copies of a row count once.  A key carried by two or more
    different rows (nulls compared as equal) is dropped entirely.  One
    shuffle on ``key``; the tasks that read the feed hold no rows.
    """
    others, aggs, same = _agreement(df, key)
    grouped = df.hint("rebalance", F.col(key)).groupBy(key).agg(*aggs)
    return grouped.where(same).select(
        key, *[F.col(f"_lo{i}").alias(c) for i, c in enumerate(others)])


def conflicting_keys(df: DataFrame, key: str) -> DataFrame:
    """Keys carried by two or more different rows."""
    _, aggs, same = _agreement(df, key)
    return df.groupBy(key).agg(*aggs).where(~same).select(key)
