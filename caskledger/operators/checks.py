"""Constraint checks.  Parquet tables enforce no keys, so each check is a job
that returns the violating rows (or counts); ``require_*`` turn a non-empty
result into a failed load.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class ConstraintViolation(Exception):
    """A load broke a declared key, reference or length rule."""


def duplicate_keys(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Key values carried by more than one row, with their row count.

    Partial aggregation collapses hot keys map side before the shuffle.
    """
    return (df.groupBy(*cols).agg(F.count(F.lit(1)).alias("rows"))
            .where(F.col("rows") > 1))


def null_key_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    cond = None
    for c in cols:
        cond = F.col(c).isNull() if cond is None else cond | F.col(c).isNull()
    return df.where(cond)


def require_primary_key(df: DataFrame, cols: Sequence[str], table: str) -> None:
    """Fail when ``cols`` repeat or hold a null."""
    if not null_key_rows(df, cols).limit(1).isEmpty():
        raise ConstraintViolation(f"{table}: null in primary key {list(cols)}")
    dup = duplicate_keys(df, cols).limit(1).collect()
    if dup:
        raise ConstraintViolation(f"{table}: primary key {list(cols)} repeats: {dup[0].asDict()}")


def orphan_rows(child: DataFrame, parent: DataFrame, child_cols: Sequence[str],
                parent_cols: Sequence[str] | None = None) -> DataFrame:
    """Child rows whose non-null key has no parent; a null key passes."""
    parent_cols = list(parent_cols or child_cols)
    keys = parent.select(*[F.col(p).alias(c) for p, c in zip(parent_cols, child_cols)]).distinct()
    present = child
    for c in child_cols:
        present = present.where(F.col(c).isNotNull())
    return present.join(keys, list(child_cols), "left_anti").select(*child.columns)


def null_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row per column with its null count, from a single pass over ``df``."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    pairs = ", ".join(f"'{c}', `{c}`" for c in cols)
    return agg.selectExpr(f"stack({len(cols)}, {pairs}) as (column_name, null_rows)")


def length_violations(df: DataFrame, limits: Mapping[str, int], id_col: str) -> DataFrame:
    """Rows and columns whose trimmed text is longer than its limit (code points)."""
    from caskledger.functions.text import trim_text

    parts = []
    for col, limit in limits.items():
        n = F.length(trim_text(col))
        parts.append(df.where(n > limit).select(
            F.col(id_col), F.lit(col).alias("column_name"), n.cast("int").alias("length")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
