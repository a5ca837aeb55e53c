"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caskledger.session import scratch_path

#: Stored tables of a few numeric or short text columns go to every executor up to this many rows,
#: some tens of megabytes.
BROADCAST_ROWS = 500_000


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet in the shared checkpoint folder and read it back.

    This cuts the lineage: a lost executor costs a reread, not a recomputation, and
    ids drawn from partition numbers keep their values.
    """
    spark = df.sparkSession
    path = scratch_path(spark, f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def small(table: DataFrame) -> DataFrame:
    """Mark a stored table of short rows for broadcasting if it is small; Spark shuffles it
    otherwise."""
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table
