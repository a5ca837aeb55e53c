"""Dense, stable surrogate keys (an identity column) without a global sort task.

A global ``row_number`` funnels every row through one task, and
``monotonically_increasing_id`` leaves gaps and changes with partitioning.
Instead equal rows are counted, and the distinct ones are range-partitioned and
sorted by the sort key, then by all other columns.  This order is total, so it
does not depend on how or in which order rows arrive.  Each partition expands its
rows again and numbers them from 0; a row's id is that number plus the rows in
earlier partitions (a list as long as the number of partitions).

A row that is repeated very often is cut into chunks of copies before the
partitioning, so that its copies spread over many tasks.  The numbered rows are
written to the shared checkpoint folder before any id is derived from them: losing
executors later costs a reread and changes no id.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caskledger.session import bounded_tasks, scratch_path, tasks_for

#: Copies of one row that a task expands together.
CHUNK = 100_000


def assign_dense_ids(df: DataFrame, order_by: Sequence[str | Column], id_col: str,
                     start: int = 1, num_partitions: int | None = None, chunk: int = CHUNK,
                     rows: int = 0) -> DataFrame:
    """Add ``id_col`` = start, start+1, ... in ``order_by`` order (nulls first).

    Rows with equal sort keys are ordered by their other columns; equal rows get consecutive ids.
    ``rows`` is about how many there are, if known: more rows then get more tasks, not larger ones.
    """
    spark = df.sparkSession
    n = num_partitions or tasks_for(spark, rows)
    counted = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    chunks = counted.withColumn("_chunk", F.explode(F.expr(f"sequence(0, (_copies - 1) DIV {chunk})")))
    named = {k for k in order_by if isinstance(k, str)}
    keys = [*order_by, *(c for c in df.columns if c not in named), "_chunk"]
    order = [(F.col(k) if isinstance(k, str) else k).asc_nulls_first() for k in keys]
    part = F.spark_partition_id()
    numbered = (chunks.repartitionByRange(n, *order).sortWithinPartitions(*order)
                .withColumn("_copy", F.explode(F.expr(f"sequence(1, least(_copies - _chunk * {chunk}, {chunk}))")))
                .select(*df.columns, part.alias("_part"),
                        (F.monotonically_increasing_id() - F.shiftleft(part.cast("bigint"), 33)).alias("_place")))
    path = scratch_path(spark, f"numbered-{uuid.uuid4().hex}")
    with bounded_tasks(spark, rows):
        numbered.write.parquet(path, compression="zstd")
    written = spark.read.schema(numbered.schema).parquet(path)

    counts = dict(written.groupBy("_part").count().collect())
    offsets, running = [], start
    for p in range(max(counts, default=0) + 1):
        offsets.append(running)
        running += counts.get(p, 0)
    offset = F.element_at(F.array(*[F.lit(o) for o in offsets]), F.col("_part") + 1)
    return written.select((offset + F.col("_place")).cast("bigint").alias(id_col), *df.columns)
