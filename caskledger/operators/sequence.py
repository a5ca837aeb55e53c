"""Previous and next values along a per-key date sequence, split into time buckets.

A plain ``lead``/``lag`` partitioned by key sends every row of a key to one
task.  Here the window is partitioned by (key, year): neighbours inside a
year come from the window, and the first or last date of each year looks up
the neighbouring non-empty year through a small per-(key, year) summary,
which holds one row per key and year whatever the key's size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def adjacent_dates(dates: DataFrame, key: str, date: str, out: str,
                   direction: str = "next") -> DataFrame:
    """Add ``out``: the next (or previous) distinct ``date`` of the same ``key``.

    ``dates`` must hold distinct (key, date) pairs with non-null dates.
    """
    if direction not in ("next", "prev"):
        raise ValueError("direction is 'next' or 'prev'")
    bucket = F.year(date)
    with_bucket = dates.withColumn("_bucket", bucket)
    w = Window.partitionBy(key, "_bucket").orderBy(date)
    inner = F.lead(date).over(w) if direction == "next" else F.lag(date).over(w)
    per_bucket = with_bucket.groupBy(key, "_bucket").agg(
        F.min(date).alias("_first"), F.max(date).alias("_last"))
    wb = Window.partitionBy(key).orderBy("_bucket")
    if direction == "next":
        edge = per_bucket.select(key, "_bucket", F.lead("_first").over(wb).alias("_edge"))
    else:
        edge = per_bucket.select(key, "_bucket", F.lag("_last").over(wb).alias("_edge"))
    return (with_bucket.withColumn("_inner", inner)
            .join(edge, [key, "_bucket"], "left")
            .withColumn(out, F.coalesce("_inner", "_edge"))
            .drop("_bucket", "_inner", "_edge"))
