"""Carry the last known value forward along a key's dates.

A window over all dates of a key would gather a hot key in one task.  Here each task sees one year
of a key, and the last value of every year is handed over to the years after it through a summary
with one row per key and year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def carry_forward(rows: DataFrame, key: str, date: str, value: str) -> DataFrame:
    """Replace each null ``value`` by the latest non-null one of the same key at an earlier date.

    ``rows`` hold each (key, date) once, with non-null dates.  Before a key's first value it stays null.
    """
    years = rows.withColumn("_year", F.year(date))
    closing = (years.where(F.col(value).isNotNull()).groupBy(key, "_year")
               .agg(F.max_by(value, date).alias("_closing")))
    # A year without a value of its own passes on what it was handed.
    earlier = Window.partitionBy(key).orderBy("_year").rowsBetween(Window.unboundedPreceding, -1)
    handed = (years.select(key, "_year").distinct().join(closing, [key, "_year"], "left")
              .withColumn("_handed", F.last("_closing", ignorenulls=True).over(earlier)).drop("_closing"))
    so_far = Window.partitionBy(key, "_year").orderBy(date).rowsBetween(Window.unboundedPreceding, 0)
    return (years.withColumn(value, F.last(value, ignorenulls=True).over(so_far))
            .join(handed, [key, "_year"]).withColumn(value, F.coalesce(value, "_handed")).drop("_year", "_handed"))
