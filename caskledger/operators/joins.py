"""Joins Spark has no single operator for: as-of, interval and best match.

As-of join
    A series that is effective from a date until the next date of the same
    key (a price history) is turned into validity intervals with ``lead``
    over the distinct dates of each key, so rows sharing a date all receive
    the same interval.  A fact row then matches the rows of its key whose
    interval contains its date: an equi-join on the key plus a range
    condition.  When the series is small (checked) it is broadcast and the
    fact side is not shuffled at all.  Otherwise the distinct dates of both
    sides are merged per key and the last start of the series is carried
    forward along them; facts then join on (key, date), a plain equi-join
    that spreads a hot key over all of its dates.

Interval join
    Rules that hold from one date to another are indexed by blocks of days
    (see :mod:`caskledger.operators.intervals`).  Each distinct day of the
    facts looks its rules up once, and facts join them on the day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caskledger.operators.broadcast import DEFAULT_BROADCAST_ROWS, fits_broadcast
from caskledger.operators.carry import carry_forward
from caskledger.operators.intervals import rules_on_days
from caskledger.operators.sequence import adjacent_dates

VALID_TO = "valid_to"


def validity_intervals(series: DataFrame, key: str, start: str) -> DataFrame:
    """Add ``valid_to``: the next distinct ``start`` of the same ``key`` (null if last).

    Every row of ``series`` is kept; rows sharing (key, start) share the interval.
    """
    dates = series.select(key, start).where(F.col(start).isNotNull()).distinct()
    nxt = adjacent_dates(dates, key, start, VALID_TO, "next")
    return series.join(nxt, [key, start], "inner")


def join_asof(facts: DataFrame, series: DataFrame, key: str, fact_date: str,
              start: str, how: str = "inner",
              broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
              small: bool | None = None) -> DataFrame:
    """Join each fact row to the series rows in force on its date.

    ``series`` must carry ``valid_to`` (see :func:`validity_intervals`) and
    share no column name with ``facts`` except ``key``.  A series row is in
    force when ``start <= fact_date`` and ``fact_date < valid_to`` (or
    ``valid_to`` is null).  Several series rows with the same start all
    match.  ``how`` is ``inner`` or ``left``; a fact with a null date or key
    never matches.  ``small`` passes a size check the caller already made.
    """
    r_key = f"_series_{key}"
    right = series.withColumnRenamed(key, r_key)
    in_force = ((F.col(start) <= F.col(fact_date))
                & (F.col(VALID_TO).isNull() | (F.col(fact_date) < F.col(VALID_TO))))
    if small is None:
        small = fits_broadcast(right, broadcast_rows)
    if small:
        cond = (F.col(key) == F.col(r_key)) & in_force
        return facts.join(F.broadcast(right), cond, how).drop(r_key)

    starts = series.where(F.col(start).isNotNull()).select(key, F.col(start).alias(fact_date), F.col(start).alias("_start"))
    dates = facts.where(F.col(fact_date).isNotNull()).select(key, fact_date, F.lit(None).cast("date").alias("_start"))
    merged = dates.distinct().unionByName(starts.distinct()).groupBy(key, fact_date).agg(F.max("_start").alias("_start"))
    in_force = carry_forward(merged, key, fact_date, "_start").select(
        F.col(key).alias("_of"), F.col(fact_date).alias("_on"), "_start")
    valid = in_force.join(right, (F.col("_of") == F.col(r_key)) & (F.col("_start") == F.col(start)))
    return (facts.join(valid, (F.col(key) == F.col("_of")) & (F.col(fact_date) == F.col("_on")), how)
            .drop("_of", "_on", "_start", r_key))


def join_interval(facts: DataFrame, rules: DataFrame, point: str, start: str,
                  end: str, extra: Column | None = None, how: str = "inner",
                  days: DataFrame | None = None, small: bool = False) -> DataFrame:
    """Point-in-interval join with inclusive ends; a null ``end`` is open.

    Intervals may overlap, so a fact can match several rules, and a rule
    whose end precedes its start matches nothing.  ``extra`` is an optional
    further condition (a threshold).  ``days`` holds the distinct values of ``point``,
    or more, where they can be had more cheaply than from ``facts``.  ``small`` tells that all
    pairs of a day and a rule are few enough to broadcast; the fact side then keeps
    its partitioning.
    """
    days = (facts if days is None else days).where(F.col(point).isNotNull()).select(F.col(point).alias("_on")).distinct()
    pairs = rules_on_days(days, "_on", rules, start, end)
    same_day = F.col(point) == F.col("_on")
    return facts.join(F.broadcast(pairs) if small else pairs, same_day if extra is None else same_day & extra, how).drop("_on")
