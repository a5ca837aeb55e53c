"""Date and time parsing for the feeds; explicit patterns, no locale guessing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from caskledger.functions.text import trim_text

_DAY_FIRST = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_DAY_MONTH = r"^([0-9]{1,2})-([A-Za-z]{3})$"
# Stock feed time: MM/dd/yyyy hh:mm:ss followed by "a.m." or "p.m.".
_STOCK_TIME = (r"^([0-9]{2})/([0-9]{2})/([0-9]{4}) "
               r"([0-9]{2}):([0-9]{2}):([0-9]{2}) ([ap])\.m\.$")


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_day_first(text: Column | str) -> Column:
    """``d/M/yyyy`` (zero padding optional) to a date; impossible dates are null."""
    t = trim_text(text)
    return F.when(t.rlike(_DAY_FIRST), F.try_to_date(t, "d/M/yyyy"))


def parse_iso_or_day_first(text: Column | str) -> Column:
    """``yyyy-MM-dd`` or day-first ``d/M/yyyy``; any other text is null."""
    t = trim_text(text)
    return (F.when(t.rlike(_ISO_DATE), F.try_to_date(t, "yyyy-MM-dd"))
            .when(t.rlike(_DAY_FIRST), F.try_to_date(t, "d/M/yyyy")))


def format_mdy(date: Column | str) -> Column:
    """Month, day and year as unpadded numbers joined by hyphens: 2011-04-03 is "4-3-2011"."""
    d = _c(date)
    return F.concat_ws("-", F.month(d).cast("string"), F.dayofmonth(d).cast("string"),
                       F.year(d).cast("string"))


def parse_day_month(text: Column | str) -> tuple[Column, Column]:
    """Yearless ``d-MMM`` (English month, any case) to (month, day).

    The day is checked against the leap year 2000, so "29-Feb" is accepted and
    "30-Feb" gives nulls.
    """
    t = trim_text(text)
    as_date = F.when(
        t.rlike(_DAY_MONTH),
        F.try_to_date(F.concat(F.initcap(t), F.lit("-2000")), "d-MMM-yyyy"))
    return F.month(as_date), F.dayofmonth(as_date)


def parse_stock_time(text: Column | str, carry: bool = True) -> Column:
    """Parse a stock feed time to ``timestamp_ntz``.

    The text is ``MM/dd/yyyy hh:mm:ss`` then ``a.m.`` or ``p.m.``; 12 a.m. is
    hour 0 and 12 p.m. is hour 12.  With ``carry`` a minute or second of 60
    rolls into the next unit, across midnight if need be; without it such a
    time is null.  Text of any other form, or an impossible date, is null.
    """
    t = _c(text)
    ok = t.rlike(_STOCK_TIME)

    def part(i: int) -> Column:
        return F.regexp_extract(t, _STOCK_TIME, i).try_cast("int")

    month, day, year, hour12, minute, second = (part(i) for i in range(1, 7))
    pm = F.regexp_extract(t, _STOCK_TIME, 7) == F.lit("p")
    hour = (hour12 % 12) + F.when(pm, F.lit(12)).otherwise(F.lit(0))
    date = F.try_to_date(
        F.format_string("%04d-%02d-%02d", year, month, day), "yyyy-MM-dd")
    max_unit = 60 if carry else 59
    valid = (ok & hour12.between(1, 12) & minute.between(0, max_unit)
             & second.between(0, max_unit) & date.isNotNull())
    seconds = hour * 3600 + minute * 60 + second
    return F.when(valid, F.timestamp_add("SECOND", seconds, date.cast("timestamp_ntz")))
