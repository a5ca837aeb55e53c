"""Column functions on small invented inputs, including malformed ones."""

from __future__ import annotations

import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from caskledger.functions import (capacity_litres, digits_to_long, format_mdy, parse_day_first,
                                  parse_day_month, parse_iso_or_day_first, parse_stock_time,
                                  percent_off, trim_text)


def one_col(spark, values, expr, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_capacity_from_package_labels(spark):
    labels = ["3 Liter", "250 cm3 can", "750 cm3", "crate", " 1.5 Liter  ", "2 LITER",
              "six pack", "330  cm3", None, "0.3333 liter"]
    got = one_col(spark, labels, capacity_litres)
    assert got == [Decimal("3.000"), Decimal("0.250"), Decimal("0.750"), None, Decimal("1.500"),
                   Decimal("2.000"), None, None, None, Decimal("0.333")]


def test_stock_time_carry_and_strict(spark):
    texts = ["05/06/2011 03:04:05 p.m.", "05/06/2011 12:10:00 a.m.", "05/06/2011 11:60:60 a.m.",
             "12/31/2011 11:59:60 p.m.", "05/06/2011 12:00:00 p.m.", "02/30/2011 01:00:00 a.m.",
             "5/6/2011 03:04:05 p.m.", "05/06/2011 13:04:05 p.m.", "05/06/2011 03:61:05 a.m.",
             "garbage"]
    carry = one_col(spark, texts, lambda c: parse_stock_time(c, carry=True))
    strict = one_col(spark, texts, lambda c: parse_stock_time(c, carry=False))
    dt = datetime.datetime
    assert carry == [dt(2011, 5, 6, 15, 4, 5), dt(2011, 5, 6, 0, 10), dt(2011, 5, 6, 12, 1),
                     dt(2012, 1, 1, 0, 0), dt(2011, 5, 6, 12, 0), None, None, None, None, None]
    assert strict == [dt(2011, 5, 6, 15, 4, 5), dt(2011, 5, 6, 0, 10), None, None,
                      dt(2011, 5, 6, 12, 0), None, None, None, None, None]


def test_day_first_dates(spark):
    got = one_col(spark, ["3/4/2011", "03/04/2011", "31/2/2004", " 29/2/2000 ", "", "2011-04-03",
                          "3/4/11"], parse_day_first)
    d = datetime.date
    assert got == [d(2011, 4, 3), d(2011, 4, 3), None, d(2000, 2, 29), None, None, None]
    iso = one_col(spark, ["2011-04-03", "3/4/2011", "04-03-2011", "2011-02-30"],
                  parse_iso_or_day_first)
    assert iso == [d(2011, 4, 3), d(2011, 4, 3), None, None]


def test_yearless_holidays(spark):
    df = spark.createDataFrame([("29-Feb",), ("1-JAN",), ("30-Feb",), ("17-aug",), ("Jan-1",)],
                               "v string")
    m, d = parse_day_month("v")
    rows = [tuple(r) for r in df.select(m, d).collect()]
    assert rows == [(2, 29), (1, 1), (None, None), (8, 17), (None, None)]


def test_mdy_format_and_digits(spark):
    df = spark.createDataFrame([(datetime.date(2011, 4, 3),)], "d date")
    assert df.select(format_mdy("d")).first()[0] == "4-3-2011"
    assert one_col(spark, ["00777", "55555   ", "x7", "-3", "", None, "1 2"], digits_to_long) == \
        [777, 55555, None, None, None, None, None]
    assert one_col(spark, ["\t pad  \r\n", "in ner"], trim_text) == ["pad", "in ner"]


def test_percent_off_never_rounds(spark):
    df = spark.createDataFrame([(120.0, 10.0), (100.0, None), (33.33, 12.5)], "a double, p double")
    got = [r[0] for r in df.select(percent_off(F.col("a"), F.col("p"))).collect()]
    assert got[0] == 108.0 and got[1] is None and abs(got[2] - (33.33 - 33.33 * 12.5 / 100)) < 1e-12
