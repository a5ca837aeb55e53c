"""Dimension loads: invented feed rows with the traps the real feeds carry."""

from __future__ import annotations

import datetime

from conftest import data_dir

from caskledger.operators.checks import ConstraintViolation
from caskledger.plans import dimensions as dims
from caskledger.sources.tables import read_raw

EMP = ("employee_id string, full_name string, category string, employment_date string, "
       "birth_date string, education_level string, gender string")


def test_employee_rules(spark):
    # Invented employee feed rows.
    rows = [
        ("1", "Ana Muñoz", "Cashier", "3/4/2011", "1/1/1980", "University", "Female"),
        ("1", "Ana Muñoz", "Cashier", "3/4/2011", "1/1/1980", "University", "Female"),
        (" 2 ", " Bo  Li ", "", "03/04/2011", "02/01/1980", "Primary", "Male"),
        ("x7", "Bad Id", "Cashier", "3/4/2011", "1/1/1980", "Primary", "Male"),
        ("3", "Bad Date", "Cashier", "31/2/2004", "1/1/1980", "Primary", "Male"),
        ("4", "N" * 101, "Cashier", "3/4/2011", "1/1/1980", "Primary", "Male"),
        ("5", "Long Gender", "Cashier", "3/4/2011", "1/1/1980", "Primary", "G" * 51),
        ("6", "Twin A", "Cashier", "3/4/2011", "1/1/1980", "Primary", "Male"),
        ("6", "Twin B", "Cashier", "3/4/2011", "1/1/1980", "Primary", "Male"),
        ("7", "No Birth", "Cashier", "3/4/2011", "", "Primary", "Male"),
    ]
    feed = spark.createDataFrame(rows, EMP)
    dim, rejects = dims.employee_load(feed)
    got = {r.employee_id: r for r in dim.collect()}
    assert sorted(got) == [1, 2]
    assert got[1].employee_name == "Ana Muñoz" and got[1].hire_date == datetime.date(2011, 4, 3)
    assert got[2].employee_name == "Bo  Li" and got[2].category is None
    rej = sorted(r.employee_id for r in rejects.collect())
    assert rej == ["3", "4", "5", "6", "6", "7", "x7"]
    assert rejects.where("employee_id = '4'").first().full_name == "N" * 101
    assert dim.distinct().count() + rejects.distinct().drop("reason").distinct().count() \
        == feed.distinct().count()


def test_employee_law_on_odd_feed(spark):
    feed = read_raw(spark, data_dir("odd"), "employee_feed")
    dim, rejects = dims.employee_load(feed)
    assert dim.groupBy("employee_id").count().where("count > 1").count() == 0
    assert dim.count() + rejects.drop("reason").distinct().count() == feed.distinct().count()


def test_customer_records(spark):
    # Invented XML customer records.
    good = ("<cliente><CUSTOMER_ID>{id}</CUSTOMER_ID><FULL_NAME> {name} </FULL_NAME>"
            "<BIRTH_DATE>{b}</BIRTH_DATE><ZIPCODE>{z}</ZIPCODE></cliente>")
    recs = [
        (1, "retail", good.format(id=1, name="A &amp; B", b="1980-01-02", z="00777")),
        (2, "retail", good.format(id=70000, name="Too Big", b="1980-01-02", z="777")),
        (3, "wholesale", "<cliente><FULL_NAME>x</FULL_NAME><CUSTOMER_ID>3</CUSTOMER_ID></cliente>"),
        (4, "retail", "<cliente><FULL_NAME>No Id</FULL_NAME><ZIPCODE>777</ZIPCODE></cliente>"),
        (5, "retail", good.format(id=5, name="Bad Zip", b="2/3/1970", z="n/a")),
        (6, "retail", good.format(id=6, name="Unknown Zip", b="2/3/1970", z="99999")),
        (7, "retail", good.format(id=7, name="Twin", b="2/3/1970", z="777")),
        (8, "wholesale", good.format(id=7, name="Twin", b="2/3/1970", z="777")),
        (9, "retail", good.format(id=9, name="Day First", b="\n 25/6/1991 ", z="777")),
        (10, "retail", good.format(id=10, name="Odd Date", b="June 1", z="777")),
        (11, "retail", "<cliente><CUSTOMER_ID>11</CUSTOMER_ID><cliente>"),
        (12, "retail", good.format(id=12, name="L" * 51, b="1980-01-02", z="777")),
        (13, "retail", "<cliente><customer_id>13</customer_id></cliente>"),
        (14, "retail", "<cliente>\n  <CUSTOMER_ID> 14 </CUSTOMER_ID>\n</cliente>"),
    ]
    records = spark.createDataFrame(recs, "record_id bigint, feed string, record string")
    regions = spark.createDataFrame([(777, "R", "S", "C")],
                                    "zip_code int, region string, state string, city string")
    valid = {r.record_id: r.valid for r in
             dims.validate_customer_records(spark, records).select("record_id", "valid").collect()}
    assert [k for k, v in sorted(valid.items()) if not v] == [2, 3, 5, 11, 13]
    dim, rejects = dims.customer_load(spark, records, regions)
    got = {r.customer_id: r for r in dim.collect()}
    assert sorted(got) == [1, 9]
    assert got[1].customer_name == "A & B" and got[1].zip_code == 777
    assert got[9].birth_date == datetime.date(1991, 6, 25)
    assert dim.count() + rejects.count() == records.count()


def test_region_and_product_keys(spark):
    zips = spark.createDataFrame([("00777 ", " R ", "S  ", "C"), ("777", "R", "S", "D")],
                                 "zip_code string, region string, state string, city string")
    try:
        dims.region_dimension(zips)
        raise AssertionError("a repeated ZIP must fail the load")
    except ConstraintViolation:
        pass
    bev = spark.createDataFrame([("007  ", "Cola ", "3 Liter"), ("7", "Other", "crate")],
                                "product_code string, product_name string, package string")
    try:
        dims.product_dimension(bev)
        raise AssertionError("a repeated product code must fail the load")
    except ConstraintViolation:
        pass


def test_stock_load_on_odd_feed(spark):
    base = data_dir("odd")
    feed = read_raw(spark, base, "stock_feed")
    checked = dims.stock_checked(feed, read_raw(spark, base, "beverages"))
    table, rejects = dims.stock_table(checked), dims.stock_rejects(checked)
    n = table.count()
    assert n + rejects.count() == feed.count()
    ids = sorted(r.stock_id for r in table.select("stock_id").collect())
    assert ids == list(range(1, n + 1))


def test_calendar_flags(spark):
    hol = spark.createDataFrame([("29-Feb", "Leap Day  "), ("1-jan", "New Year")],
                                "day_month string, holiday string")
    cal = dims.calendar(spark, hol, datetime.date(2007, 12, 30), datetime.date(2008, 3, 2))
    rows = {r.date: r for r in cal.collect()}
    assert len(rows) == 64 and rows[datetime.date(2007, 12, 30)].date_id == 1
    leap = rows[datetime.date(2008, 2, 29)]
    assert leap.is_holiday and leap.holiday_name == "Leap Day" and not leap.is_business_day
    ny = rows[datetime.date(2008, 1, 1)]
    assert ny.day_of_week == 2 and ny.day_name == "Tuesday" and ny.month_name == "January"
    assert rows[datetime.date(2008, 1, 2)].is_business_day
    assert rows[datetime.date(2008, 3, 1)].semester == 1 and rows[datetime.date(2008, 3, 1)].quarter == 1


def test_region_rows_are_loaded_or_rejected(spark):
    # Made-up ZIP codes: many leading zeros, letters, none, and one beyond any number.
    codes = ["0000000777", "x7", " ", None, "9" * 25]
    feed = spark.createDataFrame([(c, "r", "s", "t") for c in codes], "zip_code string, region string, state string, city string")
    assert [r.zip_code for r in dims.region_dimension(feed).collect()] == [777]
    assert dims.region_rejects(feed).where("reason IS NOT NULL").count() == 4
