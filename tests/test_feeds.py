"""Text feeds and XML documents round-trip through their delivered formats."""

from __future__ import annotations

import tempfile

import pytest
from conftest import data_dir
from frames import diff_frames
from pyspark.sql import functions as F

from caskledger.plans import dimensions as dims
from caskledger.sources.feeds import (FEED_FORMATS, read_customer_documents, read_delimited,
                                      write_customer_documents, write_delimited)
from caskledger.sources.tables import read_raw


@pytest.mark.parametrize("feed", sorted(FEED_FORMATS))
def test_text_feed_round_trip(spark, feed):
    src = read_raw(spark, data_dir("odd"), feed)
    folder = tempfile.mkdtemp(prefix=f"feed-{feed}-") + "/out"
    write_delimited(src, folder, feed)
    back = read_delimited(spark, folder, feed)
    # An empty text field comes back as null, as the loads expect.
    norm = src.select([F.when(F.col(c) != "", F.col(c)).alias(c) if t == "string" else F.col(c)
                       for c, t in src.dtypes])
    assert diff_frames(back.toPandas(), norm.toPandas()) is None


def test_employee_feed_is_windows_1252(spark):
    folder = tempfile.mkdtemp(prefix="emp-")
    path = f"{folder}/employees.csv"
    # Invented rows, written the way the source system writes them.
    text = ("EMPLOYEE_ID;FULL_NAME;CATEGORY;EMPLOYMENT_DATE;BIRTH_DATE;EDUCATION_LEVEL;GENDER\r\n"
            "1;Muñoz Peña;;3/4/2011;1/1/1980;University;Female\r\n")
    with open(path, "wb") as f:
        f.write(text.encode("cp1252"))
    rows = read_delimited(spark, path, "employee_feed").collect()
    assert rows[0].full_name == "Muñoz Peña" and rows[0].category is None
    assert rows[0].gender == "Female"


def test_surplus_fields_are_rejected_not_cut(spark):
    path = tempfile.mkdtemp(prefix="emp-") + "/employees.csv"
    # Invented rows; the second has two fields too many.
    with open(path, "wb") as f:
        f.write(b"EMPLOYEE_ID;FULL_NAME;CATEGORY;EMPLOYMENT_DATE;BIRTH_DATE;EDUCATION_LEVEL;GENDER\r\n"
                b"1;Ana;Seller;3/4/2011;1/1/1980;University;Female\r\n"
                b"2;Eva;Seller;3/4/2011;1/1/1980;University;Female;moved;in May\r\n"
                b"3;Leo;Seller;3/4/2011;1/1/1980;University\r\n")
    feed = read_delimited(spark, path, "employee_feed")
    assert [r.gender for r in feed.select("gender").collect()] == ["Female", "Female;moved;in May", None]
    loaded, rejected = dims.employee_load(feed)
    assert 2 not in {r.employee_id for r in loaded.collect()}
    assert ("2", "too many fields") in {(r.employee_id, r.reason) for r in rejected.collect()}


def test_customer_documents_round_trip(spark):
    base = data_dir("sf0.1")
    parsed = dims.validate_customer_records(spark, read_raw(spark, base, "customer_xml"))
    good = parsed.where("valid").select("feed", *[F.col(f"_x.{c}").alias(c) for c in
                                                  ("CUSTOMER_ID", "FULL_NAME", "BIRTH_DATE",
                                                   "CITY", "STATE", "ZIPCODE")])
    folder = tempfile.mkdtemp(prefix="xml-")
    paths = write_customer_documents(good, folder)
    back = read_customer_documents(spark, paths)
    assert len(back.where("valid").collect()) == good.count()
    regions = dims.region_dimension(read_raw(spark, base, "zip_areas"), check_key=False)
    from_docs, _ = dims.customer_load_parsed(back, regions)
    from_table, _ = dims.customer_load(spark, read_raw(spark, base, "customer_xml"), regions)
    assert diff_frames(from_docs.toPandas(), from_table.toPandas()) is None


def test_surplus_fields_of_quoted_lines_stay(spark):
    path = tempfile.mkdtemp(prefix="days-") + "/holidays.csv"
    # Invented rows; the second has a field too many, the third a comma inside quotes.
    with open(path, "w") as f:
        f.write('"DATE","HOLIDAY"\n"2008-01-01","New Year"\n"2008-05-01","Labour Day","moved"\n"2008-12-25","Christmas, first day"\n')
    last = read_delimited(spark, path, "holiday_list").columns[-1]
    assert [r[last] for r in read_delimited(spark, path, "holiday_list").collect()] == [
        "New Year", '"Labour Day","moved"', "Christmas, first day"]


def test_unclosed_record_takes_no_neighbour_along(spark, tmp_path):
    # Invented customers; the second and the last are never closed.
    def record(i, end="</cliente>"):
        return (f"<cliente><CUSTOMER_ID>{i}</CUSTOMER_ID><FULL_NAME>Name {i}</FULL_NAME><BIRTH_DATE>1980-01-0{i}</BIRTH_DATE>"
                f"<CITY>Salta</CITY><STATE>Salta</STATE><ZIPCODE>4400</ZIPCODE>{end}")

    text = "\n".join(["<clientesMinoristas>", record(1), record(2, ""), record(3), record(4), record(5, ""), "</clientesMinoristas>"])
    (tmp_path / "retail.xml").write_text(text)
    found = read_customer_documents(spark, {"retail": str(tmp_path / "retail.xml")})
    assert [(r.valid, f"Name {i}" in r.record) for i, r in enumerate(found.orderBy("record_id").collect(), 1)] == [
        (True, True), (False, True), (True, True), (True, True), (False, True)]
    stored = [(r.record_id, r.feed, r.record) for r in found.collect()]
    regions = spark.createDataFrame([(4400,)], "zip_code int")
    counts = [[t.count() for t in load] for load in (
        dims.customer_load_parsed(found, regions),
        dims.customer_load(spark, spark.createDataFrame(stored, "record_id long, feed string, record string"), regions))]
    assert counts == [[3, 2], [3, 2]]
