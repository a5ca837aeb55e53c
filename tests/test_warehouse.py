"""Warehouse build: reruns, restarts after a stop, incremental merges, streams."""

from __future__ import annotations

import datetime
import tempfile

import pytest
from conftest import data_dir
from frames import diff_frames
from pyspark.sql import functions as F

from caskledger import streaming
from caskledger.operators.checks import ConstraintViolation
from caskledger.plans import dimensions
from caskledger.plans.settlement import Settlement
from caskledger.sources.sinks import TableSet
from caskledger.sources.tables import read_raw


@pytest.fixture(scope="module")
def small():
    return data_dir("sf0.001")


def counts(df):
    return {r.table_name: r.row_count for r in df.collect()}


def test_stream_restart_does_not_count_twice(spark, small):
    root = tempfile.mkdtemp(prefix="stream-test-")
    first = streaming.stream_invoice_intake(spark, small, root=root).toPandas()
    second = streaming.stream_invoice_intake(spark, small, root=root).toPandas()
    assert diff_frames(second, first) is None
    assert int(first.header_rows.sum()) == spark.read.parquet(f"{small}/invoices.parquet").count()


def test_stream_settlement_equals_batch(spark):
    base = data_dir("odd")
    got = streaming.stream_settle_invoices(spark, base).toPandas()
    want = Settlement.from_tables(spark, base).settled.toPandas()
    assert diff_frames(got, want) is None


def test_streams_over_many_out_of_order_batches(spark):
    """Headers and lines arrive in several files, newest headers first and
    many lines after their headers; the final results equal the batch jobs."""
    from pyspark.sql import functions as F

    from caskledger.sources.tables import read_raw

    src = data_dir("sf0.001")
    folder = tempfile.mkdtemp(prefix="arrivals-")
    heads = read_raw(spark, src, "invoices")
    lines = read_raw(spark, src, "invoice_lines")
    cut1, cut2 = datetime.datetime(2006, 6, 1), datetime.datetime(2008, 6, 1)
    for cond in [F.col("received_at") > cut2,
                 (F.col("received_at") > cut1) & (F.col("received_at") <= cut2),
                 F.col("received_at") <= cut1]:
        heads.where(cond).coalesce(1).write.mode("append").parquet(f"{folder}/invoices.parquet")
    bucket = F.pmod(F.xxhash64("invoice_id", "product_id", "quantity"), F.lit(3))
    for b in range(3):
        lines.where(bucket == b).coalesce(1).write.mode("append").parquet(
            f"{folder}/invoice_lines.parquet")
    for t in ("price_history", "discount_rules"):
        read_raw(spark, src, t).write.parquet(f"{folder}/{t}.parquet")
    got = streaming.stream_settle_invoices(spark, folder, batch_bytes=1).toPandas()
    want = Settlement.from_tables(spark, src).settled.toPandas()
    assert diff_frames(got, want) is None
    intake = streaming.stream_invoice_intake(spark, folder, batch_bytes=1).toPandas()
    assert int(intake.header_rows.sum()) == heads.count()
    firsts = heads.groupBy("invoice_id").agg(F.min("received_at").alias("f")).groupBy(
        F.to_date("f").alias("received_day")).count().toPandas()
    merged = intake.merge(firsts, on="received_day", how="left").fillna(0)
    assert (merged.new_invoices == merged["count"]).all()


def test_small_files_are_streamed_together(spark, small, tmp_path):
    from caskledger.sources.tables import read_raw

    heads = read_raw(spark, small, "invoices")
    heads.repartition(6).write.parquet(f"{tmp_path}/invoices.parquet")
    got = streaming.stream_dedupe_invoices(spark, str(tmp_path), root=f"{tmp_path}/run")
    assert got.count() == heads.distinct().count()
    assert [p.name for p in (tmp_path / "run/checkpoints/headers/commits").iterdir() if p.name.isdigit()] == ["0"]


def test_stream_stock_hourly_equals_batch(spark):
    from pyspark.sql import functions as F

    from caskledger.plans.dimensions import accepted_stock_rows

    base = data_dir("odd")
    got = streaming.stream_stock_hourly(spark, base).toPandas()
    want = (accepted_stock_rows(spark, base)
            .groupBy("product_id",
                     F.date_trunc("hour", "stock_time").cast("timestamp_ntz").alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.sum("quantity").cast("bigint").alias("quantity_sum"))).toPandas()
    assert diff_frames(got, want) is None


def files(folder):
    return {str(f): f.stat().st_mtime_ns for f in folder.rglob("*.parquet")}


LOADS = {"dim_region": (dimensions.load_regions, "rejected_regions"), "dim_product": (dimensions.load_products, None),
         "dim_employee": (dimensions.load_employees, "rejected_employees"),
         "dim_customer": (dimensions.load_customers, "rejected_customers"),
         "stock": (dimensions.load_stock, "rejected_stock"), "dim_date": (dimensions.build_calendar, None)}


def test_load_with_repeated_key_is_not_published(spark, tmp_path):
    # Made-up feed: two spellings of one ZIP code.
    rows = [("00777", "r", "s", "c"), ("777", "r", "s", "d"), ("x", "r", "s", "e")]
    spark.createDataFrame(rows, "zip_code string, region string, state string, city string").write.parquet(f"{tmp_path}/zip_areas.parquet")
    with pytest.raises(ConstraintViolation):
        dimensions.load_regions(spark, str(tmp_path), root=f"{tmp_path}/warehouse")
    assert TableSet(spark, f"{tmp_path}/warehouse").live() == {}


def test_publication_takes_the_next_free_number(spark, tmp_path, monkeypatch):
    first, second = TableSet(spark, str(tmp_path)), TableSet(spark, str(tmp_path))
    stale = [second._newest_manifest()]
    first.publish("a", ["x", "y"])
    fresh = TableSet._newest_manifest
    monkeypatch.setattr(second, "_newest_manifest", lambda: stale.pop() if stale else fresh(second))
    second.publish("b", ["y", "z"])
    assert first.live() == {"x": "a", "y": "b", "z": "b"} and first.current() == "b"
