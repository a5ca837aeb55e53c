"""Streaming jobs.  Each function runs its query until all available input is
processed (``availableNow``), then returns the final result as a DataFrame.

Pass ``root`` to keep the checkpoints and outputs in a known folder: a
second call with the same root resumes from the checkpoint instead of
starting over.  Without it a fresh folder in the shared checkpoint location
is used.  ``batch_bytes`` bounds what a micro-batch takes of each input.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caskledger.plans.dimensions import stock_checked
from caskledger.plans.settlement import LINE_COLUMNS
from caskledger.plans.warehouse import IncrementalSettlement
from caskledger.session import scratch_path
from caskledger.sources.tables import RAW_SCHEMAS, read_raw
from caskledger.streaming.io import BATCH_BYTES, UpdateLog, read_stream


def _root(spark: SparkSession, name: str, root: str | None) -> str:
    return root or scratch_path(spark, f"stream-{name}-{uuid.uuid4().hex[:8]}")


def _run(query_builder, checkpoint: str) -> None:
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def stream_invoice_intake(spark: SparkSession, base_dir: str, root: str | None = None,
                          batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Header rows and newly seen invoices per arrival day.

    Two stateful aggregations run on the header stream: rows per arrival
    day, and the earliest arrival per invoice number.  Both emit only the
    groups a batch changed (update mode) into update logs.
    """
    root = _root(spark, "intake", root)
    heads = read_stream(spark, base_dir, "invoices", batch_bytes)
    per_day = heads.groupBy(F.to_date("received_at").alias("received_day")).agg(
        F.count(F.lit(1)).alias("header_rows"))
    days = UpdateLog(spark, f"{root}/days", ["received_day"])
    _run(per_day.writeStream.outputMode("update").foreachBatch(days.write_batch),
         f"{root}/checkpoints/days")
    first = heads.groupBy("invoice_id").agg(F.min("received_at").alias("first_received"))
    firsts = UpdateLog(spark, f"{root}/firsts", ["invoice_id"])
    _run(first.writeStream.outputMode("update").foreachBatch(firsts.write_batch),
         f"{root}/checkpoints/firsts")
    rows = days.current("received_day date, header_rows bigint")
    new = (firsts.current("invoice_id bigint, first_received timestamp_ntz")
           .groupBy(F.to_date("first_received").alias("received_day"))
           .agg(F.count(F.lit(1)).alias("new_invoices")))
    return rows.join(new, "received_day", "left").select(
        "received_day", "header_rows", F.coalesce("new_invoices", F.lit(0)).alias("new_invoices"))


def stream_dedupe_invoices(spark: SparkSession, base_dir: str, root: str | None = None,
                           batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Distinct header rows of the stream, written to a Parquet table.

    ``dropDuplicates`` keeps every row seen in the state store (use the
    RocksDB state store provider for large streams); the file sink and the
    checkpoint together make the output exactly-once.
    """
    root = _root(spark, "dedupe", root)
    cols = [c for c, _ in RAW_SCHEMAS["invoices"]]
    heads = read_stream(spark, base_dir, "invoices", batch_bytes).dropDuplicates(cols)
    _run(heads.writeStream.outputMode("append").format("parquet")
         .option("path", f"{root}/headers"), f"{root}/checkpoints/headers")
    return spark.read.schema(", ".join(f"{c} {t}" for c, t in RAW_SCHEMAS["invoices"])) \
        .parquet(f"{root}/headers")


def stream_stock_hourly(spark: SparkSession, base_dir: str, root: str | None = None,
                        batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Hourly reading counts and quantity per product from the stock stream."""
    root = _root(spark, "stock", root)
    feed = read_stream(spark, base_dir, "stock_feed", batch_bytes)
    good = stock_checked(feed, read_raw(spark, base_dir, "beverages")).where(
        F.col("_reason").isNull())
    # Subtracting keeps the wall clock; truncating would go through the session's time zone.
    past = F.make_dt_interval(mins=F.minute("stock_time"), secs=F.second("stock_time"))
    hourly = good.groupBy("product_id", (F.col("stock_time") - past).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("readings"), F.sum("quantity").cast("bigint").alias("quantity_sum"))
    log = UpdateLog(spark, f"{root}/hourly", ["product_id", "hour_start"])
    _run(hourly.writeStream.outputMode("update").foreachBatch(log.write_batch),
         f"{root}/checkpoints/hourly")
    return log.current("product_id bigint, hour_start timestamp_ntz, readings bigint, "
                       "quantity_sum bigint").select(
        "product_id", F.col("hour_start").cast("timestamp_ntz").alias("hour_start"),
        "readings", "quantity_sum")


def _settle_stream(spark: SparkSession, base_dir: str, root: str, batch_bytes: int) -> IncrementalSettlement:
    header_cols = [c for c, _ in RAW_SCHEMAS["invoices"]]
    heads = read_stream(spark, base_dir, "invoices", batch_bytes).select(
        F.lit("header").alias("kind"), *header_cols,
        F.lit(None).cast("bigint").alias("product_id"), F.lit(None).cast("int").alias("quantity"))
    lines = read_stream(spark, base_dir, "invoice_lines", batch_bytes).select(
        F.lit("line").alias("kind"), "invoice_id",
        *[F.lit(None).cast(t).alias(c) for c, t in RAW_SCHEMAS["invoices"] if c != "invoice_id"],
        "product_id", "quantity")
    events = heads.unionByName(lines)
    inc = IncrementalSettlement(spark, f"{root}/settled",
                                read_raw(spark, base_dir, "price_history"),
                                read_raw(spark, base_dir, "discount_rules"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        h = batch.where(F.col("kind") == "header").select(*header_cols)
        ln = batch.where(F.col("kind") == "line").select(*LINE_COLUMNS)
        inc.apply(batch_id, h, ln)

    _run(events.writeStream.outputMode("append").foreachBatch(merge), f"{root}/checkpoints/events")
    return inc


def stream_settle_invoices(spark: SparkSession, base_dir: str, root: str | None = None,
                           batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Settle invoices as headers and lines arrive, upserting by invoice_id.

    Every micro-batch lands in an inbox and the invoices it touches are
    settled again from all their rows, so lines arriving after their header
    are included; see :class:`IncrementalSettlement`.
    """
    root = _root(spark, "settle", root)
    return _settle_stream(spark, base_dir, root, batch_bytes).settled()


def stream_daily_sales(spark: SparkSession, base_dir: str, root: str | None = None,
                       batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Settled invoices and payable totals per invoice date, kept current by the settle stream."""
    root = _root(spark, "daily", root)
    settled = _settle_stream(spark, base_dir, root, batch_bytes).settled()
    return settled.groupBy("invoice_date").agg(
        F.count(F.lit(1)).alias("invoices"), F.sum("total_amount").alias("total_amount"))
