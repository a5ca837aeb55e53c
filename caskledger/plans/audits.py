"""Audits of invoices and stock: double billing, missing numbers, restated months, market baskets
and stock levels."""

from __future__ import annotations

import datetime
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caskledger.operators.broadcast import broadcast_if_small
from caskledger.operators.carry import carry_forward
from caskledger.plans.dimensions import CALENDAR_END, CALENDAR_START, accepted_stock_rows
from caskledger.plans.settlement import Settlement, settled_tables
from caskledger.session import scratch_path
from caskledger.sources.sinks import TableSet
from caskledger.sources.tables import read_raw


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back."""
    tables = TableSet(df.sparkSession, scratch_path(df.sparkSession, f"{name}-{uuid.uuid4().hex}"))
    tables.write("only", name, df)
    return tables.read("only", name)


# ------------------------------------------------------------------ baskets
def pair_counts(baskets: DataFrame, basket: str, item: str, part: int = 1000) -> DataFrame:
    """How many baskets hold each pair of items (item_a < item_b).

    ``baskets`` has distinct (basket, item) rows.  They are dealt by basket once, and a basket makes
    its pairs where it lies.  One of more than ``part`` items is dealt again, in parts of up to
    ``part`` first items, so that it spreads over tasks.  Pairs are counted before the shuffle.
    """
    held = baskets.groupBy(basket).agg(F.collect_list(item).alias("_items"))
    firsts = held.where(F.size("_items").between(2, part)).select("_items", F.explode("_items").alias("item_a"))
    near = firsts.select("item_a", F.explode(F.filter("_items", lambda x: x > F.col("item_a"))).alias("item_b"))

    parted = held.where(F.size("_items") > part).select(
        basket, F.expr(f"(size(_items) - 1) DIV {part} + 1").alias("_parts"), F.explode("_items").alias(item))
    first = parted.select(basket, F.col(item).alias("item_a"), F.pmod(F.xxhash64(item), F.col("_parts")).alias("_part"))
    second = parted.select(basket, F.col(item).alias("item_b"), F.explode(F.expr("sequence(0L, _parts - 1)")).alias("_part"))
    spread = first.join(second, [basket, "_part"]).where("item_a < item_b").select("item_a", "item_b")
    return near.unionByName(spread).groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("baskets"))


def products_bought_together(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often two products are on the same settled invoice, and how far that exceeds chance.

    Only lines with a quantity above 0 put a product in the basket.  ``lift`` is 1 where two products
    meet as often as they would by chance.
    """
    invoices, lines = settled_tables(spark, base_dir)
    # Dealt by invoice before copies go, so that counts and pairs share this shuffle.
    held = (lines.where("quantity > 0 AND invoice_id IS NOT NULL AND product_id IS NOT NULL")
            .select("invoice_id", "product_id").repartition("invoice_id").distinct())
    alone = held.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    a, b = alone.toDF("product_a", "baskets_a"), alone.toDF("product_b", "baskets_b")
    pairs = pair_counts(held, "invoice_id", "product_id").toDF("product_a", "product_b", "baskets")
    lift = F.col("baskets").cast("double") * F.lit(invoices.count()) / (F.col("baskets_a").cast("double") * F.col("baskets_b"))
    return pairs.join(a, "product_a").join(b, "product_b").select(
        "product_a", "product_b", "baskets", "baskets_a", "baskets_b", lift.alias("lift"))


# ------------------------------------------------------------ double billing
def suspected_double_invoices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Settled invoices that repeat an earlier number's customer, date and complete lines.

    Each invoice gets a digest of its lines that does not depend on their order.  Invoices that
    agree in it are then compared line by line with the lowest number among them; only these
    few invoices' lines are fetched.
    """
    invoices, rows = settled_tables(spark, base_dir)
    # Sums of 32-bit hashes count copies and can't overflow; three of them tell 2**96 sets of lines apart.
    digests = rows.groupBy("invoice_id").agg(F.count(F.lit(1)).alias("lines"), *[
        F.sum(F.xxhash64(F.lit(i), "product_id", "quantity").bitwiseAND(F.lit(0xFFFFFFFF))).alias(f"digest{i}") for i in range(3)])
    key = ["customer_id", "invoice_date", "lines", "digest0", "digest1", "digest2"]
    alike = (invoices.select("invoice_id", "customer_id", "invoice_date").join(digests, "invoice_id")
             .withColumn("first_invoice_id", F.min("invoice_id").over(Window.partitionBy(*key))).where("invoice_id > first_invoice_id"))
    repeats = written(alike.select("invoice_id", "first_invoice_id", "lines"), "repeats")

    some = repeats.select("invoice_id").union(repeats.select("first_invoice_id")).distinct()
    lines = (rows.join(broadcast_if_small(some) or some, "invoice_id", "left_semi")
             .groupBy("invoice_id", "product_id", "quantity").agg(F.count(F.lit(1)).alias("copies")))
    theirs = lines.toDF("of", "p", "q", "c")
    same = ((F.col("first_invoice_id") == F.col("of")) & F.col("product_id").eqNullSafe(F.col("p"))
            & F.col("quantity").eqNullSafe(F.col("q")) & (F.col("copies") == F.col("c")))
    confirmed = written(repeats.join(lines, "invoice_id").join(theirs, same).groupBy("invoice_id", "first_invoice_id", "lines")
                        .agg(F.sum("copies").alias("found")).where("found = lines").drop("found"), "doubles")
    return invoices.join(broadcast_if_small(confirmed) or confirmed, "invoice_id").select(
        "invoice_id", "first_invoice_id", "customer_id", "invoice_date", "lines", "total_amount")


# ------------------------------------------------------------ missing numbers
def number_gaps(used: DataFrame, named: DataFrame, number: str, width: int = 100_000) -> DataFrame:
    """Runs of missing numbers between the lowest and the highest one in ``used``, with the rows of
    ``named`` that name a missing number.

    Each number looks back to the one in use before it, in blocks of ``width`` numbers; only the
    highest of each block is handed on to later blocks, so no task sorts all numbers.
    """
    rows = (used.select(number, F.lit(True).alias("_used"), F.lit(0).cast("long").alias("_rows"))
            .unionByName(named.select(number, F.lit(False).alias("_used"), F.lit(1).cast("long").alias("_rows")))
            .where(F.col(number).isNotNull()).groupBy(number).agg(F.max("_used").alias("_used"), F.sum("_rows").alias("_rows"))
            .withColumn("_block", F.floor(F.col(number) / width)))
    in_use = F.when(F.col("_used"), F.col(number))
    before = (Window.unboundedPreceding, -1)
    ends = rows.groupBy("_block").agg(F.max(in_use).alias("_high")).select(
        "_block", F.last("_high", ignorenulls=True).over(Window.orderBy("_block").rowsBetween(*before)).alias("_before"))
    inside = Window.partitionBy("_block").orderBy(number).rowsBetween(*before)
    placed = rows.join(ends, "_block").select(
        in_use.alias("_next"), F.when(~F.col("_used"), F.col("_rows")).alias("_rows"),
        F.coalesce(F.last(in_use, ignorenulls=True).over(inside), "_before").alias("_last"))
    # One number in use follows each other one, except the highest.
    return (placed.where(F.col("_next").isNull() | (F.col("_next") > F.col("_last") + 1)).groupBy("_last")
            .agg(F.max("_next").alias("_next"), F.coalesce(F.sum("_rows"), F.lit(0)).alias("line_rows"))
            .where(F.col("_last").isNotNull() & F.col("_next").isNotNull())
            .select((F.col("_last") + 1).alias("first_missing"), (F.col("_next") - 1).alias("last_missing"),
                    (F.col("_next") - F.col("_last") - 1).alias("missing_numbers"), "line_rows"))


def invoice_number_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every range of invoice numbers without a header, and how many lines name one of them."""
    return number_gaps(read_raw(spark, base_dir, "invoices"), read_raw(spark, base_dir, "invoice_lines"), "invoice_id")


# ------------------------------------------------------------ restated months
def revenue_restatements(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each month's revenue by the month in which its invoices arrived, and what was known by then."""
    s = Settlement.from_tables(spark, base_dir).settled_arrivals
    months = s.groupBy(
        F.year("invoice_date").alias("year"), F.month("invoice_date").alias("month"),
        F.year("received_at").alias("received_year"), F.month("received_at").alias("received_month")).agg(
        F.count(F.lit(1)).alias("invoices"), F.sum("total_amount").alias("total_amount"))
    month = Window.partitionBy("year", "month")
    known = F.sum("total_amount").over(month.orderBy("received_year", "received_month"))
    total = F.sum("total_amount").over(month)
    return months.withColumn("known_total", known).withColumn(
        "known_share", F.when(total != 0, F.col("known_total") / total))


# ------------------------------------------------------------ stock levels
def stock_levels(readings: DataFrame, start: datetime.date, end: datetime.date) -> DataFrame:
    """Each product's stock at the end of every day from ``start`` to ``end``.

    ``readings`` (product_id, stock_time, quantity) are levels.  The last one of a day holds until
    the next; of several at the same time the lowest counts.  Days before a product's first reading
    are left out.
    """
    last = F.max(F.struct("stock_time", (-F.col("quantity")).alias("low"))).alias("reading")
    daily = (readings.groupBy("product_id", F.to_date("stock_time").alias("day")).agg(last)
             .where(F.col("day") <= F.lit(end)))
    span = F.sequence(F.greatest(F.min("day"), F.lit(start)), F.lit(end))
    days = daily.groupBy("product_id").agg(span.alias("days")).select("product_id", F.explode("days").alias("day"))
    every = days.join(daily, ["product_id", "day"], "full")
    return (carry_forward(every, "product_id", "day", "reading").where(F.col("day") >= F.lit(start))
            .select("product_id", "day", (-F.col("reading.low")).alias("level"), F.col("reading.stock_time").alias("read_at")))


def stock_balance(spark: SparkSession, base_dir: str, start: datetime.date = CALENDAR_START,
                  end: datetime.date = CALENDAR_END) -> DataFrame:
    """The stock level of every product at the end of every day."""
    return stock_levels(accepted_stock_rows(spark, base_dir), start, end)
