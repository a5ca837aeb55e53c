"""Figures for decisions on sales, discounts, prices and stock.

Sales are summed by customer and month, by product and day or by price before anything else is
joined to them, so that later steps work on small tables, whatever the number of invoices.
"""

from __future__ import annotations

import datetime
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caskledger.operators.joins import join_interval
from caskledger.plans.dimensions import accepted_stock_rows, lookup_join
from caskledger.plans.reports import customer_regions
from caskledger.plans.settlement import Settlement
from caskledger.session import scratch_path

TIME = {"all": [], "year": ["year"], "quarter": ["year", "quarter"], "month": ["year", "quarter", "month"]}
PLACE = {"all": [], "region": ["region"], "state": ["region", "state"], "city": ["region", "state", "city"]}
TYPE = {"all": [], "type": ["customer_type"]}


# ------------------------------------------------------------------ sales cube
def _levels(name: str, levels: dict[str, list[str]]) -> Column:
    """A row for each of the ``levels``, with the columns that it keeps; the others are null."""
    columns = max(levels.values(), key=len)
    return F.inline(F.array(*(F.struct(F.lit(level).alias(f"{name}_level"), *(
        F.when(F.lit(c in kept), F.col(c)).alias(f"{c}_") for c in columns)) for level, kept in levels.items())))


def _at_levels(df: DataFrame, name: str, levels: dict[str, list[str]]) -> DataFrame:
    columns = max(levels.values(), key=len)
    return df.select("*", _levels(name, levels)).drop(*columns).withColumnsRenamed({f"{c}_": c for c in columns})


def sales_cube(spark: SparkSession, base_dir: str) -> DataFrame:
    """Settled invoices, their customers and totals at every level of time, place and customer type.

    A customer has one place and one type.  So each customer is first brought down to one row for each
    span of time, and after that customers are counted like rows.  Invoices of unknown customers are
    groups of their own with null columns; the level columns tell them from subtotals.
    """
    sums = [F.sum(c).alias(c) for c in ("invoices", "total_amount")]
    date = F.col("invoice_date")
    months = Settlement.from_tables(spark, base_dir).settled.groupBy(
        "customer_id", F.year(date).alias("year"), F.quarter(date).alias("quarter"), F.month(date).alias("month")).agg(
        F.count(F.lit(1)).alias("invoices"), F.sum("total_amount").alias("total_amount"))
    spans = _at_levels(months, "time", TIME).groupBy("customer_id", "time_level", *TIME["month"]).agg(*sums)
    customers = customer_regions(spark, base_dir).select("customer_id", *PLACE["city"], "customer_type")
    placed = _at_levels(_at_levels(lookup_join(spans, customers, "customer_id"), "place", PLACE), "type", TYPE)
    keys = ["time_level", "place_level", "type_level", *TIME["month"], *PLACE["city"], "customer_type"]
    return placed.groupBy(*keys).agg(F.count("customer_id").alias("customers"), *sums).select(
        *keys, "invoices", "customers", "total_amount")


# ------------------------------------------------------------------- discounts
def discount_rule_value(spark: SparkSession, base_dir: str) -> DataFrame:
    """The revenue that withdrawing each discount rule would gain.

    Where another rule would take its place, only the difference between both counts.
    """
    st = Settlement.from_tables(spark, base_dir)
    rules = st.rules.select("discount_id", "percent")
    chosen = st.settled.where("discount_id IS NOT NULL").select("invoice_id", "invoice_date", "gross_amount", "discount_id")
    others = st.rules.where("percent IS NOT NULL").select(
        F.col("discount_id").alias("rule_id"), "start_date", "end_date", F.col("percent").alias("instead"), "min_amount")
    able = (F.col("gross_amount") >= F.col("min_amount")) & (F.col("rule_id") != F.col("discount_id"))
    replaced = (join_interval(chosen, others, "invoice_date", "start_date", "end_date", extra=able, how="left",
                              days=st.days, small=st.rules_small)
                .groupBy("invoice_id", "discount_id", "gross_amount").agg(F.max("instead").alias("instead"))
                .groupBy("discount_id", "instead").agg(F.count(F.lit(1)).alias("n"), F.sum("gross_amount").alias("gross")))
    gain = F.col("gross") * (F.col("percent") - F.coalesce("instead", F.lit(0.0))) / 100
    return rules.join(replaced, "discount_id", "left").groupBy("discount_id").agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("invoices"),
        F.coalesce(F.sum(F.when(F.col("instead").isNotNull(), F.col("n"))), F.lit(0)).alias("replaced"),
        F.coalesce(F.sum(gain), F.lit(0.0)).alias("cost"))


# ---------------------------------------------------------------------- prices
def price_change_effect(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quantity sold per day at each price of a product and at the price before.

    Prices count for the days between the first and the last settled invoice only.
    """
    st = Settlement.from_tables(spark, base_dir, with_rules=False)
    path = scratch_path(spark, f"sold-by-price-{uuid.uuid4().hex}")
    (st.kept_priced_groups.groupBy("product_id", "effective_date")
     .agg(F.sum("qty").alias("quantity"), F.min("invoice_date").alias("low"), F.max("invoice_date").alias("high")).write.parquet(path))
    sold = spark.read.parquet(path)
    span = sold.agg(F.min("low").alias("low"), F.max("high").alias("high")).first()
    low, high = (F.lit(day).cast("date") for day in span)
    last = F.least(F.coalesce(F.date_sub("valid_to", 1), high), high)
    periods = (st.price_sums.withColumn("days", F.datediff(last, F.greatest("effective_date", low)) + 1).where("days > 0")
               .join(sold.select("product_id", "effective_date", "quantity"), ["product_id", "effective_date"], "left")
               .withColumn("quantity", F.coalesce("quantity", F.lit(0)))
               .withColumn("per_day", F.col("quantity") / F.col("days")))
    before = Window.partitionBy("product_id").orderBy("effective_date")
    return periods.select(
        "product_id", "effective_date", F.col("price_sum").alias("price"), F.lag("price_sum").over(before).alias("previous_price"),
        "days", "quantity", "per_day", F.lag("per_day").over(before).alias("previous_per_day")).where("previous_per_day IS NOT NULL")


# ----------------------------------------------------------------------- stock
def explain_stock(readings: DataFrame, sales: DataFrame) -> DataFrame:
    """What came in or went missing between the stock counts of each product.

    ``readings`` (product_id, stock_time, quantity) are levels; the last one of a day is its count, of
    several at that time the lowest.  ``sales`` are (product_id, day, sold), one row for each day.
    """
    last = F.max(F.struct("stock_time", (-F.col("quantity")).alias("low"))).alias("last")
    counts = readings.groupBy("product_id", F.to_date("stock_time").alias("day")).agg(last).select(
        "product_id", "day", (-F.col("last.low")).alias("level"))
    days = Window.partitionBy("product_id").orderBy("day")
    so_far = F.coalesce(F.sum("sold").over(days.rowsBetween(Window.unboundedPreceding, 0)), F.lit(0))
    counted = counts.join(sales, ["product_id", "day"], "full").withColumn("so_far", so_far).where("level IS NOT NULL")
    return (counted.select("product_id", "day", "level", F.lag("day").over(days).alias("previous_day"), F.lag("level").over(days).alias("previous_level"),
                           (F.col("so_far") - F.lag("so_far").over(days)).alias("sold"))
            .where("previous_day IS NOT NULL")
            .withColumn("unexplained", F.col("level") - F.col("previous_level") + F.col("sold")))


def stock_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stock counts held against the sales between them."""
    groups = Settlement.from_tables(spark, base_dir, with_rules=False).kept_priced_groups
    sales = groups.groupBy("product_id", F.col("invoice_date").alias("day")).agg(F.sum("qty").alias("sold"))
    return explain_stock(accepted_stock_rows(spark, base_dir), sales)


# -------------------------------------------------------------------- forecast
def forecast_sales(sales: DataFrame, first_month: datetime.date) -> DataFrame:
    """Forecast each product's quantity in the twelve months from ``first_month`` on.

    ``sales`` are (product_id, month, quantity), one row for each month.  A product is expected to sell
    what it sold in the twelve months before, dealt over the year as all products together were: single
    products sell too unevenly to tell seasons from chance.  Later sales only give ``actual``.
    """
    first = F.lit(first_month)
    past = sales.where(F.col("month") < first)
    year = F.when(F.col("month") >= F.add_months(first, -12), F.col("quantity")).otherwise(0)
    months = F.explode(F.sequence(first, F.add_months(first, 11), F.expr("interval 1 month"))).alias("month")
    products = past.groupBy("product_id").agg(F.sum(year).alias("year")).select("product_id", "year", months)
    seasons = (past.groupBy(F.month("month").alias("season")).agg(F.sum(year).alias("sold"))
               .withColumn("share", F.try_divide("sold", F.sum("sold").over(Window.partitionBy(F.lit(0))))))
    return (products.join(F.broadcast(seasons), F.month("month") == F.col("season"), "left")
            .join(sales, ["product_id", "month"], "left")
            .select("product_id", "month", (F.coalesce("year", F.lit(0)) * F.coalesce("share", F.lit(0.0))).alias("forecast"),
                    F.coalesce("quantity", F.lit(0)).alias("actual")))


def forecast_demand(spark: SparkSession, base_dir: str, first_month: datetime.date = datetime.date(2009, 1, 1)) -> DataFrame:
    """Forecast quantities of every product for a year, beside what was sold."""
    groups = Settlement.from_tables(spark, base_dir, with_rules=False).kept_priced_groups
    month = F.trunc("invoice_date", "month").alias("month")
    return forecast_sales(groups.groupBy("product_id", month).agg(F.coalesce(F.sum("qty"), F.lit(0)).alias("quantity")), first_month)
