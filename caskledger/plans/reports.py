"""Sales reports over the settled invoices and their surviving lines.

Every report starts from the same lazily built settlement plan, so Spark
reads each raw table once per report and pushes column pruning into the
scans.  Aggregations are hash aggregations with map-side partial results;
windows run only after an aggregation has reduced a group to a bounded
number of rows (months of one customer, years of one product).
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caskledger.functions.text import digits_to_long, trim_text
from caskledger.operators.sequence import adjacent_dates
from caskledger.operators.topk import top_k_per_group
from caskledger.plans.dimensions import (accepted_stock_rows, calendar, customer_load,
                                         lookup_join, region_dimension)
from caskledger.plans.settlement import Settlement
from caskledger.sources.tables import read_raw


def _settled(spark: SparkSession, base_dir: str) -> DataFrame:
    return Settlement.from_tables(spark, base_dir).settled


def _ym(df: DataFrame, col: str = "invoice_date") -> DataFrame:
    return df.withColumn("year", F.year(col)).withColumn("month", F.month(col))


def customer_regions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loaded customers with type, region, state and city (through the ZIP code)."""
    regions = region_dimension(read_raw(spark, base_dir, "zip_areas"), check_key=False)
    customers, _ = customer_load(spark, read_raw(spark, base_dir, "customer_xml"), regions)
    return lookup_join(customers, regions.select("zip_code", "region", "state", "city"),
                       "zip_code", "left")


def revenue_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    s = _ym(_settled(spark, base_dir))
    return s.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("invoices"), F.sum("gross_amount").alias("gross_amount"),
        (F.sum("gross_amount") - F.sum("total_amount")).alias("discount_given"),
        F.sum("total_amount").alias("total_amount"))


def revenue_by_region_month(spark: SparkSession, base_dir: str) -> DataFrame:
    s = _ym(_settled(spark, base_dir))
    cust = customer_regions(spark, base_dir).select("customer_id", "region", "state")
    j = lookup_join(s, cust, "customer_id", "left")
    return j.groupBy("region", "state", "year", "month").agg(
        F.count(F.lit(1)).alias("invoices"), F.sum("total_amount").alias("total_amount"))


def _kept_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Line groups of settled invoices: qty, line_rows, price_sum, header columns."""
    return Settlement.from_tables(spark, base_dir, with_rules=False).kept_priced_groups


def product_sales_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    g = _ym(_kept_groups(spark, base_dir))
    return g.groupBy("product_id", "year", "month").agg(
        F.sum("line_rows").alias("lines"), F.sum("qty").cast("bigint").alias("quantity"),
        F.sum(F.col("qty") * F.col("price_sum")).alias("revenue"))


def employee_sales_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    s = _settled(spark, base_dir).withColumn("year", F.year("invoice_date"))
    return s.groupBy("employee_id", "year").agg(
        F.count(F.lit(1)).alias("invoices"), F.sum("total_amount").alias("total_amount"))


def customer_type_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    s = _settled(spark, base_dir).withColumn("year", F.year("invoice_date"))
    cust = customer_regions(spark, base_dir).select("customer_id", "customer_type")
    j = lookup_join(s, cust, "customer_id", "left")
    return (j.groupBy("customer_type", "year")
            .agg(F.count(F.lit(1)).alias("invoices"), F.sum("total_amount").alias("total_amount"))
            .withColumn("average_total", F.col("total_amount") / F.col("invoices")))


def top_customers_by_year(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    s = _settled(spark, base_dir).withColumn("year", F.year("invoice_date"))
    per = s.groupBy("year", "customer_id").agg(
        F.count(F.lit(1)).alias("invoices"), F.sum("total_amount").alias("total_amount"))
    top = top_k_per_group(per, ["year"], [F.col("total_amount").desc(), F.col("customer_id").asc()],
                          k, salt_of=["customer_id"])
    return top.select("year", "rank", "customer_id", "invoices", "total_amount")


def top_products_by_revenue(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    g = _kept_groups(spark, base_dir)
    rev = (g.groupBy("product_id").agg(F.sum(F.col("qty") * F.col("price_sum")).alias("revenue"))
           .where(F.col("revenue").isNotNull()))
    order = [F.col("revenue").desc(), F.col("product_id").asc()]
    # orderBy + limit plans a distributed take-ordered: each partition keeps its
    # best k and only those are merged.
    best = rev.orderBy(*order).limit(k)
    ranked = best.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    names = read_raw(spark, base_dir, "beverages").select(
        digits_to_long("product_code").alias("product_id"),
        trim_text("product_name").alias("product_name"))
    return lookup_join(ranked, names, "product_id", "left").select(
        "rank", "product_id", "product_name", "revenue")


def discount_usage_by_rule(spark: SparkSession, base_dir: str) -> DataFrame:
    s = _settled(spark, base_dir).where(F.col("discount_id").isNotNull())
    return s.groupBy("discount_id").agg(
        F.count(F.lit(1)).alias("invoices"), F.sum("gross_amount").alias("gross_amount"),
        F.sum(F.col("gross_amount") - F.col("net_amount")).alias("savings"))


DAY_KINDS = ["holiday", "business_day", "weekend"]


def _day_kind(cal: DataFrame) -> DataFrame:
    kind = (F.when(F.col("is_holiday"), F.lit("holiday"))
            .when(F.col("day_of_week") <= 5, F.lit("business_day"))
            .otherwise(F.lit("weekend")))
    return cal.select("date", kind.alias("day_kind"))


def day_kind_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    cal = _day_kind(calendar(spark, read_raw(spark, base_dir, "holiday_list"), check_key=False))
    s = _settled(spark, base_dir).select("invoice_date", "total_amount")
    sales = (lookup_join(s, cal.withColumnRenamed("date", "invoice_date"), "invoice_date", "inner")
             .groupBy("day_kind").agg(F.count(F.lit(1)).alias("invoices"),
                                      F.sum("total_amount").alias("total_amount")))
    days = cal.groupBy("day_kind").agg(F.count(F.lit(1)).alias("days"))
    kinds = spark.createDataFrame([(k,) for k in DAY_KINDS], "day_kind string")
    out = kinds.join(days, "day_kind", "left").join(sales, "day_kind", "left")
    return out.select(
        "day_kind", F.coalesce("days", F.lit(0)).alias("days"),
        F.coalesce("invoices", F.lit(0)).alias("invoices"),
        F.coalesce("total_amount", F.lit(0.0)).alias("total_amount"),
        (F.coalesce("total_amount", F.lit(0.0)) / F.col("days")).alias("total_per_day"))


def weekday_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    s = _settled(spark, base_dir).withColumn("day_of_week", F.weekday("invoice_date") + 1)
    return s.groupBy("day_of_week").agg(
        F.count(F.lit(1)).alias("invoices"), F.sum("total_amount").alias("total_amount"))


def basket_size_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    kept = Settlement.from_tables(spark, base_dir, with_rules=False).kept
    return (kept.groupBy(F.col("line_rows").cast("bigint").alias("lines"))
            .agg(F.count(F.lit(1)).alias("invoices")))


def customer_purchase_span(spark: SparkSession, base_dir: str) -> DataFrame:
    s = _settled(spark, base_dir)
    return s.groupBy("customer_id").agg(
        F.min("invoice_date").alias("first_date"), F.max("invoice_date").alias("last_date"),
        F.count(F.lit(1)).alias("invoices"), F.sum("total_amount").alias("total_amount"))


def monthly_active_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    s = _ym(_settled(spark, base_dir))
    return s.groupBy("year", "month").agg(F.count_distinct("customer_id").alias("customers"))


def product_yoy_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    g = _kept_groups(spark, base_dir).withColumn("year", F.year("invoice_date"))
    rev = (g.groupBy("product_id", "year")
           .agg(F.sum(F.col("qty") * F.col("price_sum")).alias("revenue"))
           .where(F.col("revenue").isNotNull()))
    w = Window.partitionBy("product_id").orderBy("year")
    prev_year, prev_rev = F.lag("year").over(w), F.lag("revenue").over(w)
    out = rev.withColumn("previous_revenue",
                         F.when(prev_year == F.col("year") - 1, prev_rev))
    growth = F.when(F.col("previous_revenue") != 0,
                    F.col("revenue") / F.col("previous_revenue") - 1)
    return out.withColumn("growth", growth).select(
        "product_id", "year", "revenue", "previous_revenue", "growth")


def customer_running_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    s = _ym(_settled(spark, base_dir))
    m = s.groupBy("customer_id", "year", "month").agg(F.sum("total_amount").alias("month_total"))
    w = (Window.partitionBy("customer_id").orderBy("year", "month")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return m.withColumn("running_total", F.sum("month_total").over(w))


def product_mix_by_region(spark: SparkSession, base_dir: str) -> DataFrame:
    g = _kept_groups(spark, base_dir).where(F.col("qty").isNotNull())
    cust = customer_regions(spark, base_dir).select("customer_id", "region")
    per_customer = g.groupBy("customer_id", "product_id").agg(F.sum("qty").alias("qty"))
    j = lookup_join(per_customer, cust, "customer_id", "left")
    q = j.groupBy("region", "product_id").agg(F.sum("qty").cast("bigint").alias("quantity"))
    total = F.sum("quantity").over(Window.partitionBy("region"))
    return q.withColumn("share", F.when(total != 0, F.col("quantity") / total))


def settlement_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    st = Settlement.from_tables(spark, base_dir)
    head = (st.settled.groupBy(F.year("invoice_date").alias("year"))
            .agg(F.sum("gross_amount").alias("header_gross"),
                 F.sum("total_amount").alias("total_amount")))
    lines = (st.line_prices().join(st.kept.select("invoice_id"), "invoice_id", "left_semi")
             .groupBy(F.year("invoice_date").alias("year"))
             .agg(F.sum("line_amount").alias("line_gross")))
    j = head.join(lines, "year", "left")
    return j.select("year", "header_gross", "line_gross",
                    (F.col("header_gross") - F.col("line_gross")).alias("difference"),
                    "total_amount")


# ------------------------------------------------------------ price and stock
def price_change_log(spark: SparkSession, base_dir: str) -> DataFrame:
    p = read_raw(spark, base_dir, "price_history")
    per_day = p.groupBy("product_id", "effective_date").agg(
        F.count(F.lit(1)).alias("price_rows"), F.min("price").alias("min_price"),
        F.max("price").alias("max_price"))
    dated = adjacent_dates(per_day, "product_id", "effective_date", "previous_date", "prev")
    return dated.select("product_id", "effective_date", "price_rows", "min_price", "max_price",
                        "previous_date",
                        F.datediff("effective_date", "previous_date").alias("days_since_previous"))


def price_list(prices: DataFrame, as_of: datetime.date) -> DataFrame:
    """Price rows in force on ``as_of``: each product's latest date on or before it."""
    p = prices.where(F.col("effective_date") <= F.lit(as_of))
    latest = p.groupBy("product_id").agg(F.max("effective_date").alias("effective_date"))
    return (p.join(latest, ["product_id", "effective_date"], "left_semi")
            .select("product_id", "effective_date", "price_id", "price"))


def price_list_as_of(spark: SparkSession, base_dir: str,
                     as_of: datetime.date = datetime.date(2008, 1, 1)) -> DataFrame:
    return price_list(read_raw(spark, base_dir, "price_history"), as_of)


def stock_daily_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    s = accepted_stock_rows(spark, base_dir)
    return s.groupBy("product_id", F.to_date("stock_time").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"), F.sum("quantity").cast("bigint").alias("quantity_sum"),
        F.min("quantity").alias("min_quantity"), F.max("quantity").alias("max_quantity"))


def stock_repeated_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    f = read_raw(spark, base_dir, "stock_feed")
    return (f.groupBy("product_code", "stock_time", "quantity")
            .agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1))


def late_invoice_report(spark: SparkSession, base_dir: str, threshold_days: int = 7) -> DataFrame:
    h = read_raw(spark, base_dir, "invoices").distinct()
    delay = F.datediff(F.to_date("received_at"), F.col("invoice_date"))
    return (h.where(F.col("invoice_date").isNotNull())
            .select("invoice_id", "invoice_date", "received_at", delay.alias("delay_days"))
            .where(F.col("delay_days") > threshold_days))


def line_quantity_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    q = F.col("quantity")
    lines = read_raw(spark, base_dir, "invoice_lines")
    agg = lines.agg(
        F.count_if(q.isNull()).alias("n_null"), F.count_if(q == 0).alias("n_zero"),
        F.count_if(q < 0).alias("n_neg"), F.count_if(q > 0).alias("n_pos"),
        F.sum(F.when(q < 0, q)).alias("s_neg"), F.sum(F.when(q > 0, q)).alias("s_pos"))
    return agg.selectExpr(
        "stack(4, 'null', n_null, CAST(NULL AS BIGINT), "
        "'zero', n_zero, CAST(CASE WHEN n_zero > 0 THEN 0 END AS BIGINT), "
        "'negative', n_neg, CAST(s_neg AS BIGINT), 'positive', n_pos, CAST(s_pos AS BIGINT)) "
        "as (kind, lines, quantity_sum)")
