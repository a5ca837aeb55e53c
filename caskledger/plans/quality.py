"""Data quality checks on the raw feeds: keys, references, nulls, lengths, rules.

Each check returns the violating rows or counts as a DataFrame so it can be
written to a report table; none of them stops a job by itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caskledger.functions.text import trim_text
from caskledger.operators.broadcast import DEFAULT_BROADCAST_ROWS, fits_broadcast
from caskledger.operators.checks import null_counts, orphan_rows
from caskledger.operators.dedupe import exact_distinct
from caskledger.plans.dimensions import (EMPLOYEE_LIMITS, catalogue_ids, customer_load,
                                         employee_load, region_dimension)
from caskledger.sources.tables import RAW_SCHEMAS, read_raw


def invoice_key_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Invoice numbers on more than one header row, and how many differ."""
    h = read_raw(spark, base_dir, "invoices")
    others = [c for c, _ in RAW_SCHEMAS["invoices"] if c != "invoice_id"]
    return (h.groupBy("invoice_id")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_distinct(F.struct(*others)).alias("distinct_rows"))
            .where(F.col("rows") > 1))


def line_invoice_orphans(spark: SparkSession, base_dir: str) -> DataFrame:
    lines = read_raw(spark, base_dir, "invoice_lines")
    heads = read_raw(spark, base_dir, "invoices").select("invoice_id")
    return orphan_rows(lines, heads, ["invoice_id"])


def line_product_orphans(spark: SparkSession, base_dir: str) -> DataFrame:
    lines = read_raw(spark, base_dir, "invoice_lines")
    per_product = lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("lines"))
    return orphan_rows(per_product, catalogue_ids(read_raw(spark, base_dir, "beverages")),
                       ["product_id"])


def _orphan_ids(heads: DataFrame, key: str, parent: DataFrame) -> DataFrame:
    per = (heads.where(F.col(key).isNotNull()).groupBy(key)
           .agg(F.count_distinct("invoice_id").alias("invoices")))
    return orphan_rows(per, parent, [key])


def invoice_customer_orphans(spark: SparkSession, base_dir: str) -> DataFrame:
    regions = region_dimension(read_raw(spark, base_dir, "zip_areas"), check_key=False)
    customers, _ = customer_load(spark, read_raw(spark, base_dir, "customer_xml"), regions)
    heads = read_raw(spark, base_dir, "invoices")
    return _orphan_ids(heads, "customer_id", customers.select("customer_id"))


def invoice_employee_orphans(spark: SparkSession, base_dir: str) -> DataFrame:
    employees, _ = employee_load(read_raw(spark, base_dir, "employee_feed"))
    heads = read_raw(spark, base_dir, "invoices")
    return _orphan_ids(heads, "employee_id", employees.select("employee_id"))


def price_product_orphans(spark: SparkSession, base_dir: str) -> DataFrame:
    prices = read_raw(spark, base_dir, "price_history")
    return orphan_rows(prices, catalogue_ids(read_raw(spark, base_dir, "beverages")),
                       ["product_id"])


def same_day_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    p = read_raw(spark, base_dir, "price_history")
    return (p.groupBy("product_id", "effective_date")
            .agg(F.count(F.lit(1)).alias("price_rows"), F.min("price").alias("min_price"),
                 F.max("price").alias("max_price"))
            .where(F.col("price_rows") > 1))


# Columns the warehouse declares NOT NULL, per source table.
REQUIRED_COLUMNS = {
    "invoices": ["invoice_id", "employee_id", "customer_id", "invoice_date"],
    "invoice_lines": ["invoice_id", "product_id", "quantity"],
    "price_history": ["price_id", "product_id", "effective_date", "price"],
    "discount_rules": ["discount_id", "start_date"],
    "stock_feed": ["product_code", "stock_time", "quantity"],
}


def required_nulls_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Null counts of every required column, one pass per table."""
    parts = []
    for table, cols in REQUIRED_COLUMNS.items():
        counts = null_counts(read_raw(spark, base_dir, table), cols)
        parts.append(counts.select(F.lit(table).alias("table_name"), "column_name",
                                   F.col("null_rows").cast("bigint").alias("null_rows")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def text_length_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Employee feed values longer than the warehouse columns allow (never cut)."""
    feed = exact_distinct(read_raw(spark, base_dir, "employee_feed"))
    parts = []
    for col, limit in EMPLOYEE_LIMITS.items():
        n = F.length(trim_text(col))
        parts.append(feed.where(n > limit).select(
            "employee_id", F.lit(col).alias("column_name"), n.cast("int").alias("length")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def invalid_discount_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    r = read_raw(spark, base_dir, "discount_rules")
    flags = r.select(
        "discount_id",
        F.coalesce(F.col("end_date") < F.col("start_date"), F.lit(False)).alias("end_before_start"),
        F.col("percent").isNull().alias("null_percent"),
        F.col("min_amount").isNull().alias("null_minimum"))
    return flags.where(F.col("end_before_start") | F.col("null_percent") | F.col("null_minimum"))


def overlapping_rule_pairs(rules: DataFrame,
                           broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Pairs of rules (a < b) whose inclusive active periods share a day.

    A null end is open and a rule ending before it starts is active on no
    day.  A small rule table (checked) is range-joined to itself with a
    broadcast; a large one meets itself only inside the months both rules
    cover, and each pair is kept once.
    """
    r = (rules.where(F.col("end_date").isNull() | (F.col("end_date") >= F.col("start_date")))
         .select("discount_id", "start_date", "end_date"))
    a = r.select(*[F.col(c).alias(f"{c}_a") for c in r.columns])
    b = r.select(*[F.col(c).alias(f"{c}_b") for c in r.columns])
    cond = ((F.col("discount_id_a") < F.col("discount_id_b"))
            & (F.col("end_date_a").isNull() | (F.col("start_date_b") <= F.col("end_date_a")))
            & (F.col("end_date_b").isNull() | (F.col("start_date_a") <= F.col("end_date_b"))))
    if fits_broadcast(b, broadcast_rows):
        pairs = a.join(F.broadcast(b), cond, "inner")
    else:
        last = r.agg(F.max(F.greatest("start_date", F.coalesce("end_date", "start_date")))).first()[0]

        def months(df: DataFrame, s: str) -> DataFrame:
            start = F.year(f"start_date_{s}") * 12 + F.month(f"start_date_{s}")
            end_d = F.coalesce(F.col(f"end_date_{s}"), F.lit(last))
            return df.withColumn(f"_m_{s}", F.explode(
                F.sequence(start, F.year(end_d) * 12 + F.month(end_d))))

        pairs = (months(a, "a").join(months(b, "b"), (F.col("_m_a") == F.col("_m_b")) & cond)
                 .drop("_m_a", "_m_b").dropDuplicates(["discount_id_a", "discount_id_b"]))
    last_day = F.when(F.col("end_date_a").isNull(), F.col("end_date_b")) \
        .when(F.col("end_date_b").isNull(), F.col("end_date_a")) \
        .otherwise(F.least("end_date_a", "end_date_b"))
    return pairs.select("discount_id_a", "discount_id_b",
                        F.greatest("start_date_a", "start_date_b").alias("first_shared_day"),
                        last_day.alias("last_shared_day"))


def discount_rule_overlaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of discount rules whose active periods share at least one day."""
    return overlapping_rule_pairs(read_raw(spark, base_dir, "discount_rules"))
