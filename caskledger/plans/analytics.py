"""Approximate and denormalised analytics over the settled sales.

* Quantiles use ``percentile_approx`` (a mergeable quantile sketch per year,
  combined map side), with an accuracy whose rank error is far inside 1% of
  the year's invoice count.
* Distinct customers use a DataSketches HLL sketch per month
  (``hll_sketch_agg`` with 2^14 slots, merged map side).  Small sets stay in
  the sketch's exact list/set modes, which keeps months with few customers
  exact; large ones have about 1% relative error.
* Heavy hitters count lines per product with partial aggregation, which is
  exact and cheap because the product domain is a small dimension.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caskledger.operators.joins import join_asof
from caskledger.plans.dimensions import (calendar, employee_load, lookup_join,
                                         product_dimension)
from caskledger.plans.reports import customer_regions
from caskledger.operators.identity import assign_dense_ids
from caskledger.plans.settlement import LINE_COLUMNS, Settlement
from caskledger.sources.tables import read_raw

QUANTILE_ACCURACY = 10_000
HLL_LG_SLOTS = 14


def approx_total_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    s = Settlement.from_tables(spark, base_dir).settled
    q = F.percentile_approx("total_amount", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (s.groupBy(F.year("invoice_date").alias("year"))
            .agg(F.count(F.lit(1)).alias("invoices"), q.alias("_q"))
            .select("year", "invoices", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")))


def approx_monthly_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    s = Settlement.from_tables(spark, base_dir).settled
    sketch = F.hll_sketch_agg("customer_id", HLL_LG_SLOTS)
    return (s.groupBy(F.year("invoice_date").alias("year"), F.month("invoice_date").alias("month"))
            .agg(F.hll_sketch_estimate(sketch).alias("customers")))


def approx_top_products(spark: SparkSession, base_dir: str, share: float = 0.05) -> DataFrame:
    """Products on at least ``share`` of the surviving invoice lines."""
    groups = Settlement.from_tables(spark, base_dir, with_rules=False).kept_priced_groups
    per_product = groups.groupBy("product_id").agg(F.sum("line_rows").alias("lines"))
    total = groups.agg(F.sum("line_rows")).first()[0] or 0
    return per_product.where(F.col("lines") >= F.lit(share * total))


def sales_wide(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each surviving invoice line with header, customer, region, product,
    employee and calendar attributes; a missing dimension row leaves nulls.

    Lines are shuffled once on invoice_id, for the amounts and to meet their settled header,
    take their as-of price sums from the broadcast price intervals, and get
    dense line ids in (invoice, product, quantity) order, the same ids the
    surviving-lines table carries.  Dimensions are joined last, each
    broadcast when a bounded count shows it is small.
    """
    st = Settlement.from_tables(spark, base_dir)
    head = st.settled.select("invoice_id", "invoice_date", "discount_id", "customer_id",
                             "employee_id")
    j = st.dealt_lines.join(head, "invoice_id", "inner")
    priced = st.price_sums.select("product_id", "effective_date", "valid_to", "price_sum")
    j = join_asof(j, priced, "product_id", "invoice_date", "effective_date", how="left",
                  small=st.prices_small)
    j = j.withColumn("line_amount", F.col("quantity") * F.col("price_sum")).drop(
        "effective_date", "valid_to", "price_sum")
    j = assign_dense_ids(j, LINE_COLUMNS, "line_id")
    cust = customer_regions(spark, base_dir).select(
        "customer_id", "customer_type", "region", "state", "city")
    prod = product_dimension(read_raw(spark, base_dir, "beverages"), check_key=False).select(
        "product_id", "product_name", "capacity_litres")
    emp = employee_load(read_raw(spark, base_dir, "employee_feed"))[0].select(
        "employee_id", "employee_name")
    cal = calendar(spark, read_raw(spark, base_dir, "holiday_list"), check_key=False).select(
        F.col("date").alias("invoice_date"), "year", "month", "quarter", "is_business_day",
        "is_holiday")
    j = lookup_join(j, cust, "customer_id")
    j = lookup_join(j, prod, "product_id")
    j = lookup_join(j, emp, "employee_id")
    j = lookup_join(j, cal, "invoice_date")
    return j.select("line_id", "invoice_id", "invoice_date", "product_id", "quantity",
                    "line_amount", "discount_id", "customer_id", "customer_type", "region",
                    "state", "city", "product_name", "capacity_litres", "employee_id",
                    "employee_name", "year", "month", "quarter", "is_business_day",
                    "is_holiday")
