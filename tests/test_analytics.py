"""Approximate analytics stay inside their error bounds; the wide table loses no line."""

from __future__ import annotations

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from caskledger.plans import analytics
from caskledger.plans.settlement import Settlement


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request):
    return data_dir(request.param)


def test_quantiles_within_one_percent_of_rank(spark, base):
    got = {r.year: r for r in analytics.approx_total_quantiles(spark, base).collect()}
    totals = Settlement.from_tables(spark, base).settled.select(
        F.year("invoice_date").alias("year"), "total_amount").toPandas()
    for year, grp in totals.groupby("year"):
        values = sorted(grp.total_amount)
        n = len(values)
        assert got[year].invoices == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = getattr(got[year], col)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, f"{col} of {year} is not a total of that year"
            assert min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


def test_distinct_customers_within_five_percent(spark, base):
    got = {(r.year, r.month): r.customers
           for r in analytics.approx_monthly_customers(spark, base).collect()}
    exact = (Settlement.from_tables(spark, base).settled
             .groupBy(F.year("invoice_date").alias("y"), F.month("invoice_date").alias("m"))
             .agg(F.count_distinct("customer_id").alias("c")).collect())
    assert len(got) == len(exact)
    for r in exact:
        assert abs(got[(r.y, r.m)] - r.c) <= 0.05 * r.c


def test_heavy_hitters(spark, base):
    got = {r.product_id: r.lines for r in analytics.approx_top_products(spark, base).collect()}
    lines = Settlement.from_tables(spark, base, with_rules=False).settled_lines()
    counts = {r.product_id: r["count"] for r in lines.groupBy("product_id").count().collect()}
    n = sum(counts.values())
    for pid, c in counts.items():
        if c >= 0.05 * n:
            assert pid in got
        if c < 0.04 * n:
            assert pid not in got
    for pid, est in got.items():
        assert abs(est - counts[pid]) <= 0.01 * n


def test_sales_wide_keeps_every_surviving_line(spark):
    base = data_dir("odd")
    wide = analytics.sales_wide(spark, base)
    st = Settlement.from_tables(spark, base)
    lines = st.settled_lines()
    assert wide.count() == lines.count()
    assert wide.select("line_id", "invoice_id", "product_id", "quantity").exceptAll(
        lines.select("line_id", "invoice_id", "product_id", "quantity")).count() == 0
    per_line = st.line_prices().groupBy("invoice_id").agg(F.sum("line_amount").alias("a"))
    wide_sum = wide.groupBy("invoice_id").agg(F.sum("line_amount").alias("b"))
    diff = per_line.join(wide_sum, "invoice_id").where(F.abs(F.col("a") - F.col("b")) > 1e-6)
    assert diff.count() == 0
