"""Audits against brute force on the odd tables and on made-up rows."""

from __future__ import annotations

import datetime
import random
import time
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from conftest import data_dir

from caskledger.plans import audits
from caskledger.plans.dimensions import accepted_stock_rows
from caskledger.plans.settlement import Settlement, settled_tables


@pytest.fixture(scope="module")
def base():
    return data_dir("odd")


def test_products_bought_together(spark, base):
    invoices, lines = settled_tables(spark, base)
    baskets = defaultdict(set)
    for r in lines.collect():
        if r.quantity is not None and r.quantity > 0:
            baskets[r.invoice_id].add(r.product_id)
    alone = Counter(p for held in baskets.values() for p in held)
    pairs = Counter(pair for held in baskets.values() for pair in combinations(sorted(held), 2))
    found = {(r.product_a, r.product_b): r for r in audits.products_bought_together(spark, base).collect()}
    n = invoices.count()
    assert pairs and {k: r.baskets for k, r in found.items()} == pairs
    for (a, b), r in found.items():
        assert (r.baskets_a, r.baskets_b) == (alone[a], alone[b])
        assert r.lift == pytest.approx(r.baskets * n / alone[a] / alone[b])


def test_pairs_of_a_huge_basket(spark):
    rows = [(1, i) for i in range(50)] + [(2, 3), (2, 7), (3, 3)]
    found = audits.pair_counts(spark.createDataFrame(rows, "b long, i long"), "b", "i", part=8).collect()
    assert {(r.item_a, r.item_b): r.baskets for r in found} == {(a, b): 1 + ((a, b) == (3, 7)) for a, b in combinations(range(50), 2)}


def test_baskets_are_dealt_once_for_their_pairs(spark):
    rows = spark.createDataFrame([(b, i) for b in range(30) for i in range(b % 7)], "b long, i long")
    pairs = audits.pair_counts(rows, "b", "i")
    pairs.collect()
    plan = pairs._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    dealt = [x for x in plan.splitlines() if " Exchange hashpartitioning(b#" in x and "Reused" not in x]
    assert len(dealt) == 1


def test_suspected_double_invoices(spark, tmp_path):
    # Made-up invoices: 1, 4 and 9 are the same; the others differ in date, customer, copies or quantity.
    d, t = datetime.date(2008, 5, 1), datetime.datetime(2008, 5, 2)
    heads = [(i, i, 7, None, d, t) for i in (1, 2, 3, 4, 9)] + [(5, 1, 7, None, datetime.date(2008, 5, 2), t), (6, 1, 8, None, d, t)]
    same = [(1, 2), (1, 2), (2, None)]
    items = {1: same, 4: same[::-1], 9: same, 5: same, 6: same, 2: same[1:], 3: [(1, 2), (1, 2), (2, 1)]}
    tables = {"invoices": (heads, "invoice_id long, employee_id long, customer_id long, branch_id long, invoice_date date, received_at timestamp_ntz"),
              "invoice_lines": ([(i, *x) for i, held in items.items() for x in held], "invoice_id long, product_id long, quantity int"),
              "price_history": ([(1, 1, datetime.date(2007, 1, 1), 2.5)], "price_id long, product_id long, effective_date date, price double"),
              "discount_rules": ([], "discount_id long, start_date date, end_date date, percent double, min_amount double")}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    assert sorted(tuple(r) for r in audits.suspected_double_invoices(spark, str(tmp_path)).collect()) == [
        (4, 1, 7, d, 3, 10.0), (9, 1, 7, d, 3, 10.0)]


def test_number_gaps(spark):
    rnd = random.Random(1)
    used = [rnd.randrange(40, 900) for _ in range(200)] + [40, 2500, 2500]
    named = [rnd.randrange(0, 2700) for _ in range(900)] + [None]
    frames = [spark.createDataFrame([(n,) for n in rows], "n long") for rows in (used, named)]
    found = sorted(tuple(r) for r in audits.number_gaps(*frames, "n", width=100).collect())
    wanted, lines, held = [], Counter(named), sorted(set(used))
    for a, b in zip(held, held[1:]):
        if b > a + 1:
            wanted.append((a + 1, b - 1, b - a - 1, sum(lines[n] for n in range(a + 1, b))))
    assert found == wanted


def test_number_gaps_are_found_in_one_pass_over_a_block(spark):
    used = spark.range(0, 400_000).where("id % 1000 != 7").toDF("n")
    started = time.monotonic()
    found = audits.number_gaps(used, spark.range(0, 400_000, 2).toDF("n"), "n", width=1_000_000).agg({"missing_numbers": "sum", "line_rows": "sum"}).first()
    assert sorted(found) == [0, 400]
    # Comparing each number with all that follow it takes minutes.
    assert time.monotonic() - started < 30


def test_revenue_restatements(spark, base):
    totals = defaultdict(list)
    for r in Settlement.from_tables(spark, base).settled_arrivals.collect():
        totals[r.invoice_date.year, r.invoice_date.month, r.received_at.year, r.received_at.month].append(r.total_amount)
    rows = audits.revenue_restatements(spark, base).collect()
    assert {tuple(r)[:4]: r.invoices for r in rows} == {k: len(v) for k, v in totals.items()}
    for r in rows:
        month = {k: sum(v) for k, v in totals.items() if k[:2] == (r.year, r.month)}
        known = sum(v for k, v in month.items() if k[2:] <= (r.received_year, r.received_month))
        assert (r.total_amount, r.known_total) == pytest.approx((month[tuple(r)[:4]], known))
        assert r.known_share == pytest.approx(known / sum(month.values()))


def test_stock_levels(spark, base):
    start, end = datetime.date(2006, 3, 1), datetime.date(2008, 2, 29)
    readings = defaultdict(list)
    for r in accepted_stock_rows(spark, base).collect():
        readings[r.product_id].append((r.stock_time, -r.quantity))
    wanted = set()
    for product, rows in readings.items():
        rows.sort()
        at, day = 0, start
        while day <= end:
            while at < len(rows) and rows[at][0].date() <= day:
                at += 1
            if at:
                wanted.add((product, day, -rows[at - 1][1], rows[at - 1][0]))
            day += datetime.timedelta(days=1)
    found = [tuple(r) for r in audits.stock_balance(spark, base, start, end).collect()]
    assert found and len(found) == len(wanted) and set(found) == wanted
