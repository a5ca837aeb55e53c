"""Decision figures against plain Python versions on the odd tables."""

from __future__ import annotations

import datetime
from collections import defaultdict

import pytest
from conftest import data_dir

from caskledger.plans import decisions
from caskledger.plans.dimensions import accepted_stock_rows
from caskledger.plans.reports import customer_regions
from caskledger.plans.settlement import settled_tables
from caskledger.sources.tables import read_raw


@pytest.fixture(scope="module")
def base():
    return data_dir("odd")


@pytest.fixture(scope="module")
def settled(spark, base):
    invoices, lines = (t.collect() for t in settled_tables(spark, base))
    dates = {r.invoice_id: r.invoice_date for r in invoices}
    return invoices, [(r.product_id, dates[r.invoice_id], r.quantity or 0) for r in lines]


def test_sales_cube(spark, base, settled):
    known = {r.customer_id: (r.region, r.state, r.city, r.customer_type) for r in customer_regions(spark, base).collect()}
    groups = defaultdict(list)
    for r in settled[0]:
        region, state, city, kind = known.get(r.customer_id, (None,) * 4)
        d = r.invoice_date
        for i, time in enumerate(("all", "year", "quarter", "month")):
            when = [v if k < i else None for k, v in enumerate((d.year, (d.month + 2) // 3, d.month))]
            for j, place in enumerate(("all", "region", "state", "city")):
                where = [v if k < j else None for k, v in enumerate((region, state, city))]
                for level in ("all", "type"):
                    groups[time, place, level, *when, *where, kind if level == "type" else None].append(r)
    found = {tuple(r)[:10]: r for r in decisions.sales_cube(spark, base).collect()}
    assert groups and found.keys() == groups.keys()
    for key, rows in groups.items():
        assert (found[key].invoices, found[key].customers) == (len(rows), len({r.customer_id for r in rows}))
        assert found[key].total_amount == pytest.approx(sum(r.total_amount for r in rows))


def test_discount_rule_value(spark, base, settled):
    rules = read_raw(spark, base, "discount_rules").collect()
    expected = {r.discount_id: [0, 0, 0.0] for r in rules}
    percent = {r.discount_id: r.percent for r in rules}
    for inv in settled[0]:
        if inv.discount_id is not None:
            others = [r.percent for r in rules if r.discount_id != inv.discount_id and r.percent is not None and r.min_amount is not None
                      and r.start_date <= inv.invoice_date <= (r.end_date or datetime.date.max) and inv.gross_amount >= r.min_amount]
            row = expected[inv.discount_id]
            row[0] += 1
            row[1] += bool(others)
            row[2] += inv.gross_amount * (percent[inv.discount_id] - max(others, default=0)) / 100
    found = {r.discount_id: [r.invoices, r.replaced, r.cost] for r in decisions.discount_rule_value(spark, base).collect()}
    assert any(r[1] for r in expected.values()) and found == {k: pytest.approx(v) for k, v in expected.items()}


def test_price_change_effect(spark, base, settled):
    low, high = min(r.invoice_date for r in settled[0]), max(r.invoice_date for r in settled[0])
    prices = defaultdict(lambda: defaultdict(float))
    for r in read_raw(spark, base, "price_history").collect():
        prices[r.product_id][r.effective_date] += r.price
    expected = {}
    for product, series in prices.items():
        starts, before = sorted(series), None
        for start, end in zip(starts, [*starts[1:], datetime.date.max]):
            first, last = max(start, low), min(end - datetime.timedelta(1), high)
            if first <= last:
                quantity, days = sum(q for p, d, q in settled[1] if p == product and first <= d <= last), (last - first).days + 1
                if before:
                    expected[product, start] = (series[start], before[0], days, quantity, quantity / days, before[1])
                before = series[start], quantity / days
    found = {(r.product_id, r.effective_date): tuple(r)[2:] for r in decisions.price_change_effect(spark, base).collect()}
    assert expected and found == {k: pytest.approx(v) for k, v in expected.items()}


def test_stock_reconciliation(spark, base, settled):
    counts = defaultdict(dict)
    for r in accepted_stock_rows(spark, base).collect():
        day, reading = r.stock_time.date(), (r.stock_time, -r.quantity)
        counts[r.product_id][day] = max(reading, counts[r.product_id].get(day, reading))
    expected = set()
    for product, days in counts.items():
        for before, day in zip(sorted(days), sorted(days)[1:]):
            old, new = -days[before][1], -days[day][1]
            sold = sum(q for p, d, q in settled[1] if p == product and before < d <= day)
            expected.add((product, day, new, before, old, sold, new - old + sold))
    assert expected and {tuple(r) for r in decisions.stock_reconciliation(spark, base).collect()} == expected


def test_forecast_sales(spark):
    # Made-up sales: product 1 sold 30 in the year before, product 2 long ago, product 3 only afterwards.
    day = datetime.date
    rows = [(1, day(2008, 1, 1), 20), (1, day(2008, 7, 1), 10), (1, day(2009, 7, 1), 4), (2, day(2007, 5, 1), 9), (3, day(2009, 2, 1), 5)]
    sales = spark.createDataFrame(rows, "product_id long, month date, quantity long")
    found = {(r.product_id, r.month): (r.forecast, r.actual) for r in decisions.forecast_sales(sales, day(2009, 1, 1)).collect()}
    expected = {(p, day(2009, m, 1)): (0, 0) for p in (1, 2) for m in range(1, 13)}
    expected |= {(1, day(2009, 1, 1)): (20, 0), (1, day(2009, 7, 1)): (10, 4)}
    assert found == {k: pytest.approx(v) for k, v in expected.items()}
