"""Randomised checks against straightforward Python versions of the rules.

All inputs are generated here; they include nulls, repeated rows, repeated
keys, conflicting copies, same-day prices and rules that never apply.
"""

from __future__ import annotations

import datetime

import pandas as pd
from frames import diff_frames
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from caskledger.plans import dimensions as dims
from caskledger.plans.settlement import Settlement

D0 = datetime.date(2020, 1, 1)
SLOW = settings(max_examples=6, deadline=None,
                suppress_health_check=[HealthCheck.function_scoped_fixture,
                                       HealthCheck.too_slow])


def day(n):
    return None if n is None else D0 + datetime.timedelta(days=n)


def brute_settle(heads, lines, prices, rules):
    distinct = sorted(set(heads), key=repr)
    by_id = {}
    for h in distinct:
        by_id.setdefault(h[0], []).append(h)
    clean = {i: rows[0] for i, rows in by_id.items() if len(rows) == 1}
    out = []
    for inv, h in clean.items():
        date = h[4]
        terms = []
        for (li, prod, qty) in lines:
            if li != inv or date is None:
                continue
            dates = [p[2] for p in prices if p[1] == prod and p[2] <= date]
            if not dates:
                continue
            latest = max(dates)
            for p in prices:
                if p[1] == prod and p[2] == latest and qty is not None:
                    terms.append(qty * p[3])
        if not terms:
            continue
        gross = sum(terms)
        best = None
        for r in rules:
            rid, start, end, pct, mn = r
            if pct is None or mn is None or not (start <= date) or (end is not None and date > end):
                continue
            if gross >= mn and (best is None or (pct, -rid) > (best[3], -best[0])):
                best = r
        net = gross - gross * best[3] / 100 if best else None
        out.append((inv, h[1], h[2], h[3], gross, best[0] if best else None, net,
                    net if net is not None else gross, date))
    return pd.DataFrame(out, columns=["invoice_id", "employee_id", "customer_id", "branch_id",
                                      "gross_amount", "discount_id", "net_amount",
                                      "total_amount", "invoice_date"])


head_st = st.tuples(st.integers(1, 8), st.sampled_from([1, 2, None]), st.integers(1, 3),
                    st.sampled_from([None, 5]), st.one_of(st.none(), st.integers(0, 60)))
line_st = st.tuples(st.integers(1, 9), st.integers(1, 4),
                    st.one_of(st.none(), st.integers(-3, 20)))
price_st = st.tuples(st.integers(1, 4), st.integers(0, 60), st.sampled_from([1.5, 2.25, 10.0, 0.1]))
rule_st = st.tuples(st.integers(0, 40), st.one_of(st.none(), st.integers(-5, 60)),
                    st.one_of(st.none(), st.sampled_from([5.0, 10.0, 12.5])),
                    st.one_of(st.none(), st.sampled_from([0.0, 10.0, 50.0])))


@SLOW
@given(heads=st.lists(head_st, min_size=1, max_size=12),
       lines=st.lists(line_st, max_size=30),
       prices=st.lists(price_st, max_size=10),
       rules=st.lists(rule_st, max_size=5),
       large_tables=st.booleans())
def test_settlement_matches_brute_force(spark, heads, lines, prices, rules, large_tables):
    t = datetime.datetime(2020, 1, 1)
    heads = [(i, e, c, b, day(d), t) for i, e, c, b, d in heads]
    heads += heads[:2]                                        # exact copies
    prices = [(n + 1, p, day(d), v) for n, (p, d, v) in enumerate(prices)]
    rules = [(n + 1, day(s), day(e), p, m) for n, (s, e, p, m) in enumerate(rules)]
    inv = spark.createDataFrame(heads, "invoice_id bigint, employee_id bigint, customer_id bigint, "
                                       "branch_id bigint, invoice_date date, "
                                       "received_at timestamp_ntz")
    lin = spark.createDataFrame(lines, "invoice_id bigint, product_id bigint, quantity int")
    pri = spark.createDataFrame(prices, "price_id bigint, product_id bigint, effective_date date, "
                                        "price double")
    rul = spark.createDataFrame(rules, "discount_id bigint, start_date date, end_date date, "
                                       "percent double, min_amount double")
    st_ = Settlement(inv, lin, pri, rul, broadcast_rows=0 if large_tables else 1000)
    got = st_.settled.toPandas()
    want = brute_settle(heads, lines, prices, rules)
    assert diff_frames(got, want) is None


def brute_employees(rows):
    import re

    def clean(v):
        v = None if v is None else v.strip()
        return v or None

    def date(v):
        v = clean(v)
        if v is None or not re.fullmatch(r"\d{1,2}/\d{1,2}/\d{4}", v):
            return None
        d, m, y = (int(x) for x in v.split("/"))
        try:
            return datetime.date(y, m, d)
        except ValueError:
            return None

    valid = {}
    for r in set(rows):
        f = [clean(v) for v in r]
        if any(f[i] is None for i in (0, 1, 3, 4, 5, 6)):
            continue
        if not re.fullmatch(r"\d{1,18}", f[0]) or date(r[3]) is None or date(r[4]) is None:
            continue
        if len(f[1]) > 100 or any(f[i] is not None and len(f[i]) > 50 for i in (2, 5, 6)):
            continue
        valid.setdefault(int(f[0]), []).append((int(f[0]), f[1], f[2], date(r[3]), date(r[4]),
                                                f[5], f[6]))
    return sorted(v[0] for v in valid.values() if len(v) == 1)


field = st.sampled_from(["A", " A ", "", "Ñu", "x" * 51])


@SLOW
@given(st.lists(st.tuples(st.sampled_from(["1", " 2", "x7", "", "3 "]), field, field,
                          st.sampled_from(["3/4/2011", "31/2/2004", "03/04/2011", ""]),
                          st.sampled_from(["1/1/1980", "1980-01-01"]), field, field),
                max_size=8))
def test_employee_load_matches_brute_force(spark, rows):
    schema = ("employee_id string, full_name string, category string, employment_date string, "
              "birth_date string, education_level string, gender string")
    dim, rejects = dims.employee_load(spark.createDataFrame(rows, schema))
    got = sorted(tuple(r) for r in dim.collect())
    assert got == brute_employees(rows)
    assert dim.count() + rejects.drop("reason").distinct().count() == len(set(rows))


@SLOW
@given(st.lists(st.tuples(st.integers(1, 13), st.integers(1, 31), st.integers(1, 12),
                          st.integers(0, 60), st.integers(0, 60), st.booleans()), min_size=1,
                max_size=20))
def test_stock_times_match_brute_force(spark, parts):
    texts = [f"{mo:02d}/{d:02d}/2008 {h:02d}:{mi:02d}:{s:02d} {'p' if pm else 'a'}.m."
             for mo, d, h, mi, s, pm in parts]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    from caskledger.functions import parse_stock_time

    got = [tuple(r) for r in df.select(parse_stock_time("t", True),
                                        parse_stock_time("t", False)).collect()]
    for (mo, d, h, mi, s, pm), (carry, strict) in zip(parts, got):
        try:
            base = datetime.datetime(2008, mo, d)
        except ValueError:
            base = None
        if base is None or not 1 <= h <= 12:
            assert carry is None and strict is None
            continue
        hour = h % 12 + (12 if pm else 0)
        want = base + datetime.timedelta(hours=hour, minutes=mi, seconds=s)
        assert carry == want
        assert strict == (want if mi < 60 and s < 60 else None)


ORDER = ["CUSTOMER_ID", "FULL_NAME", "BIRTH_DATE", "CITY", "STATE", "ZIPCODE"]


def brute_customers(records, zips):
    import re
    import xml.etree.ElementTree as ET

    def birth(t):
        t = t.strip()
        try:
            if re.fullmatch(r"\d{4}-\d{2}-\d{2}", t):
                return datetime.date.fromisoformat(t)
            if re.fullmatch(r"\d{1,2}/\d{1,2}/\d{4}", t):
                d, m, y = (int(x) for x in t.split("/"))
                return datetime.date(y, m, d)
        except ValueError:
            return None
        return None

    cands = {}
    valid = {}
    for rid, feed, text in records:
        try:
            root = ET.fromstring(text)
        except ET.ParseError:
            valid[rid] = False
            continue
        tags = [c.tag for c in root]
        ok = (root.tag == "cliente" and all(t in ORDER for t in tags)
              and tags == sorted(set(tags), key=ORDER.index))
        vals = {c.tag: (c.text or "") for c in root}
        for tag, top in (("CUSTOMER_ID", 65535), ("ZIPCODE", 4294967295)):
            if ok and tag in vals:
                v = vals[tag].strip()
                ok = v.isdigit() and v.isascii() and int(v) <= top
        valid[rid] = ok
        if not ok:
            continue
        name = vals.get("FULL_NAME", "").strip() or None
        b = vals.get("BIRTH_DATE", "").strip() or None
        if "CUSTOMER_ID" not in vals or name is None or b is None or "ZIPCODE" not in vals:
            continue
        if birth(b) is None or int(vals["ZIPCODE"].strip()) not in zips:
            continue
        cands.setdefault(int(vals["CUSTOMER_ID"].strip()), []).append(
            (int(vals["CUSTOMER_ID"].strip()), name, birth(b), feed, int(vals["ZIPCODE"].strip())))
    loaded = sorted(v[0] for v in cands.values() if len(v) == 1 and len(v[0][1]) <= 50)
    return valid, loaded


element = st.tuples(
    st.sampled_from(ORDER + ["NOTE"]),
    st.sampled_from(["7", " 12 ", "70000", "x", "", "1979-02-28", "31/2/1980", "2/3/1970",
                     "A &amp; B", "  Ñoño ", "L" * 51, "777", "00777", "4294967296"]))


@SLOW
@given(st.lists(st.tuples(st.lists(element, max_size=7), st.sampled_from(["retail", "wholesale"]),
                          st.booleans()), min_size=1, max_size=10))
def test_customer_records_match_brute_force(spark, recs):
    records = []
    for n, (elements, feed, broken) in enumerate(recs):
        body = "".join(f"<{t}>{v}</{t}>" for t, v in elements)
        text = f"<cliente>{body}</cliente>" if not broken else f"<cliente>{body}<cliente>"
        records.append((n + 1, feed, text))
    df = spark.createDataFrame(records, "record_id bigint, feed string, record string")
    regions = spark.createDataFrame([(777, "R", "S", "C")],
                                    "zip_code int, region string, state string, city string")
    want_valid, want_loaded = brute_customers(records, {777})
    got_valid = {r.record_id: r.valid for r in
                 dims.validate_customer_records(spark, df).select("record_id", "valid").collect()}
    assert got_valid == want_valid
    dim, rejects = dims.customer_load(spark, df, regions)
    assert sorted(r.customer_id for r in dim.collect()) == want_loaded
    assert dim.count() + rejects.count() == len(records)
