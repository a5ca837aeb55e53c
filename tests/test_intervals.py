"""Rules looked up by day and amount, and values carried forward, against brute force."""

from __future__ import annotations

import datetime
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from caskledger.operators.carry import carry_forward
from caskledger.operators.intervals import best_rule_steps
from caskledger.operators.joins import join_interval

START = datetime.date(2004, 12, 1)
RULES = "rule_id long, start_date date, end_date date, percent double, min_amount double"


def day(n: int) -> datetime.date:
    return START + datetime.timedelta(days=int(n))


def test_best_rule_among_100_000(spark):
    rnd = np.random.default_rng(5)
    n = 100_000
    first = rnd.integers(0, 1800, n)
    length = np.where(rnd.random(n) < 0.01, rnd.integers(-5, 1800, n), rnd.integers(-5, 40, n))
    rules = pd.DataFrame({"rule_id": rnd.permutation(n), "first": first, "last": np.where(rnd.random(n) < 0.001, 10 ** 6, first + length),
                          "percent": rnd.integers(1, 400, n) / 10, "min_amount": rnd.integers(0, 5000, n).astype(float)})
    rows = [(int(r.rule_id), day(r.first), None if r.last == 10 ** 6 else day(r.last), r.percent, r.min_amount) for r in rules.itertuples()]
    rows += [(n, day(0), None, None, 0.0), (n + 1, day(0), None, 99.0, None)]
    asked = pd.DataFrame({"n": rnd.integers(0, 1900, 300), "amount": rnd.integers(0, 50_000, 300) / 10})
    facts = spark.createDataFrame([(i, day(r.n), r.amount) for i, r in enumerate(asked.itertuples())], "id int, on date, amount double")
    steps = best_rule_steps(facts.select(F.col("on").alias("day")).distinct(), "day", spark.createDataFrame(rows, RULES))
    found = {r.id: r for r in facts.join(steps, (F.col("on") == F.col("day")) & (F.col("amount") >= F.col("min_amount"))
                                         & (F.col("below").isNull() | (F.col("amount") < F.col("below")))).collect()}
    for i, q in enumerate(asked.itertuples()):
        fit = rules[(rules["first"] <= q.n) & (rules["last"] >= q.n) & (rules.min_amount <= q.amount)]
        if fit.empty:
            assert i not in found
        else:
            best = fit.sort_values(["percent", "rule_id"], ascending=[False, True]).iloc[0]
            assert (found[i].rule_id, found[i].percent) == (best.rule_id, best.percent)


@pytest.mark.parametrize("small", [True, False])
def test_interval_join_finds_each_pair_once(spark, small):
    rnd = random.Random(3)
    facts = [(i, None if i % 50 == 0 else day(rnd.randrange(900))) for i in range(400)]
    rules = [(j, day(a := rnd.randrange(900)), None if j % 9 == 0 else day(a + rnd.randrange(-3, 300))) for j in range(200)]
    rules += [(200, None, day(5)), (201, datetime.date(1, 1, 1), datetime.date(9999, 12, 31))]
    joined = join_interval(spark.createDataFrame(facts, "i int, d date"), spark.createDataFrame(rules, "j int, a date, b date"),
                           "d", "a", "b", extra=F.col("i") >= F.col("j"), small=small)
    wanted = sorted((i, j) for i, d in facts for j, a, b in rules if d and a and a <= d and (b is None or d <= b) and i >= j)
    assert sorted((r.i, r.j) for r in joined.collect()) == wanted


def test_values_are_carried_over_empty_years(spark):
    rnd = random.Random(8)
    rows = {(k, day(rnd.randrange(3000))): rnd.choice([None, None, rnd.randrange(100)]) for k in range(5) for _ in range(40)}
    rows |= {(9, day(0)): None, (9, day(40)): 7, (9, day(2500)): None, (9, day(2900)): None}
    df = spark.createDataFrame([(*k, v) for k, v in rows.items()], "k int, d date, v int")
    found = {(r.k, r.d): r.v for r in carry_forward(df, "k", "d", "v").collect()}
    for (k, d) in rows:
        known = [(e, v) for (j, e), v in rows.items() if j == k and e <= d and v is not None]
        assert found.pop((k, d)) == (max(known)[1] if known else None)
    assert not found
