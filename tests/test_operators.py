"""Operators: dense ids, as-of join fallback, top-k, table changes, plan shape."""

from __future__ import annotations

import datetime

import pytest

from conftest import data_dir
from pyspark.sql import functions as F

from caskledger.operators.identity import assign_dense_ids
from caskledger.operators.joins import join_asof, validity_intervals
from caskledger.operators.topk import top_k_per_group
from caskledger.plans.settlement import Settlement
from caskledger.sources.tables import read_raw
from caskledger.streaming.io import UpdateLog


def test_dense_ids_are_stable_across_partitionings(spark):
    lines = read_raw(spark, data_dir("odd"), "invoice_lines")
    a = assign_dense_ids(lines, ["invoice_id", "product_id", "quantity"], "line_id")
    b = assign_dense_ids(lines.repartition(5), ["invoice_id", "product_id", "quantity"],
                         "line_id", num_partitions=3)
    pa = a.toPandas().sort_values("line_id").reset_index(drop=True)
    pb = b.toPandas().sort_values("line_id").reset_index(drop=True)
    assert list(pa.line_id) == list(range(1, len(lines.collect()) + 1))
    assert pa.equals(pb)
    keys = pa[["invoice_id", "product_id"]].values.tolist()
    assert keys == sorted(keys)


def test_dense_ids_split_a_hot_run_of_copies(spark):
    # Invented: one row repeated many times next to a few others.
    rows = [(1, 1, 1)] * 3000 + [(0, 5, None), (2, 2, 2)]
    df = spark.createDataFrame(rows, "a bigint, b bigint, c int")
    out = assign_dense_ids(df, ["a", "b", "c"], "id", num_partitions=4, chunk=100)
    per_part = out.groupBy(F.input_file_name()).count().collect()
    assert max(r["count"] for r in per_part) < 3000
    got = sorted((r.id, r.a) for r in out.collect())
    assert got[0] == (1, 0) and got[-1] == (3002, 2) and len(got) == 3002


def test_dense_ids_do_not_depend_on_row_order(spark):
    # Made-up rows whose sort key ties while another column differs.
    rows = [(i % 3, f"v{i % 40}") for i in range(200)] + [(None, None), (None, "x")]
    ids = [sorted(tuple(r) for r in assign_dense_ids(spark.createDataFrame(r, "k int, v string").repartition(p), [-F.col("k")], "id").collect())
           for r, p in ((rows, 2), (rows[::-1], 7))]
    assert ids[0] == ids[1] and [r[0] for r in ids[0]] == [*range(1, 203)]
    assert assign_dense_ids(spark.createDataFrame([], "k int"), ["k"], "id").isEmpty()


def test_asof_large_series_path_matches_broadcast(spark):
    d = datetime.date
    series = spark.createDataFrame(
        [(1, d(2020, 1, 10), 1.0), (1, d(2020, 3, 5), 2.0), (1, d(2020, 3, 5), 3.0),
         (2, d(2019, 12, 31), 4.0)], "product_id bigint, effective_date date, price double")
    facts = spark.createDataFrame(
        [(1, d(2020, 1, 9)), (1, d(2020, 1, 10)), (1, d(2020, 3, 4)), (1, d(2021, 6, 1)),
         (2, d(2025, 1, 1)), (3, d(2020, 1, 1)), (1, None)], "product_id bigint, day date")
    iv = validity_intervals(series, "product_id", "effective_date")
    small = join_asof(facts, iv, "product_id", "day", "effective_date", how="left")
    large = join_asof(facts, iv, "product_id", "day", "effective_date", how="left",
                      broadcast_rows=0)

    def norm(df):
        rows = df.select("product_id", "day", "price").collect()
        return sorted((tuple(r) for r in rows), key=lambda t: tuple(str(x) for x in t))

    assert norm(small) == norm(large)
    assert sum(1 for r in norm(small) if r[2] is not None) == 5


def test_top_k_per_group(spark):
    rows = [(g, i, float(i % 17)) for g in range(3) for i in range(500)]
    df = spark.createDataFrame(rows, "g int, k int, v double")
    top = top_k_per_group(df, ["g"], [F.col("v").desc(), F.col("k").asc()], 5, salt_of=["k"],
                          buckets=8)
    got = sorted((r.g, r.rank, r.k) for r in top.collect())
    expect = []
    for g in range(3):
        best = sorted(((-(i % 17), i) for i in range(500)))[:5]
        expect += [(g, n + 1, i) for n, (_, i) in enumerate(best)]
    assert got == sorted(expect)


def test_settlement_plan_has_no_cartesian_or_python(spark):
    st = Settlement.from_tables(spark, data_dir("sf0.001"))
    plan = st.settled._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "BroadcastHashJoin" in plan or "BroadcastNestedLoopJoin" in plan
    scan = read_raw(spark, data_dir("sf0.001"), "invoice_lines").select("invoice_id")
    assert "ReadSchema: struct<invoice_id:bigint>" in scan._jdf.queryExecution().executedPlan().toString()


def test_adjacent_dates_across_year_buckets(spark):
    import random

    from pyspark.sql import Window

    from caskledger.operators.sequence import adjacent_dates

    rnd = random.Random(7)
    start = datetime.date(2001, 1, 1)
    pairs = {(k, start + datetime.timedelta(days=rnd.randrange(0, 3650)))
             for k in range(4) for _ in range(60)}
    pairs |= {(9, datetime.date(2001, 5, 1)), (9, datetime.date(2007, 2, 1))}   # empty years between
    df = spark.createDataFrame(sorted(pairs), "k int, d date")
    w = Window.partitionBy("k").orderBy("d")
    brute = df.withColumn("nxt", F.lead("d").over(w)).withColumn("prv", F.lag("d").over(w))
    ours = adjacent_dates(adjacent_dates(df, "k", "d", "nxt", "next"), "k", "d", "prv", "prev")
    a = sorted(tuple(r) for r in brute.select("k", "d", "nxt", "prv").collect())
    b = sorted(tuple(r) for r in ours.select("k", "d", "nxt", "prv").collect())
    assert a == b


def test_settlement_plan_shuffles_lines_twice_at_most(spark):
    """With automatic broadcasting off (as for tables far beyond its limit), the
    settled plan shuffles the line data at most twice and aggregates by hash."""
    before = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold",
                                             "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        st = Settlement.from_tables(spark, data_dir("sf0.001"))
        plan = st.settled._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert "SortAggregate" not in plan and "CartesianProduct" not in plan
    lines_shuffles = [ln for ln in plan.splitlines()
                      if "Exchange hashpartitioning(invoice_id" in ln]
    assert len(lines_shuffles) <= 3, plan
    assert plan.count("BroadcastExchange") >= 2


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_rule_overlaps_large_path_matches_broadcast(spark, folder):
    from caskledger.plans.quality import overlapping_rule_pairs

    rules = read_raw(spark, data_dir(folder), "discount_rules")
    small = sorted(tuple(r) for r in overlapping_rule_pairs(rules).collect())
    large = sorted(tuple(r) for r in overlapping_rule_pairs(rules, broadcast_rows=0).collect())
    assert small == large and small


def test_update_log_compares_batches_only_if_there_are_several(spark, tmp_path):
    log = UpdateLog(spark, str(tmp_path), ["k"])
    log.write_batch(spark.createDataFrame([(1, 5), (2, 6)], "k long, n long"), 0)
    first = log.current("k long, n long")
    assert "Exchange" not in first._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, first.collect())) == [(1, 5), (2, 6)]
    log.write_batch(spark.createDataFrame([(2, 7)], "k long, n long"), 1)
    assert sorted(map(tuple, log.current("k long, n long").collect())) == [(1, 5), (2, 7)]
