"""Settlement on a hand-made case that covers every rule, and invariants on
the generated tables.  All rows below are invented for the test."""

from __future__ import annotations

import datetime
import re

import pytest
from conftest import data_dir
from frames import diff_frames
from pyspark.sql import functions as F

from caskledger.operators.identity import assign_dense_ids
from caskledger.plans.settlement import Settlement
from caskledger.session import bounded_tasks
from caskledger.sources.tables import read_raw

D = datetime.date
T = datetime.datetime(2020, 1, 1)


@pytest.fixture(scope="module")
def golden(spark):
    prices = spark.createDataFrame(
        [(1, 1, D(2020, 1, 10), 10.0), (2, 1, D(2020, 2, 1), 12.0), (3, 2, D(2020, 1, 20), 5.0),
         (4, 3, D(2020, 1, 1), 1.0), (5, 3, D(2020, 1, 1), 2.0)],
        "price_id bigint, product_id bigint, effective_date date, price double")
    rules = spark.createDataFrame(
        [(1, D(2020, 1, 1), None, 5.0, 100.0), (2, D(2020, 2, 1), D(2020, 2, 10), 10.0, 120.0),
         (3, D(2020, 2, 1), D(2020, 2, 10), 10.0, 110.0), (4, D(2020, 1, 1), None, None, 0.0),
         (5, D(2020, 1, 1), None, 50.0, None), (6, D(2020, 3, 1), D(2020, 2, 1), 90.0, 0.0)],
        "discount_id bigint, start_date date, end_date date, percent double, min_amount double")
    heads = [(101, D(2020, 1, 5)), (102, D(2020, 1, 10)), (103, D(2020, 1, 31)),
             (104, D(2020, 2, 10)), (105, D(2020, 2, 11)), (106, D(2020, 3, 1)),
             (107, D(2020, 3, 1)), (108, None), (109, D(2020, 3, 1)), (110, D(2020, 3, 1))]
    rows = [(i, 1, 1, None, d, T) for i, d in heads]
    rows += [(102, 1, 1, None, D(2020, 1, 10), T)]                     # exact copy
    rows += [(110, 2, 1, None, D(2020, 3, 1), T)]                      # conflicting copy
    invoices = spark.createDataFrame(
        rows, "invoice_id bigint, employee_id bigint, customer_id bigint, branch_id bigint, "
              "invoice_date date, received_at timestamp_ntz")
    lines = spark.createDataFrame(
        [(101, 1, 1), (102, 1, 10), (102, 2, 4), (102, 9, 3), (103, 1, 2), (103, 2, 1),
         (104, 1, 10), (105, 1, 10), (107, 3, 10), (108, 1, 1), (109, 1, None), (110, 1, 1),
         (999, 1, 1)],
        "invoice_id bigint, product_id bigint, quantity int")
    return Settlement(invoices, lines, prices, rules)


def test_golden_settled_rows(golden):
    got = {r.invoice_id: (r.gross_amount, r.discount_id, r.net_amount, r.total_amount)
           for r in golden.settled.collect()}
    assert got == {102: (100.0, 1, 95.0, 95.0), 103: (25.0, None, None, 25.0),
                   104: (120.0, 2, 108.0, 108.0), 105: (120.0, 1, 114.0, 114.0),
                   107: (30.0, None, None, 30.0)}


def test_golden_purge_and_audit(golden):
    purged = {r.invoice_id: r.reason for r in golden.purged.collect()}
    assert purged == {101: "no_priced_line", 106: "no_lines", 108: "no_priced_line",
                      109: "no_priced_line"}
    audit = {r.reason: r.invoices for r in golden.purge_audit().collect()}
    assert audit == {"no_lines": 1, "no_priced_line": 3, "partly_priced": 1}


def test_golden_ties_and_lines(golden):
    best = sorted((r.invoice_id, r.discount_id) for r in golden.best_discounts.collect())
    assert best == [(102, 1), (104, 2), (104, 3), (105, 1)]
    elig = {(r.invoice_id, r.rule_id) for r in golden.eligible.collect()}
    assert (103, 4) in elig and all(d != 5 and d != 6 for _, d in elig)
    lines = golden.settled_lines().collect()
    assert sorted(r.line_id for r in lines) == list(range(1, 9))
    assert sorted(r.invoice_id for r in lines) == [102, 102, 102, 103, 103, 104, 105, 107]
    unpriced = sorted((r.invoice_id, r.product_id) for r in golden.unpriced_lines().collect())
    assert unpriced == [(102, 2), (102, 9)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_shuffle_plan_equals_broadcast_plan(spark, folder):
    base = data_dir(folder)
    args = [read_raw(spark, base, t) for t in
            ("invoices", "invoice_lines", "price_history", "discount_rules")]
    small = Settlement(*args).settled.toPandas()
    large = Settlement(*args, broadcast_rows=0).settled.toPandas()
    assert diff_frames(large, small) is None


def test_laws_on_odd_tables(spark):
    st = Settlement.from_tables(spark, data_dir("odd"))
    settled = st.settled
    over = settled.where((F.col("gross_amount") >= 0)
                         & (F.col("total_amount") > F.col("gross_amount") * (1 + 1e-12)))
    assert over.count() == 0
    headers = st.headers.count()
    audit = {r.reason: r.invoices for r in st.purge_audit().collect()}
    assert headers == settled.count() + audit["no_lines"] + audit["no_priced_line"]
    all_lines = st.lines.count()
    others = st.lines.join(st.headers.select("invoice_id"), "invoice_id", "left_anti").count()
    assert st.kept_line_rows.count() + st.purged_line_rows.count() + others == all_lines
    assert settled.groupBy("invoice_id").count().where("count > 1").count() == 0


def test_settling_is_repeatable_and_partition_independent(spark):
    base = data_dir("odd")
    a = Settlement.from_tables(spark, base).settled.toPandas()
    inv = read_raw(spark, base, "invoices").repartition(7)
    lines = read_raw(spark, base, "invoice_lines").repartition(3)
    b = Settlement(inv, lines, read_raw(spark, base, "price_history"),
                   read_raw(spark, base, "discount_rules")).settled.toPandas()
    assert diff_frames(b, a) is None


def test_written_settlement_matches_plan_and_reruns_unchanged(spark):
    import tempfile

    from caskledger.plans.settlement import write_settlement

    base = data_dir("odd")
    root = tempfile.mkdtemp(prefix="settle-")
    ts, run_id = write_settlement(spark, base, root)
    st = Settlement.from_tables(spark, base)
    assert diff_frames(ts.read(run_id, "invoices").toPandas(), st.settled.toPandas()) is None
    assert diff_frames(ts.read(run_id, "invoice_lines").toPandas(),
                       st.settled_lines().toPandas()) is None
    ts2, run_id2 = write_settlement(spark, base, root)
    assert run_id2 == run_id and ts2.current() == run_id


def test_lines_are_shuffled_by_invoice_only(spark):
    summary = Settlement.from_tables(spark, data_dir("odd"), with_rules=False).summary
    dealt = re.findall(r"hashpartitioning\((.*?), \d+\)", summary._jdf.queryExecution().executedPlan().toString())
    assert [re.sub(r"#\d+L?", "", d) for d in dealt if "invoice_id" in d] == ["invoice_id", "invoice_id"]


def test_lines_and_their_amounts_share_a_shuffle(spark):
    st = Settlement.from_tables(spark, data_dir("odd"))
    lines = st.dealt_lines.join(st.settled.select("invoice_id"), "invoice_id")
    lines.collect()
    plan = lines._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert len([x for x in plan.splitlines() if "REPARTITION_BY_COL" in x and "Reused" not in x]) == 1


def test_large_writes_have_bounded_tasks(spark):
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    with pytest.raises(ValueError), bounded_tasks(spark):
        assert spark.conf.get(size) == "8388608b"
        raise ValueError("the settings come back after a failure too")
    assert spark.conf.get(size) == before


def test_headers_are_dealt_before_they_are_compared(spark):
    headers = Settlement.from_tables(spark, data_dir("odd"), with_rules=False).headers
    plan = headers._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" not in plan.split("Exchange hashpartitioning")[1]


def test_many_rows_get_more_tasks(spark, monkeypatch):
    monkeypatch.setattr("caskledger.session.TASK_ROWS", 100)
    parts = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    with bounded_tasks(spark, rows=10_000):
        assert spark.conf.get(parts) == "100"
    numbered = assign_dense_ids(spark.range(3000), ["id"], "number", rows=3000)
    per_task = [r["count"] for r in numbered.groupBy(F.input_file_name()).count().collect()]
    assert max(per_task) < 3000 / 8  # the session's number of partitions
