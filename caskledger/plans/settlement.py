"""Invoice settlement: price lines as of the invoice date, purge what cannot be
priced, choose the best discount and compute payable totals.

Rules
-----
* Header rows that are exact copies count once; an invoice number carried by
  differing rows is dropped together with its lines.
* Every line row counts, copies included.  A line is priced by all price rows
  of its product dated on the latest date on or before the invoice date, so
  two prices on one date both count.  A null quantity adds nothing.
* gross_amount is the sum of quantity x price.  An invoice with no such term
  (no lines, no priced line, null date) is purged with its lines; a partly
  priced invoice is kept with all its lines.
* A discount rule is eligible when start <= invoice_date <= end (null end is
  open) and gross >= min_amount; a null minimum is never eligible and a null
  percent never wins.  The chosen rule has the highest percent, the lowest id
  on ties.  net = gross - gross * percent / 100, total = net else gross.
  Nothing is rounded.

Plan
----
1. Headers: one shuffle on invoice_id, then copies collapse.
2. Lines are shuffled once, by invoice_id, aggregated per (invoice, product)
   and joined to the headers on that partitioning.
3. Prices become validity intervals (windows by product and year, so a
   product with a long history is spread over tasks) and are broadcast
   after a size check, so the line side is not shuffled for the as-of join;
   above the bound prices are carried forward along the dates of each product.
4. Gross, line counts and unpriced counts are summed per invoice on the
   partitioning the join already produced, so no further shuffle is needed.
5. The best discount of each day is a step function of the amount, made from
   the rules alone.  It is broadcast (size-checked), and every invoice looks
   its step up by date and gross, without a shuffle; no invoice is compared
   with rules that can't win.
6. ``write_settlement`` writes headers, then selects the surviving lines
   against the written headers and numbers them, and publishes both tables
   together.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caskledger.functions.money import null_default, percent_off
from caskledger.operators.broadcast import DEFAULT_BROADCAST_ROWS, fits_broadcast
from caskledger.operators.dedupe import single_version_rows
from caskledger.operators.identity import assign_dense_ids
from caskledger.operators.intervals import best_rule_steps
from caskledger.operators.joins import join_asof, join_interval, validity_intervals
from caskledger.sources.tables import read_raw

HEADER_COLUMNS = ["invoice_id", "employee_id", "customer_id", "branch_id",
                  "invoice_date", "received_at"]
SETTLED_COLUMNS = ["invoice_id", "employee_id", "customer_id", "branch_id",
                   "gross_amount", "discount_id", "net_amount", "total_amount",
                   "invoice_date"]
LINE_COLUMNS = ["invoice_id", "product_id", "quantity"]


class Settlement:
    """Lazily built DataFrames of one settlement run.

    Nothing is computed until an output is written or collected; outputs
    that share inputs share their plans.
    """

    def __init__(self, invoices: DataFrame, lines: DataFrame, prices: DataFrame,
                 rules: DataFrame | None = None,
                 broadcast_rows: int = DEFAULT_BROADCAST_ROWS, dealt: bool = False):
        self.dealt = dealt
        self.invoices = invoices.select(*HEADER_COLUMNS)
        self.lines = lines.select(*LINE_COLUMNS)
        self.prices = prices.select("price_id", "product_id", "effective_date", "price")
        self.rules = rules
        self.broadcast_rows = broadcast_rows

    @classmethod
    def from_tables(cls, spark: SparkSession, base_dir: str, with_rules: bool = True,
                    **kw) -> Settlement:
        return cls(read_raw(spark, base_dir, "invoices"),
                   read_raw(spark, base_dir, "invoice_lines"),
                   read_raw(spark, base_dir, "price_history"),
                   read_raw(spark, base_dir, "discount_rules") if with_rules else None, **kw)

    # ------------------------------------------------------------------ prices
    @cached_property
    def prices_small(self) -> bool:
        """Whether the raw price table may be broadcast (its intervals are no larger)."""
        return fits_broadcast(self.prices, self.broadcast_rows)

    @cached_property
    def days(self) -> DataFrame:
        """The distinct dates of all invoices."""
        return self.invoices.where(F.col("invoice_date").isNotNull()).select("invoice_date").distinct()

    @cached_property
    def rules_small(self) -> bool:
        """Whether even all pairs of a day and a rule could be broadcast."""
        return self.broadcast_rows > 0 and self.days.count() * self._rules().count() <= self.broadcast_rows

    @cached_property
    def price_rows(self) -> DataFrame:
        """Every price row with the end of its validity (``valid_to``)."""
        return validity_intervals(self.prices, "product_id", "effective_date")

    @cached_property
    def price_sums(self) -> DataFrame:
        """One row per product and price date: the sum of that date's prices."""
        return (self.price_rows.groupBy("product_id", "effective_date", "valid_to")
                .agg(F.sum("price").alias("price_sum")))

    # ----------------------------------------------------------------- headers
    @cached_property
    def headers(self) -> DataFrame:
        """One row per invoice number whose header rows are all identical."""
        return single_version_rows(self.invoices, "invoice_id")

    @cached_property
    def dealt_lines(self) -> DataFrame:
        """Lines dealt by invoice.  All steps of a query that use them share one shuffle."""
        return self.lines if self.dealt else self.lines.repartition("invoice_id")

    @cached_property
    def line_groups(self) -> DataFrame:
        """Lines aggregated per (invoice, product): quantity sum and row count.

        They are dealt by invoice alone, which the join with the headers then reuses.
        """
        return (self.dealt_lines.groupBy("invoice_id", "product_id")
                .agg(F.sum("quantity").alias("qty"),
                     F.count(F.lit(1)).alias("line_rows")))

    @cached_property
    def priced_groups(self) -> DataFrame:
        """Headers left-joined to their line groups and the as-of price sums."""
        joined = self.headers.join(self.line_groups, "invoice_id", "left")
        return join_asof(joined, self.price_sums, "product_id", "invoice_date",
                         "effective_date", how="left", small=self.prices_small)

    @cached_property
    def summary(self) -> DataFrame:
        """Per clean header: gross_amount (null if unpriceable), line and unpriced row counts."""
        p = self.priced_groups
        return p.groupBy(*HEADER_COLUMNS).agg(
            F.sum(F.col("qty") * F.col("price_sum")).alias("gross_amount"),
            F.coalesce(F.sum("line_rows"), F.lit(0)).alias("line_rows"),
            F.coalesce(F.sum(F.when(F.col("price_sum").isNull(), F.col("line_rows"))),
                       F.lit(0)).alias("unpriced_rows"))

    @cached_property
    def kept(self) -> DataFrame:
        return self.summary.where(F.col("gross_amount").isNotNull())

    @cached_property
    def purged(self) -> DataFrame:
        """Headers removed by settlement, with the reason."""
        return (self.summary.where(F.col("gross_amount").isNull())
                .select("invoice_id", "invoice_date", "customer_id",
                        F.when(F.col("line_rows") == 0, F.lit("no_lines"))
                        .otherwise(F.lit("no_priced_line")).alias("reason")))

    # -------------------------------------------------------------- discounts
    def _rules(self) -> DataFrame:
        if self.rules is None:
            raise ValueError("this settlement was built without discount rules")
        return self.rules.select(F.col("discount_id").alias("rule_id"), "start_date",
                                 "end_date", "percent", "min_amount")

    @cached_property
    def eligible(self) -> DataFrame:
        """Every (kept invoice, rule) pair the rule qualifies for; null percents included."""
        inv = self.kept.select("invoice_id", "invoice_date", "gross_amount")
        return join_interval(inv, self._rules(), "invoice_date", "start_date", "end_date",
                             extra=F.col("gross_amount") >= F.col("min_amount"),
                             days=self.days, small=self.rules_small)

    @cached_property
    def best_discounts(self) -> DataFrame:
        """Eligible rules with the highest non-null percent per invoice; ties all kept."""
        e = self.eligible.where(F.col("percent").isNotNull())
        top = F.max("percent").over(Window.partitionBy("invoice_id"))
        return (e.withColumn("_top", top).where(F.col("percent") == F.col("_top"))
                .select("invoice_id", "gross_amount", F.col("rule_id").alias("discount_id")))

    @cached_property
    def settled(self) -> DataFrame:
        """The settled invoice table: one row per kept invoice."""
        return self.settled_arrivals.drop("received_at")

    @cached_property
    def settled_arrivals(self) -> DataFrame:
        """Every kept invoice with the discount that its date and gross amount lead to, and when its
        header arrived."""
        steps = best_rule_steps(self.days.toDF("_on"), "_on", self._rules())
        gross = F.col("gross_amount")
        step = ((F.col("invoice_date") == F.col("_on")) & (gross >= F.col("min_amount"))
                & (F.col("below").isNull() | (gross < F.col("below"))))
        j = self.kept.join(F.broadcast(steps) if self.rules_small else steps, step, "left")
        net = F.when(F.col("rule_id").isNotNull(), percent_off(gross, F.col("percent")))
        return j.select(
            "invoice_id", "employee_id", "customer_id", "branch_id", "gross_amount",
            F.col("rule_id").alias("discount_id"), net.alias("net_amount"), null_default(net, gross).alias("total_amount"),
            "invoice_date", "received_at")

    # ------------------------------------------------------------------ lines
    @cached_property
    def kept_line_rows(self) -> DataFrame:
        """Line rows of kept invoices, copies included, priced or not."""
        return self.lines.join(self.kept.select("invoice_id"), "invoice_id", "left_semi")

    def settled_lines(self) -> DataFrame:
        """Surviving lines with a dense line id in (invoice, product, quantity) order."""
        return assign_dense_ids(self.kept_line_rows, LINE_COLUMNS, "line_id")

    @cached_property
    def purged_line_rows(self) -> DataFrame:
        return self.lines.join(self.purged.select("invoice_id"), "invoice_id", "left_semi")

    @cached_property
    def kept_priced_groups(self) -> DataFrame:
        """Line groups of kept invoices with their price sums (null when unpriced).

        The invoice's gross is a window sum over the invoice partition the
        join already produced, so selecting kept invoices costs no shuffle.
        """
        p = self.priced_groups.where(F.col("product_id").isNotNull())
        gross = F.sum(F.col("qty") * F.col("price_sum")).over(Window.partitionBy("invoice_id"))
        return p.withColumn("_gross", gross).where(F.col("_gross").isNotNull()).drop("_gross")

    def line_prices(self) -> DataFrame:
        """Each line row of a clean header joined to every price row in force."""
        hl = self.lines.join(self.headers.select("invoice_id", "invoice_date"), "invoice_id")
        rows = self.price_rows.select("product_id", "effective_date", "valid_to", "price")
        j = join_asof(hl, rows, "product_id", "invoice_date", "effective_date",
                      small=self.prices_small)
        return j.select("invoice_id", "product_id", "quantity", "invoice_date",
                        "effective_date", "price",
                        (F.col("quantity") * F.col("price")).alias("line_amount"))

    def unpriced_lines(self) -> DataFrame:
        """Line rows of kept invoices whose product had no price by the invoice date."""
        kl = self.lines.join(self.kept.select("invoice_id", "invoice_date"), "invoice_id")
        j = join_asof(kl, self.price_sums.select("product_id", "effective_date", "valid_to"),
                      "product_id", "invoice_date", "effective_date", how="left",
                      small=self.prices_small)
        return (j.where(F.col("effective_date").isNull())
                .select("invoice_id", "invoice_date", "product_id", "quantity"))

    def purge_audit(self) -> DataFrame:
        """Invoices purged by reason and the partly priced ones kept: three rows."""
        s = self.summary
        purged = F.col("gross_amount").isNull()
        counts = s.agg(
            F.count_if(purged & (F.col("line_rows") == 0)).alias("no_lines"),
            F.count_if(purged & (F.col("line_rows") > 0)).alias("no_priced_line"),
            F.count_if(~purged & (F.col("unpriced_rows") > 0)).alias("partly_priced"))
        return counts.selectExpr(
            "stack(3, 'no_lines', no_lines, 'no_priced_line', no_priced_line, "
            "'partly_priced', partly_priced) as (reason, invoices)")


# ------------------------------------------------------------------ writing
SETTLEMENT_INPUTS = ["invoices", "invoice_lines", "price_history", "discount_rules"]


def write_settlement(spark: SparkSession, base_dir: str, root: str | None = None):
    """Settle and write the invoice and surviving-line tables; returns (tables, run id).

    Derived amounts are never read from a previous run, so a rerun gives the
    same tables.  Headers are written first; the surviving lines are then
    selected against the written headers (no second settlement) and given
    dense line ids.  The pair is published only when both are complete, and
    a rerun on unchanged inputs finds both written and rewrites nothing.
    """
    from caskledger.session import scratch_path
    from caskledger.sources.sinks import TableSet, file_fingerprint
    from caskledger.sources.tables import table_path

    ts = TableSet(spark, root or scratch_path(spark, "settlement"))
    run_id = file_fingerprint(spark, [table_path(base_dir, n) for n in SETTLEMENT_INPUTS])
    st = Settlement.from_tables(spark, base_dir)
    rows = st.lines.count()
    ts.write(run_id, "invoices", st.settled, rows)
    kept = ts.read(run_id, "invoices").select("invoice_id")
    lines = st.lines.join(kept, "invoice_id", "left_semi")
    ts.write(run_id, "invoice_lines", assign_dense_ids(lines, LINE_COLUMNS, "line_id", rows=rows), rows)
    ts.publish(run_id, ["invoices", "invoice_lines"])
    return ts, run_id


def settled_tables(spark: SparkSession, base_dir: str, root: str | None = None) -> tuple[DataFrame, DataFrame]:
    """The written settled invoices and surviving lines; settles only if inputs changed."""
    ts, run_id = write_settlement(spark, base_dir, root)
    return ts.read(run_id, "invoices"), ts.read(run_id, "invoice_lines")


# --------------------------------------------------------------------- queries
def settle_invoices(spark: SparkSession, base_dir: str) -> DataFrame:
    """The settled invoice table as a plan (nothing written)."""
    return Settlement.from_tables(spark, base_dir).settled


def settle_and_write(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flagship job: settle, write headers and surviving lines, return the written headers."""
    ts, run_id = write_settlement(spark, base_dir)
    return ts.read(run_id, "invoices")


def settled_invoice_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines surviving the purge, with a dense line id, as a plan."""
    return Settlement.from_tables(spark, base_dir, with_rules=False).settled_lines()


def written_settled_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """The surviving-lines table written next to the settled invoices."""
    ts, run_id = write_settlement(spark, base_dir)
    return ts.read(run_id, "invoice_lines")


def invoice_gross(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gross amount of every priceable invoice."""
    return Settlement.from_tables(spark, base_dir, with_rules=False).kept.select(
        "invoice_id", "gross_amount")


def best_discount(spark: SparkSession, base_dir: str) -> DataFrame:
    """Best eligible rules per priced invoice, ties kept."""
    return Settlement.from_tables(spark, base_dir).best_discounts


def eligible_discounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every rule each priced invoice qualifies for."""
    return Settlement.from_tables(spark, base_dir).eligible.select(
        "invoice_id", "gross_amount", F.col("rule_id").alias("discount_id"), "percent")


def invoice_net(spark: SparkSession, base_dir: str) -> DataFrame:
    """Amount after discount, for discounted invoices."""
    return (Settlement.from_tables(spark, base_dir).settled
            .where(F.col("discount_id").isNotNull())
            .select("invoice_id", "gross_amount", "discount_id", "net_amount"))


def invoice_total(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payable total of every settled invoice."""
    return Settlement.from_tables(spark, base_dir).settled.select("invoice_id", "total_amount")


def purge_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return Settlement.from_tables(spark, base_dir, with_rules=False).purge_audit()


def purged_invoices(spark: SparkSession, base_dir: str) -> DataFrame:
    return Settlement.from_tables(spark, base_dir, with_rules=False).purged


def purged_invoice_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return Settlement.from_tables(spark, base_dir, with_rules=False).purged_line_rows


def line_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    return Settlement.from_tables(spark, base_dir, with_rules=False).line_prices()


def unpriced_lines_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return Settlement.from_tables(spark, base_dir, with_rules=False).unpriced_lines()


def numbered_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every invoice line, copies included, with a dense id in the order of its columns."""
    lines = read_raw(spark, base_dir, "invoice_lines").select(*LINE_COLUMNS)
    return assign_dense_ids(lines, LINE_COLUMNS, "line_id").select("line_id", *LINE_COLUMNS)
