"""An index of date intervals: which of many rules hold on a day, without comparing all of them.

Days are numbered, and blocks of 1, 2, 4, 8... days form a tree.  An interval is cut into the few
largest blocks that it covers exactly, at most two of each size, and a day lies in one block of
each size.  So a rule and a day meet in exactly one block if the rule holds on the day, and in none
otherwise: an equi-join on the block finds every pair once, however many rules overlap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: The largest block has 2**TOP days, which is all years that dates can be written for.
TOP = 22


def _number(day: Column) -> Column:
    """Days since the first of January of year 1."""
    return F.unix_date(day) + 719162


def rule_blocks(rules: DataFrame, start: str, end: str) -> DataFrame:
    """``rules`` with a row and ``_block`` for each block of their interval, both ends inclusive.

    A null ``end`` is open.  Rules without a start, or that end before it, have no blocks.
    """
    # Blocks of one size inside the interval run from first to last.  The next larger blocks around
    # them are inside too, except around a first one that is odd and a last one that is even.
    first, last = "shiftright(_from + shiftleft(1, size) - 1, size)", "(shiftright(_to + 1, size) - 1)"
    blocks = F.expr(f"""flatten(transform(sequence(0, {TOP}), size -> filter(array(
        if({first} <= {last} AND {first} % 2 = 1, shiftleft(1, {TOP} - size) + {first}, NULL),
        if({first} <= {last} AND {last} % 2 = 0, shiftleft(1, {TOP} - size) + {last}, NULL)), b -> b IS NOT NULL)))""")
    return (rules.withColumn("_from", _number(F.col(start)))
            .withColumn("_to", F.coalesce(_number(F.col(end)), F.lit((1 << TOP) - 1)))
            .withColumn("_block", F.explode(blocks)).drop("_from", "_to"))


def day_blocks(days: DataFrame, day: str) -> DataFrame:
    """``days`` with a row and ``_block`` for each block around the day."""
    return days.withColumn("_day", _number(F.col(day))).withColumn("_block", F.explode(F.expr(
        f"transform(sequence(0, {TOP}), size -> shiftleft(1, {TOP} - size) + shiftright(_day, size))"))).drop("_day")


def rules_on_days(days: DataFrame, day: str, rules: DataFrame, start: str, end: str) -> DataFrame:
    """Every pair of a distinct day and a rule that holds on it."""
    return day_blocks(days, day).join(rule_blocks(rules, start, end), "_block").drop("_block")


def _staircase(rules: DataFrame, key: str) -> DataFrame:
    """Drop rules that never win within their ``key``: one with a lower minimum is better."""
    lower = Window.partitionBy(key).orderBy("min_amount", F.desc("_merit")).rowsBetween(Window.unboundedPreceding, -1)
    return (rules.withColumn("_best", F.max("_merit").over(lower))
            .where(F.col("_best").isNull() | (F.col("_merit") > F.col("_best"))).drop("_best"))


def best_rule_steps(days: DataFrame, day: str, rules: DataFrame) -> DataFrame:
    """The best rule of each distinct day as a step function of the amount.

    ``rules`` are (rule_id, start_date, end_date, percent, min_amount).  A rule is eligible from its
    minimum amount on, and the best one has the highest percent, then the lowest id.  Returns
    ``day``, min_amount, below (the amount at which the next step begins, null for the last one),
    rule_id and percent; below the first step no rule is eligible.  Null minimums and percents never win.

    Rules that can't win drop out within their blocks already, so a day only looks at the few
    that are left in the blocks around it.
    """
    able = (rules.where(F.col("percent").isNotNull() & F.col("min_amount").isNotNull())
            .withColumn("_merit", F.struct("percent", (-F.col("rule_id")).alias("low_id"))))
    blocks = _staircase(rule_blocks(able, "start_date", "end_date").select("_block", "min_amount", "_merit"), "_block")
    steps = _staircase(day_blocks(days, day).join(blocks, "_block").drop("_block"), day)
    return steps.select(
        day, "min_amount", F.lead("min_amount").over(Window.partitionBy(day).orderBy("min_amount")).alias("below"),
        (-F.col("_merit.low_id")).alias("rule_id"), F.col("_merit.percent").alias("percent"))
