"""Groups of similar items, found from shared buckets and confirmed on whole sets.

Buckets come from locality-sensitive hashing. Testing all pairs in a bucket would grow with the
square of its size, so each bucket first tests its members against one of them, twice with another
choice. What these links join needs no further test between its members; only members that are
still apart are compared with each other, so that no link between groups is lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caskledger.llm.storage import stored

#: Members of a bucket that are compared with as many others in one row.
BLOCK = 250


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each node of ``links`` (a, b) can reach, as (node, component).

    Alternating star contraction: every node hooks its larger, then its smaller neighbours onto
    the smallest one it knows, until only stars are left. No step gathers a node's neighbours, so
    a node may have any number of them. Links to nowhere are ignored, and a node that only links
    to itself is no part of the result.
    """
    def hook(links: DataFrame, larger: bool) -> DataFrame:
        both = links.union(links.select("b", "a")) if larger else links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        near = both.join(least, "a")
        moved = near.where("b > a" if larger else "b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        if not larger:
            moved = moved.union(least.select("a", F.col("least").alias("b")))
        return moved.where("a != b").distinct()

    def only_stars(links: DataFrame) -> bool:
        ends = links.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(
            links.select("b", F.lit(0), F.lit(1)))
        return ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up > 0 AND up + down > 1").isEmpty()

    links = stored(hook(hook(links.where("a != b").select("a", "b"), True), False), "links")
    while not only_stars(links):
        links = stored(hook(hook(links, True), False), "links")
    return (links.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()))


def confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those ``pairs`` (a, b) whose ``sets`` (node, items) share ``percent`` of their union."""
    one = sets.select(F.col("node").alias("a"), F.col("items").alias("left"))
    other = sets.select(F.col("node").alias("b"), F.col("items").alias("right"))
    shared = F.size(F.array_intersect("left", "right"))
    return (pairs.join(one, "a").join(other, "b")
            .withColumn("shared", shared)
            .where(100 * F.col("shared") >= percent * (F.size("left") + F.size("right") - F.col("shared")))
            .select("a", "b"))


def link_groups(apart: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Which groups ``at`` have a link between two of their members (bucket, node, at) that share
    a bucket, as (a, b).

    A bucket is cut into blocks of about BLOCK members, and each row compares two blocks, so that
    no bucket is too large for a task and only links between groups become rows. Two sets differ in
    at least as many items as their 128 marks do, which spares most pairs a comparison of the sets.
    """
    def marks(half: int) -> Column:
        """64 bits, each telling whether an odd number of the items in this half falls on it."""
        return F.expr(f"aggregate(items, 0L, (bits, item) -> if((item & 64) = {half}, bits ^ shiftleft(1L, int(item & 63)), bits))")

    marked = sets.select("node", F.struct("items", marks(0).alias("one"), marks(64).alias("two")).alias("set"))
    blocks = apart.groupBy("bucket").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    dealt = (apart.join(blocks, "bucket").withColumn("own", F.pmod(F.hash("node"), "blocks"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("bucket", F.least("own", "other").alias("first"), F.greatest("own", "other").alias("second"), "node", "at"))
    held = (dealt.join(marked, "node").groupBy("bucket", "first", "second")
            .agg(F.collect_list(F.struct("at", "set.*")).alias("held")))

    def similar(x: Column, y: Column) -> Column:
        n, m = F.size(x["items"]), F.size(y["items"])
        apart = F.bit_count(x["one"].bitwiseXOR(y["one"])) + F.bit_count(x["two"].bitwiseXOR(y["two"]))
        alike = (100 * F.least(n, m) >= percent * F.greatest(n, m)) & ((100 + percent) * apart <= (100 - percent) * (n + m))
        # The union is both sizes less what is shared.
        return (x["at"] < y["at"]) & alike & ((100 + percent) * F.size(F.array_intersect(x["items"], y["items"])) >= percent * (n + m))

    links = F.transform("held", lambda x: F.array_distinct(F.transform(
        F.filter("held", lambda y: similar(x, y)), lambda y: F.struct(x["at"].alias("a"), y["at"].alias("b")))))
    return held.select(F.inline(F.array_distinct(F.flatten(links)))).distinct()


def link_buckets(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Components (node, component) of the similar items among ``members`` (bucket, node).

    ``sets`` (node, items) gives each member's distinct items. Two nodes are linked if they share
    a bucket and ``percent`` of their union. If ``members`` has the number of items as ``size``,
    pairs of too different sizes are not fetched.
    """
    if "size" not in members.columns:
        members = members.withColumn("size", F.lit(1))
    groups = None
    for turn in range(3):
        known = connected_components(groups) if turn else None
        apart = (members.withColumn("at", F.col("node")) if known is None else
                 members.join(known, "node", "left").withColumn("at", F.coalesce("component", "node")).drop("component"))
        hub = F.min(F.struct(F.xxhash64("node", F.lit(turn)), "node", "at", "size")).alias("hub")
        spread = apart.groupBy("bucket").agg(F.min("at").alias("low"), F.max("at").alias("high"), hub).where("low < high")
        if turn == 2:
            found = link_groups(apart.join(spread.select("bucket"), "bucket"), sets, percent)
        else:
            pairs = (apart.join(spread.select("bucket", "hub"), "bucket").where("at != hub.at")
                     .where(100 * F.least("size", "hub.size") >= percent * F.greatest("size", "hub.size"))
                     .select(F.col("node").alias("a"), F.col("hub.node").alias("b")).distinct())
            found = confirm(pairs, sets, percent)
        # What earlier turns joined stays together by each node's link to its component.
        found = stored(found, "confirmed")
        groups = found if known is None else found.union(known.select(F.col("node").alias("a"), F.col("component").alias("b")))
    return known if found.isEmpty() else connected_components(groups)
