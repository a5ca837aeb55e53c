"""Find benchmark items inside documents, however long the documents are.

Comparing whole signatures fails for a short item in a long document, whose minima come from
elsewhere. But each minimum of an item is one of its own shingles, so a document that contains a
share of the item contains each minimum with just that chance, whatever its length. Items are
partitioned by size, with more minima, and more of them needed, for longer items. What these
searches find is confirmed by counting the item's shingles in the document.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caskledger.llm.columns import let
from caskledger.llm.storage import small, stored

#: Items of up to so many shingles take so many minima, of which so many must occur. An item of
#: which three quarters are there is missed once in a hundred thousand searches or less.
SIZE_CLASSES = ((16, 10, 1), (64, 16, 3), (None, 24, 6))

WIDTH = 5


def split(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[ \t-\r]+"), "")


def shingles(text: Column, shorter: Sequence[int] = ()) -> Column:
    """Distinct hashes of five words in a row, without regard to case; a shorter text is one
    shingle, and one without words has none. ``shorter`` names lengths under five whose rows of
    words are added, hashed as texts of that length are."""
    def short(words: Column, n: int) -> Column:
        rows = F.transform(F.sequence(F.lit(0), F.size(words) - n), lambda i: F.xxhash64(F.concat_ws(" ", *(words[i + k] for k in range(n)))))
        return F.when(F.size(words) >= n, rows).otherwise(F.array().cast("array<long>"))

    def rolled(words: Column) -> Column:
        whole = F.array(F.xxhash64(F.concat_ws(" ", words)))
        windows = F.transform(F.sequence(F.lit(0), F.size(words) - WIDTH), lambda i: F.xxhash64(*(words[i + k] for k in range(WIDTH))))
        usual = F.when(F.size(words) >= WIDTH, windows).when(F.size(words) > 0, whole).otherwise(F.array().cast("array<long>"))
        return F.concat(usual, *(short(words, n) for n in shorter)) if shorter else usual

    return F.array_distinct(let(split(text), rolled))


def minima(hashes: Column, count: int) -> Column:
    """The shingles that come first in ``count`` random orders. Each order is an exclusive or with
    another constant, which also leads back from the minimum to its shingle."""
    orders = F.transform(F.sequence(F.lit(1), F.lit(count)), lambda k: F.xxhash64(k))
    return F.transform(orders, lambda c: F.array_min(F.transform(hashes, lambda h: h.bitwiseXOR(c))).bitwiseXOR(c))


def find_contained(docs: DataFrame, items: DataFrame, percent: int = 75) -> DataFrame:
    """Which ``items`` (item_id, text) have ``percent`` of their shingles in which ``docs``
    (doc_id, text).

    Returns doc_id, text_hash, item_id, n_shared and n_item, a row for each pair. Null and empty texts contain
    nothing and are contained nowhere; rows with the same id, or none, are judged each by its
    text, and equal result rows are given once. An item of fewer than five words is contained where
    its words follow one another. Other columns are ignored.
    """
    lengths = items.select(F.size(split(F.col("text"))).alias("n")).where(F.col("n").between(1, WIDTH - 1)).distinct()
    shorter = sorted(r.n for r in lengths.collect())
    listed = stored(items.select("item_id", shingles(F.col("text")).alias("hashes")).where("size(hashes) > 0").distinct(), "items")
    size = F.size("hashes")
    chosen, needed = None, None
    for most, count, least in SIZE_CLASSES:
        fits = size <= most if most else F.lit(True)
        chosen = F.when(fits, minima(F.col("hashes"), count)) if chosen is None else chosen.when(fits, minima(F.col("hashes"), count))
        needed = F.when(fits, least) if needed is None else needed.when(fits, least)
    searched = (listed.select("item_id", "hashes", needed.alias("needed"), F.explode(chosen).alias("hash"))
                .groupBy("item_id", F.xxhash64("hashes").alias("item"), "needed", "hash").agg(F.count("*").alias("worth")))
    parts = listed.select("item_id", F.xxhash64("hashes").alias("item"), size.alias("n_item"), F.explode("hashes").alias("hash"))

    key = ["doc_id", "text_hash"]
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    held = lambda some: some.select(*key, F.explode(shingles(F.col("text"), shorter)).alias("hash"))
    found = stored(held(texts).join(small(stored(searched, "minima")), "hash")
                   .groupBy(*key, "item_id", "item", "needed").agg(F.sum("worth").alias("worth"))
                   .where("worth >= needed").select(*key, "item_id", "item"), "found")
    # Only documents with a find are counted whole.
    likely = small(stored(found.select(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash")).distinct(), "likely"))
    again = texts.join(likely, (F.col("text_hash") == F.col("hash")) & F.col("doc_id").eqNullSafe(F.col("id")), "left_semi").distinct()
    shared = (held(again).join(small(stored(parts, "parts")), "hash")
              .groupBy(*key, "item_id", "item", "n_item").agg(F.count("*").alias("n_shared"))
              .where(100 * F.col("n_shared") >= percent * F.col("n_item")))
    confirmed = found.select(F.col("doc_id").alias("d"), F.col("text_hash").alias("t"), F.col("item_id").alias("i"), F.col("item").alias("s"))
    return (shared.join(confirmed, F.expr("doc_id <=> d AND text_hash = t AND item_id <=> i AND item = s"), "left_semi")
            .select("doc_id", "text_hash", "item_id", "n_shared", "n_item").distinct())
