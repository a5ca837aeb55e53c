"""Mix sources of text to target weights.

Every source is to deliver words in proportion to its weight, but none is repeated more than a few
times. What a source at that limit can't deliver goes to the others by weight, until none is above.
A target becomes whole repetitions of the source and part of another one: documents are lined up by
a seeded hash, and the part takes them from the start. The document at its end is cut, so that a
source misses its target by rounding only.

The place where a part ends is found digit by digit: words are summed by the next digits of the
hash, and only documents that share all digits so far are looked at again. No source, however
large, is sorted or gathered anywhere.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caskledger.llm.storage import BROADCAST_ROWS, stored

WORD = r"[^\x20\x09-\x0D]+"
#: The places between a word and the white space after it.
WORD_END = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"
#: Documents are lined up by hashes of LEVELS times DIGITS bits.
LEVELS, DIGITS = 5, 12


def measure(docs: DataFrame, seed: int = 0) -> DataFrame:
    """``docs`` (doc_id, source, text) with their size in words and their place in line."""
    return docs.select(
        "doc_id", "source", "text", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 64 - LEVELS * DIGITS).alias("place"))


def same(a: str, b: str) -> Column:
    return F.col(a).eqNullSafe(F.col(b))


def fill_targets(sources: DataFrame, total: float, max_epochs: int) -> DataFrame:
    """Add ``target`` to a stored table of sources (source_size, weight): shares of ``total`` by
    weight, none above ``max_epochs`` times the source's size."""
    most, weight, level, full = F.col("source_size") * max_epochs, F.col("weight"), 0.0, -1
    while True:
        at_limit = most <= weight * level
        now = sources.agg(F.count_if(at_limit).alias("full"), F.sum(F.when(at_limit, most)).alias("given"),
                          F.sum(F.when(~at_limit, weight)).alias("open")).first()
        if now.full == full or not now.open:
            return sources.withColumn("target", F.least(most.cast("double"), weight * F.lit(level)))
        full, level = now.full, (total - (now.given or 0)) / now.open


def plan_mix(measured: DataFrame, weights: DataFrame, total: float | None = None, max_epochs: int = 3) -> DataFrame:
    """How much to take of each source: one row per source, for ``take_mix``.

    ``measured`` is a stored result of ``measure``, its text not needed; ``weights`` has one row
    (source, weight) for each source, null included. ``total`` is the size of the mix in words, by
    default that of all documents. Sources without a positive weight give nothing.
    """
    sizes = measured.groupBy("source").agg(F.sum("size").alias("source_size"))
    weights = weights.select(F.col("source").alias("weighed"), F.greatest("weight", F.lit(0)).alias("weight"))
    sources = stored(sizes.join(weights, same("source", "weighed"), "left").select(
        "source", "source_size", F.coalesce("weight", F.lit(0)).alias("weight")), "sources")
    few = sources.count() <= BROADCAST_ROWS
    if total is None:
        total = sources.agg(F.sum("source_size")).first()[0] or 0

    rates = (fill_targets(sources, total, max_epochs).withColumn("words", F.round("target").cast("long"))
             .withColumn("epochs", F.when(F.col("source_size") > 0, F.expr("words DIV source_size")).otherwise(0)))
    cuts = rates.select(F.col("source").alias("of"), F.lit(0).cast("long").alias("cut"),
                        (F.col("words") - F.col("epochs") * F.col("source_size")).alias("left"))
    line = Window.partitionBy("source").orderBy("digits")
    for level in range(LEVELS - 1, -1, -1):
        low = level * DIGITS
        cuts = (measured.where("size > 0")
                .join(F.broadcast(cuts) if few else cuts,
                      same("source", "of") & (F.shiftright("place", low + DIGITS) == F.col("cut")))
                .groupBy("source", F.shiftright("place", low).alias("digits"), "left").agg(F.sum("size").alias("tied"))
                .withColumn("before", F.sum("tied").over(line) - F.col("tied"))
                .where("before <= left AND left < before + tied")
                .select(F.col("source").alias("of"), F.col("digits").alias("cut"), (F.col("left") - F.col("before")).alias("left"), "tied"))
        cuts = cuts if level == 0 else cuts.drop("tied")
    planned = stored(rates.join(cuts, same("source", "of"), "left").select(
        F.col("source").alias("of"), "source_size", "target", "epochs", "cut", "left", "tied"), "mix")
    return F.broadcast(planned) if few else planned


def take_mix(measured: DataFrame, plan: DataFrame) -> DataFrame:
    """What the mix takes of each document.

    Adds source_size and target, ``copies`` (how often the whole text is taken), ``part`` (words
    taken from the start of one more copy) and ``taken`` (all words taken). Rows with equal ids
    stand at the same place in line and share what is left there. Empty and null texts have size 0
    and are never taken; a null source is a source like any other.
    """
    first = F.coalesce(F.col("place") < F.col("cut"), F.lit(False)) & (F.col("size") > 0)
    part = F.when(F.col("place") == F.col("cut"), F.floor(F.col("left") * F.col("size") / F.col("tied"))).otherwise(0)
    return (measured.join(plan, same("source", "of"))
            .withColumn("copies", F.when(F.col("size") > 0, F.col("epochs") + first.cast("long")).otherwise(0))
            .withColumn("part", F.coalesce(part, F.lit(0)).cast("long"))
            .withColumn("taken", F.col("copies") * F.col("size") + F.col("part"))
            .drop("of", "epochs", "cut", "left", "tied", "place"))


def mixed_texts(measured: DataFrame, plan: DataFrame) -> DataFrame:
    """The texts of the mix (doc_id, source, text), repeated as often as the plan takes them."""
    cut = F.array_join(F.slice(F.split("text", WORD_END), F.lit(1), F.col("part").cast("int")), "")
    return take_mix(measured, plan).select("doc_id", "source", F.explode(F.concat(
        F.array_repeat("text", F.col("copies").cast("int")),
        F.when(F.col("part") > 0, F.array(cut)).otherwise(F.array().cast("array<string>")))).alias("text"))
