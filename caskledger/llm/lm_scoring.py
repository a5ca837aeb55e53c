"""Score documents by how much more a target model expects their words than a background model.

Both models are bigram models over the words of the whole corpus, counted exactly and smoothed
alike. The difference of their losses per word is low for documents like the target and high for
others, whatever their length. Documents are dealt into two folds, and each is scored by the models
of the other fold, so that none is expected because it was counted itself.

Words and pairs go by 64-bit hashes. Their counts are tables that grow with the corpus and are
joined to the words and pairs of each text, so no process holds a model.

Most pairs occur in one fold only. For the models of the other fold such a pair is unseen, and its
loss is a sum of two terms, one for each of its words. So every word counts as if its pair were
unseen, and only pairs that both folds hold are stored, with what seeing them takes off the loss.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caskledger.llm.storage import small, stored
from caskledger.llm.words import hash_words, mix, split_words, text_blocks

#: Counts that the shorter context adds to each estimate.
WORD_PRIOR, PAIR_PRIOR = 0.5, 5.0
#: Counts in target documents and in all, for each fold.
COUNTS = ("target0", "target1", "all0", "all1")
KINDS = ("target", "all")
#: Rows handed to Spark at a time.
BATCH_ROWS = 100_000


def items(text: pa.Array, pairs: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each word, or with ``pairs`` each word after another one, the hash that counts it and the number
    of its text. A text's first word is in no pair."""
    codes, starts, words = split_words(pc.ascii_lower(text))
    word = hash_words(words)[codes] if len(codes) else np.zeros(0, np.uint64)
    own = np.repeat(np.arange(len(text)), np.diff(starts))
    if not pairs:
        return word, word, own
    inside = own[1:] == own[:-1]
    return word[1:][inside], mix(mix(word[:-1]) + word[1:])[inside], own[1:][inside]


def in_batches(**columns: np.ndarray) -> Iterator[pa.RecordBatch]:
    whole = pa.RecordBatch.from_pydict({name: pa.array(c.astype(np.int64, copy=False)) for name, c in columns.items()})
    for at in range(0, whole.num_rows, BATCH_ROWS):
        yield whole.slice(at, BATCH_ROWS)


def count_items(docs: DataFrame, pairs: bool) -> DataFrame:
    """How often each word, or pair of words, occurs in ``docs`` (text, fold, target): item, COUNTS
    and for pairs also their second word."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            word, item, own = items(block.column("text"), pairs)
            _, first, which = np.unique(item, return_index=True, return_inverse=True)
            fold = block.column("fold").to_numpy()[own]
            target = block.column("target").to_numpy(zero_copy_only=False)[own]
            rows = (target & (fold == 0), target & (fold == 1), fold == 0, fold == 1)
            held = {c: np.bincount(which[r], minlength=len(first)) for c, r in zip(COUNTS, rows, strict=True)}
            if pairs:
                held |= {"item": item[first].view(np.int64), "word": word[first].view(np.int64)}
                # Equal words one after the other compress well on their way through the shuffle.
                order = np.argsort(held["word"], kind="stable")
                yield from in_batches(**{c: held[c][order] for c in ("item", "word", *COUNTS)})
            else:
                yield from in_batches(item=item[first].view(np.int64), **held)

    keys = ["item", "word"] if pairs else ["item"]
    columns = ", ".join(f"{c} long" for c in (*keys, *COUNTS))
    return docs.mapInArrow(count, columns).groupBy(*keys).agg(*(F.sum(c).alias(c) for c in COUNTS))


def items_of_texts(docs: DataFrame, pairs: bool) -> DataFrame:
    """How often each text of ``docs`` (text, text_hash) holds each of its words or pairs (n), and how
    often another word comes after it (followed)."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            _, item, own = items(block.column("text"), pairs)
            followed = np.append(own[1:] == own[:-1], False)[:len(own)]
            order = np.lexsort((item, own))
            item, own, followed = item[order], own[order], followed[order]
            new = np.ones(len(item), bool)
            new[1:] = (item[1:] != item[:-1]) | (own[1:] != own[:-1])
            at = np.flatnonzero(new)
            counts = {"n": np.diff(np.append(at, len(item)))}
            if not pairs:
                counts["followed"] = np.add.reduceat(followed.astype(np.int64), at) if len(at) else at
            yield from in_batches(text_hash=block.column("text_hash").to_numpy()[own[at]], item=item[at].view(np.int64), **counts)

    return docs.mapInArrow(find, "text_hash long, item long, n long" + ("" if pairs else ", followed long"))


class Models:
    """Target and background model of both folds, from the counts of all words."""

    def __init__(self, words: DataFrame):
        self.total = words.agg(F.count("*").alias("words"), *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in COUNTS)).first()

    def scale(self, kind: str, fold: int) -> float:
        """Scaled to the target's size, the background is smoothed as much as the target."""
        return 1.0 if kind == "target" else max(self.total[f"target{fold}"], 1) / max(self.total[f"all{fold}"], 1)

    def alone(self, kind: str, fold: int, count: Column) -> Column:
        """The probability of a word that occurs ``count`` times, whatever stands before it."""
        scale = self.scale(kind, fold)
        return (count * scale + WORD_PRIOR) / (self.total[f"{kind}{fold}"] * scale + WORD_PRIOR * max(self.total["words"], 1))

    def unseen(self, kind: str, fold: int) -> Column:
        """The loss of a text's word (n, followed) in pairs that the fold lacks: as a second word, and
        as what stands before others."""
        count = F.coalesce(f"{kind}{fold}", F.lit(0))
        context = F.log(count * self.scale(kind, fold) / PAIR_PRIOR + 1)
        return F.col("followed") * context - F.col("n") * F.log(self.alone(kind, fold, count))

    def seen(self, kind: str, fold: int) -> Column:
        """What a pair's count takes off the loss each time, given its second word's count."""
        return -F.log1p(F.col(f"{kind}{fold}") * self.scale(kind, fold) / (PAIR_PRIOR * self.alone(kind, fold, F.col(f"word_{kind}{fold}"))))


def in_both_folds(counts: DataFrame) -> DataFrame:
    return counts.where("all0 > 0 AND all1 > 0")


def score_by_models(docs: DataFrame, target: DataFrame) -> DataFrame:
    """Score each row of ``docs`` (doc_id, text); ``target`` (doc_id) names the documents to
    resemble.

    Returns doc_id, n_words, target_loss and background_loss (nats per word) and score, their
    difference: the lower, the more alike. A text without words, or null, has losses and score 0.
    Repeated ids in ``target`` count once, unknown and null ones not at all; without any target
    the target model knows nothing and expects all words alike.
    """
    wanted = target.select("doc_id").where("doc_id IS NOT NULL").distinct().withColumn("target", F.lit(True))
    marked = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    fold = F.pmod("text_hash", F.lit(2))
    dealt = marked.join(wanted, "doc_id", "left").select(
        "text", fold.cast("int").alias("fold"), F.coalesce("target", F.lit(False)).alias("target"))
    words = stored(count_items(dealt, pairs=False), "words")
    models = Models(words)
    # A word or pair that one fold lacks has the count 0 in the models that score the other.
    words = small(stored(in_both_folds(words), "shared-words"))
    word_counts = words.select(F.col("item").alias("word"), *(F.col(c).alias(f"word_{c}") for c in COUNTS))
    pairs = in_both_folds(count_items(dealt, pairs=True)).join(word_counts, "word")
    pairs = small(stored(pairs.select("item", *(models.seen(k, f).alias(f"{k}{f}") for k in KINDS for f in (0, 1))), "shared-pairs"))

    def by_other_fold(loss: Callable[[str, int], Column]) -> list[Column]:
        return [F.sum(F.when(fold == 0, loss(k, 1)).otherwise(loss(k, 0))).alias(k) for k in KINDS]

    # Equal texts are summed together, which leaves the losses per word as they are. Each has one
    # last word, which no other follows.
    texts = marked.select("text", "text_hash")
    alone = items_of_texts(texts, pairs=False).join(words, "item", "left").groupBy("text_hash").agg(
        F.sum("n").alias("n"), F.sum(F.col("n") - F.col("followed")).alias("texts"), *by_other_fold(models.unseen))
    together = items_of_texts(texts, pairs=True).join(pairs, "item").groupBy("text_hash").agg(
        F.lit(0).alias("n"), F.lit(0).alias("texts"), *by_other_fold(lambda k, f: F.col("n") * F.col(f"{k}{f}")))
    scored = alone.union(together).groupBy("text_hash").agg(
        (F.sum("n") / F.sum("texts")).cast("long").alias("n_words"),
        (F.sum("target") / F.sum("n")).alias("target_loss"), (F.sum("all") / F.sum("n")).alias("background_loss"))
    return (marked.select("doc_id", "text_hash").join(scored, "text_hash", "left")
            .select("doc_id", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("n_words", "target_loss", "background_loss")))
            .withColumn("score", F.col("target_loss") - F.col("background_loss")))
