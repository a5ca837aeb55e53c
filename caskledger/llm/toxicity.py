"""Score texts for toxicity by the labelled examples nearest to them.

A text is a TF-IDF vector over its words, in which stems that tell toxic from clean examples weigh
more. Each stem lists the examples that hold it in blocks, with the block's largest weight, so that a
search can bound what a block offers and skip it once enough nearer examples are known: the neighbours
are exact. They vote with their cosine, and votes become probabilities by how votes among the examples
themselves turned out. The neighbours are returned as evidence.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caskledger.llm.storage import stored
from caskledger.llm.words import split_words, text_blocks

#: Most labelled texts that serve as examples. They live in each worker's memory; documents and
#: document frequencies are never sampled.
MAX_EXAMPLES = 10_000
#: A word is known if so many examples hold it. Others tell nothing about which are near.
LEAST_HOLDERS = 2
#: A stem tells of toxicity if its link with the label is far beyond chance (chi-squared, one degree).
LEAST_CHI2 = 30.0
NEIGHBOURS = 15
#: Examples in a block of the index, and blocks searched before any is skipped.
BLOCK, FIRST_BLOCKS = 512, 4
#: Stems held by more than one in so many examples are summed for all examples and many texts at once.
COMMON, TEXTS_AT_ONCE = 10, 128
#: Weight of the general share of toxic examples in each vote.
DOUBT = 0.2

TERMS = "doc_id long, text_hash long, stems array<int>, times array<int>"
#: What separates words within a chunk between white space.
NO_LETTERS = r"[^\p{L}\p{N}_]+"


def ranges(begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """For each begin as many numbers as its size says, counting up from it."""
    return np.repeat(begins - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def word_stems(chunks: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """The words in chunks between white space, each with a blank after it, and their beginnings of
    4 to 8 letters, which inflected and compound forms share; before them the number of their chunk."""
    split = pc.split_pattern_regex(chunks, NO_LETTERS)
    own = np.repeat(np.arange(len(chunks)), pc.list_value_length(split).to_numpy(zero_copy_only=False))
    words = pc.list_flatten(split)
    letters = pc.utf8_length(words).to_numpy(zero_copy_only=False)
    stems = [pc.binary_join_element_wise(words.filter(pa.array(letters > 0)), " ", "")]
    stems += [pc.utf8_slice_codeunits(words.filter(pa.array(letters > n)), 0, n) for n in range(4, 9)]
    return np.concatenate([own[letters > n] for n in (0, *range(4, 9))]), pa.concat_arrays(stems)


def stems_of_texts(text: pa.Array, known: pa.Array | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """Each ``known`` stem of each text once: the number of the text, that of the stem, how often it
    occurs, and the stems that are numbered."""
    codes, starts, chunks = split_words(pc.utf8_lower(text))
    own, stems = word_stems(chunks)
    if known is None:
        coded = stems.dictionary_encode()
        numbers, known = coded.indices, coded.dictionary
    else:
        numbers = pc.index_in(stems, value_set=known)
    held = numbers.is_valid().to_numpy(zero_copy_only=False)
    own, numbers = own[held], numbers.drop_null().to_numpy()
    numbers = numbers[np.argsort(own, kind="stable")].astype(np.int64)
    sizes = np.bincount(own, minlength=len(chunks))
    begins, each = (np.cumsum(sizes) - sizes)[codes], sizes[codes]
    texts = np.repeat(np.repeat(np.arange(len(text)), np.diff(starts)), each)
    keys, times = np.unique(texts * len(known) + numbers[ranges(begins, each)], return_counts=True)
    return keys // max(len(known), 1), keys % max(len(known), 1), times, known


def stem_counts(examples: DataFrame) -> DataFrame:
    """In how many toxic and clean examples each stem occurs."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            texts, held, _, stems = stems_of_texts(block.column("text"))
            toxic = block.column("toxic").to_numpy()[texts] == 1
            counts = [np.bincount(held[rows], minlength=len(stems)) for rows in (toxic, ~toxic)]
            yield pa.RecordBatch.from_arrays([stems, *map(pa.array, counts)], names=["stem", "toxic", "clean"])

    return (examples.select("text", "toxic").mapInArrow(count, "stem string, toxic long, clean long")
            .groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))


def known_stems(examples: DataFrame) -> tuple[pa.Array, np.ndarray]:
    """All words that several examples hold and the beginnings that tell of toxicity, with their
    importance: the strength of the link with the label for telling ones, 1 for all others."""
    sizes = {r.toxic: r.n for r in examples.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    toxic, clean = float(sizes.get(1, 0)), float(sizes.get(0, 0))
    a, b = F.col("toxic"), F.col("clean")
    gap = a * F.lit(clean) - b * F.lit(toxic)
    chi2 = F.try_divide((toxic + clean) * gap * gap, (a + b) * (toxic + clean - a - b) * F.lit(toxic * clean))
    telling = F.coalesce((chi2 >= LEAST_CHI2) & (a >= b) & (a + b > 2), F.lit(False))
    found = (stem_counts(examples).where(a + b >= LEAST_HOLDERS)
             .select("stem", F.when(telling, F.sqrt(chi2)).otherwise(1.0).alias("importance"), telling.alias("telling"))
             .where(F.col("telling") | F.endswith("stem", F.lit(" "))).orderBy("stem").toArrow())
    return found["stem"].combine_chunks(), found["importance"].to_numpy()


def describe(docs: DataFrame, vocabulary: pa.Array) -> DataFrame:
    """The known stems of each document and how often each occurs."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            texts, held, times, _ = stems_of_texts(block.column("text"), vocabulary)
            at = pa.array(np.searchsorted(texts, np.arange(block.num_rows + 1)), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), block.column("text_hash"),
                 *(pa.ListArray.from_arrays(at, pa.array(c.astype(np.int32))) for c in (held, times))],
                names=["doc_id", "text_hash", "stems", "times"])

    return docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).mapInArrow(find, TERMS)


def count_holders(described: DataFrame, stems: int) -> np.ndarray:
    """How many documents hold each stem."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(stems, np.int64)
        for batch in batches:
            total += np.bincount(batch.column("stems").flatten().to_numpy(zero_copy_only=False), minlength=stems)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], names=["stem", "n"])

    found = described.select("stems").mapInArrow(count, "stem long, n long").groupBy("stem").agg(F.sum("n").alias("n")).toArrow()
    held = np.zeros(stems, np.int64)
    held[found["stem"].to_numpy()] = found["n"].to_numpy()
    return held


def vectors(batch: pa.RecordBatch | pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each row's stems start (one entry more than rows), all stems, and their times."""
    sizes = pc.list_value_length(batch["stems"]).to_numpy(zero_copy_only=False)
    flat = [pc.list_flatten(batch[c]).to_numpy(zero_copy_only=False) for c in ("stems", "times")]
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]), flat[0].astype(np.int64), flat[1]


class Examples:
    """Labelled texts as an inverted index in blocks, with calibrated votes."""

    def __init__(self, ids: list, labels: np.ndarray, starts: np.ndarray, terms: np.ndarray, times: np.ndarray, worth: np.ndarray):
        """``terms`` and ``times`` hold the stems of each example one after another, ``worth`` the
        weight of each stem."""
        self.ids, self.labels, self.worth = ids, labels.astype(float), worth
        self.share = (self.labels.sum() + 0.5) / (len(ids) + 1)
        weights = self.weigh(starts, terms, times)
        rows = np.repeat(np.arange(len(ids)), np.diff(starts))

        common = np.flatnonzero(np.bincount(terms, minlength=len(worth)) * COMMON > len(ids))
        self.column = np.full(len(worth), -1, np.int32)
        self.column[common] = np.arange(len(common))
        column = self.column[terms]
        # Every executor keeps a copy of the index, so it is held in short numbers.
        self.common = np.zeros((len(common), len(ids)), np.float32)
        self.common[column[column >= 0], rows[column >= 0]] = weights[column >= 0]

        rare = np.flatnonzero(column < 0)
        rare = rare[np.lexsort((rows[rare], terms[rare]))]
        self.rows, self.weights = rows[rare].astype(np.int32), weights[rare].astype(np.float32)
        # Postings of one stem within one block of examples follow one another.
        self.blocks = -(-len(ids) // BLOCK)
        keys, begins = np.unique(terms[rare] * self.blocks + self.rows // BLOCK, return_index=True)
        self.most = np.maximum.reduceat(self.weights, begins) if len(keys) else self.weights
        self.begins = np.append(begins, len(rare)).astype(np.int32)
        self.block = (keys % self.blocks).astype(np.int32)
        self.first = np.searchsorted(keys, np.arange(len(worth) + 1) * self.blocks).astype(np.int32)
        self.calibrate(starts, terms, times)

    def weigh(self, starts: np.ndarray, terms: np.ndarray, times: np.ndarray) -> np.ndarray:
        own = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
        weights = (1 + np.log(times)) * self.worth[terms]
        return weights / np.sqrt(np.bincount(own, weights ** 2, len(starts) - 1))[own]

    def nearest(self, starts: np.ndarray, terms: np.ndarray, times: np.ndarray, k: int = NEIGHBOURS) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each text the ``k`` examples of largest cosine above 0 and these cosines; ties go to
        the first."""
        weights, column, common = self.weigh(starts, terms, times), self.column[terms], self.common.astype(float)
        for at in range(0, len(starts) - 1, TEXTS_AT_ONCE):
            ends = starts[at:at + TEXTS_AT_ONCE + 1]
            here = np.flatnonzero(column[ends[0]:ends[-1]] >= 0) + ends[0]
            texts = np.zeros((len(ends) - 1, len(common)))
            texts[np.searchsorted(ends, here, "right") - 1, column[here]] = weights[here]
            for cosines, a, b in zip(texts @ common, ends[:-1], ends[1:], strict=True):
                rare = np.flatnonzero(column[a:b] < 0) + a
                yield self.search(cosines, terms[rare], weights[rare], k)

    def search(self, cosines: np.ndarray, terms: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Add the rarer ``terms`` to what the common ones gave, in blocks that may hold neighbours."""
        first = self.first[terms]
        sizes = self.first[terms + 1] - first
        lists, worth = ranges(first, sizes), np.repeat(weights, sizes)
        block = self.block[lists]
        bound = (np.maximum.reduceat(cosines, np.arange(0, len(cosines), BLOCK))
                 + np.bincount(block, worth * self.most[lists], self.blocks))

        def add(chosen: np.ndarray) -> np.ndarray:
            some = chosen[block]
            begins = self.begins[lists[some]]
            sizes = self.begins[lists[some] + 1] - begins
            postings = ranges(begins, sizes)
            gained = np.repeat(worth[some], sizes) * self.weights[postings]
            cosines[:] += np.bincount(self.rows[postings], gained, len(cosines))
            return cosines[np.repeat(chosen, BLOCK)[:len(cosines)]]

        likely = np.zeros(self.blocks, bool)
        likely[np.argsort(-bound, kind="stable")[:FIRST_BLOCKS]] = True
        known = add(likely)
        reached = np.partition(known, -k)[-k] if len(known) > k else 0.0
        others = ~likely & (bound >= reached - 1e-9)
        if others.any():
            add(others)
        found = np.flatnonzero(np.repeat(likely | others, BLOCK)[:len(cosines)] & (cosines > 0) & (cosines >= reached - 1e-9))
        # Rounded, so that equal examples tie whatever the order of the sums.
        near = np.round(cosines[found], 10)
        best = np.lexsort((found, -near))[:k]
        return found[best], near[best]

    def vote(self, found: np.ndarray, cosines: np.ndarray) -> float:
        return (cosines @ self.labels[found] + DOUBT * self.share) / (cosines.sum() + DOUBT)

    def calibrate(self, *examples: np.ndarray) -> None:
        """How often examples are toxic at each level of the others' vote, made monotone by
        pooling neighbours; and how often where no other example is near."""
        votes, bare = [], []
        for i, (found, cosines) in enumerate(self.nearest(*examples, NEIGHBOURS + 1)):
            others = np.flatnonzero(found != i)[:NEIGHBOURS]
            if len(others):
                votes.append((self.vote(found[others], cosines[others]), self.labels[i]))
            else:
                bare.append(self.labels[i])
        self.bare = (sum(bare) + self.share) / (len(bare) + 1)
        pools: list[list[float]] = []
        for v, y in sorted(votes):
            pools.append([v, y, 1])
            while len(pools) > 1 and pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]:
                v, y, n = pools.pop()
                pools[-1] = [(pools[-1][0] * pools[-1][2] + v * n) / (pools[-1][2] + n), pools[-1][1] + y, pools[-1][2] + n]
        self.levels = [0.0, *(p[0] for p in pools), 1.0]
        self.rates = [0.0, *((p[1] + self.share) / (p[2] + 1) for p in pools), 1.0]

    def score(self, found: np.ndarray, cosines: np.ndarray) -> tuple[float, list[dict]]:
        if not len(found):
            return float(self.bare), []
        evidence = [{"doc_id": self.ids[i], "toxic": int(self.labels[i]), "cosine": float(c)} for i, c in zip(found[:3], cosines, strict=False)]
        return float(np.interp(self.vote(found, cosines), self.levels, self.rates)), evidence


def score_toxicity(docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES) -> DataFrame:
    """Score each row of ``docs`` (doc_id, text) by examples that ``labels`` (doc_id, toxic) marks.

    Returns doc_id, text_hash, score (0 to 1) and evidence, the nearest examples. At most ``max_examples``
    labelled documents, chosen by a hash of their id, are used as examples; every document is scored and
    counts towards document frequencies. Where an id, or equal texts, have several labels, the highest
    holds, and null ids or labels are no examples. A null or empty text, like any that shares no known
    word with an example, gets the share of toxic examples among those without neighbours; without
    examples it is 0.5.
    """
    chosen = (labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL")
              .groupBy("doc_id").agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples))
    examples = stored(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id")
                      .groupBy("text").agg(F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic")), "examples")
    vocabulary, importance = known_stems(examples)
    described = stored(describe(docs, vocabulary), "stems")
    worth = importance * (np.log((described.count() + 1) / (count_holders(described, len(vocabulary)) + 1)) + 0.1)

    marked = examples.select(F.xxhash64("text").alias("text_hash"), "toxic")
    known = describe(examples, vocabulary).join(F.broadcast(marked), "text_hash").orderBy("doc_id", "text_hash").toArrow()
    index = Examples(known["doc_id"].to_pylist(), known["toxic"].to_numpy(), *vectors(known), worth) if len(known) else None

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [index.score(*near) for near in index.nearest(*vectors(batch))] if index else [(0.5, [])] * batch.num_rows
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_hash"), pa.array([s for s, _ in out], pa.float64()),
                 pa.array([e for _, e in out], pa.list_(pa.struct([("doc_id", pa.int64()), ("toxic", pa.int32()), ("cosine", pa.float64())])))],
                names=["doc_id", "text_hash", "score", "evidence"])

    return described.mapInArrow(score, "doc_id long, text_hash long, score double, evidence array<struct<doc_id: long, toxic: int, cosine: double>>")
