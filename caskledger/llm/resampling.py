"""Draw the documents that read most like a target collection.

Documents are bags of hashed word runs. Each hash bucket has a gain, the log ratio of its share in
the target and in all documents, and a document's weight is the sum of its gains. Adding Gumbel
noise to the weights and taking the highest scores draws without replacement in proportion to the
exponential of the weights.

The ranks are exact without a global sort in one task: scores are stored in sorted runs, every so
many rows of each run are samples, and regular steps through the sorted samples give splitters that
cut all runs into about equal segments. Each segment is merged by one task, and the number of rows
in earlier segments turns places in a segment into ranks. Segments below the last drawn rank stay
where they are.
"""

from __future__ import annotations

import hashlib
import math
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caskledger.llm.storage import stored
from caskledger.llm.words import split_words, text_blocks

BUCKETS = 10_000
#: Runs of one to so many words are features.
WIDTH = 3
#: Most sorted runs and segments, so that the samples stay below a million rows.
MOST_RUNS = 1000

#: Lower-cases A to Z and blanks every other ASCII character that is no letter or digit.
CLEAN = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def clean_words(text: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """``split_words`` of the cleaned texts. UTF-8 writes only ASCII characters with bytes below
    128, so cleaning bytes leaves all others whole."""
    _, offsets, data = text.buffers()
    ends = np.frombuffer(offsets, np.int32)[text.offset:text.offset + len(text) + 1] if offsets else np.zeros(1, np.int32)
    raw = bytes(data)[ends[0]:ends[-1]] if data else b""
    return split_words(pa.Array.from_buffers(pa.string(), len(text), [None, pa.py_buffer(ends - ends[0]), pa.py_buffer(raw.translate(CLEAN))]))


@lru_cache(maxsize=10_000)
def appending(n: int) -> np.ndarray:
    """What appending ``n`` bytes does to a CRC-32, as four tables for the checksum's four bytes.
    CRC-32 is linear: crc(a + b) = appending(len(b)) applied to crc(a), xor crc(b)."""
    zeros = bytes(n)
    bits = np.array([zlib.crc32(zeros, 1 << i) ^ zlib.crc32(zeros) for i in range(32)], np.uint32)
    tables = np.zeros((4, 256), np.uint32)
    for i in range(32):
        tables[i // 8, np.arange(256) >> i % 8 & 1 == 1] ^= bits[i]
    return tables


def run_buckets(text: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every run of 1 to WIDTH words, one row for each length and one column for
    each first word, and where each text's words start. Runs that reach beyond their text have
    the number ``buckets``."""
    codes, starts, words = clean_words(text)
    written = [w.encode() for w in words.to_pylist()]
    alone = np.array([zlib.crc32(w) for w in written], np.uint32)
    after = np.array([zlib.crc32(b" " + w) for w in written], np.uint32)
    lengths, kind = np.unique(np.array([len(w) + 1 for w in written], np.int64), return_inverse=True)
    tables = np.array([appending(int(n)) for n in lengths]) if len(lengths) else np.zeros((1, 4, 256), np.uint32)

    left = np.repeat(starts[1:], np.diff(starts)) - np.arange(len(codes))
    out = np.full((WIDTH, len(codes)), buckets, np.int64)
    crc = alone[codes] if len(codes) else np.zeros(0, np.uint32)
    for width in range(1, WIDTH + 1):
        if width > 1:
            added = codes[width - 1:]
            crc, k = crc[:len(added)], kind[added]
            crc = (tables[k, 0, crc & 255] ^ tables[k, 1, crc >> 8 & 255] ^ tables[k, 2, crc >> 16 & 255]
                   ^ tables[k, 3, crc >> 24] ^ after[added])
        out[width - 1, :len(crc)] = np.where(left[:len(crc)] >= width, crc % buckets, buckets)
    return out, starts


def bucket_counts(texts: DataFrame, buckets: int) -> np.ndarray:
    """How many features of all ``texts`` (text) fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(buckets + 1, np.int64)
        for block in text_blocks(batches):
            found += np.bincount(run_buckets(block.column("text"), buckets)[0].ravel(), minlength=buckets + 1)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(buckets)), pa.array(found[:-1])], names=["bucket", "n"])

    out = np.zeros(buckets, np.int64)
    for r in texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[r.bucket] = r.n
    return out


def bucket_gains(everything: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target and in all texts, one
    feature added to each bucket."""
    s, t, n = float(everything.sum()), float(target.sum()), len(target)
    return np.array([math.floor(1000 * math.log((b + 1.0) * (s + n) / ((a + 1.0) * (t + n))))
                     for a, b in zip(everything.tolist(), target.tolist(), strict=True)], np.int64)


def gumbel(seed: int, doc_id: int | None) -> int:
    """Noise in thousandths that depends on the seed and the id alone."""
    h = int(hashlib.sha256(f"{seed}:{'null' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32)))


def score_documents(docs: DataFrame, gains: np.ndarray, seed: int) -> DataFrame:
    """Size, weight and score of every document."""
    worth = np.append(gains, 0)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            buckets, starts = run_buckets(block.column("text"), len(gains))
            sums = np.concatenate([[0], np.cumsum(worth[buckets].sum(axis=0))])
            n = np.diff(starts)
            weight = sums[starts[1:]] - sums[starts[:-1]]
            noise = np.array([gumbel(seed, i) for i in block.column("doc_id").to_pylist()], np.int64)
            features = sum(np.maximum(n - i, 0) for i in range(WIDTH))
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), *map(pa.array, (n, features, weight, weight + noise))],
                                             names=["doc_id", "n_words", "n_features", "weight", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, n_words long, n_features long, weight long, score long")


def splitters(runs: DataFrame, rows: int, segments: int) -> np.ndarray:
    """Scores that cut the sorted runs, of ``rows`` rows in all, into about equal segments."""
    step = max(rows // segments ** 2, 1)

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        skip = step // 2
        for batch in batches:
            yield batch.take(pa.array(np.arange(skip, batch.num_rows, step)))
            skip = (skip - batch.num_rows) % step if skip < batch.num_rows else skip - batch.num_rows

    samples = np.sort([r.score for r in runs.select("score").mapInArrow(sample, "score long").collect()])
    return np.unique(samples[[len(samples) * i // segments for i in range(1, segments)]]) if len(samples) else samples


def rank_highest(scored: DataFrame, eligible: str, share: float) -> DataFrame:
    """Add ``rank`` (1, 2, 3...) to the rows with the highest ``score``, ties by smaller doc_id:
    ``share`` of the rows that meet the condition ``eligible``, rounded down. Others get null."""
    spark = scored.sparkSession
    segments = min(max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1), MOST_RUNS)
    runs = stored(scored.withColumn("eligible", F.coalesce(F.expr(eligible), F.lit(False)))
                  .sortWithinPartitions(F.desc("eligible"), F.desc("score"), "doc_id"), "runs")
    rows = runs.where("eligible").count()
    drawn = math.floor(rows * share + 1e-9)
    cuts = splitters(runs.where("eligible"), rows, segments).astype(np.int64)

    @F.pandas_udf("int")
    def segment(score: pd.Series) -> pd.Series:
        return pd.Series(len(cuts) - np.searchsorted(cuts, score.to_numpy(), "right"), dtype="int32")

    placed = runs.withColumn("segment", F.when(F.col("eligible"), segment("score")))
    counts = {r.segment: r.n for r in placed.where("eligible").groupBy("segment").agg(F.count("*").alias("n")).collect()}
    before, offsets = 0, []
    for i in range(len(cuts) + 1):
        offsets.append(before)
        before += counts.get(i, 0)
    last = sum(o < drawn for o in offsets) - 1  # no later segment holds a drawn row

    merged = Window.partitionBy("segment").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    offset = F.element_at(F.lit(np.array(offsets, np.int64)), F.col("segment") + 1)
    rank = (offset + F.row_number().over(merged)).cast("long")
    reached = F.coalesce(F.col("segment") <= last, F.lit(False))
    ranked = placed.where(reached).withColumn("rank", F.when(rank <= drawn, rank))
    return (ranked.unionByName(placed.where(~reached).withColumn("rank", F.lit(None).cast("long")))
            .drop("segment", "eligible"))


def resample(docs: DataFrame, target: DataFrame, share: float = 0.05, least_words: int = 20, seed: int = 42,
             buckets: int = BUCKETS) -> DataFrame:
    """Score ``docs`` (doc_id, text) by their likeness to ``target`` (text), and draw some of them.

    Returns doc_id, n_words, n_features, weight, score and rank of every document; rank is null for
    those not drawn. ``share`` of the documents with at least ``least_words`` words are drawn. Null
    texts have no words and weight 0; a null id is hashed as ``null`` and comes last among ties;
    repeated rows are drawn one by one; no documents give no rows.
    """
    gains = bucket_gains(bucket_counts(docs, buckets), bucket_counts(target, buckets))
    return rank_highest(score_documents(docs, gains, seed), f"n_words >= {least_words}", share)
