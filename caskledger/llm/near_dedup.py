"""Near-duplicate documents by circulant MinHash.

One random permutation scatters a document's shingles, a second one, shifted on by one place for
each coordinate, ranks them: two permutations generate the whole signature. Bands of the signature
put documents into buckets, and links are confirmed on the documents' whole shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caskledger.llm.linking import link_buckets
from caskledger.llm.storage import stored
from caskledger.llm.words import mix, shingle_sets, text_blocks

#: Bands and coordinates in each: a pair that shares three quarters of its shingles meets in some
#: bucket with a chance of 0.9999, one that shares a quarter with 0.03.
BANDS, ROWS = 36, 5
#: Shingles that are ranked at a time, so that they stay in the processor's cache.
AT_ONCE = 1 << 16
SIGNED = "doc_id long, text_hash long, n_shingles int, low long, high long, bands array<long>"


def rank(places: np.ndarray) -> np.ndarray:
    """The second permutation, of all 32-bit numbers."""
    x = places ^ (places >> np.uint32(16))
    x *= np.uint32(0x85EBCA6B)
    x ^= x >> np.uint32(13)
    x *= np.uint32(0xC2B2AE35)
    x ^= x >> np.uint32(16)
    return x


def signatures(shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A row of BANDS * ROWS minima for each set; ``shingles`` are hashes, sets are not empty."""
    places = (mix(shingles) >> np.uint64(32)).astype(np.uint32)
    out = np.empty((len(starts) - 1, BANDS * ROWS), np.uint32)
    first = 0
    while first < len(out):
        last = max(first + 1, int(np.searchsorted(starts, starts[first] + AT_ONCE, "right")) - 1)
        some, cuts = places[starts[first]:starts[last]], starts[first:last] - starts[first]
        for k in range(out.shape[1]):
            out[first:last, k] = np.minimum.reduceat(rank(some + np.uint32(k)), cuts)
        first = last
    return out


def digest(shingles: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """128 bits for each set, in two halves, that do not depend on the order; 0 if it is empty."""
    halves = []
    for seed in (0, 0x9E3779B97F4A7C15):
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(shingles ^ np.uint64(seed)), dtype=np.uint64)])
        halves.append((sums[starts[1:]] - sums[starts[:-1]]).view(np.int64))
    return halves[0], halves[1]


def sign(docs: DataFrame, width: int) -> DataFrame:
    """Each document's number of shingles, a 128-bit digest of the set and its band keys."""
    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            shingles, starts = shingle_sets(block.column("text"), width)
            n = np.diff(starts)
            full = n > 0
            keys = np.zeros((0, BANDS), np.uint64)
            if full.any():
                minima = signatures(shingles, np.append(starts[:-1][full], starts[-1])).astype(np.uint64).reshape(-1, BANDS, ROWS)
                keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), minima.shape[:2])
                for k in range(ROWS):
                    keys = mix(keys + minima[:, :, k])
            ends = np.concatenate([[0], np.cumsum(full * BANDS)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), block.column("text_hash"), pa.array(n.astype(np.int32)),
                 *map(pa.array, digest(shingles, starts)), pa.ListArray.from_arrays(ends, pa.array(keys.reshape(-1).view(np.int64)))],
                names=["doc_id", "text_hash", "n_shingles", "low", "high", "bands"])

    return docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).mapInArrow(signed, SIGNED)


def whole_sets(docs: DataFrame, width: int) -> DataFrame:
    """The shingles of each text (node, text)."""
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            shingles, starts = shingle_sets(block.column("text"), width)
            yield pa.RecordBatch.from_arrays(
                [block.column("node"), pa.ListArray.from_arrays(starts.astype(np.int32), pa.array(shingles.view(np.int64)))],
                names=["node", "items"])

    return docs.select("node", "text").mapInArrow(sets, "node long, items array<long>")


def group_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 75) -> DataFrame:
    """Group the rows of ``docs`` (doc_id, text) that share at least ``percent`` of the union of
    their distinct shingles of ``width`` words, directly or through others.

    Returns doc_id, text_hash, n_shingles, component_id (the smallest id in the group) and kept (whether
    that is its own). Texts with equal shingles are compared once. Shorter texts are one shingle;
    null texts and texts without words link with nothing. Rows with the same id are judged each by
    its text, and a null id is only kept in a group without other ids.
    """
    docs = docs.select("doc_id", "text")
    signed = stored(sign(docs, width), "signed")
    # One node for each distinct set, and one document by which to fetch its text.
    nodes = stored(signed.where("n_shingles > 0").groupBy("low", "high")
                   .agg(F.min("doc_id").alias("first"), F.min(F.struct("text_hash", "doc_id")).alias("holder"),
                        F.first("n_shingles").alias("size"), F.first("bands").alias("bands"))
                   .withColumn("node", F.monotonically_increasing_id()), "nodes")
    banded = nodes.select("node", "size", F.explode("bands").alias("bucket"))
    shared = banded.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket")
    members = stored(banded.join(shared, "bucket"), "members")

    meeting = nodes.join(members.select("node").distinct(), "node").select("node", "holder")
    texts = docs.join(meeting, (F.xxhash64("text") == F.col("holder.text_hash")) & docs.doc_id.eqNullSafe(F.col("holder.doc_id")))
    sets = stored(whole_sets(texts, width).dropDuplicates(["node"]), "sets")
    groups = link_buckets(members, sets, percent)

    first = nodes.join(groups, "node", "left").select("low", "high", "first", F.coalesce("component", "node").alias("component"))
    lowest = first.groupBy("component").agg(F.min("first").alias("component_id"))
    named = first.join(lowest, "component").select("low", "high", "component_id")
    return (signed.drop("bands").join(named, ["low", "high"], "left")
            .withColumn("component_id", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")))
            .select("doc_id", "text_hash", F.col("n_shingles").cast("long"), "component_id",
                    F.expr("doc_id <=> component_id").alias("kept")))
