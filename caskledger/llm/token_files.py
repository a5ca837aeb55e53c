"""Token ids of a corpus in ORC files, in document order.

Each file holds a contiguous range of document ids, sorted. Integer run-length encoding packs the
ids, a row index and a Bloom filter on ``doc_id`` let a reader skip stripes that lack the
documents it asks for, and readers can take stripes in parallel.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caskledger.llm.tokens import encoded_blocks

FILE_SCHEMA = "part int, part_start long, doc_id long, n_tokens long, tokens array<int>"
ORC_OPTIONS = {
    "orc.create.index": "true",
    "orc.row.index.stride": "1000",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
    "orc.stripe.size": str(64 << 20),
    "compression": "zstd",
}


def write_token_files(docs: DataFrame, path: str, tokenizer: str) -> None:
    """Encode ``docs`` (doc_id, text) with the tokenizer JSON ``tokenizer`` and write them to
    ``path``, which must not exist.

    The text is range-partitioned before it is encoded, so that sampling for the ranges costs no
    encoding. A null text is an empty one; a null id comes first; rows with the same id stand
    next to each other, ordered by a hash of their text. Other columns are ignored.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, written = TaskContext.get().partitionId(), 0
        for block, ids, starts in encoded_blocks(batches, tokenizer):
            yield pa.RecordBatch.from_arrays([
                pa.array(np.full(block.num_rows, part, np.int32)), pa.array(starts[:-1] + written),
                block.column("doc_id"), pa.array(np.diff(starts)),
                pa.ListArray.from_arrays(starts.astype(np.int32), ids.astype(np.int32))],
                names=["part", "part_start", "doc_id", "n_tokens", "tokens"])
            written += int(starts[-1])

    tie = F.xxhash64("text")
    ranged = docs.select("doc_id", "text").repartitionByRange("doc_id", tie)
    (ranged.sortWithinPartitions("doc_id", tie).mapInArrow(encode, FILE_SCHEMA)
     .write.options(**ORC_OPTIONS).orc(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents in the files, with ``start``, the number of ids before each in the whole
    corpus. A filter on ``doc_id`` reaches the files' indexes."""
    rows = spark.read.schema(FILE_SCHEMA).orc(path)
    ends = rows.groupBy("part").agg(F.sum("n_tokens").alias("held"))
    # One row for each file: few enough to number in one task and to send to all.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = ends.select("part", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("before"))
    return rows.join(F.broadcast(firsts), "part").select(
        "doc_id", (F.col("before") + F.col("part_start")).alias("start"), "n_tokens", "tokens")


def with_checksum(rows: DataFrame) -> DataFrame:
    """Replace ``tokens`` by the unsigned CRC-32 of the ids as little-endian 32-bit integers."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = batch.column("tokens")
            flat = tokens.flatten().to_numpy(zero_copy_only=False).astype("<u4")
            ends = np.concatenate([[0], np.cumsum(batch.column("n_tokens").to_numpy())])
            crc = [zlib.crc32(flat[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", "start", "n_tokens")), pa.array(crc, pa.int64())],
                names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return rows.mapInArrow(sums, "doc_id long, start long, n_tokens long, ids_crc32 long")
