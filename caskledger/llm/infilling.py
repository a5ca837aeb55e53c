"""Rearrange texts so that a model learns to fill in the middle.

A text is cut into prefix, middle and suffix, and the middle goes last, each part after its mark:
``<P>`` prefix ``<S>`` suffix ``<M>`` middle, or with the suffix first. Some texts stay as they are.

Texts travel as short pieces keyed by document and position in the output. One shuffle brings a
document's pieces together, sorted within the partition (``repartition`` and
``sortWithinPartitions``, which move and spill the pieces outside Python), and they stream into a
digest one by one. Sorting them again within their partition, by where the marks say that they
belong, restores the text. No task ever holds more of a text than a few pieces.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caskledger.llm.words import text_blocks

PREFIX, SUFFIX, MIDDLE = MARKS = ("<P>", "<S>", "<M>")
#: Where the part after each mark stands in the original text.
ORDER = {PREFIX: 0, MIDDLE: 1, SUFFIX: 2}
#: Comes after all parts: the row that closes a document.
CLOSING = 3
#: Code points in a piece.
PIECE = 8192
#: Per cent of texts that stay plain, and of the others that have their suffix first.
PLAIN_SHARE, SUFFIX_FIRST_SHARE = 10, 20

CUTS = "form string, n long, prefix_chars long, middle_chars long"
PIECES = f"doc_id long, text_hash long, part int, position int, piece string, {CUTS}"
DIGESTS = f"doc_id long, text_hash long, {CUTS}, output_sha256 string, restored_sha256 string"


def batch(rows: list[tuple], ddl: str) -> pa.RecordBatch:
    types = {"long": pa.int64(), "int": pa.int32(), "string": pa.string()}
    fields = [f.split() for f in ddl.split(", ")]
    columns = zip(*rows, strict=True) if rows else [[] for _ in fields]
    return pa.RecordBatch.from_arrays([pa.array(c, types[t]) for c, (_, t) in zip(columns, fields, strict=True)], names=[f for f, _ in fields])


def arrange(text: str, h: list[int]) -> tuple[list[str], str, int | None, int | None]:
    """The parts of the output with their marks, its form, and the lengths of prefix and middle.
    ``h`` are four random numbers: two cuts, plain or not, and which part comes first."""
    if not text or h[2] % 100 >= 100 - PLAIN_SHARE or any(m in text for m in MARKS):
        return [text], "plain", None, None
    a, b = sorted(x % (len(text) + 1) for x in h[:2])
    prefix, middle, suffix = PREFIX + text[:a], MIDDLE + text[a:b], SUFFIX + text[b:]
    if h[3] % 100 < SUFFIX_FIRST_SHARE:
        return [suffix, prefix, middle], "spm", a, b - a
    return [prefix, suffix, middle], "psm", a, b - a


def output_pieces(docs: DataFrame, seed: int) -> DataFrame:
    """Pieces of the rearranged texts, numbered by their position in the output."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("null"))), 256)
    numbers = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            rows = []
            for doc_id, text_hash, text, h in zip(*(block.column(c).to_pylist() for c in ("doc_id", "text_hash", "text", "h")), strict=True):
                parts, *cuts = arrange(text, h)
                pieces = [p[i:i + PIECE] for p in parts for i in range(0, len(p) or 1, PIECE)]
                rows += [(doc_id, text_hash, 0, i, p, cuts[0], len(text), *cuts[1:]) for i, p in enumerate(pieces)]
            yield batch(rows, PIECES)

    return docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text", F.array(*numbers).alias("h")).mapInArrow(cut, PIECES)


def sorted_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, bool, list]]:
    """Rows one by one, as (key of the document, whether it is new, row)."""
    last = None
    for part in batches:
        for row in zip(*(c.to_pylist() for c in part.columns), strict=True):
            yield row[:2], row[:2] != last, row
            last = row[:2]


def digest_output(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stream each document's output into a digest and say where each piece belongs in the text."""
    rows: list[tuple] = []
    sha, at, copies, part, last = hashlib.sha256(), -1, 0, 0, None
    nothing = (None,) * 4

    def close() -> None:
        if last is not None:
            rows.append((*last[:2], CLOSING, copies, sha.hexdigest(), *last[5:]))

    for _, new, row in sorted_rows(batches):
        position, piece, form = row[3:6]
        if new:
            close()
            sha, at, copies, part = hashlib.sha256(), -1, 0, 0
        last = row
        copies += position == 0
        if position == at:  # the same row of documents again
            continue
        at = position
        sha.update(piece.encode())
        if form != "plain" and piece[:3] in ORDER:
            part, piece = ORDER[piece[:3]], piece[3:]
        rows.append((*row[:2], part, position, piece, *nothing))
        if len(rows) >= 1000:
            yield batch(rows, PIECES)
            rows.clear()
    close()
    yield batch(rows, PIECES)


def digest_restored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stream each document's restored text into a digest and close it with its other figures."""
    rows: list[tuple] = []
    sha = hashlib.sha256()
    for _, new, row in sorted_rows(batches):
        if new:
            sha = hashlib.sha256()
        part, copies, piece = row[2:5]
        if part == CLOSING:
            rows += [(*row[:2], *row[5:], piece, sha.hexdigest())] * copies
        else:
            sha.update(piece.encode())
        if len(rows) >= 10_000:
            yield batch(rows, DIGESTS)
            rows.clear()
    yield batch(rows, DIGESTS)


def assemble(docs: DataFrame, seed: int = 1) -> DataFrame:
    """The rearranged texts of ``docs`` (doc_id, text) as pieces: the rows of a document lie in one
    partition in the order of ``position``, and its output is their ``piece`` one after the other.

    The cuts depend on ``seed`` and the id alone. Null and empty texts, and those that hold a mark,
    stay plain. A null id is hashed as ``null``. Rows that repeat repeat their pieces.
    """
    return (output_pieces(docs, seed).repartition("doc_id", "text_hash")
            .sortWithinPartitions("doc_id", "text_hash", "position"))


def digest_infilling(pieces: DataFrame) -> DataFrame:
    """One row per document that ``assemble`` gave: doc_id, form, n (its code points), prefix_chars
    and middle_chars (null if plain), and digests of the output and of the text restored from it."""
    return (pieces.mapInArrow(digest_output, PIECES)
            .sortWithinPartitions("doc_id", "text_hash", "part", "position")
            .mapInArrow(digest_restored, DIGESTS))
