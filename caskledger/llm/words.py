"""Whole columns of text as word codes, without a Python object for each word."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that are split at a time; one longer text is split alone.
BLOCK_BYTES = 8 << 20


def text_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about BLOCK_BYTES of its column ``text``; nulls become ''."""
    for batch in batches:
        at = batch.schema.get_field_index("text")
        text = pc.fill_null(batch.column(at), "")
        batch = batch.set_column(at, "text", text)
        ends = np.cumsum(pc.binary_length(text).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + BLOCK_BYTES, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def split_words(text: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Words between ASCII white space: a code for each word, where each text's codes start
    (one entry more than texts), and the distinct words that the codes number."""
    split = pc.ascii_split_whitespace(text)
    coded = split.flatten().dictionary_encode()
    codes = coded.indices.to_numpy(zero_copy_only=False)
    starts = split.offsets.to_numpy() - split.offsets[0].as_py()
    # Leading and trailing white space gives empty words.
    blank = pc.index(coded.dictionary, pa.scalar("", coded.dictionary.type)).as_py()
    if blank >= 0:
        real = codes != blank
        starts = np.concatenate([[0], np.cumsum(real)])[starts]
        codes = codes[real]
    return codes, starts.astype(np.int64), coded.dictionary


def hash_words(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word, the same in every process."""
    return pd.util.hash_array(words.to_numpy(zero_copy_only=False).astype(object), categorize=False)


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit permutation that spreads every input bit over all output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_sets(text: pa.Array, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of ``width`` words of each text, A-Z lower-cased, as sorted 64-bit
    hashes, and where each text's set starts. A text of fewer words has one shingle, the whole
    sequence; a text without words has none."""
    codes, starts, words = split_words(pc.ascii_lower(text))
    hashed = hash_words(words)[codes] if len(codes) else np.zeros(0, np.uint64)
    rows = np.diff(starts)
    held = np.maximum(hashed.size - width + 1, 0)
    rolled = np.zeros(held, np.uint64)
    for i in range(width):
        rolled = mix(rolled + hashed[i:i + held]) if i else mix(hashed[:held])
    sets = []
    for start, n in zip(starts[:-1], rows, strict=True):
        if n >= width:
            sets.append(np.unique(rolled[start:start + n - width + 1]))
        elif n:
            whole = np.array([n], np.uint64)
            for i in range(start, start + n):
                whole = mix(whole + hashed[i:i + 1])
            sets.append(whole)
        else:
            sets.append(np.zeros(0, np.uint64))
    ends = np.cumsum([len(s) for s in sets], dtype=np.int64)
    return (np.concatenate(sets) if sets else np.zeros(0, np.uint64)), np.concatenate([[0], ends])
