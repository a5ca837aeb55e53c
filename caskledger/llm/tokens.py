"""Token ids of whole columns of text, by a tokenizer of the tokenizers library.

Encoding each distinct word once is several times as fast as encoding every text, and gives the
same ids as long as the tokenizer never joins characters across white space.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from caskledger.llm.words import split_words, text_blocks

#: Closes each document in the token stream.
END_ID = 1
#: Words whose ids a worker remembers; beyond that it starts anew, which costs time only.
REMEMBERED = 400_000
#: A word of Latin letters and the marks after it: the two parts that the tokenizer cuts it to.
PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")


def tokenizer_json(path: str | None = None) -> str:
    """A tokenizer file's content, small enough to go along with each task."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def byte_letters() -> dict[int, str]:
    """The character by which a byte-level vocabulary writes each byte: printable ones stand for
    themselves, the others are numbered from 256 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class WordEncoder:
    """Encodes columns of text word by word.

    ``content`` is the JSON of a tokenizer that lower-cases, drops white space and cuts between
    letters and other marks, as CLIP-style vocabularies do.
    """

    def __init__(self, content: str):
        self.tokenizer = Tokenizer.from_str(content)
        self.model = self.tokenizer.model
        self.letters = byte_letters()
        self.known: dict[str, list[int]] = {}
        self.whole: dict[str, list[int]] = {}

    def part(self, text: str) -> list[int]:
        """Ids of one part of a word: letters only, or marks only."""
        if (ids := self.known.get(text)) is None:
            written = text.encode().decode("latin-1").translate(self.letters)
            ids = self.known[text] = [t.id for t in self.model.tokenize(written)]
        return ids

    def words(self, words: list[str]) -> list[list[int]]:
        if len(self.known) > REMEMBERED:
            self.known.clear()
        if len(self.whole) > REMEMBERED:
            self.whole.clear()
        out = [*map(self.whole.get, words)]
        odd = []
        for i in [i for i, ids in enumerate(out) if ids is None]:
            if plain := PLAIN.fullmatch(words[i]):
                letters, marks = plain.groups()
                ids = self.part(letters.lower())
                out[i] = self.whole[words[i]] = ids + self.part(marks) if marks else ids
            else:
                odd.append(i)
        encoded = self.tokenizer.encode_batch_fast([words[i] for i in odd], add_special_tokens=False)
        for i, e in zip(odd, encoded, strict=True):
            out[i] = e.ids
        return out

    def texts(self, text: pa.Array, end: int | None = END_ID) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a column as one array, and where each text's ids start. ``end`` is put
        after each text's own ids unless it is None."""
        codes, starts, words = split_words(text)
        ids = self.words(words.to_pylist())
        if end is not None:  # as one more word after each text's last
            codes = np.insert(codes, starts[1:], len(ids))
            starts = starts + np.arange(len(starts))
            ids.append([end])
        lengths = np.fromiter(map(len, ids), np.int64, len(ids))
        flat = np.fromiter(chain.from_iterable(ids), np.uint32, int(lengths.sum()))
        firsts = np.concatenate([[0], np.cumsum(lengths)])
        sizes = lengths[codes]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        places = np.repeat(firsts[codes] - ends[:-1], sizes) + np.arange(ends[-1])
        return flat[places], ends[starts]


_ENCODERS: dict[int, WordEncoder] = {}


def encoder(content: str) -> WordEncoder:
    """This worker's encoder, kept with what it remembers from task to task."""
    key = zlib.crc32(content.encode())
    if key not in _ENCODERS:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        _ENCODERS[key] = WordEncoder(content)
    return _ENCODERS[key]


def encoded_blocks(batches: Iterator[pa.RecordBatch], content: str) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Each block of rows with its texts' ids and where each row's ids start."""
    ours = encoder(content)
    for block in text_blocks(batches):
        yield block, *ours.texts(block.column("text"))
