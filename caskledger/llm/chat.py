"""Format conversations as training text in windows of a limited number of tokens.

Each window opens with the conversation's system turn and repeats some of the turns before it, so
that the model sees what it answers; the loss mask covers assistant texts that no earlier window
has shown, and so each exactly once.

A turn is written ``<|role|>``, a line break, its text, ``</s>`` and a line break. Where a role or
text itself holds a control string, its first character is written as a backslash and a letter,
and a backslash is doubled; ``unescape`` undoes both.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caskledger.llm.tokens import encoder
from caskledger.llm.words import text_blocks

CONTROL = re.compile(r"\\|<(?=/?s>|\|)|\[(?=/?INST\])|\|(?=>)")
CODES = {"\\": "\\\\", "<": "\\l", "[": "\\b", "|": "\\p"}
LETTERS = {code[1]: mark for mark, code in CODES.items()}
TURN = re.compile(r"<\|(.*?)\|>\n(.*?)</s>\n", re.DOTALL)

WRITTEN = "conv_id long, turn long, role string, text string, n_tokens long"
WINDOWS = ("conv_id long, window int, text string, n_tokens long, n_repeated int, "
           "loss array<struct<start: int, end: int>>")


def escape(text: str) -> str:
    return CONTROL.sub(lambda m: CODES[m[0]], text)


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", lambda m: LETTERS[m[1]], text)


def write_turn(role: str | None, text: str | None) -> str:
    return f"<|{escape(role or '')}|>\n{escape(text or '')}</s>\n"


def read_turns(text: str) -> list[tuple[str, str]]:
    return [(unescape(role), unescape(said)) for role, said in TURN.findall(text)]


class Windows:
    """Cuts one conversation into windows while its turns arrive, holding one window's turns.

    A turn is (role, written text, tokens). ``total`` is the running sum of tokens; the
    difference between two of its values is what the turns between them take.
    """

    def __init__(self, budget: int, history: int):
        self.budget, self.history = budget, history
        self.system: list[tuple] = []
        self.turns: list[tuple] = []  # repeated ones first
        self.repeated = self.number = 0
        self.total = self.start = 0

    def add(self, turn: tuple) -> Iterator[tuple]:
        if not self.total and turn[0] == "system":
            self.system = [turn]
        if self.turns and self.total + turn[2] - self.start > self.budget:
            if len(self.turns) > self.repeated:
                yield self.close()
            self.open(turn[2])
        self.turns.append(turn)
        self.total += turn[2]

    def open(self, needed: int) -> None:
        """Begin a window with the system turn and the latest turns that leave room."""
        rest = self.turns[len(self.system):]
        room = min(self.history, self.budget - needed - sum(t[2] for t in self.system))
        kept = len(rest)
        while kept and rest[kept - 1][2] <= room:
            kept -= 1
            room -= rest[kept][2]
        self.turns = self.system + rest[kept:]
        self.repeated = len(self.turns)
        self.start = self.total - sum(t[2] for t in self.turns)

    def close(self) -> tuple:
        at, loss = 0, []
        for i, (role, text, _) in enumerate(self.turns):
            if role == "assistant" and i >= self.repeated:
                loss.append({"start": at + len("<|assistant|>\n"), "end": at + len(text) - len("</s>\n")})
            at += len(text)
        self.number += 1
        return (self.number - 1, "".join(t[1] for t in self.turns), sum(t[2] for t in self.turns), self.repeated, loss)


def by_conversation(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, Iterator[dict]]]:
    """Sorted rows in one lazy group for each conversation, across batches."""
    return groupby((row for batch in batches for row in batch.to_pylist()), lambda row: row["conv_id"])


def format_conversations(turns: DataFrame, tokenizer: str, budget: int = 2048, history: int = 512) -> DataFrame:
    """Format ``turns`` (conv_id, turn, role, text) in windows of at most ``budget`` tokens, of
    which up to ``history`` repeat earlier turns besides the system turn.

    Returns conv_id, window (from 0), text, n_tokens, n_repeated (turns at its start that earlier
    windows have shown) and loss (spans of ``text`` in code points). A turn is never cut: one that
    is longer than the budget, alone or with the system turn, makes a window beyond it. Null roles
    and texts count as empty, rows with equal turn numbers are ordered by role and text, repeated
    rows are turns of their own, and rows without a conv_id form one conversation. Turns are
    written and counted where they are read; after the shuffle a task streams through one
    conversation after the other and holds one window, however long a conversation is.
    """
    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            roles = pc.fill_null(block.column("role"), "")
            texts = pa.array(map(write_turn, roles.to_pylist(), block.column("text").to_pylist()), pa.string())
            _, starts = encoder(tokenizer).texts(texts, end=None)
            yield pa.RecordBatch.from_arrays(
                [block.column("conv_id"), block.column("turn"), roles, texts, pa.array(starts[1:] - starts[:-1])],
                names=["conv_id", "turn", "role", "text", "n_tokens"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, rows = ["conv_id", "window", "text", "n_tokens", "n_repeated", "loss"], []
        types = [pa.int64(), pa.int32(), pa.string(), pa.int64(), pa.int32(),
                 pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))]
        ready = lambda: pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)
        for conv_id, said in by_conversation(batches):
            windows = Windows(budget, history)
            for turn in said:
                rows += [(conv_id, *w) for w in windows.add((turn["role"], turn["text"], turn["n_tokens"]))]
                if len(rows) >= 500:
                    yield ready()
                    rows = []
            rows.append((conv_id, *windows.close()))
        if rows:
            yield ready()

    return (turns.select("conv_id", F.col("turn").cast("long"), "role", "text").mapInArrow(written, WRITTEN)
            .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .mapInArrow(cut, WINDOWS))


def conversation_digests(windows: DataFrame) -> DataFrame:
    """What the formatted windows say, read back turn by turn: number and digest of all turns,
    characters and digest of the text under the loss mask, and formatted characters."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = []
        for conv_id, parts in by_conversation(batches):
            turns, loss, n_turns, loss_chars, chars = hashlib.sha256(), hashlib.sha256(), 0, 0, 0
            for part in parts:
                for role, said in read_turns(part["text"])[part["n_repeated"]:]:
                    turns.update(f"{role}\n{said}\n".encode())
                    n_turns += 1
                for span in part["loss"]:
                    said = unescape(part["text"][span["start"]:span["end"]])
                    loss.update(said.encode())
                    loss_chars += len(said)
                chars += len(part["text"])
            out.append({"conv_id": conv_id, "n_turns": n_turns, "turns_sha256": turns.hexdigest(),
                        "loss_chars": loss_chars, "loss_sha256": loss.hexdigest(), "formatted_chars": chars})
        if out:
            yield pa.RecordBatch.from_pylist(out, pa.schema([
                ("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())]))

    return (windows.repartition("conv_id").sortWithinPartitions("conv_id", "window")
            .mapInArrow(digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"))
