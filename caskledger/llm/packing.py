"""Pack documents into training sequences of a fixed number of tokens.

How many sequences hold which lengths is a configuration linear program over the histogram of
lengths: every way to fill a sequence is a variable, every length a constraint. Multiplicative
weights solve it, each step adding the filling that a knapsack program finds most valuable under
the present weights. The solution is rounded to whole sequences, and the few lengths left over,
with all short pieces, go best-fit into the space that remains. All of this sees only the
histogram, whose size does not depend on the corpus; Spark then gives each piece its place.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caskledger.llm.storage import stored
from caskledger.llm.tokens import encoded_blocks

#: The linear program tells this many lengths apart; longer steps make it coarser and faster.
STEPS = 128
#: Pieces up to this part of a sequence fill gaps instead of taking part in the linear program.
SHORT = 8
#: How far each step of the multiplicative weights goes.
RATE = 0.2

PIECES = ("part int, rank long, doc_id long, piece int, start long, length int, "
          "ids_crc32 long, tokens array<int>")


@dataclass
class Filled:
    """``times`` sequences with the same contents: lengths and how often each occurs."""

    room: int
    times: int
    held: Counter = field(default_factory=Counter)

    def part(self, times: int, length: int = 0) -> "Filled":
        """Split ``times`` sequences off, putting one piece of ``length`` into each."""
        self.times -= times
        return Filled(self.room - length, times, self.held + Counter({length: 1} if length else {}))


def best_filling(values: np.ndarray) -> Counter:
    """The multiset of sizes 1.. that fits into ``len(values) - 1`` units and is worth most."""
    units = len(values) - 1
    worth, last = np.zeros(units + 1), np.zeros(units + 1, int)
    for room in range(1, units + 1):
        options = worth[room - 1::-1] + values[1:room + 1]
        last[room] = size = int(options.argmax()) + 1
        worth[room] = options[size - 1]
    held, room = Counter(), units
    while room > 0:
        if values[last[room]] > 0:
            held[int(last[room])] += 1
        room -= last[room]
    return held


def fillings(demand: np.ndarray) -> list[tuple[Counter, float]]:
    """Solve the linear program: fillings and how many sequences of each cover ``demand``, the
    number of pieces of each size."""
    sizes = np.flatnonzero(demand)
    if not len(sizes):
        return []
    covered, used = np.zeros(len(demand)), Counter()
    values = np.zeros(len(demand))
    enough = np.log(len(sizes) + 1) / RATE + 1
    while covered[sizes].min() < enough:
        lag = covered[sizes] - covered[sizes].min()
        values[sizes] = np.exp(-RATE * lag) / demand[sizes]
        held = best_filling(values)
        times = min(demand[s] / n for s, n in held.items())
        used[tuple(sorted(held.items()))] += times
        for s, n in held.items():
            covered[s] += times * n / demand[s]
    scale = covered[sizes].min()
    return [(Counter(dict(held)), times / scale) for held, times in used.most_common()]


def fill(histogram: dict[int, int], capacity: int) -> list[Filled]:
    """Sequences that hold exactly the pieces of ``histogram`` (length: number)."""
    step = -(-capacity // STEPS)
    left = Counter({k: n for k, n in histogram.items() if n})
    lengths = sorted(left)
    demand = np.zeros(capacity // step + 1)
    for length in lengths:
        if length > capacity // SHORT and length // step < capacity // step:
            demand[-(-length // step)] += left[length]

    def longest(most: int) -> int:
        """The longest piece left of at most ``most`` tokens, or 0."""
        while (at := bisect_right(lengths, most)) and not left[lengths[at - 1]]:
            lengths.pop(at - 1)
        return lengths[at - 1] if at else 0

    done: list[Filled] = []
    for held, times in fillings(demand):
        times = round(times)
        while times > 0:
            # The program rounds lengths up; the last piece takes up what that leaves free.
            room, contents = capacity, Counter()
            for size in sorted(held.elements(), reverse=True)[:-1]:
                if length := longest(min(room, size * step)):
                    contents[length] += 1
                    room -= length
            if length := longest(room):
                contents[length] += 1
                room -= length
            now = min([times, *(left[k] // n for k, n in contents.items())])
            if room > step or not now:
                break  # the lengths that this filling needs are used up
            left.subtract({k: now * n for k, n in contents.items()})
            done.append(Filled(room, now, contents))
            times -= now
    return best_fit(+left, done, capacity)


def best_fit(left: Counter, done: list[Filled], capacity: int) -> list[Filled]:
    """Put the pieces that are left, longest first, where the least room stays."""
    by_room = sorted(((f.room, i) for i, f in enumerate(done)))
    for length in sorted(left, reverse=True):
        n = left[length]
        while n:
            at = bisect_left(by_room, (length, -1))
            if at == len(by_room):
                each = min(n, capacity // length)
                new = Filled(capacity - each * length, n // each, Counter({length: each}))
                n -= each * new.times
            else:
                old = done[by_room[at][1]]
                new = old.part(min(n, old.times), length)
                n -= new.times
                if not old.times:
                    by_room.pop(at)
            done.append(new)
            insort(by_room, (new.room, len(done) - 1))
    return [f for f in done if f.times]


class Layout:
    """Where the k-th piece of each length goes, found by binary search in runs of pieces."""

    def __init__(self, filled: list[Filled]):
        runs, seen, first = [], Counter(), 0
        for f in filled:
            offset = 0
            for length, n in sorted(f.held.items()):
                runs.append((self.key(length, seen[length]), first, n, offset))
                seen[length] += n * f.times
                offset += n * length
            first += f.times
        self.runs = np.array(sorted(runs), np.int64).reshape(-1, 4)
        self.sequences = first

    @staticmethod
    def key(length, number):
        return (length << 40) + number

    def places(self, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        key = self.key(length.astype(np.int64), number)
        run = self.runs[np.searchsorted(self.runs[:, 0], key, "right") - 1]
        at = key - run[:, 0]
        return run[:, 1] + at // run[:, 2], run[:, 3] + at % run[:, 2] * length


def cut_documents(docs: DataFrame, tokenizer: str, capacity: int, keep_tokens: bool) -> DataFrame:
    """Encode documents and cut those longer than ``capacity``. ``rank`` numbers the pieces of
    one length within a partition."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for block, ids, starts in encoded_blocks(batches, tokenizer):
            pieces = -(-np.diff(starts) // capacity)
            row = np.repeat(np.arange(block.num_rows), pieces)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            start = piece * capacity
            begin = starts[row] + start
            end = np.minimum(begin + capacity, starts[row + 1])
            ids = ids.astype("<u4")
            crc = [zlib.crc32(ids[a:b]) for a, b in zip(begin, end, strict=True)]
            rank = []
            for length in (end - begin).tolist():
                rank.append(seen[length])
                seen[length] += 1
            edges = np.concatenate([begin, end[-1:]]).astype(np.int32)
            tokens = pa.ListArray.from_arrays(edges, ids.astype(np.int32)) if keep_tokens else pa.nulls(len(row), pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([
                pa.array(np.full(len(row), part, np.int32)), pa.array(rank, pa.int64()),
                block.column("doc_id").take(pa.array(row)), pa.array(piece.astype(np.int32)),
                pa.array(start), pa.array((end - begin).astype(np.int32)), pa.array(crc, pa.int64()), tokens],
                names=[c.split()[0] for c in PIECES.split(", ")])

    return docs.select("doc_id", "text").mapInArrow(cut, PIECES)


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 4096,
                   keep_tokens: bool = False) -> DataFrame:
    """Place every document (doc_id, text) in sequences of at most ``capacity`` tokens.

    Returns a row for each piece: doc_id, piece, start (ids of its document before it), length,
    ids_crc32, sequence_id, offset, and the piece's tokens if ``keep_tokens``. The pieces of a
    sequence follow one another without gaps. A null text counts as empty and takes one token,
    the end mark; repeated rows and ids are placed one by one; no documents give no rows.
    """
    pieces = stored(cut_documents(docs, tokenizer, capacity, keep_tokens), "pieces")
    counts = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    histogram = {r.length: r.n for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    layout = Layout(fill(histogram, capacity))

    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = counts.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    numbered = pieces.join(firsts, ["length", "part"]).select(
        "doc_id", "piece", "start", F.col("length").cast("long"), "ids_crc32",
        (F.col("before") + F.col("rank")).alias("number"), *["tokens"] * keep_tokens)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sequence, offset = layout.places(batch.column("length").to_numpy(), batch.column("number").to_numpy())
            names = [n for n in batch.schema.names if n != "number"]
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), pa.array(sequence), pa.array(offset)],
                                             names=[*names, "sequence_id", "offset"])

    kept = ", tokens array<int>" if keep_tokens else ""
    return numbered.mapInArrow(place, f"doc_id long, piece int, start long, length long, ids_crc32 long{kept}, sequence_id long, offset long")
