"""Mixing, infilling and resampling against plain Python versions, on rows that hold odd cases."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from caskledger.llm import infilling, mixing, resampling
from caskledger.llm.storage import stored

WORD = re.compile("[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up rows: nulls, empty and blank texts, repeated rows and ids, a long text, a text with
    marks, unspaced text, and columns whose names the operators use themselves."""
    long = "\n ".join(f"Word{i % 997} parté{i}" for i in range(9000))
    rows = [(1, "a b c d e", "x"), (1, "a b c d e", "x"), (2, None, "x"), (3, "", None), (4, " \t ", "y"), (None, "q r s", None),
            (None, None, "z"), (8, long, "y"), (6, "text with <S> inside", "x"), (7, "漢字" * 9000, "w"), (7, "other text", "w")]
    rows += [(i, " ".join(f"w{i * j % 50}" for j in range(i % 60)), f"s{i % 5}") for i in range(100, 500)]
    return spark.createDataFrame([(*r, 0, 0, "k") for r in rows], "doc_id long, text string, source string, size int, place int, segment string")


def plain_targets(sizes: dict, weights: dict, total: float, epochs: int) -> dict:
    full: set = set()
    while True:
        rest = total - sum(sizes[s] * epochs for s in full)
        open_ = sum(w for s, w in weights.items() if s not in full)
        targets = {s: sizes[s] * epochs if s in full else rest * weights[s] / open_ for s in sizes}
        above = {s for s in sizes if s not in full and targets[s] > sizes[s] * epochs}
        if not above:
            return targets
        full |= above


def test_mix_meets_capped_targets(spark, docs):
    measured = stored(mixing.measure(docs), "measured")
    names = [r.source for r in docs.select("source").distinct().collect()]
    weights = {s: i % 3 + 1 for i, s in enumerate(sorted(names, key=str))}
    plan = mixing.plan_mix(measured, spark.createDataFrame([*weights.items()], "source string, weight int"))
    rows = mixing.take_mix(measured, plan).collect()
    assert len(rows) == docs.count()
    sizes, taken = Counter(dict.fromkeys(names, 0)), Counter()
    for r in rows:
        assert r.size == len(WORD.findall(r.text or ""))
        assert r.taken == r.copies * r.size + r.part <= 3 * r.size
        sizes[r.source] += r.size
        taken[r.source] += r.taken
    wanted = plain_targets(sizes, weights, sum(sizes.values()), 3)
    for r in rows:
        assert r.target == pytest.approx(wanted[r.source]) and r.source_size == sizes[r.source]
    assert all(abs(taken[s] - wanted[s]) <= 2 for s in names)
    assert max(wanted[s] / sizes[s] for s in names if sizes[s]) == 3

    texts = mixing.mixed_texts(measured, plan).collect()
    found = Counter()
    for r in texts:
        found[r.source] += len(WORD.findall(r.text))
    assert found == Counter({s: n for s, n in taken.items() if n})
    again = mixing.take_mix(measured.repartition(5), mixing.plan_mix(measured.repartition(3), spark.createDataFrame([*weights.items()], "source string, weight int")))
    assert Counter(again.collect()) == Counter(rows)


def test_mix_of_single_text_is_cut(spark):
    docs = spark.createDataFrame([(1, "a", " one  two\nthree four "), (2, "b", "x y")], "doc_id long, source string, text string")
    measured = stored(mixing.measure(docs), "measured")
    plan = mixing.plan_mix(measured, spark.createDataFrame([("a", 1), ("b", 0)], "source string, weight int"), total=6)
    assert sorted(r.text for r in mixing.mixed_texts(measured, plan).collect()) == [" one  two", " one  two\nthree four "]


def test_infilling_is_reversible(docs):
    found = Counter(tuple(r) for r in infilling.digest_infilling(infilling.assemble(docs)).drop("text_hash").collect())
    wanted = Counter()
    for r in docs.collect():
        text = r.text or ""
        h = hashlib.sha256(f"1:{'null' if r.doc_id is None else r.doc_id}".encode()).hexdigest()
        h = [int(h[i:i + 8], 16) for i in range(0, 32, 8)]
        a, b = sorted(x % (len(text) + 1) for x in h[:2])
        form, cuts, out = "spm" if h[3] % 100 < 20 else "psm", (a, b - a), f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"
        if form == "spm":
            out = f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
        if not text or "<S>" in text or h[2] % 100 >= 90:
            form, cuts, out = "plain", (None, None), text
        wanted[r.doc_id, form, len(text), *cuts, *(hashlib.sha256(t.encode()).hexdigest() for t in (out, text))] += 1
    assert found == wanted
    assert {k[1] for k in found} == {"plain", "psm", "spm"}


def test_pieces_make_up_the_output(docs):
    pieces = defaultdict(list)
    for r in infilling.assemble(docs.where("doc_id = 8")).collect():
        pieces[r.doc_id].append(r)
    text = docs.where("doc_id = 8").first().text
    out = "".join(r.piece for r in pieces[8])
    assert len(pieces[8]) > 10 and [r.position for r in pieces[8]] == [*range(len(pieces[8]))]
    parts = re.fullmatch("<P>(.*)<S>(.*)<M>(.*)", out, re.DOTALL) or re.fullmatch("<S>(.*)<P>(.*)<M>(.*)", out, re.DOTALL)
    assert parts and sum(map(len, parts.groups())) == len(text)


def features(text: str | None) -> list[int]:
    words = re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return [zlib.crc32(" ".join(words[i:i + n]).encode()) % 10000 for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def test_resampling_draws_highest_scores(spark, docs):
    target = spark.createDataFrame([("w1 w2 w3 W4-w5",), (None,), ("漢字漢字",), ("w1 w2",)], "text string")
    held = [(r.doc_id, features(r.text)) for r in docs.collect()]
    every, likes = Counter(b for _, f in held for b in f), Counter(b for r in target.collect() for b in features(r.text))
    s, t = sum(every.values()), sum(likes.values())
    rows = []
    for doc_id, found in held:
        weight = sum(math.floor(1000 * math.log((likes[b] + 1) * (s + 10000) / ((every[b] + 1) * (t + 10000)))) for b in found)
        h = int(hashlib.sha256(f"42:{'null' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        rows.append((doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    drawn = sorted((r for r in rows if r[1] >= 57), key=lambda r: (-r[3], r[0]))  # 20 words have 57 runs
    drawn = drawn[:5 * len(drawn) // 100]
    wanted = Counter((*r, drawn.index(r) + 1 if r in drawn else None) for r in rows)
    found = resampling.resample(docs, target).select("doc_id", "n_features", "weight", "score", "rank")
    assert len(drawn) > 10 and Counter(tuple(r) for r in found.collect()) == wanted


@pytest.mark.parametrize("rows", [0, 1, 7, 3000])
def test_ranks_are_exact(spark, rows):
    scored = spark.range(rows, numPartitions=7).selectExpr("id doc_id", "id * 7919 % 101 score")
    ranked = resampling.rank_highest(scored, "doc_id % 10 > 0", 0.5).where("rank IS NOT NULL").orderBy("rank").collect()
    wanted = sorted((r for r in scored.collect() if r.doc_id % 10), key=lambda r: (-r.score, r.doc_id))
    assert [(r.doc_id, r["rank"]) for r in ranked] == [(r.doc_id, i + 1) for i, r in enumerate(wanted[:len(wanted) // 2])]


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    weights = spark.createDataFrame([("a", 1)], "source string, weight int")
    measured = stored(mixing.measure(none), "measured")
    assert mixing.take_mix(measured, mixing.plan_mix(measured, weights)).isEmpty()
    assert infilling.digest_infilling(infilling.assemble(none)).isEmpty()
    assert resampling.resample(none, none).isEmpty()
    assert resampling.resample(docs, none).where(F.col("rank").isNotNull()).count() > 0
