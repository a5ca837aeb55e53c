"""Filter documents by a cascade of quality rules, the most telling for their cost first.

Each rule is timed and counted on a sample. A document leaves at the first rule that it fails, so
rules that reject much for little work run first and spare the others most of the corpus. The
order changes the work, never the verdict.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caskledger.llm.columns import let
from caskledger.llm.storage import stored

#: Documents, spread over the table, on which rules are timed and counted, and how often each rule
#: looks at each of them, so that its own work outweighs that of starting a job.
SAMPLE_ROWS = 2_000
LOOKS = 20

SPACE = r"[ \t-\r]"


def counts(text: Column) -> dict[str, Column]:
    """Figures about a text that need no look at its word order."""
    pieces = F.split(text, SPACE)
    words = F.array_remove(pieces, "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    return {
        "n_words": F.size(words).cast("long"),
        "word_chars": (F.length(text) - F.size(pieces) + 1).cast("long"),
        "n_symbols": (F.size(F.split(text, r"[#*$%&|<>]")) - 1).cast("long"),
        "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
    }


def repeated_words(text: Column) -> Column:
    """Words that lie in a window of three words found twice or more in the text."""
    def windows(words: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(words) - 3),
                           lambda i: F.xxhash64(words[i], words[i + 1], words[i + 2]))

    def covered(ordered: Column) -> Column:
        """``ordered``: (hash, place) of each window, sorted, so that equal windows touch."""
        same = lambda i, j: F.coalesce(F.get(ordered, i)["hash"] == F.get(ordered, j)["hash"], F.lit(False))
        twice = F.filter(ordered, lambda _, i: same(i, i - 1) | same(i, i + 1))
        places = F.array_sort(F.transform(twice, lambda w: w["place"]))
        # Each window adds the words that the next one does not cover.
        return let(places, lambda p: F.aggregate(
            F.transform(p, lambda at, i: F.least(F.lit(3), F.coalesce(F.get(p, i + 1) - at, F.lit(3)))),
            F.lit(0), lambda total, n: total + n))

    def repeated(hashes: Column) -> Column:
        placed = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("place"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(let(placed, covered))

    words = F.array_remove(F.split(text, SPACE), "")
    return let(words, lambda w: F.when(F.size(w) < 4, 0).otherwise(let(windows(w), repeated))).cast("long")



def quality_rules() -> dict[str, Column]:
    """What each rule rejects: an expression over ``text`` and the figures of ``measured``."""
    text, words = F.col("text"), F.greatest("n_words", F.lit(1))
    letters = F.length(F.regexp_replace("text", r"[^\p{L}]+", ""))
    return {
        "many symbols": F.col("n_symbols") > 0.1 * words,
        "odd word length": ~(F.col("word_chars") / words).between(2, 15),
        "repeated lines": F.col("n_dup_lines") > 0.6 * F.size(F.split(text, "\n")),
        "mostly capitals": F.length(F.regexp_replace("text", r"[^\p{Lu}]+", "")) > 0.5 * letters,
        "few letters": letters < 0.6 * F.col("word_chars"),
        "many exclamation marks": F.size(F.split(text, "[!?]")) - 1 > 0.3 * words,
    }


def measured(docs: DataFrame) -> DataFrame:
    """Add the figures and ``base_failed``: under 50 words, or more than half of them repeated."""
    text = F.coalesce("text", F.lit(""))
    return (docs.select("doc_id", text.alias("text"))
            .withColumns(counts(F.col("text")) | {"n_repeat_words": repeated_words(F.col("text"))})
            .withColumn("base_failed", (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))))


def rule_order(docs: DataFrame, rules: dict[str, Column], sample_rows: int = SAMPLE_ROWS) -> list[str]:
    """Rules by rejections for each second of work on a sample, best first; of rules that reject
    nothing there, the cheapest first."""
    share = min(1.0, sample_rows / max(docs.count(), 1))
    sample = stored(measured(docs.sample(share, seed=1)).where("NOT base_failed"), "sample")
    looks = sample.withColumn("look", F.explode(F.sequence(F.lit(1), F.lit(LOOKS))))

    def look(fails: Column) -> tuple[float, int]:
        """Seconds, the better of two runs, and rejections."""
        seconds = []
        for _ in range(2):
            began = time.perf_counter()
            rejected = looks.agg(F.count_if(fails)).first()[0]
            seconds.append(time.perf_counter() - began)
        return min(seconds), rejected

    # Reading the texts is no rule's own work.
    reading, _ = look(F.length("text") < 0)
    found = {name: look(fails) for name, fails in rules.items()}
    cost = {name: max(seconds - reading, 1e-3) for name, (seconds, _) in found.items()}
    return sorted(rules, key=lambda name: (-found[name][1] / cost[name], cost[name]))


def judge_quality(docs: DataFrame, rules: dict[str, Column] | None = None) -> DataFrame:
    """Figures and verdict for each row of ``docs`` (doc_id, text).

    ``kept`` is false where ``base_failed`` is true or any rule fails; ``failed_rule`` names the
    first failed one in the order in which they ran. A null text counts as empty and fails.
    """
    rules = rules or quality_rules()
    failed = F.when(F.col("base_failed"), "base")
    for name in rule_order(docs, rules):
        failed = failed.when(rules[name], name)
    return (measured(docs).withColumn("failed_rule", failed)
            .withColumn("kept", F.col("failed_rule").isNull()).drop("text"))
