"""Text measures against a plain version, and limits that follow each group."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from paymetrics.llm.quality_rules import filter_quality, measure_texts


def plain_counts(text: str | None) -> tuple[int, ...]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[at : at + 8]) for at in range(len(words) - 7)]
    often = Counter(windows)
    covered = {place for at, window in enumerate(windows) if often[window] > 1 for place in range(at, at + 8)}
    symbols = sum(letter in "#*$%&|<>" for letter in text or "")
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


def test_counts(spark):
    rng = random.Random(2)
    texts = [None, "", "  \n\t", "one", "a b c d e f g h", "x " * 40, "é#* |\x0bz\n\n é#* |\x0bz\nü", "a b c d e f g h i a b c d e f g h"]
    texts += ["".join(rng.choice(["a", "b", "c", "a"]) + rng.choice([" ", " ", "\n", "  "]) for _ in range(rng.randrange(400))) for _ in range(30)]
    texts.append("the same nine words come again and again here " * 3000)
    table = spark.createDataFrame(list(enumerate(texts)), "n int, text string").withColumn("_words", F.lit(1))
    rows = measure_texts(table).collect()
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert {row.n: tuple(row[name] for name in names) for row in rows} == {n: plain_counts(text) for n, text in enumerate(texts)}


def test_limits_follow_the_group(spark):
    rng = random.Random(4)
    prose = lambda: " ".join(rng.choice(["alpha", "beta", "gamma", "delta", "omega", "sigma", "kappa", "theta"]) for _ in range(60))
    tables = lambda: re.sub(" ", " | ", prose())
    rows = [(n, prose(), "en", "books") for n in range(100)] + [(n, tables(), "en", "tables") for n in range(100, 200)]
    rows += [(200, tables(), "en", "books"), (201, None, None, None), (202, prose(), "en", None), (202, prose(), "en", None)]
    found = filter_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()
    assert len(found) == len(rows)
    assert [(row.doc_id, row.failed) for row in found if not row.usual] == [(200, ["symbol_share"])]
    assert filter_quality(spark.createDataFrame([], "doc_id long, text string, lang string, source string")).count() == 0
