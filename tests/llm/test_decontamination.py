"""Alignment against a plain version, and edited copies of benchmark items in made-up documents."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from paymetrics.llm import decontamination
from paymetrics.llm.decontamination import Items, align, find_benchmark


def plain_score(item, text) -> int:
    table = np.zeros((len(item) + 1, len(text) + 1), int)
    for i, a in enumerate(item, 1):
        for j, b in enumerate(text, 1):
            table[i, j] = max(0, table[i - 1, j - 1] + (2 if a == b else -1), table[i - 1, j] - 1, table[i, j - 1] - 1)
    return int(table.max())


def test_alignment():
    rng = np.random.default_rng(3)
    for _ in range(100):
        item, text = rng.integers(0, 4, rng.integers(1, 12)), rng.integers(0, 4, rng.integers(1, 30))
        assert align(item, text)[0] == plain_score(item, text)


def test_edited_copies_are_found(spark):
    rng = random.Random(6)
    words = [a + b for a in "bcdfglmnprst" for b in ("an", "el", "ir", "os", "ut")]
    prose = lambda size: [rng.choice(words) for _ in range(size)]
    items = [prose(rng.randrange(15, 50)) for _ in range(20)]
    rows, wanted = [], set()
    for n in range(200):
        text = prose(rng.randrange(1, 300))
        if n % 2:
            copy = [word if rng.random() > 0.12 else "changed" for word in items[n % 20]]
            del copy[7]
            text[len(text) // 2 : len(text) // 2] = copy
            wanted.add((n, n % 20))
        rows.append((n, " ".join(text).capitalize().replace(" b", ",\nB")))
    rows += [(1000, None), (1001, ""), (1002, " ".join(items[3] * 300)), (None, " ".join(items[4])), (None, " ".join(items[4]))]
    wanted |= {(1002, 3), (None, 4)}
    benchmark = spark.createDataFrame([*((n, " ".join(item)) for n, item in enumerate(items)), (50, None), (51, ""), (52, "an an")], "item_id long, text string")
    documents = spark.createDataFrame(rows, "doc_id long, text string").withColumn("score", F.lit(1))
    found = find_benchmark(documents, benchmark).collect()
    assert {(row.doc_id, row.item_id) for row in found} == wanted
    assert len(found) == len(wanted) + 1
    whole = next(row for row in found if row.doc_id is None)
    assert (whole.share, whole.first_word, whole.last_word) == (1.0, 0, len(items[4]) - 1)
    assert find_benchmark(documents, benchmark.limit(0)).count() == 0
    assert find_benchmark(documents.limit(0), benchmark).count() == 0


def test_copies_with_few_unchanged_words_in_a_row(spark):
    """Made-up copies with every sixth word replaced, most of them at the same places."""
    item = [f"word{n}" for n in range(48)]
    copy = lambda first: " ".join("other" if n % 6 == first else word for n, word in enumerate(item))
    benchmark = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    for places in ([5], [5, 5, 5, 2], [0, 1, 2, 3, 4, 5, 5]):
        rows = [(n, f"before {copy(first)} after") for n, first in enumerate(places)]
        found = find_benchmark(spark.createDataFrame(rows, "doc_id long, text string"), benchmark, least_share=0.7).collect()
        assert sorted(row.doc_id for row in found) == list(range(len(places)))


def _edited(rng: random.Random, item: list[str], style: str) -> list[str]:
    """A made-up copy with some words replaced, left out or added."""
    if style == "every third":
        return [word if n % 3 else "changed" for n, word in enumerate(item)]
    copy = []
    for word in item:
        chance = rng.random()
        copy += ["changed"] if chance < 0.12 else [] if chance < 0.2 else [word, "added"] if chance < 0.28 else [word]
    return copy


@pytest.mark.parametrize("least_share", [0.4, 0.6])
def test_recall_against_aligning_every_pair(spark, least_share):
    rng = random.Random(11)
    words = [a + b for a in "bcdfglmnprstvz" for b in ("an", "el", "ir", "os", "ut")]
    items = [[rng.choice(words) for _ in range(rng.randrange(15, 60))] for _ in range(12)]
    texts = []
    for n in range(240):
        around = [rng.choice(words) for _ in range(rng.randrange(0, 80))]
        texts.append([*around, *_edited(rng, items[n % 12], "every third" if n % 2 else "mixed"), *around[::-1]])
    number = {word: n for n, word in enumerate([*words, "changed", "added"])}
    coded = lambda text: np.array([number[word] for word in text])
    wanted = {(n, m) for n, text in enumerate(texts) for m, item in enumerate(items) if align(coded(item), coded(text))[0] >= least_share * 2 * len(item)}
    benchmark = spark.createDataFrame([(m, " ".join(item)) for m, item in enumerate(items)], "item_id long, text string")
    documents = spark.createDataFrame([(n, " ".join(text)) for n, text in enumerate(texts)], "doc_id long, text string")
    found = {(row.doc_id, row.item_id) for row in find_benchmark(documents, benchmark, least_share=least_share).collect()}
    assert found <= wanted and len(wanted) > 60
    assert len(found) >= 0.98 * len(wanted), (len(found), len(wanted))


def test_frequent_pairs_are_no_seeds():
    items = Items.of([(1, "a b c d e f g h i j"), (2, "a b"), (3, None)])
    assert items.kept_pairs(0.7).tolist() == [5, 1, 1]
    seeds = items.seeds(np.array([9, 1, 9, 1, 1, 1, 0, 1, 1]), 0.7)
    assert seeds.at.tolist() == [1, 3, 4, 5, 6, 7, 8] and len(seeds.pairs) == 9


def test_regions_do_not_depend_on_how_much_is_compared_at_once(monkeypatch):
    rng = random.Random(12)
    items = Items.of([(n, " ".join(rng.choice("abcdefgh") for _ in range(12))) for n in range(6)])
    texts = pa.array([" ".join(rng.choice("abcdefgh") for _ in range(rng.randrange(200))) for _ in range(30)])
    _, starts, at, pairs = items.found(texts)
    regions = lambda: list(items.regions(starts, at, pairs, 0.5))
    whole = regions()
    for most in (1, 100, 5000):
        monkeypatch.setattr(decontamination, "MOST_HITS", most)
        assert regions() == whole and len(whole) > 30
