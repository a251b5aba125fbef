"""The trie against dictionaries of counts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from paymetrics.llm import elias_fano, language_model
from paymetrics.llm.language_model import score_texts, train_trie

SCHEMA = "doc_id long, text string"


def plain_tokens(text: str | None) -> list:
    return [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")), None]


def test_monotone_sequences():
    rng = np.random.default_rng(5)
    for most in (0, 1, 5, 1000, 10**12):
        values = np.sort(rng.integers(0, most + 1, 300))
        np.testing.assert_array_equal(elias_fano.decode(elias_fano.encode(values), np.arange(300)), values)


@pytest.mark.parametrize("shard_chars", [200, 10**9])
def test_scores(spark, monkeypatch, shard_chars):
    monkeypatch.setattr(language_model, "SHARD_CHARS", shard_chars)
    rng = random.Random(12)
    text = lambda: " ".join(rng.choice("the The a of river Stone ünd old 中文 x".split()) for _ in range(rng.randrange(40)))
    teach = [text() for _ in range(80)] + [None, "", "once", "w " * 5000]
    trie = train_trie(spark.createDataFrame(list(enumerate(teach)), SCHEMA))
    ones, pairs, triples = Counter(), Counter(), Counter()
    for tokens in map(plain_tokens, teach):
        ones.update(tokens)
        pairs.update(zip(tokens, tokens[1:]))
        triples.update(zip(tokens, tokens[1:], tokens[2:]))
    assert (trie.tokens, trie.words) == (ones.total(), len(ones))
    rows = list(enumerate([*(text() for _ in range(30)), None, "", "new words the new", teach[3], teach[3], "the " * 40_000]))
    found = {row.doc_id: row for row in score_texts(spark.createDataFrame(rows, SCHEMA), trie).collect()}
    assert len(found) == len(rows)
    for doc_id, text in rows:
        tokens, row = plain_tokens(text), found[doc_id]
        base = sum(math.log10((ones[token] + 1) / (ones.total() + len(ones) + 1)) for token in tokens)
        assert (row.n_tokens, row.n_known) == (len(tokens), sum(token in ones for token in tokens))
        assert math.isclose(row.base_score, base, rel_tol=1e-9)
        assert abs(row.score - plain_score(tokens, trie.discount, ones, pairs, triples)) <= 0.08 * len(tokens)


def plain_score(tokens, discount, ones, pairs, triples) -> float:
    def seen(grams: Counter, context: tuple) -> list[int]:
        return [times for gram, times in grams.items() if gram[:-1] == context]

    cached: dict = {}

    def share(gram: tuple) -> float:
        if gram not in cached:
            if len(gram) == 1:
                cached[gram] = (ones[gram[0]] - discount if gram[0] in ones else max(discount * len(ones), 1)) / ones.total()
            else:
                grams, cut = pairs if len(gram) == 2 else triples, language_model.DISCOUNT
                times = seen(grams, gram[:-1])
                cached[gram] = share(gram[1:]) * (cut * len(times) / sum(times) if times else 1) + ((grams[gram] - cut) / sum(times) if gram in grams else 0)
        return cached[gram]

    return sum(math.log10(share(tuple(tokens[max(0, at - 2) : at + 1]))) for at in range(len(tokens)))


def test_frequent_words_are_spread_over_the_shards(spark, monkeypatch):
    rng = random.Random(4)
    texts = [(n, " ".join(f"the w{rng.randrange(300)} w{rng.randrange(300)}" for _ in range(100))) for n in range(300)]
    documents = spark.createDataFrame(texts, SCHEMA)
    monkeypatch.setattr(language_model, "MERGED_ROWS", 100)
    whole = train_trie(documents)
    monkeypatch.setattr(language_model, "SHARD_CHARS", 30_000)
    trie = train_trie(documents)
    assert (whole.shard_bits, trie.tokens, trie.words, trie.discount) == (0, whole.tokens, whole.words, whole.discount)
    sizes = [len(arrays["three_next"]) for shard in range(2**trie.shard_bits) if (arrays := language_model._open(trie.folder, shard))]
    assert len(sizes) >= 16 and max(sizes) < sum(sizes) / 5
    scored = [{row.doc_id: row for row in score_texts(documents.limit(20), model).collect()} for model in (whole, trie)]
    for doc_id, row in scored[0].items():
        other = scored[1][doc_id]
        assert (row.n_known, row.base_score) == (other.n_known, other.base_score)
        assert abs(row.score - other.score) < 0.005 * row.n_tokens


def test_nothing_to_learn_from(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    trie = train_trie(nothing)
    row = score_texts(spark.createDataFrame([(1, "some words")], SCHEMA), trie).first()
    assert (row.n_tokens, row.n_known, row.base_score, row.score) == (3, 0, 0.0, 0.0)
    assert score_texts(nothing, trie).count() == 0
