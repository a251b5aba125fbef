"""Every stage on made-up documents with odd rows, and the whole pipeline."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, fingerprint string, score double"


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    rng = random.Random(7)
    words = [a + b + c for a in "bdfgklmnprst" for b in "aeiou" for c in ("n", "l", "st", "r")]
    prose = lambda size=120: " ".join(rng.choice(words) for _ in range(size))
    item, copied = prose(30), prose(600)
    # made-up credential
    texts = {
        1: prose(), 2: copied, 3: copied.replace(" ", "  "), 4: f"{prose()} {item} {prose()}", 5: f"{prose()} password=abc123def {prose()}",
        6: None, 7: "", 8: "12 34 56", 9: prose(30_000), 10: "word", None: prose(),
    }
    rows = [(doc_id, text, "en" if text else None, None, len(text or ""), "clash", None) for doc_id, text in texts.items()]
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([*rows, rows[0]], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_stages(spark, corpus):
    documents = spark.read.parquet(f"{corpus}/documents.parquet")
    stages = dict(corpus_pipeline.STAGES)
    ids = lambda name: sorted(row.doc_id or 0 for row in stages[name](spark, documents, corpus).collect())
    everything = [0, 1, 1, 2, 3, 4, 5, 6, 7, 8, 9, 10]
    assert ids("language") == [0, 1, 1, 2, 3, 4, 5, 9, 10]
    assert ids("near duplicates") == [0, 1, 2, 4, 5, 6, 8, 9, 10]
    assert ids("benchmark") == [n for n in everything if n != 4]
    assert ids("secrets") == everything
    for name in list(stages)[:-1]:
        found = stages[name](spark, documents, corpus)
        assert found.columns == documents.columns
        assert stages[name](spark, documents.limit(0), corpus).count() == 0
    masked = {row.doc_id: row for row in stages["secrets"](spark, documents, corpus).collect()}
    original = {row.doc_id: row for row in documents.collect()}
    assert masked[5].text == original[5].text.replace("password=abc123def", "<SECRET>") and masked[5].n_chars == len(masked[5].text)
    assert all(masked[doc_id] == row for doc_id, row in original.items() if doc_id != 5)


def test_other_languages_go(spark, corpus):
    documents = spark.read.parquet(f"{corpus}/documents.parquet")
    # made-up letters of a language that no document is labelled with
    foreign = "".join(random.Random(9).choice("абвгдежзиклмнопрст ") for _ in range(900))
    mixed = documents.unionByName(documents.limit(1).selectExpr("77L as doc_id", f"'{foreign}' as text", "cast(null as string) as lang", "source", "900L as n_chars", "fingerprint", "score"))
    kept = lambda **languages: {row.doc_id for row in corpus_pipeline.keep_languages(spark, mixed, corpus, **languages).collect()}
    assert 77 not in kept() and 1 in kept()
    assert 1 in kept(languages=["en"]) and not kept(languages=["fr"])


def test_repeated_and_missing_ids(spark, corpus):
    rng = random.Random(8)
    one, two, three = (" ".join(f"w{rng.randrange(10_000)}" for _ in range(100)) for _ in range(3))
    rows = [(1, one), (1, two), (1, two), (None, three), (None, three), (None, one), (2, two)]
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), corpus).collect()
    assert sorted(((row.doc_id or 0, row.text) for row in kept)) == sorted([(1, one), (1, two), (0, three)])


def test_whole_pipeline(spark, corpus):
    packed = corpus_pipeline.run(spark, corpus).collect()
    assert {row.doc_id for row in packed} == {None, 1, 2, 5, 9, 10}
    word = [row for row in packed if row.doc_id == 10]
    assert sum(row.length for row in word) == word[0].doc_tokens
