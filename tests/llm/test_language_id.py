"""Languages of held-out texts, and texts that have none."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from paymetrics.llm.language_id import Letters, language_of, learn_languages

TEACH = [
    ("en", "the quick brown fox jumps over the lazy dog while the children are watching from the window"),
    ("en", "there is nothing that we could have done with this weather and they know that"),
    ("de", "der schnelle braune fuchs springt über den faulen hund und die kinder schauen aus dem fenster zu"),
    ("de", "es gibt nichts was wir bei diesem wetter hätten machen können und das wissen sie auch"),
    ("fr", "le renard brun et rapide saute par dessus le chien paresseux pendant que les enfants regardent"),
    ("fr", "nous ne pouvions rien faire avec ce temps et ils le savent très bien"),
    (None, "teaches nothing"), ("xx", None), ("yy", "12 %"),
]


def test_vector_is_the_sum_of_bound_trigrams():
    letters = Letters(64)
    a, b, c = (Letters._random(ord(letter), 64) for letter in "abc")
    gram = lambda x, y, z: np.roll(x, 2) * np.roll(y, 1) * z
    np.testing.assert_allclose(letters.vector("abca"), (gram(a, b, c) + gram(b, c, a)) / 2)
    assert letters.vector("12 - ?") is None


def test_languages(spark):
    table = spark.createDataFrame(TEACH, "lang string, text string").withColumn("score", F.lit(1))
    profiles = learn_languages(table)
    assert profiles.names == ["de", "en", "fr"]
    texts = ["the dog and the fox are in the window", "DER HUND UND DIE KINDER", "les enfants et le chien", "", None, "42!", "a " * 60_000, "中文"]
    rows = spark.createDataFrame(list(enumerate(texts)), "n int, text string").select("n", language_of(F.col("text"), profiles).alias("found"))
    found = {row.n: row.found for row in rows.collect()}
    assert [found[n].lang for n in range(6)] == ["en", "de", "fr", "und", "und", "und"]
    assert all(0 <= row.score <= 1 for row in found.values())
    assert found[6].lang in profiles.names


def test_nothing_to_learn_from(spark):
    profiles = learn_languages(spark.createDataFrame([], "lang string, text string"))
    assert profiles.names == []
    assert spark.createDataFrame([("word",)], "text string").select(language_of(F.col("text"), profiles)["lang"]).first()[0] == "und"
