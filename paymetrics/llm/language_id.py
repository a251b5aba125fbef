"""Language identification with hyperdimensional letter profiles.

Every letter has a fixed random vector of +1 and -1.  The vector of a letter trigram is the
product of its letters' vectors, each rotated by its place, so that ``abc`` and ``cba`` differ.
A text is the sum of its trigrams' vectors, a language the sum of its texts, and a text has the
language whose sum points most nearly the same way (cosine).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .blocks import columns

DIMENSIONS = 1024
#: Texts without any letter, and null texts, have no language.
UNDETERMINED = "und"
_ROWS = 1 << 20


class Letters:
    """Random vectors of letters, made when first met and the same in every process."""

    def __init__(self, dimensions: int = DIMENSIONS):
        self._row = np.full(0x110000, -1, np.int64)
        self._row[0] = 0
        self._vectors = [self._random(0, dimensions)]
        self._dimensions = dimensions

    @staticmethod
    def _random(letter: int, dimensions: int) -> np.ndarray:
        return np.random.default_rng([7, letter]).integers(0, 2, dimensions, np.int8) * 2 - 1

    def _rows(self, text: str) -> np.ndarray:
        """A row for each letter, and 0 for each run of other characters."""
        letters = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
        rows = self._row[letters]
        if (rows < 0).any():
            for letter in np.unique(letters[rows < 0]).tolist():
                self._row[letter] = len(self._vectors) if chr(letter).isalpha() else 0
                if self._row[letter]:
                    self._vectors.append(self._random(letter, self._dimensions))
            self._tables = None
            rows = self._row[letters]
        return rows[(rows > 0) | np.append(True, rows[:-1] > 0)]

    _tables = None

    def vector(self, text: str | None) -> np.ndarray | None:
        """The text's sum of trigram vectors, each weighted by its share; None without letters."""
        rows = self._rows(text or "")
        if not rows.any():
            return None
        if self._tables is None:
            table = np.stack(self._vectors)
            self._tables = [np.roll(table, places, axis=1) for places in (2, 1, 0)]
        rows = np.concatenate([[0], rows, [0]]) if len(rows) < 3 else rows
        grams, counts = np.unique((rows[:-2] * _ROWS + rows[1:-1]) * _ROWS + rows[2:], return_counts=True)
        shares, total = (counts / counts.sum()).astype(np.float32), np.zeros(self._dimensions, np.float32)
        first, second, third = self._tables
        for at in range(0, len(grams), 4096):
            part = grams[at : at + 4096]
            bound = first[part // _ROWS**2] * second[part // _ROWS % _ROWS] * third[part % _ROWS]
            total += shares[at : at + 4096] @ bound.astype(np.float32)
        return total


@lru_cache(maxsize=1)
def letters() -> Letters:
    """The letter vectors of this Python process."""
    return Letters()


@dataclass(frozen=True)
class LanguageProfiles:
    """Names of the learned languages and their unit vectors, one row each."""

    names: list[str]
    vectors: np.ndarray


def learn_languages(documents: DataFrame, *, text: str = "text", lang: str = "lang", most_languages: int = 2000) -> LanguageProfiles:
    """Sum the documents' vectors for each language; rows without text, letters or language teach nothing.

    Each task sums its own rows first, so a language may hold any share of them.  Only the
    finished profiles reach the driver; more than ``most_languages`` raise a ValueError.
    """

    def partial(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for words, name in zip(batch.column("text"), batch.column("lang").to_pylist()):
                if (vector := letters().vector(words.as_py())) is not None:
                    sums[name] = sums.get(name, 0.0) + vector.astype(np.float64)
        yield pa.record_batch({"lang": pa.array(sums, pa.string()), "vector": pa.array(map(list, sums.values()), pa.list_(pa.float64()))})

    known = columns(documents, text=text, lang=lang).where("text is not null and lang is not null")
    sums = (
        known.select(F.col("text").cast("string"), F.col("lang").cast("string"))
        .mapInArrow(partial, "lang string, vector array<double>")
        .select("lang", F.posexplode("vector").alias("place", "value"))
        .groupBy("lang", "place").agg(F.sum("value").alias("value"))
        .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("place", "value"))).alias("vector"))
    )
    rows = sorted(sums.limit(most_languages + 1).collect())
    if len(rows) > most_languages:
        raise ValueError(f"more than {most_languages} languages in {lang}")
    vectors = np.array([[cell.value for cell in row.vector] for row in rows]).reshape(len(rows), DIMENSIONS)
    return LanguageProfiles([row.lang for row in rows], (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32))


def language_of(text: Column, profiles: LanguageProfiles) -> Column:
    """A struct of the text's language ``lang`` and its cosine ``score``, cut to 0 to 1.

    Null texts, texts without a letter and everything under empty profiles are ``und`` with
    score 0.  Of equally near languages the first by name is taken.
    """

    @F.arrow_udf("struct<lang string, score double>")
    def identify(texts: pa.Array) -> pa.Array:
        names, scores = [], []
        for words in texts:
            vector = letters().vector(words.as_py()) if profiles.names else None
            near = np.zeros(1) if vector is None else profiles.vectors @ vector / max(np.linalg.norm(vector), 1e-12)
            names.append(UNDETERMINED if vector is None else profiles.names[int(near.argmax())])
            scores.append(float(np.clip(near.max(), 0, 1)))
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    return identify(text.cast("string"))
