"""Bounded blocks of text inside a task, and the columns an operator reads."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes of text that a task works on at once; a longer single text is a block of its own.
BLOCK_BYTES = 8 << 20

#: White space between words: blank, tab, line feed, vertical tab, form feed, carriage return.
SPACES = r"[\x20\x09-\x0D]+"


def text_blocks(batches: Iterable[pa.RecordBatch], text: str = "text", most: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of the batches whose texts hold about ``most`` bytes, without empty ones."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < len(batch):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + most, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def split_words(texts: pa.Array, lower: bool = True) -> tuple[pa.Array, np.ndarray]:
    """All words of the texts in order, and each text's first position among them (plus the end).

    Words are separated by ``SPACES``; only A-Z is lower-cased; a null text has no words.
    """
    texts = pc.fill_null(texts, "")
    lists = pc.split_pattern_regex(pc.ascii_lower(texts) if lower else texts, SPACES)
    words, offsets = lists.flatten(), lists.offsets.to_numpy().astype(np.int64)
    filled = pc.not_equal(words, "").to_numpy(zero_copy_only=False)
    before = np.concatenate([[0], np.cumsum(filled)])
    return words.filter(pa.array(filled)), before[offsets - offsets[0]]


def columns(table: DataFrame, **wanted: str) -> DataFrame:
    """Only the wanted columns, under fixed names, so that others can't clash with an operator's own."""
    return table.select(*(F.col(f"`{column}`").alias(name) for name, column in wanted.items()))
