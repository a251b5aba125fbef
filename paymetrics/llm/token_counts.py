"""Tokens of each section of a document, with the document encoded as a whole.

Encoding sections one by one gives other tokens at their edges.  So each document is encoded once,
the tokens' places in the text are joined with the sections' places, and a token that crosses an
edge goes to one section by a stated rule.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .blocks import columns, text_blocks
from .encoding import text_encoder

#: Tokens outside all sections are counted under this number.
OUTSIDE = -1


def line_sections(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the lines, each with its line feed."""
    ends = np.cumsum([len(line) + 1 for line in text.split("\n")])
    ends[-1] -= 1
    starts = np.concatenate([[0], ends[:-1]])
    return (starts, ends) if ends[-1] > starts[-1] else (starts[:-1], ends[:-1])


def token_places(text: bytes, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First character of each token and the one after its last, from the tokens' sizes in bytes.

    Tokens that share a character both cover it.
    """
    ends = np.cumsum(sizes)
    characters = np.cumsum(np.frombuffer(text, np.uint8) & 0xC0 != 0x80)
    return characters[ends - sizes] - 1, characters[ends - 1]


def count_section_tokens(
    documents: DataFrame, rank_file: str, *, doc_id: str = "doc_id", text: str = "text", crossing: Literal["first", "last"] = "first",
    sections: Callable[[str], tuple[np.ndarray, np.ndarray]] = line_sections,
) -> DataFrame:
    """Count each section's tokens in the encoding of the whole document.

    ``sections`` gives the sorted starts and ends (exclusive, in characters) of a text's sections,
    which must not overlap; lines by default.  A token that crosses an edge belongs to the section
    of its ``first`` or ``last`` character.

    Returns doc_id, section (from 0; ``OUTSIDE`` for tokens in no section, if there are any), start,
    end, tokens and crossing_tokens (those of them that reach beyond the section).  The tokens of a
    document add up to its length.  Null and empty texts have no sections and give no row.  No shuffle.
    """
    if crossing not in ("first", "last"):
        raise ValueError(f"crossing must be first or last, not {crossing}")
    source = columns(documents, doc_id=doc_id, text=text).withColumn("text", F.col("text").cast("string")).where("length(text) > 0")

    def attribute(words: str, sizes: np.ndarray) -> np.ndarray:
        starts, ends = sections(words)
        first, after = token_places(words.encode(), sizes)
        at = first if crossing == "first" else after - 1
        owner = np.searchsorted(starts, at, side="right") - 1
        edges = np.append(ends, 0)  # the last for tokens before all sections
        owner[at >= edges[owner]] = OUTSIDE
        beyond = (owner >= 0) & ((first < np.append(starts, 0)[owner]) | (after > edges[owner]))
        tokens, crossed = np.bincount(owner + 1, minlength=len(starts) + 1), np.bincount(owner[beyond] + 1, minlength=len(starts) + 1)
        rows = np.stack([np.arange(-1, len(starts)), np.append(-1, starts), np.append(-1, ends), tokens, crossed], axis=1)
        return rows if tokens[0] else rows[1:]

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(rank_file)
        for block in text_blocks(batches):
            encoded = encoder.encode(block.column("text"))
            found = [attribute(words, encoder.token_bytes[ids]) for words, ids in zip(block.column("text").to_pylist(), encoded)]
            table = np.concatenate(found)
            owner = np.repeat(np.arange(len(found)), [len(rows) for rows in found])
            yield pa.record_batch([block.column("doc_id").take(pa.array(owner)), *(pa.array(column) for column in table.T.astype(np.int64))], names)

    names = ["doc_id", "section", "start", "end", "tokens", "crossing_tokens"]
    kind = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(count, f"doc_id {kind}, " + ", ".join(f"`{name}` long" for name in names[1:]))
