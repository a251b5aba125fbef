"""Packed pieces must give back every document's tokens exactly."""

from __future__ import annotations

import os
from collections import defaultdict
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from paymetrics.llm.encoding import TextEncoder
from paymetrics.llm.packing import binary_lengths, pack_documents

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS = os.path.join(FOLDER, "byte_bpe_50k.tiktoken")


@lru_cache
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))


def plain_ids(text: str | None) -> list[int]:
    return tokenizer().encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder() -> TextEncoder:
    return TextEncoder(RANKS, remember=5)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(max_size=30), st.text("ab' é.\n\t 　", max_size=30)), min_size=1, max_size=5))
def test_cached_pieces_encode_as_the_whole_text(encoder, texts):
    assert [ids.tolist() for ids in encoder.encode(pa.array(texts, pa.string()))] == [plain_ids(text) for text in texts]


@pytest.mark.parametrize("text", [" " * 2_000_000, "\n" * 2_000_000 + "end", "before" + "\t " * 1_000_000 + "<|endoftext|>"])
def test_very_long_white_space(encoder, text):
    assert encoder.encode(pa.array([text]))[0].tolist() == plain_ids(text)


def test_binary_lengths_add_up():
    assert binary_lengths(2048 + 5, 1024) == [1024, 1024, 4, 1]
    assert binary_lengths(1, 1024) == [1]
    assert all(sum(binary_lengths(n, 16)) == n for n in range(100))


def test_pieces_rebuild_each_document(spark):
    long = "the cat sat on a mat, " * 4000
    rows = [(1, "a short text", 7), (2, None, 7), (3, "", 7), (4, long, 7), (5, "a short text", 7), (None, "no id <|endoftext|>", 7)]
    table = spark.createDataFrame(rows, "doc_id long, text string, length int")
    pieces = pack_documents(table, RANKS, longest=64).collect()
    assert len({piece.sequence_id for piece in pieces}) == len(pieces)
    found = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert piece.length == 1 << piece.bucket <= 64
        assert piece.start == len(found[piece.doc_id])
        ids = np.frombuffer(piece.ids, "<u4").tolist()
        assert len(ids) == piece.length
        found[piece.doc_id] += ids
    assert found == {doc_id: [*plain_ids(text), 0] for doc_id, text, _ in rows}


def test_empty_table_and_bad_length(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert pack_documents(empty, RANKS).count() == 0
    with pytest.raises(ValueError, match="power of two"):
        pack_documents(empty, RANKS, longest=1000)
