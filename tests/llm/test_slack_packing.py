"""Packed pieces must lie without gaps or overlaps, give back every document and leave little room."""

from __future__ import annotations

import itertools
import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from paymetrics.llm.slack_packing import fullest_combination, join_pieces, pack_tightly, plan_packing

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS = os.path.join(FOLDER, "byte_bpe_50k.tiktoken")


@settings(max_examples=80, deadline=None)
@given(st.lists(st.integers(1, 12), max_size=7), st.integers(0, 20))
def test_fullest_combination_equals_trying_all(lengths, room):
    counts = np.bincount(lengths, minlength=21)
    chosen = fullest_combination(counts, room)
    assert all(counts[length] >= copies for length, copies in chosen.items())
    sums = [sum(some) for size in range(len(lengths) + 1) for some in itertools.combinations(lengths, size)]
    assert sum(length * copies for length, copies in chosen.items()) == max(total for total in sums if total <= room)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(1, 16), max_size=60))
def test_plan_fills_sequences_without_gaps(lengths):
    lengths = np.sort(np.array(lengths, np.int64))
    counts = np.bincount(lengths, minlength=17)
    plan = plan_packing(counts, 16)
    numbers = np.array([n for count in counts for n in range(count)], np.int64)
    sequence, offset = plan.place(lengths, numbers)
    for one in range(plan.sequences):
        inside = sorted(zip(offset[sequence == one], lengths[sequence == one]))
        assert inside and [at for at, _ in inside] == np.cumsum([0, *(length for _, length in inside)])[:-1].tolist()
        assert sum(length for _, length in inside) <= 16


def test_many_pieces_leave_almost_no_room():
    lengths = np.random.default_rng(3).exponential(300, 100_000).astype(int) % 1024 + 1
    plan = plan_packing(np.bincount(lengths, minlength=1025), 1024)
    assert plan.sequences <= -(-lengths.sum() // 1024) * 1.001


def test_documents_come_back_from_the_sequences(spark):
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    rows = [(n, "the cat sat on a mat, " * (n % 9), "clash") for n in range(60)]
    rows += [(60, None, "clash"), (61, "", "clash"), (62, "a long text " * 3000, "clash"), (None, "no id", "clash"), (63, "twice", "clash"), (63, "twice", "clash")]
    table = spark.createDataFrame(rows, "doc_id long, text string, number string").repartition(5)
    packed = pack_tightly(table, RANKS, longest=64)
    sequences = {row.sequence_id: np.frombuffer(row.ids, "<u4").tolist() for row in join_pieces(packed).collect()}
    assert max(map(len, sequences.values())) <= 64
    whole: dict = {}
    for piece in sorted(packed.collect(), key=lambda piece: (piece.doc_id is None, piece.doc_id, piece.start)):
        ids = np.frombuffer(piece.ids, "<u4").tolist()
        assert len(ids) == piece.length and sequences[piece.sequence_id][piece.offset : piece.offset + piece.length] == ids
        assert piece.length == 64 or piece.piece == 0
        whole.setdefault(piece.doc_id, []).extend(ids)
    plain = lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
    assert whole == {doc_id: plain(text) * rows.count((doc_id, text, "clash")) for doc_id, text, _ in rows}


def test_empty_table(spark):
    assert pack_tightly(spark.createDataFrame([], "doc_id long, text string"), RANKS).count() == 0
