"""Section counts against the offsets that the tokenizer itself reports."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from paymetrics.llm.token_counts import OUTSIDE, count_section_tokens

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS = os.path.join(FOLDER, "byte_bpe_50k.tiktoken")


@pytest.mark.parametrize("crossing", ["first", "last"])
def test_lines(spark, crossing):
    rng = random.Random(8)
    texts = [None, "", "\n", "one\n\n\ntwo", "é😀\n\n  中文 words\r\n", "a long line " * 9000]
    texts += ["".join(rng.choice(["word ", "x", "\n", " ", "é", "😀", "7", ".\n\n\n"]) for _ in range(60)) for _ in range(40)]
    table = spark.createDataFrame([(n, text, "clash") for n, text in enumerate(texts)], "doc_id long, text string, section string")
    found = count_section_tokens(table, RANKS, crossing=crossing).collect()
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    for n, text in enumerate(texts):
        lines = (text or "").splitlines(keepends=True) if "\r" not in (text or "") else [line + "\n" for line in text.split("\n")[:-1]]
        ends = np.cumsum([0, *map(len, lines)])
        places = tokenizer.encode(text or "", add_special_tokens=False).offsets
        owner = [int(np.searchsorted(ends, first if crossing == "first" else after - 1, side="right")) - 1 for first, after in places]
        rows = sorted((row.section, row.start, row.end, row.tokens) for row in found if row.doc_id == n)
        assert rows == [(at, ends[at], ends[at + 1], owner.count(at)) for at in range(len(lines))]


def test_tokens_outside_sections(spark):
    table = spark.createDataFrame([(1, "one two three four"), (1, "one two three four")], "doc_id long, text string")
    middle = lambda text: (np.array([4]), np.array([9]))
    found = sorted(tuple(row) for row in count_section_tokens(table, RANKS, sections=middle, crossing="last").collect())
    assert found == [(1, OUTSIDE, -1, -1, 3, 0)] * 2 + [(1, 0, 4, 9, 1, 1)] * 2
    with pytest.raises(ValueError, match="crossing"):
        count_section_tokens(table, RANKS, crossing="half")
