"""The jobs over a folder of tables, column by column, against plain Python over the same rows."""

from __future__ import annotations

import hashlib
import math
import os
import re
from collections import Counter, defaultdict
from functools import lru_cache
from zlib import crc32

import numpy as np
import pandas as pd
import pytest
import xxhash
from tokenizers import Tokenizer

from paymetrics.llm import jobs

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = {upper: upper + 32 for upper in range(ord("A"), ord("Z") + 1)}


@pytest.fixture(scope="module")
def folder(data_dir) -> str:
    """The small copy of the tables with nulls and repeated rows, where there is one."""
    return str(next(path for path in (data_dir / "odd", data_dir / "sf0.001") if path.exists()))


@pytest.fixture(scope="module")
def texts(folder) -> dict[int, str | None]:
    documents = pd.read_parquet(f"{folder}/documents.parquet", columns=["doc_id", "text"])
    return {doc_id: text if isinstance(text, str) else None for doc_id, text in zip(documents["doc_id"], documents["text"])}


@lru_cache
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def tokens(text: str | None, end: int) -> np.ndarray:
    return np.array([*tokenizer().encode(text or "", add_special_tokens=False).ids, end], "<u4")


def by_document(rows) -> dict[int, list]:
    found = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.start):
        found[row.doc_id].append(row)
    return found


def assert_pieces(found: dict[int, list], texts: dict, end: int) -> None:
    """Each document's pieces cover its ids once, in order, with the right checksums."""
    assert found.keys() == texts.keys()
    for doc_id, pieces in found.items():
        ids, at = tokens(texts[doc_id], end), 0
        for piece in pieces:
            assert (piece.start, piece.ids_crc32) == (at, crc32(ids[at : at + piece.length].tobytes()))
            at += piece.length
        assert at == len(ids)


def test_packed_documents(spark, folder, texts):
    rows = jobs.packed_documents(spark, folder).collect()
    assert_pieces(by_document(rows), texts, end=0)
    assert len({row.sequence_id for row in rows}) == len(rows)  # each stands alone, at offset 0
    lengths = Counter()
    for row in rows:
        assert row.offset == 0 and row.length in {1 << power for power in range(11)}
        lengths[row.doc_id] += row.length
    assert all(row.doc_tokens == lengths[row.doc_id] for row in rows)


def test_tightly_packed_documents(spark, folder, texts):
    rows = jobs.tightly_packed_documents(spark, folder).collect()
    found, sequences = by_document(rows), defaultdict(list)
    assert_pieces(found, texts, end=2)
    for pieces in found.values():
        assert [piece.piece for piece in pieces] == list(range(len(pieces)))
        assert all(piece.length == 1024 for piece in pieces[1:])  # only longer documents are cut
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for pieces in sequences.values():
        filled = 0
        for offset, length in sorted(pieces):
            assert offset == filled
            filled += length
        assert filled <= 1024
    assert len(sequences) <= 1.01 * sum(row.length for row in rows) / 1024 + 1


def test_section_tokens(spark, folder, texts):
    found = Counter()
    for row in jobs.section_tokens(spark, folder).collect():
        found[row.doc_id] += row.tokens
    assert {doc_id: found[doc_id] for doc_id in texts} == {doc_id: len(tokens(text, 0)) - 1 for doc_id, text in texts.items()}


def text_counts(text: str) -> tuple[int, ...]:
    """Words, their characters, symbols, repeated lines, and words in repeated windows of eight."""
    words, lines = WORD.findall(text), [line for line in text.split("\n") if WORD.search(line)]
    windows = [tuple(words[at : at + 8]) for at in range(len(words) - 7)]
    times = Counter(windows)
    repeated = {place for at, window in enumerate(windows) if times[window] > 1 for place in range(at, at + 8)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_document_quality_rules(spark, folder, texts):
    rows = jobs.document_quality_rules(spark, folder).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        counts = text_counts(texts[row.doc_id] or "")
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == counts, row.doc_id
        assert row.base_failed == (counts[0] < 20 or 100 * counts[4] > 30 * counts[0])
        assert not (row.base_failed and row.kept)


def test_document_languages(spark, folder, texts):
    documents = pd.read_parquet(f"{folder}/documents.parquet", columns=["doc_id", "lang"]).dropna()
    labels, right = dict(zip(documents["doc_id"], documents["lang"])), []
    rows = jobs.document_languages(spark, folder).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        assert row.held_out == (crc32(str(row.doc_id).encode()) % 5 == 0) and 0 <= row.score <= 1
        lettered = any(letter.isalpha() for letter in texts[row.doc_id] or "")
        assert (row.lang_pred == "und") == (not lettered)
        if row.held_out and lettered and row.doc_id in labels:
            right.append(row.lang_pred == labels[row.doc_id])
    assert np.mean(right) > 0.95


def fingerprint(text: str | None) -> int:
    words = WORD.findall((text or "").translate(LOWER))
    shingles = [" ".join(words[at : at + 3]) for at in range(max(len(words) - 2, min(len(words), 1)))]
    if not shingles:
        return 0
    hashes = np.array([xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], ">u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0)
    return int.from_bytes(np.packbits(2 * ones > len(shingles)).tobytes(), "big")


def test_near_duplicate_groups(spark, folder, texts):
    ids = np.array(sorted(texts))
    prints = np.array([fingerprint(texts[doc_id]) for doc_id in ids.tolist()], np.uint64)
    linked, group = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 2, ids.copy()
    while True:
        least = np.where(linked, group[None, :], ids.max()).min(axis=1)
        if (least == group).all():
            break
        group = least
    found = {(row.doc_id, row.fingerprint, row.component_id) for row in jobs.near_duplicate_groups(spark, folder).collect()}
    assert found == {(doc_id, f"{bits:016x}", first) for doc_id, bits, first in zip(ids.tolist(), prints.tolist(), group.tolist())}


def test_language_model_scores(spark, folder, texts):
    words = {doc_id: [*WORD.findall((text or "").translate(LOWER)), None] for doc_id, text in texts.items()}  # None ends a text
    held_out = {doc_id: crc32(str(doc_id).encode()) % 7 == 2 for doc_id in texts}
    times = Counter(word for doc_id, of in words.items() if not held_out[doc_id] for word in of)
    total = times.total()
    rows = jobs.language_model_scores(spark, folder).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        of = words[row.doc_id]
        assert (row.held_out, row.n_tokens, row.train_tokens) == (held_out[row.doc_id], len(of), total)
        assert row.n_known == sum(word in times for word in of)
        base = sum(math.log10((times[word] + 1) / (total + len(times) + 1)) for word in of)
        assert math.isclose(row.base_score, base, rel_tol=1e-9)
        assert row.score < 0
    unseen = [row for row in rows if row.held_out]
    assert sum(row.score for row in unseen) > sum(row.base_score for row in unseen)


def site_rule(host: str, path: str) -> tuple[str, str] | None:
    fits = [rule for rule in jobs.SITE_RULES if ("." + host).endswith("." + rule.host) and path.startswith(rule.path)]
    best = max(fits, key=lambda rule: len(rule.host + rule.path), default=None)
    return best and (best.host + best.path, best.verdict)


def test_page_verdicts(spark, folder):
    pages = pd.read_parquet(f"{folder}/pages.parquet", columns=["page_id", "url"])
    rows = {row.page_id: row for row in jobs.page_verdicts(spark, folder).collect()}
    assert rows.keys() == set(pages["page_id"])
    for page_id, url in zip(pages["page_id"], pages["url"]):
        parts = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url) if isinstance(url, str) else None
        host, path = (parts[1].translate(LOWER), parts[2]) if parts else ("", "")
        row, rule = rows[page_id], site_rule(host, path)
        assert (row.host, row.path, row.rule) == (host, path, rule and rule[0])
        assert row.verdict == rule[1] if rule else row.verdict in ("allow", "block")


def test_document_quality_and_leaks(spark, folder, texts):
    judged = jobs.document_quality(spark, folder).collect()
    assert sorted(row.doc_id for row in judged) == sorted(texts)
    assert all(row.kept == (row.quality >= 0.5) for row in judged)
    passages = [text for text in pd.read_parquet(f"{folder}/benchmark.parquet")["text"] if isinstance(text, str) and len(WORD.findall(text)) >= 8]
    leaks = {row.doc_id for row in jobs.benchmark_leaks(spark, folder).collect()}
    assert {doc_id for doc_id, text in texts.items() if any(passage in (text or "") for passage in passages)} <= leaks <= texts.keys()
