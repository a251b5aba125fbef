"""Fingerprints and groups against a brute-force version."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from paymetrics.llm import simhash
from paymetrics.operators.components import components


def plain_fingerprint(text: str | None, shingle: int = 3) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda letter: letter[0].lower(), text or ""))
    parts = [" ".join(words[i : i + shingle]) for i in range(max(1, len(words) - shingle + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(part.encode(), 42) for part in parts]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_roots(nodes: list, linked) -> dict:
    root = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if linked(a, b) and root[a] != root[b]:
                    root[a] = root[b] = min(root[a], root[b])
                    changed = True
    return root


def test_fingerprints():
    texts = [None, "", " \n", "One", "one two", "One two THREE", "a b c d e f\tg", "É é É é", "x " * 5000, "a b c d e f\tg"]
    assert simhash.fingerprints(pa.array(texts)).tolist() == [plain_fingerprint(text) for text in texts]
    assert simhash.fingerprints(pa.array([None, ""], pa.string())).tolist() == [0, 0]


def test_components(spark):
    rng = random.Random(3)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)] + [(n, n + 1) for n in range(400, 460)] + [(5, 5)]
    found = {row.node: row.root for row in components(spark.createDataFrame(edges, "node long, other long")).collect()}
    nodes = sorted({node for edge in edges for node in edge})
    both = {*edges, *((b, a) for a, b in edges)}
    wanted = plain_roots(nodes, lambda a, b: (a, b) in both)
    assert {node: found.get(node, node) for node in nodes} == wanted


@pytest.mark.parametrize("paired", [2, 64])
def test_links_join_all_within_two_bits(spark, monkeypatch, paired):
    monkeypatch.setattr(simhash, "PAIRED", paired)
    rng = random.Random(5)
    prints = {rng.getrandbits(64) for _ in range(40)}
    for start in list(prints)[:10]:
        for _ in range(12):
            start ^= 1 << rng.randrange(64) | 1 << rng.randrange(64) | (1 << rng.randrange(64)) * rng.randrange(2)
            prints.add(start)
    signed = [int(np.uint64(value).astype(np.int64)) for value in prints]
    found = {row.node: row.root for row in components(simhash.links(spark.createDataFrame([(p,) for p in signed], "print long"))).collect()}
    wanted = plain_roots(signed, lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count() <= 2)
    assert {p: found.get(p, p) for p in signed} == wanted


def test_plan_keeps_the_pigeonhole_promise():
    sample = np.random.default_rng(1).integers(0, 2**63, 300, np.uint64)
    for rows in (10, 10**6, 10**10):
        plan = simhash.plan_probes(sample, rows, 2)
        assert sum(near + 1 for _, near in plan) == 3
        bits = [bit for group, _ in plan for bit in group]
        assert len(bits) == len(set(bits))


def test_groups(spark):
    text = "a river runs through the old town and people walk along its banks every summer evening"
    rows = [(3, text), (2, text.upper()), (9, text), (7, "something else entirely is written in here"), (8, None), (4, ""), (None, text), (9, text)]
    table = spark.createDataFrame(rows, "doc_id long, text string").withColumn("fingerprint", F.lit("clash"))
    found = sorted(((row.doc_id or 0, row.component_id) for row in simhash.near_duplicates(table).collect()))
    assert found == [(0, 2), (2, 2), (3, 2), (4, 4), (7, 7), (8, 4), (9, 2), (9, 2)]
    assert simhash.near_duplicates(table.limit(0)).count() == 0
