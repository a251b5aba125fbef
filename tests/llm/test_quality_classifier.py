"""Held-out accuracy, and sites that lend their documents credit, on made-up texts."""

from __future__ import annotations

import random

from paymetrics.llm.quality_classifier import classify_quality

SCHEMA = "doc_id long, text string, host string, path string"


def test_text_and_site_together(spark):
    rng = random.Random(9)
    words = ["river", "stone", "open", "garden", "old", "light", "people", "walk", "summer", "quiet"]
    good = lambda: " ".join(rng.choice(words) for _ in range(80))
    bad = lambda: " ".join(rng.choice(words) + rng.choice(["###", "$$$"]) for _ in range(80))
    share = {"fine.org": 0.95, "mixed.org": 0.5, "junk.org": 0.05}
    rows, truth = [], {}
    for n in range(600):
        host = rng.choice(list(share))
        truth[n] = rng.random() < share[host]
        rows.append((n, good() if truth[n] else bad(), host, f"/{n % 3}"))
    rows += [(1000, good(), "new.org", "/"), (1001, None, None, None), (1002, "", "fine.org", None), (5, rows[5][1], *rows[5][2:])]
    labels = spark.createDataFrame([(n, int(truth[n])) for n in range(0, 600, 3)] + [(3, None), (None, 1)], "doc_id long, quality int")
    table = spark.createDataFrame(rows, SCHEMA)
    found = classify_quality(table, labels).collect()
    assert len(found) == len(rows)
    held_out = [row for row in found if row.doc_id in truth and row.doc_id % 3]
    assert sum((row.quality > 0.5) == truth[row.doc_id] for row in held_out) > 0.95 * len(held_out)
    mean = lambda host: [row.path_quality for row in found if row.doc_id in truth and rows[row.doc_id][2] == host][0]
    new = next(row for row in found if row.doc_id == 1000)
    assert mean("junk.org") < new.path_quality < mean("fine.org")


def test_without_labels_or_rows(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    table = spark.createDataFrame([(1, "some words", "a", "/")], SCHEMA)
    assert abs(classify_quality(table, labels).first().quality - 0.5) < 1e-6
    assert classify_quality(table.limit(0), labels).count() == 0
