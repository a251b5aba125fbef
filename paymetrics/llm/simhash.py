"""Near duplicates by SimHash fingerprints that differ in few bits.

Fingerprints within a distance are found by the generalised pigeonhole principle: the 64 bits
are dealt into parts, and part i gets a threshold t_i, the sum of all t_i + 1 being the distance
plus one.  Two fingerprints within the distance then differ in at most t_i bits of some part i.
A threshold of -1 leaves a part out.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paymetrics.operators.components import components
from paymetrics.session import with_checkpoints

from .blocks import columns, split_words, text_blocks

BITS = 64
#: Probes that share a part's bits are compared pair by pair up to this number; larger groups link through midpoints.
PAIRED = 64
#: A probe is a row to shuffle, which costs about as much as so many comparisons.
PROBE_COST = 16
#: Fingerprints looked at to choose the parts and thresholds; the choice changes the cost, never the result.
SAMPLE = 2000


def fingerprints(texts: pa.Array, shingle: int = 3, seed: int = 42) -> np.ndarray:
    """The SimHash of each text: a bit is set if more than half of the shingles' XXH64 hashes set it.

    Words are lower-cased (A-Z) and separated by white space; a text with fewer words than a
    shingle is one shorter shingle, and one without words has fingerprint 0.
    """
    words, starts = split_words(texts)
    found = np.zeros(len(texts), np.uint64)
    if not len(words):
        return found
    line = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(words)], pa.int32()), words), " ")[0].as_buffer()
    ends = np.cumsum(pc.binary_length(words).to_numpy().astype(np.int64) + 1)
    begins = np.concatenate([[0], ends[:-1]])
    sizes = np.diff(starts)
    shingles = np.where(sizes > 0, np.maximum(sizes - shingle + 1, 1), 0)
    filled = np.flatnonzero(shingles)
    first = np.cumsum(shingles) - shingles
    at = np.repeat(starts[:-1] - first, shingles) + np.arange(shingles.sum())
    last = np.minimum(at + shingle, np.repeat(starts[1:], shingles)) - 1
    view, digest = memoryview(line), xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(view[a:b], seed) for a, b in zip(begins[at].tolist(), (ends[last] - 1).tolist())), np.uint64, len(at))
    for bit in range(BITS):
        ones = np.add.reduceat(hashes >> np.uint64(bit) & np.uint64(1), first[filled])
        found[filled] |= (2 * ones > shingles[filled].astype(np.uint64)).astype(np.uint64) << np.uint64(bit)
    return found


def fingerprint_of(text: Column, shingle: int = 3) -> Column:
    """The SimHash of a text column as a long (its 64 bits read as a signed number)."""

    @F.arrow_udf("long")
    def simhash(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            blocks = text_blocks([pa.record_batch({"text": texts})])
            parts = [fingerprints(block.column("text"), shingle) for block in blocks]
            yield pa.array(np.concatenate([np.zeros(0, np.uint64), *parts]).view(np.int64))

    return simhash(text.cast("string"))


def _grouped_bits(sample: np.ndarray, parts: int) -> list[list[int]]:
    """Deal the bits into parts of about equal size, putting bits that go together into the same part."""
    bits = (sample[:, None] >> np.arange(BITS, dtype=np.uint64) & np.uint64(1)).astype(float)
    bits -= bits.mean(axis=0)
    norm = np.sqrt((bits**2).sum(axis=0)) + 1e-9
    alike = np.abs(bits.T @ bits) / np.outer(norm, norm)
    left, groups = list(range(BITS)), []
    for part in range(parts):
        group = [left.pop(0)]
        while len(group) < BITS * (part + 1) // parts - BITS * part // parts:
            group.append(left.pop(int(alike[np.ix_(left, group)].sum(axis=1).argmax())))
        groups.append(sorted(group))
    return groups


def plan_probes(sample: np.ndarray, rows: int, distance: int) -> list[tuple[list[int], int]]:
    """Parts (bit numbers) with their thresholds, at the least estimated number of probes and candidates.

    For each number of parts, dynamic programming over the parts shares out the thresholds.  A
    part's candidates are the share of sampled pairs within its threshold, or what even bits would
    give if that is more, times all pairs; but no more than ``PAIRED`` a row, as larger groups link
    through midpoints.
    """
    sample = sample if len(sample) else np.zeros(1, np.uint64)
    one, other = np.triu_indices(len(sample), 1)
    differ, best = sample[one] ^ sample[other], (np.inf, [])
    for parts in range(1, distance + 3):
        states = {0: (0.0, [])}
        for group in _grouped_bits(sample, parts):
            apart = np.bitwise_count(differ & np.uint64(sum(1 << bit for bit in group)))
            cost = {-1: 0.0}
            for near in range(distance + 1):
                probes = sum(comb(len(group), flips) for flips in range(near + 1))
                share = max(float((apart <= near).mean()) if len(apart) else 0, probes / 2 ** len(group))
                cost[near] = rows * (PROBE_COST * probes + min(share * rows, PAIRED) / 2)
            step: dict[int, tuple[float, list]] = {}
            for used, (spent, chosen) in states.items():
                for near, more in cost.items():
                    total = used + near + 1
                    if total <= distance + 1 and spent + more < step.get(total, (np.inf,))[0]:
                        step[total] = (spent + more, [*chosen, (group, near)])
            states = step
        best = min(best, states.get(distance + 1, (np.inf, [])), key=lambda state: state[0])
    return [(group, near) for group, near in best[1] if near >= 0]


def _signed(number: int) -> int:
    return number - (1 << BITS) if number >> (BITS - 1) else number


def _flips(bits: list[int], most: int) -> list[int]:
    """Masks that flip up to ``most`` of the bits, none first."""
    return [_signed(sum(1 << bit for bit in chosen)) for flips in range(most + 1) for chosen in combinations(bits, flips)]


def links(prints: DataFrame, distance: int = 2) -> DataFrame:
    """Links between distinct fingerprints (column ``print``) that join all within an even ``distance``.

    Every part's probes are grouped by their bits.  In groups of up to ``PAIRED`` probes all pairs
    are verified.  A larger group, as thousands of near copies make, would give far too many pairs:
    there each fingerprint goes to every value within half the distance, and those that meet at a
    value are linked to the smallest.  They are within the distance, and all that are do meet.
    Returns (node, other): whatever is within the distance is connected, though not always directly.
    """
    if distance < 0 or distance % 2:
        raise ValueError(f"distance must be even, not {distance}")
    rows = prints.count()
    sample = prints.sample(min(1.0, 4 * SAMPLE / max(rows, 1)), seed=1).limit(SAMPLE)
    plan = plan_probes(np.array([row[0] for row in sample.collect()], np.int64).view(np.uint64), rows, distance)
    probes = None
    for number, (bits, near) in enumerate(plan):
        mask = _signed(sum(1 << bit for bit in bits))
        flips = F.explode(F.array(*map(F.lit, _flips(bits, near))))
        part = prints.select("print", flips.alias("flip")).select(
            F.lit(number).alias("part"), F.col("print").bitwiseAND(F.lit(mask)).bitwiseXOR(F.col("flip")).alias("key"), "print", (F.col("flip") == 0).alias("home")
        )
        probes = part if probes is None else probes.unionAll(part)
    crowded = probes.groupBy("part", "key").agg(F.count("*").alias("members")).where(F.col("members") > PAIRED).drop("members").checkpoint()
    few = probes.join(crowded, ["part", "key"], "left_anti")
    one, other = few.where("home").alias("one"), few.alias("other")
    within = F.bit_count(F.col("one.print").bitwiseXOR(F.col("other.print"))) <= distance
    same = (F.col("one.part") == F.col("other.part")) & (F.col("one.key") == F.col("other.key")) & (F.col("one.print") != F.col("other.print"))
    pairs = one.join(other, same & within).select(F.col("one.print").alias("node"), F.col("other.print").alias("other"))
    crowd = probes.join(crowded, ["part", "key"], "left_semi").select("print").distinct()
    around = F.explode(F.array(*map(F.lit, _flips(list(range(BITS)), distance // 2))))
    meeting = crowd.select("print", around.alias("flip")).groupBy(F.col("print").bitwiseXOR(F.col("flip")).alias("middle"))
    stars = meeting.agg(F.collect_list("print").alias("members")).where(F.size("members") > 1)
    return pairs.unionAll(stars.select(F.array_min("members").alias("node"), F.explode("members").alias("other")).where("node <> other"))


def near_duplicates(documents: DataFrame, *, doc_id: str = "doc_id", text: str = "text", shingle: int = 3, distance: int = 2) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others, within ``distance`` bits.

    Returns doc_id, fingerprint (long) and component_id, the smallest doc_id of the group, for
    every row.  Null and empty texts share fingerprint 0 and so one group.  A null doc_id gets its
    group's smallest known one.  Equal fingerprints are merged before anything is compared.
    """
    with_checkpoints(documents.sparkSession)
    marked = columns(documents, doc_id=doc_id, text=text).select("doc_id", fingerprint_of(F.col("text"), shingle).alias("print")).checkpoint()
    distinct = marked.groupBy("print").agg(F.min("doc_id").alias("smallest")).checkpoint()
    groups = components(links(distinct.select("print"), distance))
    rooted = distinct.join(groups.withColumnRenamed("node", "print"), "print", "left").withColumn("root", F.coalesce("root", "print"))
    smallest = rooted.groupBy("root").agg(F.min("smallest").alias("component_id"))
    named = rooted.join(smallest, "root").select("print", "component_id")
    return marked.join(named, "print").select("doc_id", F.col("print").alias("fingerprint"), "component_id")
