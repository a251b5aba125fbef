"""Packing whole documents into as few sequences as possible, by minimum bin slack.

Pieces of equal length are interchangeable, so the packing is decided on the number of pieces of
each length alone: a table with no more rows than a sequence has tokens, however large the corpus.
Spark then numbers the pieces of each length and gives each its place in the plan.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paymetrics.session import new_work_dir

from .blocks import columns, text_blocks
from .encoding import text_encoder

#: Pieces of one length that the plan can number.
MOST_PIECES = 1 << 48


def fullest_combination(counts: np.ndarray, room: int) -> Counter[int]:
    """How many pieces of each length together fill most of ``room``; ``counts[length]`` are there.

    The reachable sums are the bits of one number, shifted by each length in turn.  Long pieces come
    first and the search ends at a full sum, so short ones are left for the gaps that need them.
    """
    sums, within, steps = 1, (1 << room + 1) - 1, []
    for length in (np.flatnonzero(counts[1 : room + 1])[::-1] + 1).tolist():
        left, batch = min(int(counts[length]), room // length), 1
        while left:
            copies = min(batch, left)
            steps.append((length, copies, sums))
            sums |= sums << length * copies & within
            left, batch = left - copies, 2 * batch
        if sums >> room:
            break
    filled, chosen = sums.bit_length() - 1, Counter()
    for length, copies, before in reversed(steps):
        if not before >> filled & 1:
            chosen[length] += copies
            filled -= length * copies
    return chosen


@dataclass
class PackingPlan:
    """Runs of pieces of one length that stand in the same place of successive sequences."""

    keys: np.ndarray  # length and first number of each run, sorted
    copies: np.ndarray  # pieces of the run in each sequence
    first: np.ndarray  # the run's first sequence
    offset: np.ndarray  # of the first copy in its sequence
    sequences: int

    def place(self, lengths: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of pieces, given by length and number among those of that length."""
        run = np.searchsorted(self.keys, lengths * MOST_PIECES + numbers, side="right") - 1
        sequence, copy = np.divmod(numbers - self.keys[run] % MOST_PIECES, self.copies[run])
        return self.first[run] + sequence, self.offset[run] + copy * lengths


def plan_packing(counts: np.ndarray, longest: int) -> PackingPlan:
    """Fill sequence after sequence: the longest piece left, with the pieces that leave the least slack beside it.

    A combination is used as often as its pieces last, so the work depends on ``longest`` and not on
    the number of pieces.
    """
    left, used, runs, sequences = counts.astype(np.int64), np.zeros(longest + 1, np.int64), [], 0
    while left.any():
        top = int(np.flatnonzero(left)[-1])
        left[top] -= 1
        chosen = fullest_combination(left, longest - top)
        left[top] += 1
        chosen[top] += 1
        times, offset = min(int(left[length]) // copies for length, copies in chosen.items()), 0
        for length, copies in sorted(chosen.items(), reverse=True):
            runs.append((length * MOST_PIECES + int(used[length]), copies, sequences, offset))
            used[length] += times * copies
            left[length] -= times * copies
            offset += length * copies
        sequences += times
    table = np.array(sorted(runs), np.int64).reshape(-1, 4)
    return PackingPlan(*table.T, sequences)


def _cut(documents: DataFrame, rank_file: str, longest: int, end_id: int) -> DataFrame:
    """Encoded pieces, each numbered among those of its length in its task."""

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end, task = text_encoder(rank_file), np.array([end_id], np.uint32), TaskContext.get().partitionId()
        seen = np.zeros(longest + 1, np.int64)
        for block in text_blocks(batches):
            encoded = encoder.encode(block.column("text"))
            totals = np.array([len(ids) + 1 for ids in encoded], np.int64)
            pieces = -(-totals // longest)
            owner = np.repeat(np.arange(len(totals)), pieces)
            piece = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            short = totals - (pieces - 1) * longest  # the first piece takes what is left over
            lengths = np.where(piece == 0, short[owner], longest)
            order = np.argsort(lengths, kind="stable")
            found = np.bincount(lengths, minlength=longest + 1)
            number = np.empty(len(lengths), np.int64)
            number[order] = np.arange(len(lengths)) - np.repeat(np.cumsum(found) - found - seen, found)
            seen += found
            tokens = np.concatenate([part for ids in encoded for part in (ids, end)]).astype("<u4")
            offsets = np.concatenate([[0], np.cumsum(lengths) * 4]).astype(np.int64)
            yield pa.record_batch({
                "doc_id": block.column("doc_id").take(pa.array(owner)),
                "piece": piece.astype(np.int32),
                "start": np.where(piece == 0, 0, short[owner] + (piece - 1) * longest),
                "length": lengths,
                "ids": pa.Array.from_buffers(pa.large_binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(tokens)]).cast(pa.binary()),
                "task": np.full(len(lengths), task, np.int32),
                "number": number,
            })

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.mapInArrow(cut, f"doc_id {kind}, piece int, start long, length long, ids binary, task int, number long")


def pack_tightly(
    documents: DataFrame, rank_file: str, *, doc_id: str = "doc_id", text: str = "text", longest: int = 1024, end_id: int = 2
) -> DataFrame:
    """Pack every document's tokens, closed by ``end_id``, into sequences of at most ``longest`` tokens.

    Only documents longer than that are cut; their first piece takes what is left over, the others
    are full.  Returns doc_id, piece (int, from 0), start, length (long), ids (binary: little-endian
    unsigned 32-bit token ids), sequence_id (long, from 0) and offset (long), where the pieces of a
    sequence follow each other without gaps.  ``join_pieces`` makes the sequences.

    A null or empty text is the end token alone.  Repeated rows are packed once each, and a null
    doc_id is kept.  The encoded pieces are stored once in the shared folder, so a task that runs
    again finds the same numbers.
    """
    spark = documents.sparkSession
    folder = new_work_dir(spark, "packing")
    source = columns(documents, doc_id=doc_id, text=text).withColumn("text", F.col("text").cast("string"))
    _cut(source, rank_file, longest, end_id).write.option("compression", "zstd").parquet(f"{folder}/pieces")
    pieces = spark.read.parquet(f"{folder}/pieces")

    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    found = pieces.groupBy("task", "length").agg(F.count("*").alias("pieces"))
    found.withColumn("before", F.coalesce(F.sum("pieces").over(earlier), F.lit(0))).write.parquet(f"{folder}/numbers")
    numbers = spark.read.parquet(f"{folder}/numbers")
    counts = np.zeros(longest + 1, np.int64)
    for length, total in numbers.groupBy("length").agg(F.sum("pieces")).collect():
        counts[length] = total
    plan = plan_packing(counts, longest)

    @F.arrow_udf("sequence_id long, offset long")
    def place(lengths: pa.Array, number: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(list(map(pa.array, plan.place(lengths.to_numpy(), number.to_numpy()))), ["sequence_id", "offset"])

    numbered = pieces.join(numbers.drop("pieces"), ["task", "length"])
    placed = numbered.withColumn("place", place("length", F.col("number") + F.col("before")))
    return placed.select("doc_id", "piece", "start", "length", "ids", "place.sequence_id", "place.offset")


def join_pieces(packed: DataFrame) -> DataFrame:
    """The training sequences: sequence_id, length and ids, the pieces' token ids in order of their offsets."""
    pieces = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(pieces, F.lit(b""), lambda before, piece: F.concat(before, piece["ids"]))
    return packed.groupBy("sequence_id").agg(F.sum("length").alias("length"), joined.alias("ids"))
