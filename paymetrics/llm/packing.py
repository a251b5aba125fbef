"""Packing by power-of-two lengths: no sequence crosses documents and none is padded."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .blocks import columns, text_blocks
from .encoding import text_encoder


def binary_lengths(tokens: int, longest: int) -> list[int]:
    """Lengths, longest first, that are powers of two up to ``longest`` and add up to ``tokens``."""
    whole, rest = divmod(tokens, longest)
    return [longest] * whole + [1 << bit for bit in reversed(range(rest.bit_length())) if rest >> bit & 1]


def pack_documents(
    documents: DataFrame, rank_file: str, *, doc_id: str = "doc_id", text: str = "text", longest: int = 1024, end_id: int = 0
) -> DataFrame:
    """Cut every document's tokens, closed by ``end_id``, into pieces whose lengths are powers of two.

    Each piece is one training sequence.  ``bucket`` is the binary logarithm of its length: store
    the result with ``write.partitionBy("bucket")`` and draw a batch from one bucket, and no
    sequence needs padding.  A document gives at most one piece of each length below ``longest``.

    Returns doc_id, start, length, doc_tokens (long), bucket (int), ids (binary: little-endian
    unsigned 32-bit token ids) and sequence_id (long, unique).  A null or empty text is the end
    token alone.  Repeated rows are packed once each and a null doc_id is kept.  No shuffle.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError(f"longest must be a power of two, not {longest}")
    source = columns(documents, doc_id=doc_id, text=text).withColumn("text", F.col("text").cast("string"))

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = text_encoder(rank_file), np.array([end_id], np.uint32)
        for block in text_blocks(batches):
            encoded = encoder.encode(block.column("text"))
            totals = [len(ids) + 1 for ids in encoded]
            cuts = [binary_lengths(total, longest) for total in totals]
            pieces = np.fromiter(map(len, cuts), np.int64, len(cuts))
            lengths = np.array([length for cut in cuts for length in cut], np.int64)
            ends = np.cumsum(lengths)
            owner = np.repeat(np.arange(len(cuts)), pieces)
            doc_tokens = np.array(totals, np.int64)
            tokens = np.concatenate([part for ids in encoded for part in (ids, end)]).astype("<u4")
            offsets = np.concatenate([[0], ends * 4]).astype(np.int64)
            yield pa.record_batch({
                "doc_id": block.column("doc_id").take(pa.array(owner)),
                "start": ends - lengths - (np.cumsum(doc_tokens) - doc_tokens)[owner],
                "length": lengths,
                "doc_tokens": doc_tokens[owner],
                "bucket": np.log2(lengths).astype(np.int32),
                "ids": pa.Array.from_buffers(pa.large_binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(tokens)]).cast(pa.binary()),
            })

    kind = source.schema["doc_id"].dataType.simpleString()
    packed = source.mapInArrow(pack, f"doc_id {kind}, start long, length long, doc_tokens long, bucket int, ids binary")
    return packed.withColumn("sequence_id", F.monotonically_increasing_id())
