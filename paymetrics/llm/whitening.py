"""Whitening embeddings: uncorrelated components of unit variance, the strongest first.

Spark adds up the covariance of all vectors.  It has the size of one vector squared, so its
eigenvectors are found on the driver, by contour integration.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .contour import leading_eigenvectors

#: Tasks that add up the other tasks' sums before the driver does.
ADDERS = 4


def finite(vector: Column) -> Column:
    """Whether a vector is there and holds neither nulls nor values that aren't finite."""
    return F.coalesce(F.forall(vector, lambda entry: F.coalesce(F.abs(entry) < float("inf"), F.lit(False))), F.lit(False))


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, width)


def _sum(vectors: DataFrame, width: int, measure: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``measure`` over blocks of the column ``vector``; tasks hold one block and one sum at a time."""

    def add(measured: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        total = sum(measured, np.zeros(1))
        yield pa.record_batch({"total": pa.array([total.tobytes()], pa.binary())})

    def blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from add(measure(_matrix(batch.column("vector"), width)) for batch in batches if len(batch))

    def totals(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from add(np.frombuffer(total.as_py()) for batch in batches for total in batch.column("total"))

    added = vectors.select("vector").mapInArrow(blocks, "total binary").repartition(ADDERS).mapInArrow(totals, "total binary")
    return sum((np.frombuffer(row[0]) for row in added.collect()), np.zeros(1))


def covariance(vectors: DataFrame, width: int) -> tuple[int, np.ndarray, np.ndarray]:
    """Number, sums and covariance (divisor: the number) of the column ``vector``; centred before multiplying."""
    rows = vectors.count()
    if not rows:
        return 0, np.zeros(width), np.zeros((width, width))
    sums = np.broadcast_to(_sum(vectors, width, lambda block: block.sum(axis=0)), width)

    def spread(block: np.ndarray) -> np.ndarray:
        centred = block - sums / rows
        return (centred.T @ centred).ravel()

    return rows, sums, np.broadcast_to(_sum(vectors, width, spread), width * width).reshape(width, width) / rows


@dataclass
class Whitening:
    """What ``fit_whitening`` found; ``variances`` and ``components`` (unit vectors) are in falling order."""

    rows: int
    sums: np.ndarray
    variances: np.ndarray
    components: np.ndarray
    total_variance: float

    @property
    def width(self) -> int:
        return len(self.sums)

    def fits(self, vector: Column) -> Column:
        """Whether the whitening applies to a vector: finite and of the usual width."""
        return finite(vector) & (F.size(vector) == self.width)

    def apply(self, vector: Column) -> Column:
        """The whitened components (array of double) of vectors that fit."""
        mean = self.sums / max(self.rows, 1)
        turn = self.components.T / np.sqrt(self.variances)

        @F.arrow_udf("array<double>")
        def whiten(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for vectors in batches:
                white = (_matrix(vectors, len(mean)) - mean) @ turn
                ends = np.arange(len(vectors) + 1, dtype=np.int32) * turn.shape[1]
                yield pa.ListArray.from_arrays(pa.array(ends), pa.array(white.ravel()))

        return whiten(vector)

    def error(self, vectors: DataFrame, vector: str = "embedding") -> float:
        """The largest entry of the whitened vectors' covariance minus the identity."""
        size = len(self.variances)
        white = vectors.where(self.fits(F.col(f"`{vector}`"))).select(self.apply(F.col(f"`{vector}`")).alias("vector"))
        return float(np.abs(covariance(white, size)[2] - np.eye(size)).max()) if size else 0.0


def fit_whitening(vectors: DataFrame, vector: str = "embedding", components: int = 8) -> Whitening:
    """Find the leading ``components`` of all vectors.

    Vectors that are null or hold a null or an infinite or undefined value are left out, and so are
    those of another width than most (of two equally frequent widths, the larger counts).  Repeated
    rows count each.  There are fewer components where the vectors vary in fewer directions, and
    none in an empty table or among equal vectors.
    """
    usable = vectors.select(F.col(f"`{vector}`").cast("array<double>").alias("vector")).where(finite(F.col("vector")) & (F.size("vector") > 0))
    usual = usable.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    width = usual["width"] if usual else 0
    rows, sums, spread = covariance(usable.where(F.size("vector") == width), width)
    return Whitening(rows, sums, *leading_eigenvectors(spread, components), float(np.trace(spread)))
