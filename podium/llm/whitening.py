"""Whitening of embeddings: centred, turned to their principal directions and scaled to unit variance.

The directions are found by subspace iteration.  A block of candidate
directions Q goes through the table as ``XᵀXQ`` of the centred vectors X, again
and again in a Chebyshev recurrence whose polynomial stays small over the
unwanted part of the spectrum and grows fast above it.  A QR factorization and
a Rayleigh-Ritz step then sort the block, until the wanted directions satisfy
the eigenvalue equation to rounding error.  A pass adds up one small matrix in
each task, so the square matrix of covariances is never built, and the driver
only holds the block.

Vectors are arrays of whole numbers (see ``fixed_point``), so means are exact
and reruns agree.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructType

from podium.llm.common import free_name

# Directions with less than this share of the largest variance count as having none.
NO_VARIANCE = 1e-12
# Most that one polynomial may enlarge a direction, as a power of e: more would drown the others in rounding error.
MOST_GROWTH = 30.0
# Tasks that add up the matrices of all others.
ADDING_TASKS = 4


def fixed_point(vector: Column, scale: int, offset: int) -> Column:
    """``floor(scale * entry) + offset`` of every entry; null for a null vector or one with a null,
    non-finite or enormous entry."""
    whole = F.transform(vector, lambda v: F.floor(v.cast("double") * scale) + offset)
    usable = F.forall(vector, lambda v: F.coalesce(F.abs(v.cast("double")) < 2.0 ** 40, F.lit(False)))
    return F.when(usable, whole)


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _total(points: DataFrame, column: str, part: Callable[[np.ndarray], np.ndarray], width: int) -> np.ndarray:
    """The sum of ``part(rows)``, a small matrix, over all rows of a table that has some.

    Each task gives one matrix; a few tasks add these up before the driver does.
    """
    empty = part(np.zeros((1, width), dtype=np.int64))

    def added(matrices: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        total = None
        for found in matrices:
            total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_pydict({"total": [total.tobytes()]})

    def read(batch: pa.RecordBatch) -> list[np.ndarray]:
        return [np.frombuffer(b, empty.dtype).reshape(empty.shape) for b in batch.column(0).to_pylist()]

    parts = points.select(column).mapInArrow(
        lambda batches: added(part(_matrix(b.column(0), width)) for b in batches if b.num_rows), "total binary")
    sums = parts.repartition(ADDING_TASKS).mapInArrow(lambda batches: added(m for b in batches for m in read(b)), "total binary")
    return sum(np.frombuffer(row[0], empty.dtype).reshape(empty.shape) for row in sums.collect())


@dataclass
class Whitening:
    """Directions and variances learned from ``count`` vectors with entries that add up to ``sums``."""

    count: int
    sums: np.ndarray        # per dimension
    directions: np.ndarray  # one column for each component
    variances: np.ndarray   # along each direction, largest first
    total_variance: float
    certified: bool         # whether the directions satisfy the eigenvalue equation to the tolerance

    def centred(self, rows: np.ndarray) -> np.ndarray:
        """Vectors less their mean; the difference is taken in whole numbers, so nothing cancels out."""
        return (rows * self.count - self.sums) / self.count

    def project(self, rows: np.ndarray) -> np.ndarray:
        return self.centred(rows) @ (self.directions / np.sqrt(self.variances))


def _ritz(block: np.ndarray, image: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rayleigh-Ritz: the best eigenvalues, largest first, and directions within the block, and their images."""
    inner = block.T @ image
    values, turn = np.linalg.eigh((inner + inner.T) / 2)
    turn = turn[:, ::-1]
    return values[::-1], block @ turn, image @ turn


def learn_whitening(points: DataFrame, column: str, components: int, block: int = 32, degree: int = 12,
                    tolerance: float = 1e-13, rounds: int = 40) -> Whitening | None:
    """Find the ``components`` directions of most variance of an array column of longs without nulls.

    ``block`` directions are iterated at once; the more there are beyond the
    wanted ones, the fewer passes it takes.  Each round makes at most
    ``degree`` passes.  All vectors must have one length.  Directions without
    variance are left out, so fewer may come back; None for an empty table.
    Of equal variances any fitting directions are taken.  After ``rounds``
    rounds the best ones found are given, with ``certified`` false.
    """
    first = points.select(F.size(column)).first()
    if first is None:
        return None
    width = first[0]
    sums = _total(points, column, lambda x: np.vstack([x.sum(0), np.full(width, len(x))]).T, width)
    model = Whitening(int(sums[0, 1]) if width else 0, sums[:, 0] if width else np.zeros(0), np.zeros((width, 0)),
                      np.zeros(0), 0.0, True)
    if not width:
        return model
    spread = _total(points, column, lambda x: (model.centred(x) ** 2).sum(0)[:, None], width)
    model.total_variance = float(spread.sum()) / model.count

    def image(q: np.ndarray) -> np.ndarray:
        """One pass: the covariance matrix times ``q``."""
        def part(rows: np.ndarray) -> np.ndarray:
            x = model.centred(rows)
            return x.T @ (x @ q)
        return _total(points, column, part, width) / model.count

    wanted, block = min(components, width), min(max(block, components), width)
    q = np.linalg.qr(np.random.default_rng(7).normal(size=(width, block)))[0]
    values, q, vq = _ritz(q, image(q))
    for left in range(rounds, -1, -1):
        error = np.linalg.norm(vq - q * values, axis=0)[:wanted].max()
        model.certified = bool(error <= tolerance * values[0]) or values[0] <= 0
        if model.certified or not left:
            break
        # The polynomial damps variances from 0 to the least of the block.
        middle = max(values[-1], 1e-3 * values[0]) / 2
        growth = math.acosh(max(values[0] / middle - 1, 1 + 1e-9))
        before, now = q, vq / middle - q
        for _ in range(max(2, min(degree, int(MOST_GROWTH / growth))) - 1):
            before, now = now, 2 * (image(now) / middle - now) - before
        q = np.linalg.qr(now / np.linalg.norm(now, axis=0))[0]
        values, q, vq = _ritz(q, image(q))
    keep = [i for i in range(wanted) if values[i] > NO_VARIANCE * max(values[0], 0) and values[i] > 0]
    model.directions, model.variances = q[:, keep], values[keep]
    return model


def whiten(points: DataFrame, column: str, model: Whitening, name: str = "whitened") -> DataFrame:
    """Add an array column ``name`` with one entry for each component; a taken name is lengthened."""
    name, width, place = free_name(points, name), len(model.sums), points.columns.index(column)

    def of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = model.project(_matrix(batch.column(place), width))
            ends = np.arange(len(found) + 1, dtype=np.int32) * found.shape[1]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(ends, found.ravel())],
                                             names=[*batch.schema.names, name])

    return points.mapInArrow(of_task, StructType([*points.schema.fields]).add(name, ArrayType(DoubleType())))


def identity_error(points: DataFrame, column: str, model: Whitening) -> float:
    """Largest entry, ignoring signs, of the whitened vectors' covariance matrix less the identity."""
    k = len(model.variances)
    if not k:
        return 0.0

    def part(rows: np.ndarray) -> np.ndarray:
        w = model.project(rows)
        return np.column_stack([w.T @ w, w.sum(0)])

    total = _total(points, column, part, len(model.sums)) / model.count
    mean = total[:, k]
    return float(np.abs(total[:, :k] - np.outer(mean, mean) - np.eye(k)).max())
