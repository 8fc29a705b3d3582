"""Whitening of embeddings by an eigendecomposition that grows with each vector.

Every partition starts from an empty spectrum and adds its centred vectors one by one. The spectra are
then added to each other in the same way, as a spectrum is a short list of vectors itself. One more pass
measures the covariance within the space found and settles its axes. No task holds more than two
matrices of the width of a vector, and nothing but such matrices and sums reaches Spark's driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nomina.llm.spectra import EPS, add_rank_one
from nomina.llm.storage import Scratch

# Vectors are rounded to a grid of so many steps a unit, so that their sums are exact in any order.
GRID_STEPS = 64
GRID_ORIGIN = 1_000_000
COMPONENTS = 16
# Partial results that one task adds up.
FAN_IN = 16
_PART = "part int, place int, vector array<double>"


class Whitening(NamedTuple):
    """What whitens a vector x: subtract sums / n, then multiply by `projection`, a column for each component."""

    n: int
    sums: np.ndarray
    projection: np.ndarray
    explained: np.ndarray  # share of each component in the variance
    identity_error: float  # largest difference of the whitened vectors' covariance from the identity


def on_grid(embeddings: DataFrame, key: str = "vec_id", column: str = "embedding") -> DataFrame:
    """Key and grid vector x of each row whose vector is whole: not null, and all its entries finite numbers.

    Vectors of another length than most have no place in the space and are left out too.
    """
    entry = lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf"))
    whole = embeddings.select(key, F.col(column).cast("array<double>").alias("v")).where(F.col("v").isNotNull() & ~F.exists("v", entry))
    lengths = whole.groupBy(F.size("v").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    whole = whole.where(F.size("v") == (lengths["length"] if lengths else 0))
    return whole.select(key, F.transform("v", lambda c: F.floor(c * GRID_STEPS) + GRID_ORIGIN).alias("x"))


def _matrix(column: pa.Array, dtype: type) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(dtype, copy=False).reshape(len(column), -1)


def _rows(part: int, matrix: np.ndarray) -> pa.RecordBatch:
    size = len(matrix)
    vectors = pa.ListArray.from_arrays(np.arange(0, matrix.size + 1, matrix.shape[1], dtype=np.int32), matrix.ravel())
    return pa.RecordBatch.from_arrays([pa.array([part] * size, pa.int32()), pa.array(range(size), pa.int32()), vectors], ["part", "place", "vector"])


def _spectrum(vectors: Iterator[np.ndarray]) -> np.ndarray | None:
    """Eigenvectors, each as long as the root of its eigenvalue, of the sum of all vectors' products with themselves."""
    values = axes = None
    for block in vectors:
        for new in block:
            if values is None:
                values, axes = np.zeros(len(new)), np.eye(len(new))
            values, axes = add_rank_one(values, axes, new)
    return None if values is None else (axes * np.sqrt(np.maximum(values, 0))).T


def _sum(matrices: Iterator[np.ndarray]) -> np.ndarray | None:
    total = None
    for matrix in matrices:
        total = matrix if total is None else total + matrix
    return total


def _combined(partial: DataFrame, combine: Callable, scratch: Scratch, name: str) -> np.ndarray:
    """Combine the partial matrices of all partitions, at most FAN_IN in a task, until one is left."""

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        result = combine(_matrix(b.column("vector"), float) for b in batches)
        if result is not None:
            yield _rows(TaskContext.get().partitionId(), result)

    turn, stored = 0, scratch.save(partial, f"{name}-0")
    while parts := stored.agg(F.max("part")).first()[0]:
        turn += 1
        groups = parts // FAN_IN + 1
        dealt = stored.repartitionById(groups, F.floor(F.col("part") / FAN_IN).cast("int")).sortWithinPartitions("part", "place")
        stored = scratch.save(dealt.mapInArrow(step, _PART), f"{name}-{turn}")
    return np.array([r["vector"] for r in stored.orderBy("place").collect()])


def fit_whitening(vectors: DataFrame, most: int = COMPONENTS) -> Whitening | None:
    """Learn how to whiten from a table of grid vectors `x`, each of which counts once however often it occurs.

    Components are ordered by falling variance; directions without any variance are none. Returns null
    for a table without vectors.
    """
    scratch = Scratch(vectors.sparkSession, "whitening")
    fit = scratch.save(vectors.select("x").distinct(), "distinct")
    sums = fit.select(F.posexplode("x").alias("at", "x")).groupBy("at").agg(F.sum("x").alias("total"), F.count("*").alias("n")).orderBy("at").collect()
    if not sums:
        return None
    n, total = sums[0]["n"], np.array([r["total"] for r in sums], dtype=np.int64)

    def centred(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            yield (n * _matrix(batch.column("x"), np.int64) - total) / n

    def spectra(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        result = _spectrum(centred(batches))
        if result is not None:
            yield _rows(TaskContext.get().partitionId(), result)

    def covariance_along(axes: np.ndarray, name: str) -> np.ndarray:
        def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            result = _sum(z.T @ z for z in (block @ axes for block in centred(batches)))
            if result is not None:
                yield _rows(TaskContext.get().partitionId(), result)

        return _combined(fit.mapInArrow(products, _PART), _stacked_sum(axes.shape[1]), scratch, name) / n

    found = _combined(fit.mapInArrow(spectra, _PART), _spectrum, scratch, "spectra")
    axes = np.linalg.qr(found[::-1].T, mode="complete")[0]
    values, turn = np.linalg.eigh(covariance_along(axes, "refined"))
    axes, values = (axes @ turn)[:, ::-1], values[::-1]
    rank = min(most, int(np.sum(values > len(values) * EPS * 8 * values[0])))
    projection = axes[:, :rank] / np.sqrt(values[:rank])
    error = float(np.abs(covariance_along(projection, "whitened") - np.eye(rank)).max()) if rank else 0.0
    return Whitening(n, total, projection, values[:rank] / values.sum() if rank else values[:0], error)


def _stacked_sum(height: int) -> Callable:
    """Sum square matrices that arrive row by row, whatever the borders of the batches."""

    def combine(blocks: Iterator[np.ndarray]) -> np.ndarray | None:
        total, at = None, 0
        for block in blocks:
            total = np.zeros((height, block.shape[1])) if total is None else total
            np.add.at(total, (at + np.arange(len(block))) % height, block)
            at += len(block)
        return total

    return combine


def whiten(rows: DataFrame, model: Whitening, key: str = "vec_id") -> DataFrame:
    """Whiten grid vectors: key, deviation and `whitened`, an entry for each component.

    The deviation of x from the mean is the exact sum of the squares of n * x - sums; null if a 64-bit
    number can't hold it.
    """

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apart = model.n * _matrix(batch.column("x"), np.int64) - model.sums
            fits = (apart.astype(float) ** 2).sum(axis=1) < 2.0**63
            deviation = pa.array((apart * apart).sum(axis=1), mask=~fits)
            whitened = apart / model.n @ model.projection
            offsets = np.arange(len(apart) + 1, dtype=np.int32) * whitened.shape[1]
            yield pa.RecordBatch.from_arrays([batch.column(key), deviation, pa.ListArray.from_arrays(offsets, whitened.ravel())], [key, "deviation", "whitened"])

    kind = rows.schema[key].dataType.simpleString()
    return rows.select(key, "x").mapInArrow(apply, f"`{key}` {kind}, deviation long, whitened array<double>")
