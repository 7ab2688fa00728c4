"""Whitening of embeddings by Golub-Kahan-Lanczos bidiagonalisation.

The centred rows X are never gathered and no covariance matrix is formed. Each step multiplies
X by a direction v, then its transpose by the result u, over all rows where they lie; both are
made orthogonal to all earlier ones. A left vector u has one entry a row, so it is kept as the
weights w with u = Xw instead. After as many steps as dimensions X is reduced to a small
bidiagonal matrix, whose singular values and vectors give the principal components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.llm.tables import bound_batches, stored

BLOCK_ROWS = 4096
SCALE, SHIFT = 64, 1_000_000
"""Entries are counted in steps of 1 / SCALE from -SHIFT / SCALE on, so that sums are exact."""


@dataclass
class Whitening:
    """``components`` (one a row) and the ``variances`` along them, greatest first; ``total`` variance."""

    rows: int
    components: np.ndarray
    variances: np.ndarray
    total: float


def _steps(vectors: pa.Array, width: int) -> np.ndarray:
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(flat * SCALE).astype(np.int64).reshape(-1, width) + SHIFT


def usable(embeddings: DataFrame, vector: str) -> DataFrame:
    """The rows whose vector has finite entries only, none of them null, and at least one."""
    whole = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return embeddings.where(F.col(vector).isNotNull() & (F.size(vector) > 0) & whole)


def _sums(blocks: DataFrame, width: int, compute: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """``compute`` of every block of rows, added up within each task and then over the tasks."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for block in batch.column(0):
                part = compute(np.frombuffer(block.as_buffer(), np.float64).reshape(-1, width))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.tolist()], pa.list_(pa.float64()))], ["sums"])

    return np.sum([r.sums for r in blocks.mapInArrow(add, "sums array<double>").collect()], axis=0)


def bidiagonalise(blocks: DataFrame, width: int, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """Orthonormal directions V (columns) and the upper bidiagonal B with X V = U B.

    Two passes over the rows for each dimension. The first finds how far Xv leans on earlier left
    vectors; the second multiplies the remainder by X transposed and measures once more what is
    left to take off, as one orthogonalisation loses digits when little remains.
    """
    rng = np.random.default_rng(seed)
    right, weights, back = np.zeros((width, 0)), np.zeros((width, 0)), np.zeros((width, 0))
    b = np.zeros((width, width))
    scale = 0.0
    v = rng.normal(size=width)
    v /= np.linalg.norm(v)
    for j in range(width):
        right = np.column_stack([right, v])
        both = np.column_stack([weights, v])
        leaning = _sums(blocks, width, lambda x: (p := x @ both)[:, :-1].T @ p[:, -1])
        w = v - weights @ leaning
        both = np.column_stack([weights, w])
        passed = _sums(blocks, width, lambda x: np.concatenate([(u := (p := x @ both)[:, -1]) @ x, p.T @ u]))
        z, rest, square = passed[:width], passed[width:-1], passed[-1]
        length = np.sqrt(max(0.0, square - rest @ rest))
        scale = max(scale, length)
        if length > 1e-13 * scale:
            w, z = (w - weights @ rest) / length, (z - back @ rest) / length
            b[j, j] = length
        else:  # no row varies along v
            w, z = np.zeros(width), np.zeros(width)
        weights, back = np.column_stack([weights, w]), np.column_stack([back, z])
        if j + 1 == width:
            break
        v = z
        for _ in range(2):
            v = v - right @ (right.T @ v)
        step = np.linalg.norm(v)
        if step > 1e-13 * scale:
            b[j, j + 1] = step
        else:  # the directions so far are closed under X: go on with any other one
            v = rng.normal(size=width)
            for _ in range(3):
                v = v - right @ (right.T @ v)
                v /= np.linalg.norm(v)
            step = 1.0
        v = v / step
    return right, b


def fit(blocks: DataFrame, width: int, rows: int, components: int) -> Whitening:
    """The leading components of centred rows. Directions without variance are left out."""
    right, b = bidiagonalise(blocks, width)
    _, deviations, turned = np.linalg.svd(b)
    total = float((b**2).sum()) / rows
    kept = int((deviations[:components] > 1e-10 * max(deviations[0], 1e-300)).sum())
    return Whitening(rows, turned[:kept] @ right.T, deviations[:kept] ** 2 / rows, total)


def whiten(embeddings: DataFrame, key: str = "vec_id", vector: str = "embedding", components: int = 32) -> DataFrame:
    """One row per usable vector and component: its whitened coordinate.

    Columns: ``key``, ``component`` (from 1, by falling variance), ``n`` (vectors fitted), ``deviation`` (squared distance
    from the mean, times n squared, exact), ``whitened``, ``explained`` (share of all variance) and
    ``identity_error``: the largest entry of the whitened covariance minus the identity.

    Vectors that are null, empty or hold null or infinite entries are left out, and so are vectors
    of another length than the most frequent one (of equally frequent ones, the longest). Repeated rows count each time. Components without
    variance have no whitened coordinate and are left out: equal vectors, or a single one, give no rows.
    """
    spark = embeddings.sparkSession
    bound_batches(spark)
    rows = usable(embeddings.select(F.col(key).alias("key"), F.col(vector).alias("vector")), "vector")
    lengths = rows.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    kind = embeddings.schema[key].dataType.simpleString()
    form = f"{key} {kind}, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
    if lengths is None:
        return spark.createDataFrame([], form)
    width, n = lengths.width, lengths["count"]
    rows = rows.where(F.size("vector") == width)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(width, np.int64)
        for batch in batches:
            total += _steps(batch.column("vector"), width).sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array([total.tolist()], pa.list_(pa.int64()))], ["sums"])

    totals = np.sum([r.sums for r in rows.mapInArrow(add, "sums array<bigint>").collect()], axis=0, dtype=np.int64)

    def centre(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(at, BLOCK_ROWS)
                block = (n * _steps(part.column("vector"), width) - totals) / n
                yield pa.RecordBatch.from_arrays([pa.array([block.tobytes()], pa.binary())], ["block"])

    blocks = stored(rows.mapInArrow(centre, "block binary"), "centred-rows").persist()
    found = fit(blocks, width, n, components)
    turn = found.components.T / np.sqrt(found.variances)
    k = turn.shape[1]
    mean = _sums(blocks, width, lambda x: (x @ turn).sum(axis=0)) / n
    spread = _sums(blocks, width, lambda x: ((p := x @ turn - mean).T @ p).ravel()).reshape(k, k) / n
    blocks.unpersist()
    error = float(np.abs(spread - np.eye(k)).max(initial=0.0))
    shares = found.variances / found.total if k else found.variances

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(at, BLOCK_ROWS)
                off = n * _steps(part.column("vector"), width) - totals
                if (np.square(off.astype(np.float64)).sum(axis=1) > 9e18).any():
                    raise OverflowError("squared distances exceed 64 bits: too many vectors for exact deviations")
                m = part.num_rows
                yield pa.RecordBatch.from_arrays([
                    part.column("key").take(pa.array(np.repeat(np.arange(m), k))), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), m)), pa.array(np.full(m * k, n)),
                    pa.array(np.repeat((off * off).sum(axis=1), k)), pa.array(((off / n) @ turn).ravel()), pa.array(np.tile(shares, m)), pa.array(np.full(m * k, error)),
                ], [key, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(project, form)
