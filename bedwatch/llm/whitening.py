"""Embeddings projected on their main directions, each with variance one.

The covariance is never formed. Its main eigenvectors come from subspace
iteration: a Chebyshev polynomial of the covariance damps all other directions
of a block of vectors. Each factor of the polynomial is one pass over the rows,
which returns no more numbers than the block has.

Vectors are whole numbers, so that their sums are exact and everything after
can start from differences to the mean, however far that lies from zero.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from bedwatch.llm.shared import staged

#: An eigenvector is found once its residual is this small, as a share of the
#: largest eigenvalue; directions with less variance than that have none.
TOLERANCE = 1e-13
MAX_DEGREE = 12
BATCH_VALUES = 2_000_000


def fixed_point(vectors: DataFrame, column: str, scale: int, offset: int = 0) -> DataFrame:
    """``vec_id`` and ``vector``: each entry times ``scale``, rounded down, plus
    ``offset``.

    Left out are vectors that are null, empty or shorter than the longest, and
    those with entries that are null or not finite.
    """
    finite = F.forall(column, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    rows = vectors.select("vec_id", F.transform(column, lambda c: F.floor(c.cast("double") * scale) + offset)
                          .alias("vector")).where(finite & (F.size(column) > 0))
    longest = rows.agg(F.max(F.size("vector")).alias("longest"))
    return rows.join(F.broadcast(longest), F.size("vector") == F.col("longest")).drop("longest")


def _matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Ids and vectors of a bounded number of rows at a time."""
    for batch in batches:
        if batch.num_rows:
            vectors = batch.column("vector").flatten().to_numpy().reshape(batch.num_rows, -1)
            step = max(1, BATCH_VALUES // vectors.shape[1])
            for i in range(0, batch.num_rows, step):
                yield batch.column("vec_id").slice(i, step), vectors[i:i + step]


def _total(points: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum of ``part`` over all rows, an array of fixed size. Tasks add up
    their own rows, and Spark their sums."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(part(vectors).ravel() for _, vectors in _matrices(batches))
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["place", "value"])

    found = (points.mapInArrow(add, f"place long, value {kind}").groupBy("place")
             .agg(F.sum("value").alias("value")).toArrow())
    return found.column("value").to_numpy()[np.argsort(found.column("place").to_numpy())]


class Centre:
    """The exact mean of whole-number vectors, from their number and sums."""

    def __init__(self, count: int, sums: np.ndarray):
        self.count, self.sums = count, sums
        self.whole = sums // count
        self.rest = (sums - self.whole * count) / count

    def __call__(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.whole) - self.rest

    def deviation(self, vectors: np.ndarray) -> list[int]:
        """Squared distance from the mean, times the squared count, exact."""
        apart = (vectors - self.whole) * self.count - (self.sums - self.whole * self.count)
        if np.abs(apart).max(initial=0).astype(float) ** 2 * apart.shape[1] > 2 ** 62:
            apart = apart.astype(object)
        return (apart ** 2).sum(axis=1).tolist()


def _filtered(apply: Callable, block: np.ndarray, image: np.ndarray, values: np.ndarray,
              wanted: int, trace: float) -> np.ndarray:
    """A Chebyshev polynomial of the covariance, applied to ``block``. It is
    small between the eigenvalues outside the block and grows fast above."""
    upper, others = values[-1], len(block) - len(values)
    lower = max(0.0, trace - values.sum() - (others - 1) * upper)  # what the trace leaves for the smallest
    middle, half = (upper + lower) / 2, max(upper - lower, 1e-3 * upper) / 2
    growth = np.arccosh(np.maximum(1, (values[[0, wanted - 1]] - middle) / half))
    # Beyond a growth of 1e12 between wanted directions, the first drown the last.
    degree = int(np.clip(27.6 / max(growth[0] - growth[1], 1e-9), 2, MAX_DEGREE))
    before, now = block, (image - middle * block) / half
    for _ in range(degree - 1):
        before, now = now, 2 * (apply(now) - middle * now) / half - before
    return now


def main_directions(apply: Callable[[np.ndarray], np.ndarray], size: int, wanted: int,
                    trace: float) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues and their eigenvectors, as columns.

    ``apply`` multiplies the covariance with a block of columns. A block starts
    with half as many more columns than wanted. If it gets hardly better in a
    round, because the next eigenvalues are about as large, it gets more columns,
    and with all of them the result is exact.
    """
    random, last = np.random.default_rng(0), np.inf
    block = random.standard_normal((size, min(size, wanted + wanted // 2 + 2)))
    while True:
        block = np.linalg.qr(block)[0]
        image = apply(block)
        values, turn = np.linalg.eigh((block.T @ image + image.T @ block) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, image = block @ turn, image @ turn
        error = np.linalg.norm(image - block * values, axis=0)[:wanted].max()
        if error <= TOLERANCE * values[0] or block.shape[1] == size:
            return values[:wanted], block[:, :wanted]
        if error > last / 10:
            more = random.standard_normal((size, min(size - block.shape[1], wanted)))
            block, last = np.hstack([block, more]), np.inf
        else:
            block, last = _filtered(apply, block, image, values, wanted, trace), error


def whiten(points: DataFrame, components: int = 32) -> DataFrame:
    """Coordinates of each vector along the main directions of all, with
    variance one and without correlation.

    ``points`` has ``vec_id`` and ``vector``, whole numbers as ``fixed_point``
    returns them. Returns for each row and component from 1, by falling variance:
    ``vec_id``, ``component``, ``n`` (vectors), ``deviation`` (squared distance
    from the mean times n squared), ``whitened``, ``explained`` (share of the
    variance), and ``identity_error``: by how much the covariance of the result
    differs from the identity at most. Directions without variance are no
    components, so a single vector gives no rows. Repeated rows all count. A
    deviation beyond 64 bits is an error.
    """
    points = staged(points, "vectors")
    n = points.count()
    schema = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
              "identity_error double")
    if not n:
        return points.sparkSession.createDataFrame([], schema)
    centre = Centre(n, _total(points, lambda x: x.sum(axis=0), "long"))
    trace = _total(points, lambda x: (centre(x) ** 2).sum(axis=0), "double").sum() / n
    size = len(centre.sums)

    def apply(block: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            x = centre(x)
            return x.T @ (x @ block)
        return _total(points, part, "double").reshape(block.shape) / n

    values, vectors = main_directions(apply, size, min(components, size), trace)
    varied = values > TOLERANCE * max(values[0], 1)
    project, explained = vectors[:, varied] / np.sqrt(values[varied]), values[varied] / max(trace, 1e-300)
    k = len(explained)
    if not k:
        return points.sparkSession.createDataFrame([], schema)

    def products(x: np.ndarray) -> np.ndarray:
        y = centre(x) @ project
        return np.vstack([y.T @ y, y.sum(axis=0)])

    found = _total(points, products, "double").reshape(k + 1, k) / n
    identity_error = float(np.abs(found[:k] - np.outer(found[k], found[k]) - np.eye(k)).max())

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, x in _matrices(batches):
            each = np.repeat(np.arange(len(x)), k)
            yield pa.RecordBatch.from_arrays([
                ids.take(pa.array(each)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                pa.array(np.full(len(each), n)), pa.array(centre.deviation(x), pa.int64()).take(pa.array(each)),
                pa.array((centre(x) @ project).ravel()), pa.array(np.tile(explained, len(x))),
                pa.array(np.full(len(each), identity_error))],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return points.select(F.col("vec_id").cast("long"), "vector").mapInArrow(rows, schema)
