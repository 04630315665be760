"""Whitening of embeddings by Chebyshev-filtered subspace iteration.

The leading eigenvectors of the vectors' covariance are found without building
it: every pass over the data multiplies a narrow block Q by X'X, with X centred
before anything is multiplied, and sums the products on the cluster. A Chebyshev
polynomial of such products damps the unwanted end of the spectrum; QR and a
Rayleigh-Ritz step then turn the block towards the eigenvectors, until the
residual of every wanted one certifies it to double precision.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.session import new_run_dir

COMPONENTS = 32

#: Columns of the block beyond the wanted components, products in one filter, and those that explore the spectrum's lower end.
SPARE, DEGREE, BOUND_STEPS = 16, 8, 8

#: Largest residual of a certified eigenvector and smallest usable eigenvalue, both relative to the largest eigenvalue.
RESIDUAL, USABLE = 1e-13, 1e-12

#: Passes over the data after which a fit that isn't certified fails.
MOST_PASSES = 1000


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """The vectors of one batch as rows; those that are null, of another length or not finite are left out."""
    vectors = vectors.filter(pc.equal(pc.list_value_length(vectors), width))
    values = vectors.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, width)
    return values[np.isfinite(values).all(axis=1)]


@dataclass(frozen=True)
class Passes:
    """Sums over all vectors of a column, centred on ``base + rest`` (in two parts, so that no digit is lost)."""

    vectors: DataFrame
    width: int
    base: np.ndarray | float = 0.0
    rest: np.ndarray | float = 0.0

    def total(self, compute: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """The sum of ``compute(rows)`` over all batches of rows; every result has the same two-dimensional shape."""
        width, base, rest = self.width, self.base, self.rest

        def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            result = None
            for batch in batches:
                found = compute(_matrix(batch.column(0), width) - base - rest)
                result = found if result is None else result + found
            if result is not None:
                yield pa.RecordBatch.from_arrays([pa.array(range(len(result)), pa.int32()), pa.array(list(result), pa.list_(pa.float64()))], names=["row", "cells"])

        columns = compute(np.zeros((0, width))).shape[1]
        sums = self.vectors.mapInArrow(partial, "row int, cells array<double>").groupBy("row").agg(*(F.sum(F.get("cells", F.lit(c))) for c in range(columns)))
        return np.array([row[1:] for row in sorted(sums.collect())])


@dataclass(frozen=True)
class Whitening:
    """A fitted projection: column c of ``projection`` is eigenvector c over the square root of its eigenvalue."""

    count: int
    base: np.ndarray
    rest: np.ndarray
    projection: np.ndarray
    eigenvalues: np.ndarray
    explained: np.ndarray
    identity_error: float

    def apply(self, vector: Column | str) -> Column:
        """The whitened components of a vector; null for one that the fit would leave out."""
        base, rest, projection = self.base, self.rest, self.projection

        def project(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for vectors in batches:
                rows = [_matrix(vectors.slice(at, 1), len(projection)) for at in range(len(vectors))]
                found = (np.concatenate([np.zeros((0, len(projection))), *rows]) - base - rest) @ projection
                places = np.cumsum([len(row) for row in rows]) - 1
                yield pa.array([found[at] if len(row) else None for at, row in zip(places, rows)], pa.list_(pa.float64()))

        return F.arrow_udf(project, "array<double>")(vector)


def _lower_bound(multiply: Callable[[np.ndarray], np.ndarray], start: np.ndarray, steps: int) -> float:
    """A value near or below the smallest eigenvalue, by a few Lanczos steps and the residual of the lowest Ritz value."""
    basis, diagonal, beside = [start / np.linalg.norm(start)], [], []
    for _ in range(min(steps, len(start))):
        following = multiply(basis[-1][:, None])[:, 0]
        diagonal.append(basis[-1] @ following)
        known = np.array(basis)
        for _ in range(2):
            following = following - known.T @ (known @ following)
        beside.append(np.linalg.norm(following))
        if beside[-1] <= 1e-12 * abs(diagonal[0]):
            break
        basis.append(following / beside[-1])
    values, vectors = np.linalg.eigh(np.diag(diagonal) + np.diag(beside[:-1], 1) + np.diag(beside[:-1], -1))
    return max(0.0, values[0] - beside[-1] * abs(vectors[-1, 0]))


def _filtered(multiply: Callable[[np.ndarray], np.ndarray], block: np.ndarray, product: np.ndarray, low: float, high: float, top: float, degree: int) -> np.ndarray:
    """A Chebyshev polynomial of the covariance times the block: at most 1 between low and high, growing fast above.

    ``product`` is the covariance times the block, so one product is known
    already. The recurrence is scaled by its growth at ``top``.
    """
    centre, half = (low + high) / 2, (high - low) / 2
    first = scale = half / (top - centre)
    before, current = block, (product - centre * block) * (scale / half)
    for _ in range(degree - 1):
        following = 1 / (2 / first - scale)
        before, current = current, 2 * following / half * (multiply(current) - centre * current) - scale * following * before
        scale = following
    return current


def fit(vectors: DataFrame, column: str = "embedding", components: int = COMPONENTS, seed: int = 0) -> Whitening | None:
    """Fit the leading components of the covariance (divisor n) of all usable vectors.

    Null vectors, those with null or non-finite entries and those of another
    length than most are left out; None if no vector remains. Fewer components
    come back where vectors have fewer dimensions or no variance is left. Every
    pass reads ``vectors`` again, some 40 times in all, so store them first if
    they take work to compute.
    """
    finite = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < float("inf")))
    usual = vectors.where(finite & (F.size(column) > 0)).groupBy(F.size(column).alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    if usual is None:
        return None
    width, count = usual
    vectors = vectors.select(column)
    base = np.rint(Passes(vectors, width).total(lambda x: x.sum(axis=0)[:, None])[:, 0] / count)
    rest = Passes(vectors, width, base).total(lambda x: x.sum(axis=0)[:, None])[:, 0] / count
    centred = Passes(vectors, width, base, rest)
    trace = centred.total(lambda x: (x * x).sum(axis=0)[:, None]).sum() / count
    multiply = lambda q: centred.total(lambda x: x.T @ (x @ q)) / count

    random = np.random.default_rng(seed)
    wanted, size = min(components, width), min(components + SPARE, width)
    low = _lower_bound(multiply, random.normal(size=width), BOUND_STEPS) if size < width else 0.0
    block = np.linalg.qr(random.normal(size=(width, size)))[0]
    for _ in range(MOST_PASSES // DEGREE):
        product = multiply(block)
        inner = block.T @ product
        values, turn = np.linalg.eigh((inner + inner.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, product = block @ turn, product @ turn
        if (np.linalg.norm(product - block * values, axis=0)[:wanted] <= RESIDUAL * values[0]).all():
            break
        # Where the wanted eigenvalues end in a run of equal ones, the border has to stay below them.
        high = min(values[-1], low + 0.95 * (values[wanted - 1] - low))
        block = np.linalg.qr(_filtered(multiply, block, product, low, high, values[0], DEGREE))[0]
    else:
        raise RuntimeError(f"the components are not certified after {MOST_PASSES} passes")

    usable = int((values[:wanted] > USABLE * values[0]).sum()) if trace > 0 else 0
    values, projection = values[:usable], block[:, :usable] / np.sqrt(values[:usable])
    error = 0.0
    if usable:
        error = float(np.abs(centred.total(lambda x: (x @ projection).T @ (x @ projection)) / count - np.eye(usable)).max())
    return Whitening(count, base, rest, projection, values, values / trace if usable else values, error)


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The leading 32 whitened components of all embeddings, on a grid of 1/64.

    One row for each usable vector and component: vec_id, component (from 1), n
    (usable vectors), deviation (squared distance from the mean times n squared,
    in whole grid steps; null beyond the range of a long), whitened, explained
    (the component's share of the variance) and identity_error (how far the
    covariance of the whitened vectors is from the identity, at most).
    """
    stored = f"{new_run_dir(spark, 'whitening')}/vectors"
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    grid = F.transform("embedding", lambda x: F.floor(64 * x.cast("double")).cast("long") + 1_000_000)
    spark.read.parquet(f"{tables_dir}/embeddings.parquet").where(finite).select("vec_id", grid.alias("x")).write.parquet(stored)
    rows = spark.read.parquet(stored)
    found = fit(rows, "x")
    columns = ["vec_id long", "component int", "n long", "deviation long", "whitened double", "explained double", "identity_error double"]
    if found is None or not len(found.explained):
        return spark.createDataFrame([], ", ".join(columns))
    sums = list(rows.agg(*(F.sum(F.get("x", F.lit(i))) for i in range(len(found.base)))).first())
    distances = F.transform(F.zip_with("x", F.lit(sums), lambda x, s: F.try_subtract(F.try_multiply(x, F.lit(found.count).cast("long")), s.cast("long"))), lambda d: F.try_multiply(d, d))
    deviation = F.aggregate(distances, F.lit(0).cast("long"), lambda a, b: F.try_add(a, b))
    projected = rows.select("vec_id", deviation.alias("deviation"), F.posexplode(found.apply("x")).alias("at", "whitened"))
    return projected.select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(found.count).cast("long").alias("n"), "deviation", "whitened",
        F.get(F.lit(found.explained.tolist()), F.col("at")).alias("explained"), F.lit(found.identity_error).alias("identity_error"),
    )
