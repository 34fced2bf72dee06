"""Whitening of embeddings along their leading principal components."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

#: Steps per unit: entries are rounded down to multiples of 1 / SCALE, which makes sums exact.
SCALE = 256
#: Directions that are iterated together with each wanted one.
GUARD = 3
#: Passes over the vectors in one application of the filter.
DEGREE = 4
#: An eigenvector is certified when its residual is below this share of the largest eigenvalue.
TOLERANCE = 1e-13
#: Applications of the filter after which the fit gives up.
MAX_CYCLES = 60
#: Size of a stored block of vectors.
BLOCK_BYTES = 1 << 22


def whole_steps(vector: Column) -> Column:
    """The entries of a vector in whole steps, rounded down."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * SCALE))


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its entries are finite numbers."""
    finite = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))
    return F.coalesce(vector.isNotNull() & F.forall(vector, finite), F.lit(False))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of a matrix of whole numbers; missing entries at the end of short ones are 0."""
    flat = column.flatten().to_numpy(zero_copy_only=False)
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    if (lengths == width).all():
        return flat.reshape(len(lengths), width)
    out = np.zeros((len(lengths), width), dtype=np.int64)
    out[np.arange(width) < lengths[:, None]] = flat
    return out


def _packed(width: int) -> Callable:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = max(1, BLOCK_BYTES // (8 * width))
            blocks = [_matrix(batch.column(0)[i : i + rows], width) for i in range(0, len(batch), rows)]
            yield pa.RecordBatch.from_pydict({"block": [b.astype("<i8").tobytes() for b in blocks]})

    return pack


class Vectors:
    """The distinct vectors that a covariance is taken over, stored as blocks that every pass reads."""

    def __init__(self, steps: DataFrame):
        self.width = steps.agg(F.max(F.size("x"))).first()[0] or 0
        self.n, self.sums, self.trace = 0, np.zeros(self.width, dtype=np.int64), 0.0
        if self.width:
            packed = steps.distinct().mapInArrow(_packed(self.width), "block binary").checkpoint()
            self.blocks = packed.rdd.map(lambda row: np.frombuffer(row.block, dtype="<i8"))
            width = self.width
            self.n, self.sums = self._total(lambda x: (len(x) // width, x.reshape(-1, width).sum(axis=0)))
            self.mean = self.sums / self.n

    def _total(self, part: Callable[[np.ndarray], tuple]) -> tuple:
        """Add up what each block contributes, in a tree, so that no task or driver takes it all in."""
        return self.blocks.map(part).treeReduce(lambda a, b: tuple(x + y for x, y in zip(a, b)))

    def covariance_times(self, q: np.ndarray) -> np.ndarray:
        """One pass over all vectors: their covariance matrix times ``q``, without forming the matrix."""
        mean, width = self.mean, self.width

        def part(block: np.ndarray) -> tuple:
            centred = block.reshape(-1, width) - mean
            return centred.T @ (centred @ q), float(np.square(centred).sum())

        product, squares = self._total(part)
        self.trace = squares / self.n
        return product / self.n


@dataclass(frozen=True)
class Whitening:
    """Leading eigenvectors of a covariance matrix (columns of ``vectors``) and what scales them to variance 1."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray
    explained: np.ndarray
    identity_error: float


def _ritz(basis: np.ndarray, image: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best eigenvalues (falling), eigenvectors and their images within the span of an orthonormal basis."""
    inner = basis.T @ image
    values, turn = np.linalg.eigh((inner + inner.T) / 2)
    turn = turn[:, ::-1]
    return values[::-1], basis @ turn, image @ turn


def _filtered(times: Callable[[np.ndarray], np.ndarray], q: np.ndarray, image: np.ndarray, top: float, cut: float) -> np.ndarray:
    """An orthonormal basis of ``q`` under Chebyshev polynomials of the matrix, of rising degree.

    The polynomials stay within -1 and 1 on eigenvalues from 0 to ``cut`` and grow fast above, which
    damps the unwanted part.  The recurrence needs one product with the matrix a degree and passes
    through all lower degrees; they span more than the last one alone, at no further pass.
    Every polynomial is scaled to 1 at ``top``.
    """
    centre = half = cut / 2
    sigma = first = half / (top - centre)
    before, now = q, (image - centre * q) * (sigma / half)
    found = [before, now]
    for _ in range(DEGREE - 1):
        following = 1 / (2 / first - sigma)
        before, now = now, 2 * (following / half) * (times(now) - centre * now) - sigma * following * before
        sigma = following
        found.append(now)
    basis = q
    for block in found[1:]:
        # Twice makes it orthogonal to double precision; what then remains short lay in the basis already.
        for least in (0.0, 0.1):
            new, weight, _ = np.linalg.svd(block - basis @ (basis.T @ block), full_matrices=False)
            block = new[:, weight > least]
        basis = np.linalg.qr(np.hstack([basis, block[:, : len(q) - basis.shape[1]]]))[0]
    return basis


def fit_whitening(steps: DataFrame, components: int = 4) -> Whitening:
    """Find the leading eigenvectors of the covariance of the distinct vectors in column ``x``.

    Chebyshev-filtered subspace iteration: a filter damps the unwanted spectrum, QR makes the result
    orthonormal, and Rayleigh-Ritz picks the best eigenvectors in it, until each wanted one is
    certified by its residual.  Only matrices of the vectors' length by a few dozen columns reach the
    driver.  Directions without variance are left out, so there may be fewer than ``components``.
    """
    data = Vectors(steps)
    none = np.zeros(0)
    if data.n < 2:
        return Whitening(data.n, data.sums, none, np.zeros((data.width, 0)), none, 0.0)
    block = min(data.width, (1 + GUARD) * components)
    q = np.linalg.qr(np.random.default_rng(0).standard_normal((data.width, block)))[0]
    values, q, image = _ritz(q, data.covariance_times(q))
    for _ in range(MAX_CYCLES):
        wanted = min(components, int((values > 1e-12 * data.trace).sum()))
        residual = np.linalg.norm(image - q * values, axis=0)[:wanted]
        if q.shape[1] == data.width or (len(residual) and residual.max() <= TOLERANCE * values[0]):
            break
        size = min(block, q.shape[1])
        cut = max(values[size - 1], 1e-3 * values[0])
        basis = _filtered(data.covariance_times, q[:, :size], image[:, :size], max(values[0], 1.01 * cut), cut)
        values, q, image = _ritz(basis, data.covariance_times(basis))
    else:
        raise ArithmeticError(f"eigenvectors not certified after {MAX_CYCLES} cycles")
    values, q, image = values[:wanted], q[:, :wanted], image[:, :wanted]
    scale = np.sqrt(values)
    covariance = (q.T @ image) / np.outer(scale, scale)
    error = np.abs(covariance - np.eye(wanted)).max(initial=0.0)
    return Whitening(data.n, data.sums, values, q, values / data.trace, float(error))


def _deviation(x: np.ndarray, n: int, sums: np.ndarray) -> list[int | None]:
    """The exact sum of squares of n x - sums for each row; None where 64 bits can't hold it."""
    if np.abs(x).max(initial=0) >= 1 << 24 or np.abs(sums).max(initial=0) >= 1 << 32:
        x, sums = x.astype(object), sums.astype(object)
    squares, products, own = (x * x).sum(axis=1).tolist(), (x @ sums).tolist(), sum(int(s) ** 2 for s in sums)
    exact = [n * n * a - 2 * n * b + own for a, b in zip(squares, products)]
    return [d if d < 1 << 63 else None for d in exact]


def whiten(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = 4) -> tuple[DataFrame, Whitening]:
    """Whiten vectors: project them on the leading components of all distinct vectors, with variance 1 each.

    Vectors that are null or hold a null, NaN or infinite entry are left out; repeated vectors count
    once in the fit, and each gets its row.  Entries are rounded down to multiples of 1 / ``SCALE``.
    Entries that a short vector lacks count as 0.  With fewer than two distinct vectors, or no vectors at
    all, there are no components and ``whitened`` is empty.

    Returns rows of ``id_col``, ``deviation`` (exact squared distance to the mean, times the square of
    the number of distinct vectors, in steps; null beyond 64 bits) and ``whitened`` (one number a
    component), and the fitted whitening.
    """
    steps = vectors.where(usable(F.col(vector_col))).select(F.col(id_col), whole_steps(F.col(vector_col)).alias("x"))
    fitted = fit_whitening(steps.select("x"), components)
    mean = fitted.sums / max(1, fitted.n)
    turn = fitted.vectors / np.sqrt(fitted.values)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column(1), len(mean))
            white = (x - mean) @ turn
            ends = np.arange(len(x) + 1, dtype=np.int32) * turn.shape[1]
            columns = [
                batch.column(0),
                pa.array(_deviation(x, fitted.n, fitted.sums), pa.int64()),
                pa.ListArray.from_arrays(pa.array(ends), pa.array(white.ravel())),
            ]
            yield pa.RecordBatch.from_arrays(columns, [id_col, "deviation", "whitened"])

    schema = StructType([steps.schema[0], StructField("deviation", LongType()), StructField("whitened", ArrayType(DoubleType()))])
    return steps.mapInArrow(project, schema), fitted
