"""Whitening of embeddings: their leading principal components at unit variance.

Entries are first turned into whole numbers, so sums and products over the
whole table are exact and do not depend on how the rows are split.  The
covariance matrix has one row per dimension and is decomposed by spectrum
slicing: an LDL' factorisation of the shifted matrix counts how many eigenvalues
lie above the shift, which isolates each leading one; Rayleigh quotient
iteration then converges to it, and two more counts certify its number.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCALE = 1024
OFFSET = 100_000
COMPONENTS = 8
# Eigenvalues below this share of the largest are rounding noise; nothing can be scaled to unit variance by them.
SMALLEST_SHARE = 1e-12


def count_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix lie above ``shift``.

    The pivots of the factorisation of ``matrix - shift * I`` have the signs of
    its eigenvalues.  A pivot is the largest diagonal entry, or a pair of rows
    around the largest other entry, which holds one eigenvalue of either sign.
    """
    rest = matrix - shift * np.eye(len(matrix))
    above = 0
    while len(rest):
        size = np.abs(rest)
        single = int(size.diagonal().argmax())
        largest = size[single, single]
        np.fill_diagonal(size, 0)
        pair = divmod(int(size.argmax()), len(rest))
        if largest == size[pair] == 0:
            break
        rows = [single] if largest >= 0.64 * size[pair] else list(pair)
        pivot = rest[np.ix_(rows, rows)]
        above += 1 if len(rows) == 2 else int(pivot[0, 0] > 0)
        others = np.delete(np.arange(len(rest)), rows)
        across = rest[np.ix_(rows, others)]
        rest = rest[np.ix_(others, others)] - across.T @ np.linalg.solve(pivot, across)
    return above


def _isolate(matrix: np.ndarray, number: int, low: float, high: float, width: float) -> tuple[float, float]:
    """An interval that holds the eigenvalue of this number alone, or is no wider than ``width``."""
    below, above = count_above(matrix, low), 0
    while high - low > width and (below > number or above < number - 1):
        middle = (low + high) / 2
        count = count_above(matrix, middle)
        if count >= number:
            low, below = middle, count
        else:
            high, above = middle, count
    return low, high


def _iterate(matrix: np.ndarray, found: np.ndarray, shift: float, seed: int) -> tuple[float, np.ndarray]:
    """The eigenpair that Rayleigh quotient iteration reaches from ``shift``, orthogonal to those ``found``."""

    def unit(vector: np.ndarray) -> np.ndarray:
        for _ in range(2):
            vector = vector - found.T @ (found @ vector)
            vector = vector / np.linalg.norm(vector)
        return vector

    rounding = 4e-16 * len(matrix) * np.abs(matrix).max()

    def solve(value: float) -> np.ndarray:
        try:
            return np.linalg.solve(matrix - value * np.eye(len(matrix)), vector)
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last bit
            return np.linalg.solve(matrix - (value + rounding) * np.eye(len(matrix)), vector)

    vector = unit(np.random.default_rng(seed).standard_normal(len(matrix)))
    for _ in range(3):
        vector = unit(solve(shift))
    value = vector @ matrix @ vector
    for _ in range(8):
        vector = unit(solve(value))
        value = vector @ matrix @ vector
        if np.linalg.norm(matrix @ vector - value * vector) <= rounding:
            break
    return value, vector


def leading_eigenpairs(matrix: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues, falling, and their unit eigenvectors as rows.

    Fewer come back where the rest of the spectrum is zero to rounding.  The
    largest entry of every vector is positive.
    """
    size = len(matrix)
    bound = float(np.abs(matrix).sum(axis=1).max(initial=0))
    rounding = 1e-14 * size * bound
    floor = SMALLEST_SHARE * bound + 2 * rounding
    values, vectors = np.zeros(0), np.zeros((0, size))
    for number in range(1, min(wanted, size, count_above(matrix, floor)) + 1):
        low, high = _isolate(matrix, number, floor, bound + rounding, rounding)
        while True:
            value, vector = _iterate(matrix, vectors, (low + high) / 2, number)
            if count_above(matrix, value - 2 * rounding) >= number > count_above(matrix, value + 2 * rounding):
                break
            if high - low <= rounding:
                raise ArithmeticError(f"eigenvalue {number} did not converge")
            # The iteration went to a neighbour: start closer.
            middle = (low + high) / 2
            low, high = (middle, high) if count_above(matrix, middle) >= number else (low, middle)
        values = np.append(values, value)
        vectors = np.vstack([vectors, vector * np.sign(vector[np.abs(vector).argmax()])])
    return values, vectors


def whole_vectors(column: pa.ListArray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Which rows hold ``size`` finite entries, and these rows as scaled whole numbers."""
    rows = np.flatnonzero(pc.fill_null(pc.list_value_length(column), -1).to_numpy() == size)
    values = column.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False)
    values = values.astype(np.float64).reshape(len(rows), size)
    finite = np.isfinite(values).all(axis=1)
    return rows[finite], np.floor(SCALE * values[finite]).astype(np.int64) + OFFSET


def _sums(vectors: DataFrame, measure: Callable[[pa.ListArray], Iterator[tuple[int, np.ndarray]]]) -> dict[int, list[int]]:
    """Exact sums over all rows of the numbers ``measure`` gives for a batch, by the size it names.

    Each task adds up its batches first, so only one row per number leaves it.
    """

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for size, numbers in measure(batch.column(0)):
                totals[size] = totals.get(size, 0) + numbers.astype(object)
        for size, numbers in totals.items():
            places = np.arange(len(numbers), dtype=np.int32)
            columns = [pa.array(np.full(len(numbers), size, np.int32)), pa.array(places), pa.array(list(numbers), pa.decimal128(38, 0))]
            yield pa.RecordBatch.from_arrays(columns, ["size", "place", "value"])

    sums = vectors.mapInArrow(add_up, "size int, place int, value decimal(38,0)").groupBy("size", "place").agg(F.sum("value").alias("value"))
    found: dict[int, list[int]] = {}
    for row in sums.orderBy("size", "place").collect():
        found.setdefault(row["size"], []).append(int(row["value"]))
    return found


def _product(left: np.ndarray) -> np.ndarray:
    """``left.T @ left`` in exact whole numbers; doubles are exact, and much faster, below 2**53."""
    if len(left) * float(np.abs(left).max(initial=0)) ** 2 < 2**53:
        return (left.astype(np.float64).T @ left).astype(np.int64)
    return left.astype(object).T @ left.astype(object)


@dataclass
class Whitening:
    """What turns a scaled vector into its whitened components."""

    n: int
    sums: list[int]  # of every dimension
    values: np.ndarray
    vectors: np.ndarray
    trace: float

    @property
    def centre(self) -> np.ndarray:
        """The mean, rounded down."""
        return np.array([total // self.n for total in self.sums], np.int64)

    @property
    def remainder(self) -> list[int]:
        """``n`` times what the centre leaves of the mean."""
        return [total % self.n for total in self.sums]

    def whiten(self, numbers: np.ndarray) -> np.ndarray:
        centred = (numbers - self.centre) - np.array([float(Fraction(r, self.n)) for r in self.remainder])
        return centred @ self.vectors.T / np.sqrt(self.values)

    def deviations(self, numbers: np.ndarray) -> list[int]:
        """Squared distance of ``n * vector`` from the sums, exactly."""
        n, rest = self.n, self.remainder
        constant = sum(r * r for r in rest)
        around = numbers - self.centre
        largest = float(np.abs(around).max(initial=0))
        if largest * max(n, largest) * len(rest) < 2**62:
            squares, products = (around * around).sum(axis=1), around @ np.array(rest, np.int64)
        else:
            squares, products = (around.astype(object) ** 2).sum(axis=1), around.astype(object) @ np.array(rest, object)
        return [n * n * q - 2 * n * p + constant for q, p in zip(squares.tolist(), products.tolist())]


def fit_whitening(embeddings: DataFrame, vector: str = "embedding", components: int = COMPONENTS) -> Whitening | None:
    """The whitening of all usable vectors, or None where there are none.

    Vectors that are null or hold null or non-finite entries are left out.  A
    table has one dimension: that of most of its vectors (of the longest at a
    tie); vectors of another length are left out too.
    """
    column = embeddings.select(F.col(vector))

    def totals(vectors: pa.ListArray) -> Iterator[tuple[int, np.ndarray]]:
        for size in set(pc.drop_null(pc.list_value_length(vectors)).to_pylist()) - {0}:
            _, numbers = whole_vectors(vectors, size)
            yield size, np.append(len(numbers), numbers.sum(axis=0))

    found = _sums(column, totals)
    size = max(found, key=lambda length: (found[length][0], length), default=None)
    if size is None or not found[size][0]:
        return None
    n, *sums = found[size]
    fitted = Whitening(n, sums, np.zeros(0), np.zeros((0, size)), 0.0)
    centre, rest = fitted.centre, fitted.remainder

    def products(vectors: pa.ListArray) -> Iterator[tuple[int, np.ndarray]]:
        yield size, _product(whole_vectors(vectors, size)[1] - centre)[np.triu_indices(size)]

    upper = _sums(column, products)[size]
    covariance = np.zeros((size, size))
    for i, j, moment in zip(*np.triu_indices(size), upper):
        covariance[i, j] = covariance[j, i] = float(Fraction(n * moment - rest[i] * rest[j], n * n))
    fitted.trace = float(covariance.trace())
    fitted.values, fitted.vectors = leading_eigenpairs(covariance, components)
    return fitted


def identity_error(embeddings: DataFrame, fitted: Whitening, vector: str = "embedding") -> float:
    """Largest entry by which the covariance of all whitened vectors differs from the identity."""
    size, unit = len(fitted.sums), 2**40

    def products(vectors: pa.ListArray) -> Iterator[tuple[int, np.ndarray]]:
        white = fitted.whiten(whole_vectors(vectors, size)[1])
        # Rounded to whole numbers of a small unit, the sum does not depend on the order of tasks.
        moments = np.vstack([white.sum(axis=0), white.T @ white])
        yield size, np.array([int(x) for x in np.rint(moments * unit).ravel()], object)

    k = len(fitted.values)
    if not k:
        return 0.0
    moments = np.array([total / unit / fitted.n for total in _sums(embeddings.select(F.col(vector)), products)[size]])
    mean, second = moments[:k], moments[k:].reshape(k, k)
    return float(np.abs(second - np.outer(mean, mean) - np.eye(k)).max())


def whiten_embeddings(
    embeddings: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", components: int = COMPONENTS
) -> DataFrame:
    """One row per usable vector and component, in falling order of variance.

    Columns: vec_id, component (from 1), n (vectors fitted), deviation (squared
    distance of n times the vector from the sum of all, exact), whitened,
    explained (share of the total variance) and identity_error (how far the
    whitened vectors are from unit covariance, one value for the table).
    Repeated rows count and return as often as they occur.  A table with fewer
    directions than ``components`` has fewer rows per vector, and one whose
    vectors are all equal has none.
    """
    id_type = embeddings.schema[vec_id].dataType.simpleString()
    schema = (
        f"vec_id {id_type}, component int, n bigint, deviation decimal(38,0), whitened double, "
        "explained double, identity_error double"
    )
    fitted = fit_whitening(embeddings, vector, components)
    if fitted is None or not len(fitted.values):
        return embeddings.sparkSession.createDataFrame([], schema)
    error = identity_error(embeddings, fitted, vector)
    k, size = len(fitted.values), len(fitted.sums)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, numbers = whole_vectors(batch.column(1), size)
            total = len(rows) * k
            every = pa.array(np.repeat(np.arange(len(rows)), k))
            columns = [
                batch.column(0).take(pa.array(np.repeat(rows, k))),
                pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(rows))),
                pa.array(np.full(total, fitted.n)),
                pa.array(fitted.deviations(numbers), pa.decimal128(38, 0)).take(every),
                pa.array(fitted.whiten(numbers).ravel()),
                pa.array(np.tile(fitted.values / fitted.trace, len(rows))),
                pa.array(np.full(total, error)),
            ]
            yield pa.RecordBatch.from_arrays(
                columns, ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
            )

    return embeddings.select(F.col(vec_id), F.col(vector)).mapInArrow(project, schema)
