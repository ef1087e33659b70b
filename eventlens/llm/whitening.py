"""Whitening of embeddings: uncorrelated components of variance 1.

Two passes over the vectors give their mean and covariance; only these, whose size
is set by the vectors' length, reach the driver.  There the spectrum is sliced: by
Sylvester's law, the signs in the LDL^T factorisation of the covariance less a shift
count the eigenvalues above the shift.  Counts isolate each leading eigenvalue,
Rayleigh quotient iteration converges on it from inside its slice, and counts on
both sides of the result certify its number.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Whitening(NamedTuple):
    """What is known of the vectors of one length."""

    n: int
    sums: np.ndarray  # per dimension
    values: np.ndarray  # leading eigenvalues of the covariance, falling
    vectors: np.ndarray  # dimensions x components
    trace: float  # of the covariance


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its entries are finite numbers."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~odd, F.lit(False))


def _by_length(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows and matrix of a batch's vectors, for each length in it."""
    ends = column.offsets.to_numpy()
    data, sizes = column.values.to_numpy(), np.diff(ends)
    for d in np.unique(sizes[sizes > 0]):
        at = np.flatnonzero(sizes == d)
        yield at, data[ends[at][:, None] + np.arange(d)]


def _totals(rows: DataFrame, vector_col: str, part: Callable[[np.ndarray], np.ndarray]) -> dict[int, np.ndarray]:
    """Per vector length, the sum of ``part(matrix)`` over all rows.  Tasks add up
    their batches, Spark adds up the tasks entry by entry."""

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, np.ndarray] = {}
        for batch in batches:
            for _, x in _by_length(batch["v"]):
                d = x.shape[1]
                held[d] = held.get(d, 0) + part(x)
        for d, total in held.items():
            yield pa.record_batch([pa.array([d] * len(total), pa.int32()), pa.array(range(len(total)), pa.int32()), pa.array(list(total))], ["d", "i", "v"])

    parts = rows.select(F.col(vector_col).cast("array<double>").alias("v")).mapInArrow(add, "d int, i int, v array<double>")
    cells = parts.select("d", "i", F.posexplode("v").alias("j", "v")).groupBy("d", "i", "j").agg(F.sum("v").alias("v")).toArrow()
    d, i, j, v = (cells[c].to_numpy() for c in "dijv")
    out = {}
    for one in np.unique(d):
        own = d == one
        out[int(one)] = np.zeros((i[own].max() + 1, j[own].max() + 1))
        out[int(one)][i[own], j[own]] = v[own]
    return out


def moments(rows: DataFrame, vector_col: str) -> dict[int, tuple[int, np.ndarray, np.ndarray]]:
    """Per vector length: number of vectors, sums per dimension, covariance with
    divisor n.  Vectors are centred before they are multiplied."""
    sums = _totals(rows, vector_col, lambda x: np.append(x.sum(axis=0), len(x))[None])
    means = {d: s[0, :-1] / s[0, -1] for d, s in sums.items()}

    def products(x: np.ndarray) -> np.ndarray:
        centred = x - means[x.shape[1]]
        return centred.T @ centred

    squares = _totals(rows, vector_col, products)
    return {d: (int(s[0, -1]), s[0, :-1], squares[d] / s[0, -1]) for d, s in sums.items()}


def tridiagonal(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and side diagonal of a tridiagonal matrix with the eigenvalues of
    the symmetric ``a`` (Householder reflections)."""
    a = a.copy()
    for k in range(len(a) - 2):
        v = a[k + 1 :, k].copy()
        length = -np.copysign(np.linalg.norm(v), v[0])
        v[0] -= length
        norm = np.linalg.norm(v)
        if norm == 0:
            continue
        v /= norm
        rest = a[k + 1 :, k + 1 :]
        w = rest @ v
        w = 2 * (w - (v @ w) * v)
        rest -= np.outer(v, w) + np.outer(w, v)
        a[k + 1, k] = length
    return np.diag(a).copy(), np.diag(a, -1).copy()


def count_above(slim: tuple[np.ndarray, np.ndarray], shift: float) -> int:
    """Eigenvalues above ``shift``: positive entries of D in the LDL^T
    factorisation of the tridiagonal matrix less the shift."""
    diagonal, side = slim
    tiny = np.finfo(float).tiny ** 0.5
    above, d = 0, 1.0
    for a, b in zip((diagonal - shift).tolist(), [0.0, *(side**2).tolist()]):
        d = a - b / d
        if abs(d) < tiny:
            d = -tiny
        above += d > 0
    return above


def _quotient_iteration(a: np.ndarray, shift: float, found: np.ndarray, seed: int) -> tuple[float, np.ndarray]:
    """The eigenpair that the iteration reaches from ``shift``, across ``found``."""
    x = np.random.default_rng(seed).normal(size=len(a))
    value, eye, scale = shift, np.eye(len(a)), np.abs(a).max()
    for turn in range(30):
        try:
            x = np.linalg.solve(a - value * eye, x)
        except np.linalg.LinAlgError:
            x = np.linalg.solve(a - (value + 1e-15 * scale) * eye, x)
        for _ in range(2):
            x -= found @ (found.T @ x)
            x /= np.linalg.norm(x)
        if turn >= 2:  # the first steps keep the shift, which lies in the slice
            value = x @ a @ x
            if np.linalg.norm(a @ x - value * x) <= 1e-14 * len(a) * scale:
                break
    return value, x


def leading(a: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The up to ``k`` largest eigenvalues, falling, and their unit eigenvectors.

    Directions without variance, beyond rounding, are left out.  Of equal
    eigenvalues, the vectors are any that are at right angles."""
    slim = tridiagonal(a)
    top = np.abs(slim[0]).max(initial=0) + 2 * np.abs(slim[1]).max(initial=0)
    fine = 4 * len(a) * np.finfo(float).eps * top
    k = min(k, count_above(slim, 4 * fine)) if top > 0 else 0
    values, vectors = np.zeros(k), np.zeros((len(a), k))
    for i in range(k):
        # More than i eigenvalues lie above low, at most i above high.
        low, high = 0.0, top + fine
        single = False
        while True:
            while not single and high - low > fine:
                middle = (low + high) / 2
                low, high = (middle, high) if count_above(slim, middle) > i else (low, middle)
                single = count_above(slim, low) == i + 1 and count_above(slim, high) == i
            value, vector = _quotient_iteration(a, (low + high) / 2, vectors[:, :i], i)
            if low - fine <= value <= high + fine:
                break
            # It left the slice for a neighbour: start again from a narrower one.
            middle = (low + high) / 2
            low, high = (middle, high) if count_above(slim, middle) > i else (low, middle)
        if not count_above(slim, value + 2 * fine) <= i < count_above(slim, value - 2 * fine):
            raise ArithmeticError(f"eigenvalue {i + 1} could not be certified")
        values[i], vectors[:, i] = value, vector
    return values, vectors


def fit(rows: DataFrame, vector_col: str = "embedding", components: int = 32) -> dict[int, Whitening]:
    """Learn from all usable vectors, those of each length by themselves.  The
    lengths must be few.  Sums of whole numbers are exact up to 2**53."""
    found = moments(rows.where(usable(F.col(vector_col))), vector_col)
    return {d: Whitening(n, sums, *leading(cov, components), float(np.trace(cov))) for d, (n, sums, cov) in found.items()}


def whitened(vector: Column, models: dict[int, Whitening]) -> Column:
    """The vector's components, fewer than asked for if the fitted vectors vary in
    fewer directions.  Null if the vector isn't usable or of an unknown length."""

    @F.arrow_udf("array<double>")
    def project(column: pa.Array) -> pa.Array:
        out: list = [None] * len(column)
        for at, x in _by_length(column):
            if (model := models.get(x.shape[1])) is not None:
                found = (x - model.sums / model.n) @ (model.vectors / np.sqrt(model.values))
                for i, row in zip(at, found):
                    out[i] = row
        return pa.array(out, pa.list_(pa.float64()))

    return project(F.when(usable(vector), vector.cast("array<double>")))
