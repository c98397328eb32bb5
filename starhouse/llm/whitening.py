"""Whitening of embeddings: uncorrelated components of unit variance, strongest first."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from starhouse.session import stage

SCALE = 256  # vectors are compared and summed as whole multiples of 1/SCALE
SWEEPS = 40  # of the Jacobi rotations; about ten are enough for a thousand dimensions
EPS = np.finfo(float).eps


def pivoted_cholesky(scatter: np.ndarray) -> np.ndarray:
    """``factor`` with ``factor @ factor.T == scatter``, one column per dimension of full rank.

    Taking the largest remaining diagonal entry first makes the factor triangular in
    pivot order and reveals the rank: what is left below rounding is dropped.
    """
    rest = scatter.diagonal().copy()
    factor = np.zeros_like(scatter)
    least = len(scatter) * EPS * rest.max(initial=0)
    done = np.zeros(len(scatter), dtype=bool)
    for k in range(len(scatter)):
        pivot = int(np.argmax(np.where(done, -1, rest)))
        if done[pivot] or rest[pivot] <= least:
            return factor[:, :k]
        column = (scatter[:, pivot] - factor[:, :k] @ factor[pivot, :k]) / np.sqrt(rest[pivot])
        column[done] = 0
        factor[:, k] = column
        rest -= column**2
        done[pivot] = True
    return factor


def rotated_columns(factor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of ``factor @ factor.T``, falling, and its unit eigenvectors as columns.

    One-sided Jacobi: pairs of columns are rotated until all are orthogonal.  Their squared
    norms are the eigenvalues then.  Every step turns disjoint pairs, in round-robin order.
    """
    columns = np.pad(factor, ((0, 0), (0, factor.shape[1] % 2)))
    half, order = columns.shape[1] // 2, np.arange(columns.shape[1])
    for _ in range(SWEEPS):
        turned = False
        for _ in range(len(order) - 1):
            left, right = order[:half], order[:half - 1:-1]
            a, b = columns[:, left], columns[:, right]
            aa, bb, ab = (a * a).sum(axis=0), (b * b).sum(axis=0), (a * b).sum(axis=0)
            turn = np.abs(ab) > 2 * EPS * np.sqrt(len(factor) * aa * bb)
            turned |= bool(turn.any())
            slope = np.where(turn, bb - aa, 1) / np.where(turn, 2 * ab, 1)
            tangent = np.where(turn, np.copysign(1, slope) / (np.abs(slope) + np.hypot(1, slope)), 0)
            cosine = 1 / np.hypot(1, tangent)
            columns[:, left], columns[:, right] = cosine * (a - tangent * b), cosine * (tangent * a + b)
            order = np.concatenate([order[:1], order[-1:], order[1:-1]])
        if not turned:
            break
    norms = np.sqrt((columns**2).sum(axis=0))
    found = np.argsort(-norms, kind="stable")[:factor.shape[1]]
    axes = columns[:, found] / norms[found]
    largest = np.abs(axes).argmax(axis=0)
    return norms[found]**2, axes * np.sign(axes[largest, np.arange(len(found))])


@dataclass
class Whitening:
    """A fitted transformation; all figures are over the distinct vectors."""
    n: int                 # distinct vectors
    sums: list[int]        # their sum in each dimension
    axes: np.ndarray       # a column per component, scaled to unit variance
    explained: list[float]  # share of the total variance
    identity_error: float  # largest entry of the whitened covariance less the identity


def _sums(vectors: DataFrame, values: Callable[[np.ndarray], np.ndarray], kind: str) -> list:
    """Sum over all rows of the flat array that ``values`` returns for each block of vectors."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = None
        for frame in frames:
            if len(frame):
                part = values(np.stack(frame["x"]))
                total = part if total is None else total + part
        if total is not None:
            yield pd.DataFrame({"place": np.arange(len(total)), "value": total})

    sums = vectors.mapInPandas(run, f"place long, value {kind}").groupBy("place").agg(F.sum("value").alias("value"))
    return [r[1] for r in sorted(sums.collect())]


def _whole_steps(column: str) -> Column:
    return F.transform(F.col(f"`{column}`").cast("array<double>"), lambda v: F.floor(v * SCALE))


def _complete(vectors: DataFrame, column: str) -> DataFrame:
    finite = F.forall(F.col(f"`{column}`").cast("array<double>"), lambda v: F.coalesce(
        F.abs(v) < F.lit(float("inf")), F.lit(False)))
    return vectors.where(finite & (F.size(F.col(f"`{column}`")) > 0))


def fit_whitening(vectors: DataFrame, n_components: int = 4, column: str = "embedding") -> Whitening:
    """Learn the ``n_components`` strongest components of all distinct vectors.

    Entries are rounded down to multiples of 1 / ``SCALE``; vectors equal after that count once.
    Incomplete vectors (NULL, or with a NULL or non-finite entry) are left out; the
    others have one length.  Only sums over dimensions and pairs of dimensions leave the tasks.  There
    are fewer components where the vectors vary in fewer directions, none for an empty table.
    """
    distinct = stage(_complete(vectors, column).select(_whole_steps(column).alias("x")).distinct(), "vectors")
    totals = _sums(distinct, lambda x: np.append(x.sum(axis=0), len(x)), "long")
    if not totals:
        return Whitening(0, [], np.zeros((0, 0)), [], 0.0)
    *sums, n = totals
    mean = np.array([s / n for s in sums])

    def products(x: np.ndarray) -> np.ndarray:
        centred = x - mean
        return (centred.T @ centred).ravel()

    scatter = np.array(_sums(distinct, products, "double")).reshape(len(mean), -1)
    values, axes = rotated_columns(pivoted_cholesky((scatter + scatter.T) / 2))
    axes = (axes / np.sqrt(values / n))[:, :n_components]

    def whitened_products(x: np.ndarray) -> np.ndarray:
        white = (x - mean) @ axes
        return np.append(white.sum(axis=0), white.T @ white)

    error = 0.0
    if axes.shape[1]:
        checked = np.array(_sums(distinct, whitened_products, "double")) / n
        centre, square = checked[:axes.shape[1]], checked[axes.shape[1]:].reshape(axes.shape[1], -1)
        error = float(np.abs(square - np.outer(centre, centre) - np.eye(len(square))).max())
    return Whitening(n, sums, axes, (values / np.trace(scatter))[:n_components].tolist(), error)


def apply_whitening(vectors: DataFrame, model: Whitening, column: str = "embedding") -> DataFrame:
    """Rows of ``vectors`` with their components as ``whitened`` and their ``deviation``.

    ``deviation`` is the exact squared distance from the mean, in steps of 1 / (``SCALE`` * n).
    Incomplete vectors are dropped; repeated rows all stay.  Columns of the new names are replaced.
    """
    n, sums, axes = model.n, np.array(model.sums, dtype=object), model.axes
    mean = np.array([s / n for s in model.sums])
    square, widest = int((sums * sums).sum()), max([1, *map(abs, model.sums)])

    def transform(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch):
                continue
            x = np.stack(batch)
            # 64-bit integers where they can hold the products, else Python's.
            whole = np.int64 if float(np.abs(x).max()) * max(widest, float(np.abs(x).max())) * len(sums) < 2**62 else object
            own, cross = (x.astype(whole)**2).sum(axis=1), x.astype(whole) @ sums.astype(whole)
            yield pd.DataFrame({
                "deviation": [Decimal(n * n * int(a) - 2 * n * int(b) + square) for a, b in zip(own, cross)],
                "whitened": list((x - mean) @ axes)})

    names = [c for c in vectors.columns if c not in ("deviation", "whitened")]
    # Marked so that filters on the result don't compute it a second time.
    new = F.pandas_udf(transform, "deviation decimal(38,0), whitened array<double>").asNondeterministic()
    return (_complete(vectors, column)
            .select(F.struct(*(F.col(f"`{c}`") for c in names)).alias("row"), new(_whole_steps(column)).alias("new"))
            .select("row.*", "new.*"))
