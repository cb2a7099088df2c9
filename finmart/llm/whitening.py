"""Whitening of integer vectors: their leading principal components, scaled to unit variance.

The covariance is summed by the tasks that hold the vectors. Its leading eigenvectors are found from a tridiagonal
form of it: counting sign changes brackets every eigenvalue, and inverse iteration gives its vector.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finmart.sources.scratch import keep, run_folder

# The covariance of wider vectors would not fit the driver.
MOST_DIMENSIONS = 4096
SLICE_ROWS = 2048


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Householder reflections ``q`` with ``q.T @ matrix @ q`` tridiagonal: its diagonal, the one beside it, and ``q``."""
    a, n = matrix.astype(float).copy(), len(matrix)
    q = np.eye(n)
    for k in range(n - 2):
        v = a[k + 1:, k].copy()
        size = np.linalg.norm(v)
        if not size or not np.any(v[1:]):
            continue
        v[0] += np.copysign(size, v[0])
        v /= np.linalg.norm(v)
        rest = a[k + 1:, k + 1:]
        p = rest @ v
        w = p - (v @ p) * v
        rest -= 2 * (np.outer(v, w) + np.outer(w, v))
        a[k + 1:, k] -= 2 * v * (v @ a[k + 1:, k])
        a[k, k + 1:] = a[k + 1:, k]
        q[:, k + 1:] -= 2 * np.outer(q[:, k + 1:] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), q


def count_below(diagonal: np.ndarray, beside: np.ndarray, x: np.ndarray) -> np.ndarray:
    """How many eigenvalues of a tridiagonal matrix lie below each ``x``: negative terms of its Sturm sequence."""
    tiny = np.finfo(float).tiny ** 0.5 * max(1.0, float(np.abs(beside).max(initial=0)))
    below, term = np.zeros(len(x), dtype=int), np.ones(len(x))
    for i, d in enumerate(diagonal):
        term = d - x - (beside[i - 1] ** 2 / term if i else 0)
        term = np.where(np.abs(term) < tiny, -tiny, term)
        below += term < 0
    return below


def leading_eigenvalues(diagonal: np.ndarray, beside: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` largest eigenvalues, falling, each by bisection down to the precision of a double."""
    reach = np.abs(np.append(beside, 0)) + np.abs(np.append(0, beside))
    n = len(diagonal)
    low, high = np.full(k, (diagonal - reach).min()), np.full(k, (diagonal + reach).max())
    wanted = n - 1 - np.arange(k)
    for _ in range(1100):
        middle = low + (high - low) / 2
        if np.all((middle <= low) | (middle >= high)):
            break
        less = count_below(diagonal, beside, middle) <= wanted
        low, high = np.where(less, middle, low), np.where(less, high, middle)
    return low + (high - low) / 2


def _solve_shifted(diagonal: np.ndarray, beside: np.ndarray, shift: float, right: np.ndarray) -> np.ndarray:
    """Solve ``(T - shift) x = right`` for a tridiagonal T by elimination with row exchanges."""
    n = len(diagonal)
    tiny = np.finfo(float).eps * max(np.abs(diagonal).max(), np.abs(beside).max(initial=0), np.finfo(float).tiny)
    rows = [[d - shift, beside[i] if i < n - 1 else 0.0, 0.0] for i, d in enumerate(diagonal)]
    x = right.tolist()
    for i in range(n - 1):
        below = [beside[i], *rows[i + 1][:2]]
        if abs(below[0]) > abs(rows[i][0]):
            rows[i], below, x[i], x[i + 1] = below, rows[i], x[i + 1], x[i]
        rows[i][0] = rows[i][0] or tiny
        factor = below[0] / rows[i][0]
        rows[i + 1] = [below[1] - factor * rows[i][1], below[2] - factor * rows[i][2], 0.0]
        x[i + 1] -= factor * x[i]
    rows[-1][0] = rows[-1][0] or tiny
    for i in range(n - 1, -1, -1):
        x[i] = (x[i] - sum(c * y for c, y in zip(rows[i][1:], x[i + 1:i + 3]))) / rows[i][0]
    return np.array(x)


def leading_components(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues of a symmetric matrix and, as rows, unit eigenvectors at right angles.

    Eigenvalues close to each other form a cluster: inverse iteration alone would give them the same vector, so each
    new vector is kept at right angles to those before it in the cluster.
    """
    k = min(k, len(matrix))
    scale = float(np.abs(matrix).max(initial=0))
    if not k or not scale:
        return np.zeros(k), np.eye(len(matrix))[:k]
    diagonal, beside, q = tridiagonal(matrix / scale)
    values = leading_eigenvalues(diagonal, beside, k)
    near, found = 1e-3 * max(np.abs(values).max(), np.abs(diagonal).max()), []
    start = np.random.default_rng(7)
    for i, value in enumerate(values):
        cluster = [found[j] for j in range(i) if values[j] - value <= near * (i - j)]
        x = start.standard_normal(len(matrix))
        for _ in range(6):
            # Twice, as rounding leaves a rest after the first time.
            for other in cluster * 2:
                x -= (other @ x) * other
            x = _solve_shifted(diagonal, beside, value, x / np.linalg.norm(x))
            x /= np.abs(x).max()
        for other in cluster * 2:
            x -= (other @ x) * other
        found.append(x / np.linalg.norm(x))
    return values * scale, np.array(found) @ q.T


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    sizes = np.diff(column.offsets.to_numpy())
    flat = column.flatten().to_numpy(zero_copy_only=False)
    if (sizes == width).all():
        return flat.reshape(-1, width)
    out = np.zeros((len(sizes), width), dtype=flat.dtype)
    out[np.arange(width) < sizes[:, None]] = flat
    return out


def _covariance(vectors: DataFrame, width: int, mean: np.ndarray, n: int, project: np.ndarray | None = None) -> np.ndarray:
    """Covariance with divisor ``n``, of the vectors or of their projections. Each task sends one matrix, row by row."""
    size = width if project is None else len(project)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            for i in range(0, len(batch), SLICE_ROWS):
                x = _matrix(batch.column("values").slice(i, SLICE_ROWS), width) - mean
                x = x if project is None else x @ project.T
                total += x.T @ x
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(list(total), pa.list_(pa.float64()))],
                                         names=["row", "sums"])

    def merge(part: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"row": part["row"].iloc[:1], "sums": [np.sum(np.stack(part["sums"]), axis=0)]})

    kind = "row long, sums array<double>"
    rows = vectors.mapInArrow(add, kind).groupBy("row").applyInPandas(merge, kind).collect()
    return np.array([r["sums"] for r in sorted(rows, key=lambda r: r["row"])]) / n


def _exact_deviations(x: np.ndarray, n: int, sums: list[int]) -> list:
    """Sums of squares of ``n * x - sums``, in Python's integers where 64 bits are too few."""
    largest = n * int(np.abs(x).max(initial=0)) + max(map(abs, sums), default=0)
    if largest ** 2 * len(sums) < 1 << 63:
        return ((n * x - np.array(sums, dtype=np.int64)) ** 2).sum(axis=1).tolist()
    return ((n * x.astype(object) - np.array(sums, dtype=object)) ** 2).sum(axis=1).tolist()


def whiten(vectors: DataFrame, k: int) -> DataFrame:
    """``(id, component, n, deviation, whitened, explained, identity_error)`` per vector and leading component.

    ``vectors`` has ``id`` and ``values``, arrays of longs; a shorter one counts as ending in zeros, rows with a null
    array are left out. Mean and covariance are taken over the ``n`` different vectors, so copies weigh nothing.
    ``deviation`` is the exact sum of squares of n times a vector less the sum of all, as text of a whole number.
    ``whitened`` is the centred vector along the component, over its standard deviation; null for a component without
    variance. ``explained`` is the component's share of all variance. ``identity_error`` says how far the covariance
    of the result is from the identity. Ties between components are broken in one way for all rows.

    The driver gets one sum per dimension and the covariance, of ``MOST_DIMENSIONS`` squared numbers at the most.
    """
    folder = run_folder(vectors.sparkSession, "whitening")
    vectors = vectors.select("id", "values").where("values is not null")
    fit = keep(vectors.select("values").distinct(), f"{folder}/fit")
    n, width = fit.agg(F.count("*"), F.coalesce(F.max(F.size("values")), F.lit(0))).first()
    if width > MOST_DIMENSIONS:
        raise ValueError(f"vectors have {width} dimensions, more than {MOST_DIMENSIONS}")
    at = {r["at"]: int(r["total"]) for r in fit.select(F.posexplode("values").alias("at", "x")).groupBy("at").agg(
        F.sum(F.col("x").cast("decimal(38,0)")).alias("total")).collect()}
    sums = [at.get(i, 0) for i in range(width)]
    mean = np.array([s / n for s in sums])
    covariance = _covariance(fit, width, mean, n) if width else np.zeros((0, 0))
    values, components = leading_components(covariance, k)
    spread = values > 1e-12 * max(values.max(initial=0), np.finfo(float).tiny)
    scaled = components / np.sqrt(np.where(spread, values, 1))[:, None] if width else components
    error = float(np.abs(_covariance(fit, width, mean, n, scaled[spread]) - np.eye(spread.sum())).max()) if spread.any() else None
    trace = float(np.trace(covariance))
    explained = (values / trace).tolist() if trace else [None] * len(values)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, len(batch), SLICE_ROWS):
                part = batch.slice(i, SLICE_ROWS)
                x = _matrix(part.column("values"), width)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(map(str, _exact_deviations(x, n, sums)), pa.string()),
                     pa.array(list((x - mean) @ scaled.T), pa.list_(pa.float64()))], names=["id", "deviation", "along"])

    table = F.array(*[F.struct(F.lit(i + 1).alias("component"), F.lit(bool(spread[i])).alias("spread"), F.lit(e).cast(
        "double").alias("explained")) for i, e in enumerate(explained)])
    if not explained:
        table = table.cast("array<struct<component:int,spread:boolean,explained:double>>")
    found = vectors.mapInArrow(project, "id long, deviation string, along array<double>")
    return (found.select("id", "deviation", "along", F.explode(table).alias("c")).select(
        "id", "c.component", F.lit(n).cast("long").alias("n"), "deviation",
        F.when(F.col("c.spread"), F.get("along", F.col("c.component") - 1)).alias("whitened"), "c.explained",
        F.lit(error).cast("double").alias("identity_error")))
