"""Whitened embeddings: uncorrelated components of equal variance, largest variance first.

The covariance is never formed. Blocks of centred rows are reduced to
triangles by QR, triangles are merged in levels, and the last one, as wide as a
vector, is brought to bidiagonal form. Quotient-difference steps with shifts
find its singular values to high relative accuracy, and a twisted factorisation
for each of them gives the direction.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlens.llm.common import stored
from costlens.llm.vectors import finite_vectors, matrix, total

EPS = np.finfo(np.float64).eps

#: Triangles merged in one group.
MERGED = 16


def bidiagonal(triangle: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, upper diagonal and right factor of ``triangle`` = left @ bidiagonal @ right.T, by Householder reflections."""
    a, right = triangle.copy(), np.eye(len(triangle))

    def reflect(rows: np.ndarray, vector: np.ndarray) -> None:
        """Reflect ``rows`` in place so that ``vector`` would fall on the first axis."""
        largest = np.abs(vector).max()
        if largest > 0:
            v = vector / largest
            v[0] += np.copysign(np.linalg.norm(v), v[0])
            rows -= np.outer(rows @ v, v) * (2 / (v @ v))

    for k in range(len(a)):
        reflect(a[k:, k:].T, a[k:, k])
        if k + 2 < len(a):
            axis = a[k, k + 1 :].copy()
            reflect(a[k:, k + 1 :], axis)
            reflect(right[:, k + 1 :], axis)
    return np.diag(a).copy(), np.diag(a, 1).copy(), right


def _step(q: np.ndarray, e: np.ndarray, shift: float) -> tuple[np.ndarray, np.ndarray, float]:
    """One differential quotient-difference step; the last value is negative if ``shift`` exceeds the smallest square."""
    new_q, new_e, d = np.empty_like(q), np.empty_like(e), q[0] - shift
    for i in range(len(e)):
        if d < 0:
            return q, e, -np.inf
        new_q[i] = d + e[i]
        ratio = q[i + 1] / new_q[i]
        new_e[i], d = e[i] * ratio, d * ratio - shift
    new_q[-1] = d
    return new_q, new_e, d


def singular_squares(diagonal: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Squared singular values of a bidiagonal matrix, falling.

    Every step subtracts a shift just below the smallest square, until the last
    row comes loose. The first guess, from the last two rows alone, may be too
    high; then the step breaks down and is repeated with less.
    """
    found, blocks = [], [(diagonal**2, upper**2, 0.0)]
    while blocks:
        q, e, base = blocks.pop()
        while len(q) > 1:
            loose = np.flatnonzero(e <= (10 * EPS) ** 2 * (base + np.minimum(q[:-1], q[1:])))
            if len(loose):
                cut = loose[-1] + 1
                blocks.append((q[:cut], e[: cut - 1], base))
                q, e = q[cut:], e[cut:]
                continue
            a, b = q[-2] + e[-1], q[-1]
            shift = q[-2] * b / ((a + b) / 2 + np.hypot((a - b) / 2, np.sqrt(b * e[-1]))) * (1 - 4 * EPS)
            new_q, new_e, left = _step(q, e, shift)
            while left < 0:
                # If only the last row failed, what it lacks corrects the guess.
                shift = max(shift + left, 0.0) if shift + left > shift / 2 else shift / 2
                shift = shift if shift > EPS * (base + b) else 0.0
                new_q, new_e, left = _step(q, e, shift)
            q, e, base = new_q, new_e, base + shift
        found.append(base + q[0])
    return np.sort(np.array(found))[::-1]


def _direction(a: np.ndarray, b: np.ndarray, square: float, others: np.ndarray) -> np.ndarray:
    """Right singular vector of a bidiagonal matrix for one of its squared singular values.

    The shifted matrix is factorised from the top and from the bottom; the two
    are joined at the row where they agree best, and the vector grows from
    there. ``others`` are vectors of nearly the same value, as columns; if the
    result would repeat them, the next best row is taken.
    """
    q, e, n, tiny = a * a, b * b, len(a), EPS * EPS * (np.max(a * a) + 1e-300)
    nonzero = lambda d: d if abs(d) > tiny else tiny
    down, up, s, p = np.zeros(n), np.zeros(n), np.full(n, -square), np.full(n, q[-1] - square)
    for i in range(n - 1):
        pivot = nonzero(s[i] + q[i])
        down[i], s[i + 1] = a[i] * b[i] / pivot, e[i] * s[i] / pivot - square
    for i in range(n - 2, -1, -1):
        pivot = nonzero(e[i] + p[i + 1])
        up[i], p[i] = a[i] * b[i] / pivot, p[i + 1] * q[i] / pivot - square
    for twist in np.argsort(np.abs(s + p + square)):
        z = np.zeros(n)
        z[twist] = 1.0
        for i in range(twist - 1, -1, -1):
            z[i] = -down[i] * z[i + 1]
        for i in range(twist, n - 1):
            z[i + 1] = -up[i] * z[i]
        z /= np.linalg.norm(z)
        new = z - others @ (others.T @ z)
        if np.linalg.norm(new) > 0.1:
            break
    return new / np.linalg.norm(new)


def principal_directions(triangle: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Squared singular values of ``triangle``, falling, and its right singular vectors as columns.

    A bidiagonal matrix that falls apart is solved piece by piece, so equal
    values of different pieces keep directions of their own. Directions of
    nearly equal values are made orthogonal in the end.
    """
    a, b, right = bidiagonal(triangle)
    cuts = np.flatnonzero(np.abs(b) <= EPS * (np.abs(a[:-1]) + np.abs(a[1:]))) + 1
    squares, vectors = np.zeros(len(a)), np.zeros((len(a), len(a)))
    for start, end in zip([0, *cuts], [*cuts, len(a)]):
        squares[start:end] = singular_squares(a[start:end], b[start : end - 1])
        for k in range(start, end):
            near = [j for j in range(start, k) if squares[j] - squares[k] <= 1e-10 * squares[start]]
            vectors[start:end, k] = _direction(a[start:end], b[start : end - 1], squares[k], vectors[start:end, near])
    order = np.argsort(-squares, kind="stable")
    return squares[order], np.linalg.qr(right @ vectors[:, order])[0]


def _triangle(rows: DataFrame, n: int, sums: np.ndarray) -> np.ndarray:
    """The triangular factor of all centred rows: one per task, merged ``MERGED`` at a time until one is left."""
    width = len(sums)

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done = np.zeros((0, width))
        for batch in filter(len, batches):
            done = np.linalg.qr(np.vstack([done, (n * matrix(batch.column("x")) - sums) / n]), mode="r")
        if len(done):
            yield pa.RecordBatch.from_arrays([pa.array([TaskContext.get().partitionId()], pa.int64()), pa.array([done.reshape(-1)])], ["part", "r"])

    def merge(group: pd.DataFrame) -> pd.DataFrame:
        stack = np.vstack([r.reshape(-1, width) for r in group.sort_values("part")["r"]])
        return pd.DataFrame({"part": [group["part"].iloc[0] // MERGED], "r": [np.linalg.qr(stack, mode="r").reshape(-1)]})

    found = stored(rows.select("x").mapInArrow(reduce, "part long, r array<double>"), "triangles")
    last = found.agg(F.max("part")).first()[0]
    while last:
        found = found.groupBy(F.floor(F.col("part") / MERGED)).applyInPandas(merge, "part long, r array<double>")
        last //= MERGED
    r = np.array(found.first()["r"]).reshape(-1, width)
    return np.vstack([r, np.zeros((width - len(r), width))])


def whiten_vectors(rows: DataFrame, key: str = "vec_id", vector: str = "embedding", components: int = 32, scale: int = 64, offset: int = 0) -> DataFrame:
    """One row per vector and component: ``id``, ``component`` (from 1), ``n``, ``deviation``, ``whitened``, ``explained`` and ``identity_error``.

    Vectors count in steps x = floor(``scale`` * value) + ``offset``, so their
    sums are exact. ``n`` vectors are used; ``deviation`` sums (n x - total)^2
    over the dimensions, null where that exceeds 64 bits. ``whitened`` is the
    centred vector along a component, divided by its standard deviation, and
    null for a component without variance. ``explained`` is the component's
    share of all variance; ``identity_error`` the largest difference between
    the covariance of all whitened values and the identity.

    Vectors that are null or empty, hold null or non-finite components or differ
    in length from the first one are left out; an empty table gives an empty
    result. Repeated rows count as often as they come; other columns are ignored.
    """
    kept = stored(finite_vectors(rows, key, vector, lambda x: F.floor(x * scale) + offset), "vector-steps")
    counted = total(kept, lambda batch: np.append(matrix(batch.column("x")).sum(axis=0), len(batch)))
    n, sums = (int(counted[-1]), counted[:-1]) if len(counted) else (0, counted)
    schema = f"id {kept.schema['id'].dataType.simpleString()}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if not n:
        return kept.sparkSession.createDataFrame([], schema)

    squares, directions = principal_directions(_triangle(kept, n, sums))
    used = min(components, len(squares))
    varied = squares[:used] > len(squares) * EPS * squares[0]
    turn = np.where(varied, directions[:, :used] / np.sqrt(np.where(varied, squares[:used] / n, 1)), 0)
    explained = squares[:used] / (squares.sum() or 1.0)
    whitened = lambda x: (n * x - sums) / n @ turn

    def moments(batch: pa.RecordBatch) -> np.ndarray:
        w = whitened(matrix(batch.column("x")))
        return np.vstack([w.T @ w, w.sum(axis=0)]).reshape(-1)

    found = total(kept, moments, "double").reshape(used + 1, used) / n
    error = float(np.abs(found[:-1] - np.outer(found[-1], found[-1]) - np.diag(varied)).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, len(whole), 1000):
                batch = whole.slice(start, 1000)
                size, x = len(batch), matrix(batch.column("x"))
                apart = n * x - sums
                fits = (apart.astype(np.float64) ** 2).sum(axis=1) < 2.0**63 * (1 - 1e-9)
                deviation = pa.array((apart * apart).sum(axis=1), mask=~fits)
                each = np.repeat(np.arange(size), used)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(pa.array(each)), pa.array(np.tile(np.arange(1, used + 1, dtype=np.int32), size)), pa.array(np.full(size * used, n)), deviation.take(pa.array(each)),
                     pa.array(whitened(x).reshape(-1), mask=np.tile(~varied, size)), pa.array(np.tile(explained, size)), pa.array(np.full(size * used, error))],
                    ["id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return kept.mapInArrow(project, schema)
