"""Short codes for embeddings: each vector is cut into parts, and each part is stored as its nearest codebook entry.

Codebooks are refined in rounds. After the first one most parts keep their
entry, and bounds prove it: every part remembers a few of its closest entries
with lower bounds on their distances, and one outer bound for all the others.
Entries move little between rounds, so only bounds that overlap call for new
distances. Where floating distances are too close, integers decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlens.llm.common import stored
from costlens.llm.vectors import finite_vectors, matrix, total

#: Relative errors of floating distances stay far below this.
SLACK = 1e-12


def _squares(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances between integer rows, in Python integers where 64 bits could overflow."""
    gap = parts - entries
    if gap.size and np.abs(gap).max() >= 1 << 29:
        gap = gap.astype(object)
    return (gap * gap).sum(axis=-1)


def nearest(parts: np.ndarray, entries: np.ndarray, keep: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each part its ``keep`` closest entries, lower bounds on their distances, and one bound for all other entries.

    The nearest entry comes first; of equally near ones it is the first in the codebook.
    """
    p, c = parts.astype(np.float64), entries.astype(np.float64)
    size, reach = (p * p).sum(axis=1), (c * c).sum(axis=1)
    squares, error = size[:, None] - 2 * p @ c.T + reach, SLACK * (size + reach.max())
    order = np.argsort(squares, axis=1, kind="stable")[:, : keep + 1]
    found = np.take_along_axis(squares, order, axis=1)
    unsure = np.flatnonzero(found[:, min(1, len(entries) - 1)] - found[:, 0] <= 2 * error)
    for rows in np.array_split(unsure, len(unsure) // 4096 + 1):
        best = _squares(parts[rows, None], entries[None]).argmin(axis=1)[:, None]
        tied = order[rows]
        tied[:, -1:] = np.where((tied == best).any(axis=1, keepdims=True), tied[:, -1:], best)
        order[rows] = np.take_along_axis(tied, np.argsort(tied != best, axis=1, kind="stable"), axis=1)
    # Entries that changed places differ by two errors at most.
    bounds = np.sqrt(np.maximum(found - 3 * error[:, None], 0))
    return order[:, :keep], bounds[:, :keep], bounds[:, keep] if len(entries) > keep else np.full(len(parts), np.inf)


def renewed(
    parts: np.ndarray, entries: np.ndarray, moved: np.ndarray, near: np.ndarray, bounds: np.ndarray, outer: np.ndarray, keep: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """What :func:`nearest` gives, from its result before each entry moved by ``moved``, and how many listed entries were needed.

    A listed entry is compared unless its bound, less its move, exceeds the
    distance to the present entry. Parts whose outer bound can't exclude all
    entries that are not listed, and those with nearly equal distances, are
    compared with every entry.
    """
    lower, outer = bounds - moved[near], outer - moved.max()
    distance = lambda listed: np.sqrt(((parts[:, None] - entries[listed]).astype(np.float64) ** 2).sum(axis=2))
    needed = lower <= distance(near[:, :1]) * (1 + SLACK)
    needed[:, 0] = True
    depth = int(np.flatnonzero(needed.any(axis=0)).max(initial=0)) + 1
    lower[:, :depth] = np.where(needed[:, :depth], distance(near[:, :depth]) * (1 - SLACK), lower[:, :depth])
    order = np.argsort(lower, axis=1, kind="stable")
    near, lower = np.take_along_axis(near, order, axis=1), np.take_along_axis(lower, order, axis=1)
    rivals = np.minimum(outer, lower[:, 1]) if near.shape[1] > 1 else outer
    unsure = rivals <= lower[:, 0] * (1 + 4 * SLACK)
    if near.shape[1] > keep:
        near, lower, outer = near[:, :keep], lower[:, :keep], np.minimum(outer, lower[:, keep])
    near[unsure], lower[unsure], outer[unsure] = nearest(parts[unsure], entries, near.shape[1])
    return near, lower, outer, depth


def _packed(near: np.ndarray, bounds: np.ndarray, outer: np.ndarray) -> np.ndarray:
    """Bounds in bytes, one row per vector: listed entries, their bounds in 255ths of the outer one, and the outer one."""
    short = np.clip(outer, 0, 1e30).astype("<f4")
    short = np.where(short > outer, np.nextafter(short, np.float32(-1)), short)
    shares = np.clip(bounds / np.maximum(short[..., None], 1e-30) * 255, 0, 255).astype(np.uint8)
    return np.concatenate([near.astype(np.uint8), shares, np.maximum(short, 0)[..., None].view(np.uint8)], axis=2).reshape(len(near), -1)


def _unpacked(rows: pa.Array, parts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    packed = np.frombuffer(b"".join(rows.to_pylist()), np.uint8).reshape(len(rows), parts, -1)
    listed = (packed.shape[2] - 4) // 2
    outer = np.ascontiguousarray(packed[:, :, -4:]).view("<f4")[:, :, 0].astype(np.float64)
    return packed[:, :, :listed].astype(np.int64), packed[:, :, listed:-4] * outer[..., None] / 255 * (1 - SLACK), outer


def _assigned(batch: pa.RecordBatch, books: np.ndarray, before: np.ndarray | None, keep: int) -> tuple[np.ndarray, ...]:
    """Integer parts of a batch, their closest entries of ``books`` with bounds, and how many listed entries were needed.

    Bounds in the batch hold for the codebooks ``before``.
    """
    parts, _, width = books.shape
    x = matrix(batch.column("x")).reshape(-1, parts, width)
    if before is None:
        found = [(*nearest(x[:, p], books[p], keep), 1) for p in range(parts)]
    else:
        moved = np.sqrt(((books - before).astype(np.float64) ** 2).sum(axis=2)) * (1 + SLACK)
        near, bounds, outer = _unpacked(batch.column("bounds"), parts)
        found = [renewed(x[:, p], books[p], moved[p], near[:, p], bounds[:, p], outer[:, p], keep) for p in range(parts)]
    near, bounds, outer, depth = zip(*found)
    return x, np.stack(near, axis=1), np.stack(bounds, axis=1), np.stack(outer, axis=1), max(depth)


def _with_bounds(rows: DataFrame, books: np.ndarray, before: np.ndarray | None, keep: int) -> DataFrame:
    """``rows`` with new bounds, written for the next round."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            _, near, bounds, outer, depth = _assigned(batch, books, before, keep)
            packed = pa.array([row.tobytes() for row in _packed(near, bounds, outer)], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("id", "label", "x")), packed, pa.array(np.full(len(batch), depth, np.int32))], ["id", "label", "x", "bounds", "depth"])

    id_kind, label_kind = (rows.schema[c].dataType.simpleString() for c in ("id", "label"))
    return stored(rows.mapInArrow(assign, f"id {id_kind}, label {label_kind}, x array<long>, bounds binary, depth int"), "vector-bounds")


def _moved(rows: DataFrame, books: np.ndarray) -> np.ndarray:
    """``books`` with each entry replaced by the mean of its parts, rounded down; unused entries stay."""
    parts, size, width = books.shape

    def sums(batch: pa.RecordBatch) -> np.ndarray:
        x = matrix(batch.column("x")).reshape(-1, parts, width)
        entry = _unpacked(batch.column("bounds"), parts)[0][:, :, 0]
        done = np.zeros((parts, size, width + 1), np.int64)
        np.add.at(done, (np.arange(parts), entry), np.concatenate([x, np.ones((*x.shape[:2], 1), np.int64)], axis=2))
        return done.reshape(-1)

    found = total(rows.select("x", "bounds"), sums).reshape(parts, size, width + 1)
    count = found[:, :, -1:]
    return np.where(count > 0, found[:, :, :-1] // np.maximum(count, 1), books)


def compress_vectors(
    rows: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label", parts: int = 16, entries: int = 64, rounds: int = 2, scale: int = 256
) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors and the codebooks to read them with.

    Components count in steps of 1/``scale``, rounded down. Every part position
    has a codebook of up to 256 ``entries``; it starts as that part of the
    vectors with the smallest keys and is refined in ``rounds``. Ties go to the
    lower entry. The table has columns ``id``, ``label``, ``code`` (one byte per
    part) and ``error`` (squared distance in steps); the codebooks are integers
    by part, entry and position.

    Vectors that are null or empty, hold null or non-finite components or differ
    in length from the first one are left out. With fewer vectors than
    ``entries`` the codebooks are smaller; an empty table gives an empty result.
    Repeated keys and null labels are kept; other columns are ignored. The
    length of vectors must be a multiple of ``parts``.
    """
    state = finite_vectors(rows, key, vector, lambda x: F.floor(x * scale), label=label)
    # As many rows as a codebook has entries.
    first = np.array([r["x"] for r in state.orderBy("id", "x").limit(entries).select("x").collect()], np.int64)
    if first.size and first.shape[1] % parts:
        raise ValueError(f"vectors of {first.shape[1]} components can't be cut into {parts} equal parts")
    books = first.reshape(len(first), parts, -1 if first.size else 1).transpose(1, 0, 2)
    before, keep = None, max(2, entries // 8)
    for _ in range(rounds if first.size else 0):
        state = _with_bounds(state, books, before, keep)
        if before is not None:
            keep = max(2, min(keep, state.agg(F.max("depth")).first()[0]))
        before, books = books, _moved(state, books)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            x, near, *_ = _assigned(batch, books, before, keep)
            code = near[:, :, 0]
            error = _squares(x, books[np.arange(parts), code]).sum(axis=1).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("label"), pa.array([row.tobytes() for row in code.astype(np.uint8)], pa.binary()), pa.array(error)], ["id", "label", "code", "error"])

    id_kind, label_kind = (state.schema[c].dataType.simpleString() for c in ("id", "label"))
    return stored(state.mapInArrow(encode, f"id {id_kind}, label {label_kind}, code binary, error long"), "vector-codes"), books


def restore_vectors(codes: DataFrame, books: np.ndarray, scale: int = 256) -> DataFrame:
    """``id`` and ``vector`` of every coded row: the middle of the steps that its codebook entries stand for."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            code = np.frombuffer(b"".join(batch.column("code").to_pylist()), np.uint8).reshape(len(batch), -1)
            values = (books[np.arange(len(books)), code].reshape(len(batch), -1) + 0.5) / scale
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(list(values))], ["id", "vector"])

    return codes.select("id", "code").mapInArrow(decode, f"id {codes.schema['id'].dataType.simpleString()}, vector array<double>")
