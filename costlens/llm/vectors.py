"""Tables of vectors: which rows are usable, and totals of arrays over all tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def finite_vectors(rows: DataFrame, key: str, vector: str, value: Callable[[Column], Column], **others: str) -> DataFrame:
    """Columns ``id``, ``x`` and ``others`` of the rows whose vector can be used; ``x`` has ``value`` of each component.

    Null and empty vectors and those with a null or non-finite component are
    left out. So are vectors of another length than the first one's (by key),
    which nothing can be compared with.
    """
    usable = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    chosen = rows.select(F.col(key).alias("id"), F.col(vector).cast("array<double>").alias("v"), *[F.col(c).alias(name) for name, c in others.items()])
    found = chosen.filter((F.size("v") > 0) & usable)
    first = found.agg(F.min(F.struct("id", F.size("v").alias("size"))).alias("first")).first()["first"]
    length = F.lit(first["size"] if first else 0)
    return found.filter(F.size("v") == length).withColumn("x", F.transform("v", value)).drop("v")


def matrix(column: pa.Array) -> np.ndarray:
    """An Arrow column of arrays of equal length as a matrix with one row each."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def total(rows: DataFrame, measure: Callable[[pa.RecordBatch], np.ndarray], kind: str = "long") -> np.ndarray:
    """The sum of ``measure`` over all batches of ``rows``, element by element; empty for an empty table.

    Each task adds up its own batches and passes on one row per element, so
    what is shuffled and returned depends on the array's size, not on the
    table's. ``kind`` is ``long`` or ``double``.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done = 0
        for batch in batches:
            if len(batch):
                done = done + measure(batch)
        if np.ndim(done):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(done.size)), pa.array(done)], ["slot", "value"])

    sums = rows.mapInArrow(add, f"slot long, value {kind}").groupBy("slot").agg(F.sum("value").alias("value"))
    return np.array([r["value"] for r in sorted(sums.collect())], np.int64 if kind == "long" else np.float64)
