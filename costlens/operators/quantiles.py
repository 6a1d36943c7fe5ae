"""Exact quantiles of groups of any size.

A percentile aggregate holds all values of a group in one task. Here groups are
cut into buckets of about equal size, buckets are counted, and only those that
hold a wanted position are looked at again, value by value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Up to so many values in total, no group is too large for one task.
ONE_TASK = 1_000_000

QUARTILES = (0.25, 0.5, 0.75)


def quantiles(rows: DataFrame, keys: Sequence[str], value: str = "value", shares: Sequence[float] = QUARTILES, buckets: int = 64) -> DataFrame:
    """``keys`` and ``quantiles``, an array with one value per share, interpolated linearly between neighbours.

    Null values don't count; keys must not be null. Bucket borders are
    approximate quantiles, which only affects how even the buckets are.
    """
    keys, v = list(keys), F.col("_value")
    valued = rows.select(*keys, F.col(value).cast("double").alias("_value")).filter(v.isNotNull())
    borders = valued.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"), F.percentile_approx("_value", [i / buckets for i in range(1, buckets)], 10_000).alias("_borders"))
    placed = valued.join(borders, keys).select(*keys, "_value", "_n", F.size(F.filter("_borders", lambda b: b < v)).alias("_bucket"))

    positions = [(F.col("_n") - 1) * share for share in shares]
    holds = lambda at: (at >= F.col("_before")) & (at < F.col("_before") + F.col("_count"))
    wanted = F.lit(False)
    for at in positions:
        wanted = wanted | holds(F.floor(at)) | holds(F.ceil(at))
    # At most one row per bucket of a group.
    earlier = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    counted = placed.groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_count"), F.max("_n").alias("_n"))
    needed = counted.withColumn("_before", F.coalesce(F.sum("_count").over(earlier), F.lit(0))).filter(wanted).select(*keys, "_bucket", "_before")

    # Equal values are one row from here on, so ties stay small too.
    distinct = placed.join(needed, [*keys, "_bucket"]).groupBy(*keys, "_bucket", "_before", "_n", "_value").agg(F.count(F.lit(1)).alias("_count"))
    upto = Window.partitionBy(*keys, "_bucket").orderBy("_value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = distinct.withColumn("_before", F.col("_before") + F.sum("_count").over(upto) - F.col("_count"))

    def between(at):
        low, high = (F.max(F.when(holds(whole), v)) for whole in (F.floor(at), F.ceil(at)))
        return low + (high - low) * F.max(at - F.floor(at))

    return ranked.groupBy(*keys).agg(F.array(*map(between, positions)).alias("quantiles"))
