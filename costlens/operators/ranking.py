"""Ranks within large groups without putting a whole group into one task.

A window ``partitionBy(group).orderBy(value)`` sorts every row of a group in
a single task, so a group holding a large share of all rows (one year, one
big state) becomes one long task. Here each group is first cut into value
buckets at approximate quantiles (a mergeable sketch, computed as a partial
aggregate), rows are ranked inside (group, bucket) partitions, and each
bucket's offset (the number of rows in the buckets before it, from a small
count table) is added. Equal values always fall into the same bucket, so
ties keep one rank. Results equal the window functions ``rank``,
``row_number``, ``percent_rank`` and ``ntile`` over the whole group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def ranked(
    df: DataFrame,
    group: Sequence[str],
    order: str,
    descending: bool = False,
    tie_breaker: Sequence[str] = (),
    buckets: int = 64,
    prefix: str = "",
) -> DataFrame:
    """Add ``{prefix}rank``, ``{prefix}row_number``, ``{prefix}group_size`` and ``{prefix}percent_rank``.

    Ordering is by ``order`` (descending if asked), rows with a null
    ``order`` are left out of the ranking (their columns are null).
    ``row_number`` breaks ties by ``tie_breaker`` ascending.
    """
    group = list(group)
    key = -F.col(order).cast("double") if descending else F.col(order).cast("double")
    base = df.withColumn("__key", key)
    valued = base.filter(F.col("__key").isNotNull())
    cuts = [i / buckets for i in range(1, buckets)]
    bounds = valued.groupBy(*group).agg(F.percentile_approx("__key", cuts, 10000).alias("__bounds"))
    b = valued.join(bounds, group, "left").withColumn(
        "__bucket", F.size(F.filter(F.col("__bounds"), lambda x: x < F.col("__key")))
    ).drop("__bounds")
    counts = b.groupBy(*group, "__bucket").agg(F.count(F.lit(1)).alias("__c"))
    cw = Window.partitionBy(*group).orderBy("__bucket")
    offsets = counts.select(
        *group, "__bucket",
        F.coalesce(F.sum("__c").over(cw.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("__off"),
        F.sum("__c").over(Window.partitionBy(*group)).alias("__n"),
    )
    j = b.join(offsets, [*group, "__bucket"])
    inner = Window.partitionBy(*group, "__bucket")
    rank = F.rank().over(inner.orderBy("__key")) + F.col("__off")
    rown = F.row_number().over(inner.orderBy("__key", *tie_breaker)) + F.col("__off")
    out = j.withColumns({
        f"{prefix}rank": rank.cast("int"),
        f"{prefix}row_number": rown.cast("int"),
        f"{prefix}group_size": F.col("__n").cast("bigint"),
    }).withColumn(
        f"{prefix}percent_rank",
        F.when(F.col("__n") > 1, (F.col(f"{prefix}rank") - 1) / (F.col("__n") - 1)).otherwise(0.0),
    ).drop("__bucket", "__off", "__n", "__key")
    nulls = base.filter(F.col("__key").isNull()).drop("__key").select(
        "*",
        F.lit(None).cast("int").alias(f"{prefix}rank"),
        F.lit(None).cast("int").alias(f"{prefix}row_number"),
        F.lit(None).cast("bigint").alias(f"{prefix}group_size"),
        F.lit(None).cast("double").alias(f"{prefix}percent_rank"),
    )
    return out.unionByName(nulls)


def ntile_of(row_number, group_size, n: int) -> F.Column:
    """The ``ntile(n)`` of a 1-based row number in a group of a given size (earlier tiles larger by one)."""
    r = F.col(row_number) if isinstance(row_number, str) else row_number
    size = F.col(group_size) if isinstance(group_size, str) else group_size
    per = F.floor(size / n)
    rem = size - per * n
    big = rem * (per + 1)
    tile = F.when(r <= big, F.floor((r - 1) / (per + 1)) + 1).otherwise(rem + F.floor((r - 1 - big) / per) + 1)
    return tile.cast("int")
