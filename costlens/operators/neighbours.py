"""The nearest members of each group by the ratio of a positive value, without comparing all pairs.

Members of a group are put in order of their value. Those with the smallest
ratio to a member stand next to it in that order, so each one is compared with
a few neighbours only. The order is cut into blocks that run independently;
values near a border are copied to the next block, so a large group never has
to fit into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from costlens.operators.ranking import ranked

#: Distinct values in a block.
BLOCK = 4096


def nearest(members: DataFrame, group: Sequence[str], value: str, key: str, count: int = 10, block: int = BLOCK) -> DataFrame:
    """Rows of ``group``, ``key`` and ``neighbours``: the keys of the ``count`` nearest other members, nearest first.

    ``members`` holds each key once per group with a positive ``value``. Ties go
    to the smaller key. A group with fewer others returns them all; one with a
    single member returns an empty list.
    """
    by_value = Window.partitionBy(*group, value).orderBy(key)
    # Of members with equal values only the first keys can be anyone's neighbours (one more, as one may be the member itself).
    firsts = members.withColumn("place", F.row_number().over(by_value)).filter(F.col("place") <= count + 1)
    values = firsts.groupBy(*group, value).agg(F.collect_list(key).alias("keys"))

    placed = ranked(values, group, value).withColumn("place", F.col("row_number") - 1)
    block_of = lambda place: F.floor(place / F.lit(max(block, count)))
    home = block_of(F.col("place"))
    copies = F.array_distinct(F.array(block_of(F.col("place") - count), home, block_of(F.col("place") + count)))
    nearby = Window.partitionBy(*group, "block").orderBy("place").rowsBetween(-count, count)
    around = placed.select(*group, value, "keys", "place", home.alias("home"), F.explode(copies).alias("block")).withColumn(
        "around", F.collect_list(F.struct(F.col(value).alias("value"), "keys")).over(nearby)).filter("block = home")

    ratio = lambda other: F.greatest(other, F.col(value)) / F.least(other, F.col(value))
    candidates = F.flatten(F.transform("around", lambda near: F.transform(
        near["keys"], lambda other: F.struct(ratio(near["value"]).alias("ratio"), other.alias("key")))))
    others = F.filter(candidates, lambda c: c["key"] != F.col(key))
    found = members.join(around.select(*group, value, "around"), [*group, value])
    return found.select(*group, key, F.slice(F.array_sort(others), 1, count)["key"].alias("neighbours"))
