"""Mix sources to target weights by Pareto order sampling.

Every source gets a target number of words. Each of its documents is taken a
certain whole number of times; the rest of the target is filled by a sample in
Pareto order: documents are ranked by their random odds divided by their
inclusion odds, and the lowest ranks are taken until the words suffice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costlens.llm.common import WORD, stored

#: Ranks are counted in this many buckets per source, so only one bucket's documents are sorted.
BUCKETS = 4096


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), max_repeats: float = 3.0) -> DataFrame:
    """Per ``source``: ``source_size``, ``target`` words, certain ``copies`` and the ``chance`` of one more.

    Sources in code-point order, null last, get ``weights`` in turn. The words
    of all sources are shared by weight; a target stops at ``max_repeats``
    times its source's size and what exceeds it is shared among the others.
    With sources ordered by how soon they reach that limit, the first one that
    an equal share per weight leaves below it settles the share for all.
    The table has one row per source.
    """
    everything = Window.partitionBy()
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("weight", weight)
    totals = totals.withColumn("most", F.col("source_size") * max_repeats).withColumn("turning", F.col("most") / F.col("weight"))

    order = Window.orderBy("turning", F.col("source").asc_nulls_last())
    capped = F.coalesce(F.sum("most").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    shared = totals.withColumn("share", (F.sum("source_size").over(everything) - capped) / open_weight).withColumn("place", F.row_number().over(order))
    settled = F.min(F.when(F.col("share") <= F.col("turning"), F.struct("place", "share"))).over(everything)["share"]
    target = F.least(F.col("most"), F.col("weight") * F.coalesce(settled, F.col("turning")))
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    return shared.withColumn("target", target).select(
        "source", "source_size", "target", F.floor(ratio).alias("copies"), (ratio - F.floor(ratio)).alias("chance"))


def _with_source(rows: DataFrame, table: DataFrame, how: str = "inner") -> DataFrame:
    """``rows`` with the columns of a table that has one row per ``source``; null matches null."""
    other = table.withColumnRenamed("source", "_source")
    return rows.join(other, F.col("source").eqNullSafe(F.col("_source")), how).drop("_source")


def _rank(key: Column, chance: Column, seed: int) -> Column:
    """Random odds over inclusion odds, mapped from [0, inf) to [0, 1); the same for the same key and seed."""
    draw = (F.shiftrightunsigned(F.xxhash64(key, F.lit(seed)), 11) + 0.5) / float(1 << 53)
    odds = draw / (1 - draw) * (1 - chance) / chance
    return F.when(chance > 0, odds / (1 + odds))


def _bucket(rank: Column) -> Column:
    return F.floor(rank * BUCKETS)


def mix_plan(sizes: DataFrame, key: str = "doc_id", weights: tuple[float, ...] = (5, 2, 1), max_repeats: float = 3.0, seed: int = 0) -> DataFrame:
    """``source_targets`` plus where each source's sample ends: ``last_bucket`` and ``last`` (rank and key within it).

    Word counts per rank bucket find the bucket in which the target is
    reached; only its documents are put in order. The sample ends at the
    document that brings the source nearest to its target.
    """
    targets = stored(source_targets(sizes, weights, max_repeats), "targets")
    ranked = _with_source(sizes, targets).filter("chance > 0").select(
        "source", "size", key, (F.col("chance") * F.col("source_size")).alias("wanted"), _rank(F.col(key), F.col("chance"), seed).alias("rank"))
    ranked = ranked.withColumn("bucket", _bucket(F.col("rank")))

    so_far = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0)
    buckets = ranked.groupBy("source", "bucket").agg(F.sum("size").alias("words"), F.first("wanted").alias("wanted"))
    reached = buckets.withColumn("sum", F.sum("words").over(so_far)).filter("sum >= wanted")
    last = reached.groupBy("source").agg(F.min(F.struct("bucket", (F.col("wanted") - F.col("sum") + F.col("words")).alias("rest"))).alias("at"))
    last = stored(last.select("source", F.col("at.bucket").alias("last_bucket"), F.col("at.rest").alias("rest")), "last-buckets")

    within = _with_source(ranked, last).filter("bucket = last_bucket")
    order = Window.partitionBy("source").orderBy("rank", key).rowsBetween(Window.unboundedPreceding, 0)
    ends = within.withColumn("middle", F.sum("size").over(order) - F.col("size") / 2).filter("middle <= rest").groupBy("source").agg(
        F.max(F.struct("rank", F.col(key).alias("key"))).alias("last"))
    return stored(_with_source(_with_source(targets, last.drop("rest"), "left"), ends, "left"), "mix")


def _taken(key: str, seed: int) -> Column:
    """How often a document is taken, from its source's row of the plan."""
    rank = _rank(F.col(key), F.col("chance"), seed)
    sampled = (_bucket(rank) < F.col("last_bucket")) | (_bucket(rank) == F.col("last_bucket")) & (F.struct(rank.alias("rank"), F.col(key).alias("key")) <= F.col("last"))
    return (F.col("copies") + F.when(sampled, 1).otherwise(0)).cast("int")


def sized(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """``key``, ``source`` and ``size`` (words; null texts have none) of every document, written once."""
    words = F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")
    return stored(docs.select(key, F.col(source).alias("source"), words.alias("size")), "sizes")


def mix_report(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source", seed: int = 0) -> DataFrame:
    """One row per document: ``key``, ``size``, ``source_size``, ``target`` of its source and ``taken`` words, repeats counted.

    The same documents and seed give the same mix. A null source is a source
    of its own, empty documents take no words, repeated rows share one fate,
    and an empty table gives an empty report.
    """
    sizes = sized(docs, key, text, source)
    plan = mix_plan(sizes, key, seed=seed)
    return _with_source(sizes, plan).select(
        key, "size", "source_size", "target", (F.col("size") * _taken(key, seed)).alias("taken"))


def mix(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source", seed: int = 0) -> DataFrame:
    """The mixed corpus: rows of ``docs`` with their own columns, each as often as the mix takes it."""
    plan = mix_plan(sized(docs, key, text, source), key, seed=seed)
    times = plan.select(F.struct(*plan.columns).alias("_mix"))
    joined = docs.join(times, docs[source].eqNullSafe(F.col("_mix.source")))
    renamed = joined.select(F.struct(*[joined[f"`{c}`"] for c in docs.columns]).alias("row"), "_mix.*", F.col(key).alias("_key"))
    return renamed.withColumn("_times", _taken("_key", seed)).filter("_times > 0").select("row", F.explode(F.sequence(F.lit(1), F.col("_times")))).select("row.*")
