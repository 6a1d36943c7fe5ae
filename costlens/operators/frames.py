"""Generic table operations used across the jobs.

Each takes DataFrames and column names and returns a DataFrame; none
collects data to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def outer_merge(frames: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Full outer join of several frames on shared key columns (keys coalesced by name)."""
    return reduce(lambda a, b: a.join(b, list(keys), "full"), frames)


def with_prior_year(df: DataFrame, key: str, year: str, cols: Sequence[str], prefix: str = "prior_") -> DataFrame:
    """Add the values of exactly the previous year (``year - 1``) as ``prior_<col>``; gaps give null."""
    prior = df.select(key, (F.col(year) + 1).alias(year), *[F.col(c).alias(prefix + c) for c in cols])
    return df.join(prior, [key, year], "left")


def growth_by_lag(df: DataFrame, key: str, year: str, col: str, name: str | None = None) -> DataFrame:
    """Growth against the previous row of the same key (gaps allowed); null unless the prior value is > 0."""
    prev = F.lag(col).over(Window.partitionBy(key).orderBy(year))
    return df.withColumn(name or f"{col}_growth_pct", F.when(prev > 0, (F.col(col) - prev) / prev * 100.0))


def latest_only(df: DataFrame, year: str = "fiscal_year", within: Sequence[str] = ()) -> DataFrame:
    """Rows of the latest year (overall, or per ``within`` key) via an aggregate joined back."""
    if within:
        last = df.groupBy(*within).agg(F.max(year).alias(year))
        return df.join(last, [*within, year], "left_semi")
    last = df.agg(F.max(year).alias(year))
    return df.join(F.broadcast(last), year, "left_semi")


def key_sets(a: DataFrame, b: DataFrame, key: str) -> dict[str, DataFrame]:
    """Keys in both, only in ``a`` and only in ``b`` (set operations on distinct keys)."""
    ka, kb = a.select(key).distinct(), b.select(key).distinct()
    return {"both": ka.intersect(kb), "only_a": ka.subtract(kb), "only_b": kb.subtract(ka)}


def completeness(required: DataFrame, actual: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Each required key marked 'Present' or 'Missing' in ``actual``."""
    have = actual.select(*keys).distinct().withColumn("__has", F.lit(True))
    return required.join(have, list(keys), "left").withColumn(
        "status", F.when(F.col("__has").isNotNull(), "Present").otherwise("Missing")).drop("__has")


def safe_number(col: str, default: float | None = None) -> Column:
    """Text to double; unparsable text gives ``default``."""
    return F.coalesce(F.col(col).try_cast("double"), F.lit(default).cast("double"))
