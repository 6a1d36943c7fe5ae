"""Multi-level peer statistics in one grouping-set aggregate.

Benchmarks at national, state, hospital-type and state-by-type level are one
``GROUPING SETS`` aggregate over the long KPI table: a single shuffle on
(kpi, year, grouping id, keys) rather than one query per KPI, year and group.
Null group keys are removed first, so a grouping-set null always means "not
grouped by this column".
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costlens.operators.quantiles import ONE_TASK, quantiles

# Benchmark levels and the group columns each one uses.
LEVELS = {
    "National": [],
    "State": ["state_code"],
    "Hospital_Type": ["hospital_type"],
    "State_Hospital_Type": ["state_code", "hospital_type"],
}

QUARTILES = [0.25, 0.5, 0.75]


def to_long(df: DataFrame, ids: Sequence[str], values: Sequence[str],
            name: str = "kpi_name", value: str = "value") -> DataFrame:
    """Unpivot metric columns to (ids..., name, value) rows, values cast to double."""
    cast = df.select(*ids, *[F.col(c).cast("double").alias(c) for c in values])
    return cast.unpivot(list(ids), list(values), name, value)


def _level_name() -> Column:
    """Benchmark level from which group columns a grouping set left out."""
    gs, gt = F.grouping("state_code"), F.grouping("hospital_type")
    return (
        F.when((gs == 1) & (gt == 1), "National")
        .when((gs == 0) & (gt == 1), "State")
        .when((gs == 1) & (gt == 0), "Hospital_Type")
        .otherwise("State_Hospital_Type")
    )


def peer_statistics(
    long_values: DataFrame,
    min_peers: int = 1,
    approximate: bool = False,
    accuracy: int = 1000,
    by: Sequence[str] = ("kpi_name", "fiscal_year"),
) -> DataFrame:
    """Count, quartiles and mean of ``value`` per ``by`` at every benchmark level.

    Exact quartiles interpolate linearly between ordered values. With
    ``approximate=True`` the quartiles come from a mergeable sketch whose
    rank error is at most ``1/accuracy``; counts and means stay exact.
    """
    group_cols = ["state_code", "hospital_type"]
    base = long_values.filter(
        F.col("value").isNotNull() & F.col("state_code").isNotNull() & F.col("hospital_type").isNotNull()
    )
    if not approximate and base.count() > ONE_TASK:
        agg = _large_groups(base, by)
    else:
        q = F.percentile_approx("value", QUARTILES, accuracy) if approximate else F.percentile("value", F.array(*[F.lit(x) for x in QUARTILES]))
        agg = base.groupingSets([list(by) + cols for cols in LEVELS.values()], *by, *group_cols).agg(
            F.count("value").alias("provider_count"),
            q.alias("__q"),
            F.avg("value").alias("mean"),
            _level_name().alias("benchmark_level"),
        )
    return agg.filter(F.col("provider_count") >= min_peers).select(
        *by,
        "benchmark_level",
        "state_code",
        "hospital_type",
        "provider_count",
        F.col("__q")[0].cast("double").alias("p25"),
        F.col("__q")[1].cast("double").alias("median"),
        F.col("__q")[2].cast("double").alias("p75"),
        "mean",
    )


def _large_groups(base: DataFrame, by: Sequence[str]) -> DataFrame:
    """The same statistics without a task that holds all values of a group."""
    column = lambda name, cols: (F.col(name) if name in cols else F.lit("")).alias(name)
    levels = F.array(*[F.struct(F.lit(level).alias("benchmark_level"), column("state_code", cols), column("hospital_type", cols)) for level, cols in LEVELS.items()])
    rows = base.select(*by, "value", F.explode(levels).alias("g")).select(*by, "g.*", "value")
    keys = [*by, "benchmark_level", "state_code", "hospital_type"]
    counted = rows.groupBy(*keys).agg(F.count("value").alias("provider_count"), F.avg("value").alias("mean"))
    grouped_by = lambda name: F.when(F.col("benchmark_level").isin([level for level, cols in LEVELS.items() if name in cols]), F.col(name))
    return counted.join(quantiles(rows, keys).withColumnRenamed("quantiles", "__q"), keys).withColumns(
        {name: grouped_by(name) for name in ("state_code", "hospital_type")})
