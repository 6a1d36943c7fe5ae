"""Where a hospital stands and where it is heading: peer groups side by side, alerts and forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from costlens.operators.benchmarks import LEVELS, to_long
from costlens.plans.benchmarks import BENCHMARK_KPIS

PY = ["provider_ccn", "fiscal_year"]

# Quartile labels from best to worst.
STANDINGS = ["Top Quartile", "Above Median", "Below Median", "Bottom Quartile"]


def benchmark_levels(kpis: DataFrame, metadata: DataFrame, benchmarks: DataFrame) -> DataFrame:
    """Every KPI of each hospital's latest year beside the benchmarks of its four peer groups.

    The benchmarks of a peer group and year are one row with a map by KPI, so
    each hospital meets them in a single join. ``peer_count`` is the largest
    count of any KPI in the group.
    """
    group = ["fiscal_year", "benchmark_level", "group_state", "group_type"]
    stats = F.struct("provider_count", "p25", "median", "p75")
    peers = benchmarks.withColumns({"group_state": F.coalesce("state_code", F.lit("")), "group_type": F.coalesce("hospital_type", F.lit(""))}).groupBy(
        *group).agg(F.max("provider_count").alias("peers"), F.map_from_entries(F.collect_list(F.struct("kpi_name", stats))).alias("by_kpi"))
    level = lambda name, cols: F.struct(
        F.lit(name).alias("benchmark_level"), *[
            (F.coalesce(own, F.lit("")) if own in cols else F.lit("")).alias(alias)
            for own, alias in (("state_code", "group_state"), ("hospital_type", "group_type"))])
    latest = kpis.groupBy("provider_ccn").agg(F.max("fiscal_year").alias("fiscal_year"))
    groups = latest.join(metadata, "provider_ccn", "left").select(
        *PY, F.explode(F.array(*[level(name, cols) for name, cols in LEVELS.items()])).alias("g")).select(*PY, "g.*").join(peers, group, "left")
    found = to_long(kpis, PY, BENCHMARK_KPIS).join(groups, PY).withColumn("s", F.try_element_at("by_kpi", "kpi_name"))
    name = F.concat_ws(" ", F.lit("All"), F.nullif("group_type", F.lit("")), F.lit("hospitals"), F.when(F.col("group_state") != "", F.concat(F.lit("in state "), "group_state")))
    return found.select(
        *PY, "kpi_name", "benchmark_level", name.alias("group_name"), F.coalesce("peers", F.lit(0)).cast("bigint").alias("peer_count"), "value", "s.*")


def kpi_alerts(quartiles: DataFrame) -> DataFrame:
    """KPIs that stand in a worse peer quartile than in the hospital's previous reported year."""
    years = Window.partitionBy("provider_ccn", "kpi_name").orderBy("fiscal_year")
    place = lambda label: F.array_position(F.array(*map(F.lit, STANDINGS)), F.col(label))
    seen = quartiles.filter(F.col("quartile").isNotNull()).select(
        *PY, "kpi_name", F.lag("fiscal_year").over(years).alias("previous_year"), F.lag("quartile").over(years).alias("old_quartile"),
        F.col("quartile").alias("new_quartile"))
    return seen.withColumn("steps_down", (place("new_quartile") - place("old_quartile")).cast("int")).filter(F.col("steps_down") > 0)


def kpi_forecast(kpis: DataFrame, years: int = 5, least: int = 3) -> DataFrame:
    """Each KPI one year ahead, on the least-squares line through its last ``years`` values (at least ``least``)."""
    newest = Window.partitionBy("provider_ccn", "kpi_name").orderBy(F.desc("fiscal_year"))
    recent = to_long(kpis, PY, BENCHMARK_KPIS).filter(F.col("value").isNotNull()).withColumn("age", F.row_number().over(newest)).filter(F.col("age") <= years)
    lines = recent.groupBy("provider_ccn", "kpi_name").agg(
        F.max("fiscal_year").alias("last_year"), F.avg("fiscal_year").alias("mean_year"), F.avg("value").alias("mean_value"),
        F.regr_slope("value", "fiscal_year").alias("yearly_change"), F.max_by("value", "fiscal_year").alias("last_value"),
        F.count("*").cast("int").alias("years_used")).filter(F.col("years_used") >= least)
    ahead = F.col("last_year") + 1
    return lines.select(
        "provider_ccn", "kpi_name", ahead.alias("forecast_year"),
        (F.col("mean_value") + F.col("yearly_change") * (ahead - F.col("mean_year"))).alias("forecast"), "yearly_change", "last_value", "years_used")
