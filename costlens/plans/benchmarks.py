"""Peer benchmarks and comparisons of hospital KPIs.

Hospital metadata (state and type) is derived from the provider number, so
it is as large as the number of providers; it is joined by key and left to
adaptive execution to broadcast when its measured size is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlens.functions.codes import hospital_type, normalize_ccn, state_of_ccn
from costlens.operators.benchmarks import peer_statistics, to_long
from costlens.operators.neighbours import nearest
from costlens.operators.quantiles import quantiles
from costlens.operators.ranking import ranked

PY = ["provider_ccn", "fiscal_year"]

# KPI columns that are benchmarked, in report order.
BENCHMARK_KPIS = [
    "operating_margin_pct", "current_ratio", "days_cash_on_hand", "outpatient_revenue_pct",
    "asset_turnover_ratio", "ar_days", "debt_to_equity_ratio", "equity_ratio_pct",
    "net_margin_pct", "revenue_growth_pct", "inpatient_revenue_pct", "operating_expense_ratio",
    "working_capital", "debt_ratio_pct", "total_margin_pct", "return_on_assets_pct",
    "return_on_equity_pct", "expense_per_adjusted_discharge", "medicare_ccr", "bad_debt_charity_pct",
]

# KPIs where a lower value is the better one.
LOWER_IS_BETTER = [
    "operating_expense_ratio", "ar_days", "debt_to_equity_ratio", "debt_ratio_pct",
    "expense_per_adjusted_discharge", "medicare_ccr", "bad_debt_charity_pct",
]

BENCHMARK_COLUMNS = [
    "kpi_name", "benchmark_level", "state_code", "hospital_type", "fiscal_year",
    "provider_count", "p25", "median", "p75", "mean",
]

# Benchmark levels from most to least specific.
SPECIFICITY = ["State_Hospital_Type", "State", "Hospital_Type", "National"]


def hospital_metadata(cost_reports: DataFrame) -> DataFrame:
    """One row per normalised provider number with state code and hospital type."""
    ccn = normalize_ccn("provider_ccn")
    return (
        cost_reports.select(ccn.alias("provider_ccn"))
        .distinct()
        .select("provider_ccn", state_of_ccn("provider_ccn").alias("state_code"),
                hospital_type("provider_ccn").alias("hospital_type"))
    )


def kpis_long(kpis: DataFrame, metadata: DataFrame, kpi_names=None) -> DataFrame:
    """Non-null KPI values in long form with the provider's state and type."""
    names = BENCHMARK_KPIS if kpi_names is None else kpi_names
    long = to_long(kpis, PY, names).filter(F.col("value").isNotNull())
    return long.join(metadata, "provider_ccn")


def peer_benchmarks(kpis: DataFrame, metadata: DataFrame, min_peers: int = 1,
                    approximate: bool = False, accuracy: int = 1000, kpi_names=None) -> DataFrame:
    """Count, quartiles and mean of every benchmarked KPI per year at the four peer levels."""
    stats = peer_statistics(kpis_long(kpis, metadata, kpi_names), min_peers=min_peers,
                            approximate=approximate, accuracy=accuracy)
    return stats.select(
        *BENCHMARK_COLUMNS[:-5],
        F.col("provider_count").cast("bigint").alias("provider_count"),
        "p25", "median", "p75", "mean",
    )


def _metric_with_state(kpis: DataFrame, metadata: DataFrame, metric: str) -> DataFrame:
    return (
        kpis.select(*PY, F.col(metric).alias("value"))
        .filter(F.col("value").isNotNull())
        .join(metadata.select("provider_ccn", "state_code"), "provider_ccn")
    )


def state_stats(kpis: DataFrame, metadata: DataFrame, metric: str = "operating_margin_pct") -> DataFrame:
    """Mean, sample standard deviation and quartiles of one KPI per state and year; no task holds a whole state."""
    v, group = _metric_with_state(kpis, metadata, metric), ["state_code", "fiscal_year"]
    moments = v.groupBy(*group).agg(
        F.count("value").alias("hospitals"), F.avg("value").alias("mean_value"), F.stddev_samp("value").alias("std_value"))
    q = F.col("quantiles")
    return moments.join(quantiles(v, group), group).select(
        *group, "hospitals", "mean_value", "std_value", q[0].alias("p25"), q[1].alias("median"), q[2].alias("p75"))


def peer_compare(kpis: DataFrame, metadata: DataFrame, metric: str = "operating_margin_pct") -> DataFrame:
    """Each hospital's KPI against its state-year and national-year mean, with a state z-score.

    Group statistics are aggregated once and joined back by key, never by a
    self-join of hospitals against their peers.
    """
    v = _metric_with_state(kpis, metadata, metric)
    st = v.groupBy("state_code", "fiscal_year").agg(
        F.avg("value").alias("state_mean"), F.stddev_samp("value").alias("state_std"))
    nat = v.groupBy("fiscal_year").agg(F.avg("value").alias("national_mean"))
    j = v.join(st, ["state_code", "fiscal_year"]).join(nat, "fiscal_year")
    diff = F.col("value") - F.col("state_mean")
    sd = F.col("state_std")
    return j.select(
        "provider_ccn", "fiscal_year", "state_code",
        F.col("value").alias(metric), "state_mean", "national_mean", "state_std",
        diff.alias("diff_from_state"),
        F.when(sd.isNotNull() & (sd != 0), diff / sd).alias("z_state"),
    )


def rank_in_state(kpis: DataFrame, metadata: DataFrame, metric: str = "operating_margin_pct") -> DataFrame:
    """Rank within state-year (descending) and percent ranks within state-year and year.

    Each ranking runs on the values alone and they are joined by provider-year,
    so none repeats another's work. Ranks come from the bucketed ranking
    operator: neither a large state nor a whole year is sorted in one task.
    """
    values = _metric_with_state(kpis, metadata, metric)
    state = ["state_code", "fiscal_year"]
    best_first = ranked(values, state, "value", descending=True).select(*PY, "state_code", F.col("rank").alias("state_rank"))
    percent = lambda group, name: ranked(values, group, "value").select(*PY, (F.col("percent_rank") * 100.0).alias(name))
    return best_first.join(percent(state, "state_pct_rank"), PY).join(percent(["fiscal_year"], "national_pct_rank"), PY).select(
        *PY, "state_code", "state_rank", "state_pct_rank", "national_pct_rank")


def best_benchmark(kpis: DataFrame, metadata: DataFrame, benchmarks: DataFrame, kpi_names=None) -> DataFrame:
    """For each hospital, year and KPI, the most specific benchmark row that exists.

    The benchmark table is keyed by (KPI, year, level, state, type); it is
    joined once per level by equality on that level's keys and the first
    match in order of specificity is kept.
    """
    out = kpis_long(kpis, metadata, kpi_names)
    stat_cols = ["provider_count", "p25", "median", "p75"]
    keys_by_level = {
        "State_Hospital_Type": ["state_code", "hospital_type"],
        "State": ["state_code"],
        "Hospital_Type": ["hospital_type"],
        "National": [],
    }
    for level in SPECIFICITY:
        keys = ["kpi_name", "fiscal_year"] + keys_by_level[level]
        b = benchmarks.filter(F.col("benchmark_level") == level).select(
            *keys, *[F.col(c).alias(f"{c}__{level}") for c in stat_cols],
            F.lit(level).alias(f"level__{level}"),
        )
        out = out.join(b, keys, "left")
    pick = F.coalesce(*[F.col(f"level__{lv}") for lv in SPECIFICITY])

    def chosen(c):
        expr = None
        for lv in SPECIFICITY:
            cond = F.col(f"level__{lv}").isNotNull()
            expr = F.when(cond, F.col(f"{c}__{lv}")) if expr is None else expr.when(cond, F.col(f"{c}__{lv}"))
        return expr

    return out.select(
        "provider_ccn", "fiscal_year", "kpi_name", "value",
        pick.alias("benchmark_level"),
        *[chosen(c).alias(c) for c in stat_cols],
    )


def _lower_better(c="kpi_name"):
    return F.col(c).isin(LOWER_IS_BETTER)


def quartile_label() -> F.Column:
    """Quartile of a value against its benchmark, swapped where lower is better."""
    v, p25, med, p75 = F.col("value"), F.col("p25"), F.col("median"), F.col("p75")
    raw = (
        F.when(v.isNull() | p25.isNull() | med.isNull() | p75.isNull(), F.lit(None))
        .when(v <= p25, "Bottom Quartile")
        .when(v <= med, "Below Median")
        .when(v <= p75, "Above Median")
        .otherwise("Top Quartile")
    )
    swapped = (
        F.when(raw == "Bottom Quartile", "Top Quartile")
        .when(raw == "Top Quartile", "Bottom Quartile")
        .when(raw == "Below Median", "Above Median")
        .when(raw == "Above Median", "Below Median")
    )
    return F.when(_lower_better(), swapped).otherwise(raw)


def kpi_quartile(best: DataFrame) -> DataFrame:
    """Quartile label of each hospital KPI value."""
    return best.select("provider_ccn", "fiscal_year", "kpi_name", quartile_label().alias("quartile"))


def peer_hierarchy_check(benchmarks: DataFrame) -> DataFrame:
    """Peer counts must not grow as groups get more specific."""
    b = benchmarks.select("kpi_name", "fiscal_year", "benchmark_level", "state_code", "hospital_type",
                          "provider_count")
    st = b.filter(F.col("benchmark_level") == "State_Hospital_Type").select(
        "kpi_name", "fiscal_year", "state_code", "hospital_type", F.col("provider_count").alias("state_type"))
    nat = b.filter(F.col("benchmark_level") == "National").select(
        "kpi_name", "fiscal_year", F.col("provider_count").alias("national"))
    s = b.filter(F.col("benchmark_level") == "State").select(
        "kpi_name", "fiscal_year", "state_code", F.col("provider_count").alias("state"))
    t = b.filter(F.col("benchmark_level") == "Hospital_Type").select(
        "kpi_name", "fiscal_year", "hospital_type", F.col("provider_count").alias("type"))
    j = (st.join(nat, ["kpi_name", "fiscal_year"], "left")
         .join(s, ["kpi_name", "fiscal_year", "state_code"], "left")
         .join(t, ["kpi_name", "fiscal_year", "hospital_type"], "left"))
    passed = (
        (F.col("national") >= F.col("state")) & (F.col("state") >= F.col("state_type"))
        & (F.col("type") >= F.col("state_type"))
    )
    return j.select(
        "kpi_name", "fiscal_year", "state_code", "hospital_type",
        "national", "state", "type", "state_type",
        F.coalesce(passed, F.lit(False)).alias("passed"),
    )


def missing_benchmarks(kpis: DataFrame, metadata: DataFrame, benchmarks: DataFrame) -> DataFrame:
    """KPI, year and state combinations with values but no State benchmark."""
    keys = ["kpi_name", "fiscal_year", "state_code"]
    have = kpis_long(kpis, metadata).groupBy(*keys).agg(F.count_distinct("provider_ccn").alias("hospitals"))
    states = benchmarks.filter(F.col("benchmark_level") == "State").select(*keys)
    return have.join(states, keys, "left_anti").select(*keys, "hospitals")


def benchmark_inventory(benchmarks: DataFrame) -> DataFrame:
    """Rows, years, levels and mean peer count per KPI of the benchmark table."""
    return benchmarks.groupBy("kpi_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("fiscal_year").alias("years"),
        F.count_distinct("benchmark_level").alias("levels"),
        F.avg("provider_count").alias("avg_providers"),
    )


def similar_hospital_benchmarks(financials: DataFrame, kpis: DataFrame, metadata: DataFrame, peers: int = 10) -> DataFrame:
    """Every hospital's KPIs beside those of its own peer group: the hospitals of its type closest in revenue.

    Taken in the hospital's latest year with revenue. A hospital without peers
    keeps its rows, with a count of 0 and no quartiles.
    """
    sized = financials.filter(F.col("total_revenue") > 0).select(*PY, "total_revenue").join(metadata.select("provider_ccn", "hospital_type"), "provider_ccn")
    latest = sized.groupBy("provider_ccn").agg(F.max("fiscal_year").alias("fiscal_year"))
    groups = nearest(sized, ["hospital_type", "fiscal_year"], "total_revenue", "provider_ccn", peers).join(latest, PY)

    quartiles = lambda k: F.percentile(k, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    values = kpis.select(*PY, *[F.col(k).cast("double").alias(k) for k in BENCHMARK_KPIS])
    of_peers = groups.select(*PY, F.explode("neighbours").alias("peer")).join(
        values.withColumnRenamed("provider_ccn", "peer"), ["peer", "fiscal_year"]
    ).groupBy(*PY).agg(*[F.struct(F.count(k).alias("n"), quartiles(k).alias("q")).alias(f"peer_{k}") for k in BENCHMARK_KPIS])
    rows = F.array(*[F.struct(F.lit(k).alias("kpi_name"), F.col(k).alias("value"), F.col(f"peer_{k}").alias("p")) for k in BENCHMARK_KPIS])
    own = latest.join(values, PY, "left").join(of_peers, PY, "left").select(*PY, F.explode(rows).alias("r"))
    return own.select(
        *PY, "r.kpi_name", "r.value", F.coalesce("r.p.n", F.lit(0)).cast("bigint").alias("peer_count"),
        F.col("r.p.q")[0].alias("p25"), F.col("r.p.q")[1].alias("median"), F.col("r.p.q")[2].alias("p75"))
