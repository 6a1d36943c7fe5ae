"""Per-hospital scoring of KPIs against peers: gaps, priorities, trends,
series, comparisons and the ranked scorecard, computed for all hospitals at
once rather than one hospital per request.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from costlens.functions.codes import hospital_type, state_of_ccn
from costlens.operators.benchmarks import to_long
from costlens.plans.benchmarks import BENCHMARK_KPIS, LOWER_IS_BETTER, best_benchmark, quartile_label

PY = ["provider_ccn", "fiscal_year"]
DEFAULT_IMPORTANCE = 25.0


def _lower_better(kpi_col: str = "kpi_name", lower: Sequence[str] = LOWER_IS_BETTER) -> F.Column:
    return F.col(kpi_col).isin(list(lower))


def _importance(importance: Mapping[str, float] | None) -> F.Column:
    if not importance:
        return F.lit(DEFAULT_IMPORTANCE)
    m = F.create_map(*[x for k, v in importance.items() for x in (F.lit(k), F.lit(float(v)))])
    return F.coalesce(m[F.col("kpi_name")], F.lit(DEFAULT_IMPORTANCE))


def _prioritised(best: DataFrame, importance: Mapping[str, float] | None = None,
                 lower: Sequence[str] = LOWER_IS_BETTER) -> DataFrame:
    """``best`` with the gap to the peer median, the direction-aware signed gap and the urgency.

    priority = importance when the gap is unknown; importance x (1 + min(gap, 50%))
    when the hospital does worse than the median; importance x 0.5 otherwise.
    """
    v, med = F.col("value"), F.col("median")
    lb = _lower_better(lower=lower)
    gap = F.when(v.isNotNull() & med.isNotNull() & (med != 0), F.abs(v - med) / F.abs(med) * 100.0)
    under = F.when(lb, v > med).otherwise(v < med)
    imp = _importance(importance)
    priority = (
        F.when(F.col("gap_pct").isNull(), imp)
        .when(under, imp * (1 + F.least(F.col("gap_pct") / 100.0, F.lit(0.5))))
        .otherwise(imp * 0.5)
    )
    signed = F.when(lb, med - v).otherwise(v - med)
    return best.withColumn("gap_pct", gap).withColumns({"signed_gap": signed, "priority": priority.cast("double")})


def performance_priority(best: DataFrame, importance: Mapping[str, float] | None = None,
                         lower: Sequence[str] = LOWER_IS_BETTER) -> DataFrame:
    """Gap to the peer median, direction-aware signed gap and urgency of each hospital KPI."""
    return _prioritised(best, importance, lower).select(*PY, "kpi_name", "gap_pct", "signed_gap", "priority")


def kpis_long_all(kpis: DataFrame, kpi_names: Sequence[str] = BENCHMARK_KPIS) -> DataFrame:
    """KPI table in long form, null values kept."""
    return to_long(kpis, PY, kpi_names)


def _recent_years(kpis: DataFrame, n: int) -> DataFrame:
    w = Window.partitionBy("provider_ccn").orderBy(F.col("fiscal_year").desc())
    return kpis.withColumn("__yr", F.row_number().over(w)).filter(F.col("__yr") <= n)


def performance_trend(kpis: DataFrame, kpi_names: Sequence[str] = BENCHMARK_KPIS,
                      threshold_pct: float = 2.0) -> DataFrame:
    """Direction of each KPI over the provider's two latest reported years."""
    recent = _recent_years(kpis, 2)
    long = to_long(recent, [*PY, "__yr"], kpi_names)
    g = long.groupBy("provider_ccn", "kpi_name").agg(
        F.max(F.when(F.col("__yr") == 1, F.col("fiscal_year"))).alias("latest_year"),
        F.max(F.when(F.col("__yr") == 1, F.col("value"))).alias("recent"),
        F.max(F.when(F.col("__yr") == 2, F.col("value"))).alias("older"),
        F.max("__yr").alias("__n"),
    )
    r, o = F.col("recent"), F.col("older")
    lacking = (F.col("__n") < 2) | r.isNull() | o.isNull() | (o == 0)
    change = F.when(lacking, F.lit(0.0)).otherwise((r - o) / F.abs(o) * 100.0)
    trend = (
        F.when(lacking | (F.abs(F.col("change_pct")) < threshold_pct), "stable")
        .when(F.col("change_pct") > 0, "up")
        .otherwise("down")
    )
    return g.withColumn("change_pct", change).select(
        "provider_ccn", "kpi_name", "latest_year", "recent", "older", "change_pct", trend.alias("trend"))


def kpi_series(kpis: DataFrame, n: int = 5, kpi_names: Sequence[str] = BENCHMARK_KPIS) -> DataFrame:
    """The provider's last ``n`` yearly values of each KPI, ascending by year (nulls kept)."""
    long = to_long(_recent_years(kpis, n), PY, kpi_names)
    return long.groupBy("provider_ccn", "kpi_name").agg(
        F.array_sort(F.collect_list(F.struct(
            F.col("fiscal_year").cast("int").alias("fiscal_year"), F.col("value").alias("value")
        ))).alias("series"))


def kpi_history(kpis: DataFrame, kpi: str = "operating_margin_pct") -> DataFrame:
    """Full yearly history of one KPI for every hospital, oldest first."""
    return kpis.select(*PY, F.col(kpi).cast("double").alias("value")).orderBy("provider_ccn", "fiscal_year")


COMPARISON_KPIS = ["operating_margin_pct", "current_ratio", "days_cash_on_hand", "ar_days", "net_margin_pct"]


def hospital_comparison(kpis: DataFrame, providers: Sequence[str] | None = None,
                        kpi_names: Sequence[str] = COMPARISON_KPIS) -> DataFrame:
    """Latest-year KPIs of the chosen hospitals side by side (every hospital when none are given)."""
    k = kpis if not providers else kpis.filter(F.col("provider_ccn").isin(list(providers)))
    latest = _recent_years(k, 1)
    return latest.select(*PY, *kpi_names)


# The six strategic KPIs of the scorecard with their base importance
# (impact x ease on a 1-10 scale).
STRATEGIC_KPIS = {
    "net_margin_pct": 10 * 4,
    "ar_days": 9 * 7,
    "expense_per_adjusted_discharge": 9 * 6,
    "medicare_ccr": 7 * 5,
    "bad_debt_charity_pct": 8 * 5,
    "current_ratio": 9 * 5,
}


def strategic_values(kpis: DataFrame, names: Sequence[str] = tuple(STRATEGIC_KPIS)) -> DataFrame:
    """The strategic KPIs of every hospital year that has any of them."""
    return kpis.select(*PY, *names).filter(F.coalesce(*[F.col(n).cast("double") for n in names]).isNotNull())


def hospital_scorecard(values: DataFrame, metadata: DataFrame, benchmarks: DataFrame, strategic: Mapping[str, float] = STRATEGIC_KPIS) -> DataFrame:
    """Ranked scorecard of the ``strategic`` KPIs of every hospital's latest year in ``values``.

    One row per hospital and KPI with a value: peer median and level, gap,
    priority, trend since the year before, quartile and the KPI's rank within
    the hospital by priority (highest first, ties by KPI name). ``benchmarks``
    are peer benchmarks of these KPIs.
    """
    names = list(strategic)
    best = best_benchmark(_recent_years(values, 1), metadata, benchmarks, names).withColumn("quartile", quartile_label())
    trends = performance_trend(values, names).select("provider_ccn", "kpi_name", "trend", "change_pct")
    rank = F.row_number().over(
        Window.partitionBy("provider_ccn").orderBy(F.col("priority").desc(), F.col("kpi_name")))
    return _prioritised(best, strategic).join(trends, ["provider_ccn", "kpi_name"], "left").select(
        *PY, "kpi_name", "value", "median", "benchmark_level", "gap_pct", "signed_gap",
        "priority", "trend", "change_pct", "quartile", rank.alias("rank"))


def recheck_ratios(kpis: DataFrame, fin: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Stored operating margin and current ratio against a recomputation from the sums."""
    f = fin.select(
        *PY,
        F.when(F.col("total_revenue") > 0,
               (F.col("total_revenue") - F.col("total_operating_expenses")) / F.col("total_revenue") * 100.0)
        .alias("__om"),
        F.when(F.col("current_liabilities") > 0, F.col("current_assets") / F.col("current_liabilities"))
        .alias("__cr"),
    )
    j = kpis.select(*PY, "operating_margin_pct", "current_ratio").join(f, PY, "left")
    om = F.col("operating_margin_pct") - F.col("__om")
    cr = F.col("current_ratio") - F.col("__cr")

    def ok(d):
        return d.isNull() | (F.abs(d) < tolerance)

    return j.select(*PY, om.alias("operating_margin_diff"), cr.alias("current_ratio_diff"),
                    (ok(om) & ok(cr)).alias("matches"))


def provider_options(cells: DataFrame) -> DataFrame:
    """Provider pick-list: type, state, years reported and a display label."""
    p = cells.groupBy("provider_ccn").agg(F.count_distinct("fiscal_year").alias("years"))
    t, s = hospital_type("provider_ccn"), state_of_ccn("provider_ccn")
    label = F.concat(F.col("provider_ccn"), F.lit(" - "), t, F.lit(" (State "), s, F.lit(", "),
                     F.col("years").cast("string"), F.lit(" years)"))
    return p.select("provider_ccn", t.alias("hospital_type"), s.alias("state_code"), "years", label.alias("label"))
