"""Analyst views: rankings, moving windows, shares, pivots and statement trees.

Year pivots are written as conditional aggregates over a fixed year list, so
Spark never runs an extra job to discover pivot values and the result has a
stable schema.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from costlens.functions.labels import clean_label, format_compact, format_millions, is_subtotal
from costlens.operators.ranking import ntile_of, ranked

PY = ["provider_ccn", "fiscal_year"]
YEARS = list(range(2011, 2025))


def _year_columns(value: str, years: Sequence[int], fill=None) -> list:
    cols = []
    for y in years:
        s = F.sum(F.when(F.col("fiscal_year") == y, F.col(value)))
        cols.append((F.coalesce(s, F.lit(fill)) if fill is not None else s).cast("double").alias(f"y{y}"))
    return cols


def kpi_outliers(kpis: DataFrame, metric: str = "operating_margin_pct", k: float = 2.0) -> DataFrame:
    """Provider-years whose KPI lies more than ``k`` sample standard deviations from the year's mean."""
    v = kpis.select(*PY, F.col(metric).alias("value")).filter(F.col("value").isNotNull())
    stats = v.groupBy("fiscal_year").agg(F.avg("value").alias("mean_value"), F.stddev_samp("value").alias("std_value"))
    j = v.join(stats, "fiscal_year")
    dev = F.col("value") - F.col("mean_value")
    return j.filter(F.col("std_value").isNotNull() & (F.abs(dev) > k * F.col("std_value"))).select(
        *PY, F.col("value").alias(metric), "mean_value", "std_value",
        F.when(F.col("std_value") != 0, dev / F.col("std_value")).alias("z"),
    )


def kpi_moving_average(fin: DataFrame) -> DataFrame:
    """Three-row moving averages of revenue, expenses and net income, and running revenue."""
    w = Window.partitionBy("provider_ccn").orderBy("fiscal_year")
    w3 = w.rowsBetween(-2, 0)
    run = w.rowsBetween(Window.unboundedPreceding, 0)
    return fin.select(
        *PY,
        F.avg("total_revenue").over(w3).alias("total_revenue_ma3"),
        F.avg("total_operating_expenses").over(w3).alias("total_operating_expenses_ma3"),
        F.avg("net_income").over(w3).alias("net_income_ma3"),
        F.sum("total_revenue").over(run).alias("revenue_running"),
    )


def rank_and_quartile(fin: DataFrame, metadata: DataFrame) -> DataFrame:
    """Revenue rank and quartile within each year, with the state-year mean revenue.

    Rank and quartile come from the bucketed ranking operator (no task sorts
    a whole year); the state mean is an aggregate joined back by key.
    """
    v = fin.select(*PY, "total_revenue").filter(F.col("total_revenue").isNotNull()).join(
        metadata.select("provider_ccn", "state_code"), "provider_ccn")
    r = ranked(v, ["fiscal_year"], "total_revenue", descending=True, tie_breaker=["provider_ccn"])
    means = v.groupBy("state_code", "fiscal_year").agg(F.avg("total_revenue").alias("state_mean"))
    return r.join(means, ["state_code", "fiscal_year"]).select(
        *PY, "total_revenue",
        F.col("rank").alias("revenue_rank"),
        ntile_of("row_number", "group_size", 4).alias("quartile"),
        "state_mean",
    )


def top_accounts(balance_sheet: DataFrame, n: int = 5, col_code: str = "00100",
                 within: Sequence[str] = PY) -> DataFrame:
    """The ``n`` largest accounts per provider-year (ties kept)."""
    b = balance_sheet.filter(F.col("col_code") == col_code)
    r = F.rank().over(Window.partitionBy(*within).orderBy(F.col("cell_value").desc()))
    return b.select(*PY, "line_code", "acc_name", "cell_value", r.alias("rank")).filter(F.col("rank") <= n)


def top_cost_centers(costs: DataFrame, n: int = 20, col_code: str = "00700") -> DataFrame:
    """Cost centres with the largest totals over all hospitals per year (ties kept)."""
    t = costs.filter(F.col("col_code") == col_code).groupBy("fiscal_year", "line_code").agg(
        F.sum("cell_value").alias("total"), F.count_distinct("provider_ccn").alias("hospitals"))
    r = F.rank().over(Window.partitionBy("fiscal_year").orderBy(F.col("total").desc()))
    return t.select("fiscal_year", "line_code", "total", "hospitals", r.alias("rank")).filter(F.col("rank") <= n)


def cost_share(costs: DataFrame, col_code: str = "00700", below_line: int = 11800) -> DataFrame:
    """Each cost centre's share of its provider-year total (total lines excluded)."""
    c = costs.filter((F.col("col_code") == col_code) & (F.col("line_code").try_cast("int") < below_line))
    tot = F.sum("cell_value").over(Window.partitionBy(*PY))
    return c.select(*PY, "line_code", "cell_value",
                    F.when(tot != 0, F.col("cell_value") / tot * 100.0).alias("share_pct"))


def department_costs(costs_b100: DataFrame, col_code: str = "02600") -> DataFrame:
    """Fully loaded cost per department and year over all hospitals."""
    return costs_b100.filter(F.col("col_code") == col_code).groupBy("fiscal_year", "line_code").agg(
        F.sum("cell_value").alias("total"), F.count_distinct("provider_ccn").alias("hospitals"))


def account_summary(balance_sheet: DataFrame) -> DataFrame:
    """Balance-sheet totals by fund, class and sub-class per year."""
    return balance_sheet.groupBy("fiscal_year", "level1", "level2", "level3").agg(
        F.sum("cell_value").alias("total"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("acc_name").alias("accounts"),
        F.count_distinct("provider_ccn").alias("providers"),
    )


def statement_table(balance_sheet: DataFrame, years: Sequence[int] = YEARS, col_code: str = "00100") -> DataFrame:
    """Multi-year statement: one row per provider and line, one column per year (0 when absent)."""
    b = balance_sheet.filter(F.col("col_code") == col_code)
    t = b.groupBy("provider_ccn", "line_code").agg(
        F.min("line_name").alias("line_name"),
        F.min("level2").alias("level2"),
        F.min("level3").alias("level3"),
        *_year_columns("cell_value", years, fill=0.0),
    )
    return t.select("provider_ccn", "line_code", "line_name", "level2", "level3",
                    is_subtotal("line_name").alias("is_subtotal"), *[f"y{y}" for y in years])


def statement_tree(balance_sheet: DataFrame, col_code: str = "00100") -> DataFrame:
    """Totals at four depths (grand total, class, sub-class, account) per provider-year."""
    b = balance_sheet.filter((F.col("col_code") == col_code) & ~is_subtotal("line_name"))
    levels = ["level2", "level3", "acc_name"]
    sets = [PY + levels[:i] for i in range(len(levels) + 1)]
    depth = F.lit(3) - F.grouping("level2") - F.grouping("level3") - F.grouping("acc_name")
    agg = b.groupingSets(sets, *PY, *levels).agg(
        depth.cast("int").alias("depth"),
        F.sum("cell_value").alias("total"),
        F.min("line_code").alias("first_line"),
    )
    return agg.select(*PY, "depth", *levels, "total", "first_line")


def revenue_by_year(patient_revenue: DataFrame, years: Sequence[int] = YEARS, col_code: str = "00300") -> DataFrame:
    """Patient revenue per provider and line name summed by year, years as columns."""
    r = patient_revenue.filter(F.col("col_code") == col_code)
    return r.groupBy("provider_ccn", "line_name").agg(*_year_columns("cell_value", years))


def _matrix(df: DataFrame, keys: Sequence[str], columns: Sequence[str], extra=()) -> DataFrame:
    return df.groupBy(*keys).agg(*extra, *[
        F.max(F.when(F.col("col_code") == c, F.col("cell_value"))).alias(f"c{c}") for c in columns
    ])


# Worksheet columns of the expense trial balance shown as a matrix.
TRIAL_BALANCE_COLUMNS = ["00100", "00200", "00300", "00400", "00500", "00600", "00700"]

# Overhead centres of the cost allocation shown as matrix columns, in code order.
OVERHEAD_COLUMNS = ["00000", "00100", "00200", "00400", "00500", "00700", "00900", "01000", "01300",
                    "02400", "02500", "02600"]


def worksheet_matrix(costs_a000: DataFrame, columns: Sequence[str] = TRIAL_BALANCE_COLUMNS) -> DataFrame:
    """Expense trial balance as a matrix: one row per cost centre, one column per worksheet column."""
    m = _matrix(costs_a000, [*PY, "line_code"], columns, extra=[F.min("line_name").alias("line_name")])
    return m.select(*PY, "line_code", "line_name", *[f"c{c}" for c in columns])


def overhead_matrix(costs_b100: DataFrame, columns: Sequence[str] = OVERHEAD_COLUMNS) -> DataFrame:
    """Cost allocation as a matrix with overhead centres as columns."""
    m = _matrix(costs_b100, [*PY, "line_code"], columns)
    return m.select(*PY, "line_code", *[f"c{c}" for c in columns])


def margin_trend(income_wide: DataFrame) -> DataFrame:
    """Operating margin of all hospitals together per fiscal year."""
    t = income_wide.groupBy("fiscal_year").agg(
        F.count(F.lit(1)).alias("hospitals"),
        F.sum("net_patient_revenue").alias("net_patient_revenue"),
        F.sum("operating_expenses").alias("operating_expenses"),
    )
    rev = F.col("net_patient_revenue")
    return t.withColumn(
        "operating_margin", F.when(rev > 0, (rev - F.col("operating_expenses")) / rev * 100.0))


def common_size_statement(cells: DataFrame, worksheet: str = "G300000", col_code: str = "00100",
                          base_line: str = "00100") -> DataFrame:
    """Every income-statement line as a percentage of total patient revenue."""
    c = cells.filter((F.col("worksheet") == worksheet) & (F.col("col_code") == col_code))
    base = F.max(F.when(F.col("line_code") == base_line, F.col("cell_value"))).over(Window.partitionBy(*PY))
    return c.select(*PY, "line_code", "cell_value",
                    F.when(base > 0, F.col("cell_value") / base * 100.0).alias("pct_of_revenue"))


def revenue_cagr(fin: DataFrame, first: int = 2019, last: int = 2023) -> DataFrame:
    """Compound annual revenue growth between two fiscal years."""
    f = fin.filter(F.col("fiscal_year").isin(first, last)).groupBy("provider_ccn").agg(
        F.max(F.when(F.col("fiscal_year") == first, F.col("total_revenue"))).alias("revenue_first"),
        F.max(F.when(F.col("fiscal_year") == last, F.col("total_revenue"))).alias("revenue_last"),
    )
    a, b = F.col("revenue_first"), F.col("revenue_last")
    cagr = (F.pow(b / a, F.lit(1.0 / (last - first))) - 1) * 100.0
    return f.select("provider_ccn", "revenue_first", "revenue_last",
                    F.when((a > 0) & (b > 0), cagr).alias("cagr_pct"))


# Fiscal years marked as the pandemic era.
PANDEMIC_YEARS = [2020, 2021]


def period_flags(income_wide: DataFrame, years: Sequence[int] = PANDEMIC_YEARS) -> DataFrame:
    """'COVID_ERA' for pandemic fiscal years, else 'NORMAL'."""
    return income_wide.select(
        *PY, F.when(F.col("fiscal_year").isin(list(years)), "COVID_ERA").otherwise("NORMAL").alias("period_flag"))


def format_amounts(cells: DataFrame, worksheet: str = "G300000", col_code: str = "00100") -> DataFrame:
    """Income-statement amounts formatted in millions and in compact K/M/B form."""
    c = cells.filter((F.col("worksheet") == worksheet) & (F.col("col_code") == col_code))
    return c.select(*PY, "line_code", format_millions("cell_value").alias("millions"),
                    format_compact("cell_value").alias("compact"))


def clean_labels(code_names: DataFrame) -> DataFrame:
    """Code-name labels with statement prefixes removed and subtotal lines flagged."""
    return code_names.select(
        "worksheet", "line_code", "col_code", "line_name",
        clean_label("line_name").alias("clean_name"),
        is_subtotal("line_name").alias("is_subtotal"),
    )
