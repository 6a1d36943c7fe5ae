"""KPI values from a table of term definitions: sums of cells over line ranges, with factors and year shifts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costlens.plans.cells import in_tasks

PY = ["provider_ccn", "fiscal_year"]


def _sides(cells: DataFrame, terms: DataFrame, provider_years: DataFrame | None, most_years: int) -> DataFrame:
    """Both sides of every KPI for every provider-year, its ``terms`` and which of them were ``found`` among the cells.

    ``terms`` is a catalogue of fixed size and is broadcast. All cells of a
    provider that a term names, and the provider's years, are brought together
    once; terms, KPIs and what follows per provider then need no other shuffle.
    """
    numbered = terms.withColumn("term", F.xxhash64(*terms.columns))
    c, t = cells.alias("c"), F.broadcast(numbered.alias("t"))
    of_term = (F.col("c.worksheet") == F.col("t.worksheet")) & (F.col("c.col_code") == F.col("t.col_code")) & F.col(
        "c.line_code").between(F.col("t.line_from"), F.col("t.line_to"))
    used = c.join(t, of_term).select(
        "provider_ccn", (F.col("fiscal_year") - F.col("year_shift")).cast("int").alias("fiscal_year"), "kpi_name", "side", "term", "factor", "cell_value")
    years = cells.select(*PY).distinct() if provider_years is None else provider_years.select(*PY)
    catalogue = numbered.groupBy("kpi_name").agg(F.collect_set(F.struct("term", "side", "worksheet", "year_shift")).alias("terms"))
    names = F.array(*[F.lit(k["kpi_name"]) for k in catalogue.select("kpi_name").collect()])

    # A provider-year without a KPI stands for all of them, so that each gets a row whether or not it has cells.
    together = in_tasks(used.unionByName(years, allowMissingColumns=True), most_years * terms.count(), "provider_ccn")
    listed = F.col("kpi_name").isNull()
    rows = together.withColumns({"listed": listed, "kpi_name": F.explode(F.when(listed, names).otherwise(F.array("kpi_name")))})
    sums = rows.groupBy(*PY, "kpi_name", "side", "term").agg((F.sum("cell_value") * F.first("factor")).alias("amount"), F.max("listed").alias("listed"))
    side = lambda name: F.sum(F.when(F.col("side") == name, F.col("amount"))).alias(name)
    sides = sums.groupBy(*PY, "kpi_name").agg(side("numerator"), side("denominator"), F.collect_set("term").alias("found"), F.max("listed").alias("listed"))
    lacking = F.filter("terms", lambda t: ~F.array_contains("found", t["term"]))
    return sides.filter("listed").join(F.broadcast(catalogue), "kpi_name").withColumn("lacking", lacking)


def _value() -> Column:
    ratio = F.when(~F.exists("terms", lambda t: t["side"] == "denominator"), F.col("numerator")).when(
        F.col("denominator") != 0, F.col("numerator") / F.col("denominator"))
    return F.when(~F.exists("lacking", lambda t: t["year_shift"] != 0), ratio)


def values_from_terms(cells: DataFrame, terms: DataFrame, provider_years: DataFrame | None = None, most_years: int = 0) -> DataFrame:
    """Value of every KPI of ``terms`` for every one of ``provider_years``, by default those with governed ``cells``.

    A term is the factor times the sum of its cells, one year earlier where
    ``year_shift`` is -1. Numerator and denominator add up their terms. The
    value is null when a whole side or any shifted term lacks cells, or when
    the denominator is 0; a KPI without denominator terms is its numerator.
    With ``most_years``, the most provider-years that there can be, there are
    enough tasks to keep each of them small.
    """
    return _sides(cells, terms, provider_years, most_years).select(*PY, "kpi_name", _value().alias("value"))


def explain_missing_kpis(cells: DataFrame, terms: DataFrame, provider_years: DataFrame | None = None, most_years: int = 0) -> DataFrame:
    """Why each KPI without a value has none, and the worksheets that would have to be filed.

    The first cause that applies is given: the previous year, the numerator or
    the denominator lacks cells, or the denominator adds up to 0.
    """
    cause = (
        F.when(F.exists("lacking", lambda t: t["year_shift"] != 0), "prior_year")
        .when(F.col("numerator").isNull(), "numerator")
        .when(F.col("denominator").isNull(), "denominator")
        .otherwise("zero_denominator"))
    sheets = F.array_sort(F.array_distinct(F.transform("lacking", lambda t: t["worksheet"])))
    return _sides(cells, terms, provider_years, most_years).filter(_value().isNull()).select(
        *PY, "kpi_name", cause.alias("cause"), sheets.alias("missing_worksheets"))


def net_revenue_from_parts(cells: DataFrame) -> DataFrame:
    """Net patient revenue as gross revenue less allowances, beside the figure each hospital reports.

    ``cells`` are governed cells of the revenue statement. Allowances always
    reduce revenue, whichever sign they were filed with.
    """
    line = lambda code: F.max(F.when(F.col("line_code") == code, F.col("cell_value")))
    parts = cells.filter("worksheet = 'G300000' AND col_code = '00100'").groupBy(*PY).agg(
        line("00100").alias("gross_revenue"), (-F.abs(F.coalesce(line("00200"), F.lit(0.0)))).alias("allowances"), line("00300").alias("reported"))
    net = F.col("gross_revenue") + F.col("allowances")
    return parts.filter("gross_revenue IS NOT NULL").select(
        *PY, "gross_revenue", "allowances", net.alias("net_revenue"), "reported", (F.col("reported") - net).alias("difference"),
        F.when(F.col("gross_revenue") != 0, -F.col("allowances") / F.col("gross_revenue") * 100).alias("discount_pct"))
