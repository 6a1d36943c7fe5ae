"""Hospitals year by year: identifiers as they were valid then, beside financial results."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PY = ["provider_ccn", "fiscal_year"]


def valid_in_year(rows: DataFrame, columns: list[str]) -> DataFrame:
    """``rows`` with nulls of ``columns`` filled from the hospital's latest earlier year that has a value."""
    so_far = Window.partitionBy("provider_ccn").orderBy("fiscal_year").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return rows.withColumns({c: F.last(c, ignorenulls=True).over(so_far) for c in columns})


def hospital_timeline(
    snapshot: DataFrame, latest_report: DataFrame, identification: DataFrame, identifier_changes: DataFrame, name_changes: DataFrame,
    financials: DataFrame, kpis: DataFrame,
) -> DataFrame:
    """One row per hospital and reported year, whatever it was called.

    Names and identifiers carry on until they change; ``current_name`` is the
    last one, so years under former names stay connected. ``changes`` counts
    what changed in that year. Financial figures are null where none were filed.
    """
    names = latest_report.join(identification.select("report_id", "hospital_name"), "report_id", "left").select(*PY, "hospital_name")
    changes = identifier_changes.select(*PY).unionByName(name_changes.select(*PY)).groupBy(*PY).agg(F.count(F.lit(1)).alias("changes"))
    valid = valid_in_year(snapshot.select(*PY, "npi", "control_type").join(names, PY, "left"), ["npi", "control_type", "hospital_name"])
    whole = Window.partitionBy("provider_ccn").orderBy("fiscal_year").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    named = valid.withColumn("current_name", F.last("hospital_name").over(whole))
    return named.join(changes, PY, "left").join(financials.select(*PY, "total_revenue", "net_income"), PY, "left").join(
        kpis.select(*PY, "operating_margin_pct"), PY, "left").select(
        *PY, "hospital_name", "current_name", "npi", "control_type", F.coalesce("changes", F.lit(0)).cast("bigint").alias("changes"),
        "total_revenue", "net_income", "operating_margin_pct")


def kpi_availability(kpis: DataFrame, names: list[str]) -> DataFrame:
    """Per hospital, how many of the named KPIs its latest year has, which are missing then, and which it never had."""
    listed = lambda absent: F.array_sort(F.array_compact(F.array(*[F.when(absent(name), F.lit(name)) for name in names])))
    latest = F.max_by(F.struct(*names), "fiscal_year").alias("latest")
    per_hospital = kpis.groupBy("provider_ccn").agg(F.max("fiscal_year").alias("fiscal_year"), latest, F.struct(*[F.count(n).alias(n) for n in names]).alias("filled"))
    missing = listed(lambda name: F.col("latest")[name].isNull())
    return per_hospital.select(
        *PY, (F.lit(len(names)) - F.size(missing)).alias("available"), missing.alias("missing"), listed(lambda name: F.col("filled")[name] == 0).alias("never_reported"))
