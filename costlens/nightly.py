"""Builds that keep a stored analytics database current: the full nightly build and the KPI refresh."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costlens.functions.codes import normalize_ccn, parse_date
from costlens.loading import PARTITIONS, STATEMENTS, load_statement
from costlens.model import LATE_KPI_WORKSHEETS, CostReportData
from costlens.plans import benchmarks as bm
from costlens.plans import expenses as ex
from costlens.plans import kpis as kp
from costlens.plans import master as ms
from costlens.session import scratch_path
from costlens.sinks.versions import StoredTable

PY = ["provider_ccn", "fiscal_year"]


class Store:
    """Tables under one folder; each is replaced as a whole once its new version is complete."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self.tables: dict[str, DataFrame] = {}

    def publish(self, name: str, table: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        self.tables[name] = StoredTable(self.spark, f"{self.root}/{name}").replace(table, partition_by)
        return self.tables[name]

    def load(self, feeds: CostReportData, name: str) -> DataFrame:
        """Publish a statement table in as many tasks as its cells need."""
        self.tables[name] = load_statement(feeds, name, f"{self.root}/{name}").table
        return self.tables[name]


def _summary(name: str, table: DataFrame) -> DataFrame:
    has = lambda column, value: (value if column in table.columns else F.lit(None))
    return table.agg(
        F.lit(name).alias("table_name"), F.count("*").alias("row_count"),
        has("provider_ccn", F.count_distinct("provider_ccn")).cast("bigint").alias("providers"),
        has("fiscal_year", F.min("fiscal_year")).cast("int").alias("first_year"), has("fiscal_year", F.max("fiscal_year")).cast("int").alias("last_year"))


def build_database(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Publish statements, KPIs, benchmarks and master data under ``root``, and report what was written.

    Financial sums, KPIs and benchmarks start from the published statements;
    only the late KPIs read three more worksheets of the feed. ``root`` defaults
    to a new folder under the shared checkpoint folder. Running it again
    replaces every table.
    """
    feeds = CostReportData(spark, folder)
    store = Store(spark, root or scratch_path(spark, f"database-{uuid4().hex}"))
    sheets = {name: store.load(feeds, name) for name in STATEMENTS}
    store.publish("load_income_statement_wide", feeds.income_statement_wide, PARTITIONS)
    store.publish("load_expense_detail", ex.load_expense_detail(feeds.latest_cells_of(["A000000"])))
    metadata = store.publish("hospital_metadata", feeds.metadata)

    sums = store.publish("hospital_financials", kp.hospital_financials(
        sheets["load_balance_sheet"], sheets["load_patient_revenue"], sheets["load_revenue_expenses"], sheets["load_fund_balance_changes"]))
    late = feeds.latest_cells_of(LATE_KPI_WORKSHEETS)
    kpis = store.publish("extend_kpis", kp.extend_kpis(
        kp.kpis_from_financials(sums), kp.expense_per_discharge(late, sums), kp.medicare_ccr(late), kp.bad_debt_charity(late),
        kp.net_receivables(sheets["load_balance_sheet"], sums)))
    store.publish("peer_benchmarks", bm.peer_benchmarks(kpis, metadata))

    master = store.publish("hospital_master", feeds.master)
    store.publish("identifier_history", feeds.history)
    store.publish("merge_provider_file", ms.merge_provider_file(master, feeds.provider_file))
    return reduce(DataFrame.unionByName, [_summary(name, table) for name, table in store.tables.items()])


def _restated(name: str) -> F.Column:
    new, old = F.col(name), F.col(f"old_{name}")
    moved = F.abs(new - old) > 1e-6 * F.greatest(F.abs(new), F.abs(old))
    return (new.isNull() != old.isNull()) | F.coalesce(moved, F.lit(False))


def refresh_kpis(spark: SparkSession, folder: str, cutoff: str = "2022-12-31", path: str | None = None) -> DataFrame:
    """Bring the KPI table stored at ``cutoff`` up to date with later filings, and mark new and restated rows.

    Only hospitals with a filing processed after the cutoff are computed again,
    with all their years, since a late filing also moves the growth of the year
    that follows it. Their rows replace the stored ones; a year that an
    amendment emptied is gone afterwards.
    """
    feeds = CostReportData(spark, folder)
    reports = feeds.cost_reports.withColumn("late", F.coalesce(parse_date("process_date") > F.lit(cutoff).cast("date"), F.lit(False)))
    table = StoredTable(spark, path or scratch_path(spark, f"kpis-{uuid4().hex}"))
    columns = [*PY, "change", *kp.KPI_COLUMNS]

    def kpis_of(filings: DataFrame) -> DataFrame:
        frames = {"cost_reports": filings.drop("late"), "report_cells": feeds.report_cells, "code_names": feeds.code_names}
        return CostReportData(spark, frames=frames).kpis

    stored = table.replace(kpis_of(reports.filter(~F.col("late"))).withColumn("change", F.lit("unchanged")).select(*columns))
    provider = normalize_ccn("provider_ccn")
    touched = reports.filter("late").select(provider.alias("touched")).distinct()
    fresh = kpis_of(reports.join(touched, provider == F.col("touched"), "left_semi"))

    before = stored.select(*PY, F.lit(True).alias("known"), *[F.col(c).alias(f"old_{c}") for c in kp.KPI_COLUMNS])
    restated = reduce(lambda a, b: a | b, map(_restated, kp.KPI_COLUMNS))
    change = F.when(F.col("known").isNull(), "new").when(restated, "restated").otherwise("unchanged")
    marked = fresh.join(before, PY, "left").withColumn("change", change).select(*columns)
    return table.update(marked, touched.withColumnRenamed("touched", "provider_ccn"))
