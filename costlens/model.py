"""One folder of cost-report feeds and the tables derived from it.

``CostReportData`` reads the six feed tables lazily and derives the shared
intermediate tables (governed cells, statements, financial sums, KPIs,
benchmarks, master data) once per instance. Every derived table is a lazy
DataFrame; reusing the same object inside one query lets Spark reuse its
shuffle output instead of recomputing it.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from costlens.plans import benchmarks as bm
from costlens.plans import cells as cl
from costlens.plans import kpis as kp
from costlens.plans import master as ms
from costlens.plans import scorecard as sc
from costlens.plans import statements as st
from costlens.session import checkpoint_dir
from costlens.sources.feeds import read_table

FEEDS = ["cost_reports", "report_cells", "report_texts", "code_names", "state_codes", "provider_file"]

# Worksheets whose governed cells feed the late KPIs.
LATE_KPI_WORKSHEETS = ["S100001", "G300000", "S300001"]


class CostReportData:
    """Feed tables of one folder (or given frames) plus lazily derived tables."""

    def __init__(self, spark: SparkSession, folder: str | None = None, frames: dict[str, DataFrame] | None = None,
                 cut_lineage: bool = True):
        self.spark = spark
        self.folder = folder
        self._frames = dict(frames or {})
        self.cut_lineage = cut_lineage

    def _materialize(self, df: DataFrame) -> DataFrame:
        """Write a small derived table (one row per provider-year or smaller) to the shared checkpoint
        folder and continue from it, so later plans start from its files instead of re-deriving it."""
        if not self.cut_lineage:
            return df
        checkpoint_dir(self.spark)
        return df.checkpoint(eager=True)

    def feed(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.folder is None:
                raise KeyError(f"no frame given for feed {name!r} and no folder to read it from")
            self._frames[name] = read_table(self.spark, self.folder, name)
        return self._frames[name]

    # raw feeds
    @property
    def cost_reports(self) -> DataFrame:
        return self.feed("cost_reports")

    @property
    def report_cells(self) -> DataFrame:
        return self.feed("report_cells")

    @property
    def report_texts(self) -> DataFrame:
        return self.feed("report_texts")

    @property
    def code_names(self) -> DataFrame:
        return self.feed("code_names")

    @property
    def state_codes(self) -> DataFrame:
        return self.feed("state_codes")

    @property
    def provider_file(self) -> DataFrame:
        return self.feed("provider_file")

    # governed cells
    @cached_property
    def latest_report(self) -> DataFrame:
        return cl.latest_report(self.cost_reports)

    @cached_property
    def latest_cells(self) -> DataFrame:
        return cl.latest_cells(self.report_cells, self.cost_reports)

    def latest_cells_of(self, worksheets) -> DataFrame:
        return cl.latest_cells(self.report_cells, self.cost_reports, worksheets)

    @cached_property
    def late_kpi_cells(self) -> DataFrame:
        return self.latest_cells_of(LATE_KPI_WORKSHEETS)

    # statements
    @cached_property
    def balance_sheet(self) -> DataFrame:
        return st.load_balance_sheet(self.report_cells, self.cost_reports, self.code_names)

    @cached_property
    def fund_balance_changes(self) -> DataFrame:
        return st.load_fund_balance_changes(self.report_cells, self.cost_reports, self.code_names)

    @cached_property
    def patient_revenue(self) -> DataFrame:
        return st.load_patient_revenue(self.report_cells, self.cost_reports, self.code_names)

    @cached_property
    def revenue_expenses(self) -> DataFrame:
        return st.load_revenue_expenses(self.report_cells, self.cost_reports, self.code_names)

    @cached_property
    def costs_a000(self) -> DataFrame:
        return st.load_costs_a000(self.report_cells, self.cost_reports, self.code_names)

    @cached_property
    def costs_b100(self) -> DataFrame:
        return st.load_costs_b100(self.report_cells, self.cost_reports, self.code_names)

    @cached_property
    def income_statement_wide(self) -> DataFrame:
        return st.load_income_statement_wide(self.report_cells, self.cost_reports)

    def statement_lines(self, statements: Mapping[str, str], all_years: bool = False) -> DataFrame:
        """Lines of several statements (name and worksheet) in one table."""
        return st.stacked_statements(self.report_cells, self.cost_reports, self.code_names, statements, all_years)

    # KPIs
    @cached_property
    def metadata(self) -> DataFrame:
        return bm.hospital_metadata(self.cost_reports)

    @cached_property
    def kpi_inputs(self) -> DataFrame:
        """All per-provider-year KPI inputs from one pass over the cell feed (checkpointed)."""
        return self._materialize(kp.kpi_inputs(self.report_cells, self.cost_reports, self.code_names))

    @cached_property
    def financials(self) -> DataFrame:
        return kp.financials_from_inputs(self.kpi_inputs)

    @cached_property
    def kpis(self) -> DataFrame:
        return kp.kpis_from_financials(self.financials)

    @cached_property
    def receivables(self) -> DataFrame:
        return kp.receivables_from_inputs(self.kpi_inputs)

    @cached_property
    def bad_debt(self) -> DataFrame:
        return kp.bad_debt_from_inputs(self.kpi_inputs)

    @cached_property
    def ccr(self) -> DataFrame:
        return kp.ccr_from_inputs(self.kpi_inputs)

    @cached_property
    def per_discharge(self) -> DataFrame:
        return kp.per_discharge_from_inputs(self.kpi_inputs)

    @cached_property
    def extended_kpis(self) -> DataFrame:
        return self._materialize(kp.extended_from_inputs(self.kpi_inputs))

    @cached_property
    def benchmarks(self) -> DataFrame:
        return self._materialize(bm.peer_benchmarks(self.extended_kpis, self.metadata))

    @cached_property
    def strategic_values(self) -> DataFrame:
        return sc.strategic_values(self.extended_kpis)

    @cached_property
    def strategic_benchmarks(self) -> DataFrame:
        return self._materialize(bm.peer_benchmarks(self.strategic_values, self.metadata, kpi_names=list(sc.STRATEGIC_KPIS)))

    @cached_property
    def best_benchmarks(self) -> DataFrame:
        return self._materialize(bm.best_benchmark(self.extended_kpis, self.metadata, self.benchmarks))

    @cached_property
    def quartiles(self) -> DataFrame:
        return bm.kpi_quartile(self.best_benchmarks)

    @cached_property
    def trends(self) -> DataFrame:
        return sc.performance_trend(self.extended_kpis)

    # master data
    @cached_property
    def identification(self) -> DataFrame:
        return ms.report_identification(self.report_texts)

    @cached_property
    def snapshot(self) -> DataFrame:
        return ms.annual_snapshot(self.cost_reports)

    @cached_property
    def master(self) -> DataFrame:
        return ms.hospital_master(self.snapshot)

    @cached_property
    def history(self) -> DataFrame:
        return ms.identifier_history(self.snapshot)

    @cached_property
    def directory(self) -> DataFrame:
        return ms.merge_provider_file(self.master, self.provider_file)

    @cached_property
    def quality_scores(self) -> DataFrame:
        return ms.master_quality_score(self.directory, self.master)

    def loaded_tables(self) -> dict[str, DataFrame]:
        """The six loaded statement tables by name."""
        return {
            "load_balance_sheet": self.balance_sheet,
            "load_fund_balance_changes": self.fund_balance_changes,
            "load_patient_revenue": self.patient_revenue,
            "load_revenue_expenses": self.revenue_expenses,
            "load_costs_a000": self.costs_a000,
            "load_costs_b100": self.costs_b100,
        }
