"""Runnable jobs: each takes a Spark session and the folder holding the feed
tables (``<folder>/<table>.parquet``) and returns the job's result as a
DataFrame; KPI and benchmark jobs write small intermediate tables when called. Parameters have the documented defaults; call the functions in
``costlens.plans`` directly to change them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costlens.loading import PARTITIONS, STATEMENTS, load_statement
from costlens.model import CostReportData
from costlens.plans import accounts as ac
from costlens.plans import amendments as am
from costlens.plans import analytics as an
from costlens.plans import benchmarks as bm
from costlens.plans import books as bk
from costlens.plans import cells as cl
from costlens.plans import expenses as ex
from costlens.plans import exports as xp
from costlens.plans import kpi_terms as kt
from costlens.plans import kpis as kp
from costlens.plans import master as ms
from costlens.plans import outlook as ol
from costlens.plans import quality as qa
from costlens.plans import registry as rg
from costlens.plans import scorecard as sc
from costlens.plans import statements as st
from costlens.plans import timeline as tl
from costlens.plans import valuation as va
from costlens.plans.benchmarks import BENCHMARK_KPIS
from costlens.session import scratch_path
from costlens.sinks.parquet import append_new, replace_years, write_long
from costlens.sinks.versions import StoredTable
from costlens.sources.feeds import profile


def _data(spark: SparkSession, folder: str) -> CostReportData:
    return CostReportData(spark, folder)


# governed cells
def normalized_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Valid numeric cells with provider, state, fiscal year, status and process date."""
    d = _data(spark, folder)
    return cl.normalized_cells(d.report_cells, d.cost_reports)


def quarantined_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Cells dropped by normalisation, with the reason."""
    d = _data(spark, folder)
    return cl.quarantined_cells(d.report_cells, d.cost_reports)


def latest_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Per provider, fiscal year and cell code, the governing filing's value."""
    return _data(spark, folder).latest_cells


def latest_report(spark: SparkSession, folder: str) -> DataFrame:
    """Governing report of every provider and fiscal year."""
    return _data(spark, folder).latest_report


def amendment_effects(spark: SparkSession, folder: str) -> DataFrame:
    """What amended filings changed against the original report, per worksheet."""
    d = _data(spark, folder)
    return am.amendment_effects(d.report_cells, d.cost_reports)


def _stored(spark: SparkSession, name: str, table: DataFrame, path: str | None, partition_by: Sequence[str] = ()) -> DataFrame:
    """Replace the table stored at ``path``, by default a new folder under the shared checkpoint folder."""
    return StoredTable(spark, path or _run_path(spark, name)).replace(table, partition_by)


# statements: each load replaces the table stored at ``path``, partitioned by fiscal year and state
def load_balance_sheet(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Long balance sheet (G000000) of governed cells, zeros dropped, with account labels."""
    return load_statement(_data(spark, folder), "load_balance_sheet", path or _run_path(spark, "balance_sheet")).table


def load_fund_balance_changes(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Long fund-balance changes (G100000), zeros kept, with labels."""
    return load_statement(_data(spark, folder), "load_fund_balance_changes", path or _run_path(spark, "fund_balance_changes")).table


def load_patient_revenue(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Long patient revenue (G200000) rolled to parent lines, with cleaned names."""
    return load_statement(_data(spark, folder), "load_patient_revenue", path or _run_path(spark, "patient_revenue")).table


def load_revenue_expenses(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Long revenue and expenses (G300000) rolled to parent lines, with cleaned names."""
    return load_statement(_data(spark, folder), "load_revenue_expenses", path or _run_path(spark, "revenue_expenses")).table


def load_costs_a000(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Long expense trial balance (A000000) rolled to parent cost centres, zeros kept."""
    return load_statement(_data(spark, folder), "load_costs_a000", path or _run_path(spark, "costs_a000")).table


def load_costs_b100(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Long cost allocation (B000001) with computed subtotal and total columns."""
    return load_statement(_data(spark, folder), "load_costs_b100", path or _run_path(spark, "costs_b100")).table


def load_income_statement_wide(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """One income-statement row per provider-year with operating and net margins."""
    return _stored(spark, "income_statement_wide", _data(spark, folder).income_statement_wide, path, PARTITIONS)


def load_counts(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Load all statement tables under ``root`` and report what each load read, dropped, wrote and could not label."""
    feeds, root = _data(spark, folder), root or _run_path(spark, "statements")
    loads = [(name, *load_statement(feeds, name, f"{root}/{name}")[1:]) for name in STATEMENTS]
    return spark.createDataFrame(loads, "table_name string, cells long, bad_codes long, rows long, unlabelled long")


# KPIs
def hospital_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """State code and hospital type of every provider number."""
    return _data(spark, folder).metadata


def hospital_financials(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly financial sums per provider behind the KPIs."""
    return _data(spark, folder).financials


def hospital_kpis(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Yearly KPI table per provider: margins, liquidity, efficiency, leverage, returns, growth; stored at ``path``."""
    return _stored(spark, "kpis", _data(spark, folder).kpis, path)


def prior_year_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Growth of revenue, expenses and net income against exactly the previous fiscal year."""
    return kp.prior_year_growth(_data(spark, folder).financials)


def net_receivables(spark: SparkSession, folder: str) -> DataFrame:
    """Net patient receivables and AR days recomputed from them."""
    return _data(spark, folder).receivables


def bad_debt_charity(spark: SparkSession, folder: str) -> DataFrame:
    """Bad debt plus charity care net of recoveries as a share of net patient revenue."""
    return _data(spark, folder).bad_debt


def medicare_ccr(spark: SparkSession, folder: str) -> DataFrame:
    """Reported Medicare cost-to-charge ratio per provider-year."""
    return _data(spark, folder).ccr


def expense_per_discharge(spark: SparkSession, folder: str) -> DataFrame:
    """Operating expense per adjusted discharge per provider-year."""
    return _data(spark, folder).per_discharge


def extend_kpis(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """KPI table with the late KPIs added and receivable days from net receivables; replaces the one stored at ``path``."""
    return _stored(spark, "kpis", _data(spark, folder).extended_kpis, path)


# benchmarks
def peer_benchmarks(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Count, quartiles and mean of the benchmarked KPIs at four peer levels per year; stored at ``path``."""
    feeds = _data(spark, folder)
    return _stored(spark, "benchmarks", bm.peer_benchmarks(feeds.extended_kpis, feeds.metadata), path)


def approx_peer_benchmarks(spark: SparkSession, folder: str) -> DataFrame:
    """Peer benchmarks with sketch-based quartiles (0.1% rank error) for very large groups."""
    d = _data(spark, folder)
    return bm.peer_benchmarks(d.extended_kpis, d.metadata, approximate=True, accuracy=1000)


def state_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Operating-margin statistics per state and year."""
    d = _data(spark, folder)
    return bm.state_stats(d.kpis, d.metadata)


def peer_compare(spark: SparkSession, folder: str) -> DataFrame:
    """Each hospital's operating margin against its state and national peers."""
    d = _data(spark, folder)
    return bm.peer_compare(d.kpis, d.metadata)


def rank_in_state(spark: SparkSession, folder: str) -> DataFrame:
    """Operating-margin rank within state-year and percent ranks in state and nation."""
    d = _data(spark, folder)
    return bm.rank_in_state(d.extended_kpis, d.metadata)


def similar_hospital_benchmarks(spark: SparkSession, folder: str, peers: int = 10) -> DataFrame:
    """Each hospital's latest KPIs against the hospitals of its type that are closest in revenue."""
    d = _data(spark, folder)
    return bm.similar_hospital_benchmarks(d.financials, d.extended_kpis, d.metadata, peers)


def best_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Most specific existing benchmark of every hospital KPI value."""
    return _data(spark, folder).best_benchmarks


def kpi_quartile(spark: SparkSession, folder: str) -> DataFrame:
    """Direction-aware quartile label of every hospital KPI value."""
    return bm.kpi_quartile(_data(spark, folder).best_benchmarks)


def peer_hierarchy_check(spark: SparkSession, folder: str) -> DataFrame:
    """Peer counts checked to shrink as benchmark groups get more specific."""
    return bm.peer_hierarchy_check(_data(spark, folder).benchmarks)


def missing_benchmarks(spark: SparkSession, folder: str) -> DataFrame:
    """KPI, year and state combinations with values but no state benchmark."""
    d = _data(spark, folder)
    return bm.missing_benchmarks(d.extended_kpis, d.metadata, d.benchmarks)


def benchmark_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, years and levels of the benchmark table per KPI."""
    return bm.benchmark_inventory(_data(spark, folder).benchmarks)



# master data
def report_identification(spark: SparkSession, folder: str) -> DataFrame:
    """Hospital name and address of each report from its identification cells."""
    return _data(spark, folder).identification


def annual_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Identity snapshot of each hospital and fiscal year from its governing report."""
    return _data(spark, folder).snapshot


def hospital_master(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Current-state master row per hospital with reporting span and status.

    The master is stored at ``path``; all and active hospitals are also exported
    there as CSV, ordered by provider number.
    """
    path = path or _run_path(spark, "master")
    master = _stored(spark, "master", _data(spark, folder).master, path)
    ms.export_master(master, f"{path}/export")
    return master


def master_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Completeness of every master row before the provider file enriches it."""
    return ms.master_completeness(_data(spark, folder).master)


def address_history(spark: SparkSession, folder: str) -> DataFrame:
    """Address periods of every hospital, showing relocations."""
    d = _data(spark, folder)
    return ms.address_history(d.latest_report, d.identification)


def identifier_history(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Change log of NPI and control type across fiscal years; changes not yet in the log at ``path`` are appended to it."""
    history, path = _data(spark, folder).history, path or _run_path(spark, "history")
    append_new(history, path, ["provider_ccn", "fiscal_year", "change_type"])
    return spark.read.schema(history.schema).parquet(path)


def hospital_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Every hospital year by year under the names and identifiers valid then, beside its results."""
    d = _data(spark, folder)
    return tl.hospital_timeline(d.snapshot, d.latest_report, d.identification, d.history, ms.name_changes(d.latest_report, d.identification), d.financials, d.kpis)


def strategic_kpi_availability(spark: SparkSession, folder: str) -> DataFrame:
    """Which of the six strategic KPIs each hospital has data for, and which it never reported."""
    return tl.kpi_availability(_data(spark, folder).extended_kpis, list(sc.STRATEGIC_KPIS))


def name_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Hospital name changes across fiscal years, ignoring case and spacing."""
    d = _data(spark, folder)
    return ms.name_changes(d.latest_report, d.identification)


def changes_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Number and span of identifier changes per hospital."""
    return ms.changes_summary(_data(spark, folder).history)


def merge_provider_file(spark: SparkSession, folder: str) -> DataFrame:
    """Hospital master merged with the provider-of-services file, tagged by source."""
    return _data(spark, folder).directory


def master_quality_score(spark: SparkSession, folder: str) -> DataFrame:
    """Completeness score and band of each merged directory row."""
    return _data(spark, folder).quality_scores


def quality_score_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Number of hospitals and mean score per completeness band."""
    return ms.quality_score_bands(_data(spark, folder).quality_scores)


def provider_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Provider numbers found in the cost reports, the provider file, or both."""
    d = _data(spark, folder)
    return ms.provider_coverage(d.cost_reports, d.provider_file)


def search_directory(spark: SparkSession, folder: str) -> DataFrame:
    """Directory rows filtered by states, types, statuses and free text."""
    d = _data(spark, folder)
    return ms.search_directory(d.directory, d.master)


def directory_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Headline counts of the merged directory."""
    return ms.directory_summary(_data(spark, folder).directory)


def hospitals_by_status(spark: SparkSession, folder: str) -> DataFrame:
    """Master hospitals counted by status, type and state."""
    return ms.hospitals_by_status(_data(spark, folder).master)


# data quality
def validate_report_headers(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Every report header with the validation rules it fails; failing headers are stored at ``path`` in full, for repair."""
    reports = _data(spark, folder).cost_reports
    _stored(spark, "quarantined_headers", qa.quarantined_headers(reports), path)
    return qa.validate_report_headers(reports)


def unmatched_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Statement cell codes that have no label."""
    d = _data(spark, folder)
    return qa.unmatched_codes(d.latest_cells_of(qa.LABELLED_STATEMENTS), d.code_names)


def data_availability(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of each loaded table per provider-year, with availability bands."""
    d = _data(spark, folder)
    return qa.data_availability_from_counts(qa.statement_row_counts(d.report_cells, d.cost_reports))


def table_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, hospitals and year span of each loaded table."""
    d = _data(spark, folder)
    return qa.table_inventory_from_counts(qa.statement_row_counts(d.report_cells, d.cost_reports))


def presence_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """0/1 matrix of the fiscal years each provider filed for."""
    return qa.presence_matrix(_data(spark, folder).latest_report)


def worksheet_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Governed cells and providers per worksheet, state and year."""
    return qa.worksheet_summary(_data(spark, folder).latest_cells)


def incomplete_years(spark: SparkSession, folder: str) -> DataFrame:
    """Providers that reported fewer than five fiscal years."""
    return qa.incomplete_years(_data(spark, folder).latest_report)


def required_worksheets(spark: SparkSession, folder: str) -> DataFrame:
    """Required worksheets present or missing per governing report."""
    d = _data(spark, folder)
    present = cl.governed_keys(d.report_cells, d.cost_reports, ["provider_ccn", "fiscal_year", "worksheet"],
                               qa.REQUIRED_WORKSHEETS)
    return qa.required_worksheets(d.latest_report, present)


def reconcile_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Detail sub-lines summed to their parent line and compared with it."""
    d = _data(spark, folder)
    columns = ["provider_ccn", "fiscal_year", "worksheet", "col_code"]
    return qa.reconcile_totals(cl.latest_cells(d.report_cells, d.cost_reports, together=columns))


def balance_check(spark: SparkSession, folder: str) -> DataFrame:
    """Balance sheets whose assets differ from liabilities plus fund balances."""
    return qa.balance_check(_data(spark, folder).latest_cells_of(["G000000"]))


def income_check(spark: SparkSession, folder: str) -> DataFrame:
    """Reported net income against its recomputation from income-statement parts."""
    return qa.income_check(_data(spark, folder).latest_cells_of(["G300000"]))


def fund_balance_roll(spark: SparkSession, folder: str) -> DataFrame:
    """Beginning, ending and change of the general fund balance."""
    return qa.fund_balance_roll(_data(spark, folder).latest_cells_of(["G100000"]))


def table_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Record, non-null and distinct counts per column of the cell feed."""
    return profile(_data(spark, folder).report_cells)


def kpi_fill_rates(spark: SparkSession, folder: str) -> DataFrame:
    """How many KPI rows carry a value for each benchmarked KPI."""
    return qa.kpi_fill_rates(_data(spark, folder).extended_kpis, BENCHMARK_KPIS)


# analyst views
def kpi_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Provider-years whose operating margin lies beyond two standard deviations."""
    return an.kpi_outliers(_data(spark, folder).kpis)


def kpi_moving_average(spark: SparkSession, folder: str) -> DataFrame:
    """Three-year moving averages and running revenue per hospital."""
    return an.kpi_moving_average(_data(spark, folder).financials)


def rank_and_quartile(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue rank and quartile within each year, with the state mean."""
    d = _data(spark, folder)
    return an.rank_and_quartile(d.financials, d.metadata)


def top_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Five largest balance-sheet accounts per provider-year (ties kept)."""
    return an.top_accounts(_data(spark, folder).balance_sheet)


def top_cost_centers(spark: SparkSession, folder: str) -> DataFrame:
    """Twenty largest cost centres over all hospitals per year (ties kept)."""
    return an.top_cost_centers(_data(spark, folder).costs_a000)


def cost_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each cost centre's share of its hospital's net expenses."""
    return an.cost_share(_data(spark, folder).costs_a000)


def department_costs(spark: SparkSession, folder: str) -> DataFrame:
    """Fully loaded cost per department and year over all hospitals."""
    return an.department_costs(_data(spark, folder).costs_b100)


def account_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Balance-sheet totals by fund, class and sub-class per year."""
    return an.account_summary(_data(spark, folder).balance_sheet)


def statement_table(spark: SparkSession, folder: str) -> DataFrame:
    """Multi-year balance-sheet statement, one column per fiscal year."""
    return an.statement_table(_data(spark, folder).balance_sheet)


def statement_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Balance-sheet totals at four depths per provider-year."""
    return an.statement_tree(_data(spark, folder).balance_sheet)


def revenue_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Patient revenue per provider and line summed by year."""
    return an.revenue_by_year(_data(spark, folder).patient_revenue)


def worksheet_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Expense trial balance as a cost-centre by column matrix."""
    return an.worksheet_matrix(_data(spark, folder).costs_a000)


def overhead_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Cost allocation with overhead centres as columns."""
    return an.overhead_matrix(_data(spark, folder).costs_b100)


def margin_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Operating margin of all hospitals together per fiscal year."""
    return an.margin_trend(_data(spark, folder).income_statement_wide)


def common_size_statement(spark: SparkSession, folder: str) -> DataFrame:
    """Income-statement lines as percentages of total patient revenue."""
    return an.common_size_statement(_data(spark, folder).latest_cells_of(["G300000"]))


def revenue_cagr(spark: SparkSession, folder: str) -> DataFrame:
    """Compound annual revenue growth between 2019 and 2023."""
    return an.revenue_cagr(_data(spark, folder).financials)


def period_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Pandemic-era fiscal years marked in the income statement."""
    return an.period_flags(_data(spark, folder).income_statement_wide)


def format_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Income-statement amounts formatted in millions and compact form."""
    return an.format_amounts(_data(spark, folder).latest_cells_of(["G300000"]))


def clean_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Code-name labels with prefixes removed and subtotal lines flagged."""
    return an.clean_labels(_data(spark, folder).code_names)


# scorecards
def performance_priority(spark: SparkSession, folder: str) -> DataFrame:
    """Gap to the peer median and urgency of every hospital KPI."""
    return sc.performance_priority(_data(spark, folder).best_benchmarks)


def performance_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Direction of each KPI over the provider's two latest years."""
    return _data(spark, folder).trends


def kpi_series(spark: SparkSession, folder: str) -> DataFrame:
    """Last five yearly values of each KPI per hospital as an ordered series."""
    return sc.kpi_series(_data(spark, folder).extended_kpis)


def kpi_history(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly history of the operating margin for every hospital, oldest first."""
    return sc.kpi_history(_data(spark, folder).extended_kpis)


def hospital_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Latest-year KPIs of every hospital side by side."""
    return sc.hospital_comparison(_data(spark, folder).extended_kpis)


def hospital_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Ranked scorecard of the six strategic KPIs of every hospital's latest year."""
    d = _data(spark, folder)
    return sc.hospital_scorecard(d.strategic_values, d.metadata, d.strategic_benchmarks)


def recheck_ratios(spark: SparkSession, folder: str) -> DataFrame:
    """Stored ratios compared with a recomputation from their parts."""
    d = _data(spark, folder)
    return sc.recheck_ratios(d.kpis, d.financials)


def provider_options(spark: SparkSession, folder: str) -> DataFrame:
    """Provider pick-list with type, state and years reported."""
    d = _data(spark, folder)
    return sc.provider_options(cl.governed_provider_years(d.report_cells, d.cost_reports))


# expenses and utilisation
def load_expense_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Trial-balance expense columns tagged with their expense category."""
    return ex.load_expense_detail(_data(spark, folder).latest_cells_of(["A000000"]))


def expense_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Final adjusted expenses of every hospital year by category, largest first."""
    return ex.expense_by_category(load_expense_detail(spark, folder))


def utilization_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Census, occupancy, length of stay and revenue and cost per day and discharge."""
    return ex.utilization_kpis(_data(spark, folder).latest_cells_of(ex.UTILIZATION_WORKSHEETS))


# outlook
def benchmark_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Each hospital's latest KPIs beside the benchmarks of its four peer groups."""
    d = _data(spark, folder)
    return ol.benchmark_levels(d.extended_kpis, d.metadata, d.benchmarks)


def kpi_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """KPIs that slipped into a worse peer quartile since the previous reported year."""
    return ol.kpi_alerts(_data(spark, folder).quartiles)


def kpi_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Every hospital KPI projected one year ahead from its recent values."""
    return ol.kpi_forecast(_data(spark, folder).extended_kpis)


# statement books
def statement_book(spark: SparkSession, folder: str) -> DataFrame:
    """All statements with one row per cell and one column per fiscal year.

    The cost allocation is laid out apart from the others, so that both are
    summed in the tasks that resolved their cells.
    """
    d = _data(spark, folder)
    others = {"revenue": st.PATIENT_REVENUE, "income": st.REVENUE_EXPENSES, "fund_balance": st.FUND_BALANCE_CHANGES, "costs": st.COSTS_A000}
    books = [bk.statement_book(d.statement_lines(part, all_years=True)) for part in (others, {"cost_allocation": st.COSTS_B100})]
    return books[0].unionByName(books[1])


def statement_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, fund-balance and cost totals by up to three label levels."""
    d = _data(spark, folder)
    return bk.statement_totals(d.statement_lines({name: worksheet for name, (worksheet, _) in bk.TOTALLED.items()}), d.code_names)


def labelled_worksheets(spark: SparkSession, folder: str) -> DataFrame:
    """Every worksheet rolled to parent lines, with readable row and column labels."""
    d = _data(spark, folder)
    return bk.labelled_worksheets(cl.rolled_latest_cells(d.report_cells, d.cost_reports), d.code_names)


# valuation
def _accounts(spark: SparkSession, folder: str) -> DataFrame:
    return va.valuation_accounts(_data(spark, folder).latest_cells_of(va.VALUATION_WORKSHEETS))


def balance_sheet_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Named balance-sheet lines totalled over all funds, with net amounts."""
    return va.balance_sheet_wide(_data(spark, folder).latest_cells_of(["G000000"]))


def income_statement_ebitda(spark: SparkSession, folder: str) -> DataFrame:
    """Wide income statement with depreciation, interest, EBITDA and margins."""
    return va.income_statement_ebitda(_data(spark, folder).latest_cells_of(["G300000", "A700001", "A000000"]))


def derived_cash_flow(spark: SparkSession, folder: str) -> DataFrame:
    """Operating, investing and financing cash flows from consecutive balance sheets and income."""
    return va.derived_cash_flow(_accounts(spark, folder))


def valuation_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Margins, returns, liquidity, leverage, turnover and growth for valuation."""
    return va.valuation_metrics(_accounts(spark, folder))


def valuation_screen(spark: SparkSession, folder: str) -> DataFrame:
    """Profitable hospital years of good quality, with an estimated value."""
    return va.valuation_screen(valuation_metrics(spark, folder))


def valuation_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    """Every hospital's income, EBITDA and value under a grid of changes."""
    return va.valuation_sensitivity(_accounts(spark, folder))


def value_range(spark: SparkSession, folder: str) -> DataFrame:
    """Low and high value of every hospital year by size and result."""
    beds = _data(spark, folder).directory.select("provider_ccn", "beds")
    return va.value_range(_accounts(spark, folder), beds)


def cash_check(spark: SparkSession, folder: str) -> DataFrame:
    """Derived cash movement reconciled with the balance-sheet cash change."""
    return va.cash_check(_data(spark, folder).latest_cells_of(["G000000", "G300000"]))


def ratio_range_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Valuation ratios outside plausible ranges."""
    return va.ratio_range_flags(valuation_metrics(spark, folder))


# KPI hierarchy
def _term_inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame, int]:
    """Governed report and settlement cells of the worksheets that KPI terms name, the terms, all provider-years with cells, and the number of reports."""
    d = _data(spark, folder)
    settlement = spark.read.parquet(f"{folder}/settlement_cells.parquet")
    feed = d.report_cells.unionByName(settlement.select(*d.report_cells.columns))
    terms = spark.read.parquet(f"{folder}/kpi_terms.parquet")
    sheets = [row["worksheet"] for row in terms.select("worksheet").distinct().collect()]
    return cl.latest_cells(feed, d.cost_reports, sheets), terms, cl.governed_provider_years(feed, d.cost_reports), d.cost_reports.count()


def kpi_tree_values(spark: SparkSession, folder: str) -> DataFrame:
    """Value of every KPI in the term table for every provider-year, from report and settlement cells together."""
    return kt.values_from_terms(*_term_inputs(spark, folder))


def explain_missing_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Why each KPI without a value has none, and which worksheets the hospital would have to file."""
    return kt.explain_missing_kpis(*_term_inputs(spark, folder))


def search_kpi_catalogue(spark: SparkSession, folder: str, **wanted) -> DataFrame:
    """KPIs by category, tag and level; ids that the catalogue lacks are named (see ``registry.search_catalogue``)."""
    return rg.search_catalogue(rg.kpi_catalogue(spark, spark.read.parquet(f"{folder}/kpi_terms.parquet")), **wanted)


def net_revenue_from_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Net patient revenue rebuilt from gross revenue and allowances, with its difference from the reported figure."""
    return kt.net_revenue_from_parts(_data(spark, folder).latest_cells_of(["G300000"]))


def kpi_hierarchy_paths(spark: SparkSession, folder: str) -> DataFrame:
    """KPI hierarchies flattened: parent, children, lineage, descendants."""
    return rg.hierarchy_paths(rg.hierarchies(spark), rg.kpi_metadata(spark), kpi_tree_values(spark, folder))


def versus_target(spark: SparkSession, folder: str) -> DataFrame:
    """KPI values against their target ranges."""
    return rg.versus_target(kpi_tree_values(spark, folder), rg.kpi_metadata(spark))


def kpi_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Child KPIs of each KPI with their values and recent series."""
    return rg.kpi_drivers(kpi_tree_values(spark, folder), rg.hierarchies(spark))


# exports
def export_hospital_reports(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Export the seven reports of every hospital and year to ``path`` and list what was written.

    Replaces an earlier export there; see ``plans.exports`` for its layout. The
    lines are stored as one table first, so that they are computed once and the
    list needn't open every exported file again.
    """
    d = _data(spark, folder)
    lines = _stored(spark, "report_lines", xp.report_lines(d.statement_lines(xp.STATEMENT_REPORTS), d.extended_kpis), None)
    export = StoredTable(spark, path or _run_path(spark, "hospital_reports"))
    export.write(lines, xp.FOLDERS, xp.LINE_ORDER, rows=lines.count())
    return xp.manifest(lines)


# raw extracts
def extract_report(spark: SparkSession, folder: str, report_id: int = 99000001,
                   worksheet: str = "A000000") -> DataFrame:
    """All raw cells of one report and worksheet, as delivered (repeats included)."""
    cells = _data(spark, folder).report_cells
    return cells.filter((F.col("report_id") == report_id) & (F.col("worksheet") == worksheet))


# published datasets
WORKSHEET_TABLE_COLUMNS = [
    "state_code", "fiscal_year", "provider_ccn", "fy_begin_date", "fy_end_date", "worksheet", "line_code",
    "col_code", "report_name", "line_name", "column_name", "cell_value",
]


def _run_path(spark: SparkSession, name: str) -> str:
    import uuid

    return scratch_path(spark, f"{name}-{uuid.uuid4().hex}")


def build_worksheet_tables(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Publish every governed cell as one dataset partitioned by state and fiscal year, one file per partition.

    Writes to ``out_path`` (default: a new folder under the shared
    checkpoint folder) and returns the published rows read back.
    """
    d = _data(spark, folder)
    table = st.build_worksheet_tables(d.report_cells, d.cost_reports, d.code_names)
    path = out_path or _run_path(spark, "worksheet_tables")
    write_long(table, path, ["state_code", "fiscal_year"], files_per_partition=1)
    schema = table.schema
    return spark.read.schema(schema).parquet(path).select(*WORKSHEET_TABLE_COLUMNS)


def reload_fiscal_years(spark: SparkSession, folder: str, years=(2023, 2024),
                        table_path: str | None = None) -> DataFrame:
    """Rewrite the balance-sheet partitions of the chosen fiscal years; other years stay untouched.

    Without ``table_path`` a full load is written first to a new folder
    under the shared checkpoint folder, as the table a reload starts from.
    Returns the whole table after the reload.
    """
    d = _data(spark, folder)
    bs = d.balance_sheet
    path = table_path
    if path is None:
        path = _run_path(spark, "balance_sheet")
        write_long(bs, path, ["fiscal_year", "state_code"])
    replace_years(bs, path, years)
    return spark.read.schema(bs.schema).parquet(path).select(*bs.columns)


def parse_account_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Composed account names of the statements split into parts and flags."""
    d = _data(spark, folder)
    cells = d.report_cells.filter(F.col("worksheet").isin([st.BALANCE_SHEET, st.PATIENT_REVENUE, st.COSTS_A000])).count()
    return ac.parse_account_labels(d.balance_sheet, d.patient_revenue, d.costs_a000, cells)


def income_statement_long(spark: SparkSession, folder: str) -> DataFrame:
    """Income-statement cells with line names, sections and a flag for totals."""
    d = _data(spark, folder)
    return st.income_statement_long(d.latest_cells_of([st.REVENUE_EXPENSES]), d.code_names)


def publish_statements(spark: SparkSession, folder: str, out_root: str) -> DataFrame:
    """Store every statement table under ``out_root/<table>`` and return their inventory (rows, hospitals, year span)."""
    feeds = _data(spark, folder)
    frames = {name: load_statement(feeds, name, f"{out_root}/{name}").table for name in STATEMENTS}
    frames["load_income_statement_wide"] = load_income_statement_wide(spark, folder, f"{out_root}/load_income_statement_wide")
    return qa.table_inventory(frames)
