"""Aggregates over resolved cells run where the cells already are, on made-up filings."""

import re

from costlens import jobs
from costlens.plans.accounts import parse_account_labels
from costlens.plans.cells import CELLS_PER_TASK
from costlens.plans.kpi_terms import values_from_terms
from costlens.plans.kpis import kpi_inputs
from costlens.plans.registry import hierarchies, kpi_drivers

from .test_filings import cells_frame, reports_frame

# Report 2 amends report 1; its line 00100 has two sub-lines, one of them delivered twice.
REPORTS = [(1, "010001", 1, "12/31/2020", "03/01/2021"), (2, "010001", 2, "12/31/2020", "03/01/2022")]
CELLS = [(1, "A000000", "00101", "00100", 9.0), (2, "A000000", "00100", "00100", 5.0), (2, "A000000", "00101", "00100", 2.0),
         (2, "A000000", "00101", "00100", 2.0), (2, "A000000", "00102", "00100", 4.0)]


def check_in_place(spark, tmp_path, job, columns, expected):
    cells_frame(spark, CELLS).write.parquet(f"{tmp_path}/report_cells.parquet")
    reports_frame(spark, REPORTS).write.parquet(f"{tmp_path}/cost_reports.parquet")
    labels = "worksheet string, line_code string, col_code string, report_name string, line_name string, column_name string, level1 string, level2 string, level3 string, acc_name string"
    spark.createDataFrame([], labels).write.parquet(f"{tmp_path}/code_names.parquet")
    found = job(spark, str(tmp_path))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"hashpartitioning\(provider_ccn#\d+, fiscal_year#\d+, [a-z_].*ENSURE_REQUIREMENTS", plan), "cells are shuffled again"
    assert [tuple(r) for r in found.select(*columns).collect()] == expected


def test_totals_are_reconciled_without_another_shuffle(spark, tmp_path):
    check_in_place(spark, tmp_path, jobs.reconcile_totals, ["parent_line", "col_code", "detail_sum", "reported", "difference"], [("00100", "00100", 6.0, 5.0, -1.0)])


def test_trial_balance_matrix_needs_no_other_shuffle(spark, tmp_path):
    check_in_place(spark, tmp_path, jobs.worksheet_matrix, ["line_code", "c00100", "c00200"], [("00100", 11.0, None)])


LABELS = "worksheet string, line_code string, col_code string, report_name string, line_name string, column_name string, level1 string, level2 string, level3 string, acc_name string"


def test_statement_book_sums_years_where_their_cells_are_resolved(spark, tmp_path):
    # Made-up costs and cost allocation of one hospital over two years.
    reports = [*REPORTS, (3, "010001", 1, "12/31/2021", "03/01/2022")]
    cells = [*CELLS, (3, "A000000", "00101", "00100", 7.0), (2, "B000001", "00100", "00100", 3.0), (3, "B000001", "00100", "00100", 4.0)]
    cells_frame(spark, cells).write.parquet(f"{tmp_path}/report_cells.parquet")
    reports_frame(spark, reports).write.parquet(f"{tmp_path}/cost_reports.parquet")
    spark.createDataFrame([], LABELS).write.parquet(f"{tmp_path}/code_names.parquet")
    book = jobs.statement_book(spark, str(tmp_path))
    plan = book._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"hashpartitioning\(provider_ccn#\d+, statement#.*ENSURE_REQUIREMENTS", plan), "lines are shuffled again"
    rows = {(r.statement, r.line_code, r.col_code): (r.y2020, r.y2021) for r in book.collect()}
    assert rows == {("costs", "00100", "00100"): (11.0, 7.0), **{("cost_allocation", "00100", c): (3.0, 4.0) for c in ("00100", "02400", "02600")}}


def test_kpi_inputs_roll_cells_without_another_shuffle(spark):
    # Made-up patient revenue whose sub-line rolls into its line.
    cells = cells_frame(spark, [(2, "G200000", "00100", "00100", 5.0), (2, "G200000", "00101", "00100", 2.0), (1, "G200000", "00100", "00100", 9.0)])
    inputs = kpi_inputs(cells, reports_frame(spark, REPORTS), spark.createDataFrame([], LABELS))
    plan = inputs._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"hashpartitioning\(provider_ccn#\d+, fiscal_year#\d+, [a-z_].*ENSURE_REQUIREMENTS", plan), "cells are shuffled again"
    assert [r.total_revenue for r in inputs.collect()] == [7.0]


def test_kpis_of_a_provider_are_computed_in_tasks_of_a_bounded_size(spark):
    # Made-up cells of one hospital and a KPI that is the sum of two lines.
    cells = spark.createDataFrame([("010001", 2020, "G", line, "00100", 2.0) for line in ("00100", "00200")],
                                  "provider_ccn string, fiscal_year int, worksheet string, line_code string, col_code string, cell_value double")
    terms = spark.createDataFrame([("denial_rate", "numerator", "G", "00100", "00200", "00100", 0, 1.0)],
                                  "kpi_name string, side string, worksheet string, line_from string, line_to string, col_code string, year_shift int, factor double")
    values = values_from_terms(cells, terms, cells.select("provider_ccn", "fiscal_year").limit(1), most_years=90 * CELLS_PER_TASK)
    drivers = kpi_drivers(values, hierarchies(spark))
    plan = drivers._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(provider_ccn#\d+, 90\)", plan), "the number of tasks doesn't follow the rows"
    assert not re.search(r"hashpartitioning\(provider_ccn#.*ENSURE_REQUIREMENTS", plan), "KPIs are shuffled again"
    assert [r.child_value for r in drivers.filter("child_kpi = 'denial_rate'").collect()] == [4.0]


def test_providers_of_accounts_are_counted_in_tasks_of_a_bounded_size(spark):
    # Made-up statement rows: two hospitals share an account, one of them in two years.
    labels = "provider_ccn string, level1 string, level2 string, level3 string, acc_name string, line_name string, column_name string"
    row = lambda ccn: (ccn, "General", "Assets", "Current", "Cash", "Cash", "Total")
    rows = spark.createDataFrame([row("010001"), row("010001"), row("010002")], labels)
    accounts = parse_account_labels(rows, rows.limit(0), rows.limit(0), most_rows=90 * CELLS_PER_TASK)
    plan = accounts._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(.*provider_ccn#\d+, 90\)", plan), "the number of tasks doesn't follow the rows"
    assert not re.search(r"hashpartitioning\(.*provider_ccn#.*ENSURE_REQUIREMENTS", plan), "accounts are shuffled again"
    assert [(r.account_name, r.rows, r.providers) for r in accounts.collect()] == [("General__Assets__Current__Cash__", 3, 2)]
