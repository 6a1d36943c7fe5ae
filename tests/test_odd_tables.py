"""Queries over the odd tables (nulls, repeated rows, repeated keys) keep one row per key."""

import pytest
from pyspark.sql import functions as F

from costlens import jobs

KEYS = {
    "normalized_cells": ["report_id", "worksheet", "line_code", "col_code"],
    "latest_cells": ["provider_ccn", "fiscal_year", "worksheet", "line_code", "col_code"],
    "latest_report": ["provider_ccn", "fiscal_year"],
    "load_balance_sheet": ["provider_ccn", "fiscal_year", "line_code", "col_code"],
    "load_costs_b100": ["provider_ccn", "fiscal_year", "line_code", "col_code"],
    "load_income_statement_wide": ["provider_ccn", "fiscal_year"],
    "hospital_metadata": ["provider_ccn"],
    "hospital_kpis": ["provider_ccn", "fiscal_year"],
    "extend_kpis": ["provider_ccn", "fiscal_year"],
    "peer_benchmarks": ["kpi_name", "benchmark_level", "state_code", "hospital_type", "fiscal_year"],
    "best_benchmark": ["provider_ccn", "fiscal_year", "kpi_name"],
    "report_identification": ["report_id"],
    "hospital_master": ["provider_ccn"],
    "identifier_history": ["provider_ccn", "fiscal_year", "change_type"],
    "name_changes": ["provider_ccn", "fiscal_year"],
    "merge_provider_file": ["provider_ccn"],
    "provider_coverage": ["provider_ccn"],
    "validate_report_headers": ["report_id"],
    "statement_table": ["provider_ccn", "line_code"],
    "statement_tree": ["provider_ccn", "fiscal_year", "depth", "level2", "level3", "acc_name"],
    "revenue_by_year": ["provider_ccn", "line_name"],
    "performance_trend": ["provider_ccn", "kpi_name"],
    "kpi_series": ["provider_ccn", "kpi_name"],
    "data_availability": ["table_name", "provider_ccn", "fiscal_year"],
    "kpi_tree_values": ["provider_ccn", "fiscal_year", "kpi_name"],
}


@pytest.mark.parametrize("name", sorted(KEYS))
def test_key_is_unique_on_odd_tables(spark, odd, name):
    df = getattr(jobs, name)(spark, odd)
    keys = KEYS[name]
    dup = df.groupBy(*keys).count().filter(F.col("count") > 1)
    assert dup.count() == 0, name


def test_single_pass_counts_equal_loaded_tables(spark, odd):
    from costlens.model import CostReportData
    from costlens.plans import quality as qa

    from .frames import assert_same_rows

    d = CostReportData(spark, odd)
    direct = qa.data_availability(d.loaded_tables(), d.latest_cells).toPandas()
    single = qa.data_availability_from_counts(qa.statement_row_counts(d.report_cells, d.cost_reports)).toPandas()
    assert_same_rows(single[list(direct.columns)], direct, "availability")
    inv = qa.table_inventory(d.loaded_tables()).toPandas()
    inv1 = qa.table_inventory_from_counts(qa.statement_row_counts(d.report_cells, d.cost_reports)).toPandas()
    assert_same_rows(inv1[list(inv.columns)], inv, "inventory")
