"""Loads of the statement tables: build, store partitioned by fiscal year and state, and count on the way."""

from __future__ import annotations

import logging
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from costlens.functions.codes import code_is_valid
from costlens.model import CostReportData
from costlens.plans import statements as st
from costlens.sinks.versions import StoredTable

log = logging.getLogger(__name__)

PARTITIONS = ["fiscal_year", "state_code"]

#: Loaded tables with their worksheet and plan.
STATEMENTS = {
    "load_balance_sheet": (st.BALANCE_SHEET, st.load_balance_sheet),
    "load_fund_balance_changes": (st.FUND_BALANCE_CHANGES, st.load_fund_balance_changes),
    "load_patient_revenue": (st.PATIENT_REVENUE, st.load_patient_revenue),
    "load_revenue_expenses": (st.REVENUE_EXPENSES, st.load_revenue_expenses),
    "load_costs_a000": (st.COSTS_A000, st.load_costs_a000),
    "load_costs_b100": (st.COSTS_B100, st.load_costs_b100),
}


class Load(NamedTuple):
    """A stored table and what was counted while it was written.

    ``bad_codes`` of the worksheet's ``cells`` were dropped for a code that is
    no number; ``unlabelled`` of the ``rows`` have no line name.
    """

    table: DataFrame
    cells: int
    bad_codes: int
    rows: int
    unlabelled: int


def _observed(counts: Observation) -> dict[str, int]:
    """Observed counts; none where Spark knew beforehand that there are no rows and skipped the counting."""
    try:
        return counts.get
    except Py4JJavaError:
        return {}


def load_statement(feeds: CostReportData, name: str, path: str) -> Load:
    """Build one statement table, replace the one stored at ``path`` and report the counts.

    The cells are counted first, and the table is built in as many tasks as they
    need; its rows are counted in the pass that writes them.
    """
    worksheet, plan = STATEMENTS[name]
    written = Observation()
    good = F.coalesce(code_is_valid("line_code") & code_is_valid("col_code"), F.lit(False))
    every = F.count(F.lit(1))
    cells = feeds.report_cells.filter(F.col("worksheet") == worksheet)
    seen = cells.agg(every.alias("cells"), F.count_if(~good).alias("bad_codes")).first().asDict()
    table = plan(cells, feeds.cost_reports, feeds.code_names).observe(written, every.alias("rows"), F.count_if(F.col("line_name").isNull()).alias("unlabelled"))
    stored = StoredTable(feeds.spark, path).replace(table, PARTITIONS, rows=seen["cells"])
    counts = dict.fromkeys(Load._fields[1:], 0) | seen | _observed(written)
    log.info("%s: %s", name, counts)
    return Load(stored, **counts)
