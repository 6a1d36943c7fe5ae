"""Long statement tables built from governed cells.

Each loader returns one long table per worksheet: provider, state, fiscal
year, the report the value came from, codes, labels and value. Unrolled
statements (balance sheet, fund-balance changes) keep the cell codes as
filed; rolled ones (patient revenue, revenue and expenses, expense trial
balance, cost allocation) sum sub-lines into their parent line within each
filing before choosing the governing filing.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlens.functions.labels import is_subtotal, strip_prefix
from costlens.operators.dimensions import attach_labels, unique_labels
from costlens.plans.cells import latest_cells, ranked_reports, rolled_latest_cells

BALANCE_SHEET = "G000000"
FUND_BALANCE_CHANGES = "G100000"
PATIENT_REVENUE = "G200000"
REVENUE_EXPENSES = "G300000"
COSTS_A000 = "A000000"
COSTS_B100 = "B000001"

STATEMENT_ID = ["provider_ccn", "state_code", "fiscal_year", "report_id", "line_code", "col_code"]
LEVEL_LABELS = ["line_name", "level1", "level2", "level3", "acc_name"]


def _leveled(cells: DataFrame, code_names: DataFrame) -> DataFrame:
    labelled = attach_labels(cells, unique_labels(code_names), columns=LEVEL_LABELS)
    return labelled.select(*STATEMENT_ID, *LEVEL_LABELS, "cell_value")


def load_balance_sheet(report_cells: DataFrame, cost_reports: DataFrame, code_names: DataFrame) -> DataFrame:
    """Long balance sheet: governed G000000 cells, zeros dropped, with account labels."""
    cells = latest_cells(report_cells, cost_reports, [BALANCE_SHEET]).filter(F.col("cell_value") != 0)
    return _leveled(cells, code_names)


def load_fund_balance_changes(report_cells: DataFrame, cost_reports: DataFrame, code_names: DataFrame) -> DataFrame:
    """Long fund-balance changes: governed G100000 cells, zeros kept, with labels."""
    cells = latest_cells(report_cells, cost_reports, [FUND_BALANCE_CHANGES])
    return _leveled(cells, code_names)


def _named(cells: DataFrame, code_names: DataFrame, prefix: str | None, carry=()) -> DataFrame:
    labelled = attach_labels(cells, unique_labels(code_names), columns=["line_name", "column_name"])

    def clean(c):
        t = F.trim(F.col(c))
        return F.trim(strip_prefix(t, [prefix])) if prefix else t

    return labelled.select(
        *STATEMENT_ID,
        clean("line_name").alias("line_name"),
        clean("column_name").alias("column_name"),
        "cell_value",
        *carry,
    )


def load_patient_revenue(report_cells: DataFrame, cost_reports: DataFrame, code_names: DataFrame) -> DataFrame:
    """Long patient revenue (G200000): rolled to parent lines, zero sums dropped, 'PatRev ' removed."""
    cells = rolled_latest_cells(report_cells, cost_reports, [PATIENT_REVENUE]).filter(F.col("cell_value") != 0)
    return _named(cells, code_names, "PatRev ")


def load_revenue_expenses(report_cells: DataFrame, cost_reports: DataFrame, code_names: DataFrame) -> DataFrame:
    """Long revenue and expenses (G300000): rolled, zero sums dropped, 'Rev&Exp ' removed."""
    cells = rolled_latest_cells(report_cells, cost_reports, [REVENUE_EXPENSES]).filter(F.col("cell_value") != 0)
    return _named(cells, code_names, "Rev&Exp ")


def load_costs_a000(report_cells: DataFrame, cost_reports: DataFrame, code_names: DataFrame) -> DataFrame:
    """Long expense trial balance (A000000): rolled to parent cost centres, zeros kept.

    All columns of a cost centre lie in one task, so a matrix of them needs no shuffle.
    """
    cells = rolled_latest_cells(report_cells, cost_reports, [COSTS_A000], whole_lines=True)
    return _named(cells, code_names, None)


# Cost-allocation columns summed into the computed subtotal column 02400.
SUBTOTAL_COLUMNS = ["00000"] + [f"{c:05d}" for c in range(100, 2400, 100)]
SUBTOTAL_COLUMN = "02400"
EXTRA_COLUMN = "02500"
TOTAL_COLUMN = "02600"


def load_costs_b100(report_cells: DataFrame, cost_reports: DataFrame, code_names: DataFrame, all_years: bool = False) -> DataFrame:
    """Long cost allocation (B000001), rolled, with computed subtotal and total columns.

    Per provider, year and line: 02400 = sum of columns 00000..02300 and
    02600 = computed 02400 + 02500 (missing counts as 0). Computed rows of 0
    are dropped; a reported 02400 or 02600 wins over the computed one. A
    computed row carries the report of the best-ranked filing among the rows
    it sums. A line has a few dozen columns, so its cells are gathered, the
    computed ones are added and all are laid out again in one pass. With
    ``all_years`` all years of a line stay in one task.
    """
    rolled = rolled_latest_cells(report_cells, cost_reports, [COSTS_B100], whole_lines=True, all_years=all_years)
    named = _named(rolled, code_names, None, carry=["report_status", "process_date"])
    line_key = ["provider_ccn", "state_code", "fiscal_year", "line_code"]
    col, v = F.col("col_code"), F.col("cell_value")
    in_sub = col.isin(SUBTOTAL_COLUMNS)
    best = F.struct(
        F.coalesce(F.col("report_status"), F.lit(-1)),
        F.coalesce(F.col("process_date"), F.lit("0001-01-01").cast("date")),
        F.col("report_id"),
    )
    cell = lambda report, code, line_name, column_name, value, computed: F.struct(
        report.alias("report_id"), code.alias("col_code"), line_name.alias("line_name"), column_name.alias("column_name"),
        value.alias("cell_value"), F.lit(computed).alias("is_computed"))
    lines = named.groupBy(*line_key).agg(
        F.collect_list(cell(F.col("report_id"), col, F.col("line_name"), F.col("column_name"), v, False)).alias("reported"),
        F.coalesce(F.sum(F.when(in_sub, v)), F.lit(0.0)).alias("subtotal"),
        F.coalesce(F.sum(F.when(col == EXTRA_COLUMN, v)), F.lit(0.0)).alias("extra"),
        F.max(F.when(in_sub | (col == EXTRA_COLUMN), best)).alias("best"),
        F.max(col == SUBTOTAL_COLUMN).alias("has_subtotal"),
        F.max(col == TOTAL_COLUMN).alias("has_total"),
        F.min("line_name").alias("line_name"),
    )

    def computed(code, name, value, reported):
        made = cell(F.col("best")["report_id"], F.lit(code), F.col("line_name"), F.lit(name), value, True)
        return F.when(F.col("best").isNotNull() & ~F.col(reported) & (value != 0), made)

    subtotal = computed(SUBTOTAL_COLUMN, "Subtotal", F.col("subtotal"), "has_subtotal")
    total = computed(TOTAL_COLUMN, "Total", F.col("subtotal") + F.col("extra"), "has_total")
    cells = F.concat("reported", F.array_compact(F.array(subtotal, total)))
    return lines.select(*line_key, F.explode(cells).alias("c")).select(
        "provider_ccn", "state_code", "fiscal_year", "c.report_id", "line_code", "c.col_code", "c.line_name", "c.column_name", "c.cell_value", "c.is_computed")


# Worksheets whose codes stay as filed, and those whose zeros are kept, as in the loads above.
UTILIZATION = "S300001"
AS_FILED = [BALANCE_SHEET, FUND_BALANCE_CHANGES, UTILIZATION]
ZEROS_KEPT = [FUND_BALANCE_CHANGES, COSTS_A000, UTILIZATION]


def stacked_statements(
    report_cells: DataFrame, cost_reports: DataFrame, code_names: DataFrame, statements: Mapping[str, str], all_years: bool = False
) -> DataFrame:
    """The lines of several ``statements`` (name and worksheet) in one table, equal to those of their own loads.

    One pass over the cells serves all of them, but for the cost allocation,
    whose computed columns need a pass of their own. With ``all_years`` all years
    of a cell stay in one task, in each of the two.
    """
    columns = ["provider_ccn", "fiscal_year", "statement", "line_code", "col_code", "line_name", "cell_value"]
    plain = {worksheet: name for name, worksheet in statements.items() if worksheet != COSTS_B100}
    tables = []
    if plain:
        cells = rolled_latest_cells(report_cells, cost_reports, list(plain), as_filed=AS_FILED, all_years=all_years)
        kept = cells.filter(F.col("worksheet").isin(ZEROS_KEPT) | (F.col("cell_value") != 0))
        labelled = attach_labels(kept, unique_labels(code_names), columns=["line_name"])
        name = F.when(F.col("worksheet") == PATIENT_REVENUE, F.trim(strip_prefix("line_name", ["PatRev "]))).when(
            F.col("worksheet") == REVENUE_EXPENSES, F.trim(strip_prefix("line_name", ["Rev&Exp "]))).otherwise(F.col("line_name"))
        statement = F.create_map(*[F.lit(text) for pair in plain.items() for text in pair])[F.col("worksheet")]
        tables.append(labelled.withColumns({"statement": statement, "line_name": name}).select(*columns))
    for allocation in [name for name, worksheet in statements.items() if worksheet == COSTS_B100]:
        costs = load_costs_b100(report_cells, cost_reports, code_names, all_years)
        tables.append(costs.withColumn("statement", F.lit(allocation)).select(*columns))
    return reduce(DataFrame.unionByName, tables)


def load_income_statement_wide(report_cells: DataFrame, cost_reports: DataFrame) -> DataFrame:
    """One income-statement row per provider-year from G300000 column 00100, with margins."""
    lines = {
        "total_patient_revenue": "00100",
        "contractual_allowances": "00200",
        "net_patient_revenue": "00300",
        "operating_expenses": "00400",
        "operating_income": "00500",
        "other_income": "02500",
        "net_income": "02900",
    }
    cells = latest_cells(report_cells, cost_reports, [REVENUE_EXPENSES]).filter(F.col("col_code") == "00100")
    wide = cells.groupBy("provider_ccn", "state_code", "fiscal_year").agg(*[
        F.max(F.when(F.col("line_code") == code, F.col("cell_value"))).alias(name)
        for name, code in lines.items()
    ])
    npr = F.col("net_patient_revenue")
    ok = npr.isNotNull() & (npr != 0)
    return wide.select(
        "provider_ccn", "state_code", "fiscal_year", *lines.keys(),
        F.when(ok, F.col("operating_income") / npr * 100.0).alias("operating_margin"),
        F.when(ok, F.col("net_income") / npr * 100.0).alias("net_margin"),
    )


def build_worksheet_tables(report_cells: DataFrame, cost_reports: DataFrame, code_names: DataFrame) -> DataFrame:
    """Every governed cell of every worksheet with the governing report's period dates and labels."""
    cells = latest_cells(report_cells, cost_reports)
    periods = ranked_reports(cost_reports).filter(F.col("filing_rank") == 1).select(
        "provider_ccn", "fiscal_year", "fy_begin_date", "fy_end_date")
    labelled = attach_labels(
        cells.join(periods, ["provider_ccn", "fiscal_year"], "left"),
        unique_labels(code_names),
        columns=["report_name", "line_name", "column_name"],
    )
    return labelled.select(
        "state_code", "fiscal_year", "provider_ccn", "fy_begin_date", "fy_end_date",
        "worksheet", "line_code", "col_code", "report_name", "line_name", "column_name", "cell_value",
    )


# Sections of the revenue-and-expenses statement, each with its last line.
INCOME_SECTIONS = [
    ("00300", "Patient revenue"), ("00400", "Operating expenses"), ("00500", "Operating income"), ("02500", "Other income"),
    ("02600", "Total income"), ("02800", "Other expenses"), ("02900", "Net income"),
]


def income_statement_long(cells: DataFrame, code_names: DataFrame) -> DataFrame:
    """Governed income-statement cells with their line name, section and whether the line is a total.

    Names come from the code labels; lines after the last section are 'Other'.
    """
    sheet = cells.filter((F.col("worksheet") == REVENUE_EXPENSES) & (F.col("col_code") == "00100"))
    section = F.coalesce(*[F.when(F.col("line_code") <= last, name) for last, name in INCOME_SECTIONS], F.lit("Other"))
    return _named(sheet, code_names, "Rev&Exp ").select(
        "provider_ccn", "state_code", "fiscal_year", "report_id", "line_code", "line_name", section.alias("section"),
        is_subtotal("line_name").alias("is_subtotal"), "cell_value")
