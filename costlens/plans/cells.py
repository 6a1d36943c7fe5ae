"""From raw feeds to governed cells.

``report_headers`` normalises the report header feed; ``normalized_cells``
attaches provider, state and fiscal year to every valid numeric cell;
``latest_cells`` keeps, per provider-year and cell code, the value of the
governing filing; ``rolled_latest_cells`` does the same after rolling
sub-lines into their parent lines within each report.

Plan shape: the report header is small next to the cells (one row per filing
against hundreds of cells per filing). It is ranked once with a window over
provider-year, then joined to the cells on report_id; adaptive execution
broadcasts it when its measured size is small and otherwise runs a shuffled
join whose skewed partitions (one multi-campus report can hold a large share
of all cells) are split. The cells are then hash-partitioned once on the
provider-year cell key, and both the per-report de-duplication and the
latest-filing choice run inside those partitions without another shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlens.functions.codes import (
    code_is_valid,
    fiscal_year_of,
    normalize_ccn,
    pad_code,
    parse_date,
    roll_code,
    state_of_ccn,
)
from costlens.operators.filings import rank_filings, resolve_latest

CELL_KEY = ["provider_ccn", "fiscal_year", "worksheet", "line_code", "col_code"]
CELL_COLUMNS = [
    "report_id", "provider_ccn", "state_code", "fiscal_year", "worksheet",
    "line_code", "col_code", "cell_value", "report_status", "process_date",
]
# Attributes of the filing a cell came from; constant within (provider-year, filing rank).
REPORT_ATTRS = ["report_id", "report_status", "process_date"]
#: Cells of the feed for each task that resolves them, so that a task's memory doesn't grow with the feed.
CELLS_PER_TASK = 500_000


def report_headers(cost_reports: DataFrame) -> DataFrame:
    """Normalised report header, one row per report.

    provider_ccn is trimmed and zero-padded to six; state_code is its first
    two characters; fiscal_year is the year of fy_end (null when fy_end does
    not parse); dates are parsed from MM/dd/yyyy text, null when invalid.
    """
    ccn = normalize_ccn("provider_ccn")
    return cost_reports.select(
        "report_id",
        ccn.alias("provider_ccn"),
        state_of_ccn(ccn).alias("state_code"),
        fiscal_year_of("fy_end").alias("fiscal_year"),
        "report_status",
        parse_date("process_date").alias("process_date"),
        "npi",
        "control_type",
        "geographic_code",
        parse_date("fy_begin").alias("fy_begin_date"),
        parse_date("fy_end").alias("fy_end_date"),
    )


def ranked_reports(cost_reports: DataFrame) -> DataFrame:
    """Reports with a parsable fiscal year, ranked within their provider-year."""
    headers = report_headers(cost_reports).filter(F.col("fiscal_year").isNotNull())
    return rank_filings(headers)


def latest_report(cost_reports: DataFrame) -> DataFrame:
    """Governing report of every provider and fiscal year, with the number of filings."""
    return (
        ranked_reports(cost_reports)
        .filter(F.col("filing_rank") == 1)
        .select(
            "provider_ccn",
            "fiscal_year",
            "report_id",
            "report_status",
            "process_date",
            F.col("filings").cast("bigint").alias("filings"),
        )
    )


def valid_cells(report_cells: DataFrame, worksheets: Sequence[str] | None = None) -> DataFrame:
    """Cells with a worksheet, a value and numeric codes; codes padded to five."""
    cells = report_cells
    if worksheets is not None:
        cells = cells.filter(F.col("worksheet").isin(list(worksheets)))
    return cells.filter(
        F.col("worksheet").isNotNull()
        & F.col("cell_value").isNotNull()
        & code_is_valid("line_code")
        & code_is_valid("col_code")
    ).select(
        "report_id",
        "worksheet",
        pad_code("line_code").alias("line_code"),
        pad_code("col_code").alias("col_code"),
        "cell_value",
    )


def quarantined_cells(report_cells: DataFrame, cost_reports: DataFrame) -> DataFrame:
    """Cells dropped by normalisation, each with the first reason that applies.

    Reasons, in order: 'bad code', 'null worksheet', 'null value',
    'missing header' (no report row), 'bad fiscal year' (fy_end does not parse).
    """
    headers = report_headers(cost_reports).select("report_id", "fiscal_year").withColumn("__h", F.lit(True))
    joined = report_cells.join(headers, "report_id", "left")
    reason = (
        F.when(~(code_is_valid("line_code") & code_is_valid("col_code")) | F.col("line_code").isNull()
               | F.col("col_code").isNull(), "bad code")
        .when(F.col("worksheet").isNull(), "null worksheet")
        .when(F.col("cell_value").isNull(), "null value")
        .when(F.col("__h").isNull(), "missing header")
        .when(F.col("fiscal_year").isNull(), "bad fiscal year")
    )
    return (
        joined.withColumn("reason", reason)
        .filter(F.col("reason").isNotNull())
        .select("report_id", "worksheet", "line_code", "col_code", "cell_value", "reason")
    )


def in_tasks(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """``df``, which has at most ``rows`` rows, brought together by ``keys`` in tasks of a bounded size.

    Cells compress so well that the bytes of a shuffle say little about the
    memory they need, so the tasks are counted by rows. Where that makes no more
    tasks than there are cores, their number is left to adaptive execution.
    """
    tasks = -(-rows // CELLS_PER_TASK)
    return df.repartition(tasks, *keys) if tasks > df.sparkSession.sparkContext.defaultParallelism else df.repartition(*keys)


def deal(cells: DataFrame, report_cells: DataFrame, worksheets: Sequence[str] | None, keys: Sequence[str]) -> DataFrame:
    """``cells``, which come from ``report_cells``, brought together by ``keys``, see ``in_tasks``."""
    read = report_cells if worksheets is None else report_cells.filter(F.col("worksheet").isin(list(worksheets)))
    return in_tasks(cells, read.count(), *keys)


def _filed(report_cells: DataFrame, cost_reports: DataFrame, worksheets) -> DataFrame:
    reports = ranked_reports(cost_reports).select(
        "report_id", "provider_ccn", "state_code", "fiscal_year",
        "report_status", "process_date", "filing_rank",
    )
    return valid_cells(report_cells, worksheets).join(reports, "report_id")


def _per_filing(df: DataFrame, value) -> DataFrame:
    """Aggregate to one row per (cell key, filing) with the filing's attributes.

    The filing rank identifies the report within its provider-year, so the
    report attributes are constant in each group and carried as fixed-width
    ``max`` aggregates instead of widening the grouping key.
    """
    return df.groupBy(*CELL_KEY, "filing_rank").agg(
        value.alias("cell_value"), *[F.max(c).alias(c) for c in REPORT_ATTRS])


def filed_cells(
    report_cells: DataFrame,
    cost_reports: DataFrame,
    worksheets: Sequence[str] | None = None,
    together: Sequence[str] = CELL_KEY,
) -> DataFrame:
    """One row per (filing, cell code): repeated cells count once, largest value kept.

    Hash-partitioned on the provider-year cell key, or on those columns of it that
    ``together`` names, so that resolving the latest filing needs no further shuffle.
    """
    joined = _filed(report_cells, cost_reports, worksheets)
    return _per_filing(deal(joined, report_cells, worksheets, together), F.max("cell_value"))


def _with_state(df: DataFrame) -> DataFrame:
    return df.withColumn("state_code", state_of_ccn("provider_ccn"))


def normalized_cells(
    report_cells: DataFrame,
    cost_reports: DataFrame,
    worksheets: Sequence[str] | None = None,
) -> DataFrame:
    """Every valid cell with its provider, state, fiscal year, status and process date.

    Cells are dealt out by report and code, so one report with a large share of
    all cells is spread over many tasks.
    """
    joined = deal(_filed(report_cells, cost_reports, worksheets), report_cells, worksheets, ["report_id", "worksheet", "line_code", "col_code"])
    return (
        joined.groupBy("report_id", "worksheet", "line_code", "col_code",
                       "provider_ccn", "state_code", "fiscal_year", "report_status", "process_date")
        .agg(F.max("cell_value").alias("cell_value"))
        .select(*CELL_COLUMNS)
    )


def latest_cells(
    report_cells: DataFrame,
    cost_reports: DataFrame,
    worksheets: Sequence[str] | None = None,
    together: Sequence[str] = CELL_KEY,
) -> DataFrame:
    """Per provider, fiscal year and cell code, the value of the governing filing.

    Cells that agree in ``together``, a part of the cell key, stay in one task, so
    that a later aggregate over them needs no shuffle.
    """
    filed = filed_cells(report_cells, cost_reports, worksheets, together)
    resolved = resolve_latest(filed, CELL_KEY, ["report_id", "cell_value", "report_status", "process_date"])
    return _with_state(resolved).select(*CELL_COLUMNS)


#: A cell key after sub-lines are rolled into their parent codes.
ROLLED_KEY = ["provider_ccn", "fiscal_year", "worksheet", "parent_line", "parent_col"]


def filed_by_parent(
    report_cells: DataFrame,
    cost_reports: DataFrame,
    worksheets: Sequence[str] | None = None,
    whole_lines: bool = False,
    as_filed: Sequence[str] = (),
    all_years: bool = False,
) -> DataFrame:
    """``filed_cells`` with the codes that each cell rolls into, ``parent_line`` and ``parent_col``.

    Cells are dealt out by the code they roll into, which holds at most a hundred
    lines and columns, so rolling and choosing the filing need no further shuffle.
    See ``rolled_latest_cells`` for the other arguments.
    """
    parent = lambda code: F.when(F.col("worksheet").isin(list(as_filed)), F.col(code)).otherwise(roll_code(code)) if as_filed else roll_code(code)
    parents = {"parent_line": parent("line_code"), "parent_col": parent("col_code")}
    spread = ["provider_ccn", *([] if all_years else ["fiscal_year"]), "parent_line", *([] if whole_lines else ["parent_col"])]
    filed = deal(_filed(report_cells, cost_reports, worksheets).withColumns(parents), report_cells, worksheets, spread)
    return filed.groupBy(*ROLLED_KEY, "line_code", "col_code", "filing_rank").agg(
        F.max("cell_value").alias("cell_value"), *[F.max(c).alias(c) for c in REPORT_ATTRS])


def roll_latest(filed: DataFrame, carry: Sequence[str]) -> DataFrame:
    """Sums per filing and parent code, then the governing filing's, from ``filed_by_parent``."""
    rolled = filed.groupBy(*ROLLED_KEY, "filing_rank").agg(F.sum("cell_value").alias("cell_value"), *[F.max(c).alias(c) for c in REPORT_ATTRS])
    return resolve_latest(rolled, ROLLED_KEY, carry).withColumnsRenamed({"parent_line": "line_code", "parent_col": "col_code"})


def rolled_latest_cells(
    report_cells: DataFrame,
    cost_reports: DataFrame,
    worksheets: Sequence[str] | None = None,
    whole_lines: bool = False,
    as_filed: Sequence[str] = (),
    all_years: bool = False,
) -> DataFrame:
    """Sub-lines rolled into parent codes within each filing, then the governing filing's sum.

    Line and column codes drop their last two digits (``00101`` -> ``00100``)
    and values are summed per filing and rolled key, all after one shuffle. With
    ``whole_lines`` all columns of a line stay together, and with ``all_years``
    all years of a cell, so that later aggregates over them need no shuffle
    either. Worksheets in ``as_filed`` keep their codes, so one pass can serve
    rolled and unrolled statements.
    """
    filed = filed_by_parent(report_cells, cost_reports, worksheets, whole_lines, as_filed, all_years)
    return _with_state(roll_latest(filed, ["report_id", "cell_value", "report_status", "process_date"])).select(*CELL_COLUMNS)


def dropped_code_counts(report_cells: DataFrame, worksheets: Sequence[str] | None = None) -> DataFrame:
    """Per worksheet, how many cells were dropped for a non-numeric line or column code."""
    cells = report_cells if worksheets is None else report_cells.filter(F.col("worksheet").isin(list(worksheets)))
    bad = ~(code_is_valid("line_code") & code_is_valid("col_code"))
    return cells.groupBy("worksheet").agg(F.count(F.when(F.coalesce(bad, F.lit(True)), 1)).alias("dropped_codes"))


def governed_provider_years(report_cells: DataFrame, cost_reports: DataFrame) -> DataFrame:
    """Provider-years that have at least one governed cell.

    Resolution never removes a key, so these are the provider-years of valid
    cells with a header. The reports with valid cells are found first, which is
    combined on the map side, so no cell is joined or shuffled.
    """
    filled = valid_cells(report_cells).select("report_id").distinct()
    return ranked_reports(cost_reports).join(filled, "report_id", "left_semi").select("provider_ccn", "fiscal_year").distinct()


def governed_keys(report_cells: DataFrame, cost_reports: DataFrame, keys: Sequence[str],
                  worksheets: Sequence[str] | None = None) -> DataFrame:
    """Distinct values of ``keys`` (provider-year level or coarser) over governed cells, without resolving them."""
    return _filed(report_cells, cost_reports, worksheets).select(*keys).distinct()
