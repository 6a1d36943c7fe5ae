"""Resolving amended filings.

A provider files one or more reports per fiscal year (the original plus
amendments). Which value governs a cell is decided by the report alone:
highest report status (null lowest), then latest process date (null lowest),
then largest report id. That order is a property of reports, not cells, so
it is computed once on the report table as an integer ``filing_rank``
(1 = governing report of the provider-year) and carried to cells. Cells are
then resolved with aggregates whose buffers are fixed-width (``min_by`` on
the integer rank), so Spark runs them as hash aggregates and can combine
them on the map side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def filing_order() -> list[Column]:
    """Best filing first: status, then process date, then report id, all descending, nulls last."""
    return [
        F.col("report_status").desc_nulls_last(),
        F.col("process_date").desc_nulls_last(),
        F.col("report_id").desc_nulls_last(),
    ]


def rank_filings(
    reports: DataFrame,
    group: Sequence[str] = ("provider_ccn", "fiscal_year"),
    order: Sequence[Column] | None = None,
) -> DataFrame:
    """Add ``filing_rank`` (1 = governing report) and ``filings`` (reports in the group)."""
    order = filing_order() if order is None else list(order)
    w = Window.partitionBy(*group).orderBy(*order)
    whole = Window.partitionBy(*group)
    return reports.withColumns({
        "filing_rank": F.row_number().over(w),
        "filings": F.count(F.lit(1)).over(whole),
    })


def resolve_latest(
    cells: DataFrame,
    keys: Sequence[str],
    carry: Sequence[str],
    rank_col: str = "filing_rank",
) -> DataFrame:
    """One row per ``keys`` holding the ``carry`` columns of the best-ranked filing.

    The input must hold at most one row per (keys, filing).
    """
    aggs = [F.min_by(F.col(c), F.col(rank_col)).alias(c) for c in carry]
    return cells.groupBy(*keys).agg(*aggs)
