"""What amended filings changed against the report they replaced."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from costlens.plans.cells import ranked_reports, valid_cells

FILING = ["provider_ccn", "fiscal_year", "worksheet", "original_report_id", "governing_report_id"]


def amended_reports(cost_reports: DataFrame) -> DataFrame:
    """Two rows for every provider-year whose governing report is not its first: that report and the original.

    The original was processed earliest; unknown dates count as latest, and the
    smaller report id decides ties.
    """
    year = Window.partitionBy("provider_ccn", "fiscal_year")
    first = F.struct(F.col("process_date").isNull(), F.col("process_date"), F.col("report_id"))
    reports = ranked_reports(cost_reports).select(
        "provider_ccn", "fiscal_year", "report_id", F.min_by("report_id", first).over(year).alias("original_report_id"),
        F.min_by("report_id", "filing_rank").over(year).alias("governing_report_id"))
    pair = F.col("report_id").isin(F.col("original_report_id"), F.col("governing_report_id"))
    return reports.filter((F.col("original_report_id") != F.col("governing_report_id")) & pair)


def amendment_effects(report_cells: DataFrame, cost_reports: DataFrame) -> DataFrame:
    """Cells added, removed, changed and kept by each amendment per worksheet, with the largest restated amount.

    Only cells of the two filings take part. They are dealt out by cell code and
    counted there, so a report with very many cells is spread over many tasks.
    """
    cells = valid_cells(report_cells).join(amended_reports(cost_reports), "report_id")
    value_in = lambda report: F.max(F.when(F.col("report_id") == F.col(report), F.col("cell_value")))
    compared = cells.groupBy(*FILING, "line_code", "col_code").agg(
        value_in("original_report_id").alias("old_value"), value_in("governing_report_id").alias("new_value"))

    old, new = F.col("old_value"), F.col("new_value")
    both = old.isNotNull() & new.isNotNull()
    changed = both & (old != new)
    # The smallest of these is the largest difference, then the smallest codes.
    restated = F.struct((-F.abs(new - old)).alias("size"), "line_code", "col_code", "old_value", "new_value")
    return compared.groupBy(*FILING).agg(
        F.count_if(old.isNull()).alias("cells_added"), F.count_if(new.isNull()).alias("cells_removed"),
        F.count_if(changed).alias("cells_changed"), F.count_if(both & (old == new)).alias("cells_kept"),
        F.coalesce(F.sum(F.when(changed, new - old)), F.lit(0.0)).alias("total_change"),
        F.min(F.when(changed, restated)).alias("largest"),
    ).select(*FILING, "cells_added", "cells_removed", "cells_changed", "cells_kept", "total_change",
             *[f"largest.{c}" for c in ("line_code", "col_code", "old_value", "new_value")])
