"""Effects of amended filings and the export of all reports, on filings made up for the tests."""

from pyspark.sql import functions as F

from costlens import jobs
from costlens.plans.amendments import amendment_effects
from costlens.sinks.versions import StoredTable

from .frames import assert_same_rows
from .test_filings import cells_frame, reports_frame


def test_amendment_effects(spark):
    # Report 3 governs 2020; report 2 has no process date, so report 1 is the original. 2021 has one filing.
    reports = [(1, "010001", 1, "12/31/2020", "03/01/2021"), (2, "010001", 2, "12/31/2020", None), (3, "010001", 3, "12/31/2020", "03/01/2022"),
               (4, "010001", 1, "12/31/2021", "03/01/2022")]
    cells = [(1, "A", "100", "100", 5.0), (3, "A", "100", "100", 2.0),  # tie of the largest difference: the smaller line wins
             (1, "A", "200", "100", 1.0), (3, "A", "200", "100", 4.0), (1, "A", "300", "100", 7.0), (3, "A", "300", "100", 7.0), (3, "A", "300", "100", 7.0),
             (1, "A", "400", "100", 7.0), (1, "B", "100", "100", 1.0), (3, "C", "100", "100", 0.0), (2, "D", "100", "100", 1.0), (4, "A", "100", "100", 1.0)]
    found = {r.worksheet: tuple(r)[3:] for r in amendment_effects(cells_frame(spark, cells), reports_frame(spark, reports)).collect()}
    assert found == {
        "A": (1, 3, 0, 1, 2, 1, 0.0, "00100", "00100", 5.0, 2.0),
        "B": (1, 3, 0, 1, 0, 0, 0.0, None, None, None, None), "C": (1, 3, 1, 0, 0, 0, 0.0, None, None, None, None)}


def test_export_is_readable_by_report_and_replaced_by_the_next(spark, odd, tmp_path):
    path = str(tmp_path / "reports")
    first = jobs.export_hospital_reports(spark, odd, path).toPandas()
    folder = lambda: next(p.parent for p in (tmp_path / "reports").glob(f"{StoredTable(spark, path)._last()['folder']}/fiscal_year=*"))
    before = folder()
    assert_same_rows(jobs.export_hospital_reports(spark, odd, path).toPandas(), first, "exported again")
    assert folder() != before

    for row in first.groupby("report").first().reset_index().itertuples():
        export = folder() / f"fiscal_year={row.fiscal_year}/provider_ccn={row.provider_ccn}"
        assert len(list(export.rglob("*.parquet"))) == 1, "creating a file per report takes longer than writing its lines"
        alone = spark.read.parquet(str(export)).filter(F.col("report") == row.report).drop("report").toPandas()
        assert list(alone.columns) == ["line_code", "col_code", "line_name", "value"]
        assert len(alone) == row.line_count and abs(alone.value.sum() - row.value_total) <= 1e-6 * abs(row.value_total)
        assert row.report == "kpis" or list(alone.line_code) == sorted(alone.line_code)
    assert set(first.report) == {"balance_sheet", "income_statement", "patient_revenue", "fund_balance_changes", "cost_allocation", "utilization", "kpis"}
