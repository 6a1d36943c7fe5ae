"""Stored tables: replacement as a whole, updates by key, and counts taken while loading."""

import pytest
from pyspark.sql import functions as F

from costlens.loading import load_statement
from costlens.model import CostReportData
from costlens.sinks.versions import StoredTable

from .test_filings import cells_frame, reports_frame


def test_a_stopped_replacement_leaves_the_former_version(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path / "table"))
    with pytest.raises(FileNotFoundError):
        table.read()
    rows = spark.createDataFrame([("01", 1, 1.5), ("05", 2, None), (None, 3, 0.0)], "state string, n int, value double")
    assert sorted(table.replace(rows, ["state"]).collect(), key=lambda r: r.n) == rows.collect()
    failing = rows.withColumn("value", F.when(F.col("n") == 3, F.raise_error("stopped")).otherwise(F.col("value")))
    with pytest.raises(Exception, match="stopped"):
        table.replace(failing, ["state"])
    assert table.read().count() == 3 and table.read().schema == rows.schema
    assert table.replace(rows.filter("n = 1")).count() == StoredTable(spark, table.path).read().count() == 1


def test_update_replaces_all_rows_of_the_given_keys(spark, tmp_path):
    rows = spark.createDataFrame([("a", 1), ("a", 2), ("b", 1), (None, 1), (None, 2)], "k string, n int")
    table = StoredTable(spark, str(tmp_path / "table"))
    table.replace(rows)
    gone = spark.createDataFrame([("a",), (None,), ("c",)], "k string")
    new = spark.createDataFrame([("a", 9), ("c", 9)], "k string, n int")
    for _ in range(2):
        assert sorted(map(tuple, table.update(new, gone).collect())) == [("a", 9), ("b", 1), ("c", 9)]


def test_loads_count_dropped_and_unlabelled_codes(spark, tmp_path):
    reports = reports_frame(spark, [(1, "010001", 1, "12/31/2020", "03/01/2021")])
    cells = cells_frame(spark, [
        (1, "G200000", "00101", "00100", 5.0), (1, "G200000", "00102", "00100", 6.0), (1, "G200000", "O0200", "00100", 1.0),
        (1, "G200000", "00300", "00100", 2.0), (1, "G000000", "x", "00100", 2.0)])
    names = spark.createDataFrame([("G200000", "00100", "00100", "r", "PatRev Rooms", "Inpatient", None, None, None, None)],
                                  "worksheet string, line_code string, col_code string, report_name string, line_name string, column_name string, "
                                  "level1 string, level2 string, level3 string, acc_name string")
    feeds = CostReportData(spark, frames={"cost_reports": reports, "report_cells": cells, "code_names": names})
    load = load_statement(feeds, "load_patient_revenue", str(tmp_path / "revenue"))
    assert load[1:] == (4, 1, 2, 1)
    assert {(r.line_name, r.cell_value) for r in load.table.collect()} == {("Rooms", 11.0), (None, 2.0)}
    empty = CostReportData(spark, frames={"cost_reports": reports, "report_cells": cells.filter("report_id = 7"), "code_names": names})
    assert load_statement(empty, "load_patient_revenue", str(tmp_path / "revenue"))[1:] == (0, 0, 0, 0)
