"""Latest-filing resolution against a brute-force version on small made-up feeds."""

import pandas as pd
from pyspark.sql import functions as F

from costlens.plans import cells as cell_plans
from costlens.plans.cells import latest_cells, latest_report, normalized_cells, rolled_latest_cells
from costlens.sources.feeds import COST_REPORTS, REPORT_CELLS, conform


def reports_frame(spark, rows):
    cols = ["report_id", "provider_ccn", "report_status", "fy_end", "process_date"]
    df = spark.createDataFrame(rows, "report_id bigint, provider_ccn string, report_status int, "
                                     "fy_end string, process_date string")
    return conform(df.select(*cols), COST_REPORTS)


def cells_frame(spark, rows):
    df = spark.createDataFrame(rows, "report_id bigint, worksheet string, line_code string, "
                                     "col_code string, cell_value double")
    return conform(df, REPORT_CELLS)


# Made-up filings: provider 14000 arrives with and without its leading zero; two
# filings tie on status and date; one has a null status; one has an invalid year.
REPORTS = [
    (1, "14000", 1, "12/31/2020", "03/01/2021"),
    (2, "014000", 2, "12/31/2020", "05/01/2021"),
    (3, "014000", 2, "12/31/2020", "05/01/2021"),
    (4, "050850", None, "06/30/2021", "09/01/2021"),
    (5, "050850", 1, "06/30/2021", None),
    (6, "050850", 3, "13/45/2021", "09/01/2022"),
    (7, " 100001 ", 1, "12/31/2019", "not a date"),
]
CELLS = [
    (1, "G000000", "100", "00100", 10.0),
    (1, "G000000", "00200", "00100", 20.0),
    (2, "G000000", "00100", "00100", 11.0),
    (3, "G000000", "00100", " 00100", 12.0),
    (3, "G000000", "00100", "00100", 13.0),
    (4, "G000000", "00101", "00100", 5.0),
    (4, "G000000", "00102", "00100", 6.0),
    (5, "G000000", "00101", "00100", 7.0),
    (6, "G000000", "00100", "00100", 99.0),
    (7, "A000000", "O0100", "00100", 1.0),
    (7, "A000000", "00300", "00100", None),
    (7, None, "00300", "00100", 3.0),
    (7, "A000000", "00300", "00100", 4.0),
    (8, "G000000", "00100", "00100", 8.0),
]


def brute_force(reports, cells):
    r = pd.DataFrame(reports, columns=["report_id", "ccn", "status", "fy_end", "pdate"])
    r["ccn"] = r["ccn"].str.strip().str.zfill(6)
    r["fy"] = pd.to_datetime(r["fy_end"], format="%m/%d/%Y", errors="coerce").dt.year
    r["pdate"] = pd.to_datetime(r["pdate"], format="%m/%d/%Y", errors="coerce")
    r = r.dropna(subset=["fy"])
    c = pd.DataFrame(cells, columns=["report_id", "ws", "line", "col", "v"]).dropna(subset=["ws", "v"])
    ok = c["line"].str.strip().str.fullmatch(r"\d{1,5}") & c["col"].str.strip().str.fullmatch(r"\d{1,5}")
    c = c[ok].copy()
    c["line"] = c["line"].str.strip().str.zfill(5)
    c["col"] = c["col"].str.strip().str.zfill(5)
    c = c.groupby(["report_id", "ws", "line", "col"], as_index=False)["v"].max()
    j = c.merge(r, on="report_id")
    out = {}
    for _, row in j.iterrows():
        key = (row.ccn, int(row.fy), row.ws, row.line, row.col)
        rank = (-1 if pd.isna(row.status) else row.status,
                pd.Timestamp.min if pd.isna(row.pdate) else row.pdate, row.report_id)
        if key not in out or rank > out[key][0]:
            out[key] = (rank, row.v, row.report_id)
    return {k: (v[1], v[2]) for k, v in out.items()}


def test_latest_cells_matches_brute_force(spark):
    reports, cells = reports_frame(spark, REPORTS), cells_frame(spark, CELLS)
    got = {(r.provider_ccn, r.fiscal_year, r.worksheet, r.line_code, r.col_code): (r.cell_value, r.report_id)
           for r in latest_cells(cells, reports).collect()}
    assert got == brute_force(REPORTS, CELLS)
    assert got[("014000", 2020, "G000000", "00100", "00100")] == (13.0, 3)
    assert got[("100001", 2019, "A000000", "00300", "00100")] == (4.0, 7)


def test_latest_report_and_filings(spark):
    rows = {r.provider_ccn: r for r in latest_report(reports_frame(spark, REPORTS)).collect()}
    assert rows["014000"].report_id == 3 and rows["014000"].filings == 3
    assert rows["050850"].report_id == 5 and rows["050850"].filings == 2
    assert rows["100001"].process_date is None


def test_normalized_cells_keep_one_row_per_report_cell(spark):
    n = normalized_cells(cells_frame(spark, CELLS), reports_frame(spark, REPORTS))
    keys = n.groupBy("report_id", "worksheet", "line_code", "col_code").count()
    assert keys.filter(F.col("count") > 1).count() == 0
    assert n.filter(F.col("report_id") == 8).count() == 0
    assert n.filter(F.col("report_id") == 6).count() == 0


def test_rolling_keeps_each_report_total(spark):
    cells, reports = cells_frame(spark, CELLS), reports_frame(spark, REPORTS)
    rolled = rolled_latest_cells(cells, reports, ["G000000"])
    got = {(r.provider_ccn, r.line_code): (r.cell_value, r.report_id) for r in rolled.collect()}
    assert got[("050850", "00100")] == (7.0, 5)
    assert ("050850", "00101") not in got
    assert got[("014000", "00100")] == (13.0, 3)


def test_more_cells_are_resolved_in_more_tasks(spark, monkeypatch):
    reports, cells = reports_frame(spark, REPORTS), cells_frame(spark, CELLS * 9)
    monkeypatch.setattr(cell_plans, "CELLS_PER_TASK", 2)
    for resolve in (latest_cells, rolled_latest_cells, normalized_cells):
        assert resolve(cells, reports).rdd.getNumPartitions() == -(-len(CELLS) * 9 // 2), resolve.__name__
