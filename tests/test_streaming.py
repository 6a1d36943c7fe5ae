"""The latest-filings stream against the batch result over the same made-up input."""

import os
import tempfile

from costlens.plans.cells import latest_cells
from costlens.streaming.latest_filings import latest_filings_table, start_latest_filings, take_in

from .frames import assert_same_rows
from .test_filings import CELLS, REPORTS, cells_frame, reports_frame


def test_stream_holds_cells_until_headers_and_survives_restart(spark):
    base = tempfile.mkdtemp(prefix="stream-test-")
    rdir, cdir = os.path.join(base, "reports"), os.path.join(base, "cells")
    table, ckpt = os.path.join(base, "table"), os.path.join(base, "ckpt")
    reports, cells = reports_frame(spark, REPORTS), cells_frame(spark, CELLS)

    def land(df, path):
        df.write.mode("append").parquet(path)

    def run():
        start_latest_filings(spark, rdir, cdir, table, ckpt).awaitTermination()

    # cells of reports 1-3 first, their headers later; report 4's header first, its cells later
    land(cells.filter("report_id <= 3"), cdir)
    land(reports.filter("report_id = 4"), rdir)
    run()
    assert latest_filings_table(spark, table).count() == 0
    land(reports.filter("report_id <= 3"), rdir)
    land(cells.filter("report_id = 4"), cdir)
    run()
    first = latest_filings_table(spark, table).count()
    assert first > 0
    run()
    assert latest_filings_table(spark, table).count() == first
    land(reports.filter("report_id > 4"), rdir)
    land(cells.filter("report_id > 4"), cdir)
    run()
    expected = latest_cells(cells, reports).toPandas()
    assert_same_rows(latest_filings_table(spark, table).toPandas()[list(expected.columns)], expected, "stream")


def test_matched_cells_stop_waiting(spark):
    # made-up cells of two reports; the second never gets a header
    base = tempfile.mkdtemp(prefix="waiting-test-")
    table = f"{base}/table"
    arrived = "report_id long, worksheet string, line_code string, col_code string, cell_value double"
    cells = spark.createDataFrame([(1, "G000000", "00100", "00100", 5.0), (2, "G000000", "00100", "00100", 7.0)], arrived)
    header = spark.createDataFrame([(1, "010001", "01", 2020, 1, None)], "report_id long, provider_ccn string, state_code string, "
                                   "fiscal_year int, report_status int, process_date date")
    take_in(cells.unionByName(header.limit(0), allowMissingColumns=True), 0, table)
    late = cells.limit(0).unionByName(header, allowMissingColumns=True)
    for _ in range(2):  # the second run stands for a replay after a failure
        take_in(late, 1, table)
        assert [(r.report_id, r.cell_value) for r in latest_filings_table(spark, table).collect()] == [(1, 5.0)]
        assert [r.report_id for r in spark.read.parquet(f"{table}-arrivals/waiting-1").collect()] == [2]


def test_partition_is_written_by_one_task(spark, tmp_path):
    # made-up cells of one report, one line each
    header = spark.createDataFrame([(1, "010001", "01", 2020, 1, None)], "report_id long, provider_ccn string, state_code string, "
                                   "fiscal_year int, report_status int, process_date date")
    cells = spark.range(300).selectExpr("1L report_id", "'G000000' worksheet", "lpad(id, 5, '0') line_code", "'00100' col_code", "1D * id cell_value")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        take_in(cells.unionByName(header, allowMissingColumns=True), 0, f"{tmp_path}/table")
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert len(list(tmp_path.glob("table/fiscal_year=2020/state_code=01/*.parquet"))) == 1
    assert {r.line_code: r.cell_value for r in latest_filings_table(spark, f"{tmp_path}/table").collect()} == {f"{i:05d}": float(i) for i in range(300)}
