"""Saving, appending, exporting and quarantine steps of the jobs."""

import glob
import os
import tempfile

from pyspark.sql import functions as F

from costlens import jobs
from costlens.model import CostReportData
from costlens.plans.cells import dropped_code_counts
from costlens.plans.quality import quarantined_headers
from costlens.sinks.parquet import append_new
from costlens.sinks.versions import StoredTable

from .test_filings import CELLS, REPORTS, cells_frame, reports_frame


def test_history_append_is_idempotent(spark, sf001):
    d = CostReportData(spark, sf001)
    path = os.path.join(tempfile.mkdtemp(prefix="hist-test-"), "history")
    keys = ["provider_ccn", "fiscal_year", "change_type"]
    first = append_new(d.history, path, keys).count()
    second = append_new(d.history, path, keys).count()
    table = spark.read.parquet(path)
    assert second == 0
    assert table.count() == first == d.history.count()
    assert table.groupBy(*keys).count().filter(F.col("count") > 1).count() == 0


def test_master_is_exported_with_its_active_hospitals(spark, sf001):
    path = os.path.join(tempfile.mkdtemp(prefix="export-test-"), "master")
    master = jobs.hospital_master(spark, sf001, path)
    rows = spark.read.option("header", True).csv(os.path.join(path, "export", "active_hospitals"))
    assert rows.count() == master.filter("status = 'Active'").count()
    assert glob.glob(os.path.join(path, "export", "hospital_master", "*.csv"))


def test_invalid_headers_are_stored_in_full(spark, odd):
    path = os.path.join(tempfile.mkdtemp(prefix="headers-test-"), "headers")
    bad = jobs.validate_report_headers(spark, odd, path).filter("not is_valid")
    kept = StoredTable(spark, path).read()
    assert bad.count() == kept.count() > 0 and "fy_end" in kept.columns


def test_quarantine_steps(spark):
    bad = quarantined_headers(reports_frame(spark, REPORTS))
    assert {r.report_id for r in bad.collect()} == {4, 6}
    counts = {r.worksheet: r.dropped_codes for r in dropped_code_counts(cells_frame(spark, CELLS)).collect()}
    assert counts["A000000"] == 1 and counts["G000000"] == 0
