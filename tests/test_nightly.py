"""The nightly build and the KPI refresh give the same tables as the jobs that start from the feeds."""

import tempfile

from pyspark.sql import functions as F

from costlens import jobs
from costlens.loading import STATEMENTS
from costlens.nightly import build_database, refresh_kpis
from costlens.sinks.versions import StoredTable

from .frames import assert_same_rows
from .test_filings import cells_frame, reports_frame


def test_database_equals_the_jobs_and_reruns_replace(spark, odd):
    root = tempfile.mkdtemp(prefix="database-test-")
    first = build_database(spark, odd, root).toPandas()
    assert_same_rows(build_database(spark, odd, root).toPandas(), first, "rerun")
    assert len(first) == 15 and first.set_index("table_name").first_year.isna()["hospital_metadata"]
    for name in ["hospital_financials", "extend_kpis", "peer_benchmarks"]:
        table = StoredTable(spark, f"{root}/{name}").read()
        assert_same_rows(table.toPandas(), getattr(jobs, name)(spark, odd).toPandas(), name)


def test_statements_are_published_in_as_many_tasks_as_their_rows_need(spark, odd, monkeypatch):
    known, write = {}, StoredTable.write

    def recorded(self, table, partition_by=(), order_by=(), rows=0):
        known[self.path.rsplit("/", 1)[-1]] = rows
        write(self, table, partition_by, order_by, rows)

    monkeypatch.setattr(StoredTable, "write", recorded)
    report = build_database(spark, odd, tempfile.mkdtemp(prefix="database-test-")).collect()
    stored = {r.table_name: r.row_count for r in report if r.table_name in STATEMENTS}
    assert len(stored) == len(STATEMENTS) and all(known[name] > 0 for name in stored)


def test_refreshed_kpis_equal_a_full_run(spark, sf001):
    refreshed = refresh_kpis(spark, sf001)
    assert_same_rows(refreshed.drop("change").toPandas(), jobs.hospital_kpis(spark, sf001).toPandas(), "refreshed")
    counts = {r.change: r.n for r in refreshed.groupBy("change").agg(F.count("*").alias("n")).collect()}
    assert counts.keys() == {"new", "restated", "unchanged"}


def test_a_year_that_an_amendment_empties_is_gone_after_the_refresh(spark, sf001, tmp_path):
    # Made-up filings of one hospital: the second report of 2021 takes back all amounts of the first.
    reports = [(1, "010001", 1, "12/31/2020", "03/01/2021"), (2, "010001", 1, "12/31/2021", "03/01/2022"), (3, "010001", 2, "12/31/2021", "03/01/2023")]
    cells = [(1, "G300000", "00300", "00100", 50.0), (2, "G300000", "00300", "00100", 70.0), (3, "G300000", "00300", "00100", 0.0)]
    reports_frame(spark, reports).write.parquet(f"{tmp_path}/cost_reports.parquet")
    cells_frame(spark, cells).write.parquet(f"{tmp_path}/report_cells.parquet")
    spark.read.parquet(f"{sf001}/code_names.parquet").write.parquet(f"{tmp_path}/code_names.parquet")
    refreshed = refresh_kpis(spark, str(tmp_path))
    assert_same_rows(refreshed.drop("change").toPandas(), jobs.hospital_kpis(spark, str(tmp_path)).toPandas(), "refreshed")
    assert [r.fiscal_year for r in refreshed.collect()] == [2020]
