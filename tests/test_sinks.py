"""Published datasets: one file per partition, reruns and partial reloads."""

import glob
import os
import tempfile

from costlens import jobs
from costlens.model import CostReportData
from costlens.sinks.parquet import replace_years, write_long

from .frames import assert_same_rows


def test_worksheet_tables_one_file_per_partition(spark, sf001):
    out = tempfile.mkdtemp(prefix="ws-test-")
    df = jobs.build_worksheet_tables(spark, sf001, out_path=out)
    rows = df.count()
    parts = glob.glob(os.path.join(out, "state_code=*", "fiscal_year=*"))
    assert parts
    for p in parts:
        assert len(glob.glob(os.path.join(p, "*.parquet"))) == 1
    assert rows == jobs.latest_cells(spark, sf001).count()


def test_reload_replaces_only_chosen_years_and_is_idempotent(spark, sf001):
    d = CostReportData(spark, sf001)
    bs = d.balance_sheet
    path = os.path.join(tempfile.mkdtemp(prefix="bs-test-"), "bs")
    # a partial earlier load: every year except 2023 and 2024
    write_long(bs.filter("fiscal_year < 2023"), path, ["fiscal_year", "state_code"])
    once = jobs.reload_fiscal_years(spark, sf001, table_path=path).toPandas()
    twice = jobs.reload_fiscal_years(spark, sf001, table_path=path).toPandas()
    full = bs.filter("fiscal_year < 2025").toPandas()[list(once.columns)]
    assert_same_rows(once, twice, "rerun")
    assert_same_rows(once, full, "reload")
    replace_years(bs, path, [2020])
    again = spark.read.schema(bs.schema).parquet(path).select(*bs.columns).toPandas()
    assert_same_rows(again, full, "reload 2020")


def test_publish_statements_round_trip(spark, sf001):
    out = tempfile.mkdtemp(prefix="publish-test-")
    inv = {r.table_name: r.rows for r in jobs.publish_statements(spark, sf001, out).collect()}
    assert inv["load_balance_sheet"] == jobs.load_balance_sheet(spark, sf001).count()
    assert glob.glob(os.path.join(out, "load_costs_b100", "version-*", "fiscal_year=*", "state_code=*"))


def test_command_line_lists_jobs():
    from costlens.__main__ import job_names

    names = job_names()
    assert "peer_benchmarks" in names and "publish_statements" not in names


def test_command_line_run_writes_the_job(spark, sf001):
    from costlens.__main__ import main

    out = os.path.join(tempfile.mkdtemp(prefix="cli-test-"), "meta")
    main(["run", "hospital_metadata", "--feeds", sf001, "--out", out])
    assert spark.read.parquet(out).count() == jobs.hospital_metadata(spark, sf001).count()
