"""Master data on made-up rows: merge idempotence, directory search, change detection."""

from pyspark.sql import functions as F

from costlens.plans.master import detect_changes, merge_provider_file, search_directory

from .frames import assert_same_rows

MASTER_SCHEMA = "provider_ccn string, hospital_type string, status string, npi bigint"
FILE_SCHEMA = ("prvdr_num string, fac_name string, st_adr string, city_name string, state_cd string, zip_cd string, "
               "prvdr_ctgry_cd string, crtfd_bed_cnt int, orgnl_prtcptn_dt string, trmntn_exprtn_dt string")


def frames(spark):
    # made-up directory rows
    master = spark.createDataFrame([
        ("050001", "Short Term Acute Care", "Active", 1111111111),
        ("100002", "Psychiatric", "Likely Closed", None),
    ], MASTER_SCHEMA)
    pfile = spark.createDataFrame([
        (" 050001 ", " Valley Medical Center ", "1 Main St", None, "CA", "90001", "01", 120, "19900101", None),
        ("104001", "Lakeside Medical", "2 Oak Ave", "Tampa", "FL", "33601", "01", None, "20000101", "20200101"),
        ("050900", "Home Health Co", "3 Elm", "LA", "CA", "90002", "21", 0, "20010101", None),
    ], FILE_SCHEMA)
    return master, pfile


def test_merge_updates_inserts_tags_and_is_idempotent(spark):
    master, pfile = frames(spark)
    merged = merge_provider_file(master, pfile)
    rows = {r.provider_ccn: r for r in merged.collect()}
    assert set(rows) == {"050001", "100002", "104001"}
    assert rows["050001"].data_source == "HCRIS+POS" and rows["050001"].hospital_name == "Valley Medical Center"
    assert rows["050001"].city is None and rows["050001"].status == "Active"
    assert rows["100002"].data_source == "HCRIS" and rows["100002"].hospital_name is None
    assert rows["104001"].data_source == "POS" and rows["104001"].status == "Terminated"
    assert rows["104001"].hospital_type == "Psychiatric"
    again = merge_provider_file(master, pfile, existing=merged)
    assert_same_rows(again.toPandas(), merged.toPandas(), "rerun")


def test_search_filters_combine(spark):
    master, pfile = frames(spark)
    merged = merge_provider_file(master, pfile)
    found = {r.provider_ccn for r in search_directory(merged, master).collect()}
    assert found == {"050001", "104001"}
    by_npi = {r.provider_ccn for r in search_directory(merged, master, states=None, text="11111").collect()}
    assert by_npi == {"050001"}
    none = search_directory(merged, master, states=["05"], statuses=["Terminated"], text=None).count()
    assert none == 0


def test_change_detection_skips_nulls(spark):
    snap = spark.createDataFrame(
        [("a", 2018, 1), ("a", 2019, None), ("a", 2020, 1), ("a", 2021, 2), ("b", 2020, 5)],
        "provider_ccn string, fiscal_year int, v int")
    got = [(r.fiscal_year, r.old_value, r.new_value)
           for r in detect_changes(snap, "provider_ccn", "fiscal_year", F.col("v")).collect()]
    assert got == [(2021, 1, 2)]
