"""KPI terms, unpadded codes and year reloads on rows made up for the tests, with values worked out by hand."""

from pyspark.sql import functions as F

from costlens.functions.codes import hospital_type, normalize_ccn, pad_code, roll_code
from costlens.plans.kpi_terms import net_revenue_from_parts, values_from_terms
from costlens.sinks.parquet import replace_years, write_long

CELLS = "provider_ccn string, fiscal_year int, worksheet string, line_code string, col_code string, cell_value double"
TERMS = "kpi_name string, side string, worksheet string, line_from string, line_to string, col_code string, year_shift int, factor double"


def test_values_from_terms(spark):
    cells = spark.createDataFrame([
        ("010001", 2020, "G", "00100", "00100", 50.0), ("010001", 2020, "G", "00200", "00100", 30.0), ("010001", 2020, "R", "00100", "00100", 730.0),
        ("010001", 2021, "G", "00100", "00100", 60.0), ("010001", 2021, "R", "00100", "00100", 0.0), ("010002", 2021, "X", "00100", "00100", 1.0),
    ], CELLS)
    terms = spark.createDataFrame([
        ("days", "numerator", "G", "00100", "00200", "00100", 0, 365.0), ("days", "denominator", "R", "00100", "00100", "00100", 0, 1.0),
        ("growth", "numerator", "G", "00100", "00100", "00100", 0, 1.0), ("growth", "numerator", "G", "00100", "00100", "00100", -1, -1.0),
    ], TERMS)
    found = {(r.provider_ccn, r.fiscal_year, r.kpi_name): r.value for r in values_from_terms(cells, terms).collect()}
    assert found == {
        ("010001", 2020, "days"): 40.0, ("010001", 2020, "growth"): None, ("010001", 2021, "days"): None,
        ("010001", 2021, "growth"): 10.0, ("010002", 2021, "days"): None, ("010002", 2021, "growth"): None}


def test_net_revenue_from_parts(spark):
    row = lambda ccn, line, value: (ccn, 2020, "G300000", line, "00100", value)
    cells = spark.createDataFrame([row("a", "00100", 100.0), row("a", "00200", 40.0), row("a", "00300", 61.0), row("b", "00100", 0.0), row("b", "00200", -5.0), row("c", "00300", 1.0)], CELLS)
    found = {r.provider_ccn: tuple(r)[2:] for r in net_revenue_from_parts(cells).collect()}
    assert found == {"a": (100.0, -40.0, 60.0, 61.0, 1.0, 40.0), "b": (0.0, -5.0, -5.0, None, None, None)}


def test_long_codes_stay_whole(spark):
    row = spark.createDataFrame([("0140001", "001001", " 100")], "ccn string, code string, short string").select(
        normalize_ccn("ccn"), hospital_type("ccn"), pad_code("code"), roll_code("code"), pad_code("short")).first()
    assert tuple(row) == ("0140001", "Unknown", "001001", "01000", "00100")


def test_reload_drops_partitions_that_vanished(spark, tmp_path):
    path, schema = str(tmp_path / "t"), "fiscal_year int, state_code string, v int"
    table = spark.createDataFrame([(2020, "01", 1), (2020, "02", 2), (2021, "01", 3)], schema)
    write_long(table, path, ["fiscal_year", "state_code"])
    replace_years(table.filter("state_code = '01'").withColumn("v", F.col("v") + 10), path, [2020])
    assert sorted((r.fiscal_year, r.v) for r in spark.read.parquet(path).collect()) == [(2020, 11), (2021, 3)]
