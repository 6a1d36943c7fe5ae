"""Generic frame operations and lookups on small made-up frames."""

from pyspark.sql import functions as F

from costlens.operators import frames as fr
from costlens.operators import lookups as lk


def test_prior_year_is_strict_and_lag_growth_allows_gaps(spark):
    df = spark.createDataFrame([("a", 2019, 100.0), ("a", 2020, 110.0), ("a", 2022, 121.0), ("b", 2020, 0.0),
                                ("b", 2021, 5.0)], "k string, y int, v double")
    prior = {(r.k, r.y): r.prior_v for r in fr.with_prior_year(df, "k", "y", ["v"]).collect()}
    assert prior[("a", 2020)] == 100.0 and prior[("a", 2022)] is None and prior[("a", 2019)] is None
    lag = {(r.k, r.y): r.v_growth_pct for r in fr.growth_by_lag(df, "k", "y", "v").collect()}
    assert abs(lag[("a", 2022)] - 10.0) < 1e-9 and lag[("b", 2021)] is None


def test_outer_merge_and_latest_only(spark):
    a = spark.createDataFrame([("p", 2020, 1.0)], "k string, y int, a double")
    b = spark.createDataFrame([("q", 2021, 2.0)], "k string, y int, b double")
    m = fr.outer_merge([a, b], ["k", "y"])
    assert m.count() == 2 and set(m.columns) == {"k", "y", "a", "b"}
    df = spark.createDataFrame([("p", 2020, 1.0), ("p", 2021, 3.0), ("q", 2021, 1.0)], "k string, y int, v double")
    assert {(r.k, r.y) for r in fr.latest_only(df, "y").collect()} == {("p", 2021), ("q", 2021)}
    assert {(r.k, r.y) for r in fr.latest_only(df, "y", ["k"]).collect()} == {("p", 2021), ("q", 2021)}


def test_key_sets_and_completeness(spark):
    a = spark.createDataFrame([("1",), ("2",), ("2",)], "k string")
    b = spark.createDataFrame([("2",), ("3",)], "k string")
    s = {name: {r.k for r in df.collect()} for name, df in fr.key_sets(a, b, "k").items()}
    assert s == {"both": {"2"}, "only_a": {"1"}, "only_b": {"3"}}
    c = {r.k: r.status for r in fr.completeness(b, a, ["k"]).collect()}
    assert c == {"2": "Present", "3": "Missing"}


def test_safe_number_and_codes(spark):
    df = spark.createDataFrame([("12.5",), ("x",), (None,)], "t string")
    assert [r[0] for r in df.select(fr.safe_number("t", 0.0)).collect()] == [12.5, 0.0, 0.0]
    codes = spark.createDataFrame([("00100", "00100", 1.0), ("00101", "00100", 2.0), ("00200", "00150", 3.0)],
                                  "line_code string, col_code string, cell_value double")
    assert lk.summary_lines(codes).count() == 1


def test_class_order_and_lookups(spark):
    df = spark.createDataFrame([("Other",), ("Fund Balances",), ("Assets",), ("Liabilities",)], "c string")
    assert [r.c for r in df.orderBy(lk.class_order("c")).collect()] == ["Assets", "Liabilities", "Fund Balances",
                                                                       "Other"]
    k = spark.createDataFrame([("010001", 2020, 1.0), ("010001", 2022, 2.0), ("020002", 2022, 3.0)],
                              "provider_ccn string, fiscal_year int, v double")
    assert [r.fiscal_year for r in lk.kpis_for(k, "010001").collect()] == [2022, 2020]
    directory = spark.createDataFrame([("10001", "A Hospital", "x")], "PRVDR_NUM string, fac_name string, other string")
    assert lk.ccn_mapping(directory).collect()[0].asDict() == {"provider_ccn": "010001", "hospital_name": "A Hospital"}


def test_availability_matrix(spark):
    counts = spark.createDataFrame([("t1", 2020, 5), ("t1", 2021, 7), ("t2", 2021, 1)],
                                   "table_name string, fiscal_year int, records bigint")
    m = {r.table_name: (r.y2020, r.y2021) for r in lk.availability_matrix(counts, "table_name", [2020, 2021]).collect()}
    assert m == {"t1": (5, 7), "t2": (0, 1)}
    assert counts.select(lk.describe("table_name", "fiscal_year")).first()[0] == "t1 - 2020"
    assert counts.select(F.lit(1)).count() == 3


def test_only_states_and_read_long(spark, tmp_path):
    from costlens.sources.feeds import read_long

    df = spark.createDataFrame([("14000",), ("050001",), (" 100001 ",)], "provider_ccn string")
    assert {r.provider_ccn for r in lk.only_states(df, ["01", "10"]).collect()} == {"14000", " 100001 "}
    a = spark.createDataFrame([(2020, "x", 1.0)], "fiscal_year int, k string, v double")
    b = spark.createDataFrame([(2021, "y", 2.0, "new")], "fiscal_year int, k string, v double, extra string")
    a.write.partitionBy("fiscal_year").parquet(str(tmp_path / "t"))
    b.write.mode("append").partitionBy("fiscal_year").parquet(str(tmp_path / "t"))
    merged = read_long(spark, str(tmp_path / "t"), merge=True)
    assert set(merged.columns) == {"k", "v", "extra", "fiscal_year"} and merged.count() == 2
