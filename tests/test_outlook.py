"""Alerts, peer groups side by side, expense shares, completeness and address periods on made-up rows."""

from costlens.plans.benchmarks import BENCHMARK_KPIS, peer_benchmarks
from costlens.plans.expenses import expense_by_category, load_expense_detail
from costlens.plans.master import address_history, master_completeness
from costlens.plans.outlook import benchmark_levels, kpi_alerts


def test_alert_compares_with_the_last_reported_year(spark):
    rows = [("a", 2018, "k", "Top Quartile"), ("a", 2019, "k", None), ("a", 2020, "k", "Below Median"),
            ("a", 2021, "k", "Below Median"), ("a", 2022, "k", "Above Median"), ("b", 2020, "k", "Bottom Quartile")]
    got = kpi_alerts(spark.createDataFrame(rows, "provider_ccn string, fiscal_year int, kpi_name string, quartile string"))
    assert [tuple(r) for r in got.collect()] == [("a", 2020, "k", 2018, "Top Quartile", "Below Median", 2)]


def test_every_hospital_meets_its_four_peer_groups(spark):
    first, rest = BENCHMARK_KPIS[0], BENCHMARK_KPIS[1:]
    schema = "provider_ccn string, fiscal_year int, " + ", ".join(f"{k} double" for k in BENCHMARK_KPIS)
    none = [None] * (len(rest) - 1)
    kpis = spark.createDataFrame([("a", 2020, 9.0, 9.0, *none), ("a", 2021, 1.0, None, *none),
                                  ("b", 2021, 3.0, 5.0, *none), ("c", 2021, None, None, *none)], schema)
    meta = spark.createDataFrame([("a", "01", "X"), ("b", "01", "Y"), ("c", "02", "Z")],
                                 "provider_ccn string, state_code string, hospital_type string")
    rows = benchmark_levels(kpis, meta, peer_benchmarks(kpis, meta)).collect()
    assert len(rows) == 3 * 4 * len(BENCHMARK_KPIS) and {r.fiscal_year for r in rows} == {2021}
    got = {(r.provider_ccn, r.kpi_name, r.benchmark_level): (r.peer_count, r.value, r.provider_count, r.median) for r in rows}
    assert got["a", first, "State"] == (2, 1.0, 2, 2.0) and got["a", first, "Hospital_Type"] == (1, 1.0, 1, 1.0)
    assert got["a", rest[0], "State"] == (2, None, 1, 5.0) and got["a", rest[0], "State_Hospital_Type"] == (1, None, None, None)
    assert got["c", first, "State"] == (0, None, None, None) and got["c", first, "National"] == (2, None, 2, 2.0)


def test_expense_shares_and_ranks(spark):
    rows = [("00500", "00700", 50.0), ("00400", "00700", 25.0), ("03000", "00700", 20.0), ("04600", "00700", 5.0),
            ("20000", "00700", 100.0), ("00500", "00300", 70.0), ("09999", "00700", 0.0)]
    cells = spark.createDataFrame([("a", "01", 2020, 1, "A000000", *r) for r in rows],
                                  "provider_ccn string, state_code string, fiscal_year int, report_id long, "
                                  "worksheet string, line_code string, col_code string, cell_value double")
    got = {r.category: (r.total, r.type_total, r.share_pct, r["rank"]) for r in expense_by_category(load_expense_detail(cells)).collect()}
    assert got == {"Administration": (50.0, 75.0, 50.0, 1), "Staff benefits": (25.0, 75.0, 25.0, 2), "Inpatient care": (25.0, 25.0, 25.0, 2)}


def test_completeness_keeps_halves(spark):
    master = spark.createDataFrame([("a", 1, 2, "01", "Other"), ("b", 1, None, None, "Unknown"), ("c", None, None, "01", None)],
                                   "provider_ccn string, npi long, control_type int, state_code string, hospital_type string")
    assert {r.provider_ccn: r.score for r in master_completeness(master).collect()} == {"a": 72.5, "b": 57.5, "c": 55.0}


def test_address_periods(spark):
    # made-up addresses; the third year has none, the last returns to the first address
    texts = [("1 Main  St", "Tampa"), (" 1 main st", "TAMPA "), (None, None), ("1 Main St", "Tampa"), ("2 Oak", None), ("1 Main St", "Tampa")]
    reports = spark.createDataFrame([("a", 2015 + i, i) for i in range(6)], "provider_ccn string, fiscal_year int, report_id long")
    found = spark.createDataFrame([(i, s, c, None, None) for i, (s, c) in enumerate(texts)],
                                  "report_id long, street string, city string, state string, zip string")
    got = address_history(reports, found).orderBy("from_year").collect()
    assert [(r.from_year, r.to_year, r.street, r.is_current) for r in got] == [
        (2015, 2018, "1 Main  St", False), (2019, 2019, "2 Oak", False), (2020, 2020, "1 Main St", True)]
