"""The KPI catalogue and its drill-down; valuation checks on made-up sheets."""

from costlens.functions.codes import hospital_type_sql_function
from costlens.plans import registry as rg
from costlens.plans import valuation as va

CELL_SCHEMA = ("provider_ccn string, state_code string, fiscal_year int, worksheet string, line_code string, "
               "col_code string, cell_value double, report_id bigint")


def cells(spark, rows):
    return spark.createDataFrame([(p, p[:2], y, w, ln, c, v, 1) for p, y, w, ln, c, v in rows], CELL_SCHEMA)


def test_every_child_kpi_is_listed_even_without_a_value(spark):
    values = spark.createDataFrame(
        [("010001", y, n, v) for y, v in [(2020, 1.0), (2022, 3.0)] for n, v in [("net_income_margin", v), ("operating_expense_ratio", v * 10)]],
        "provider_ccn string, fiscal_year int, kpi_name string, value double")
    drivers = rg.kpi_drivers(values, rg.hierarchies(spark)).filter("kpi_name = 'net_income_margin' and fiscal_year = 2022").collect()
    found = {r.child_kpi: (r.parent_value, r.child_value, [tuple(s) for s in r.series]) for r in drivers}
    assert len(found) == 4 and found["operating_expense_ratio"] == (3.0, 30.0, [(2020, 10.0), (2022, 30.0)])
    assert found["payer_mix_medicare_pct"] == (3.0, None, [(2020, None), (2022, None)])


def test_catalogue_search(spark, sf001):
    from costlens import jobs

    everything = jobs.search_kpi_catalogue(spark, sf001)
    assert everything.count() == 78 and everything.filter("not known or size(tags) = 0").count() == 0
    some = jobs.search_kpi_catalogue(spark, sf001, category="Net_Income_Margin", level=2, tags=["income statement"]).collect()
    assert some and all(r.parent == "net_income_margin" and "income statement" in r.tags for r in some)
    asked = jobs.search_kpi_catalogue(spark, sf001, kpis=["AR_Days", "no_such_kpi"], level=9).collect()
    assert [(r.kpi_name, r.known) for r in asked] == [("no_such_kpi", False)]


def test_hierarchy_has_78_kpis_and_three_views(spark):
    meta = rg.kpi_metadata(spark)
    assert meta.count() == 78
    assert {r.level: r.n for r in meta.groupBy("level").count().withColumnRenamed("count", "n").collect()} == {
        1: 6, 2: 24, 3: 48}
    paths = rg.hierarchy_paths(rg.hierarchies(spark), meta)
    assert {r.hierarchy for r in paths.select("hierarchy").distinct().collect()} == {
        "main", "cost_focused", "revenue_focused"}
    nim = paths.filter("hierarchy = 'main' AND kpi_name = 'net_income_margin'").first()
    assert len(nim.children) == 4 and len(nim.descendants) == 4 + 8 and nim.lineage == ["net_income_margin"]


def test_balance_check_statuses(spark):
    rows = []
    for p, off in [("010001", 0.0), ("010002", 0.5), ("010003", 50.0), ("010004", 500.0)]:
        rows += [(p, 2020, "G000000", "03600", "00100", 1000.0 + off),
                 (p, 2020, "G000000", "05100", "00100", 600.0),
                 (p, 2020, "G000000", "05900", "00100", 400.0)]
    bs = va.balance_sheet_wide(cells(spark, rows))
    got = {r.provider_ccn: r.balance_check for r in bs.collect()}
    assert got == {"010001": 0.0, "010002": 0.5, "010003": 50.0, "010004": 500.0}
    from costlens.plans.quality import balance_check
    status = {r.provider_ccn: r.validation_status for r in balance_check(cells(spark, rows)).collect()}
    assert status == {"010002": "PASS", "010003": "WARNING", "010004": "FAIL"}


def year(y, cash, current, assets, owed_soon, owed, income=None, depreciation=None, revenue=None):
    """Made-up cells of one hospital year."""
    sheet = {"00100": cash, "01100": current, "03600": assets, "04400": owed_soon, "05100": owed}
    out = [("010001", y, "G000000", line, "00100", v) for line, v in sheet.items()]
    flows = [("G300000", "02900", "00100", income), ("G300000", "00300", "00100", revenue)]
    # depreciation is filed by asset class: two classes of equal size here
    flows += [("A700001", line, "00900", depreciation / 2) for line in ("00100", "00300") if depreciation is not None]
    return out + [("010001", y, *f) for f in flows if f[3] is not None]


YEARS = [
    *year(2019, 100.0, 300.0, 1000.0, 200.0, 600.0, 10.0, 20.0, 500.0),
    *year(2020, 150.0, 400.0, 1200.0, 220.0, 700.0, 50.0, 40.0, 600.0),
    *year(2022, 400.0, 900.0, 2000.0, 300.0, 900.0, 70.0, None, 900.0),
]


def test_cash_flow_needs_the_previous_fiscal_year(spark):
    flows = va.derived_cash_flow(va.valuation_accounts(cells(spark, YEARS))).collect()
    assert [r.fiscal_year for r in flows] == [2020]  # 2019 is the first year, 2022 follows a gap
    r = flows[0]
    # 50 + 40 - (100 - 50 - 20); -(200 - 100) - 40; 100 - 20
    assert (r.operating_cash, r.investing_cash, r.financing_cash) == (60.0, -140.0, 80.0)
    assert r.derived_change == 0.0 and r.reported_change == 50.0
    check = va.cash_check(cells(spark, YEARS)).collect()
    assert [(c.fiscal_year, c.derived_change, c.variance, c.status) for c in check] == [(2020, 0.0, -50.0, "PASS")]


def test_ebitda_and_growth(spark):
    c = cells(spark, [*YEARS, ("010001", 2020, "A000000", "11300", "00300", 5.0)])
    income = {r.fiscal_year: (r.depreciation, r.interest, r.ebitda) for r in va.income_statement_ebitda(c).collect()}
    assert income == {2019: (20.0, None, 30.0), 2020: (40.0, 5.0, 95.0), 2022: (None, None, None)}
    metrics = {r.fiscal_year: r for r in va.valuation_metrics(va.valuation_accounts(c)).collect()}
    assert metrics[2019].revenue_growth_pct is None and metrics[2022].revenue_growth_pct is None
    assert abs(metrics[2020].revenue_growth_pct - 20.0) < 1e-9 and metrics[2020].interest_cover == 19.0


def test_metrics_read_the_cells_once(spark, sf001):
    from costlens import jobs
    plan = jobs.valuation_metrics(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("cell_value") and plan.count("Relation [") == 2  # cells and report headers


def test_hospital_type_sql_function(spark):
    spark.sql(hospital_type_sql_function())
    got = spark.sql("SELECT hospital_type('14000') a, hospital_type('011301') b, hospital_type('x') c").first()
    assert (got.a, got.b, got.c) == ("Psychiatric", "Critical Access", "Unknown")
