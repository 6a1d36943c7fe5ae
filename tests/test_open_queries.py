"""Queries without a fixed output: round trips and hand-computed values on made-up rows."""

from pyspark.sql import functions as F

from costlens.plans.accounts import PARTS, compose_account_name, split_account
from costlens.plans.expenses import EXPENSE_CATEGORIES, expense_category
from costlens.plans.valuation import value_range, valuation_sensitivity


def test_account_names_round_trip(spark):
    # made-up labels, including punctuation, blanks and a missing part
    rows = [("General Fund", "Assets", "Current Assets", "Cash on hand, in banks", None),
            ("Plant Fund", "Assets", "Fixed Assets", "Accumulated Depreciation - Buildings", "Col 1"),
            ("Specific Purpose Fund", "Fund Balances", None, "Total Fund  Balances", None)]
    df = spark.createDataFrame(rows, "f string, c string, k string, a string, d string")
    out = df.select(compose_account_name("f", "c", "k", "a", "d").alias("name"))
    out = out.select("name", *split_account(F.col("name"))).collect()
    assert out[0].fund == "General_Fund" and out[0].centre == "Cash_on_hand_in_banks" and out[0].detail is None
    assert out[0].is_current and not out[0].is_total
    assert out[1].is_contra and out[1].detail == "Col_1"
    assert out[2].category is None and out[2].is_total and out[2].is_fund_balance
    for r in out:
        parts = [getattr(r, p) or "" for p in PARTS]
        assert "__".join(parts) == r.name


def test_expense_categories_match_the_first_listed_rule(spark):
    lines = ["00100", "00500", "03000", "04699", "04700", "05600", "09100", "09400", "10199", "10200", "07300"]
    df = spark.createDataFrame([(x,) for x in lines], "line_code string")
    got = [r[0] for r in df.select(expense_category()["category"]).collect()]

    def brute(line):
        for name, _, codes in EXPENSE_CATEGORIES:
            for c in codes:
                if (isinstance(c, str) and c == line) or (not isinstance(c, str) and c[0] <= line <= c[1]):
                    return name
        return "Other"

    assert got == [brute(x) for x in lines]


ACCOUNTS = ("provider_ccn string, fiscal_year int, patient_revenue double, operating_expenses double, "
            "net_income double, ebitda double")


def test_sensitivity_arithmetic(spark):
    accounts = spark.createDataFrame([("a", 2022, 1.0, 1.0, 1.0, 1.0), ("a", 2023, 200.0, 180.0, 20.0, 30.0)], ACCOUNTS)
    rows = {(r.revenue_change_pct, r.expense_change_pct, r.margin_change_points, r.multiple): r
            for r in valuation_sensitivity(accounts).collect()}
    assert len(rows) == 90 and {r.fiscal_year for r in rows.values()} == {2023}
    same, better = rows[0.0, 0.0, 0.0, 8.0], rows[10.0, 5.0, 2.0, 10.0]
    assert (same.adjusted_income, same.adjusted_ebitda, same.adjusted_value) == (20.0, 30.0, 240.0)
    assert abs(better.adjusted_ebitda - (30 + 20 - 9 + 4.4)) < 1e-9 and abs(better.adjusted_value - 454.0) < 1e-9


def test_value_ranges_by_size_and_sign(spark):
    accounts = spark.createDataFrame([(p, 2023, 1000.0, 0.0, 0.0, e) for p, e in
                                      [("a", 100.0), ("b", 100.0), ("c", -5.0), ("d", 1.0)]], ACCOUNTS)
    beds = spark.createDataFrame([("a", 250), ("b", 30), ("c", 120)], "provider_ccn string, beds int")
    got = {r.provider_ccn: (r.low_multiple, r.high_multiple, r.low_value) for r in value_range(accounts, beds).collect()}
    assert got["a"] == (7.0, 10.0, 700.0) and got["b"] == (3.0, 6.0, 300.0)
    assert got["c"] == (0.3, 0.7, 300.0) and got["d"] == (None, None, None)
