"""Valuation of hospitals: yearly accounts, cash flows, ratios, screens and scenarios.

All amounts of a provider-year come from one aggregate over its governed
cells. Year-on-year figures look at the row before it and count only when that
row is exactly one year earlier, so a gap or a first year gives null, never a
whole balance sheet as one year's movement.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costlens.functions.ratios import growth_pct, pct, ratio

PY = ["provider_ccn", "fiscal_year"]

FUNDS = ("00100", "00200", "00300", "00400")
GENERAL = ("00100",)


class Amount(NamedTuple):
    """Cells that add up to one yearly amount: lines ``first`` to ``last`` of a worksheet, in ``columns``."""

    worksheet: str
    columns: tuple[str, ...]
    first: str
    last: str

    @property
    def cells(self) -> Column:
        return (F.col("worksheet") == self.worksheet) & F.col("col_code").isin(*self.columns)

    @property
    def total(self) -> Column:
        return F.sum(F.when(self.cells & F.col("line_code").between(self.first, self.last), F.col("cell_value")))


def _line(worksheet: str, columns: tuple[str, ...], line: str) -> Amount:
    return Amount(worksheet, columns, line, line)


# Lines of the balance sheet, over all funds.
BALANCE_LINES = {
    "cash": "00100", "temporary_investments": "00200", "receivables": "00400", "inventory": "00700",
    "prepaid": "00800", "current_assets": "01100", "land": "01200", "fixed_assets": "03000",
    "investments": "03100", "other_assets": "03500", "total_assets": "03600", "accounts_payable": "03700",
    "salaries_payable": "03800", "short_term_debt": "04000", "other_current_liabilities": "04300",
    "current_liabilities": "04400", "mortgage": "04500", "notes_payable": "04600", "unsecured_loans": "04700",
    "other_long_term": "04900", "long_term_liabilities": "05000", "total_liabilities": "05100",
    "general_fund_balance": "05200", "fund_balances": "05900", "liabilities_and_funds": "06000",
}
# Net amounts: a line and the contra line that reduces it.
NET_LINES = {"receivables_net": ("00400", "00600"), "buildings_net": ("01500", "01600"), "equipment_net": ("02000", "02100")}
BALANCE_COLUMNS = [
    "cash", "temporary_investments", "receivables", "receivables_net", "inventory", "prepaid", "current_assets", "land",
    "buildings_net", "equipment_net", *list(BALANCE_LINES)[7:],
]

# Income-statement lines, depreciation of all asset classes, and interest.
INCOME = {
    "patient_revenue": _line("G300000", GENERAL, "00300"),
    "operating_expenses": _line("G300000", GENERAL, "00400"),
    "operating_income": _line("G300000", GENERAL, "00500"),
    "other_income": _line("G300000", GENERAL, "02500"),
    "other_expenses": _line("G300000", GENERAL, "02800"),
    "net_income": _line("G300000", GENERAL, "02900"),
    "depreciation": Amount("A700001", ("00900",), "00100", "00900"),
    "interest": _line("A000000", ("00300",), "11300"),
}
VALUATION_WORKSHEETS = ["G000000", "G300000", "A700001", "A000000"]


def yearly_amounts(cells: DataFrame, amounts: Mapping[str, Amount]) -> DataFrame:
    """One row per provider-year with a column per amount; null where no cell was filed."""
    used = reduce(or_, (a.cells for a in {(a.worksheet, a.columns): a for a in amounts.values()}.values()))
    return cells.filter(used).groupBy(*PY).agg(*[a.total.alias(name) for name, a in amounts.items()])


def with_changes(accounts: DataFrame, names: Sequence[str]) -> DataFrame:
    """Add ``before_<name>``: the amount of exactly the previous fiscal year, else null."""
    years = Window.partitionBy("provider_ccn").orderBy("fiscal_year")
    follows = F.lag("fiscal_year").over(years) == F.col("fiscal_year") - 1
    return accounts.select("*", *[F.when(follows, F.lag(n).over(years)).alias(f"before_{n}") for n in names])


def _rise(name: str) -> Column:
    return F.col(name) - F.col(f"before_{name}")


def balance_sheet_wide(cells: DataFrame) -> DataFrame:
    """Balance sheet of every provider-year by named line, over all funds, with net amounts and a balance check."""
    sheet = cells.filter(F.col("worksheet") == "G000000")
    of = lambda line: _line("G000000", FUNDS, line).total
    net = lambda line, contra: of(line) - F.coalesce(F.abs(of(contra)), F.lit(0.0))
    wide = sheet.groupBy(*PY).agg(
        *[of(line).alias(name) for name, line in BALANCE_LINES.items()],
        *[net(*lines).alias(name) for name, lines in NET_LINES.items()])
    check = F.col("total_assets") - F.col("total_liabilities") - F.col("fund_balances")
    return wide.select(*PY, *BALANCE_COLUMNS, check.alias("balance_check"))


def _ebitda() -> Column:
    return F.col("net_income") + F.col("depreciation") + F.coalesce("interest", F.lit(0.0))


def income_statement_ebitda(cells: DataFrame) -> DataFrame:
    """Income statement of every provider-year with EBITDA and margins.

    EBITDA is net income before interest and depreciation; null where a
    hospital filed no depreciation. No interest line means no interest.
    """
    income = yearly_amounts(cells, INCOME).filter(F.coalesce("patient_revenue", "operating_expenses", "net_income").isNotNull())
    return income.withColumn("ebitda", _ebitda()).select(
        "*", pct("operating_income", "patient_revenue").alias("operating_margin_pct"),
        pct("net_income", "patient_revenue").alias("net_margin_pct"), pct("ebitda", "patient_revenue").alias("ebitda_margin_pct"))


def valuation_accounts(cells: DataFrame) -> DataFrame:
    """Income, balance sheet and cash flows of every provider-year, from one pass over the cells.

    Cash flows need the balance sheet of the previous fiscal year. Operations:
    net income and depreciation less the growth of working capital without
    cash. Investing: growth of long-lived assets, with the depreciation that hid
    part of it. Financing: growth of long-term liabilities.
    """
    sheet = ("cash", "current_assets", "total_assets", "current_liabilities", "total_liabilities", "fixed_assets", "fund_balances")
    amounts = INCOME | {name: _line("G000000", FUNDS, BALANCE_LINES[name]) for name in sheet}
    amounts["receivables_gross"] = _line("G000000", FUNDS, "00400")
    accounts = with_changes(
        yearly_amounts(cells, amounts).withColumn("ebitda", _ebitda()), [*sheet[:5], "patient_revenue", "ebitda"])
    working_capital = _rise("current_assets") - _rise("cash") - _rise("current_liabilities")
    return accounts.select(
        "*",
        (F.col("net_income") + F.col("depreciation") - working_capital).alias("operating_cash"),
        (_rise("current_assets") - _rise("total_assets") - F.col("depreciation")).alias("investing_cash"),
        (_rise("total_liabilities") - _rise("current_liabilities")).alias("financing_cash"))


def derived_cash_flow(accounts: DataFrame) -> DataFrame:
    """Cash flow of every provider-year whose previous year has a balance sheet too."""
    moved = F.col("operating_cash") + F.col("investing_cash") + F.col("financing_cash")
    return accounts.filter(F.col("before_total_assets").isNotNull() & F.col("total_assets").isNotNull()).select(
        *PY, "net_income", "depreciation", "operating_cash", "investing_cash", "financing_cash",
        moved.alias("derived_change"), _rise("cash").alias("reported_change"))


def valuation_metrics(accounts: DataFrame) -> DataFrame:
    """Margins, returns, liquidity, leverage, turnover, cash and growth of every provider-year with revenue.

    Ratios are null where their base is missing or not positive.
    """
    c = F.col
    daily_cost = (c("operating_expenses") - F.coalesce("depreciation", F.lit(0.0))) / 365
    measures = {
        "operating_margin_pct": pct("operating_income", "patient_revenue"),
        "net_margin_pct": pct("net_income", "patient_revenue"),
        "ebitda_margin_pct": pct("ebitda", "patient_revenue"),
        "return_on_assets_pct": pct("net_income", "total_assets"),
        "return_on_equity_pct": pct("net_income", "fund_balances"),
        "current_ratio": ratio("current_assets", "current_liabilities"),
        "cash_ratio": ratio("cash", "current_liabilities"),
        "days_cash": ratio("cash", daily_cost),
        "days_receivable": ratio("receivables_gross", c("patient_revenue") / 365),
        "liabilities_to_equity": ratio("total_liabilities", "fund_balances"),
        "liabilities_to_assets": ratio("total_liabilities", "total_assets"),
        "liabilities_to_ebitda": ratio("total_liabilities", "ebitda"),
        "interest_cover": ratio("ebitda", "interest"),
        "asset_turnover": ratio("patient_revenue", "total_assets"),
        "fixed_asset_turnover": ratio("patient_revenue", "fixed_assets"),
        "cash_conversion_pct": pct("operating_cash", "ebitda"),
        "investment_rate_pct": pct(-c("investing_cash"), "patient_revenue"),
        "revenue_growth_pct": growth_pct("patient_revenue", "before_patient_revenue"),
        "ebitda_growth_pct": growth_pct("ebitda", "before_ebitda"),
        "asset_growth_pct": growth_pct("total_assets", "before_total_assets"),
    }
    return accounts.filter(c("patient_revenue").isNotNull()).select(
        *PY, "patient_revenue", "ebitda", *[value.alias(name) for name, value in measures.items()])


# Points of the quality score: measure, lowest or highest good value, points. They add up to 8.
QUALITY_FLOORS = [("ebitda_margin_pct", 8.0, 2), ("current_ratio", 1.5, 2), ("days_cash", 60.0, 2), ("revenue_growth_pct", 0.0, 1)]
QUALITY_CEILINGS = [("liabilities_to_assets", 0.6, 1)]


def valuation_screen(metrics: DataFrame, min_score: int = 4, multiple: float = 8.0) -> DataFrame:
    """Profitable hospital years with a quality score of at least ``min_score`` of 8, valued at a multiple of EBITDA."""
    won = [F.when(F.col(m) >= bound, points).otherwise(0) for m, bound, points in QUALITY_FLOORS]
    won += [F.when(F.col(m) <= bound, points).otherwise(0) for m, bound, points in QUALITY_CEILINGS]
    scored = metrics.filter(F.col("ebitda") > 0).withColumn("quality_score", sum(won, F.lit(0)))
    return scored.filter(F.col("quality_score") >= min_score).select(
        *PY, (F.col("ebitda") * multiple).alias("estimated_value"), "quality_score", "patient_revenue", "ebitda",
        *[m for m, _, _ in QUALITY_FLOORS + QUALITY_CEILINGS])


# Changes tried on every hospital: revenue and expenses in percent, margin in points, and the EBITDA multiple.
REVENUE_CHANGES = (-10.0, -5.0, 0.0, 5.0, 10.0)
EXPENSE_CHANGES = (-5.0, 0.0, 5.0)
MARGIN_CHANGES = (0.0, 2.0)
MULTIPLES = (6.0, 8.0, 10.0)


def valuation_sensitivity(accounts: DataFrame) -> DataFrame:
    """Income, EBITDA and value of every hospital's latest year under each combination of changes.

    A margin change comes on top of the revenue and expense changes, as a
    share of the changed revenue. Depreciation and interest stay as they are.
    """
    latest = accounts.filter(F.col("ebitda").isNotNull()).groupBy("provider_ccn").agg(F.max_by(
        F.struct("fiscal_year", "patient_revenue", "operating_expenses", "net_income", "ebitda"), "fiscal_year").alias("base"))
    grid = latest.select("provider_ccn", "base.*")
    for name, values in {"revenue_change_pct": REVENUE_CHANGES, "expense_change_pct": EXPENSE_CHANGES,
                         "margin_change_points": MARGIN_CHANGES, "multiple": MULTIPLES}.items():
        grid = grid.select("*", F.explode(F.array(*map(F.lit, values))).alias(name))
    c = F.col
    revenue = c("patient_revenue") * (1 + c("revenue_change_pct") / 100)
    gain = (revenue - c("patient_revenue") - c("operating_expenses") * c("expense_change_pct") / 100
            + revenue * c("margin_change_points") / 100)
    return grid.withColumn("gain", gain).select(
        *PY, "revenue_change_pct", "expense_change_pct", "margin_change_points", "multiple",
        (c("net_income") + c("gain")).alias("adjusted_income"), (c("ebitda") + c("gain")).alias("adjusted_ebitda"),
        ((c("ebitda") + c("gain")) * c("multiple")).alias("adjusted_value"))


# EBITDA multiples by number of beds (from, low, high), and revenue multiples where EBITDA is negative.
SIZE_MULTIPLES = [(201, 7.0, 10.0), (50, 5.0, 8.0), (0, 3.0, 6.0)]
LOSS_MULTIPLES = (0.3, 0.7)


def value_range(accounts: DataFrame, beds: DataFrame) -> DataFrame:
    """Low and high value of every provider-year: EBITDA times a multiple by size, or a share of revenue after a loss.

    ``beds`` holds provider_ccn and beds. Without a bed count only loss-making
    years get a value.
    """
    valued = accounts.filter(F.col("ebitda").isNotNull()).select(*PY, "patient_revenue", "ebitda").join(beds, "provider_ccn", "left")
    loss = F.col("ebitda") < 0
    by_size = lambda i: F.coalesce(*[F.when(F.col("beds") >= size[0], size[i]) for size in SIZE_MULTIPLES])
    chosen = lambda i: F.when(loss, F.lit(LOSS_MULTIPLES[i])).otherwise(by_size(i + 1))
    base = F.when(loss, F.col("patient_revenue")).otherwise(F.col("ebitda"))
    return valued.select(
        "*", F.when(loss, "revenue").otherwise("ebitda").alias("valued_by"), chosen(0).alias("low_multiple"), chosen(1).alias("high_multiple"),
        (base * chosen(0)).alias("low_value"), (base * chosen(1)).alias("high_value"))


def cash_check(cells: DataFrame, warn: float = 100.0, fail: float = 1000.0) -> DataFrame:
    """Cash movement derived from income and the general fund's balance sheets against the change in its cash.

    Operating, investing and financing flows together are net income less the
    growth of all assets but cash, plus the growth of liabilities. Status by the
    size of the difference: PASS below ``warn``, WARNING below ``fail``, else FAIL.
    """
    sheet = ("cash", "total_assets", "total_liabilities")
    amounts = {name: _line("G000000", GENERAL, BALANCE_LINES[name]) for name in sheet} | {"net_income": INCOME["net_income"]}
    years = with_changes(yearly_amounts(cells, amounts), sheet)
    derived = F.col("net_income") - (_rise("total_assets") - _rise("cash")) + _rise("total_liabilities")
    gap = F.abs("variance")
    return years.select(*PY, derived.alias("derived_change"), _rise("cash").alias("actual_change")).filter(
        F.col("derived_change").isNotNull()).withColumn("variance", F.col("derived_change") - F.col("actual_change")).withColumn(
        "status", F.when(gap < warn, "PASS").when(gap < fail, "WARNING").otherwise("FAIL"))


# Plausible ranges of ratios; values outside point to filing errors.
PLAUSIBLE = {
    "operating_margin_pct": (-50.0, 50.0), "ebitda_margin_pct": (-50.0, 50.0),
    "current_ratio": (0.0, 10.0), "liabilities_to_equity": (0.0, 20.0),
}


def ratio_range_flags(metrics: DataFrame, plausible: Mapping[str, tuple[float, float]] = PLAUSIBLE) -> DataFrame:
    """One row per provider-year and ratio that lies outside its plausible range."""
    outside = F.array(*[
        F.struct(F.lit(name).alias("ratio"), F.col(name).alias("value"), F.lit(low).alias("lowest"), F.lit(high).alias("highest"))
        for name, (low, high) in plausible.items()])
    found = metrics.select(*PY, F.explode(outside).alias("r")).select(*PY, "r.*")
    return found.filter(~F.col("value").between(F.col("lowest"), F.col("highest")))
