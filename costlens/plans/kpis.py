"""Yearly financial sums and KPIs per provider.

The four statement tables are reduced to one row per provider-year in a
single aggregate over their union (one shuffle on provider-year, combined
on the map side) instead of four aggregates joined by chained full outer
joins, which would re-shuffle after every join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costlens.functions.ratios import pct, ratio

PY = ["provider_ccn", "fiscal_year"]

FINANCIAL_COLUMNS = [
    "current_assets", "fixed_assets", "total_assets", "current_liabilities",
    "total_liabilities", "fund_balance", "cash_and_securities", "accounts_receivable",
    "inpatient_revenue", "outpatient_revenue", "total_revenue",
    "total_operating_expenses", "net_income",
]

KPI_COLUMNS = [
    "operating_margin_pct", "net_margin_pct", "total_margin_pct", "current_ratio",
    "days_cash_on_hand", "working_capital", "outpatient_revenue_pct", "inpatient_revenue_pct",
    "asset_turnover_ratio", "fixed_asset_turnover", "ar_days", "operating_expense_ratio",
    "debt_to_equity_ratio", "equity_ratio_pct", "debt_ratio_pct", "return_on_assets_pct",
    "return_on_equity_pct", "revenue_growth_pct",
]

LATE_KPI_COLUMNS = ["expense_per_adjusted_discharge", "medicare_ccr", "bad_debt_charity_pct", "net_receivables"]

NET_INCOME_ACCOUNT = "Net income (loss)"


def _src_sum(src: str, cond: Column | None = None) -> Column:
    """Sum of values of one source table; rows failing ``cond`` add 0; null if the source has no rows."""
    inner = F.col("v") if cond is None else F.when(cond, F.col("v")).otherwise(F.lit(0.0))
    return F.sum(F.when(F.col("src") == src, inner))


def hospital_financials(
    balance_sheet: DataFrame,
    patient_revenue: DataFrame,
    revenue_expenses: DataFrame,
    fund_balance_changes: DataFrame,
) -> DataFrame:
    """Raw yearly sums behind the KPIs (label matching is case-sensitive).

    Balance sheet by class labels and account names, patient revenue by
    line names, expenses as the whole revenue-and-expenses sheet, reported
    net income from the fund-balance changes (0 read as missing, then
    revenue minus expenses).
    """
    def part(df, src, cols):
        sel = [F.col(c) if c in df.columns else F.lit(None).cast("string").alias(c)
               for c in ["level1", "level2", "level3", "acc_name", "line_name"]]
        return df.select(*PY, F.lit(src).alias("src"), *sel, F.col("cell_value").alias("v"))

    union = (
        part(balance_sheet, "bs", None)
        .unionByName(part(patient_revenue, "rev", None))
        .unionByName(part(revenue_expenses, "exp", None))
        .unionByName(part(fund_balance_changes, "fbc", None))
    )
    l1, l2, l3, acc, line = (F.col(c) for c in ["level1", "level2", "level3", "acc_name", "line_name"])
    assets = l2 == "Assets"
    liabilities = l2 == "Liabilities"
    sums = union.groupBy(*PY).agg(
        _src_sum("bs", assets & l3.contains("Current")).alias("current_assets"),
        _src_sum("bs", assets & l3.contains("Fixed")).alias("fixed_assets"),
        _src_sum("bs", assets).alias("total_assets"),
        _src_sum("bs", liabilities & l3.contains("Current")).alias("current_liabilities"),
        _src_sum("bs", liabilities).alias("total_liabilities"),
        _src_sum("bs", (l1 == "Fund Balances") | (l2 == "Fund Balances")).alias("fund_balance"),
        _src_sum("bs", acc.contains("Cash") | acc.contains("Marketable")).alias("cash_and_securities"),
        _src_sum("bs", acc.contains("receivable")).alias("accounts_receivable"),
        _src_sum("rev", line.contains("Inpatient")).alias("inpatient_revenue"),
        _src_sum("rev", line.contains("Outpatient")).alias("outpatient_revenue"),
        _src_sum("rev").alias("total_revenue"),
        _src_sum("exp").alias("total_operating_expenses"),
        _src_sum("fbc", acc == NET_INCOME_ACCOUNT).alias("__ni"),
    )
    reported = F.when(F.col("__ni") != 0, F.col("__ni"))
    return sums.select(
        *PY, *FINANCIAL_COLUMNS[:-1],
        F.coalesce(reported, F.col("total_revenue") - F.col("total_operating_expenses")).alias("net_income"),
    )


def kpis_from_financials(fin: DataFrame) -> DataFrame:
    """Yearly KPIs; each ratio is null unless its denominator's sum is > 0."""
    TR, TOE, NI = F.col("total_revenue"), F.col("total_operating_expenses"), F.col("net_income")
    CA, CL, TA, FA = F.col("current_assets"), F.col("current_liabilities"), F.col("total_assets"), F.col("fixed_assets")
    TL, FB = F.col("total_liabilities"), F.col("fund_balance")
    cash, AR = F.col("cash_and_securities"), F.col("accounts_receivable")
    IR, OR = F.col("inpatient_revenue"), F.col("outpatient_revenue")
    prev = F.lag("total_revenue").over(Window.partitionBy("provider_ccn").orderBy("fiscal_year"))
    return fin.select(
        *PY,
        pct(TR - TOE, TR).alias("operating_margin_pct"),
        pct(NI, TR).alias("net_margin_pct"),
        pct(NI, TR).alias("total_margin_pct"),
        ratio(CA, CL).alias("current_ratio"),
        F.when(TOE > 0, cash / (TOE / 365.0)).alias("days_cash_on_hand"),
        ((CA - CL) / 1e6).alias("working_capital"),
        pct(OR, TR).alias("outpatient_revenue_pct"),
        pct(IR, TR).alias("inpatient_revenue_pct"),
        ratio(TR, TA).alias("asset_turnover_ratio"),
        ratio(TR, FA).alias("fixed_asset_turnover"),
        F.when(TR > 0, AR / (TR / 365.0)).alias("ar_days"),
        pct(TOE, TR).alias("operating_expense_ratio"),
        ratio(TL, FB).alias("debt_to_equity_ratio"),
        pct(FB, TA).alias("equity_ratio_pct"),
        pct(TL, TA).alias("debt_ratio_pct"),
        pct(NI, TA).alias("return_on_assets_pct"),
        pct(NI, FB).alias("return_on_equity_pct"),
        F.when(prev > 0, (TR - prev) / prev * 100.0).alias("revenue_growth_pct"),
    )


def prior_year_growth(fin: DataFrame) -> DataFrame:
    """Growth of revenue, expenses and net income against exactly fiscal_year - 1 (gaps never count)."""
    metrics = ["total_revenue", "total_operating_expenses", "net_income"]
    prior = fin.select(
        "provider_ccn",
        (F.col("fiscal_year") + 1).alias("fiscal_year"),
        *[F.col(m).alias(f"__p_{m}") for m in metrics],
    )
    joined = fin.select(*PY, *metrics).join(prior, PY, "left")
    return joined.select(
        *PY,
        *[
            F.when(F.col(f"__p_{m}") != 0, (F.col(m) - F.col(f"__p_{m}")) / F.abs(F.col(f"__p_{m}")) * 100.0)
            .alias(f"{m}_growth_pct")
            for m in metrics
        ],
    )


def net_receivables(balance_sheet: DataFrame, fin: DataFrame) -> DataFrame:
    """Net patient receivables (gross plus allowances, floored at 0) and AR days recomputed from them."""
    acc = F.col("acc_name")
    gross_acc = acc == "Accounts Receivable"
    allow = acc.like("Allowances%Receivable")
    rows = (
        balance_sheet.filter(gross_acc | allow)
        .select(*PY, "acc_name", "cell_value")
        .dropDuplicates()
    )
    sums = rows.groupBy(*PY).agg(
        F.sum(F.when(gross_acc, F.col("cell_value")).otherwise(0.0)).alias("gross"),
        F.sum(F.when(allow, F.col("cell_value")).otherwise(0.0)).alias("allowances"),
    ).filter(F.col("gross") > 0)
    net = F.greatest(F.col("gross") + F.col("allowances"), F.lit(0.0))
    out = sums.select(*PY, net.alias("net_receivables")).join(
        fin.select(*PY, "total_revenue"), PY, "left"
    )
    nr, tr = F.col("net_receivables"), F.col("total_revenue")
    return out.select(
        *PY, "net_receivables",
        F.when((nr > 0) & (tr > 0), nr / (tr / 365.0)).alias("ar_days"),
    )


def bad_debt_charity(cells: DataFrame) -> DataFrame:
    """Bad debt plus charity care, net of recoveries, as a share of net patient revenue.

    ``cells`` are governed cells of worksheets S100001 and G300000.
    """
    line, col, v = F.col("line_code"), F.col("col_code"), F.col("cell_value")
    s10 = cells.filter((F.col("worksheet") == "S100001") & line.isin("02000", "02500", "02600")).groupBy(*PY).agg(
        F.sum(F.when((line == "02000") & (col == "00300"), v).otherwise(0.0)).alias("charity"),
        F.sum(F.when(line == "02500", v).otherwise(0.0)).alias("bad_debt"),
        F.sum(F.when((line == "02600") & (col == "00100"), v).otherwise(0.0)).alias("recoveries"),
    )
    g3 = cells.filter((F.col("worksheet") == "G300000") & (line == "00300") & (v > 0)).groupBy(*PY).agg(
        F.sum(v).alias("net_patient_revenue")
    )
    j = s10.join(g3, PY)
    p = (F.col("charity") + F.col("bad_debt") - F.col("recoveries")) / F.col("net_patient_revenue") * 100.0
    return (
        j.filter(F.col("net_patient_revenue") > 0)
        .withColumn("bad_debt_charity_pct", p)
        .filter(F.col("bad_debt_charity_pct").between(0, 100))
        .select(*PY, "charity", "bad_debt", "recoveries", "net_patient_revenue", "bad_debt_charity_pct")
    )


def medicare_ccr(cells: DataFrame) -> DataFrame:
    """Reported Medicare cost-to-charge ratio (S100001 line 00100 column 00100, 0 < v < 1.5)."""
    v = F.col("cell_value")
    return cells.filter(
        (F.col("worksheet") == "S100001") & (F.col("line_code") == "00100")
        & (F.col("col_code") == "00100") & (v > 0) & (v < 1.5)
    ).select(*PY, v.alias("medicare_ccr"))


def expense_per_discharge(cells: DataFrame, fin: DataFrame) -> DataFrame:
    """Operating expense per adjusted discharge (S300001 line 01400 column 01500, > 0)."""
    v = F.col("cell_value")
    disc = cells.filter(
        (F.col("worksheet") == "S300001") & (F.col("line_code") == "01400")
        & (F.col("col_code") == "01500") & (v > 0)
    ).select(*PY, v.alias("adjusted_discharges"))
    j = fin.select(*PY, "total_operating_expenses").join(disc, PY, "left")
    return j.select(
        *PY, "adjusted_discharges",
        F.try_divide(F.col("total_operating_expenses"), F.col("adjusted_discharges"))
        .alias("expense_per_adjusted_discharge"),
    )


def extend_kpis(
    kpis: DataFrame,
    per_discharge: DataFrame,
    ccr: DataFrame,
    bad_debt: DataFrame,
    receivables: DataFrame,
) -> DataFrame:
    """KPI table with the late KPIs added by key; ar_days replaced where receivables give one."""
    late = (
        per_discharge.select(*PY, "expense_per_adjusted_discharge")
        .join(ccr, PY, "full")
        .join(bad_debt.select(*PY, "bad_debt_charity_pct"), PY, "full")
        .join(receivables.select(*PY, "net_receivables", F.col("ar_days").alias("__ar")), PY, "full")
    )
    j = kpis.join(late, PY, "left")
    cols = [
        F.coalesce(F.col("__ar"), F.col("ar_days")).alias("ar_days") if c == "ar_days" else F.col(c)
        for c in kpis.columns
    ]
    return j.select(*cols, *LATE_KPI_COLUMNS)


STATEMENT_SHEETS = ["G000000", "G100000", "G200000", "G300000"]


# Worksheets feeding the KPI table: the four statements, uncompensated care
# and statistics.
KPI_INPUT_SHEETS = ["G000000", "G100000", "G200000", "G300000", "S100001", "S300001"]
RECEIVABLE_ACCOUNT = "Accounts Receivable"
ALLOWANCE_PATTERN = "Allowances%Receivable"


def kpi_inputs(report_cells: DataFrame, cost_reports: DataFrame, code_names: DataFrame) -> DataFrame:
    """Every per-provider-year input of the KPI table in one aggregate over one pass of the cell feed.

    The six worksheets are scanned once and shuffled once; the governed
    cells are resolved unrolled (balance sheet, fund-balance changes,
    uncompensated care, statistics, income line 00300) and rolled (patient
    revenue, revenue and expenses) where that shuffle put them, all columns
    of a line together. One aggregate on
    provider-year then yields the financial sums, the receivable rows (as a
    set, so a repeated account and value counts once; a provider-year holds
    a handful of them), the uncompensated-care parts, the reported
    cost-to-charge ratio and the adjusted discharges. No filter on the
    worksheet follows the shared shuffle, so Spark reuses it for both
    resolutions.
    """
    from costlens.operators.dimensions import attach_labels, unique_labels
    from costlens.operators.filings import resolve_latest
    from costlens.plans.cells import ROLLED_KEY, filed_by_parent, roll_latest

    filed = filed_by_parent(report_cells, cost_reports, KPI_INPUT_SHEETS, whole_lines=True)
    unrolled = resolve_latest(filed, [*ROLLED_KEY, "line_code", "col_code"], ["cell_value"])
    rolled = roll_latest(filed, ["cell_value"])
    labels = unique_labels(code_names)
    label_cols = ["level1", "level2", "level3", "acc_name", "line_name"]
    ws, line, col, v = F.col("worksheet"), F.col("line_code"), F.col("col_code"), F.col("cell_value")

    def tagged(df, kind):
        src = (
            F.when((ws == "G000000") & (v != 0), "bs").when(ws == "G100000", "fbc")
            if kind == "u" else
            F.when((ws == "G200000") & (v != 0), "rev").when((ws == "G300000") & (v != 0), "exp")
        )
        return attach_labels(df, labels, columns=label_cols).select(
            *PY, "worksheet", "line_code", "col_code", F.lit(kind).alias("kind"), src.alias("src"),
            *label_cols, v.alias("v"))

    rows = tagged(unrolled, "u").unionByName(tagged(rolled, "r"))
    v = F.col("v")
    u = F.col("kind") == "u"
    l1, l2, l3, acc, name = (F.col(c) for c in label_cols)
    assets, liabilities = l2 == "Assets", l2 == "Liabilities"
    s10 = u & (ws == "S100001") & line.isin("02000", "02500", "02600")
    receivable = (F.col("src") == "bs") & ((acc == RECEIVABLE_ACCOUNT) | acc.like(ALLOWANCE_PATTERN))

    def s10_sum(cond):
        return F.sum(F.when(s10, F.when(cond, v).otherwise(F.lit(0.0))))

    return rows.groupBy(*PY).agg(
        _src_sum("bs", assets & l3.contains("Current")).alias("current_assets"),
        _src_sum("bs", assets & l3.contains("Fixed")).alias("fixed_assets"),
        _src_sum("bs", assets).alias("total_assets"),
        _src_sum("bs", liabilities & l3.contains("Current")).alias("current_liabilities"),
        _src_sum("bs", liabilities).alias("total_liabilities"),
        _src_sum("bs", (l1 == "Fund Balances") | (l2 == "Fund Balances")).alias("fund_balance"),
        _src_sum("bs", acc.contains("Cash") | acc.contains("Marketable")).alias("cash_and_securities"),
        _src_sum("bs", acc.contains("receivable")).alias("accounts_receivable"),
        _src_sum("rev", name.contains("Inpatient")).alias("inpatient_revenue"),
        _src_sum("rev", name.contains("Outpatient")).alias("outpatient_revenue"),
        _src_sum("rev").alias("total_revenue"),
        _src_sum("exp").alias("total_operating_expenses"),
        _src_sum("fbc", acc == NET_INCOME_ACCOUNT).alias("__ni"),
        F.max(F.col("src").isNotNull()).alias("has_statement"),
        F.collect_set(F.when(receivable, F.struct(acc.alias("acc"), v.alias("v")))).alias("receivable_rows"),
        s10_sum((line == "02000") & (col == "00300")).alias("charity"),
        s10_sum(line == "02500").alias("bad_debt"),
        s10_sum((line == "02600") & (col == "00100")).alias("recoveries"),
        F.sum(F.when(u & (ws == "G300000") & (line == "00300") & (v > 0), v)).alias("net_patient_revenue"),
        F.max(F.when(u & (ws == "S100001") & (line == "00100") & (col == "00100") & (v > 0) & (v < 1.5), v))
        .alias("medicare_ccr"),
        F.max(F.when(u & (ws == "S300001") & (line == "01400") & (col == "01500") & (v > 0), v))
        .alias("adjusted_discharges"),
    )


def financials_from_inputs(inputs: DataFrame) -> DataFrame:
    """hospital_financials rows from the KPI inputs."""
    reported = F.when(F.col("__ni") != 0, F.col("__ni"))
    return inputs.filter(F.col("has_statement")).select(
        *PY, *FINANCIAL_COLUMNS[:-1],
        F.coalesce(reported, F.col("total_revenue") - F.col("total_operating_expenses")).alias("net_income"),
    )


def _receivable_sum(pred) -> Column:
    return F.aggregate(F.filter("receivable_rows", pred), F.lit(0.0), lambda acc, x: acc + x["v"])


def receivables_from_inputs(inputs: DataFrame) -> DataFrame:
    """net_receivables rows from the KPI inputs."""
    gross = _receivable_sum(lambda x: x["acc"] == RECEIVABLE_ACCOUNT)
    allow = _receivable_sum(lambda x: x["acc"].like(ALLOWANCE_PATTERN))
    r = inputs.filter(F.col("has_statement")).select(
        *PY, gross.alias("__gross"), allow.alias("__allow"), "total_revenue").filter(F.col("__gross") > 0)
    nr = F.greatest(F.col("__gross") + F.col("__allow"), F.lit(0.0))
    tr = F.col("total_revenue")
    return r.select(*PY, nr.alias("net_receivables"),
                    F.when((nr > 0) & (tr > 0), nr / (tr / 365.0)).alias("ar_days"))


def bad_debt_from_inputs(inputs: DataFrame) -> DataFrame:
    """bad_debt_charity rows from the KPI inputs."""
    npr = F.col("net_patient_revenue")
    pct_col = (F.col("charity") + F.col("bad_debt") - F.col("recoveries")) / npr * 100.0
    return inputs.filter(F.col("charity").isNotNull() & (npr > 0)).select(
        *PY, "charity", "bad_debt", "recoveries", "net_patient_revenue", pct_col.alias("bad_debt_charity_pct"),
    ).filter(F.col("bad_debt_charity_pct").between(0, 100))


def ccr_from_inputs(inputs: DataFrame) -> DataFrame:
    """medicare_ccr rows from the KPI inputs."""
    return inputs.filter(F.col("medicare_ccr").isNotNull()).select(*PY, "medicare_ccr")


def per_discharge_from_inputs(inputs: DataFrame) -> DataFrame:
    """expense_per_discharge rows from the KPI inputs (one per financials row)."""
    return inputs.filter(F.col("has_statement")).select(
        *PY, "adjusted_discharges",
        F.try_divide(F.col("total_operating_expenses"), F.col("adjusted_discharges"))
        .alias("expense_per_adjusted_discharge"),
    )


def extended_from_inputs(inputs: DataFrame) -> DataFrame:
    """The extended KPI table from the KPI inputs, without joins."""
    base = financials_from_inputs(inputs)
    kpis = kpis_from_financials(base.select("*"))
    late = inputs.filter(F.col("has_statement"))
    gross = _receivable_sum(lambda x: x["acc"] == RECEIVABLE_ACCOUNT)
    allow = _receivable_sum(lambda x: x["acc"].like(ALLOWANCE_PATTERN))
    nr = F.when(gross > 0, F.greatest(gross + allow, F.lit(0.0)))
    tr, npr = F.col("total_revenue"), F.col("net_patient_revenue")
    bd = (F.col("charity") + F.col("bad_debt") - F.col("recoveries")) / npr * 100.0
    late = late.select(
        *PY,
        F.try_divide(F.col("total_operating_expenses"), F.col("adjusted_discharges"))
        .alias("expense_per_adjusted_discharge"),
        "medicare_ccr",
        F.when(F.col("charity").isNotNull() & (npr > 0) & bd.between(0, 100), bd).alias("bad_debt_charity_pct"),
        nr.alias("net_receivables"),
        F.when((nr > 0) & (tr > 0), nr / (tr / 365.0)).alias("__ar"),
    )
    j = kpis.join(late, PY)
    cols = [F.coalesce(F.col("__ar"), F.col("ar_days")).alias("ar_days") if c == "ar_days" else F.col(c)
            for c in kpis.columns]
    return j.select(*cols, *LATE_KPI_COLUMNS)
