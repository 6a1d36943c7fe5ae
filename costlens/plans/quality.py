"""Data-quality checks over feeds, governed cells and loaded tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlens.functions.codes import fiscal_year_of, normalize_ccn

PY = ["provider_ccn", "fiscal_year"]

# Worksheets whose codes should all carry a label.
LABELLED_STATEMENTS = ["G000000", "G100000", "G200000", "G300000", "A000000"]

# Worksheets every governing report is expected to hold.
REQUIRED_WORKSHEETS = ["G000000", "G100000", "G200000", "G300000", "A000000", "S300001"]


def validate_report_headers(cost_reports: DataFrame) -> DataFrame:
    """Each header with the rules it fails (ccn, fiscal_year, state, status, in that order)."""
    ccn = F.trim(F.col("provider_ccn"))
    ccn_ok = ccn.rlike("^[0-9]{1,6}$") & ccn.try_cast("int").between(1, 999999)
    fy = fiscal_year_of("fy_end")
    fy_ok = fy.isNotNull() & fy.between(2000, 2030)
    state = F.substring(normalize_ccn("provider_ccn"), 1, 2)
    state_ok = state.rlike("^[0-9]{2}$") & state.try_cast("int").between(1, 99)
    status_ok = F.col("report_status").isNotNull()
    reasons = F.array_compact(F.array(
        F.when(~F.coalesce(ccn_ok, F.lit(False)), F.lit("ccn")),
        F.when(~F.coalesce(fy_ok, F.lit(False)), F.lit("fiscal_year")),
        F.when(~F.coalesce(state_ok, F.lit(False)), F.lit("state")),
        F.when(~status_ok, F.lit("status")),
    ))
    return cost_reports.select("report_id", (F.size(reasons) == 0).alias("is_valid"), reasons.alias("reasons"))


def unmatched_codes(cells: DataFrame, code_names: DataFrame) -> DataFrame:
    """Cell codes of the labelled statements with no code-name row, with cell and provider counts."""
    keys = ["worksheet", "line_code", "col_code"]
    counts = cells.filter(F.col("worksheet").isin(LABELLED_STATEMENTS)).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("cells"),
        F.count_distinct("provider_ccn").alias("providers"),
    )
    labelled = code_names.select(*keys).distinct()
    return counts.join(F.broadcast(labelled), keys, "left_anti")


def availability_band(records) -> F.Column:
    r = F.col(records) if isinstance(records, str) else records
    return F.when(r == 0, "none").when(r < 10, "minimal").when(r < 100, "partial").otherwise("full")


def data_availability(tables: Mapping[str, DataFrame], cells: DataFrame) -> DataFrame:
    """Rows per loaded table, provider and year over every provider-year with governed cells."""
    counts = None
    for name, df in tables.items():
        c = df.groupBy(*PY).agg(F.count(F.lit(1)).alias("records")).withColumn("table_name", F.lit(name))
        counts = c if counts is None else counts.unionByName(c)
    years = cells.select(*PY).distinct().withColumn("table_name", F.explode(F.array(*[F.lit(n) for n in tables])))
    j = years.join(counts, ["table_name", *PY], "left")
    records = F.coalesce(F.col("records"), F.lit(0)).cast("bigint")
    return j.select("table_name", *PY, records.alias("records"), availability_band(records).alias("band"))


def table_inventory(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows, hospitals and year span of each loaded table."""
    out = None
    for name, df in tables.items():
        a = df.agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("provider_ccn").alias("hospitals"),
            F.min("fiscal_year").alias("first_year"),
            F.max("fiscal_year").alias("last_year"),
        ).select(F.lit(name).alias("table_name"), "*")
        out = a if out is None else out.unionByName(a)
    return out


def presence_matrix(latest_report: DataFrame, years: Sequence[int] = range(2011, 2025)) -> DataFrame:
    """0/1 per provider and fiscal year: did it file a report for that year."""
    return latest_report.groupBy("provider_ccn").agg(*[
        F.max(F.when(F.col("fiscal_year") == y, 1).otherwise(0)).cast("bigint").alias(f"y{y}") for y in years
    ])


def worksheet_summary(cells: DataFrame) -> DataFrame:
    """Governed cells and providers per worksheet, state and fiscal year."""
    return cells.groupBy("worksheet", "state_code", "fiscal_year").agg(
        F.count(F.lit(1)).alias("cells"),
        F.count_distinct("provider_ccn").alias("providers"),
    )


def incomplete_years(latest_report: DataFrame, n: int = 5) -> DataFrame:
    """Providers that reported fewer than ``n`` fiscal years."""
    return latest_report.groupBy("provider_ccn").agg(
        F.count_distinct("fiscal_year").alias("years"),
        F.min("fiscal_year").alias("first_year"),
        F.max("fiscal_year").alias("last_year"),
    ).filter(F.col("years") < n)


def required_worksheets(latest_report: DataFrame, cells: DataFrame,
                        required: Sequence[str] = REQUIRED_WORKSHEETS) -> DataFrame:
    """Per governing report and required worksheet: 'Present' or 'Missing'."""
    want = latest_report.select(*PY).withColumn("worksheet", F.explode(F.array(*[F.lit(w) for w in required])))
    have = cells.filter(F.col("worksheet").isin(list(required))).select(*PY, "worksheet").distinct() \
        .withColumn("__has", F.lit(True))
    j = want.join(have, [*PY, "worksheet"], "left")
    return j.select(*PY, "worksheet",
                    F.when(F.col("__has").isNotNull(), "Present").otherwise("Missing").alias("status"))


def reconcile_totals(cells: DataFrame) -> DataFrame:
    """Detail sub-lines summed to their parent line and compared with the parent's value.

    The last two digits of a line code number its sub-lines; codes may be of any length.
    """
    line, value = F.col("line_code"), F.col("cell_value")
    parent = F.concat(F.substring(line, F.lit(1), F.length(line) - 2), F.lit("00"))
    is_parent = line.endswith("00")
    summed = cells.groupBy(*PY, "worksheet", parent.alias("parent_line"), "col_code").agg(
        F.sum(F.when(~is_parent, value)).alias("detail_sum"), F.max(F.when(is_parent, value)).alias("reported"), F.count_if(~is_parent).alias("details"))
    return summed.filter("details > 0").select(
        *PY, "worksheet", "parent_line", "col_code", "detail_sum", "reported", (F.col("reported") - F.col("detail_sum")).alias("difference"))


def _lines(cells: DataFrame, worksheet: str, col: str, lines: Mapping[str, str]) -> DataFrame:
    return cells.filter((F.col("worksheet") == worksheet) & (F.col("col_code") == col)).groupBy(*PY).agg(*[
        F.max(F.when(F.col("line_code") == code, F.col("cell_value"))).alias(name) for name, code in lines.items()
    ])


def balance_check(cells: DataFrame) -> DataFrame:
    """Assets against liabilities plus fund balances; only sheets off by more than 0.01."""
    w = _lines(cells, "G000000", "00100", {
        "total_assets": "03600", "total_liabilities": "05100", "total_fund_balances": "05900"})
    diff = F.col("total_assets") - (F.col("total_liabilities") + F.col("total_fund_balances"))
    out = w.filter(F.col("total_assets").isNotNull() & F.col("total_liabilities").isNotNull()
                   & F.col("total_fund_balances").isNotNull()).withColumn("balance_check", diff)
    a = F.abs(F.col("balance_check"))
    return out.filter(a > 0.01).select(
        *PY, "total_assets", "total_liabilities", "total_fund_balances", "balance_check",
        F.when(a < 1, "PASS").when(a < 100, "WARNING").otherwise("FAIL").alias("validation_status"),
    )


def income_check(cells: DataFrame, tolerance: float = 1.0) -> DataFrame:
    """Net income recomputed from its parts and compared with the reported line."""
    w = _lines(cells, "G300000", "00100", {
        "npr": "00300", "opex": "00400", "other": "02500", "other_exp": "02800", "ni": "02900"})
    z = [F.coalesce(F.col(c), F.lit(0.0)) for c in ["npr", "opex", "other", "other_exp"]]
    recomputed = z[0] - z[1] + z[2] - z[3]
    out = w.filter(F.col("ni").isNotNull()).select(
        *PY, F.col("ni").alias("reported_net_income"), recomputed.alias("recomputed"))
    var = F.col("reported_net_income") - F.col("recomputed")
    return out.select(*PY, "reported_net_income", "recomputed", var.alias("variance"),
                      F.when(F.abs(var) <= tolerance, "PASS").otherwise("FAIL").alias("status"))


def fund_balance_roll(cells: DataFrame) -> DataFrame:
    """Beginning, ending and change of the general fund balance."""
    w = _lines(cells, "G100000", "00100", {"beginning": "00100", "ending": "01900", "net_income": "00200"})
    return w.filter(F.col("beginning").isNotNull() | F.col("ending").isNotNull()).select(
        *PY, "beginning", "ending", (F.col("ending") - F.col("beginning")).alias("change"), "net_income")


def kpi_fill_rates(kpis: DataFrame, kpi_names: Sequence[str]) -> DataFrame:
    """Rows and filled values per KPI column, in one pass over the table."""
    counts = kpis.agg(F.count(F.lit(1)).alias("__rows"), *[F.count(F.col(k)).alias(k) for k in kpi_names])
    stacked = counts.select(F.explode(F.array(*[
        F.struct(F.lit(k).alias("kpi_name"), F.col("__rows").alias("rows"), F.col(k).alias("filled"))
        for k in kpi_names
    ])).alias("s")).select("s.*")
    return stacked.withColumn(
        "fill_pct", F.when(F.col("rows") > 0, F.col("filled") / F.col("rows") * 100.0))


# The loaded statement tables: (table, worksheet, resolved unrolled or rolled, zero values dropped).
LOADED_TABLES = [
    ("load_balance_sheet", "G000000", "u", True),
    ("load_fund_balance_changes", "G100000", "u", False),
    ("load_patient_revenue", "G200000", "r", True),
    ("load_revenue_expenses", "G300000", "r", True),
    ("load_costs_a000", "A000000", "r", False),
    ("load_costs_b100", "B000001", "r", False),
]


def statement_row_counts(report_cells: DataFrame, cost_reports: DataFrame) -> DataFrame:
    """Rows each loaded table holds per provider-year, for every provider-year with governed cells.

    The worksheets of all tables are resolved in one pass with one shuffle, each
    rolled or as filed like its table; all columns of a line stay together, so
    computed cost-allocation columns are counted from per-line sums in place.
    """
    from costlens.plans.cells import governed_provider_years, rolled_latest_cells
    from costlens.plans.statements import EXTRA_COLUMN, SUBTOTAL_COLUMN, SUBTOTAL_COLUMNS, TOTAL_COLUMN

    as_filed = [sheet for _, sheet, kind, _ in LOADED_TABLES if kind == "u"]
    rows = rolled_latest_cells(report_cells, cost_reports, [sheet for _, sheet, *_ in LOADED_TABLES], whole_lines=True, as_filed=as_filed)
    ws, col, v = F.col("worksheet"), F.col("col_code"), F.col("cell_value")

    def is_row(sheet, drop_zero):
        return (ws == sheet) & (v != 0) if drop_zero else ws == sheet

    b100 = is_row("B000001", False)
    in_sub = col.isin(SUBTOTAL_COLUMNS)
    per_line = rows.groupBy(*PY, "worksheet", "line_code").agg(
        *[F.count(F.when(is_row(sheet, drop_zero), 1)).alias(name) for name, sheet, _, drop_zero in LOADED_TABLES],
        F.sum(F.when(b100 & in_sub, v)).alias("__sub"),
        F.sum(F.when(b100 & (col == EXTRA_COLUMN), v)).alias("__extra"),
        F.max(b100 & (in_sub | (col == EXTRA_COLUMN))).alias("__contributes"),
        F.max(b100 & (col == SUBTOTAL_COLUMN)).alias("__has_sub"),
        F.max(b100 & (col == TOTAL_COLUMN)).alias("__has_total"),
    )
    sub = F.coalesce(F.col("__sub"), F.lit(0.0))
    total = sub + F.coalesce(F.col("__extra"), F.lit(0.0))
    computed = (
        F.when(F.col("__contributes") & (sub != 0) & ~F.col("__has_sub"), 1).otherwise(0)
        + F.when(F.col("__contributes") & (total != 0) & ~F.col("__has_total"), 1).otherwise(0)
    )
    names = [name for name, *_ in LOADED_TABLES]
    per_line = per_line.withColumn("load_costs_b100", F.col("load_costs_b100") + computed)
    every_year = governed_provider_years(report_cells, cost_reports).withColumns({n: F.lit(0) for n in names})
    return per_line.select(*PY, *names).unionByName(every_year).groupBy(*PY).agg(*[F.sum(n).cast("bigint").alias(n) for n in names])


def data_availability_from_counts(counts: DataFrame) -> DataFrame:
    """data_availability rows from per-provider-year table counts."""
    names = [name for name, *_ in LOADED_TABLES]
    stacked = counts.select(*PY, F.explode(F.array(*[
        F.struct(F.lit(n).alias("table_name"), F.col(n).alias("records")) for n in names
    ])).alias("s")).select("s.table_name", *PY, F.col("s.records").cast("bigint").alias("records"))
    return stacked.withColumn("band", availability_band("records"))


def table_inventory_from_counts(counts: DataFrame) -> DataFrame:
    """table_inventory rows from per-provider-year table counts; a table without records has 0 rows and no years."""

    def entry(name: str) -> F.Column:
        filled = lambda column: F.when(F.col(name) > 0, F.col(column))
        return F.struct(
            F.lit(name).alias("table_name"), F.coalesce(F.sum(name), F.lit(0)).cast("bigint").alias("rows"), F.count_distinct(filled("provider_ccn")).alias("hospitals"),
            F.min(filled("fiscal_year")).alias("first_year"), F.max(filled("fiscal_year")).alias("last_year"))

    return counts.agg(F.array(*[entry(name) for name, *_ in LOADED_TABLES]).alias("tables")).select(F.inline("tables"))


def quarantined_headers(cost_reports: DataFrame) -> DataFrame:
    """Report headers failing a rule, with the reasons, kept aside from the loads."""
    checked = validate_report_headers(cost_reports)
    return cost_reports.join(checked.filter(~F.col("is_valid")).select("report_id", "reasons"), "report_id")
