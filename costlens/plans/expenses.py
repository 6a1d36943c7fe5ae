"""Expense detail and utilisation measures from governed cells."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costlens.functions.ratios import ratio

PY = ["provider_ccn", "fiscal_year"]

# Expense categories by line code of the expense trial balance: name, type, and the lines as single codes or
# (first, last) ranges. Other lines are 'Other'.
EXPENSE_CATEGORIES = [
    ("Buildings and equipment", "Capital", ["00100", "00200", "00300"]),
    ("Staff benefits", "Support", ["00400"]),
    ("Administration", "Support", ["00500"]),
    ("Plant and housekeeping", "Support", [("00600", "00900")]),
    ("Food service", "Support", ["01000", "01100"]),
    ("Nursing management", "Support", ["01300"]),
    ("Records and social work", "Support", ["01600", "01700"]),
    ("Training of staff", "Teaching", ["02100", "02200", "02300"]),
    ("Inpatient care", "Inpatient", [("03000", "04699")]),
    ("Imaging", "Ancillary", ["05000", "05100", "05200", "05300", "05400"]),
    ("Laboratory", "Ancillary", ["05500", "05600"]),
    ("Blood", "Ancillary", ["05700", "05800"]),
    ("Surgery", "Ancillary", ["06000", "06100"]),
    ("Anaesthesia", "Ancillary", ["06200"]),
    ("Heart care", "Ancillary", ["06400", "06500"]),
    ("Drugs", "Ancillary", ["06800"]),
    ("Physical therapy", "Ancillary", ["07000"]),
    ("Occupational therapy", "Ancillary", ["07100"]),
    ("Speech therapy", "Ancillary", ["07200"]),
    ("Clinics and observation", "Outpatient", ["08800", "08900", "09000", "09200", "09300"]),
    ("Emergency", "Outpatient", ["09100"]),
    ("Home care, dialysis and transport", "Other services", [("09400", "10199")]),
]

# Expense columns of the trial balance.
AMOUNT_KINDS = {"00300": "Total_Before_Adjustments", "00700": "Final_Adjusted"}
# Lines that repeat the sum of the others.
TOTAL_LINES = ["11800", "20000"]


def expense_category() -> Column:
    """Category of a line code as a struct of ``category`` and ``category_type``, without a join."""
    line = F.col("line_code")
    named = lambda name, kind: F.struct(F.lit(name).alias("category"), F.lit(kind).alias("category_type"))
    holds = lambda code: line == code if isinstance(code, str) else line.between(*code)
    matches = [F.when(reduce(or_, map(holds, codes)), named(name, kind)) for name, kind, codes in EXPENSE_CATEGORIES]
    return F.coalesce(*matches, named("Other", "Other"))


def load_expense_detail(cells: DataFrame) -> DataFrame:
    """Non-zero expenses of the trial balance, before and after adjustments, tagged with a category."""
    sheet = cells.filter((F.col("worksheet") == "A000000") & F.col("col_code").isin(*AMOUNT_KINDS) & (F.col("cell_value") != 0))
    kind = F.coalesce(*[F.when(F.col("col_code") == code, name) for code, name in AMOUNT_KINDS.items()])
    return sheet.withColumn("c", expense_category()).select(
        "provider_ccn", "state_code", "fiscal_year", "report_id", "line_code", "col_code", kind.alias("amount_kind"), "c.*", "cell_value")


def expense_by_category(detail: DataFrame) -> DataFrame:
    """Final adjusted expenses of every provider-year by category, with shares, totals by type and ranks."""
    final = detail.filter((F.col("amount_kind") == "Final_Adjusted") & ~F.col("line_code").isin(TOTAL_LINES))
    totals = final.groupBy(*PY, "category", "category_type").agg(F.sum("cell_value").alias("total"))
    year = Window.partitionBy(*PY)
    return totals.select(
        *PY, "category", "category_type", "total", F.sum("total").over(Window.partitionBy(*PY, "category_type")).alias("type_total"),
        ratio("total", F.sum("total").over(year), 100.0, guard="nonzero").alias("share_pct"), F.rank().over(year.orderBy(F.desc("total"))).alias("rank"))


# Statistics cells of worksheet S300001 (line 01400 is the all-patients total
# row), as (name, line, column).
UTILIZATION_CELLS = [
    ("beds", "01400", "00200"),
    ("bed_days_available", "01400", "00300"),
    ("inpatient_days", "01400", "00800"),
    ("discharges", "01400", "01500"),
]
UTILIZATION_WORKSHEETS = ["S300001", "G300000"]


def utilization_kpis(cells: DataFrame) -> DataFrame:
    """Average daily census, occupancy, length of stay and revenue and cost per day and per discharge.

    Days and discharges come from the all-patients row of the statistics
    worksheet; revenue and cost are net patient revenue and operating
    expenses of the revenue-and-expenses statement. Ratios are null when
    their base is missing or not positive.
    """
    s3 = cells.filter(F.col("worksheet") == "S300001")
    g3 = cells.filter((F.col("worksheet") == "G300000") & (F.col("col_code") == "00100"))
    stats = s3.groupBy(*PY).agg(*[
        F.max(F.when((F.col("line_code") == ln) & (F.col("col_code") == cl), F.col("cell_value"))).alias(n)
        for n, ln, cl in UTILIZATION_CELLS
    ])
    money = g3.groupBy(*PY).agg(
        F.max(F.when(F.col("line_code") == "00300", F.col("cell_value"))).alias("net_patient_revenue"),
        F.max(F.when(F.col("line_code") == "00400", F.col("cell_value"))).alias("operating_expenses"),
    )
    j = stats.join(money, PY, "left")
    c = F.col

    def per(n, d):
        return F.when(c(d) > 0, c(n) / c(d))

    return j.select(
        *PY, "beds", "bed_days_available", "inpatient_days", "discharges",
        F.when(c("inpatient_days") > 0, c("inpatient_days") / 365.0).alias("average_daily_census"),
        (per("inpatient_days", "bed_days_available") * 100).alias("occupancy_pct"),
        per("inpatient_days", "discharges").alias("average_length_of_stay"),
        per("net_patient_revenue", "inpatient_days").alias("revenue_per_patient_day"),
        per("operating_expenses", "inpatient_days").alias("cost_per_patient_day"),
        per("net_patient_revenue", "discharges").alias("revenue_per_discharge"),
        per("operating_expenses", "discharges").alias("cost_per_discharge"),
    )
