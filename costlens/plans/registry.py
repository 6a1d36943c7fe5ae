"""The catalogue of KPIs: a hierarchy of three levels with scores, target ranges and search tags.

What a KPI is computed from stands in the term table (see ``kpi_terms``); its
values come from there alone. The catalogue says how KPIs hang together and how
to read them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# (name, level, parent, unit, higher_is_better, impact, ease, target_low, target_high)
KPIS = [
    ("net_income_margin", 1, None, "%", True, 10, 4, 2, 4),
    ("operating_expense_ratio", 2, "net_income_margin", "%", False, 9, 5, 85, 95),
    ("fte_per_bed", 3, "operating_expense_ratio", "ratio", False, None, None, None, None),
    ("salary_pct_of_expenses", 3, "operating_expense_ratio", "%", False, None, None, None, None),
    ("non_operating_income_pct", 2, "net_income_margin", "%", True, 7, 3, 2, 5),
    ("investment_income_share", 3, "non_operating_income_pct", "%", True, None, None, None, None),
    ("donation_grant_pct", 3, "non_operating_income_pct", "%", True, None, None, None, None),
    ("payer_mix_medicare_pct", 2, "net_income_margin", "%", False, 8, 3, 30, 50),
    ("medicare_inpatient_days_pct", 3, "payer_mix_medicare_pct", "%", False, None, None, None, None),
    ("medicare_outpatient_revenue_pct", 3, "payer_mix_medicare_pct", "%", False, None, None, None, None),
    ("capital_cost_pct_of_expenses", 2, "net_income_margin", "%", False, 6, 2, 5, 10),
    ("depreciation_pct_of_capital", 3, "capital_cost_pct_of_expenses", "%", False, None, None, None, None),
    ("interest_expense_ratio", 3, "capital_cost_pct_of_expenses", "%", False, None, None, None, None),
    ("ar_days", 1, None, "days", False, 9, 7, 40, 50),
    ("denial_rate", 2, "ar_days", "%", False, 8, 6, 5, 10),
    ("medicare_denial_pct", 3, "denial_rate", "%", False, None, None, None, None),
    ("non_medicare_adjustment_pct", 3, "denial_rate", "%", False, None, None, None, None),
    ("payer_mix_commercial_pct", 2, "ar_days", "%", True, 7, 4, 30, 50),
    ("commercial_inpatient_pct", 3, "payer_mix_commercial_pct", "%", True, None, None, None, None),
    ("self_pay_pct", 3, "payer_mix_commercial_pct", "%", False, None, None, None, None),
    ("billing_efficiency_ratio", 2, "ar_days", "ratio", True, 7, 6, 0.8, 1.2),
    ("charges_per_discharge", 3, "billing_efficiency_ratio", "$", True, None, None, None, None),
    ("adjustment_pct_of_gross_rev", 3, "billing_efficiency_ratio", "%", False, None, None, None, None),
    ("collection_rate", 2, "ar_days", "%", True, 9, 6, 90, 98),
    ("cash_from_operations_pct", 3, "collection_rate", "%", True, None, None, None, None),
    ("ar_aging_over_90_days_pct", 3, "collection_rate", "%", False, None, None, None, None),
    ("operating_expense_per_adjusted_discharge", 1, None, "$", False, 9, 6, 8000, 12000),
    ("labor_cost_per_discharge", 2, "operating_expense_per_adjusted_discharge", "$", False, 9, 5, 4000, 7000),
    ("contract_labor_pct", 3, "labor_cost_per_discharge", "%", False, None, None, None, None),
    ("overtime_hours_pct", 3, "labor_cost_per_discharge", "%", False, None, None, None, None),
    ("supply_cost_per_discharge", 2, "operating_expense_per_adjusted_discharge", "$", False, 8, 6, 1500, 3000),
    ("drug_cost_pct", 3, "supply_cost_per_discharge", "%", False, None, None, None, None),
    ("implant_device_pct", 3, "supply_cost_per_discharge", "%", False, None, None, None, None),
    ("overhead_allocation_ratio", 2, "operating_expense_per_adjusted_discharge", "%", False, 7, 4, 15, 25),
    ("admin_general_pct", 3, "overhead_allocation_ratio", "%", False, None, None, None, None),
    ("maintenance_pct", 3, "overhead_allocation_ratio", "%", False, None, None, None, None),
    ("case_mix_index", 2, "operating_expense_per_adjusted_discharge", "index", True, 8, 3, 1.2, 1.6),
    ("drg_weight_average", 3, "case_mix_index", "index", True, None, None, None, None),
    ("transfer_adjusted_cmi", 3, "case_mix_index", "index", True, None, None, None, None),
    ("medicare_ccr", 1, None, "ratio", False, 7, 5, 0.2, 0.4),
    ("ancillary_cost_ratio", 2, "medicare_ccr", "ratio", False, 7, 5, 0.15, 0.35),
    ("lab_ccr", 3, "ancillary_cost_ratio", "ratio", False, None, None, None, None),
    ("radiology_ccr", 3, "ancillary_cost_ratio", "ratio", False, None, None, None, None),
    ("charge_inflation_rate", 2, "medicare_ccr", "%", True, 6, 6, 2, 5),
    ("inpatient_charge_pct", 3, "charge_inflation_rate", "%", False, None, None, None, None),
    ("outpatient_charge_pct", 3, "charge_inflation_rate", "%", True, None, None, None, None),
    ("adjustment_impact_on_costs", 2, "medicare_ccr", "%", False, 6, 4, 1, 5),
    ("non_allowable_pct", 3, "adjustment_impact_on_costs", "%", False, None, None, None, None),
    ("rce_disallowance_pct", 3, "adjustment_impact_on_costs", "%", False, None, None, None, None),
    ("utilization_mix", 2, "medicare_ccr", "ratio", True, 7, 4, 0.4, 0.6),
    ("er_visit_pct", 3, "utilization_mix", "%", False, None, None, None, None),
    ("clinic_visit_pct", 3, "utilization_mix", "%", True, None, None, None, None),
    ("bad_debt_charity_pct", 1, None, "%", False, 8, 5, 3, 8),
    ("charity_care_charge_ratio", 2, "bad_debt_charity_pct", "%", False, 7, 5, 2, 6),
    ("insured_charity_pct", 3, "charity_care_charge_ratio", "%", False, None, None, None, None),
    ("non_covered_charity_pct", 3, "charity_care_charge_ratio", "%", False, None, None, None, None),
    ("bad_debt_recovery_rate", 2, "bad_debt_charity_pct", "%", True, 7, 6, 10, 30),
    ("medicare_bad_debt_pct", 3, "bad_debt_recovery_rate", "%", False, None, None, None, None),
    ("non_medicare_bad_debt_pct", 3, "bad_debt_recovery_rate", "%", False, None, None, None, None),
    ("uninsured_patient_pct", 2, "bad_debt_charity_pct", "%", False, 8, 4, 5, 15),
    ("uninsured_inpatient_pct", 3, "uninsured_patient_pct", "%", False, None, None, None, None),
    ("uninsured_op_pct", 3, "uninsured_patient_pct", "%", False, None, None, None, None),
    ("medicaid_shortfall_pct", 2, "bad_debt_charity_pct", "%", False, 7, 3, 0, 5),
    ("medicaid_days_pct", 3, "medicaid_shortfall_pct", "%", False, None, None, None, None),
    ("medicaid_payment_to_cost", 3, "medicaid_shortfall_pct", "ratio", True, None, None, None, None),
    ("current_ratio", 1, None, "ratio", True, 9, 5, 1.5, 2.5),
    ("cash_equivalents_pct_of_assets", 2, "current_ratio", "%", True, 8, 5, 10, 30),
    ("operating_cash_flow", 3, "cash_equivalents_pct_of_assets", "$M", True, None, None, None, None),
    ("investment_returns", 3, "cash_equivalents_pct_of_assets", "%", True, None, None, None, None),
    ("current_liabilities_ratio", 2, "current_ratio", "%", False, 7, 5, 20, 40),
    ("accounts_payable_pct", 3, "current_liabilities_ratio", "%", False, None, None, None, None),
    ("short_term_debt_pct", 3, "current_liabilities_ratio", "%", False, None, None, None, None),
    ("inventory_turnover", 2, "current_ratio", "ratio", True, 6, 6, 20, 40),
    ("supply_expense_pct", 3, "inventory_turnover", "%", False, None, None, None, None),
    ("days_in_inventory", 3, "inventory_turnover", "days", False, None, None, None, None),
    ("fund_balance_pct_change", 2, "current_ratio", "%", True, 7, 4, 2, 8),
    ("retained_earnings_pct", 3, "fund_balance_pct_change", "%", True, None, None, None, None),
    ("depreciation_impact", 3, "fund_balance_pct_change", "%", False, None, None, None, None),
]

# Two other ways to arrange the same KPIs: (hierarchy, name, level, parent).
COST_FOCUSED = [
    ("cost_focused", "operating_expense_per_adjusted_discharge", 1, None),
    ("cost_focused", "labor_cost_per_discharge", 2, "operating_expense_per_adjusted_discharge"),
    ("cost_focused", "supply_cost_per_discharge", 2, "operating_expense_per_adjusted_discharge"),
    ("cost_focused", "overhead_allocation_ratio", 2, "operating_expense_per_adjusted_discharge"),
    ("cost_focused", "operating_expense_ratio", 1, None),
    ("cost_focused", "capital_cost_pct_of_expenses", 1, None),
]
REVENUE_FOCUSED = [
    ("revenue_focused", "ar_days", 1, None),
    ("revenue_focused", "denial_rate", 2, "ar_days"),
    ("revenue_focused", "collection_rate", 2, "ar_days"),
    ("revenue_focused", "billing_efficiency_ratio", 2, "ar_days"),
    ("revenue_focused", "non_operating_income_pct", 1, None),
    ("revenue_focused", "payer_mix_commercial_pct", 1, None),
]

#: Search tags by the worksheets that a KPI is computed from.
WORKSHEET_TAGS = {
    "A": "expenses", "B": "cost allocation", "C": "charges", "D": "charges", "E": "settlement", "G000000": "balance sheet", "G100000": "fund balance",
    "G200000": "patient revenue", "G300000": "income statement", "S1": "uncompensated care", "S3": "statistics",
}


def kpi_metadata(spark: SparkSession) -> DataFrame:
    """One row per KPI of the hierarchy (78 rows)."""
    rows = [(*row[:7], *[None if x is None else float(x) for x in row[7:]]) for row in KPIS]
    return spark.createDataFrame(rows, "kpi_name string, level int, parent string, unit string, higher_is_better boolean, impact int, ease int, target_low double, target_high double")


def hierarchies(spark: SparkSession) -> DataFrame:
    """Parent links of the main hierarchy and the two alternative views."""
    main = [("main", name, level, parent) for name, level, parent, *_ in KPIS]
    return spark.createDataFrame(main + COST_FOCUSED + REVENUE_FOCUSED, "hierarchy string, kpi_name string, level int, parent string")


def kpi_catalogue(spark: SparkSession, terms: DataFrame) -> DataFrame:
    """Every KPI with its ``category`` (the top KPI it belongs to) and ``tags``.

    Tags name the statements behind a KPI, and whether it is a share, compares
    with the prior year or has a target range.
    """
    parents = {name: parent for name, _, parent, *_ in KPIS}

    def top(name: str) -> str:
        return top(parents[name]) if parents[name] else name

    sheet = F.coalesce(*[F.when(F.col("worksheet").startswith(start), tag) for start, tag in WORKSHEET_TAGS.items()], F.lit("other"))
    sources = terms.groupBy("kpi_name").agg(
        F.collect_set(sheet).alias("sources"), F.max(F.col("side") == "denominator").alias("is_ratio"), F.max(F.col("year_shift") != 0).alias("looks_back"))
    categories = spark.createDataFrame([(name, top(name)) for name in parents], "kpi_name string, category string")
    tags = F.concat(F.coalesce("sources", F.array().cast("array<string>")), F.array_compact(F.array(
        F.when(F.col("is_ratio"), "ratio"), F.when(F.col("looks_back"), "prior year"), F.when(F.col("target_low").isNotNull(), "target range"))))
    return kpi_metadata(spark).join(categories, "kpi_name").join(sources, "kpi_name", "left").select(
        "kpi_name", "category", "level", "parent", "unit", "higher_is_better", "target_low", "target_high", F.array_sort(tags).alias("tags"))


def search_catalogue(
    catalogue: DataFrame, category: str | None = None, tags: Sequence[str] = (), level: int | None = None, kpis: Sequence[str] | None = None
) -> DataFrame:
    """Catalogue rows of a category and level that have all ``tags``, with ``known`` true.

    With ``kpis`` only these are looked up, and each one that isn't in the
    catalogue comes back with ``known`` false. Names are compared ignoring case.
    """
    wanted = F.lit(True)
    if category is not None:
        wanted &= F.col("category") == category.lower()
    if level is not None:
        wanted &= F.col("level") == level
    for tag in tags:
        wanted &= F.array_contains("tags", tag)
    if kpis is None:
        return catalogue.filter(wanted).withColumn("known", F.lit(True))
    asked = catalogue.sparkSession.createDataFrame([(name.lower(),) for name in dict.fromkeys(kpis)], "kpi_name string").distinct()
    found = asked.join(catalogue.withColumn("known", F.lit(True)), "kpi_name", "left").withColumn("known", F.coalesce("known", F.lit(False)))
    return found.filter(wanted | ~F.col("known"))


def hierarchy_paths(hier: DataFrame, meta: DataFrame, values: DataFrame | None = None) -> DataFrame:
    """Each KPI of each hierarchy with parent, children, lineage from the root and all descendants.

    Depth is at most three, so lineage takes two self-joins and descendants
    are children plus grandchildren. With ``values``, adds how many
    providers have a value for the KPI.
    """
    h = hier
    p1 = h.select("hierarchy", F.col("kpi_name").alias("parent"), F.col("parent").alias("grandparent"))
    lin = h.join(p1, ["hierarchy", "parent"], "left")
    lineage = F.filter(F.array(F.col("grandparent"), F.col("parent"), F.col("kpi_name")), lambda x: x.isNotNull())
    kids = h.filter(F.col("parent").isNotNull()).groupBy("hierarchy", F.col("parent").alias("kpi_name")).agg(
        F.array_sort(F.collect_list("kpi_name")).alias("children"))
    grand = h.alias("c").join(h.alias("g"), (F.col("c.hierarchy") == F.col("g.hierarchy"))
                              & (F.col("g.parent") == F.col("c.kpi_name"))) \
        .groupBy(F.col("c.hierarchy").alias("hierarchy"), F.col("c.parent").alias("kpi_name")) \
        .agg(F.collect_list(F.col("g.kpi_name")).alias("__grand"))
    out = (
        lin.select("hierarchy", "kpi_name", "level", "parent", lineage.alias("lineage"))
        .join(kids, ["hierarchy", "kpi_name"], "left")
        .join(grand, ["hierarchy", "kpi_name"], "left")
    )
    children = F.coalesce(F.col("children"), F.array().cast("array<string>"))
    desc = F.array_sort(F.concat(children, F.coalesce(F.col("__grand"), F.array().cast("array<string>"))))
    out = out.select("hierarchy", "kpi_name", "level", "parent", children.alias("children"),
                     F.col("lineage"), desc.alias("descendants"))
    out = out.join(F.broadcast(meta.select("kpi_name", "unit")), "kpi_name", "left")
    if values is not None:
        cov = values.filter(F.col("value").isNotNull()).groupBy("kpi_name").agg(
            F.count_distinct("provider_ccn").alias("providers_with_value"))
        out = out.join(cov, "kpi_name", "left").withColumn(
            "providers_with_value", F.coalesce(F.col("providers_with_value"), F.lit(0)).cast("bigint"))
    return out


def versus_target(values: DataFrame, meta: DataFrame) -> DataFrame:
    """Each KPI value against its target range: 'below', 'within' or 'above' (null without value or range)."""
    m = meta.select("kpi_name", "target_low", "target_high", "higher_is_better")
    j = values.filter(F.col("value").isNotNull()).join(F.broadcast(m), "kpi_name") \
        .filter(F.col("target_low").isNotNull())
    v = F.col("value")
    status = F.when(v < F.col("target_low"), "below").when(v > F.col("target_high"), "above").otherwise("within")
    good = F.when(status == "within", True).when(F.col("higher_is_better"), status == "above") \
        .otherwise(status == "below")
    return j.select("provider_ccn", "fiscal_year", "kpi_name", "value", "target_low", "target_high",
                    status.alias("status"), good.alias("on_good_side"))


def kpi_drivers(values: DataFrame, hier: DataFrame, n_years: int = 5, hierarchy: str = "main") -> DataFrame:
    """Drill-down from each KPI to all its child KPIs: the child's value in the year and its recent series.

    One row per provider, fiscal year, parent KPI and child KPI; a child without
    a value has a null one. The series holds the child's values over the
    provider's last ``n_years`` reported years up to that year, ascending.
    """
    # A catalogue of fixed size: one entry per child.
    links = hier.filter((F.col("hierarchy") == hierarchy) & F.col("parent").isNotNull()).select("parent", "kpi_name").collect()
    pairs = F.array(*[F.struct(F.lit(parent).alias("kpi_name"), F.lit(child).alias("child_kpi")) for parent, child in links])
    recent = Window.partitionBy("provider_ccn").orderBy("fiscal_year").rowsBetween(1 - n_years, Window.currentRow)
    # All values of a provider-year in one map of fixed size, so a child is looked up and never joined.
    years = values.groupBy("provider_ccn", "fiscal_year").agg(F.map_from_entries(F.collect_list(F.struct("kpi_name", "value"))).alias("values")).withColumn(
        "recent", F.collect_list(F.struct("fiscal_year", "values")).over(recent))
    parents = years.select("*", F.inline(pairs))
    series = F.transform("recent", lambda y: F.struct(y["fiscal_year"].alias("fiscal_year"), F.try_element_at(y["values"], F.col("child_kpi")).alias("value")))
    return parents.select(
        "provider_ccn", "fiscal_year", "kpi_name", F.try_element_at("values", F.col("kpi_name")).alias("parent_value"), "child_kpi",
        F.try_element_at("values", F.col("child_kpi")).alias("child_value"), series.alias("series"))
