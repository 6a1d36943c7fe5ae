"""Composed account names of the loaded statements and their parts.

Every statement row gets one account name composed from its labels: fund,
class, category, centre and detail, each written as words joined by '_'
(punctuation removed) and the parts joined by '__'. ``split_account`` turns
a composed name back into its parts and four flags, so names travel as one
column and are parsed without a lookup.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costlens.plans.cells import in_tasks

PART_SEPARATOR = "__"
PARTS = ["fund", "class", "category", "centre", "detail"]


def _word_part(c: Column) -> Column:
    cleaned = F.trim(F.regexp_replace(F.coalesce(c, F.lit("")), "[^A-Za-z0-9 ]", " "))
    return F.regexp_replace(cleaned, "\\s+", "_")


def compose_account_name(fund, klass, category, centre, detail) -> Column:
    """Account name from five label parts; a missing part is left empty."""
    return F.concat_ws(PART_SEPARATOR, *[_word_part(F.col(c) if isinstance(c, str) else c)
                                         for c in (fund, klass, category, centre, detail)])


def split_account(name: Column) -> list[Column]:
    """Parts and flags of a composed account name.

    Flags: is_total (centre starts with 'Total'), is_contra (allowances and
    accumulated depreciation), is_current (category mentions Current),
    is_fund_balance (class is Fund Balances).
    """
    parts = [F.nullif(F.split_part(name, F.lit(PART_SEPARATOR), F.lit(i + 1)), F.lit("")).alias(p)
             for i, p in enumerate(PARTS)]
    centre = F.lower(F.coalesce(F.split_part(name, F.lit(PART_SEPARATOR), F.lit(4)), F.lit("")))
    category = F.lower(F.split_part(name, F.lit(PART_SEPARATOR), F.lit(3)))
    klass = F.split_part(name, F.lit(PART_SEPARATOR), F.lit(2))
    flags = [
        centre.startswith("total").alias("is_total"),
        (centre.contains("allowance") | centre.contains("accumulated_depreciation")).alias("is_contra"),
        category.contains("current").alias("is_current"),
        (klass == "Fund_Balances").alias("is_fund_balance"),
    ]
    return parts + flags


def parse_account_labels(balance_sheet: DataFrame, patient_revenue: DataFrame, costs_a000: DataFrame, most_rows: int = 0) -> DataFrame:
    """Distinct composed accounts of the balance, revenue and cost statements, split into parts and flags.

    Balance accounts: fund, class, sub-class, account. Revenue accounts: the
    patient revenue line as centre and its column (inpatient, outpatient,
    total) as detail. Cost accounts: the cost centre and the trial-balance
    column. ``rows`` and ``providers`` count the statement rows behind each
    account. With ``most_rows``, the most that the statements can have together,
    providers are counted in enough tasks to keep each of them small.
    """
    bal = balance_sheet.select(
        F.lit("balance").alias("statement"), "provider_ccn",
        compose_account_name("level1", "level2", "level3", "acc_name", F.lit(None)).alias("account_name"))
    rev = patient_revenue.select(
        F.lit("revenue").alias("statement"), "provider_ccn",
        compose_account_name(F.lit("Patient Revenue"), F.lit("Revenue"), F.lit(None), "line_name", "column_name")
        .alias("account_name"))
    cost = costs_a000.select(
        F.lit("cost").alias("statement"), "provider_ccn",
        compose_account_name(F.lit("Operating"), F.lit("Expenses"), F.lit(None), "line_name", "column_name")
        .alias("account_name"))
    rows = in_tasks(bal.unionByName(rev).unionByName(cost), most_rows, "statement", "account_name", "provider_ccn")
    accounts = rows.groupBy("statement", "account_name").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("provider_ccn").alias("providers"))
    return accounts.select("statement", "account_name", *split_account(F.col("account_name")), "rows", "providers")
