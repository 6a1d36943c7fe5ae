"""Lookups and presentation helpers over the derived tables.

Point lookups (one provider, one year) are filters on the all-provider
tables, so a per-hospital view reads the same table every other query
reads and Parquet row-group statistics skip the rest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costlens.functions.codes import normalize_ccn, state_of_ccn


def kpis_for(kpis: DataFrame, ccn: str, year: int | None = None) -> DataFrame:
    """KPI rows of one provider (optionally one year), latest year first."""
    df = kpis.filter(F.col("provider_ccn") == ccn)
    if year is not None:
        df = df.filter(F.col("fiscal_year") == year)
    return df.orderBy(F.col("fiscal_year").desc())


def summary_lines(df: DataFrame) -> DataFrame:
    """Summary lines only: line and column codes ending in '00'."""
    return df.filter(F.col("line_code").endswith("00") & F.col("col_code").endswith("00"))


# Display order of balance-sheet classes.
CLASS_ORDER = ["Assets", "Liabilities", "Fund Balances"]


def class_order(col: str) -> Column:
    """Sort key: assets, liabilities, fund balances, then everything else."""
    c = F.col(col)
    expr = None
    for i, name in enumerate(CLASS_ORDER):
        expr = F.when(c == name, i) if expr is None else expr.when(c == name, i)
    return expr.otherwise(len(CLASS_ORDER))


def describe(*cols: str, default: str = "Unknown") -> Column:
    """Null-safe description joined from label columns with ' - '."""
    return F.coalesce(F.nullif(F.concat_ws(" - ", *[F.col(c) for c in cols]), F.lit("")), F.lit(default))


def availability_matrix(counts: DataFrame, rows: str, years: Sequence[int]) -> DataFrame:
    """Record counts as a matrix: one row per ``rows`` value, one column per year, 0 when absent."""
    return counts.groupBy(rows).agg(*[
        F.coalesce(F.sum(F.when(F.col("fiscal_year") == y, F.col("records"))), F.lit(0)).cast("bigint")
        .alias(f"y{y}") for y in years
    ])


# Reference directory columns kept, as (source column, output column).
CCN_MAPPING_COLUMNS = [
    ("PRVDR_NUM", "provider_ccn"), ("FAC_NAME", "hospital_name"), ("ST_ADR", "street"),
    ("CITY_NAME", "city"), ("STATE_CD", "state_abbrev"), ("ZIP_CD", "zip"),
    ("PRVDR_CTGRY_CD", "category"), ("CRTFD_BED_CNT", "beds"), ("GNRL_CNTL_TYPE_CD", "control_type"),
    ("PGM_TRMNTN_CD", "termination_code"),
]


def ccn_mapping(directory: DataFrame) -> DataFrame:
    """A reference directory reduced to the mapped columns present, provider number padded to six."""
    lower = {c.lower(): c for c in directory.columns}
    cols = []
    for src, dst in CCN_MAPPING_COLUMNS:
        if src.lower() in lower:
            c = F.col(f"`{lower[src.lower()]}`")
            cols.append((normalize_ccn(c) if dst == "provider_ccn" else c).alias(dst))
    return directory.select(*cols)


def only_states(df: DataFrame, states: Sequence[str], ccn: str = "provider_ccn") -> DataFrame:
    """Rows of providers in the given states (state digits of the normalised provider number)."""
    return df.filter(state_of_ccn(normalize_ccn(ccn)).isin(list(states)))
