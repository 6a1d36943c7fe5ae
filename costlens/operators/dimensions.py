"""Dimension lookups.

Code-name labels and state codes are fixed-size dimensions: the set of
worksheet, line and column codes is the catalogue of the cost-report form and
does not grow with the number of filings. They are de-duplicated on their key
before every join (a key delivered twice would otherwise fan rows out) and
broadcast, so the large fact side is never shuffled for them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LABEL_KEYS = ["worksheet", "line_code", "col_code"]
LABEL_COLUMNS = ["report_name", "line_name", "column_name", "level1", "level2", "level3", "acc_name"]


def unique_labels(code_names: DataFrame, keys: Sequence[str] = LABEL_KEYS) -> DataFrame:
    """One label row per code key; the row with the smallest report_name wins; labels trimmed.

    Remaining ties (same report_name) are broken by the other labels so the
    choice never depends on input order.
    """
    order = [F.col("report_name").asc_nulls_last()] + [
        F.col(c).asc_nulls_last() for c in LABEL_COLUMNS if c != "report_name"
    ]
    w = Window.partitionBy(*keys).orderBy(*order)
    picked = code_names.withColumn("__rn", F.row_number().over(w)).filter(F.col("__rn") == 1)
    return picked.select(*keys, *[F.trim(F.col(c)).alias(c) for c in LABEL_COLUMNS])


def attach_labels(
    facts: DataFrame,
    labels: DataFrame,
    keys: Sequence[str] = LABEL_KEYS,
    columns: Sequence[str] = LABEL_COLUMNS,
) -> DataFrame:
    """Left-join label columns onto facts; unmatched facts keep null labels."""
    dim = labels.select(*keys, *columns)
    return facts.join(F.broadcast(dim), list(keys), "left")
