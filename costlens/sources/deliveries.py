"""Yearly deliveries of the cost reports: one folder per fiscal year with headerless text files of three kinds.

A file is recognised by its name: ``rpt`` holds report headers, ``nmrc`` numeric
cells and ``alpha`` text cells. Large files may come in parts, in a folder that
has such a name. Nothing but Spark's readers touches the files, so deliveries
can lie in any store that Spark reads.
"""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from costlens.session import path_exists
from costlens.sources.feeds import COST_REPORTS, EMPTY_TEXT, REPORT_CELLS, REPORT_TEXTS

log = logging.getLogger(__name__)

#: What the names of the files hold, by kind, and the columns in file order.
KINDS = {"rpt": COST_REPORTS, "nmrc": REPORT_CELLS, "alpha": REPORT_TEXTS}

#: How the files are written: quotes are doubled, blanks and line breaks belong to the text, and nothing between two commas is null.
FORMAT = {"header": False, "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "lineSep": "\n"}


class Delivery(NamedTuple):
    """Rows of all complete folders, each with the ``fiscal_year`` of its folder, and the kinds that the others lack."""

    reports: DataFrame
    cells: DataFrame
    texts: DataFrame
    skipped: dict[str, list[str]]


def write_feed(rows: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Write rows in the form of the delivered files; :func:`read_feed` gives back what was written."""
    rows.write.mode("append").partitionBy(*partition_by).options(**FORMAT, emptyValue='""').csv(path)


def read_feed(spark: SparkSession, paths: list[str], columns: T.StructType) -> DataFrame:
    """Rows of delivered files with ``fiscal_year``; a row that doesn't fit ``columns`` ends the job.

    Files with text columns are read whole, as their texts may hold line
    breaks. Numeric cells have none, so their large files are split among tasks.
    """
    names = {f.name for f in columns if isinstance(f.dataType, T.StringType)}
    read = spark.read.schema(columns).options(**FORMAT, emptyValue=EMPTY_TEXT, mode="FAILFAST", multiLine=columns is not REPORT_CELLS)
    restored = [F.when(F.col(c) == EMPTY_TEXT, "").otherwise(F.col(c)).alias(c) if c in names else F.col(c) for c in columns.names]
    year = F.regexp_extract("_metadata.file_path", YEAR_FOLDER, 2).cast("int")
    return read.csv(paths).select(*restored, year.alias("fiscal_year"))


#: A folder whose name holds a year, and the rest of the path.
YEAR_FOLDER = r"^(.*/[^/]*?((?:19|20)[0-9]{2})[^/0-9]*)/(.+)$"


def find_deliveries(spark: SparkSession, root: str) -> dict[str, dict[str, list[str]]]:
    """Files under ``root`` by year folder and kind; other files are ignored. Only names are read, not contents."""
    if not path_exists(spark, root):
        raise FileNotFoundError(f"no deliveries at {root}")
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(root).select("path")
    part = lambda i: F.regexp_extract("path", YEAR_FOLDER, i)
    kind = F.regexp_extract(F.lower(part(3)), f"({'|'.join(KINDS)})", 1)
    found: dict[str, dict[str, list[str]]] = {}
    # One short row per delivered file.
    for row in files.select(part(1).alias("folder"), kind.alias("kind"), "path").filter("folder != ''").orderBy("path").collect():
        kinds = found.setdefault(row["folder"], {})
        if row["kind"]:
            kinds.setdefault(row["kind"], []).append(row["path"])
    return found


def import_deliveries(spark: SparkSession, root: str) -> Delivery:
    """Read every complete year folder under ``root``; a folder that lacks one of the three kinds is skipped and named."""
    found = find_deliveries(spark, root)
    skipped = {folder: missing for folder, kinds in found.items() if (missing := [k for k in KINDS if k not in kinds])}
    for folder, missing in skipped.items():
        log.warning("skipped %s: no %s file", folder, " and no ".join(missing))

    def rows(kind: str) -> DataFrame:
        paths = [path for folder, kinds in found.items() if folder not in skipped for path in kinds[kind]]
        if not paths:
            return spark.createDataFrame([], T.StructType([*KINDS[kind].fields, T.StructField("fiscal_year", T.IntegerType())]))
        return read_feed(spark, paths, KINDS[kind])

    return Delivery(*map(rows, KINDS), skipped)


def account_for_reports(delivery: Delivery) -> DataFrame:
    """One row per imported report with what came with it: numeric cells, their total, texts and their length."""
    cells = delivery.cells.groupBy("report_id").agg(F.count(F.lit(1)).alias("cells"), F.sum("cell_value").alias("cell_total"))
    texts = delivery.texts.groupBy("report_id").agg(F.count("item_text").alias("text_items"), F.sum(F.length("item_text")).alias("text_chars"))
    none = lambda column: F.coalesce(column, F.lit(0)).cast("bigint").alias(column)
    return delivery.reports.join(cells, "report_id", "left").join(texts, "report_id", "left").select(
        "report_id", "fiscal_year", "provider_ccn", "process_date", none("cells"), "cell_total", none("text_items"), none("text_chars"))
