"""Readers for the cost-report feeds.

Every feed is read with a fixed schema: columns are selected by name and cast
to the declared type, so a file that drifts in physical type (an int written
where a bigint is expected) is conformed at the scan and later joins see one
type. Parquet readers keep column pruning and predicate pushdown: only the
columns a plan uses reach the scan, and filters on raw columns are pushed into
it.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COST_REPORTS = T.StructType([
    T.StructField("report_id", T.LongType()),
    T.StructField("control_type", T.IntegerType()),
    T.StructField("provider_ccn", T.StringType()),
    T.StructField("npi", T.LongType()),
    T.StructField("report_status", T.IntegerType()),
    T.StructField("fy_begin", T.StringType()),
    T.StructField("fy_end", T.StringType()),
    T.StructField("process_date", T.StringType()),
    T.StructField("initial_report_sw", T.StringType()),
    T.StructField("last_report_sw", T.StringType()),
    T.StructField("transmit_number", T.StringType()),
    T.StructField("geographic_code", T.StringType()),
    T.StructField("vendor_code", T.StringType()),
    T.StructField("file_date", T.StringType()),
    T.StructField("util_code", T.StringType()),
    T.StructField("npr_date", T.StringType()),
    T.StructField("spec_ind", T.StringType()),
    T.StructField("receipt_date", T.StringType()),
])

REPORT_CELLS = T.StructType([
    T.StructField("report_id", T.LongType()),
    T.StructField("worksheet", T.StringType()),
    T.StructField("line_code", T.StringType()),
    T.StructField("col_code", T.StringType()),
    T.StructField("cell_value", T.DoubleType()),
])

REPORT_TEXTS = T.StructType([
    T.StructField("report_id", T.LongType()),
    T.StructField("worksheet", T.StringType()),
    T.StructField("line_code", T.StringType()),
    T.StructField("col_code", T.StringType()),
    T.StructField("item_text", T.StringType()),
])

CODE_NAMES = T.StructType([
    T.StructField("worksheet", T.StringType()),
    T.StructField("line_code", T.StringType()),
    T.StructField("col_code", T.StringType()),
    T.StructField("report_name", T.StringType()),
    T.StructField("line_name", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("level1", T.StringType()),
    T.StructField("level2", T.StringType()),
    T.StructField("level3", T.StringType()),
    T.StructField("acc_name", T.StringType()),
])

STATE_CODES = T.StructType([
    T.StructField("numeric_code", T.StringType()),
    T.StructField("state_name", T.StringType()),
    T.StructField("postal_abbrev", T.StringType()),
])

PROVIDER_FILE = T.StructType([
    T.StructField("prvdr_num", T.StringType()),
    T.StructField("fac_name", T.StringType()),
    T.StructField("st_adr", T.StringType()),
    T.StructField("city_name", T.StringType()),
    T.StructField("state_cd", T.StringType()),
    T.StructField("zip_cd", T.StringType()),
    T.StructField("prvdr_ctgry_cd", T.StringType()),
    T.StructField("prvdr_ctgry_sbtyp_cd", T.StringType()),
    T.StructField("crtfd_bed_cnt", T.IntegerType()),
    T.StructField("gnrl_cntl_type_cd", T.StringType()),
    T.StructField("orgnl_prtcptn_dt", T.StringType()),
    T.StructField("trmntn_exprtn_dt", T.StringType()),
    T.StructField("pgm_trmntn_cd", T.StringType()),
])

SCHEMAS = {
    "cost_reports": COST_REPORTS,
    "report_cells": REPORT_CELLS,
    "report_texts": REPORT_TEXTS,
    "code_names": CODE_NAMES,
    "state_codes": STATE_CODES,
    "provider_file": PROVIDER_FILE,
}


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns by name, cast to its types; absent columns become null."""
    present = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for field in schema.fields:
        if field.name in present and present[field.name] == field.dataType:
            cols.append(F.col(field.name))
        elif field.name in present:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one feed table stored as ``<folder>/<name>.parquet`` with its fixed schema."""
    df = spark.read.parquet(os.path.join(folder, f"{name}.parquet"))
    schema = SCHEMAS.get(name)
    return conform(df, schema) if schema is not None else df


def read_code_names_csv(spark: SparkSession, path: str, worksheet: str | None = None) -> DataFrame:
    """Read a code-name CSV with a header row; spaces in header names become '_', codes are padded."""
    from costlens.functions.codes import pad_code

    df = spark.read.option("header", True).csv(path)
    df = df.toDF(*[c.strip().replace(" ", "_").lower() for c in df.columns])
    df = conform(df, CODE_NAMES)
    df = df.withColumns({"line_code": pad_code("line_code"), "col_code": pad_code("col_code")})
    if worksheet is not None:
        df = df.filter(F.col("worksheet") == worksheet)
    return df


def latest_file(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """One-row frame with the path of the newest file in a folder, read from file metadata only."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder)
    return files.select(F.max_by("path", "modificationTime").alias("path"))


def profile(df: DataFrame) -> DataFrame:
    """Per column: records, non-null count and exact distinct count, in one pass."""
    aggs = [F.count(F.lit(1)).alias("__records")]
    for c in df.columns:
        aggs.append(F.count(F.col(f"`{c}`")).alias(f"nn__{c}"))
        aggs.append(F.count_distinct(F.col(f"`{c}`")).alias(f"nd__{c}"))
    wide = df.agg(*aggs)
    stack = F.explode(F.array(*[
        F.struct(
            F.lit(c).alias("column_name"),
            F.col("__records").alias("records"),
            F.col(f"nn__{c}").alias("non_null"),
            F.col(f"nd__{c}").alias("distinct_values"),
        )
        for c in df.columns
    ])).alias("p")
    return wide.select(stack).select("p.*")


def read_long(spark: SparkSession, path: str, merge: bool = False) -> DataFrame:
    """Read a published long table with its partition columns restored.

    ``merge=True`` unions differing file schemas by column name (columns
    missing in some files are null there).
    """
    reader = spark.read.option("mergeSchema", merge)
    return reader.parquet(path)


# Stands for a quoted empty text while reading, which Spark would otherwise take for null.
EMPTY_TEXT = "\x01"

# Header names of provider files across releases, in lower case.
PROVIDER_HEADERS = {
    "provider_ccn": ["prvdr_num", "provider number", "ccn"],
    "hospital_name": ["fac_name", "provider name", "hosp_name"],
    "city": ["city_name", "city"],
    "state": ["state_cd", "state", "state_code"],
    "zip": ["zip_cd", "zip code", "zip"],
    "beds": ["crtfd_bed_cnt", "beds", "total_beds"],
}
OPTIONAL_PROVIDER_COLUMNS = {"zip", "beds"}


def import_provider_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Provider files (CSV with a header row) of any release as one table with fixed columns.

    Columns are recognised by name, ignoring case and order. A file without a
    number, name, city or state column is refused with the column's name;
    missing postcodes or beds become null. Texts stay as they are.
    """
    def one(path: str) -> DataFrame:
        raw = spark.read.options(header=True, multiLine=True, escape='"', emptyValue=EMPTY_TEXT, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(path)
        text = lambda header: F.when(F.col(f"`{header}`") == EMPTY_TEXT, "").otherwise(F.col(f"`{header}`"))
        headers = {name.strip().lower(): name for name in raw.columns}
        found = {column: next((headers[n] for n in names if n in headers), None) for column, names in PROVIDER_HEADERS.items()}
        missing = [column for column, header in found.items() if header is None and column not in OPTIONAL_PROVIDER_COLUMNS]
        if missing:
            raise ValueError(f"{path} has no column for {', '.join(missing)}; its columns are {', '.join(raw.columns)}")
        return raw.select(*[
            (F.lit(None) if header is None else text(header)).try_cast("int" if column == "beds" else "string").alias(column)
            for column, header in found.items()])

    return reduce(DataFrame.unionByName, map(one, paths))
