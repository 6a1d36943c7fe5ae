"""Parquet sinks for the long tables.

Writes use dynamic partition overwrite: a rerun replaces exactly the
partitions it produces rows for and never appends duplicates, and an
interrupted write leaves the previous files of untouched partitions in
place (each job commits through Spark's output committer).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_long(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str],
    files_per_partition: int | None = None,
    max_records_per_file: int | None = None,
) -> None:
    """Write a long table as Parquet partitioned by ``partition_by``.

    ``files_per_partition=1`` hash-partitions rows by the partition columns
    first, so each partition folder gets exactly one file (one writer task
    per partition value). Leave it unset for large tables: rows are then
    written by every task, sorted within tasks by the partition columns,
    and ``max_records_per_file`` bounds file sizes.
    """
    cols = list(partition_by)
    out = df
    if files_per_partition == 1:
        out = df.repartition(*cols)
    else:
        out = df.sortWithinPartitions(*cols)
    writer = out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", int(max_records_per_file))
    writer.partitionBy(*cols).parquet(path)


def replace_years(df: DataFrame, path: str, years: Sequence[int], within: Sequence[str] = ("state_code",)) -> None:
    """Rewrite the given fiscal years of a table partitioned by ``fiscal_year`` and then ``within``.

    Each year's folder is overwritten as a whole, so partitions without rows
    in ``df`` disappear; other years stay as they are.
    """
    for year in years:
        rows = df.filter(F.col("fiscal_year") == year).drop("fiscal_year").sortWithinPartitions(*within)
        rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*within).parquet(f"{path}/fiscal_year={year}")


def write_csv(df: DataFrame, path: str, order: Sequence[str]) -> None:
    """Ordered CSV export with a header row (one file per task; order holds across files)."""
    df.orderBy(*order).write.mode("overwrite").option("header", True).csv(path)


def append_new(df: DataFrame, path: str, keys: Sequence[str]) -> DataFrame:
    """Append rows whose keys are not yet in the table at ``path``; returns the rows appended.

    Appending the same rows twice adds nothing the second time, so a rerun
    of a history job never duplicates entries.
    """
    from costlens.session import checkpoint_dir, path_exists

    spark = df.sparkSession
    checkpoint_dir(spark)
    new = df
    if path_exists(spark, path):
        new = df.join(spark.read.schema(df.schema).parquet(path).select(*keys), list(keys), "left_anti")
    new = new.checkpoint(eager=True)
    new.write.mode("append").parquet(path)
    return new
