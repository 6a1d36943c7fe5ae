"""Stored tables that are replaced as a whole while others read them.

Every version of a table lies in a folder of its own. When it is complete, one
line that names it is added to the table's list of versions, and readers take
the last line. A run that stops midway leaves the former version in place.
Former versions stay until someone clears them away.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from costlens.session import path_exists


#: Shuffle tasks for each writer that a partition gets, beyond the first.
TASKS_PER_WRITER = 500
#: Rows for each task that writes a partitioned table, where their number is known.
ROWS_PER_TASK = 1_000_000


class StoredTable:
    """The table at ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def _last(self) -> Row | None:
        versions = f"{self.path}/versions"
        return self.spark.read.parquet(versions).orderBy(F.desc("number")).first() if path_exists(self.spark, versions) else None

    def read(self) -> DataFrame:
        """The last complete version, with the types and column order it was stored with."""
        last = self._last()
        if last is None:
            raise FileNotFoundError(f"no table is stored at {self.path}")
        schema = T.StructType.fromDDL(last["columns"])
        return self.spark.read.schema(schema).parquet(f"{self.path}/{last['folder']}").select(*schema.names)

    def replace(self, table: DataFrame, partition_by: Sequence[str] = (), order_by: Sequence[str] = (), rows: int = 0) -> DataFrame:
        """Store ``table`` as the new version, see ``write``, and return it as read back."""
        self.write(table, partition_by, order_by, rows)
        return self.read()

    def write(self, table: DataFrame, partition_by: Sequence[str] = (), order_by: Sequence[str] = (), rows: int = 0) -> None:
        """Store ``table`` as the new version.

        Rows are brought together by the partition columns before they are
        written, so a partition has few files. On a cluster with very many tasks
        each partition is dealt to several of them, and none waits for a large one.
        With ``order_by`` a partition is one file instead, with its rows in that order.
        With ``rows``, the most that the table can have, there are enough tasks to
        keep each of them small.
        """
        last, folder = self._last(), f"version-{uuid4().hex}"
        tasks = max(int(self.spark.conf.get("spark.sql.shuffle.partitions")), rows // ROWS_PER_TASK)
        share = [] if order_by else [F.pmod(F.xxhash64(*table.columns), F.lit(tasks // TASKS_PER_WRITER + 1))]
        placed = table.repartition(tasks, *partition_by, *share) if partition_by else table
        if order_by:
            placed = placed.sortWithinPartitions(*partition_by, *order_by)
        # The folder is new and unknown to readers, so files can go to their places at once.
        direct = {"partitionOverwriteMode": "static", "mapreduce.fileoutputcommitter.algorithm.version": "2"}
        placed.write.options(**direct).partitionBy(*partition_by).parquet(f"{self.path}/{folder}")
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in table.schema)
        entry = [((last["number"] if last else 0) + 1, folder, columns)]
        self.spark.createDataFrame(entry, "number long, folder string, columns string").coalesce(1).write.mode("append").parquet(f"{self.path}/versions")

    def update(self, rows: DataFrame, gone: DataFrame) -> DataFrame:
        """Replace all stored rows whose keys are in ``gone`` by ``rows``; the columns of ``gone`` are the keys, and nulls are equal."""
        keys = gone.select(*[F.col(k).alias(f"_{k}") for k in gone.columns]).distinct()
        old = self.read()
        same = reduce(lambda a, b: a & b, [old[k].eqNullSafe(keys[f"_{k}"]) for k in gone.columns])
        return self.replace(old.join(keys, same, "left_anti").unionByName(rows))
