"""Continuous maintenance of the latest-filing cell table.

Report headers and numeric cells arrive as file streams, in any order. Each
micro-batch files its headers in a table, joins its cells and the cells still
waiting from earlier batches to all headers so far, and upserts the joined cells
into the result table, a Parquet dataset partitioned by fiscal year and state.
Cells without a header wait in a table that is rewritten by every batch, so a
cell is held only until its header arrives and Spark keeps no join state.

The upsert reads back only the table partitions that the batch touches, keeps
the best row per cell key of both (by status, process date, report id, then
value) and replaces those partitions. Cells are shuffled once for that, to the
tasks that write them, so a partition has few files.

A replayed micro-batch writes the same headers, waiting cells and result rows
again, so a restart from the checkpoint neither loses nor repeats input.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from costlens.plans.cells import CELL_COLUMNS, CELL_KEY, CELLS_PER_TASK, in_tasks, report_headers, valid_cells
from costlens.sinks.parquet import write_long
from costlens.sources.feeds import COST_REPORTS, REPORT_CELLS

PARTITIONS = ["fiscal_year", "state_code"]


def best_per_key(df: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """One row per provider-year cell key: highest status, latest process date, largest report, largest value.

    Nulls count as lowest. ``within`` names columns that the cell key determines
    and that bring its rows together already.
    """
    order = ["report_status", "process_date", "report_id", "cell_value"]
    keys = list(dict.fromkeys([*within, *CELL_KEY, "state_code"]))
    return df.groupBy(*keys).agg(F.max(F.struct(*order)).alias("best")).select(*keys, "best.*")


def read_table(spark: SparkSession, table_path: str, schema) -> DataFrame | None:
    """The current result table, or None before the first write."""
    try:
        return spark.read.schema(schema).parquet(table_path).select(*CELL_COLUMNS)
    except AnalysisException:
        return None


def upsert_latest(batch: DataFrame, table_path: str) -> None:
    """Merge one micro-batch of joined cells into the partitioned result table.

    A partition goes to one task, or to several where it has many rows, and each
    of them writes one file. Spark puts the new files in place when all are
    written, so the replaced ones can be read until then.
    """
    spark = batch.sparkSession
    rows = batch.select(*CELL_COLUMNS)
    # One entry per fiscal year and state, here and in the shares below.
    arrived = {tuple(r)[:2]: r["count"] for r in rows.groupBy(*PARTITIONS).count().collect()}
    if not arrived:
        return
    current = read_table(spark, table_path, rows.schema)
    held = {}
    if current is not None:
        years = {year: [s for y, s in arrived if y == year] for year, _ in arrived}
        old = current.filter(reduce(lambda a, b: a | b, [(F.col("fiscal_year") == year) & F.col("state_code").isin(states) for year, states in years.items()]))
        held = {tuple(r)[:2]: r["count"] for r in old.groupBy(*PARTITIONS).count().collect()}
        rows = old.unionByName(rows)
    sizes = {p: n + held.get(p, 0) for p, n in arrived.items()}
    shares = spark.createDataFrame([(*p, -(-n // CELLS_PER_TASK)) for p, n in sizes.items()], "fiscal_year int, state_code string, shares long")
    shared = rows.join(F.broadcast(shares), PARTITIONS).withColumn("share", F.pmod(F.xxhash64(*CELL_KEY), "shares"))
    together = [*PARTITIONS, "share"]
    best = best_per_key(in_tasks(shared, sum(sizes.values()), *together), together)
    write_long(best.select(*CELL_COLUMNS), table_path, PARTITIONS)


HEADER_COLUMNS = ["report_id", "provider_ccn", "state_code", "fiscal_year", "report_status", "process_date"]
WAITING_COLUMNS = ["report_id", "worksheet", "line_code", "col_code", "cell_value"]


def arrivals(spark: SparkSession, reports_dir: str, cells_dir: str) -> DataFrame:
    """Headers and valid cells as one stream; only cells have a worksheet."""
    headers = report_headers(spark.readStream.schema(COST_REPORTS).parquet(reports_dir)).select(*HEADER_COLUMNS)
    cells = valid_cells(spark.readStream.schema(REPORT_CELLS).parquet(cells_dir))
    return cells.unionByName(headers, allowMissingColumns=True)


def take_in(batch: DataFrame, batch_id: int, table_path: str) -> None:
    """Match one micro-batch with what arrived before, update the result table and keep the cells that still wait.

    Headers and waiting cells lie beside the result table. Batches write waiting
    cells to two folders in turn, so a replay finds what its first run read.
    """
    spark, beside = batch.sparkSession, f"{table_path}-arrivals"
    batch = batch.persist()
    headers = batch.filter(F.col("worksheet").isNull()).select(*HEADER_COLUMNS)
    headers.write.mode("overwrite").parquet(f"{beside}/headers/batch={batch_id}")
    known = spark.read.schema(headers.schema).parquet(f"{beside}/headers").select(*HEADER_COLUMNS)
    cells = batch.filter(F.col("worksheet").isNotNull()).select(*WAITING_COLUMNS)
    if batch_id > 0:
        cells = cells.unionByName(spark.read.schema(cells.schema).parquet(f"{beside}/waiting-{(batch_id - 1) % 2}"))
    upsert_latest(cells.join(known.filter(F.col("fiscal_year").isNotNull()), "report_id"), table_path)
    cells.join(known, "report_id", "left_anti").write.mode("overwrite").parquet(f"{beside}/waiting-{batch_id % 2}")
    batch.unpersist()


def start_latest_filings(
    spark: SparkSession,
    reports_dir: str,
    cells_dir: str,
    table_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the stream that keeps ``table_path`` equal to the latest filings of all input so far.

    ``available_now=True`` processes everything present and stops (batch
    catch-up); otherwise the query runs continuously with the given
    processing-time trigger.
    """
    writer = (
        arrivals(spark, reports_dir, cells_dir).writeStream.foreachBatch(lambda df, batch_id: take_in(df, batch_id, table_path))
        .option("checkpointLocation", checkpoint_path)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def latest_filings_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The maintained table with the columns of the batch latest-cells result."""
    schema = spark.createDataFrame([], "report_id bigint, provider_ccn string, state_code string, "
                                   "fiscal_year int, worksheet string, line_code string, col_code string, "
                                   "cell_value double, report_status int, process_date date").schema
    table = read_table(spark, table_path, schema)
    return table if table is not None else spark.createDataFrame([], schema)
