"""Load landed reports as they arrive, once each, surviving stops and restarts.

The stream is the landing listing (one row per landed file: ``report_id,
client_login, report_date, landed_at``); the lines of a file are read from
the landing store when its listing row arrives, either from a lines table
(:func:`adtally.sources.landing.table_lines`) or straight from the landed text files by path
(:func:`adtally.sources.landing.landed_file_lines`).  Each micro-batch:

1. audits its files (frame, count and foreign dates) and writes the audit to a
   registry table (``<registry>/audit``), in folders of their report date and
   its own batch id, so a replayed batch overwrites its own entries instead
   of adding to them;
2. takes the days its accepted files belong to and, from the registry folders
   of those days, the newest accepted delivery per client for each of them;
3. rebuilds exactly those days from those deliveries (distinct converted
   rows) and hands them to the sink, which replaces the days.

Every day's content is a function of all files seen so far, so batch
boundaries, restarts and replayed batches do not change the result: after
all files the table equals one replace-mode load over all of them.  The
stream's checkpoint is the only progress state.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructType

from adtally.operators.framing import report_audit
from adtally.plans.loads import LOAD_REPORTS_REPLACE_SQL, REPLACE_MODE_ROWS_SQL, latest_per_client_day, loaded_rows
from adtally.schema import COLUMN_NAMES, stored_schema
from adtally.sources.landing import LineSource, line_source
from adtally.sources.stored import MAX_ROWS_PER_FILE, read_stored, write_partitioned
from adtally.sources.workspace import shared_root

REGISTRY_COLUMNS = ["report_id", "client_login", "report_date", "landed_at", "status", "declared_rows", "actual_rows"]
DAILY_SPEND = "CampaignId bigint, cost bigint, clicks bigint, impressions bigint, Date date"


def read_registry(spark: SparkSession, path: str, days: list | None = None) -> DataFrame:
    """The audit of every file the stream has processed, one row per file (with its batch).

    With ``days``, only the folders of files with these report dates are listed and read.
    """
    folders = [f"{path}/audit"] if days is None else [f"{path}/audit/report_date={d}" for d in days]
    return spark.read.option("basePath", f"{path}/audit").parquet(*folders).dropDuplicates(["report_id"])


# A sink gets the rebuilt rows, the touched days, the batch id and the
# registry folder (where it may keep state of its own).
Sink = Callable[[DataFrame, list, int, str], None]


def process_landed_batch(
    batch_files: DataFrame,
    batch_id: int,
    lines: DataFrame | LineSource,
    registry_path: str,
    sink: Sink,
) -> None:
    """Audit one batch of newly landed files and rebuild the days they touch.

    Only the lines of the batch's files are read for the audit, and only the
    lines of the deliveries that now count for the touched days are read for
    the rebuild.
    """
    spark = batch_files.sparkSession
    source = line_source(lines)
    files = batch_files.select("report_id", "client_login", "report_date", "landed_at").dropDuplicates(["report_id"])
    audit = report_audit(source(files), files, check_foreign=True)
    entries = audit.drop("report_date").join(files, "report_id").select(*REGISTRY_COLUMNS)
    (
        entries.withColumn("batch", F.lit(batch_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("report_date", "batch")
        .parquet(f"{registry_path}/audit")
    )
    # Files without a date never count for a day.
    own_days = [r["report_date"] for r in files.select("report_date").where(F.col("report_date").isNotNull()).distinct().collect()]
    if not own_days:
        return
    registry = read_registry(spark, registry_path, own_days)
    touched = registry.where((F.col("batch") == batch_id) & (F.col("status") == "ok")).select("report_date").distinct()
    counted = latest_per_client_day(registry, registry).join(touched, "report_date", "left_semi")
    days = [r["report_date"] for r in touched.collect()]
    sink(loaded_rows(source(counted), counted), days, batch_id, registry_path)


def _days_in(spark: SparkSession, path: str) -> set:
    """Days recorded under ``path`` (empty when nothing was written there yet)."""
    try:
        return {r["Date"] for r in spark.read.load(path, format=_format(path)).select("Date").distinct().collect()}
    except AnalysisException:
        return set()


def _format(path: str) -> str:
    return "orc" if path.rstrip("/").endswith("/base") else "parquet"


def empty_partitions(spark: SparkSession, path: str, values: list, schema: StructType, file_format: str, column: str = "Date") -> None:
    """Give each of these days, or other values of the partition column, a file of zero rows in place of its rows."""
    for value in values:
        spark.createDataFrame([], schema).write.mode("overwrite").format(file_format).save(f"{path}/{column}={value}")


def stored_table_sink(table: str, max_rows_per_file: int = MAX_ROWS_PER_FILE) -> Sink:
    """Replace the rebuilt days in the stored table.

    Before the stream first replaces a day, the day's stored rows are kept in
    a base snapshot beside the registry (recorded under the batch id, so a
    replayed batch does not take the snapshot again).  When the deliveries
    that now count for a touched day give no row with a date, the day goes
    back to its snapshot, which is what one replace-mode load over all files
    keeps.  A day that had no stored rows then holds a file of zero rows again.
    """

    def write(rows: DataFrame, days: list, batch_id: int, state: str) -> None:
        if not days:
            return
        spark = rows.sparkSession
        saved_path, base_path = f"{state}/saved_days", f"{state}/base"
        shared_root(spark)
        rebuilt = rows.checkpoint(eager=True)
        loaded_days = {r["Date"] for r in rebuilt.select("Date").distinct().collect()}
        saved = _days_in(spark, saved_path)
        # Only days about to be replaced for the first time need a snapshot.
        first_time = [d for d in loaded_days if d not in saved]
        if first_time:
            try:
                current = read_stored(spark, table).where(F.col("Date").isin(first_time))
            except AnalysisException:
                current = None  # the table does not exist yet: nothing to keep
            if current is not None:
                (
                    current.withColumn("batch", F.lit(batch_id))
                    .write.mode("overwrite")
                    .option("partitionOverwriteMode", "dynamic")
                    .partitionBy("batch", "Date")
                    .orc(base_path)
                )
            (
                spark.createDataFrame([(d,) for d in first_time], "Date date")
                .withColumn("batch", F.lit(batch_id))
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("batch")
                .parquet(saved_path)
            )
        write_partitioned(rebuilt, table, "replace", max_rows_per_file)
        # Days replaced earlier whose counting deliveries now give no row go back to their snapshot.
        restore = [d for d in days if d not in loaded_days and d in saved]
        kept = _days_in(spark, base_path) if restore else set()
        stored_columns = StructType([f for f in stored_schema() if f.name != "Date"])
        empty_partitions(spark, table, [d for d in restore if d not in kept], stored_columns, "orc")
        if kept.intersection(restore):
            base_schema = stored_schema().add("batch", LongType())
            base = spark.read.schema(base_schema).orc(base_path).where(F.col("Date").isin(restore))
            write_partitioned(base.select(*COLUMN_NAMES), table, "replace", max_rows_per_file)

    return write


def daily_spend_sink(path: str) -> Sink:
    """Replace the touched days' spend per (Date, CampaignId); a day without rows any more is emptied."""

    def write(rows: DataFrame, days: list, batch_id: int, state: str) -> None:
        spark = rows.sparkSession
        shared_root(spark)
        spend = (
            rows.where(F.col("CampaignId").isNotNull())
            .groupBy("Date", "CampaignId")
            .agg(
                F.coalesce(F.sum("Cost"), F.lit(0)).cast("bigint").alias("cost"),
                F.coalesce(F.sum("Clicks"), F.lit(0)).cast("bigint").alias("clicks"),
                F.coalesce(F.sum("Impressions"), F.lit(0)).cast("bigint").alias("impressions"),
            )
        )
        spend = spend.checkpoint()
        (
            spend.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("Date")
            .parquet(path)
        )
        filled = {r["Date"] for r in spend.select("Date").distinct().collect()}
        emptied = [d for d in days if d is not None and d not in filled]
        empty_partitions(spark, path, emptied, spend.drop("Date").schema, "parquet")

    return write


def start_landed_stream(
    files_stream: DataFrame,
    lines: DataFrame | LineSource,
    registry_path: str,
    checkpoint: str,
    sink: Sink,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream over a listing of landed files.

    ``available_now`` processes everything landed so far and stops (the
    scheduled, batch-like use); otherwise the query keeps running.
    """
    writer = (
        files_stream.writeStream.foreachBatch(
            lambda df, batch_id: process_landed_batch(df, batch_id, lines, registry_path, sink)
        )
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def incremental_load(
    files_stream: DataFrame,
    lines: DataFrame | LineSource,
    table: str,
    registry_path: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the stored table at ``table`` current as reports land."""
    return start_landed_stream(files_stream, lines, registry_path, checkpoint, stored_table_sink(table), available_now)


def streaming_daily_spend(
    files_stream: DataFrame,
    lines: DataFrame | LineSource,
    spend_path: str,
    registry_path: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep spend per day and campaign current as reports land."""
    # So that the spend can be read before any report counts.
    files_stream.sparkSession.createDataFrame([], DAILY_SPEND).write.mode("ignore").partitionBy("Date").parquet(spend_path)
    return start_landed_stream(files_stream, lines, registry_path, checkpoint, daily_spend_sink(spend_path), available_now)


def read_daily_spend(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(DAILY_SPEND).parquet(path).select("Date", "CampaignId", "cost", "clicks", "impressions")


# --- final results in DuckDB SQL, used by the tests ---------------------------

# After every landed file: the stored table equals one replace-mode load.
INCREMENTAL_LOAD_SQL = LOAD_REPORTS_REPLACE_SQL

STREAMING_DAILY_SPEND_SQL = f"""
SELECT Date, CampaignId, coalesce(sum(Cost), 0)::BIGINT AS cost, coalesce(sum(Clicks), 0)::BIGINT AS clicks,
       coalesce(sum(Impressions), 0)::BIGINT AS impressions
FROM ({REPLACE_MODE_ROWS_SQL}) WHERE CampaignId IS NOT NULL GROUP BY 1, 2
"""
