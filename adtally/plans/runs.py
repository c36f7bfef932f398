"""Loads driven by runs: the daily schedule and manual loads of chosen dates.

A run asks for one date for one client: a scheduled run for yesterday in its
host's time zone (taken from the run's own fire time, never the machine
clock), a manual run for the date typed in.  For each run the fetch outcome
comes from the fetch log, the audit from the newest landed delivery for that
client and day, and the run succeeds only when the fetch was ready and the
audit ok.  All runs are handled in one application: a failed date is
reported in the status table while the others load.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.operators.fetch_log import fetch_attempt_log, fetch_final_outcome, run_dates
from adtally.operators.framing import report_audit
from adtally.plans.loads import load_reports
from adtally.plans.reports import newest_deliveries, run_status
from adtally.sources.landing import LineSource, line_source
from adtally.sources.workspace import fresh_dir

STATUS_COLUMNS = ["run_id", "client_login", "report_date", "fetch_outcome", "audit_status", "rows_loaded", "succeeded"]


@dataclass
class RunLoad:
    """The status table (read back) and the stored table the runs loaded into."""

    status: DataFrame
    table: str


def load_runs(
    spark: SparkSession,
    runs: DataFrame,
    responses: DataFrame,
    lines: DataFrame | LineSource,
    files: DataFrame,
    table: str,
    status_path: str | None = None,
) -> RunLoad:
    """Status per run, then one append of every accepted delivery the runs chose.

    Only the newest delivery for each client and date asked for is read; ``lines`` is a table of report
    lines or reads landed files by name (:func:`adtally.sources.landing.landed_file_lines`).
    ``runs`` is a slice of the run table (``dag_id`` tells scheduled from
    manual runs).  The status table is appended to ``status_path``; its
    ``load_id`` tells this load's rows from earlier ones, whose reports are stored already.
    """
    dated = run_dates(runs).select("run_id", "client_login", "report_date")
    final = fetch_final_outcome(fetch_attempt_log(responses), runs)
    source, listing = line_source(lines), fresh_dir(spark, "run-files")
    newest_deliveries(files.join(dated, ["client_login", "report_date"], "left_semi")).write.parquet(listing)
    files = spark.read.parquet(listing)
    lines = source(files)
    audit = report_audit(lines, files)
    status = run_status(dated, final, lines, audit, files)
    status_path = status_path or fresh_dir(spark, "run-status")
    load_id = uuid.uuid4().hex
    status.withColumn("load_id", F.lit(load_id)).write.mode("append").parquet(status_path)
    own = spark.read.option("mergeSchema", "true").parquet(status_path).where(F.col("load_id") == load_id)
    written = own.where(F.col("run_id").isNotNull())
    chosen = written.where(F.col("audit_status") == "ok").select("report_id").distinct()
    chosen_files = files.join(chosen, "report_id", "left_semi")
    load_reports(spark, source(chosen_files), chosen_files, table)
    return RunLoad(written.join(runs.select("run_id"), "run_id", "left_semi").select(*STATUS_COLUMNS), table)


def load_dates(
    spark: SparkSession, runs: DataFrame, responses: DataFrame, lines: DataFrame | LineSource, files: DataFrame, table: str
) -> RunLoad:
    """Load the dates chosen by manual runs (``dag_id = 'date_load'``)."""
    return load_runs(spark, runs.where(F.col("dag_id") == "date_load"), responses, lines, files, table)


def load_daily(
    spark: SparkSession, runs: DataFrame, responses: DataFrame, lines: DataFrame | LineSource, files: DataFrame, table: str
) -> RunLoad:
    """Load yesterday for each scheduled run (``dag_id = 'daily_load'``)."""
    return load_runs(spark, runs.where(F.col("dag_id") == "daily_load"), responses, lines, files, table)


def fetch_and_load(
    spark: SparkSession,
    runs: DataFrame,
    transport,
    landing_root: str,
    table: str,
    mode: str = "append",
    max_parallel: int | None = None,
    max_attempts: int | None = None,
    sleep=None,
) -> RunLoad:
    """Fetch each run's date from the reporting service, land it and load it.

    The fetch runs once: its result (attempts and report lines) is written
    to a fresh folder and everything after reads that copy, so no request is
    repeated.  Each ready report is landed as its own text file under
    ``landing_root``, audited and loaded into ``table``; one failed date
    leaves the others loading.  Returns the status per run.
    """
    import time as _time

    from adtally.sources.fetch import attempts_of, fetch_reports, lines_of
    from adtally.sources.landing import land_raw

    requests = run_dates(runs).where(F.col("report_date").isNotNull()).select("run_id", "client_login", "report_date")
    fetched_path = fresh_dir(spark, "fetched")
    fetch_reports(requests, transport, max_attempts, max_parallel, sleep or _time.sleep).write.parquet(fetched_path)
    fetched = spark.read.parquet(fetched_path)

    attempts = attempts_of(fetched)
    lines, files = lines_of(fetched, landing_root)
    files = files.withColumn("landed_at", F.current_timestamp())
    land_raw(lines, files, landing_root, client_folders=True).write.format("noop").mode("overwrite").save()

    audit = report_audit(lines, files)
    final = attempts.groupBy("run_id").agg(F.max_by("outcome", "attempt").alias("final_outcome"))
    dated = run_dates(runs).select("run_id", "client_login", "report_date")
    status = run_status(dated, final, lines, audit, files)
    status_path = fresh_dir(spark, "run-status")
    status.write.parquet(status_path)
    written = spark.read.parquet(status_path)
    chosen = written.where(F.col("audit_status") == "ok").select("report_id").distinct()
    load_reports(
        spark,
        lines.join(chosen, "report_id", "left_semi"),
        files.join(chosen, "report_id", "left_semi"),
        table,
        mode=mode,
    )
    return RunLoad(written.select(*STATUS_COLUMNS), table)
