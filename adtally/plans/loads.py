"""Turning landed reports into the stored table.

The plan is: audit every listed report (one aggregation over its lines),
write the audit, admit the lines of accepted reports with a semi join against
the written audit, keep the data lines, parse and convert them, drop rows
without a date, remove repeats across the whole batch and write ORC by day.

Append mode adds the rows to the table, so a day loaded twice is doubled;
that is what a plain daily append does.  Replace mode makes reloading safe: each report
is also checked for rows dated another day (``foreign_date``), only the newest
accepted delivery per client and day counts, and the days present in the
loaded rows replace the stored days.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.operators.framing import AUDIT_COLUMNS, report_audit, report_audit_sql, report_data_lines
from adtally.operators.parse import converted_rows, dedup_report_rows, parse_rows_sql, typed_rows_sql
from adtally.schema import COLUMN_NAMES as _COLS
from adtally.schema import DEFAULT_AVG_TYPE
from adtally.sources.stored import MAX_ROWS_PER_FILE, write_partitioned
from adtally.sources.workspace import fresh_dir


class RejectedReportsError(RuntimeError):
    """A strict load found reports that did not pass their audit."""

    def __init__(self, rejected: list[tuple[str, str]]):
        self.rejected = rejected
        listing = "; ".join(f"{rid}: {status}" for rid, status in rejected)
        super().__init__(f"{len(rejected)} report(s) rejected, nothing written: {listing}")


@dataclass
class LoadOutcome:
    """What a load did: its id, its audit (read back) and the table written."""

    load_id: str
    audit: DataFrame
    table: str
    counted: DataFrame


def latest_per_client_day(audit: DataFrame, files: DataFrame, statuses: tuple[str, ...] = ("ok",)) -> DataFrame:
    """Per (client_login, report_date): the newest report with one of ``statuses``.

    Newest is the latest ``landed_at``, ties going to the greatest
    ``report_id``.  Works on one row per file, so it stays small.
    """
    meta = files.select("report_id", "client_login", "report_date", "landed_at")
    return (
        audit.where(F.col("status").isin(*statuses))
        .select("report_id")
        .join(meta, "report_id")
        .groupBy("client_login", "report_date")
        .agg(F.max(F.struct("landed_at", "report_id")).alias("newest"))
        .select("client_login", "report_date", "newest.report_id", "newest.landed_at")
    )


def loaded_rows(
    lines: DataFrame,
    report_ids: DataFrame,
    quote: str = '"',
    avg_type: str = DEFAULT_AVG_TYPE,
) -> DataFrame:
    """Distinct converted rows of the given reports' data lines."""
    admitted = lines.join(report_ids.select("report_id"), "report_id", "left_semi")
    return dedup_report_rows(converted_rows(report_data_lines(admitted), quote, avg_type))


def write_audit(spark: SparkSession, audit: DataFrame, audit_path: str, load_id: str) -> DataFrame:
    """Append this load's audit to the audit table and read it back."""
    audit.select(*AUDIT_COLUMNS).withColumn("load_id", F.lit(load_id)).write.mode("append").parquet(audit_path)
    return (
        spark.read.parquet(audit_path)
        .where(F.col("load_id") == load_id)
        .select(*AUDIT_COLUMNS)
    )


def load_reports(
    spark: SparkSession,
    lines: DataFrame,
    files: DataFrame,
    table: str,
    audit_path: str | None = None,
    mode: str = "append",
    strict: bool = False,
    quote: str = '"',
    avg_type: str = DEFAULT_AVG_TYPE,
    max_rows_per_file: int = MAX_ROWS_PER_FILE,
) -> LoadOutcome:
    """Load landed reports into the stored table at ``table``.

    ``lines`` holds the landed lines (``report_id, line_no, value``) and
    ``files`` the listing (``report_id, client_login, report_date,
    landed_at``), which includes zero-byte files.  The audit is written to
    ``audit_path`` (a fresh folder by default) before any row is written.
    With ``strict=True`` any rejected report stops the load with
    :class:`RejectedReportsError` and nothing is written to the table.
    """
    if mode not in ("append", "replace"):
        raise ValueError(f"mode must be 'append' or 'replace', not {mode!r}")
    load_id = uuid.uuid4().hex
    audit_path = audit_path or fresh_dir(spark, "audit")
    audit = write_audit(spark, report_audit(lines, files, check_foreign=(mode == "replace")), audit_path, load_id)

    if strict:
        rejected = audit.where(F.col("status") != "ok").select("report_id", "status").orderBy("report_id").collect()
        if rejected:
            raise RejectedReportsError([(r["report_id"], r["status"]) for r in rejected])

    if mode == "replace":
        counted = latest_per_client_day(audit, files)
    else:
        counted = audit.where(F.col("status") == "ok").select("report_id", "report_date")
    rows = loaded_rows(lines, counted, quote, avg_type)
    write_partitioned(rows, table, mode, max_rows_per_file)
    return LoadOutcome(load_id, audit, table, counted)


# --- the same loads in DuckDB SQL, used by the tests --------------------------


def rows_of_reports_sql(report_ids_sql: str) -> str:
    """DuckDB: distinct converted rows with a date, of the given reports' data lines."""
    lines = f"""
SELECT report_id, line_no, t AS value
FROM (SELECT report_id, line_no, regexp_replace(value, '\\r$', '') AS t FROM report_lines
      WHERE report_id IN ({report_ids_sql}))
WHERE contains(t, chr(9)) AND t <> replace('{",".join(_COLS)}', ',', chr(9))
"""
    typed = typed_rows_sql(parse_rows_sql(lines))
    return f"SELECT DISTINCT {', '.join(_COLS)} FROM ({typed}) WHERE Date IS NOT NULL"


LOAD_REPORTS_SQL = rows_of_reports_sql(f"SELECT report_id FROM ({report_audit_sql()}) WHERE status = 'ok'")

# Newest ok, non-foreign delivery per client and day.
COUNTED_REPORTS_SQL = f"""
SELECT arg_max(report_id, (landed_at, report_id)) AS report_id
FROM ({report_audit_sql(True)}) a JOIN report_files f USING (report_id)
WHERE a.status = 'ok' GROUP BY f.client_login, f.report_date
"""

REPLACE_MODE_ROWS_SQL = rows_of_reports_sql(COUNTED_REPORTS_SQL)

LOAD_REPORTS_REPLACE_SQL = f"""
WITH loaded AS ({REPLACE_MODE_ROWS_SQL})
SELECT {', '.join(_COLS)} FROM ad_stats WHERE Date NOT IN (SELECT DISTINCT Date FROM loaded)
UNION ALL
SELECT * FROM loaded
"""

LOAD_REPORTS_STRICT_SQL = f"""
SELECT * FROM ({LOAD_REPORTS_SQL})
WHERE NOT EXISTS (SELECT 1 FROM ({report_audit_sql()}) WHERE status <> 'ok')
"""

WRITE_STATS_TABLE_SQL = f"SELECT {', '.join(_COLS)} FROM ad_stats"
REPAIR_DUPLICATE_LOADS_SQL = f"SELECT DISTINCT {', '.join(_COLS)} FROM ad_stats"

LAND_RAW_REPORTS_SQL = """
SELECT f.report_date, regexp_extract(f.report_id, '[^/]+$') AS file_name, regexp_replace(l.value, '\\r$', '') AS value
FROM report_files f JOIN report_lines l USING (report_id)
"""
