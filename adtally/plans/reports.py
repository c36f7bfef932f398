"""Bookkeeping around loads: accounting, quarantine, deliveries and run status.

All of these work per report or per (client, day), so after one pass over the
lines they handle one row per file, a small table even when the lines are
huge.  Only the per-report row counts need the lines themselves.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.functions.casts import cast_decimal, cast_long, first_field, parse_date
from adtally.functions.dates import utc_date
from adtally.operators.fetch_log import FETCH_FINAL_OUTCOME_SQL, RUN_DATES_SQL
from adtally.operators.framing import REPORT_DATA_LINES_SQL, report_audit_sql, report_data_lines
from adtally.operators.parse import (
    decimal_sql,
    long_sql,
    parse_report_rows,
    parse_rows_sql,
    typed_report_rows,
    typed_rows_sql,
)
from adtally.plans.loads import REPLACE_MODE_ROWS_SQL, latest_per_client_day, loaded_rows
from adtally.plans.performance import unique_rows
from adtally.schema import AVG_COLUMNS, COLUMN_NAMES, LONG_COLUMNS


def rows_per_report(lines: DataFrame, report_ids: DataFrame) -> DataFrame:
    """Per report: data lines with a null date, and distinct valid rows of that report alone.

    One aggregation on (report, 34 columns) removes repeats inside each
    report, and a second per report counts them; no join is needed.
    """
    admitted = lines.join(report_ids.select("report_id"), "report_id", "left_semi")
    typed = typed_report_rows(parse_report_rows(report_data_lines(admitted)))
    per_row = typed.groupBy("report_id", *COLUMN_NAMES).agg(F.count(F.lit(1)).alias("n"))
    return per_row.groupBy("report_id").agg(
        F.coalesce(F.sum(F.when(F.col("Date").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("null_date_rows"),
        F.count_if(F.col("Date").isNotNull()).cast("bigint").alias("loaded_rows"),
    )


def load_row_accounting(lines: DataFrame, audit: DataFrame) -> DataFrame:
    """Account for every data line of each accepted report.

    ``declared_rows = loaded_rows + null_date_rows + duplicate_rows``.
    """
    ok = audit.where(F.col("status") == "ok").select("report_id", "report_date", "declared_rows")
    counts = rows_per_report(lines, ok)
    return ok.join(counts, "report_id", "left").select(
        "report_id",
        "report_date",
        "declared_rows",
        F.coalesce("null_date_rows", F.lit(0)).alias("null_date_rows"),
        (
            F.col("declared_rows") - F.coalesce("null_date_rows", F.lit(0)) - F.coalesce("loaded_rows", F.lit(0))
        ).alias("duplicate_rows"),
        F.coalesce("loaded_rows", F.lit(0)).alias("loaded_rows"),
    )


def rejected_lines_quarantine(lines: DataFrame, audit: DataFrame) -> DataFrame:
    """Every landed data line the load does not store, with the reason.

    Lines of rejected reports get ``report_<status>``; lines of accepted
    reports whose date is missing or invalid get ``null_date``.  Repeats are
    not quarantined: one copy of them is stored.
    """
    data = report_data_lines(lines).select("report_id", "line_no", "value", parse_date(first_field("value")).alias("Date"))
    status = audit.select("report_id", "status")
    reason = (
        F.when(F.col("status").isNull(), F.lit("report_unlisted"))
        .when(F.col("status") != "ok", F.concat(F.lit("report_"), F.col("status")))
        .when(F.col("Date").isNull(), F.lit("null_date"))
    )
    return (
        data.join(status, "report_id", "left")
        .select("report_id", "line_no", reason.alias("reason"), "value")
        .where(F.col("reason").isNotNull())
    )


def latest_report_per_day(audit: DataFrame, files: DataFrame) -> DataFrame:
    """Per (client, day): the newest delivery that passed its audit, and how many others there are."""
    newest = latest_per_client_day(audit, files)
    per_pair = files.groupBy("client_login", "report_date").agg((F.count(F.lit(1)) - 1).alias("superseded"))
    return newest.join(per_pair, ["client_login", "report_date"]).select(
        "client_login", "report_date", "report_id", "landed_at", F.col("superseded").cast("bigint")
    )


def late_report_arrivals(files: DataFrame, max_delay_days: int = 1) -> DataFrame:
    """Reports that landed more than ``max_delay_days`` after their report date (UTC)."""
    delay = F.datediff(utc_date("landed_at"), F.col("report_date"))
    return files.select("report_id", "client_login", "report_date", "landed_at", delay.cast("int").alias("delay_days")).where(
        F.col("delay_days") > max_delay_days
    )


def newest_deliveries(files: DataFrame) -> DataFrame:
    """The listing of the newest delivery per client and day, the only ones whose audit a status needs."""
    newest = files.groupBy("client_login", "report_date").agg(F.max(F.struct("landed_at", "report_id")).alias("newest"))
    return newest.select("newest.report_id", "client_login", "report_date", "newest.landed_at")


def latest_file_status(audit: DataFrame, files: DataFrame) -> DataFrame:
    """Per (client, day): the newest delivery whatever its status, with that status."""
    meta = files.select("report_id", "client_login", "report_date", "landed_at")
    return (
        meta.join(audit.select("report_id", "status"), "report_id", "left")
        .groupBy("client_login", "report_date")
        .agg(
            F.max(F.struct("landed_at", "report_id", "status")).alias("newest"),
            F.max((F.col("status") == "ok").cast("int")).alias("has_ok"),
        )
        .select(
            "client_login",
            "report_date",
            F.col("newest.report_id").alias("report_id"),
            F.col("newest.status").alias("status"),
            (F.coalesce(F.col("has_ok"), F.lit(0)) == 1).alias("has_ok"),
        )
    )


FIRST_DAY, LAST_DAY = "2024-03-18", "2024-03-31"


def files_between(files: DataFrame, first: dt.date | str = FIRST_DAY, last: dt.date | str = LAST_DAY) -> DataFrame:
    """The listing of files with a report date in [first, last]."""
    return files.where(F.col("report_date").between(F.lit(str(first)).cast("date"), F.lit(str(last)).cast("date")))


def missing_report_days(
    audit: DataFrame,
    files: DataFrame,
    first: dt.date | str = FIRST_DAY,
    last: dt.date | str = LAST_DAY,
) -> DataFrame:
    """Client days in [first, last] with no loadable report, and why.

    ``audit`` needs the files of these days only (:func:`files_between`); ``files`` lists all, to know every client.
    The grid of clients and days is generated per client with ``sequence``
    and ``explode`` (no cross join); it is as large as the answer can be.
    """
    first_d, last_d = F.lit(str(first)).cast("date"), F.lit(str(last)).cast("date")
    grid = files.select("client_login").distinct().select(
        "client_login", F.explode(F.sequence(first_d, last_d)).alias("report_date")
    )
    status = latest_file_status(audit, files)
    return (
        grid.join(status, ["client_login", "report_date"], "left")
        .where(~F.coalesce(F.col("has_ok"), F.lit(False)))
        .select("client_login", "report_date", F.coalesce(F.col("status"), F.lit("no_file")).alias("reason"))
    )


def _stage_status(keys: DataFrame, lines: DataFrame, audit: DataFrame, files: DataFrame) -> DataFrame:
    """Attach audit status and rows loaded to keyed (client, day) rows that carry ``fetch_outcome``."""
    newest = latest_file_status(audit, files).select("client_login", "report_date", "report_id", "status")
    with_file = keys.join(newest, ["client_login", "report_date"], "left")
    ok_files = with_file.where(F.col("status") == "ok").select("report_id").distinct()
    counts = rows_per_report(lines, ok_files).select("report_id", "loaded_rows")
    audit_status = F.coalesce(F.col("status"), F.lit("missing"))
    return with_file.join(counts, "report_id", "left").select(
        "*",
        audit_status.alias("audit_status"),
        F.when(audit_status == "ok", F.coalesce(F.col("loaded_rows"), F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias("rows_loaded"),
    )


def _succeeded():
    return ((F.col("fetch_outcome") == "ready") & (F.col("audit_status") == "ok")).alias("succeeded")


def load_status(final: DataFrame, lines: DataFrame, audit: DataFrame, files: DataFrame) -> DataFrame:
    """Per (client, day): fetch outcome, audit status, rows loaded and one success flag."""
    fetched = final.where(F.col("report_date").isNotNull())
    fetch = fetched.groupBy("client_login", "report_date").agg(
        F.max_by("final_outcome", F.struct("last_at", "run_id")).alias("fetch_outcome")
    )
    keys = fetched.select("client_login", "report_date").unionByName(files.select("client_login", "report_date")).distinct()
    keyed = keys.join(fetch, ["client_login", "report_date"], "left").withColumn(
        "fetch_outcome", F.coalesce(F.col("fetch_outcome"), F.lit("not_fetched"))
    )
    staged = _stage_status(keyed, lines, audit, files)
    return staged.select("client_login", "report_date", "fetch_outcome", "audit_status", "rows_loaded", _succeeded())


def run_status(runs: DataFrame, final: DataFrame, lines: DataFrame, audit: DataFrame, files: DataFrame) -> DataFrame:
    """Per run (with its ``report_date`` already chosen): the stage outcomes and success.

    A run whose date could not be read gets ``invalid_date`` and no file.
    ``report_id`` names the delivery whose audit was taken (NULL if none).
    """
    outcome = final.select("run_id", F.col("final_outcome").alias("fetched"))
    keyed = runs.join(outcome, "run_id", "left").select(
        "run_id",
        "client_login",
        "report_date",
        F.when(F.col("report_date").isNull(), F.lit("invalid_date"))
        .otherwise(F.coalesce(F.col("fetched"), F.lit("not_fetched")))
        .alias("fetch_outcome"),
    )
    staged = _stage_status(keyed, lines, audit, files)
    return staged.select(
        "run_id", "client_login", "report_date", "fetch_outcome", "audit_status", "rows_loaded", _succeeded(), "report_id"
    )


def stored_vs_landed_diff(stats: DataFrame, landed: DataFrame) -> DataFrame:
    """Stored versus landed cost per (Date, campaign), on days present on both sides."""

    def cost_by_day(rows: DataFrame, name: str) -> DataFrame:
        return (
            rows.where(F.col("CampaignId").isNotNull())
            .groupBy("Date", "CampaignId")
            .agg(F.coalesce(F.sum("Cost"), F.lit(0)).cast("bigint").alias(name))
        )

    stored = cost_by_day(unique_rows(stats), "stored_cost")
    new = cost_by_day(landed, "landed_cost")
    both_days = stored.select("Date").distinct().join(new.select("Date").distinct(), "Date")
    return (
        stored.join(new, ["Date", "CampaignId"], "full")
        .join(both_days, "Date", "left_semi")
        .select(
            "Date",
            "CampaignId",
            F.coalesce("stored_cost", F.lit(0)).alias("stored_cost"),
            F.coalesce("landed_cost", F.lit(0)).alias("landed_cost"),
        )
        .withColumn("diff", F.col("landed_cost") - F.col("stored_cost"))
    )


def replace_mode_rows(lines: DataFrame, audit_foreign: DataFrame, files: DataFrame) -> DataFrame:
    """The rows a replace-mode load would store: newest ok, non-foreign delivery per client and day."""
    return loaded_rows(lines, latest_per_client_day(audit_foreign, files))


# --- the same reports in DuckDB SQL, used by the tests ------------------------

_AUDIT = report_audit_sql()
_TYPED_ALL = typed_rows_sql(parse_rows_sql(REPORT_DATA_LINES_SQL))

LOAD_ROW_ACCOUNTING_SQL = f"""
WITH a AS ({_AUDIT}), ok AS (SELECT * FROM a WHERE status = 'ok'),
t AS (SELECT * FROM ({_TYPED_ALL}) WHERE report_id IN (SELECT report_id FROM ok)),
n AS (SELECT report_id, count(*) FILTER (WHERE Date IS NULL) AS null_date_rows FROM t GROUP BY report_id),
d AS (SELECT report_id, count(*) AS loaded_rows FROM (SELECT DISTINCT * EXCLUDE (line_no) FROM t WHERE Date IS NOT NULL)
      GROUP BY report_id)
SELECT report_id, report_date, declared_rows, coalesce(null_date_rows, 0)::BIGINT AS null_date_rows,
       (declared_rows - coalesce(null_date_rows, 0) - coalesce(loaded_rows, 0))::BIGINT AS duplicate_rows,
       coalesce(loaded_rows, 0)::BIGINT AS loaded_rows
FROM ok LEFT JOIN n USING (report_id) LEFT JOIN d USING (report_id)
"""

REJECTED_LINES_QUARANTINE_SQL = f"""
WITH a AS ({_AUDIT}), t AS ({_TYPED_ALL}), dl AS ({REPORT_DATA_LINES_SQL})
SELECT * FROM (
  SELECT t.report_id, t.line_no,
         CASE WHEN a.status IS NULL THEN 'report_unlisted' WHEN a.status <> 'ok' THEN 'report_' || a.status
              WHEN t.Date IS NULL THEN 'null_date' END AS reason, dl.value
  FROM t JOIN dl USING (report_id, line_no) LEFT JOIN a USING (report_id))
WHERE reason IS NOT NULL
"""

LATEST_REPORT_PER_DAY_SQL = f"""
WITH a AS ({_AUDIT})
SELECT client_login, report_date, arg_max(report_id, (landed_at, report_id)) FILTER (WHERE status = 'ok') AS report_id,
       max(landed_at) FILTER (WHERE status = 'ok') AS landed_at, (count(*) - 1)::BIGINT AS superseded
FROM report_files JOIN (SELECT report_id, status FROM a) USING (report_id)
GROUP BY client_login, report_date HAVING count(*) FILTER (WHERE status = 'ok') > 0
"""

LATE_REPORT_ARRIVALS_SQL = """
SELECT report_id, client_login, report_date, landed_at, (timezone('UTC', landed_at)::DATE - report_date)::INT AS delay_days
FROM report_files WHERE timezone('UTC', landed_at)::DATE - report_date > 1
"""

_NEWEST_FILE_SQL = f"""
SELECT client_login, report_date, arg_max(report_id, (landed_at, report_id)) AS report_id,
       arg_max(status, (landed_at, report_id)) AS status, bool_or(status = 'ok') AS has_ok
FROM report_files LEFT JOIN (SELECT report_id, status FROM ({_AUDIT})) USING (report_id)
GROUP BY client_login, report_date
"""

MISSING_REPORT_DAYS_SQL = f"""
WITH s AS ({_NEWEST_FILE_SQL}),
g AS (SELECT c.client_login, d::DATE AS report_date
      FROM (SELECT DISTINCT client_login FROM report_files) c,
           generate_series(DATE '2024-03-18', DATE '2024-03-31', INTERVAL 1 DAY) AS t(d))
SELECT g.client_login, g.report_date, coalesce(s.status, 'no_file') AS reason
FROM g LEFT JOIN s USING (client_login, report_date)
WHERE NOT coalesce(s.has_ok, false)
"""

_STORED_COST = """
SELECT Date, CampaignId, coalesce(sum(Cost), 0)::BIGINT AS stored_cost
FROM (SELECT DISTINCT * FROM ad_stats) WHERE CampaignId IS NOT NULL GROUP BY 1, 2
"""

STORED_VS_LANDED_DIFF_SQL = f"""
WITH s AS ({_STORED_COST}),
l AS (SELECT Date, CampaignId, coalesce(sum(Cost), 0)::BIGINT AS landed_cost
      FROM ({REPLACE_MODE_ROWS_SQL}) WHERE CampaignId IS NOT NULL GROUP BY 1, 2)
SELECT Date, CampaignId, coalesce(stored_cost, 0) AS stored_cost, coalesce(landed_cost, 0) AS landed_cost,
       coalesce(landed_cost, 0) - coalesce(stored_cost, 0) AS diff
FROM s FULL OUTER JOIN l USING (Date, CampaignId)
WHERE Date IN (SELECT Date FROM s) AND Date IN (SELECT Date FROM l)
"""

# Rows a report would load on its own, per ok report.
_ROWS_PER_OK_REPORT_SQL = f"""
SELECT report_id, count(*) AS loaded_rows
FROM (SELECT DISTINCT * EXCLUDE (line_no) FROM ({_TYPED_ALL}) WHERE Date IS NOT NULL)
GROUP BY report_id
"""


def _stage_sql(keyed_sql: str, key_cols: str) -> str:
    return f"""
WITH k AS ({keyed_sql}), s AS ({_NEWEST_FILE_SQL}), r AS ({_ROWS_PER_OK_REPORT_SQL})
SELECT {key_cols}, k.fetch_outcome, coalesce(s.status, 'missing') AS audit_status,
       (CASE WHEN s.status = 'ok' THEN coalesce(r.loaded_rows, 0) ELSE 0 END)::BIGINT AS rows_loaded,
       k.fetch_outcome = 'ready' AND coalesce(s.status, 'missing') = 'ok' AS succeeded
FROM k LEFT JOIN s ON k.client_login = s.client_login AND k.report_date = s.report_date
LEFT JOIN r ON r.report_id = s.report_id
"""


LOAD_STATUS_SQL = _stage_sql(
    f"""
WITH fo AS ({FETCH_FINAL_OUTCOME_SQL}),
keys AS (SELECT client_login, report_date FROM fo WHERE report_date IS NOT NULL
         UNION SELECT client_login, report_date FROM report_files),
ff AS (SELECT client_login, report_date, arg_max(final_outcome, (last_at, run_id)) AS fetch_outcome
       FROM fo WHERE report_date IS NOT NULL GROUP BY 1, 2)
SELECT keys.client_login, keys.report_date, coalesce(ff.fetch_outcome, 'not_fetched') AS fetch_outcome
FROM keys LEFT JOIN ff USING (client_login, report_date)
""",
    "k.client_login, k.report_date",
)


def run_status_sql(dag_id: str) -> str:
    """DuckDB: the status of every run of one kind."""
    return _stage_sql(
        f"""
WITH fo AS ({FETCH_FINAL_OUTCOME_SQL}), d AS ({RUN_DATES_SQL})
SELECT r.run_id, r.client_login, d.report_date,
       CASE WHEN d.report_date IS NULL THEN 'invalid_date' ELSE coalesce(fo.final_outcome, 'not_fetched') END AS fetch_outcome
FROM run_requests r JOIN d USING (run_id) LEFT JOIN fo USING (run_id)
WHERE r.dag_id = '{dag_id}'
""",
        "k.run_id, k.client_login, k.report_date",
    )


LOAD_DATES_SQL = run_status_sql("date_load")
LOAD_DAILY_SQL = run_status_sql("daily_load")


def duplicate_deliveries(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Landed files whose content repeats an earlier delivery of the same client and day.

    Each report gets a fingerprint: its line count and two order-independent
    sums of 64-bit hashes of (line_no, value).  Both are algebraic, so the
    lines are never shuffled by report; only one row per file is compared.
    """
    h1 = F.xxhash64("line_no", "value").cast("decimal(20,0)")
    h2 = F.xxhash64(F.lit("salt"), "value", "line_no").cast("decimal(20,0)")
    prints = lines.groupBy("report_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(h1).alias("s1"), F.sum(h2).alias("s2")
    )
    listed = files.select("report_id", "client_login", "report_date", "landed_at").join(prints, "report_id", "left")
    key = ["client_login", "report_date", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n", "s1", "s2")]]
    keyed = listed.select("report_id", "landed_at", *key)
    first = keyed.groupBy("client_login", "report_date", "n", "s1", "s2").agg(
        F.min(F.struct("landed_at", "report_id")).alias("first"), F.count(F.lit(1)).alias("copies")
    )
    return (
        keyed.join(first.where(F.col("copies") > 1), ["client_login", "report_date", "n", "s1", "s2"])
        .where(F.col("report_id") != F.col("first.report_id"))
        .select(
            "report_id",
            "client_login",
            "report_date",
            "landed_at",
            F.col("first.report_id").alias("original_report_id"),
            F.col("n").alias("lines"),
        )
    )



def landed_field_quality(lines: DataFrame) -> DataFrame:
    """Per landed report and converted field: non-empty values and those that fail to convert.

    The load turns unreadable ids, counts, averages and dates into NULL
    without a trace; this view shows, per delivery, how often that happens,
    so a change in the service's formats is seen on the day it lands.  Each
    line's fields become (field, text, unreadable) entries and are counted
    with algebraic aggregates, so the lines are never shuffled by report.
    """
    parsed = parse_report_rows(report_data_lines(lines), keep_value=True)
    date_text = first_field("value")
    entries = [
        F.struct(
            F.lit("Date").alias("field"),
            date_text.alias("text"),
            (date_text.isNotNull() & F.col("Date").isNull()).alias("unreadable"),
        )
    ]
    for name in COLUMN_NAMES:
        if name in LONG_COLUMNS or name in AVG_COLUMNS:
            converted = cast_long(name) if name in LONG_COLUMNS else cast_decimal(name)
            entries.append(
                F.struct(
                    F.lit(name).alias("field"),
                    F.col(name).alias("text"),
                    (F.col(name).isNotNull() & converted.isNull()).alias("unreadable"),
                )
            )
    values = parsed.select("report_id", F.explode(F.array(*entries)).alias("e")).select("report_id", "e.*")
    return (
        values.where(F.col("text").isNotNull())
        .groupBy("report_id", "field")
        .agg(F.count(F.lit(1)).alias("values"), F.count_if("unreadable").alias("unreadable"))
        .select("*", (F.col("unreadable") / F.col("values")).alias("unreadable_share"))
    )


def _field_quality_sql() -> str:
    parsed = parse_rows_sql(REPORT_DATA_LINES_SQL)
    parts = [
        "SELECT report_id, 'Date' AS field, split_part(dl.value, chr(9), 1) AS text, p.Date IS NULL AS unreadable "
        "FROM p JOIN dl USING (report_id, line_no) WHERE split_part(dl.value, chr(9), 1) <> ''"
    ]
    for name in COLUMN_NAMES:
        if name in LONG_COLUMNS or name in AVG_COLUMNS:
            conv = long_sql(name) if name in LONG_COLUMNS else decimal_sql(name)
            parts.append(f"SELECT report_id, '{name}', {name}, ({conv}) IS NULL FROM p WHERE {name} IS NOT NULL")
    union = "\nUNION ALL\n".join(parts)
    return f"""
WITH dl AS ({REPORT_DATA_LINES_SQL}), p AS ({parsed}),
v AS ({union})
SELECT report_id, field, count(*)::BIGINT AS "values", count(*) FILTER (WHERE unreadable)::BIGINT AS unreadable,
       (count(*) FILTER (WHERE unreadable))::DOUBLE / count(*) AS unreadable_share
FROM v GROUP BY report_id, field
"""


LANDED_FIELD_QUALITY_SQL = _field_quality_sql()
