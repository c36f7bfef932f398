"""Report frames: find banner, header, footer and data lines by content.

A landed report is a text file: an optional banner, a title line, the header
(the 34 names joined by tabs), N data lines and a footer ``Total rows: N``.
Frame lines are recognised by what they contain, never by position, so line
order and file splits do not matter, and every data line is kept (including
the last one).

Input relation ``lines``: ``report_id string, line_no int, value string``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.functions.casts import (
    drop_trailing_cr,
    first_field,
    footer_rest_total,
    footer_total,
    is_footer,
    parse_date,
    path_report_date,
    strip_ws,
)
from adtally.schema import BANNER_TEXT, FOOTER_PREFIX, HEADER_LINE

AUDIT_COLUMNS = ["report_id", "report_date", "declared_rows", "actual_rows", "status"]


def line_text(value: Column | str = "value") -> Column:
    """A line without its trailing CR."""
    return drop_trailing_cr(value)


def is_data_line(text: Column) -> Column:
    """A data line holds a tab and is not exactly the header."""
    return text.contains("\t") & (text != F.lit(HEADER_LINE))


def report_data_lines(lines: DataFrame) -> DataFrame:
    """Every data line of every report, frame and blank lines removed.

    ``value`` comes back without its trailing CR.  A header whose names are in
    another order counts as data; the date filter of the load drops it later.
    """
    text = line_text(F.col("value"))
    return (
        lines.select("report_id", "line_no", text.alias("value"))
        .where(is_data_line(F.col("value")))
    )


def footer_totals(lines: DataFrame) -> DataFrame:
    """Every line starting with ``Total rows:`` and the number it declares."""
    text = line_text(F.col("value"))
    return (
        lines.select("report_id", "line_no", text.alias("text"))
        .where(F.col("text").startswith(FOOTER_PREFIX))
        .select("report_id", "line_no", footer_rest_total("text").alias("total"))
    )


def frame_counts(lines: DataFrame) -> DataFrame:
    """Per report: line count, banner, valid footers and header lines.

    Only algebraic aggregates, so Spark combines them map-side and a report
    with a huge number of lines costs one partial row per task.
    """
    text = line_text(F.col("value"))
    footer_n = footer_total(text)
    data_date = F.when(is_data_line(text), parse_date(first_field(text)))
    return lines.groupBy("report_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.max((strip_ws(text) == F.lit(BANNER_TEXT)).cast("int")).alias("banner"),
        F.count_if(is_footer(text)).alias("valid_footers"),
        F.max(footer_n).alias("footer_n"),
        F.count_if(text == F.lit(HEADER_LINE)).alias("headers"),
        F.min(data_date).alias("min_date"),
        F.max(data_date).alias("max_date"),
    )


def audit_status(counts: DataFrame, check_foreign: bool = False) -> DataFrame:
    """Turn per-report counts into declared/actual rows and a status.

    With ``check_foreign`` a report that would be ok but has a data row with a
    valid date other than its folder date gets ``foreign_date``: in replace
    mode such a row would wipe out another day.
    """
    actual = F.col("n_lines") - 3 - F.coalesce(F.col("banner"), F.lit(0))
    declared = F.when(F.col("valid_footers") == 1, F.col("footer_n"))
    status = (
        F.when(F.col("n_lines").isNull() | (F.col("n_lines") == 0), F.lit("empty"))
        .when(F.col("valid_footers") != 1, F.lit("bad_footer"))
        .when(F.col("headers") != 1, F.lit("bad_header"))
        .when(~actual.eqNullSafe(declared), F.lit("count_mismatch"))
    )
    if check_foreign:
        foreign = (F.col("min_date") != F.col("report_date")) | (F.col("max_date") != F.col("report_date"))
        status = status.when(F.coalesce(foreign, F.lit(False)), F.lit("foreign_date"))
    status = status.otherwise(F.lit("ok"))
    return counts.select(
        "report_id",
        "report_date",
        declared.cast("bigint").alias("declared_rows"),
        F.when(F.col("n_lines") > 0, actual).cast("bigint").alias("actual_rows"),
        status.alias("status"),
    )


def report_audit(lines: DataFrame, files: DataFrame, check_foreign: bool = False) -> DataFrame:
    """Check each landed report's frame and row count.

    One row per ``files`` row (a listing with ``report_id``), so zero-byte
    files, which have no lines, are audited as ``empty``.  Status is the first
    that applies: empty, bad_footer, bad_header, count_mismatch,
    (foreign_date when ``check_foreign``), ok.  ``report_date`` comes from the
    ``report_date=`` folder of the path.
    """
    counts = frame_counts(lines)
    listed = files.select("report_id", path_report_date("report_id").alias("report_date"))
    return audit_status(listed.join(counts, "report_id", "left"), check_foreign)


def accepted_report_lines(lines: DataFrame, audit: DataFrame) -> DataFrame:
    """All lines of each report whose audit is ok, none of any other.

    A left-semi join against the per-report audit: the audit has one row per
    file, so adaptive execution broadcasts it when it is small and falls back
    to a sort-merge join (with skew splitting) when it is not.
    """
    ok = audit.where(F.col("status") == "ok").select("report_id")
    return lines.join(ok, "report_id", "left_semi")


# --- the same steps in DuckDB SQL, used by the tests --------------------------

# ASCII white space as a DuckDB character list.
WS_SQL = "' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)"
# The header line: the 34 names joined by tabs.
HEADER_SQL = "replace('" + HEADER_LINE.replace("\t", ",") + "', ',', chr(9))"
# A line without one trailing CR.
LINE_TEXT_SQL = r"regexp_replace(value, '\r$', '')"
VALID_FOOTER_SQL = r"regexp_matches(t, '^Total rows:\s*[0-9]+\s*$')"

REPORT_DATA_LINES_SQL = f"""
SELECT report_id, line_no, t AS value
FROM (SELECT report_id, line_no, {LINE_TEXT_SQL} AS t FROM report_lines)
WHERE contains(t, chr(9)) AND t <> {HEADER_SQL}
"""

FOOTER_TOTALS_SQL = f"""
SELECT report_id, line_no,
       CASE WHEN regexp_matches(trim(t[12:], {WS_SQL}), '^[0-9]+$') THEN try_cast(trim(t[12:], {WS_SQL}) AS BIGINT) END AS total
FROM (SELECT report_id, line_no, {LINE_TEXT_SQL} AS t FROM report_lines)
WHERE starts_with(t, 'Total rows:')
"""

# The date of a data line: its first tab-separated field, read leniently.
DATE_TEXT_SQL = "nullif(split_part(t, chr(9), 1), '')"


def date_sql(x: str) -> str:
    """DuckDB: lenient date text (yyyy[-m[-d]] with optional time) to DATE."""
    t = f"trim({x}, {WS_SQL})"
    return (
        f"CASE WHEN regexp_matches({t}, '^[0-9]{{4}}(-[0-9]{{1,2}}(-[0-9]{{1,2}}([ T].*)?)?)?$') THEN "
        f"try_cast(regexp_extract({t}, '^([0-9]{{4}})', 1) || '-' || "
        f"lpad(coalesce(nullif(regexp_extract({t}, '^[0-9]{{4}}-([0-9]{{1,2}})', 1), ''), '1'), 2, '0') || '-' || "
        f"lpad(coalesce(nullif(regexp_extract({t}, '^[0-9]{{4}}-[0-9]{{1,2}}-([0-9]{{1,2}})', 1), ''), '1'), 2, '0') AS DATE) END"
    )


def report_audit_sql(check_foreign: bool = False) -> str:
    """DuckDB: the per-report audit, optionally with the foreign-date check."""
    foreign = (
        "WHEN min_date <> report_date OR max_date <> report_date THEN 'foreign_date' " if check_foreign else ""
    )
    return f"""
WITH l AS (SELECT report_id, {LINE_TEXT_SQL} AS t FROM report_lines),
c AS (
  SELECT report_id, count(*) AS n_lines,
         max(CASE WHEN trim(t, {WS_SQL}) = 'Содержание отчета:' THEN 1 ELSE 0 END) AS banner,
         count(*) FILTER (WHERE {VALID_FOOTER_SQL}) AS valid_footers,
         max(CASE WHEN {VALID_FOOTER_SQL} THEN try_cast(regexp_extract(t, '([0-9]+)', 1) AS BIGINT) END) AS footer_n,
         count(*) FILTER (WHERE t = {HEADER_SQL}) AS headers,
         min(CASE WHEN contains(t, chr(9)) AND t <> {HEADER_SQL} THEN {date_sql(DATE_TEXT_SQL)} END) AS min_date,
         max(CASE WHEN contains(t, chr(9)) AND t <> {HEADER_SQL} THEN {date_sql(DATE_TEXT_SQL)} END) AS max_date
  FROM l GROUP BY report_id),
f AS (SELECT report_id, try_cast(regexp_extract(report_id, 'report_date=([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})', 1) AS DATE) AS report_date
      FROM report_files)
SELECT report_id, report_date,
       CASE WHEN valid_footers = 1 THEN footer_n END::BIGINT AS declared_rows,
       CASE WHEN n_lines > 0 THEN n_lines - 3 - banner END::BIGINT AS actual_rows,
       CASE WHEN n_lines IS NULL THEN 'empty' WHEN valid_footers <> 1 THEN 'bad_footer'
            WHEN headers <> 1 THEN 'bad_header' WHEN n_lines - 3 - banner IS DISTINCT FROM footer_n THEN 'count_mismatch'
            {foreign}ELSE 'ok' END AS status
FROM f LEFT JOIN c USING (report_id)
"""


REPORT_AUDIT_SQL = report_audit_sql()

ACCEPTED_REPORT_LINES_SQL = f"""
SELECT report_id, line_no, value FROM report_lines
WHERE report_id IN (SELECT report_id FROM ({REPORT_AUDIT_SQL}) WHERE status = 'ok')
"""
