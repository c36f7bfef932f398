"""Load reports whose header lists the columns in another order, or only some of them.

The positional load rejects such reports, since it would put values into the wrong columns.  Here a report's own
header says which column each field belongs to; data lines never decide that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.functions.casts import parse_date
from adtally.operators.framing import LINE_TEXT_SQL, date_sql, line_text, report_audit, report_audit_sql
from adtally.operators.parse import dedup_report_rows, drop_undated_rows, fields_sql, split_fields, typed_report_rows, typed_rows_sql
from adtally.plans.loads import write_audit
from adtally.schema import COLUMN_NAMES, DEFAULT_AVG_TYPE
from adtally.sources.stored import MAX_ROWS_PER_FILE, write_partitioned
from adtally.sources.workspace import fresh_dir


def header_columns(text: str) -> Column:
    """The columns that a header line names, in its order; null for any other line.

    A header has at least two fields, each the exact name of a different column.
    """
    names = F.split(text, "\t")
    known = (F.size(names) >= 2) & (F.size(F.array_distinct(names)) == F.size(names))
    known &= F.size(F.array_except(names, F.array(*map(F.lit, COLUMN_NAMES)))) == 0
    # No header is longer than the one that names every column.
    return F.when(F.length(text) <= len("\t".join(COLUMN_NAMES)), F.when(known, names))


def rows_by_header(lines: DataFrame, reports: DataFrame, quote: str = '"', avg_type: str = DEFAULT_AVG_TYPE) -> DataFrame:
    """Distinct converted rows of the given ``reports``, fields bound to columns by each report's header.

    A report without a header, or with several, gives no rows.  Missing fields and columns that the header does not
    name are null, extra fields are ignored, and rows without a valid date are dropped.
    """
    tabbed = lines.join(reports.select("report_id"), "report_id", "left_semi").select("report_id", "line_no", line_text("value").alias("value"))
    tabbed = tabbed.where(F.col("value").contains("\t")).withColumn("names", header_columns("value"))
    headers = tabbed.where("names IS NOT NULL").groupBy("report_id").agg(F.count(F.lit(1)).alias("n"), F.first("names").alias("header"))
    data = tabbed.where("names IS NULL").drop("names").join(headers.where("n = 1").drop("n"), "report_id")
    split = data.select("report_id", "line_no", "header", split_fields("value", quote).alias("f"))
    fields = F.slice(F.array(*[F.col(f"f.`{n}`") for n in COLUMN_NAMES]), F.lit(1), F.size("header"))
    named = split.select("report_id", "line_no", F.map_from_arrays("header", fields).alias("by_name"))
    parsed = named.select("report_id", "line_no", *[F.col("by_name")[n].alias(n) for n in COLUMN_NAMES]).withColumn("Date", parse_date("Date"))
    return dedup_report_rows(drop_undated_rows(typed_report_rows(parsed, avg_type)))


def load_reports_by_header(
    spark: SparkSession,
    lines: DataFrame,
    files: DataFrame,
    table: str,
    audit_path: str | None = None,
    quote: str = '"',
    avg_type: str = DEFAULT_AVG_TYPE,
    max_rows_per_file: int = MAX_ROWS_PER_FILE,
) -> DataFrame:
    """Append to ``table`` the reports that the positional load rejects for their header alone; return their audit.

    Their row counts must still agree with their footers.  Other reports are left to the positional load.
    """
    path = audit_path or fresh_dir(spark, "audit")
    rejected = report_audit(lines, files).where("status = 'bad_header' AND declared_rows = actual_rows")
    audit = write_audit(spark, rejected, path, load_id=path.rsplit("/", 1)[-1])
    write_partitioned(rows_by_header(lines, audit, quote, avg_type), table, "append", max_rows_per_file)
    return audit


# --- the same load in DuckDB SQL, used by the tests --------------------------

_NAMES_SQL = "[" + ", ".join(f"'{n}'" for n in COLUMN_NAMES) + "]"
_TABBED_SQL = f"""
SELECT report_id, line_no, t AS value, string_split(t, chr(9)) AS names,
       len(names) >= 2 AND len(list_distinct(names)) = len(names) AND list_has_all({_NAMES_SQL}, names) AS is_header
FROM (SELECT report_id, line_no, {LINE_TEXT_SQL} AS t FROM report_lines) WHERE contains(t, chr(9)) AND report_id IN
     (SELECT report_id FROM ({report_audit_sql()}) WHERE status = 'bad_header' AND declared_rows = actual_rows)
"""


def _named_sql(name: str) -> str:
    return f"f[list_position(header, '{name}')]"


_PARSED_SQL = f"""
SELECT report_id, line_no, {date_sql(_named_sql("Date"))} AS Date, {", ".join(f"{_named_sql(n)} AS {n}" for n in COLUMN_NAMES[1:])}
FROM ({fields_sql(f"SELECT report_id, line_no, value FROM ({_TABBED_SQL}) WHERE NOT is_header")})
JOIN (SELECT report_id, any_value(names) AS header FROM ({_TABBED_SQL}) WHERE is_header GROUP BY report_id HAVING count(*) = 1) USING (report_id)
"""

LOAD_REPORTS_BY_HEADER_SQL = f"SELECT DISTINCT {', '.join(COLUMN_NAMES)} FROM ({typed_rows_sql(_PARSED_SQL)}) WHERE Date IS NOT NULL"
