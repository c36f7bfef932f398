"""Positional parsing and type conversion of report data lines.

Fields bind by position to the fixed 34-column schema; the header is never
consulted.  Splitting uses Spark's own CSV reader (``from_csv`` with a tab
separator), the way a tab-separated file is read with a fixed schema: empty fields are NULL,
missing fields are NULL, extra fields are ignored, a field that starts with a
double quote is quoted, and an unclosed quote runs to the end of the line.
Everything stays a JVM expression, so the whole chain is one codegen stage.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.functions.casts import cast_decimal, cast_long, first_field, parse_date, path_report_date
from adtally.operators.framing import REPORT_DATA_LINES_SQL, WS_SQL, date_sql
from adtally.schema import (
    AVG_COLUMNS,
    COLUMN_NAMES,
    DEFAULT_AVG_TYPE,
    LONG_COLUMNS,
    REPORT_FIELDS,
    raw_schema_ddl,
)

KEY = ["report_id", "line_no"]
#: The reader fails on lines of over 20,480 fields, which have at least so many characters.
LONG_LINE = 20_000


def _csv_options(quote: str) -> dict[str, str]:
    # An empty quote string turns quoting off: quotes are kept as written.
    # A backslash is an ordinary character.
    return {"sep": "\t", "quote": quote if quote else "\u0000", "escape": "\u0000", "mode": "PERMISSIVE"}


def _first_fields(value: str, quote: str) -> Column:
    """The line up to the end of its last field that counts; only lines that may be too long for the reader change."""
    field = r"[^\t]*+"
    if quote:
        q = re.escape(quote)
        field = rf"(?:{q}[^{q}]*+(?:{q}[^\t]*+|\z)|(?!{q})[^\t]*+)"
    fields = F.regexp_extract(value, rf"^(?:{field}\t){{0,{len(COLUMN_NAMES) - 1}}}+(?:{field})?", 0)
    return F.when(F.length(value) > LONG_LINE, fields).otherwise(F.col(value))


def split_fields(value: str, quote: str = '"') -> Column:
    """A line's first 34 fields as text, in a struct that names them in stored order."""
    return F.from_csv(_first_fields(value, quote), raw_schema_ddl(), _csv_options(quote))


def parse_report_rows(data_lines: DataFrame, quote: str = '"', keep_value: bool = False) -> DataFrame:
    """Split data lines into the 34 fields, all text except ``Date``.

    ``Date`` is parsed from the first tab-separated field as written (see
    :func:`adtally.functions.casts.parse_date`); the other 33 fields keep
    their text exactly, white space and Unicode included.  ``keep_value``
    keeps the line itself as a last column.
    """
    fields = split_fields("value", quote).alias("f")
    value = ["value"] if keep_value else []
    return data_lines.select(*KEY, parse_date(first_field("value")).alias("Date"), fields, *value).select(
        *KEY, "Date", *[F.col(f"f.`{n}`").alias(n) for n in COLUMN_NAMES[1:]], *value
    )


def typed_report_rows(parsed: DataFrame, avg_type: str = DEFAULT_AVG_TYPE) -> DataFrame:
    """Convert parsed fields to the stored types; nothing is dropped.

    Ids and counts become BIGINT with fractions truncated, the four averages
    DECIMAL (``decimal(10,0)`` by default, rounding halves away from zero).
    Money stays in millionths and is never rescaled.
    """
    precision, scale = _decimal_args(avg_type)
    cols = []
    for name, kind in REPORT_FIELDS:
        if kind == "long":
            cols.append(cast_long(name).alias(name))
        elif kind == "avg":
            cols.append(cast_decimal(name, precision, scale).alias(name))
        else:
            cols.append(F.col(name))
    extra = [c for c in parsed.columns if c not in COLUMN_NAMES]
    return parsed.select(*extra, *cols)


def _decimal_args(avg_type: str) -> tuple[int, int]:
    inside = avg_type.strip().lower().removeprefix("decimal").strip("() ")
    if not inside:
        return 10, 0
    p, _, s = inside.partition(",")
    return int(p), int(s or 0)


def drop_undated_rows(typed: DataFrame) -> DataFrame:
    """Drop rows whose Date is missing or invalid; frame lines go with them."""
    return typed.where(F.col("Date").isNotNull())


def dedup_report_rows(rows: DataFrame) -> DataFrame:
    """One copy of each row identical in all 34 columns (NULLs equal).

    ``distinct`` aggregates map-side first, so a row repeated many times costs
    one row per task before the shuffle.
    """
    return rows.select(*COLUMN_NAMES).distinct()


def converted_rows(data_lines: DataFrame, quote: str = '"', avg_type: str = DEFAULT_AVG_TYPE) -> DataFrame:
    """Parse, convert and drop undated rows, keeping ``report_id`` and ``line_no``."""
    return drop_undated_rows(typed_report_rows(parse_report_rows(data_lines, quote), avg_type))


def parse_report_date(data_lines: DataFrame) -> DataFrame:
    """The date text of each data line and the date it converts to."""
    return data_lines.select(
        *KEY,
        first_field("value").alias("date_text"),
        parse_date(first_field("value")).alias("Date"),
    )


def _fields_by_position(data_lines: DataFrame, names: list[str]) -> DataFrame:
    """Distinct non-empty raw texts of the named fields, split on tabs."""
    parts = F.split(F.col("value"), "\t")
    idx = [COLUMN_NAMES.index(n) for n in names]
    texts = F.explode(F.array(*[F.get(parts, i) for i in idx])).alias("text")
    return data_lines.select(texts).where(F.col("text").isNotNull() & (F.col("text") != "")).distinct()


def cast_long_values(data_lines: DataFrame) -> DataFrame:
    """Every distinct id/count text and its BIGINT value."""
    return _fields_by_position(data_lines, LONG_COLUMNS).select(
        "text", cast_long("text").alias("value")
    )


def cast_decimal_values(data_lines: DataFrame) -> DataFrame:
    """Every distinct average text and its DECIMAL(10,0) value."""
    return _fields_by_position(data_lines, AVG_COLUMNS).select(
        "text", cast_decimal("text").alias("value")
    )


def foreign_date_rows(parsed: DataFrame) -> DataFrame:
    """Data rows whose valid Date differs from their report's folder date."""
    return (
        parsed.select(*KEY, path_report_date("report_id").alias("report_date"), "Date")
        .where(F.col("Date").isNotNull() & (F.col("Date") != F.col("report_date")))
    )


# --- the same steps in DuckDB SQL, used by the tests --------------------------


def fields_sql(data_lines_sql: str) -> str:
    """DuckDB: split data lines into a list ``f`` of 34 fields with the CSV quote rule.

    A field starting with a double quote and ending with one (no quote
    inside) loses its quotes; a field whose opening quote is never closed on
    the line takes the rest of the line, tabs included, and later fields are
    NULL; any other field stays as written; empty fields are NULL.
    """
    return f"""
WITH dl AS ({data_lines_sql}),
sp AS (SELECT *, string_split(value, chr(9)) AS parts FROM dl),
u AS (SELECT *, coalesce(list_min(list_filter(range(1, len(parts) + 1),
          lambda i: starts_with(parts[i], '"') AND NOT contains(array_to_string(parts[i:], chr(9))[2:], '"'))), 1000) AS uq
      FROM sp),
p AS (SELECT report_id, line_no, value,
        [CASE WHEN i > uq THEN NULL
              WHEN i = uq THEN nullif(array_to_string(parts[i:], chr(9))[2:], '')
              WHEN starts_with(parts[i], '"') AND ends_with(parts[i], '"') AND length(parts[i]) >= 2
                   AND NOT contains(parts[i][2:-2], '"') THEN nullif(parts[i][2:-2], '')
              ELSE nullif(parts[i], '') END
         FOR i IN range(1, 35)] AS f
      FROM u)
SELECT * FROM p
"""


def parse_rows_sql(data_lines_sql: str = REPORT_DATA_LINES_SQL) -> str:
    """DuckDB: the 34 fields of data lines by position, the date parsed."""
    fields = ",\n       ".join(f"f[{i + 1}] AS {n}" for i, n in enumerate(COLUMN_NAMES) if i > 0)
    return f"""
SELECT report_id, line_no, {date_sql("nullif(split_part(value, chr(9), 1), '')")} AS Date,
       {fields}
FROM ({fields_sql(data_lines_sql)})
"""


def long_sql(x: str) -> str:
    t = f"trim({x}, {WS_SQL})"
    return (
        f"CASE WHEN regexp_matches({t}, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$') THEN "
        f"try_cast(regexp_replace({t}, '^([+-]?)([0-9]*)[.][0-9]*$', '\\10\\2') AS BIGINT) END"
    )


def decimal_sql(x: str) -> str:
    t = f"trim({x}, {WS_SQL})"
    return (
        f"CASE WHEN regexp_matches({t}, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') "
        f"AND abs(try_cast({t} AS DOUBLE)) < 9999999999.5 THEN round(try_cast({t} AS DOUBLE))::DECIMAL(10,0) END"
    )


def typed_rows_sql(parsed_sql: str) -> str:
    cols = []
    for name, kind in REPORT_FIELDS:
        if kind == "long":
            cols.append(f"{long_sql(name)} AS {name}")
        elif kind == "avg":
            cols.append(f"{decimal_sql(name)} AS {name}")
        else:
            cols.append(name)
    return f"SELECT report_id, line_no, {', '.join(cols)} FROM ({parsed_sql})"


PARSE_REPORT_ROWS_SQL = parse_rows_sql()
TYPED_REPORT_ROWS_SQL = typed_rows_sql(PARSE_REPORT_ROWS_SQL)
DROP_UNDATED_ROWS_SQL = f"SELECT * FROM ({TYPED_REPORT_ROWS_SQL}) WHERE Date IS NOT NULL"
DEDUP_REPORT_ROWS_SQL = f"SELECT DISTINCT {', '.join(COLUMN_NAMES)} FROM ({DROP_UNDATED_ROWS_SQL})"

PARSE_REPORT_DATE_SQL = f"""
SELECT report_id, line_no, nullif(split_part(value, chr(9), 1), '') AS date_text,
       {date_sql("nullif(split_part(value, chr(9), 1), '')")} AS Date
FROM ({REPORT_DATA_LINES_SQL})
"""


def _values_sql(names: list[str], conv) -> str:
    picks = " UNION ".join(
        f"SELECT split_part(value, chr(9), {COLUMN_NAMES.index(n) + 1}) AS text FROM ({REPORT_DATA_LINES_SQL}) "
        f"WHERE len(string_split(value, chr(9))) >= {COLUMN_NAMES.index(n) + 1}"
        for n in names
    )
    return f"SELECT text, {conv('text')} AS value FROM ({picks}) WHERE text <> ''"


CAST_LONG_VALUES_SQL = _values_sql(LONG_COLUMNS, long_sql)
CAST_DECIMAL_VALUES_SQL = _values_sql(AVG_COLUMNS, decimal_sql)

FOREIGN_DATE_ROWS_SQL = f"""
SELECT report_id, line_no, report_date, Date FROM (
  SELECT report_id, line_no,
         try_cast(regexp_extract(report_id, 'report_date=([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})', 1) AS DATE) AS report_date, Date
  FROM ({PARSE_REPORT_ROWS_SQL}))
WHERE Date IS NOT NULL AND Date <> report_date
"""
