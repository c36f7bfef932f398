"""The requests that load runs send to the reporting service, as a table to check or to send from."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.operators.fetch_log import RUN_DATES_SQL, run_dates
from adtally.schema import COLUMN_NAMES


def report_requests(runs: DataFrame, fields: Sequence[str] = COLUMN_NAMES, name_prefix: str = "custom1_") -> DataFrame:
    """``run_id, client_login, report_date, report_name, field_names, body`` for each run whose date is known.

    ``body`` is the JSON that :class:`adtally.sources.fetch.HttpTransport` sends: one day, the chosen fields in their
    order, TSV, without VAT and discounts.
    """
    dated = run_dates(runs.where(F.col("dag_id").isin("daily_load", "date_load"))).where(F.col("report_date").isNotNull())
    day = F.date_format("report_date", "yyyy-MM-dd")
    named = dated.select(
        "run_id", "client_login", "report_date", F.concat(F.lit(name_prefix), day).alias("report_name"), F.array(*map(F.lit, fields)).alias("field_names")
    )
    params = F.struct(
        F.struct(day.alias("DateFrom"), day.alias("DateTo")).alias("SelectionCriteria"),
        F.col("field_names").alias("FieldNames"),
        F.col("report_name").alias("ReportName"),
        F.lit("CUSTOM_REPORT").alias("ReportType"),
        F.lit("CUSTOM_DATE").alias("DateRangeType"),
        F.lit("TSV").alias("Format"),
        F.lit("NO").alias("IncludeVAT"),
        F.lit("NO").alias("IncludeDiscount"),
    )
    return named.withColumn("body", F.to_json(F.struct(params.alias("params"))))


#: All columns but the body, in DuckDB SQL.
REPORT_REQUESTS_SQL = f"""
SELECT run_id, client_login, report_date, 'custom1_' || strftime(report_date, '%Y-%m-%d') AS report_name,
       [{', '.join(f"'{c}'" for c in COLUMN_NAMES)}] AS field_names
FROM run_requests JOIN ({RUN_DATES_SQL}) USING (run_id)
WHERE dag_id IN ('daily_load', 'date_load') AND report_date IS NOT NULL
"""
