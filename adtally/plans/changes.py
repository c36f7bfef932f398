"""What changed: the rows that a load adds and removes, and the segments behind a week's change."""

from __future__ import annotations

import datetime as dt
import itertools
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.operators.framing import report_audit
from adtally.plans.loads import LOAD_REPORTS_REPLACE_SQL, latest_per_client_day, loaded_rows, write_audit
from adtally.plans.performance import ratio, total, unique_rows
from adtally.schema import COLUMN_NAMES
from adtally.sources.landing import LineSource, line_source
from adtally.sources.stored import MAX_ROWS_PER_FILE, read_stored, write_partitioned
from adtally.sources.workspace import fresh_dir


def row_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """The 34 columns and ``change``: by how many copies each distinct row differs, negative for removed ones."""
    both = before.select(*COLUMN_NAMES, F.lit(-1).alias("copy")).unionByName(after.select(*COLUMN_NAMES, F.lit(1).alias("copy")))
    return both.groupBy(*COLUMN_NAMES).agg(F.sum("copy").alias("change")).where(F.col("change") != 0)


def replace_with_changes(
    spark: SparkSession,
    lines: DataFrame | LineSource,
    files: DataFrame,
    table: str,
    changes_path: str | None = None,
    audit_path: str | None = None,
    max_rows_per_file: int = MAX_ROWS_PER_FILE,
) -> DataFrame:
    """Load landed reports in replace mode and return the changes, which are written to ``changes_path`` first.

    Only the stored days that the load replaces are compared; others can't change.  Applying the changes to a copy of
    the old table gives the new one, and loading the same reports again gives no changes.
    """
    source = line_source(lines)
    audit = write_audit(spark, report_audit(source(files), files, check_foreign=True), audit_path or fresh_dir(spark, "audit"), uuid.uuid4().hex)
    counted = latest_per_client_day(audit, files)
    loaded_path, changes_path = fresh_dir(spark, "change-loaded"), changes_path or fresh_dir(spark, "changes")
    write_partitioned(loaded_rows(source(counted), counted), loaded_path, max_rows_per_file=max_rows_per_file)
    loaded = read_stored(spark, loaded_path)
    days = [r["Date"] for r in loaded.select("Date").distinct().collect()]
    try:
        before = read_stored(spark, table).where(F.col("Date").isin(days))
    except AnalysisException:  # the table does not exist yet
        before = loaded.limit(0)
    row_changes(before, loaded).write.parquet(changes_path)
    if days:
        write_partitioned(loaded, table, "replace", max_rows_per_file)
    return spark.read.parquet(changes_path)


#: Columns whose values make up segments.
DIMENSIONS = (
    "CampaignType", "AdFormat", "AdNetworkType", "CarrierType", "Device", "MobilePlatform", "Gender", "Age", "IncomeGrade",
    "TargetingLocationName", "TargetingCategory", "Slot",
)


def cost_change_segments(stats: DataFrame, last_day: dt.date | None = None) -> DataFrame:
    """Cost and conversions of the week up to ``last_day`` and of the week before, per segment.

    A segment is one value of one of the ``DIMENSIONS`` or a pair of values of two.  ``expected_cost`` is what the segment
    would have cost had it changed as the whole did.  Rows are summed per combination of values before they are dealt
    to their segments.
    """
    last = F.lit(last_day or stats.agg(F.max("Date")).first()[0]).cast("date")
    recent = unique_rows(stats.where(F.col("Date").between(F.date_sub(last, 13), last)))
    now = F.col("Date") > F.date_sub(last, 7)
    sums = {"cost": F.when(now, F.col("Cost")), "previous_cost": F.when(~now, F.col("Cost"))}
    sums |= {"conversions": F.when(now, F.col("Conversions")), "previous_conversions": F.when(~now, F.col("Conversions"))}
    combined = recent.groupBy(*DIMENSIONS).agg(*[total(c).alias(n) for n, c in sums.items()])
    none = F.lit(None).cast("string")

    def segment(first: str, second: str | None = None):
        named = F.lit(second).cast("string").alias("dimension_2"), (F.col(second) if second else none).alias("value_2")
        return F.struct(F.lit(first).alias("dimension_1"), F.col(first).alias("value_1"), *named)

    segments = [segment(d) for d in DIMENSIONS] + [segment(a, b) for a, b in itertools.combinations(DIMENSIONS, 2)]
    keys = ["dimension_1", "value_1", "dimension_2", "value_2"]
    rows = combined.select(F.inline(F.array(*segments)), *sums).groupBy(*keys).agg(*[total(n).alias(n) for n in sums])
    whole = combined.agg(total("cost"), total("previous_cost")).first()
    expected = ratio(F.col("previous_cost") * F.lit(float(whole[0])), F.lit(whole[1]))
    return rows.select(*keys, "cost", "previous_cost", expected.alias("expected_cost"), "conversions", "previous_conversions")


# --- the same results in DuckDB SQL, used by the tests ------------------------

TABLE_CHANGE_FEED_SQL = f"""
SELECT {', '.join(COLUMN_NAMES)}, sum(copy)::BIGINT AS change
FROM (SELECT {', '.join(COLUMN_NAMES)}, -1 AS copy FROM ad_stats UNION ALL SELECT {', '.join(COLUMN_NAMES)}, 1 FROM ({LOAD_REPORTS_REPLACE_SQL}))
GROUP BY ALL HAVING sum(copy) <> 0
"""


def _segment_sql(first: str, second: str | None = None) -> str:
    other = f"'{second}', {second}" if second else "NULL::VARCHAR, NULL::VARCHAR"
    return f"SELECT '{first}' AS dimension_1, {first} AS value_1, {other}, Cost, Conversions, now FROM r"


COST_CHANGE_SEGMENTS_SQL = f"""
WITH last AS (SELECT max(Date) AS d FROM ad_stats),
r AS (SELECT a.*, Date > d - 7 AS now FROM (SELECT DISTINCT * FROM ad_stats) a, last WHERE Date > d - 14),
w AS (SELECT coalesce(sum(Cost) FILTER (WHERE now), 0) AS c, coalesce(sum(Cost) FILTER (WHERE NOT now), 0) AS p FROM r),
s(dimension_1, value_1, dimension_2, value_2, Cost, Conversions, now) AS (
  {' UNION ALL '.join([_segment_sql(d) for d in DIMENSIONS] + [_segment_sql(a, b) for a, b in itertools.combinations(DIMENSIONS, 2)])}),
g AS (SELECT dimension_1, value_1, dimension_2, value_2, coalesce(sum(Cost) FILTER (WHERE now), 0)::BIGINT AS cost,
             coalesce(sum(Cost) FILTER (WHERE NOT now), 0)::BIGINT AS previous_cost, coalesce(sum(Conversions) FILTER (WHERE now), 0)::BIGINT AS conversions,
             coalesce(sum(Conversions) FILTER (WHERE NOT now), 0)::BIGINT AS previous_conversions FROM s GROUP BY 1, 2, 3, 4)
SELECT dimension_1, value_1, dimension_2, value_2, cost, previous_cost, CASE WHEN p <> 0 THEN previous_cost::DOUBLE * c / p END AS expected_cost,
       conversions, previous_conversions
FROM g, w
"""
