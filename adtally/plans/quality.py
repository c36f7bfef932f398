"""Checks on the quality of the stored statistics table.

These watch what loads leave behind: days loaded twice, campaigns renamed,
ids that break the campaign / group / ad hierarchy, and how full each column
is.  Each has a DuckDB query beside it (``*_SQL``) used by the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adtally.schema import COLUMN_NAMES, HEADER_LINE
from adtally.sources.stored import duplicate_days


def campaign_name_history(stats: DataFrame) -> DataFrame:
    """One row per (campaign, exact name) with the dates it was seen."""
    per_name = (
        stats.where(F.col("CampaignId").isNotNull() & F.col("CampaignName").isNotNull())
        .groupBy("CampaignId", F.col("CampaignName").alias("campaign_name"))
        .agg(F.min("Date").alias("first_date"), F.max("Date").alias("last_date"), F.countDistinct("Date").alias("days"))
    )
    # Names per campaign: a window over the few name rows of each campaign.
    names = F.count(F.lit(1)).over(Window.partitionBy("CampaignId"))
    return per_name.withColumn("names", names.cast("bigint"))


CAMPAIGN_NAME_HISTORY_SQL = """
SELECT CampaignId, CampaignName AS campaign_name, min(Date) AS first_date, max(Date) AS last_date,
       count(DISTINCT Date)::BIGINT AS days, (count(*) OVER (PARTITION BY CampaignId))::BIGINT AS names
FROM ad_stats WHERE CampaignId IS NOT NULL AND CampaignName IS NOT NULL
GROUP BY 1, 2
"""


def hierarchy_conflicts(stats: DataFrame) -> DataFrame:
    """Ad groups under several campaigns and ads under several ad groups.

    Links are first reduced to distinct (child, parent) pairs with their row
    counts, so the parent list of a child holds each parent once.
    """

    def level(name: str, child: str, parent: str) -> DataFrame:
        pairs = (
            stats.where(F.col(child).isNotNull() & F.col(parent).isNotNull())
            .groupBy(F.col(child).alias("child_id"), F.col(parent).alias("parent_id"))
            .agg(F.count(F.lit(1)).alias("n"))
        )
        return (
            pairs.groupBy("child_id")
            .agg(F.array_sort(F.collect_list("parent_id")).alias("parents"), F.sum("n").cast("bigint").alias("rows"))
            .where(F.size("parents") > 1)
            .select(F.lit(name).alias("level"), "child_id", "parents", "rows")
        )

    return level("ad_group", "AdGroupId", "CampaignId").unionByName(level("ad", "AdId", "AdGroupId"))


HIERARCHY_CONFLICTS_SQL = """
SELECT 'ad_group' AS level, AdGroupId AS child_id, list_sort(list(DISTINCT CampaignId)) AS parents, count(*)::BIGINT AS rows
FROM ad_stats WHERE AdGroupId IS NOT NULL AND CampaignId IS NOT NULL
GROUP BY AdGroupId HAVING count(DISTINCT CampaignId) > 1
UNION ALL
SELECT 'ad', AdId, list_sort(list(DISTINCT AdGroupId)), count(*)::BIGINT
FROM ad_stats WHERE AdId IS NOT NULL AND AdGroupId IS NOT NULL
GROUP BY AdId HAVING count(DISTINCT AdGroupId) > 1
"""


def column_null_profile(stats: DataFrame) -> DataFrame:
    """Null count and exact distinct count of every stored column.

    The table is unpivoted to (column, value-as-text) with ``stack``; values
    of one column keep their identity as text, so one two-level aggregation
    (dedupe per column and value, then count per column) covers all 34
    columns in a single pass.
    """
    pairs = ", ".join(f"'{c}', CAST(`{c}` AS STRING)" for c in COLUMN_NAMES)
    long = stats.selectExpr(f"stack({len(COLUMN_NAMES)}, {pairs}) AS (column_name, v)")
    per_value = long.groupBy("column_name", "v").agg(F.count(F.lit(1)).alias("n"))
    # An empty table still has a row for each column.
    names = stats.sparkSession.createDataFrame([(c,) for c in COLUMN_NAMES], "column_name string")
    counted = (
        per_value.groupBy("column_name")
        .agg(
            F.sum("n").cast("bigint").alias("rows"),
            F.coalesce(F.sum(F.when(F.col("v").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("nulls"),
            F.count("v").cast("bigint").alias("distinct_values"),
        )
    )
    filled = names.join(counted, "column_name", "left").fillna(0, ["rows", "nulls", "distinct_values"])
    return filled.select("*", F.when(F.col("rows") != 0, F.col("nulls") / F.col("rows")).alias("null_share"))


def _null_profile_sql() -> str:
    parts = [
        f"SELECT '{c}' AS column_name, count(*)::BIGINT AS rows, (count(*) - count(\"{c}\"))::BIGINT AS nulls, "
        f"count(DISTINCT \"{c}\")::BIGINT AS distinct_values, "
        f"CASE WHEN count(*) <> 0 THEN (count(*) - count(\"{c}\"))::DOUBLE / count(*) END AS null_share FROM ad_stats"
        for c in HEADER_LINE.split("\t")
    ]
    return "\nUNION ALL\n".join(parts)


COLUMN_NULL_PROFILE_SQL = _null_profile_sql()


def duplicate_load_check(stats: DataFrame) -> DataFrame:
    """Days holding rows repeated in all 34 columns, with how many extra rows."""
    return duplicate_days(stats)


DUPLICATE_LOAD_CHECK_SQL = """
SELECT Date, sum(copies)::BIGINT AS rows, count(*)::BIGINT AS distinct_rows,
       (sum(copies) - count(*))::BIGINT AS extra_rows, max(copies)::BIGINT AS max_copies
FROM (SELECT *, count(*) AS copies FROM ad_stats GROUP BY ALL)
GROUP BY Date HAVING max(copies) > 1
"""


def preview_rows(stats: DataFrame, n: int = 3, order_by: list[str] | None = None) -> DataFrame:
    """``n`` stored rows chosen repeatably.

    Rows are ordered by ``order_by`` (default ``AdId``), then by every other
    column in stored order, ascending with nulls last, so ties never make
    the choice arbitrary.  Spark keeps only the top ``n`` per task before
    merging, so no full sort happens.
    """
    first = order_by or ["AdId"]
    rest = [c for c in COLUMN_NAMES if c not in first]
    order = [F.col(c).asc_nulls_last() for c in first + rest]
    return stats.select(*COLUMN_NAMES).orderBy(*order).limit(n)


PREVIEW_ROWS_SQL = (
    "SELECT * FROM ad_stats ORDER BY AdId NULLS LAST, "
    + ", ".join(f"{c} NULLS LAST" for c in COLUMN_NAMES if c != "AdId")
    + " LIMIT 3"
)
