"""Alerts for campaigns that overran their monthly budget, kept current as reports land.

The stored table is kept current as in :mod:`adtally.streaming.landed`.  After each batch the months of its days are
worked out anew from the stored table and replace their earlier alerts, so an alert that a corrected report makes
untrue disappears, and a replayed batch changes nothing.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adtally.plans.performance import campaign_daily_spend
from adtally.sources.landing import LineSource
from adtally.sources.stored import read_stored
from adtally.sources.workspace import shared_root
from adtally.streaming.landed import INCREMENTAL_LOAD_SQL, Sink, empty_partitions, start_landed_stream, stored_table_sink

ALERTS = "CampaignId bigint, budget bigint, overrun_date date, spend bigint, month date"


def budget_overruns(stats: DataFrame, budgets: DataFrame) -> DataFrame:
    """``CampaignId, month, budget, overrun_date, spend`` for each month in which a campaign spent more than its budget.

    ``overrun_date`` is the first day on which the month's spend so far is above the budget; ``spend`` is that of the
    whole month.  ``budgets`` holds ``campaign_id, month, budget``; a NULL budget is no limit.
    """
    month = F.trunc("Date", "month").cast("date").alias("month")
    daily = campaign_daily_spend(stats).where("Date IS NOT NULL").select("CampaignId", month, "Date", "cost")
    so_far = F.sum("cost").over(Window.partitionBy("CampaignId", "month").orderBy("Date"))
    limits = budgets.where("budget IS NOT NULL").select(F.col("campaign_id").alias("CampaignId"), "month", "budget").distinct()
    over = daily.withColumn("so_far", so_far).join(limits, ["CampaignId", "month"]).groupBy("CampaignId", "month", "budget")
    found = over.agg(F.min(F.when(F.col("so_far") > F.col("budget"), F.col("Date"))).alias("overrun_date"), F.sum("cost").alias("spend"))
    return found.where("overrun_date IS NOT NULL")


def alert_sink(table: str, alerts: str, budgets: DataFrame) -> Sink:
    """Replace the rebuilt days in the stored table, then the alerts of their months."""
    store = stored_table_sink(table)

    def write(rows: DataFrame, days: list, batch_id: int, state: str) -> None:
        store(rows, days, batch_id, state)
        months = sorted({day.replace(day=1) for day in days})
        if months:
            # Only the folders of these months are read.
            stats = read_stored(rows.sparkSession, table).where(F.trunc("Date", "month").isin(months))
            replace_alerts(budget_overruns(stats, budgets), alerts, months)

    return write


def replace_alerts(found: DataFrame, path: str, months: list) -> None:
    """Write alerts in place of those of their months; of ``months``, those without alerts are emptied."""
    spark = found.sparkSession
    shared_root(spark)
    found = found.checkpoint()
    found.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(path)
    filled = {r["month"] for r in found.select("month").distinct().collect()} if months else set()
    empty_partitions(spark, path, [m for m in months if m not in filled], found.drop("month").schema, "parquet", "month")


def read_alerts(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(ALERTS).parquet(path).select("CampaignId", "month", "budget", "overrun_date", "spend")


def budget_overrun_alerts(
    files_stream: DataFrame,
    lines: DataFrame | LineSource,
    budgets: DataFrame,
    table: str,
    alerts: str,
    registry_path: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the stored table at ``table`` and the alerts at ``alerts`` current as reports land.

    The first start writes the alerts of what is stored already; a restart goes on from the checkpoint.
    """
    spark = files_stream.sparkSession
    try:
        read_alerts(spark, alerts)
    except AnalysisException:
        replace_alerts(budget_overruns(read_stored(spark, table), budgets), alerts, [])
    return start_landed_stream(files_stream, lines, registry_path, checkpoint, alert_sink(table, alerts, budgets), available_now)


# --- the final alerts in DuckDB SQL, used by the tests ------------------------

BUDGET_OVERRUN_ALERTS_SQL = f"""
WITH s AS (SELECT DISTINCT * FROM ({INCREMENTAL_LOAD_SQL})),
d AS (SELECT CampaignId, date_trunc('month', Date)::DATE AS month, Date, coalesce(sum(Cost), 0) AS cost
      FROM s WHERE CampaignId IS NOT NULL AND Date IS NOT NULL GROUP BY ALL),
r AS (SELECT a.CampaignId, a.month, a.Date, sum(b.cost) AS so_far FROM d a JOIN d b ON a.CampaignId = b.CampaignId AND a.month = b.month AND b.Date <= a.Date GROUP BY ALL),
b AS (SELECT DISTINCT campaign_id AS CampaignId, month, budget FROM campaign_budgets WHERE budget IS NOT NULL)
SELECT CampaignId, month, budget, min(r.Date) AS overrun_date,
       (SELECT sum(cost) FROM d WHERE d.CampaignId = r.CampaignId AND d.month = r.month)::BIGINT AS spend
FROM r JOIN b USING (CampaignId, month) WHERE so_far > budget GROUP BY ALL
"""
