"""Seven-day cost forecast per campaign from its stored daily history.

The forecast for a future day is the campaign's level times a weekday
factor.  The level is the mean daily cost over the last ``level_days`` days
of the table, a day without a row counting as zero spend.  The weekday
factor compares the cost on that weekday with the average day over the last
``season_weeks`` weeks, and is shrunk toward 1 by ``shrink`` so a weak or
noisy weekly pattern does not swing the forecast.  Everything is one
aggregation per campaign and weekday, so it scales with the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.sources.workspace import shared_root

FORECAST_SCHEMA = "CampaignId bigint, forecast_date date, horizon_day int, cost_forecast double, history_days bigint"


def spend_forecast(
    daily: DataFrame,
    horizon: int = 7,
    level_days: int = 28,
    season_weeks: int = 8,
    shrink: float = 0.25,
) -> DataFrame:
    """Forecast rows: ``CampaignId, forecast_date, horizon_day, cost_forecast, history_days``.

    ``daily`` is the campaign daily spend (``Date, CampaignId, cost``).  The
    forecast starts the day after the table's last date.
    """
    # The daily table is small (one row per campaign and day) and read three
    # times below; write it once to the shared checkpoint folder.
    shared_root(daily.sparkSession)
    daily = daily.checkpoint(eager=True)
    origin = daily.agg(F.max("Date")).first()[0]
    if origin is None:
        return daily.sparkSession.createDataFrame([], FORECAST_SCHEMA)
    last = F.lit(origin.isoformat()).cast("date")
    season_days = 7 * season_weeks
    recent = daily.where(F.col("Date") > F.date_sub(last, max(level_days, season_days)))
    age = F.datediff(last, F.col("Date"))
    per_campaign = recent.groupBy("CampaignId").agg(
        (F.sum(F.when(age < level_days, F.col("cost")).otherwise(0)) / level_days).alias("level"),
        (F.sum(F.when(age < season_days, F.col("cost")).otherwise(0)) / season_days).alias("season_mean"),
    )
    per_weekday = recent.where(age < season_days).groupBy("CampaignId", F.dayofweek("Date").alias("dow")).agg(
        (F.sum("cost") / season_weeks).alias("weekday_mean")
    )
    campaigns = daily.groupBy("CampaignId").agg(F.count(F.lit(1)).alias("history_days"))
    days = campaigns.select(
        "CampaignId",
        "history_days",
        F.posexplode(F.sequence(F.date_add(last, 1), F.date_add(last, horizon))).alias("i", "forecast_date"),
    ).select("*", F.dayofweek("forecast_date").alias("dow"))
    factor = F.when(
        F.col("season_mean") > 0, F.coalesce(F.col("weekday_mean"), F.lit(0.0)) / F.col("season_mean")
    ).otherwise(F.lit(1.0))
    shrunk = F.lit(1.0) + F.lit(shrink) * (factor - F.lit(1.0))
    return (
        days.join(per_campaign, "CampaignId", "left")
        .join(per_weekday, ["CampaignId", "dow"], "left")
        .select(
            "CampaignId",
            "forecast_date",
            (F.col("i") + 1).cast("int").alias("horizon_day"),
            (F.coalesce(F.col("level"), F.lit(0.0)) * shrunk).cast("double").alias("cost_forecast"),
            "history_days",
        )
    )
