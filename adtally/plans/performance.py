"""Performance reports over the stored statistics table.

Most reports count a row once when it is identical in all 34 columns: some
days were loaded twice, and a repeated row is the same statistic, not new
spend.  Rows that differ in any column all count.  :func:`unique_rows` does
that step by a digest of the whole row; copies are combined map-side and the
digests shuffled, so one hot campaign or day does not land in a single task,
and only the columns that a report uses are shuffled with them.

Sums ignore NULLs and are 0 when nothing is present.  Ratios are NULL when
their denominator is 0.  Money stays in millionths unless a report says it
is in currency units.

Each report has a DuckDB query beside it (``*_SQL``) over the same tables, used
by the tests as an independent statement of what the report returns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtally.functions.digests import row_digest
from adtally.schema import COLUMN_NAMES

MICROS = 1_000_000


def unique_rows(stats: DataFrame) -> DataFrame:
    """Rows identical in all 34 columns counted once."""
    return stats.select(*COLUMN_NAMES, row_digest().alias("digest")).dropDuplicates(["digest"]).drop("digest")


def total(c: str | Column) -> Column:
    """Sum that ignores NULLs and is 0 when nothing is present."""
    return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")


def ratio(num: Column, den: Column) -> Column:
    """num / den as double, NULL when den is 0 or NULL."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))


# --- per campaign and day ----------------------------------------------------


def campaign_daily_spend(stats: DataFrame) -> DataFrame:
    """Cost, impressions and clicks per (Date, CampaignId)."""
    return (
        unique_rows(stats)
        .where(F.col("CampaignId").isNotNull())
        .groupBy("Date", "CampaignId")
        .agg(total("Cost").alias("cost"), total("Impressions").alias("impressions"), total("Clicks").alias("clicks"))
    )


CAMPAIGN_DAILY_SPEND_SQL = """
SELECT Date, CampaignId, coalesce(sum(Cost), 0)::BIGINT AS cost,
       coalesce(sum(Impressions), 0)::BIGINT AS impressions, coalesce(sum(Clicks), 0)::BIGINT AS clicks
FROM (SELECT DISTINCT * FROM ad_stats) WHERE CampaignId IS NOT NULL
GROUP BY Date, CampaignId
"""

# The daily spend view as a CTE for the SQL of the reports built on it.
_DAILY_CTE = f"WITH daily AS ({CAMPAIGN_DAILY_SPEND_SQL})"


def _day_number(c: str = "Date") -> Column:
    return F.unix_date(F.col(c))


def _by_campaign_days() -> Window:
    return Window.partitionBy("CampaignId").orderBy(_day_number())


def spend_rolling_7d(daily: DataFrame) -> DataFrame:
    """Cost over the trailing seven calendar days, and how many of them had a row."""
    w = _by_campaign_days().rangeBetween(-6, 0)
    return daily.select(
        "Date",
        "CampaignId",
        "cost",
        F.sum("cost").over(w).cast("bigint").alias("cost_7d"),
        F.count(F.lit(1)).over(w).cast("int").alias("days_7d"),
    )


SPEND_ROLLING_7D_SQL = _DAILY_CTE + """
SELECT a.Date, a.CampaignId, a.cost, sum(b.cost)::BIGINT AS cost_7d, count(*)::INT AS days_7d
FROM daily a JOIN daily b ON a.CampaignId = b.CampaignId AND b.Date BETWEEN a.Date - 6 AND a.Date
GROUP BY a.Date, a.CampaignId, a.cost
"""


def day_over_day_change(daily: DataFrame) -> DataFrame:
    """Change in cost from the campaign's previous day with data."""
    w = Window.partitionBy("CampaignId").orderBy("Date")
    prev_cost = F.lag("cost").over(w)
    out = daily.select("Date", "CampaignId", "cost", F.lag("Date").over(w).alias("prev_date"), prev_cost.alias("prev_cost"))
    change = F.col("cost") - F.col("prev_cost")
    return out.select("*", change.alias("change"), ratio(change, F.col("prev_cost")).alias("change_ratio"))


DAY_OVER_DAY_CHANGE_SQL = _DAILY_CTE + """
SELECT Date, CampaignId, cost, prev_date, prev_cost, cost - prev_cost AS change,
       CASE WHEN prev_cost <> 0 THEN (cost - prev_cost)::DOUBLE / prev_cost END AS change_ratio
FROM (SELECT *, lag(Date) OVER w AS prev_date, lag(cost) OVER w AS prev_cost
      FROM daily WINDOW w AS (PARTITION BY CampaignId ORDER BY Date))
"""


def cumulative_month_spend(daily: DataFrame) -> DataFrame:
    """Running cost within each calendar month, and the day's share of the month."""
    month = F.trunc("Date", "month")
    running = Window.partitionBy("CampaignId", month).orderBy("Date").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy("CampaignId", month)
    month_total = F.sum("cost").over(whole)
    return daily.select(
        "Date",
        "CampaignId",
        "cost",
        F.sum("cost").over(running).cast("bigint").alias("month_to_date"),
        ratio(F.col("cost"), month_total).alias("month_share"),
    )


CUMULATIVE_MONTH_SPEND_SQL = _DAILY_CTE + """
SELECT Date, CampaignId, cost,
       sum(cost) OVER (PARTITION BY CampaignId, date_trunc('month', Date) ORDER BY Date
                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS month_to_date,
       CASE WHEN sum(cost) OVER (PARTITION BY CampaignId, date_trunc('month', Date)) <> 0
            THEN cost::DOUBLE / sum(cost) OVER (PARTITION BY CampaignId, date_trunc('month', Date)) END AS month_share
FROM daily
"""


def campaign_rank_daily(daily: DataFrame) -> DataFrame:
    """Campaigns ranked by cost within each day."""
    by_cost = Window.partitionBy("Date").orderBy(F.desc("cost"))
    by_cost_id = Window.partitionBy("Date").orderBy(F.desc("cost"), F.asc("CampaignId"))
    return daily.select(
        "Date",
        "CampaignId",
        "cost",
        F.dense_rank().over(by_cost).cast("int").alias("dense_rank"),
        F.row_number().over(by_cost_id).cast("int").alias("position"),
        F.count(F.lit(1)).over(Window.partitionBy("Date")).cast("bigint").alias("campaigns"),
    )


CAMPAIGN_RANK_DAILY_SQL = _DAILY_CTE + """
SELECT Date, CampaignId, cost,
       dense_rank() OVER (PARTITION BY Date ORDER BY cost DESC)::INT AS dense_rank,
       row_number() OVER (PARTITION BY Date ORDER BY cost DESC, CampaignId)::INT AS position,
       count(*) OVER (PARTITION BY Date)::BIGINT AS campaigns
FROM daily
"""


def spend_share_by_campaign(daily: DataFrame) -> DataFrame:
    """Each campaign's share of the day's total cost."""
    day_cost = F.sum("cost").over(Window.partitionBy("Date"))
    return daily.select(
        "Date", "CampaignId", "cost", day_cost.cast("bigint").alias("day_cost"), ratio(F.col("cost"), day_cost).alias("share")
    )


SPEND_SHARE_BY_CAMPAIGN_SQL = _DAILY_CTE + """
SELECT Date, CampaignId, cost, sum(cost) OVER (PARTITION BY Date)::BIGINT AS day_cost,
       CASE WHEN sum(cost) OVER (PARTITION BY Date) <> 0 THEN cost::DOUBLE / sum(cost) OVER (PARTITION BY Date) END AS share
FROM daily
"""


def campaign_active_streaks(daily: DataFrame) -> DataFrame:
    """Maximal runs of consecutive days with cost above 0 (gaps and islands)."""
    active = daily.where(F.col("cost") > 0)
    island = _day_number() - F.row_number().over(Window.partitionBy("CampaignId").orderBy("Date"))
    return (
        active.select("CampaignId", "Date", "cost", island.alias("island"))
        .groupBy("CampaignId", "island")
        .agg(F.min("Date").alias("start_date"), F.max("Date").alias("end_date"), F.sum("cost").cast("bigint").alias("cost"))
        .select(
            "CampaignId",
            "start_date",
            "end_date",
            (F.datediff("end_date", "start_date") + 1).cast("int").alias("days"),
            "cost",
        )
    )


CAMPAIGN_ACTIVE_STREAKS_SQL = _DAILY_CTE + """
SELECT CampaignId, min(Date) AS start_date, max(Date) AS end_date,
       (max(Date) - min(Date) + 1)::INT AS days, sum(cost)::BIGINT AS cost
FROM (SELECT *, (Date - DATE '1970-01-01') - row_number() OVER (PARTITION BY CampaignId ORDER BY Date) AS island
      FROM daily WHERE cost > 0)
GROUP BY CampaignId, island
"""


def spend_anomalies(daily: DataFrame, window_days: int = 28, min_days: int = 7, threshold: float = 3.0) -> DataFrame:
    """Campaign days whose cost is at least ``threshold`` standard deviations
    from the mean of the campaign's previous ``window_days`` days with data."""
    w = _by_campaign_days().rangeBetween(-window_days, -1)
    base = daily.select(
        "Date",
        "CampaignId",
        "cost",
        F.count("cost").over(w).alias("n"),
        F.avg("cost").over(w).alias("mean"),
        F.stddev_pop("cost").over(w).alias("stddev"),
    ).where(F.col("n") >= min_days)
    z = F.when(F.col("stddev") != 0, (F.col("cost") - F.col("mean")) / F.col("stddev"))
    return (
        base.select("Date", "CampaignId", "cost", "mean", "stddev", z.alias("z"))
        .where(F.col("z").isNotNull() & (F.abs("z") >= threshold))
    )


SPEND_ANOMALIES_SQL = _DAILY_CTE + """
SELECT * FROM (
  SELECT a.Date, a.CampaignId, a.cost, avg(b.cost) AS mean, stddev_pop(b.cost) AS stddev,
         CASE WHEN stddev_pop(b.cost) <> 0 THEN (a.cost - avg(b.cost)) / stddev_pop(b.cost) END AS z
  FROM daily a JOIN daily b ON a.CampaignId = b.CampaignId AND b.Date BETWEEN a.Date - 28 AND a.Date - 1
  GROUP BY a.Date, a.CampaignId, a.cost HAVING count(*) >= 7)
WHERE z IS NOT NULL AND abs(z) >= 3
"""


def weekly_campaign_summary(stats: DataFrame) -> DataFrame:
    """Weekly totals per campaign, weeks starting on Monday."""
    monday = F.date_sub(F.col("Date"), (F.dayofweek("Date") + 5) % 7)
    return (
        unique_rows(stats)
        .where(F.col("CampaignId").isNotNull())
        .withColumn("week_start", monday)
        .groupBy("week_start", "CampaignId")
        .agg(
            total("Impressions").alias("impressions"),
            total("Clicks").alias("clicks"),
            total("Cost").alias("cost"),
            total("Conversions").alias("conversions"),
            total("Revenue").alias("revenue"),
            F.countDistinct("Date").cast("int").alias("active_days"),
        )
    )


WEEKLY_CAMPAIGN_SUMMARY_SQL = """
SELECT date_trunc('week', Date)::DATE AS week_start, CampaignId,
       coalesce(sum(Impressions), 0)::BIGINT AS impressions, coalesce(sum(Clicks), 0)::BIGINT AS clicks,
       coalesce(sum(Cost), 0)::BIGINT AS cost, coalesce(sum(Conversions), 0)::BIGINT AS conversions,
       coalesce(sum(Revenue), 0)::BIGINT AS revenue, count(DISTINCT Date)::INT AS active_days
FROM (SELECT DISTINCT * FROM ad_stats) WHERE CampaignId IS NOT NULL
GROUP BY 1, 2
"""


def new_ads_per_day(stats: DataFrame) -> DataFrame:
    """Ads seen for the first time on each day, and the running total."""
    first = stats.where(F.col("AdId").isNotNull()).groupBy("AdId").agg(F.min("Date").alias("Date"))
    per_day = first.groupBy("Date").agg(F.count(F.lit(1)).alias("new_ads"))
    # One row per day: a single ordered window over a few thousand rows at most.
    running = Window.orderBy("Date").rowsBetween(Window.unboundedPreceding, 0)
    return per_day.select("Date", "new_ads", F.sum("new_ads").over(running).cast("bigint").alias("cumulative_ads"))


NEW_ADS_PER_DAY_SQL = """
SELECT Date, new_ads, sum(new_ads) OVER (ORDER BY Date)::BIGINT AS cumulative_ads
FROM (SELECT Date, count(*)::BIGINT AS new_ads
      FROM (SELECT AdId, min(Date) AS Date FROM ad_stats WHERE AdId IS NOT NULL GROUP BY AdId) GROUP BY Date)
"""


# --- per campaign over the whole span ----------------------------------------


def campaign_totals(stats: DataFrame) -> DataFrame:
    """Totals and efficiency ratios per campaign, with its latest name.

    Two aggregation levels in one flow: per (campaign, day) the sums and the
    smallest non-null name, then per campaign the sums of those and the name
    of the latest named day.
    """
    per_day = (
        unique_rows(stats)
        .where(F.col("CampaignId").isNotNull())
        .groupBy("CampaignId", "Date")
        .agg(
            F.sum("Impressions").alias("i"),
            F.sum("Clicks").alias("c"),
            F.sum("Cost").alias("k"),
            F.sum("Conversions").alias("v"),
            F.sum("Revenue").alias("r"),
            F.min("CampaignName").alias("name"),
        )
    )
    per_campaign = per_day.groupBy("CampaignId").agg(
        total("i").alias("impressions"),
        total("c").alias("clicks"),
        total("k").alias("cost"),
        total("v").alias("conversions"),
        total("r").alias("revenue"),
        F.max_by("name", F.when(F.col("name").isNotNull(), F.col("Date"))).alias("campaign_name"),
    )
    return per_campaign.select(
        "CampaignId",
        "campaign_name",
        "impressions",
        "clicks",
        "cost",
        "conversions",
        "revenue",
        ratio(F.col("clicks"), F.col("impressions")).alias("ctr"),
        (ratio(F.col("cost"), F.col("clicks")) / MICROS).alias("cpc"),
        (ratio(F.col("cost"), F.col("conversions")) / MICROS).alias("cpa"),
        ratio(F.col("revenue"), F.col("cost")).alias("roas"),
    )


CAMPAIGN_TOTALS_SQL = """
WITH u AS (SELECT DISTINCT * FROM ad_stats WHERE CampaignId IS NOT NULL),
t AS (SELECT CampaignId, coalesce(sum(Impressions), 0)::BIGINT AS impressions, coalesce(sum(Clicks), 0)::BIGINT AS clicks,
             coalesce(sum(Cost), 0)::BIGINT AS cost, coalesce(sum(Conversions), 0)::BIGINT AS conversions,
             coalesce(sum(Revenue), 0)::BIGINT AS revenue
      FROM u GROUP BY CampaignId),
n AS (SELECT CampaignId, min(CampaignName) AS campaign_name FROM u
      WHERE CampaignName IS NOT NULL AND (CampaignId, Date) IN
            (SELECT CampaignId, max(Date) FROM u WHERE CampaignName IS NOT NULL GROUP BY CampaignId)
      GROUP BY CampaignId)
SELECT t.CampaignId, n.campaign_name, impressions, clicks, cost, conversions, revenue,
       CASE WHEN impressions <> 0 THEN clicks::DOUBLE / impressions END AS ctr,
       CASE WHEN clicks <> 0 THEN cost::DOUBLE / clicks / 1000000 END AS cpc,
       CASE WHEN conversions <> 0 THEN cost::DOUBLE / conversions / 1000000 END AS cpa,
       CASE WHEN cost <> 0 THEN revenue::DOUBLE / cost END AS roas
FROM t LEFT JOIN n USING (CampaignId)
"""


def daily_totals(stats: DataFrame) -> DataFrame:
    """Totals per day with counts of active campaigns and ads."""
    return (
        unique_rows(stats)
        .groupBy("Date")
        .agg(
            total("Impressions").alias("impressions"),
            total("Clicks").alias("clicks"),
            total("Cost").alias("cost"),
            total("Sessions").alias("sessions"),
            total("Bounces").alias("bounces"),
            total("Conversions").alias("conversions"),
            total("Revenue").alias("revenue"),
            F.countDistinct("CampaignId").alias("campaigns"),
            F.countDistinct("AdId").alias("ads"),
        )
    )


DAILY_TOTALS_SQL = """
SELECT Date, coalesce(sum(Impressions), 0)::BIGINT AS impressions, coalesce(sum(Clicks), 0)::BIGINT AS clicks,
       coalesce(sum(Cost), 0)::BIGINT AS cost, coalesce(sum(Sessions), 0)::BIGINT AS sessions,
       coalesce(sum(Bounces), 0)::BIGINT AS bounces, coalesce(sum(Conversions), 0)::BIGINT AS conversions,
       coalesce(sum(Revenue), 0)::BIGINT AS revenue, count(DISTINCT CampaignId)::BIGINT AS campaigns,
       count(DISTINCT AdId)::BIGINT AS ads
FROM (SELECT DISTINCT * FROM ad_stats) GROUP BY Date
"""


def weighted_positions(stats: DataFrame) -> DataFrame:
    """Impression- and click-weighted average positions per campaign and network."""

    def weighted(avg: str, weight: str) -> Column:
        both = F.col(avg).isNotNull() & F.col(weight).isNotNull()
        num = F.sum(F.when(both, F.col(avg) * F.col(weight)))
        den = F.sum(F.when(both, F.col(weight)))
        return ratio(num, den)

    return (
        unique_rows(stats)
        .where(F.col("CampaignId").isNotNull())
        .groupBy("CampaignId", F.col("AdNetworkType").alias("network"))
        .agg(
            weighted("AvgImpressionPosition", "Impressions").alias("avg_impression_position"),
            weighted("AvgClickPosition", "Clicks").alias("avg_click_position"),
        )
    )


WEIGHTED_POSITIONS_SQL = """
SELECT CampaignId, AdNetworkType AS network,
  CASE WHEN sum(CASE WHEN AvgImpressionPosition IS NOT NULL THEN Impressions END) <> 0 THEN
    sum(AvgImpressionPosition * Impressions)::DOUBLE / sum(CASE WHEN AvgImpressionPosition IS NOT NULL THEN Impressions END) END
    AS avg_impression_position,
  CASE WHEN sum(CASE WHEN AvgClickPosition IS NOT NULL THEN Clicks END) <> 0 THEN
    sum(AvgClickPosition * Clicks)::DOUBLE / sum(CASE WHEN AvgClickPosition IS NOT NULL THEN Clicks END) END
    AS avg_click_position
FROM (SELECT DISTINCT * FROM ad_stats) WHERE CampaignId IS NOT NULL
GROUP BY 1, 2
"""


def top_ads_by_clicks(stats: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` ads with most clicks per campaign (then cost, then lowest AdId)."""
    per_ad = (
        unique_rows(stats)
        .where(F.col("CampaignId").isNotNull() & F.col("AdId").isNotNull())
        .groupBy("CampaignId", "AdId")
        .agg(total("Clicks").alias("clicks"), total("Cost").alias("cost"))
    )
    w = Window.partitionBy("CampaignId").orderBy(F.desc("clicks"), F.desc("cost"), F.asc("AdId"))
    return per_ad.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)


TOP_ADS_BY_CLICKS_SQL = """
SELECT * FROM (
  SELECT CampaignId, AdId, clicks, cost,
         row_number() OVER (PARTITION BY CampaignId ORDER BY clicks DESC, cost DESC, AdId)::INT AS rank
  FROM (SELECT CampaignId, AdId, coalesce(sum(Clicks), 0)::BIGINT AS clicks, coalesce(sum(Cost), 0)::BIGINT AS cost
        FROM (SELECT DISTINCT * FROM ad_stats) WHERE CampaignId IS NOT NULL AND AdId IS NOT NULL
        GROUP BY 1, 2))
WHERE rank <= 5
"""


def _network_placements(stats: DataFrame) -> DataFrame:
    return unique_rows(stats).where(
        (F.col("AdNetworkType") == "AD_NETWORK") & F.col("Placement").isNotNull() & (F.col("Placement") != "--")
    )


def top_placements_per_campaign(stats: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` costliest ad-network placements per campaign."""
    per = (
        _network_placements(stats)
        .where(F.col("CampaignId").isNotNull())
        .groupBy("CampaignId", F.col("Placement").alias("placement"))
        .agg(total("Cost").alias("cost"), total("Clicks").alias("clicks"), total("Conversions").alias("conversions"))
    )
    w = Window.partitionBy("CampaignId").orderBy(F.desc("cost"), F.desc("clicks"), F.asc("placement"))
    return per.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)


TOP_PLACEMENTS_PER_CAMPAIGN_SQL = """
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY CampaignId ORDER BY cost DESC, clicks DESC, placement)::INT AS rank
  FROM (SELECT CampaignId, Placement AS placement, coalesce(sum(Cost), 0)::BIGINT AS cost,
               coalesce(sum(Clicks), 0)::BIGINT AS clicks, coalesce(sum(Conversions), 0)::BIGINT AS conversions
        FROM (SELECT DISTINCT * FROM ad_stats)
        WHERE AdNetworkType = 'AD_NETWORK' AND Placement IS NOT NULL AND Placement <> '--' AND CampaignId IS NOT NULL
        GROUP BY 1, 2))
WHERE rank <= 10
"""


def device_cost_pivot(stats: DataFrame) -> DataFrame:
    """Cost per campaign split into one column per device type."""

    def device_cost(device: str | None) -> Column:
        if device is None:
            hit = ~F.coalesce(F.col("Device").isin("DESKTOP", "MOBILE", "TABLET"), F.lit(False))
        else:
            hit = F.coalesce(F.col("Device") == device, F.lit(False))
        return total(F.when(hit, F.col("Cost")))

    return (
        unique_rows(stats)
        .where(F.col("CampaignId").isNotNull())
        .groupBy("CampaignId")
        .agg(
            device_cost("DESKTOP").alias("desktop"),
            device_cost("MOBILE").alias("mobile"),
            device_cost("TABLET").alias("tablet"),
            device_cost(None).alias("other"),
            total("Cost").alias("total"),
        )
    )


DEVICE_COST_PIVOT_SQL = """
SELECT CampaignId,
  coalesce(sum(Cost) FILTER (WHERE Device = 'DESKTOP'), 0)::BIGINT AS desktop,
  coalesce(sum(Cost) FILTER (WHERE Device = 'MOBILE'), 0)::BIGINT AS mobile,
  coalesce(sum(Cost) FILTER (WHERE Device = 'TABLET'), 0)::BIGINT AS tablet,
  coalesce(sum(Cost) FILTER (WHERE Device IS NULL OR Device NOT IN ('DESKTOP', 'MOBILE', 'TABLET')), 0)::BIGINT AS other,
  coalesce(sum(Cost), 0)::BIGINT AS total
FROM (SELECT DISTINCT * FROM ad_stats) WHERE CampaignId IS NOT NULL GROUP BY CampaignId
"""


def device_network_cube(stats: DataFrame) -> DataFrame:
    """Totals for every (device, network), per device, per network and overall."""
    return (
        unique_rows(stats)
        .withColumnsRenamed({"Device": "device", "AdNetworkType": "network"})
        .cube("device", "network")
        .agg(
            (F.grouping("device") == 1).alias("device_total"),
            (F.grouping("network") == 1).alias("network_total"),
            total("Impressions").alias("impressions"),
            total("Clicks").alias("clicks"),
            total("Cost").alias("cost"),
        )
    )


DEVICE_NETWORK_CUBE_SQL = """
SELECT Device AS device, AdNetworkType AS network,
       grouping(Device) = 1 AS device_total, grouping(AdNetworkType) = 1 AS network_total,
       coalesce(sum(Impressions), 0)::BIGINT AS impressions, coalesce(sum(Clicks), 0)::BIGINT AS clicks,
       coalesce(sum(Cost), 0)::BIGINT AS cost
FROM (SELECT DISTINCT * FROM ad_stats)
GROUP BY GROUPING SETS ((Device, AdNetworkType), (Device), (AdNetworkType), ())
"""


def demographic_performance(stats: DataFrame) -> DataFrame:
    """Clicks, cost and conversions by gender, age and income, with cost shares."""
    groups = (
        unique_rows(stats)
        .groupBy(F.col("Gender").alias("gender"), F.col("Age").alias("age"), F.col("IncomeGrade").alias("income_grade"))
        .agg(
            total("Impressions").alias("impressions"),
            total("Clicks").alias("clicks"),
            total("Cost").alias("cost"),
            total("Conversions").alias("conversions"),
        )
    )
    # One row per demographic group: the overall total is a window over a tiny result.
    all_cost = F.sum("cost").over(Window.partitionBy(F.lit(1)))
    return groups.select(
        "*", ratio(F.col("clicks"), F.col("impressions")).alias("ctr"), ratio(F.col("cost"), all_cost).alias("cost_share")
    )


DEMOGRAPHIC_PERFORMANCE_SQL = """
SELECT *, CASE WHEN impressions <> 0 THEN clicks::DOUBLE / impressions END AS ctr,
       CASE WHEN sum(cost) OVER () <> 0 THEN cost::DOUBLE / sum(cost) OVER () END AS cost_share
FROM (SELECT Gender AS gender, Age AS age, IncomeGrade AS income_grade,
             coalesce(sum(Impressions), 0)::BIGINT AS impressions, coalesce(sum(Clicks), 0)::BIGINT AS clicks,
             coalesce(sum(Cost), 0)::BIGINT AS cost, coalesce(sum(Conversions), 0)::BIGINT AS conversions
      FROM (SELECT DISTINCT * FROM ad_stats) GROUP BY 1, 2, 3)
"""


def geo_performance(stats: DataFrame) -> DataFrame:
    """Performance per targeted region and the share shown to people elsewhere."""
    away = F.col("LocationOfPresenceName").isNotNull() & ~F.col("LocationOfPresenceName").eqNullSafe(
        F.col("TargetingLocationName")
    )
    return (
        unique_rows(stats)
        .groupBy(F.col("TargetingLocationName").alias("region"))
        .agg(
            total("Impressions").alias("impressions"),
            total("Clicks").alias("clicks"),
            total("Cost").alias("cost"),
            total(F.when(away, F.col("Impressions"))).alias("away_impressions"),
        )
        .withColumn("away_share", ratio(F.col("away_impressions"), F.col("impressions")))
    )


GEO_PERFORMANCE_SQL = """
SELECT *, CASE WHEN impressions <> 0 THEN away_impressions::DOUBLE / impressions END AS away_share
FROM (SELECT TargetingLocationName AS region, coalesce(sum(Impressions), 0)::BIGINT AS impressions,
             coalesce(sum(Clicks), 0)::BIGINT AS clicks, coalesce(sum(Cost), 0)::BIGINT AS cost,
             coalesce(sum(Impressions) FILTER (WHERE LocationOfPresenceName IS NOT NULL
                      AND LocationOfPresenceName IS DISTINCT FROM TargetingLocationName), 0)::BIGINT AS away_impressions
      FROM (SELECT DISTINCT * FROM ad_stats) GROUP BY 1)
"""


def keyword_normal_form(c: str | Column) -> Column:
    """Lower-cased (Unicode), trimmed, inner white space collapsed to one space."""
    c = F.col(c) if isinstance(c, str) else c
    return F.btrim(F.regexp_replace(F.lower(c), r"\s+", " "), F.lit(" "))


def keyword_performance(stats: DataFrame) -> DataFrame:
    """Performance per keyword phrase (case and spacing ignored) and criterion type."""
    return (
        unique_rows(stats)
        .where(F.col("Criterion").isNotNull())
        .groupBy(keyword_normal_form("Criterion").alias("criterion"), F.col("CriterionType").alias("criterion_type"))
        .agg(
            total("Impressions").alias("impressions"),
            total("Clicks").alias("clicks"),
            total("Cost").alias("cost"),
            total("Conversions").alias("conversions"),
            F.countDistinct("Criterion").alias("variants"),
        )
    )


_NORMAL_FORM_SQL = "trim(regexp_replace(lower(Criterion), '\\s+', ' ', 'g'))"

KEYWORD_PERFORMANCE_SQL = f"""
SELECT {_NORMAL_FORM_SQL} AS criterion, CriterionType AS criterion_type,
       coalesce(sum(Impressions), 0)::BIGINT AS impressions, coalesce(sum(Clicks), 0)::BIGINT AS clicks,
       coalesce(sum(Cost), 0)::BIGINT AS cost, coalesce(sum(Conversions), 0)::BIGINT AS conversions,
       count(DISTINCT Criterion)::BIGINT AS variants
FROM (SELECT DISTINCT * FROM ad_stats) WHERE Criterion IS NOT NULL GROUP BY 1, 2
"""


def keyword_variants(stats: DataFrame) -> DataFrame:
    """Keyword texts that differ only in case or white space, grouped.

    The variant list of a group is built from its distinct texts only, first
    reduced per (normal form, text) so the list never holds repeats.
    """
    per_text = (
        unique_rows(stats)
        .where(F.col("Criterion").isNotNull())
        .groupBy(keyword_normal_form("Criterion").alias("normal"), F.col("Criterion").alias("text"))
        .agg(total("Impressions").alias("impressions"))
    )
    return (
        per_text.groupBy("normal")
        .agg(F.array_sort(F.collect_list("text")).alias("variants"), F.sum("impressions").cast("bigint").alias("impressions"))
        .where(F.size("variants") >= 2)
        .select(F.col("normal").alias("criterion"), "variants", "impressions")
    )


KEYWORD_VARIANTS_SQL = f"""
SELECT normal AS criterion, list_sort(list(DISTINCT Criterion)) AS variants,
       coalesce(sum(Impressions), 0)::BIGINT AS impressions
FROM (SELECT *, {_NORMAL_FORM_SQL} AS normal FROM (SELECT DISTINCT * FROM ad_stats) WHERE Criterion IS NOT NULL)
GROUP BY normal HAVING count(DISTINCT Criterion) >= 2
"""


def bounce_rate_by_platform(stats: DataFrame) -> DataFrame:
    """Bounce rate and pages per session by device and mobile platform."""
    both = F.col("AvgPageviews").isNotNull() & F.col("Sessions").isNotNull()
    return (
        unique_rows(stats)
        .groupBy(F.col("Device").alias("device"), F.col("MobilePlatform").alias("mobile_platform"))
        .agg(
            total("Sessions").alias("sessions"),
            total("Bounces").alias("bounces"),
            F.sum(F.when(both, F.col("AvgPageviews") * F.col("Sessions"))).alias("pv"),
            F.sum(F.when(both, F.col("Sessions"))).alias("pv_sessions"),
        )
        .select(
            "device",
            "mobile_platform",
            "sessions",
            "bounces",
            ratio(F.col("bounces"), F.col("sessions")).alias("bounce_rate"),
            ratio(F.col("pv"), F.col("pv_sessions")).alias("pageviews_per_session"),
        )
    )


BOUNCE_RATE_BY_PLATFORM_SQL = """
SELECT device, mobile_platform, sessions, bounces,
       CASE WHEN sessions <> 0 THEN bounces::DOUBLE / sessions END AS bounce_rate,
       CASE WHEN pv_sessions <> 0 THEN pv::DOUBLE / pv_sessions END AS pageviews_per_session
FROM (SELECT Device AS device, MobilePlatform AS mobile_platform,
             coalesce(sum(Sessions), 0)::BIGINT AS sessions, coalesce(sum(Bounces), 0)::BIGINT AS bounces,
             sum(AvgPageviews * Sessions) AS pv,
             sum(Sessions) FILTER (WHERE AvgPageviews IS NOT NULL) AS pv_sessions
      FROM (SELECT DISTINCT * FROM ad_stats) GROUP BY 1, 2)
"""


def conversion_funnel(stats: DataFrame) -> DataFrame:
    """Impressions to clicks to sessions to conversions per campaign type."""
    return (
        unique_rows(stats)
        .groupBy(F.col("CampaignType").alias("campaign_type"))
        .agg(
            total("Impressions").alias("impressions"),
            total("Clicks").alias("clicks"),
            total("Sessions").alias("sessions"),
            total("Conversions").alias("conversions"),
        )
        .select(
            "*",
            ratio(F.col("clicks"), F.col("impressions")).alias("click_rate"),
            ratio(F.col("sessions"), F.col("clicks")).alias("session_rate"),
            ratio(F.col("conversions"), F.col("sessions")).alias("conversion_rate"),
        )
    )


CONVERSION_FUNNEL_SQL = """
SELECT *, CASE WHEN impressions <> 0 THEN clicks::DOUBLE / impressions END AS click_rate,
       CASE WHEN clicks <> 0 THEN sessions::DOUBLE / clicks END AS session_rate,
       CASE WHEN sessions <> 0 THEN conversions::DOUBLE / sessions END AS conversion_rate
FROM (SELECT CampaignType AS campaign_type, coalesce(sum(Impressions), 0)::BIGINT AS impressions,
             coalesce(sum(Clicks), 0)::BIGINT AS clicks, coalesce(sum(Sessions), 0)::BIGINT AS sessions,
             coalesce(sum(Conversions), 0)::BIGINT AS conversions
      FROM (SELECT DISTINCT * FROM ad_stats) GROUP BY 1)
"""


def roas_by_targeting_category(stats: DataFrame) -> DataFrame:
    """Revenue per unit of cost by targeting category and network."""
    return (
        unique_rows(stats)
        .groupBy(F.col("TargetingCategory").alias("targeting_category"), F.col("AdNetworkType").alias("network"))
        .agg(total("Cost").alias("cost"), total("Revenue").alias("revenue"), total("Conversions").alias("conversions"))
        .select(
            "*",
            ratio(F.col("revenue"), F.col("cost")).alias("roas"),
            (ratio(F.col("cost"), F.col("conversions")) / MICROS).alias("cost_per_conversion"),
        )
    )


ROAS_BY_TARGETING_CATEGORY_SQL = """
SELECT *, CASE WHEN cost <> 0 THEN revenue::DOUBLE / cost END AS roas,
       CASE WHEN conversions <> 0 THEN cost::DOUBLE / conversions / 1000000 END AS cost_per_conversion
FROM (SELECT TargetingCategory AS targeting_category, AdNetworkType AS network,
             coalesce(sum(Cost), 0)::BIGINT AS cost, coalesce(sum(Revenue), 0)::BIGINT AS revenue,
             coalesce(sum(Conversions), 0)::BIGINT AS conversions
      FROM (SELECT DISTINCT * FROM ad_stats) GROUP BY 1, 2)
"""


def wasted_spend_ads(stats: DataFrame) -> DataFrame:
    """Ads that spent money over the whole span without a conversion."""
    return (
        unique_rows(stats)
        .where(F.col("AdId").isNotNull())
        .groupBy("AdId")
        .agg(
            F.min("CampaignId").alias("CampaignId"),
            total("Cost").alias("cost"),
            total("Clicks").alias("clicks"),
            total("Conversions").alias("conversions"),
        )
        .where((F.col("cost") > 0) & (F.col("conversions") == 0))
        .select("AdId", "CampaignId", "cost", "clicks")
    )


WASTED_SPEND_ADS_SQL = """
SELECT AdId, CampaignId, cost, clicks FROM (
  SELECT AdId, min(CampaignId) AS CampaignId, coalesce(sum(Cost), 0)::BIGINT AS cost,
         coalesce(sum(Clicks), 0)::BIGINT AS clicks, coalesce(sum(Conversions), 0) AS conversions
  FROM (SELECT DISTINCT * FROM ad_stats) WHERE AdId IS NOT NULL GROUP BY AdId)
WHERE cost > 0 AND conversions = 0
"""


def placement_blocklist_candidates(stats: DataFrame, min_cost: int = 100_000_000) -> DataFrame:
    """Ad-network placements with at least ``min_cost`` spend and no conversion."""
    return (
        _network_placements(stats)
        .groupBy(F.col("Placement").alias("placement"))
        .agg(
            total("Cost").alias("cost"),
            total("Clicks").alias("clicks"),
            total("Conversions").alias("conversions"),
            F.countDistinct("CampaignId").alias("campaigns"),
        )
        .where((F.col("cost") >= min_cost) & (F.col("conversions") == 0))
        .select("placement", "cost", "clicks", "campaigns")
    )


PLACEMENT_BLOCKLIST_CANDIDATES_SQL = """
SELECT placement, cost, clicks, campaigns FROM (
  SELECT Placement AS placement, coalesce(sum(Cost), 0)::BIGINT AS cost, coalesce(sum(Clicks), 0)::BIGINT AS clicks,
         coalesce(sum(Conversions), 0) AS conversions, count(DISTINCT CampaignId)::BIGINT AS campaigns
  FROM (SELECT DISTINCT * FROM ad_stats)
  WHERE AdNetworkType = 'AD_NETWORK' AND Placement IS NOT NULL AND Placement <> '--' GROUP BY 1)
WHERE cost >= 100000000 AND conversions = 0
"""


# --- approximate reports for very large tables -------------------------------


def distinct_ads_per_day_approx(stats: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct shown ads per day (relative error ~``rsd``)."""
    shown = F.when(F.col("Impressions") > 0, F.col("AdId"))
    return stats.groupBy("Date").agg(F.approx_count_distinct(shown, rsd).cast("double").alias("ads_estimate"))


def cpc_quantiles_approx(stats: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of cost per click per campaign type.

    ``percentile_approx`` keeps a mergeable quantile summary per group; with
    ``accuracy`` 10,000 the rank error is at most 0.01% of the group size.
    """
    clicked = unique_rows(stats).where((F.col("Clicks") > 0) & F.col("Cost").isNotNull())
    cpc = F.col("Cost").cast("double") / F.col("Clicks") / MICROS
    q = F.percentile_approx(cpc, [0.5, 0.9], accuracy)
    return (
        clicked.groupBy(F.col("CampaignType").alias("campaign_type"))
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("campaign_type", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
    )


def criterion_heavy_hitters_approx(stats: DataFrame, k: int = 20) -> DataFrame:
    """Top ``k`` targeting criteria by impressions.

    One aggregation (partial sums per task, so a hot criterion costs one row
    per task) and a top-k merge; the estimates are exact sums, well inside the
    allowed error.
    """
    return (
        unique_rows(stats)
        .where(F.col("Criterion").isNotNull())
        .groupBy(F.col("Criterion").alias("criterion"))
        .agg(F.coalesce(F.sum("Impressions"), F.lit(0)).cast("double").alias("impressions_estimate"))
        .orderBy(F.desc("impressions_estimate"), F.asc("criterion"))
        .limit(k)
    )
