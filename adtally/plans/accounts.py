"""What client accounts planned, spent and got, and how current their stored days are."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtally.plans.performance import CAMPAIGN_DAILY_SPEND_SQL, WEEKLY_CAMPAIGN_SUMMARY_SQL, campaign_daily_spend, ratio, total, unique_rows, weekly_campaign_summary


def _month(day: str) -> Column:
    return F.trunc(day, "month")


def campaign_budget_pacing(stats: DataFrame, budgets: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Spend so far against the budget of each campaign and month, and where the month ends at this pace.

    ``budgets`` holds ``campaign_id, month, budget``, NULL for no limit; rows whose month isn't a first day are ignored.
    ``as_of`` is the last day counted, by default the latest in ``stats``.  Months with a budget but no spend, or
    the reverse, are listed too.
    """
    last = F.lit(as_of or stats.agg(F.max("Date")).first()[0]).cast("date")
    spent = campaign_daily_spend(stats).where(F.col("Date") <= last).groupBy("CampaignId", _month("Date").alias("month"))
    planned = budgets.where((F.col("month") == _month("month")) & (F.col("month") <= last)).dropDuplicates(["campaign_id", "month"])
    planned = planned.select(F.col("campaign_id").alias("CampaignId"), "month", "budget")
    months = spent.agg(F.sum("cost").alias("spent")).join(planned, ["CampaignId", "month"], "full")
    days = F.day(F.last_day("month"))
    elapsed = F.when(F.col("month") == F.trunc(last, "month"), F.day(last)).otherwise(days)
    so_far = F.coalesce("spent", F.lit(0)).cast("bigint")
    return (
        months.select("CampaignId", "month", "budget", so_far.alias("month_to_date"), elapsed.cast("int").alias("elapsed_days"))
        .withColumn("projected_spend", F.col("month_to_date") / F.col("elapsed_days") * days)
        .withColumn("budget_used", ratio(F.col("month_to_date"), F.col("budget")))
        .withColumn("pace", ratio(F.col("projected_spend"), F.col("budget")))
    )


def cost_change_drivers(stats: DataFrame) -> DataFrame:
    """Each campaign's change in cost from the week before, split into impressions, click rate and price per click.

    The three effects add up to the change; they are NULL unless both weeks have impressions and clicks.
    """
    before = F.lag(F.struct("week_start", "cost", "impressions", "clicks")).over(Window.partitionBy("CampaignId").orderBy("week_start"))
    weeks = weekly_campaign_summary(stats).withColumn("before", before).where(F.col("before.week_start") == F.date_sub("week_start", 7))
    shown, clicked = ratio(F.col("impressions"), F.col("before.impressions")), ratio(F.col("clicks"), F.col("before.clicks"))
    counts = ("impressions", "clicks", "before.impressions", "before.clicks")
    known = F.least(*map(F.col, counts)) > 0
    cost, previous = F.col("cost"), F.col("before.cost")
    return weeks.select(
        "week_start", "CampaignId", "cost", previous.alias("previous_cost"), (cost - previous).alias("change"),
        F.when(known, previous * (shown - 1)).alias("impressions_effect"),
        F.when(known, previous * (clicked - shown)).alias("click_rate_effect"),
        F.when(known, cost - previous * clicked).alias("click_price_effect"),
    )


def stored_table_freshness(stats: DataFrame, files: DataFrame, clients: DataFrame) -> DataFrame:
    """Per client the newest stored and the newest landed day, and how many days the stored table lags.

    Days are reduced per campaign before clients are looked up, so the join sees one row per campaign.
    """
    owner = clients.select(F.col("campaign_id").alias("CampaignId"), "client_login")
    newest = stats.where(F.col("CampaignId").isNotNull()).groupBy("CampaignId").agg(F.max("Date").alias("day"))
    stored = owner.join(newest, "CampaignId", "left").groupBy("client_login").agg(F.max("day").alias("newest_stored_day"))
    landed = files.groupBy("client_login").agg(F.max("report_date").alias("newest_landed_day"))
    lag = F.datediff("newest_landed_day", "newest_stored_day").alias("lag_days")
    return stored.join(landed, "client_login", "full").select("client_login", "newest_stored_day", "newest_landed_day", lag)


def client_monthly_statement(stats: DataFrame, clients: DataFrame) -> DataFrame:
    """Per client and month: what advertising cost and brought in, and how many days have no stored row.

    Rows of campaigns without a known client are kept under a NULL client, so costs add up to those of the table.
    """
    measures = ("Impressions", "Clicks", "Cost", "Conversions", "Revenue")
    # One row per campaign and day goes on; a campaign with a tenth of all rows is summed where its rows are.
    daily = unique_rows(stats).groupBy("CampaignId", "Date").agg(*[F.sum(m).alias(m) for m in measures])
    owner = clients.select(F.col("campaign_id").alias("CampaignId"), "client_login")
    first, last = stats.agg(F.min("Date"), F.max("Date")).first()
    low = F.greatest("month", F.lit(first).cast("date"))
    high = F.least(F.last_day("month"), F.lit(last).cast("date"))
    return (
        daily.join(owner, "CampaignId", "left")
        .groupBy("client_login", _month("Date").alias("month"))
        .agg(
            *[total(m).alias(m.lower()) for m in measures], F.countDistinct("CampaignId").alias("campaigns"),
            F.size(F.collect_set("Date")).alias("days"),
        )
        .withColumn("missing_days", (F.datediff(high, low) + 1 - F.col("days")).cast("int"))
        .drop("days")
    )


# --- the same reports in DuckDB SQL, used by the tests ------------------------

CAMPAIGN_BUDGET_PACING_SQL = f"""
WITH last AS (SELECT max(Date) AS d FROM ad_stats),
s AS (SELECT CampaignId, date_trunc('month', Date)::DATE AS month, sum(cost)::BIGINT AS spent FROM ({CAMPAIGN_DAILY_SPEND_SQL}) GROUP BY 1, 2),
b AS (SELECT DISTINCT campaign_id AS CampaignId, month, budget FROM campaign_budgets, last WHERE day(month) = 1 AND month <= d),
m AS (SELECT CampaignId, month, budget, coalesce(spent, 0) AS month_to_date, day(last_day(month)) AS n,
             CASE WHEN month = date_trunc('month', d) THEN day(d) ELSE day(last_day(month)) END::INT AS elapsed_days
      FROM s FULL JOIN b USING (CampaignId, month), last)
SELECT CampaignId, month, budget, month_to_date, elapsed_days, month_to_date / elapsed_days * n AS projected_spend,
       CASE WHEN budget <> 0 THEN month_to_date / budget END AS budget_used,
       CASE WHEN budget <> 0 THEN month_to_date / elapsed_days * n / budget END AS pace
FROM m
"""

COST_CHANGE_DRIVERS_SQL = f"""
WITH w AS ({WEEKLY_CAMPAIGN_SUMMARY_SQL}),
p AS (SELECT a.*, b.cost AS c0, a.impressions / nullif(b.impressions, 0) AS i, a.clicks / nullif(b.clicks, 0) AS k,
             least(a.impressions, a.clicks, b.impressions, b.clicks) > 0 AS known
      FROM w a JOIN w b ON b.CampaignId = a.CampaignId AND b.week_start = a.week_start - 7)
SELECT week_start, CampaignId, cost, c0 AS previous_cost, cost - c0 AS change, CASE WHEN known THEN c0 * (i - 1) END AS impressions_effect,
       CASE WHEN known THEN c0 * (k - i) END AS click_rate_effect, CASE WHEN known THEN cost - c0 * k END AS click_price_effect
FROM p
"""

STORED_TABLE_FRESHNESS_SQL = """
WITH s AS (SELECT client_login, max(Date) AS newest_stored_day FROM campaign_clients LEFT JOIN ad_stats ON CampaignId = campaign_id GROUP BY 1),
f AS (SELECT client_login, max(report_date) AS newest_landed_day FROM report_files GROUP BY 1)
SELECT client_login, newest_stored_day, newest_landed_day, (newest_landed_day - newest_stored_day)::INT AS lag_days FROM s FULL JOIN f USING (client_login)
"""

CLIENT_MONTHLY_STATEMENT_SQL = """
WITH span AS (SELECT min(Date) AS a, max(Date) AS b FROM ad_stats),
g AS (SELECT client_login, date_trunc('month', Date)::DATE AS month, coalesce(sum(Impressions), 0)::BIGINT AS impressions, coalesce(sum(Clicks), 0)::BIGINT AS clicks,
             coalesce(sum(Cost), 0)::BIGINT AS cost, coalesce(sum(Conversions), 0)::BIGINT AS conversions, coalesce(sum(Revenue), 0)::BIGINT AS revenue,
             count(DISTINCT CampaignId)::BIGINT AS campaigns, count(DISTINCT Date) AS days
      FROM (SELECT DISTINCT * FROM ad_stats) LEFT JOIN campaign_clients ON campaign_id = CampaignId GROUP BY 1, 2)
SELECT g.* EXCLUDE (days), (least(last_day(month), b) - greatest(month, a) + 1 - days)::INT AS missing_days FROM g, span
"""
