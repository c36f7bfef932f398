"""Approximate reports against exact answers, and the models' own acceptance checks."""

from __future__ import annotations

import os

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from adtally import jobs
from adtally.plans.performance import unique_rows
from adtally.sources import tables


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_ads_within_five_percent(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    stats = tables.ad_stats(spark, folder)
    exact = {
        r["Date"]: r["n"]
        for r in stats.groupBy("Date").agg(F.countDistinct(F.when(F.col("Impressions") > 0, F.col("AdId"))).alias("n")).collect()
    }
    approx = {r["Date"]: r["ads_estimate"] for r in jobs.distinct_ads_per_day_approx(spark, folder).collect()}
    assert set(exact) == set(approx)
    for day, n in exact.items():
        assert (approx[day] == 0) if n == 0 else abs(approx[day] - n) <= 0.05 * n


def test_cpc_quantiles_within_one_percent_of_rank(spark, sf001):
    rows = unique_rows(tables.ad_stats(spark, sf001)).where((F.col("Clicks") > 0) & F.col("Cost").isNotNull())
    values: dict = {}
    for r in rows.select("CampaignType", (F.col("Cost") / F.col("Clicks") / 1e6).alias("cpc")).collect():
        values.setdefault(r["CampaignType"], []).append(r["cpc"])
    got = {r["campaign_type"]: r for r in jobs.cpc_quantiles_approx(spark, sf001).collect()}
    for kind, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[kind]["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            ranks = [i + 1 for i, v in enumerate(vals) if v == got[kind][col]]
            exact_rank = next(i + 1 for i in range(n) if i + 1 >= q * n)
            assert ranks and min(abs(r - exact_rank) for r in ranks) <= 0.01 * n + 1


def test_heavy_hitters_cover_the_exact_top(spark, sf001):
    weights = {
        r["Criterion"]: r["w"]
        for r in unique_rows(tables.ad_stats(spark, sf001))
        .where(F.col("Criterion").isNotNull())
        .groupBy("Criterion")
        .agg(F.coalesce(F.sum("Impressions"), F.lit(0)).alias("w"))
        .collect()
    }
    total = sum(weights.values())
    got = {r["criterion"]: r["impressions_estimate"] for r in jobs.criterion_heavy_hitters_approx(spark, sf001).collect()}
    assert len(got) <= 20
    twentieth = sorted(weights.values(), reverse=True)[min(19, len(weights) - 1)]
    for c, est in got.items():
        assert abs(est - weights[c]) <= 0.01 * total
        assert weights[c] >= twentieth - 0.01 * total
    for c, w in weights.items():
        if w > 0.05 * total:
            assert c in got


def test_conversion_propensity_auc(spark, sf001):
    scored = jobs.conversion_propensity(spark, sf001).withColumn("y", F.col("label").cast("double"))
    assert scored.where(F.col("Date") <= "2024-03-03").count() == 0
    assert scored.where((F.col("score") < 0) | (F.col("score") > 1)).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="y").evaluate(scored)
    assert auc >= 0.75


def test_forecast_covers_seven_days_per_campaign(spark, sf001):
    fc = jobs.spend_forecast(spark, sf001)
    per = fc.groupBy("CampaignId").agg(F.count(F.lit(1)).alias("n"), F.min("cost_forecast").alias("lo")).collect()
    assert per and all(r["n"] == 7 and r["lo"] >= 0 for r in per)


def test_forecast_beats_repeating_last_week_on_held_out_days(spark, sf001):
    import datetime as dt

    from adtally.ml.forecast import spend_forecast
    from adtally.plans.performance import campaign_daily_spend

    daily = campaign_daily_spend(tables.ad_stats(spark, sf001))
    cut = daily.agg(F.max("Date")).first()[0] - dt.timedelta(days=7)
    train = daily.where(F.col("Date") <= cut)
    actual = {(r["CampaignId"], r["Date"]): r["cost"] for r in daily.where(F.col("Date") > cut).collect()}
    last_week = {(r["CampaignId"], r["Date"] + dt.timedelta(days=7)): r["cost"] for r in
                 train.where(F.col("Date") > cut - dt.timedelta(days=7)).collect()}
    forecast = {(r["CampaignId"], r["forecast_date"]): r["cost_forecast"] for r in spend_forecast(train).collect()}
    ours = sum(abs(v - actual.get(k, 0)) for k, v in forecast.items())
    naive = sum(abs(last_week.get(k, 0) - actual.get(k, 0)) for k in forecast)
    assert ours < naive


def test_clusters_are_stable_assignments(spark, sf001):
    got = jobs.campaign_clusters(spark, sf001).collect()
    campaigns = tables.ad_stats(spark, sf001).where(F.col("CampaignId").isNotNull()).select("CampaignId").distinct().count()
    assert len(got) == campaigns
    assert len({r["cluster"] for r in got}) >= 2
