"""Which ad days convert: learn from earlier days, score later ones.

A unit is one ad on one day (rows identical in all 34 columns counted once).
Its label is whether it had at least one conversion.  Features come from the
unit's own delivery (impressions, clicks, cost, sessions, bounces, positions,
network and device mix) and from history before the cut-off date: how often
the ad and its campaign converted in the training period.  Conversions and
Revenue of the unit itself are never used.  The model is a logistic
regression from Spark ML, trained and applied as distributed jobs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.plans.performance import unique_rows
from adtally.sources.workspace import shared_root

TRAIN_UNTIL = dt.date(2024, 3, 3)
# Weight of the prior in the smoothed historical conversion rates.
PRIOR_UNITS = 20.0

UNIT_FEATURES = [
    "log_impressions",
    "log_clicks",
    "log_cost",
    "log_sessions",
    "bounce_share",
    "ctr",
    "has_sessions",
    "search_share",
    "mobile_share",
    "rows",
    "avg_click_position",
]
HISTORY_FEATURES = ["ad_rate", "campaign_rate", "ad_seen"]


def _total(c: str):
    return F.coalesce(F.sum(c), F.lit(0))


def ad_day_units(stats: DataFrame) -> DataFrame:
    """One row per (Date, AdId) with delivery totals and the conversion label."""
    units = (
        unique_rows(stats)
        .where(F.col("AdId").isNotNull())
        .groupBy("Date", "AdId")
        .agg(
            F.min("CampaignId").alias("CampaignId"),
            _total("Impressions").alias("impressions"),
            _total("Clicks").alias("clicks"),
            _total("Cost").alias("cost"),
            _total("Sessions").alias("sessions"),
            _total("Bounces").alias("bounces"),
            (_total("Conversions") > 0).alias("label"),
            F.count(F.lit(1)).alias("rows"),
            F.avg((F.col("AdNetworkType") == "SEARCH").cast("double")).alias("search_share"),
            F.avg((F.col("Device") == "MOBILE").cast("double")).alias("mobile_share"),
            F.avg("AvgClickPosition").cast("double").alias("avg_click_position"),
        )
    )
    return units.select(
        "*",
        F.log1p("impressions").alias("log_impressions"),
        F.log1p("clicks").alias("log_clicks"),
        F.log1p(F.col("cost") / 1e6).alias("log_cost"),
        F.log1p("sessions").alias("log_sessions"),
        F.when(F.col("sessions") > 0, F.col("bounces") / F.col("sessions")).otherwise(0.0).alias("bounce_share"),
        F.when(F.col("impressions") > 0, F.col("clicks") / F.col("impressions")).otherwise(0.0).alias("ctr"),
        (F.col("sessions") > 0).cast("double").alias("has_sessions"),
    ).fillna(0.0, subset=["search_share", "mobile_share", "avg_click_position"])


def _history(train: DataFrame, key: str, name: str) -> DataFrame:
    return train.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.sum(F.col("label").cast("double")).alias(f"{name}_hits"), F.count(F.lit(1)).alias(f"{name}_units")
    )


def conversion_propensity(stats: DataFrame, train_until: dt.date = TRAIN_UNTIL) -> DataFrame:
    """Score every unit after ``train_until`` with its chance of converting."""
    # The units feed several passes (prior, scaler, model, scoring): write them
    # once to the shared checkpoint folder instead of recomputing the dedupe.
    shared_root(stats.sparkSession)
    units = ad_day_units(stats).checkpoint(eager=True)
    cut = F.lit(train_until.isoformat()).cast("date")
    train = units.where(F.col("Date") <= cut)
    score = units.where(F.col("Date") > cut)
    # The overall training rate is one number; it anchors the smoothed rates.
    prior = train.agg(F.avg(F.col("label").cast("double"))).first()[0] or 0.0

    def with_history(df: DataFrame, own: int) -> DataFrame:
        """Add the historical rates; ``own`` is 1 for training units, whose own label is left out of them."""

        def rate(name: str):
            hits = F.col(f"{name}_hits") - own * F.col("label").cast("double")
            return F.coalesce((hits + PRIOR_UNITS * prior) / (F.col(f"{name}_units") - own + PRIOR_UNITS), F.lit(prior))

        return (
            df.join(_history(train, "AdId", "ad"), "AdId", "left")
            .join(_history(train, "CampaignId", "campaign"), "CampaignId", "left")
            .withColumns(
                {
                    "ad_rate": rate("ad"),
                    "campaign_rate": rate("campaign"),
                    "ad_seen": F.coalesce(F.log1p(F.col("ad_units") - own), F.lit(0.0)),
                }
            )
        )

    features = UNIT_FEATURES + HISTORY_FEATURES
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=features, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features"),
            LogisticRegression(labelCol="y", featuresCol="features", maxIter=10_000, regParam=0.001, tol=1e-4),
        ]
    )
    train_h = with_history(train, own=1).withColumn("y", F.col("label").cast("double"))
    model = pipeline.fit(train_h)
    scored = model.transform(with_history(score, own=0))
    return scored.select("Date", "AdId", "label", vector_to_array("probability")[1].alias("score"))
