"""A merge leaves the stored rows where they are, however the loaded rows come."""

from __future__ import annotations

from adtally.plans.client_days import rows_to_keep
from adtally.schema import stored_schema
from adtally.sources import tables


def test_stored_rows_are_not_shuffled_to_meet_the_loaded_ones(spark, sf0001):
    stored, clients = tables.ad_stats(spark, sf0001), tables.campaign_clients(spark, sf0001)
    loaded = spark.createDataFrame(stored.orderBy("Date", "AdId").limit(20).collect(), stored_schema())
    days = spark.createDataFrame([("nobody", loaded.first()["Date"])], "client_login string, Date date")
    kept = rows_to_keep(stored, loaded, days, clients)
    assert "SortMergeJoin" not in kept._jdf.queryExecution().executedPlan().toString()
    identical = stored.join(loaded.distinct(), [stored[c].eqNullSafe(loaded[c]) for c in stored.columns], "left_semi").count()
    assert identical > 0 and kept.count() == stored.count() - identical
