"""Targeting reports on small tables made up for the tests."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from adtally.plans import targeting
from adtally.schema import stored_schema


def stats(spark, rows):
    names = [f.name for f in stored_schema()]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], stored_schema())


def test_a_repeated_term_counts_once_for_a_row(spark):
    rows = [{"Criterion": ' New "new new" +[Shoes] -free!', "CriterionType": "KEYWORD", "Clicks": 3, "Cost": 6_000_000, "Conversions": 2, "Slot": s} for s in "ab"]
    found = {r.term: (r.words, r.clicks, r.cost_per_conversion) for r in targeting.keyword_term_performance(stats(spark, rows)).collect()}
    assert found == {t: (t.count(" ") + 1, 6, 3.0) for t in ["new", "shoes", "new new", "new shoes", "new new new", "new new shoes"]}


def test_click_rates_against_a_direct_calculation(spark):
    ads = {1: (1000, 50), 2: (900, 20), 3: (0, 0), 4: (100, 3)}
    rows = [{"AdGroupId": 7, "AdId": i, "Impressions": n, "Clicks": x} for i, (n, x) in ads.items()]
    found = {r.AdId: r for r in targeting.ad_ctr_test(stats(spark, rows)).collect()}
    assert set(found) == {1, 2, 4}
    for i, r in found.items():
        (n1, x1), n2, x2 = ads[i], sum(n for k, (n, _) in ads.items() if k != i), sum(x for k, (_, x) in ads.items() if k != i)
        p = (x1 + x2) / (n1 + n2)
        z = (x1 / n1 - x2 / n2) / math.sqrt(p * (1 - p) * (1 / n1 + 1 / n2))
        assert math.isclose(r.z, z) and r.verdict == ("better" if z >= 1.96 else "worse" if z <= -1.96 else "open")


def test_overlaps_are_found_within_a_client_and_day(spark):
    rows = [
        {"CampaignId": c, "AdGroupId": g, "Criterion": t, "Date": d, "AdNetworkType": "SEARCH", "CriterionType": "KEYWORD", "Impressions": 1, "Clicks": 1}
        for c, g, t, d in [(1, 1, "Red  shoes", 1), (1, 2, "red shoes", 1), (1, 3, "red shoes", 2), (2, 4, "red shoes", 2), (1, 1, "hats", 1), (1, 1, "hats", 2)]
    ]
    for r in rows:
        r["Date"] = dt.date(2024, 3, r["Date"])
    clients = spark.createDataFrame([(1, "a"), (2, "b")], "campaign_id long, client_login string")
    found = targeting.competing_keywords(stats(spark, rows), clients).select("client_login", "criterion", "overlap_days", "ad_groups", F.col("clicks")).collect()
    assert [tuple(r) for r in found] == [("a", "red shoes", 1, [1, 2], 2)]


def test_negatives_leave_searches_to_specific_phrases(spark):
    phrases = {
        1: ["Shoes", "red  +shoes", "shoes blue -cheap", "shoes -green", "green shoes", "red shoes sale", '"shoes old"', "shoes -cheap", "-- -a"],
        2: ["shoes new"],
    }
    rows = [{"CampaignId": c, "Criterion": p, "CriterionType": "KEYWORD"} for c, ps in phrases.items() for p in [*ps, ps[0]]]
    found = {r.criterion: r.negatives for r in targeting.cross_negative_keywords(stats(spark, rows)).collect()}
    assert found == {"shoes": ["green", "red"], "shoes -green": ["red"], "red +shoes": ["sale"], "shoes -cheap": ["blue", "green", "red"]}
