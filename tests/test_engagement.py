"""Reach, attribution, revenue and visits on a few made-up events."""

from __future__ import annotations

import datetime as dt

import pytest

from kpiflow.plans import engagement as eng
from kpiflow.sources.schemas import AD_CONVERSIONS, AD_DAILY_METRICS, AD_GROUPS, AD_IMPRESSIONS, ADS, CAMPAIGNS, LANDING_VIEWS


def at(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(f"2023-01-{text}")


@pytest.fixture
def root(spark, out_dir):
    shown = [(1, 7, 1, at("02 10:00")), (1, 7, 1, at("02 10:00")), (2, 8, 1, at("02 10:00")), (3, 7, 2, at("01 09:00")), (4, 99, None, at("03 09:00"))]
    bought = [(1, 8, 1, at("02 10:00"), 5.0), (2, None, 1, at("09 10:00"), None), (3, 7, 1, at("09 10:01"), -2.0), (4, 7, None, at("03 10:00"), 3.5), (5, 7, 2, at("01 08:59"), 0.0), (5, 7, 2, at("01 08:59"), 0.0)]
    views = [
        (1, 1, 7, "/Offers/", at("01 10:00"), at("01 10:00")), (2, 1, None, "/offers", at("01 10:00"), at("01 10:01")),
        (3, 2, 7, "/offers", at("01 11:00"), at("01 11:03")), (4, 2, None, "/", at("01 11:03"), None), (5, 3, None, "/offers", at("01 12:00"), None)]
    line = (1, dt.date(2023, 1, 5), 7, "Facebook", "feed", 10, 2, 3, 1, 4, 3, 2, 1, 3.0, at("06 00:00"))
    tables = {"ads": ([(7, 5, "Ad-7-Video", "Facebook"), (8, 6, "Ad-8-Video", "Facebook")], ADS), "ad_groups": ([(5, 3, "Group-5-Youth"), (6, 4, "Group-6-Men")], AD_GROUPS),
              "campaigns": ([(3, "Campaign-3-A-B")], CAMPAIGNS), "ad_impressions": (shown, AD_IMPRESSIONS), "ad_conversions": (bought, AD_CONVERSIONS),
              "landing_views": (views, LANDING_VIEWS), "ad_daily_metrics": ([line], AD_DAILY_METRICS)}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{out_dir}/{name}.parquet")
    return out_dir


def test_last_touch(spark, root):
    found = {r.conversion_id: (r.claimed_campaign_id, r.credited_impression_id, r.credited_ad_id, r.credited_campaign_id, r.revenue) for r in eng.ad_last_touch_attribution(spark, root).collect()}
    assert found == {1: (4, 2, 8, 4, 5.0), 2: (None, 2, 8, 4, None), 3: (3, None, None, None, -2.0), 4: (3, None, None, None, 3.5), 5: (3, None, None, None, 0.0)}


def test_reach_and_frequency(spark, root):
    found = {(r.campaign_id, r.exposures, r.reach, r.frequency) for r in eng.ad_reach_frequency(spark, root).collect()}
    assert found == {(3, 2, 2, 1.0), (4, 1, 1, 1.0), (None, 1, 0, None)}


def test_return_on_ad_spend(spark, root):
    found = {r.campaign_id: (r.spend, r.revenue, r.roas) for r in eng.ad_return_on_ad_spend(spark, root).collect()}
    assert found == {3: (3.0, 1.5, 0.5), 4: (None, 5.0, None), None: (None, None, None)}


def test_visits_per_landing_page(spark, root):
    assert [tuple(r) for r in eng.landing_page_engagement(spark, root).collect()] == [("/offers", 2, 0.5, 1.5, 120.0)]
