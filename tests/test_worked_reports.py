"""Reports on a few made-up rows with results worked out by hand: ties, NULL groups, zero divisors, a month without lines."""

from __future__ import annotations

import datetime as dt

import pytest

from kpiflow.plans import advertising as ad
from kpiflow.plans import insurance as ins
from kpiflow.plans import profiling as prof
from kpiflow.sources.schemas import AD_DAILY_METRICS, AD_GROUPS, ADS, CAMPAIGNS, POLICIES, POLICY_COLUMNS

FB = "Facebook"


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(f"2023-{text}")


def seen(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(f"2023-{text}")


LINES = [
    (1, day("01-05"), 7, FB, "feed", 1000, 10, 20, 0, 400, 300, 200, 100, 2.5, seen("01-06")),
    (2, day("01-05"), 8, FB, None, 2000, 20, 30, None, None, None, None, 50, 0.0, seen("01-06")),
    (3, day("03-01"), 7, FB, "feed", 1000, 0, 0, 1, 0, 0, 0, 0, 1.5, seen("03-10")),
    (3, day("03-01"), 7, FB, "feed", 1000, 5, 10, 1, 40, 30, 20, 10, 1.5, seen("03-12")),
    (4, day("01-07"), 9, None, "feed", 500, 5, 5, 5, 1, 1, 1, 1, 4.0, seen("01-08")),
    (5, day("01-08"), 7, FB, "feed", 0, 0, 0, 0, 0, 0, 0, 0, 9.0, seen("01-09")),
]


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("raw"))
    policies = [
        {"customer": "A", "state": "Oregon", "customer_lifetime_value": "100.125", "monthly_premium_auto": "50", "total_claim_amount": "25", "response": "Yes", "coverage": "Basic"},
        {"customer": "A", "state": "Oregon", "customer_lifetime_value": "n/a", "monthly_premium_auto": None, "total_claim_amount": "75.5", "response": "No", "coverage": "Basic"},
        {"customer": "B", "state": None, "customer_lifetime_value": None, "monthly_premium_auto": "0", "total_claim_amount": "1", "response": None, "coverage": None},
    ]
    tables = {
        "ads": ([(7, 5, "Ad-7-Video", FB), (8, 5, "Ad-8-Image", FB)], ADS), "ad_groups": ([(5, 3, "Group-5-Youth")], AD_GROUPS),
        "campaigns": ([(3, "Campaign-3-Lumora-Launch")], CAMPAIGNS), "ad_daily_metrics": (LINES, AD_DAILY_METRICS),
        "policies": ([tuple(row.get(c) for c in POLICY_COLUMNS) for row in policies], POLICIES),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


EXPECTED = {
    ad.platform_monthly_kpis: [
        (FB, 2023, 1, 3000, 30, 2.5, 0, 150, 0.01, 2.5 / 30, None, 0.0, 2500 / 3000, 0.05),
        (FB, 2023, 3, 1000, 5, 1.5, 1, 10, 0.005, 0.3, 1.5, 100 / 1.5, 1.5, 0.01),
        (None, 2023, 1, 500, 5, 4.0, 5, 1, 0.01, 0.8, 0.8, 125.0, 8.0, 0.002),
    ],
    ad.campaign_conversion_rates: [("3", "Lumora", "Launch", 4000, 35, 60, 1, 1 / 35, 0.015), (None, None, None, 500, 5, 5, 5, 1.0, 0.01)],
    ad.top_ads_by_ctr: [(FB, 2023, 1, 1, 7, 1000, 10, 0.01), (FB, 2023, 1, 2, 8, 2000, 20, 0.01), (FB, 2023, 3, 1, 7, 1000, 5, 0.005)],
    ad.campaign_cumulative_spend: [("3", day("01-05"), 2.5, 2.5), ("3", day("03-01"), 1.5, 4.0), (None, day("01-07"), 4.0, 4.0)],
    ad.ad_spend_month_over_month: [(7, 2023, 1, 2.5, None, None, None), (7, 2023, 3, 1.5, None, None, None), (8, 2023, 1, 0.0, None, None, None), (9, 2023, 1, 4.0, None, None, None)],
    ad.ad_lifetime_summary: [
        (7, day("01-05"), day("03-01"), 2, 2, 2000, 15, 1, 4.0), (8, day("01-05"), day("01-05"), 1, 1, 2000, 20, None, 0.0), (9, day("01-07"), day("01-07"), 1, 1, 500, 5, 5, 4.0)],
    ad.campaign_group_spend_share: [("3", "5", 4.0, 4.0, 1.0), (None, None, 4.0, 4.0, 1.0)],
    ad.placement_mix: [(FB, "feed", 2023, 1, 1000, 2.5, 1 / 3), (FB, None, 2023, 1, 2000, 0.0, 2 / 3), (FB, "feed", 2023, 3, 1000, 1.5, 1.0), (None, "feed", 2023, 1, 500, 4.0, 1.0)],
    ad.late_lines: [(2023, 1, 4, 0, 0.0, 0, 1), (2023, 3, 1, 1, 1.0, 1, 9)],
    ad.video_quartile_retention: [
        ("Video", 2023, 1, 1000, 400, 300, 200, 100, 0.4, 0.3, 0.2, 0.1), ("Video", 2023, 3, 1000, 40, 30, 20, 10, 0.04, 0.03, 0.02, 0.01),
        ("Image", 2023, 1, 2000, None, None, None, 50, None, None, None, 0.025), (None, 2023, 1, 500, 1, 1, 1, 1, 0.002, 0.002, 0.002, 0.002)],
    ins.policy_state_summary: [("Oregon", 2, 1, 100.125, 100.5, 50.0), (None, 1, 1, None, 1.0, 0.0)],
    ins.policy_response_rates: [(None, None, 2, 1, 0.5)],
    ins.policy_segment_value: [("Basic", None, 2, 100.125, 50.0, 50.25, 0.5), (None, None, 1, None, 0.0, 1.0, None)],
}


@pytest.mark.parametrize("report", EXPECTED, ids=lambda report: report.__name__)
def test_report(spark, root, report):
    found = sorted((tuple(row) for row in report(spark, root).collect()), key=repr)
    expected = sorted(EXPECTED[report], key=repr)
    assert len(found) == len(expected)
    for row, wanted in zip(found, expected):
        assert row == tuple(pytest.approx(value) if isinstance(value, float) else value for value in wanted)


def test_ties_among_top_values_go_by_text_with_null_first(spark, root):
    found = {(r.column_name, r.rank): (r.value, r["count"]) for r in prof.policy_top_values(spark, root).collect()}
    assert found["response", 1] == (None, 1) and found["response", 2] == ("No", 1) and found["response", 3] == ("Yes", 1)
    assert found["coverage", 1] == ("Basic", 2) and ("coverage", 3) not in found
