"""Refreshes of the monthly table against full builds. All report lines are made up here."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from kpiflow.operators import rollup as U
from kpiflow.plans import incremental as inc
from kpiflow.sources.schemas import ADS, AD_DAILY_METRICS, AD_GROUPS, CAMPAIGNS

START = dt.datetime(2023, 1, 1)
PLATFORMS = ["Facebook", "Instagram", None]


@pytest.fixture
def hierarchy(spark):
    ads = [(i, 5, f"Ad-{i}-Video", PLATFORMS[i % 3]) for i in range(9)]
    return (
        spark.createDataFrame(ads, ADS),
        spark.createDataFrame([(5, 3, "Group-5-Youth")], AD_GROUPS),
        spark.createDataFrame([(3, "Campaign-3-Lumora-Launch")], CAMPAIGNS),
    )


def line(number: int, month: int, ad: int, impressions: int = 10, extracted: int = 0) -> tuple:
    platform = PLATFORMS[ad % 3]
    return (number, dt.date(2023, month, 5), ad, platform, "feed", impressions, 2, 3, number % 4, 4, 3, 2, 1, 1.5 * number, START + dt.timedelta(extracted))


def full_build(spark, lines, hierarchy, out: str, run_date: str) -> list:
    inc.publish_monthly_kpis(spark, lines, *hierarchy, out, run_date)
    return rows_of(spark, out)


def rows_of(spark, table: str) -> list:
    return sorted(map(tuple, inc.read_published(spark, table).collect()), key=repr)


def test_refreshes_equal_a_full_build(spark, out_dir, hierarchy):
    rng = random.Random(7)
    lines = [line(i, rng.randint(1, 12), rng.randrange(9)) for i in range(60)]
    inc.publish_monthly_kpis(spark, spark.createDataFrame(lines, AD_DAILY_METRICS), *hierarchy, f"{out_dir}/m", "2024-01-01")
    for step, run_date in enumerate(["2024-01-01", "2024-01-02", "2024-01-02"], 1):
        old = rng.sample(lines, 3)
        # A line without impressions no longer counts, so that rows and whole months can go.
        lines += [line(r[0], r[1].month, r[2], rng.choice([0, 50]), step) for r in old]
        lines += [line(100 * step + i, rng.randint(1, 12), rng.randrange(9), extracted=step) for i in range(2)]
        feed = spark.createDataFrame(lines, AD_DAILY_METRICS)
        inc.refresh_monthly_kpis(spark, feed, *hierarchy, f"{out_dir}/m", run_date)
        assert rows_of(spark, f"{out_dir}/m") == full_build(spark, feed, hierarchy, f"{out_dir}/full{step}", run_date)


def test_only_frames_that_hold_a_change_are_computed_again(spark, out_dir, hierarchy, monkeypatch):
    lines = [line(12 * ad + month, month, ad) for ad in range(3) for month in range(1, 13)]
    inc.publish_monthly_kpis(spark, spark.createDataFrame(lines, AD_DAILY_METRICS), *hierarchy, f"{out_dir}/m", "2024-01-01")
    feed = spark.createDataFrame([*lines, line(99, 6, 1, extracted=1)], AD_DAILY_METRICS)
    seen, finish = [], U.finish_monthly_kpis
    monkeypatch.setattr(U, "finish_monthly_kpis", lambda rows, run_date: seen.extend(rows.collect()) or finish(rows, run_date))
    assert inc.refresh_monthly_kpis(spark, feed, *hierarchy, f"{out_dir}/m", "2024-01-01") == [(2023, 6), (2023, 7), (2023, 8)]
    assert sorted((r.platform, r.month) for r in seen) == [("Instagram", month) for month in range(4, 9)]
    monkeypatch.undo()
    assert rows_of(spark, f"{out_dir}/m") == full_build(spark, feed, hierarchy, f"{out_dir}/full", "2024-01-01")


def test_a_month_without_valid_lines_disappears(spark, out_dir, hierarchy):
    lines = [line(month, month, 1) for month in range(1, 6)]
    inc.publish_monthly_kpis(spark, spark.createDataFrame(lines, AD_DAILY_METRICS), *hierarchy, f"{out_dir}/m", "2024-01-01")
    feed = spark.createDataFrame([*lines, line(3, 3, 1, 0, 1)], AD_DAILY_METRICS)
    assert inc.refresh_monthly_kpis(spark, feed, *hierarchy, f"{out_dir}/m", "2024-01-01") == [(2023, 3), (2023, 4), (2023, 5)]
    assert rows_of(spark, f"{out_dir}/m") == full_build(spark, feed, hierarchy, f"{out_dir}/full", "2024-01-01")


def test_an_upsert_finds_changed_days_from_keys_and_versions(spark, out_dir, monkeypatch):
    stored = [line(month, month, 1) for month in range(1, 5)]
    inc.upsert_current_lines(spark, spark.createDataFrame(stored, AD_DAILY_METRICS), f"{out_dir}/lines")
    seen, current = [], inc.current_versions
    monkeypatch.setattr(inc, "current_versions", lambda rows: seen.append(rows.columns) or current(rows))
    later = line(2, 2, 1, 50, 1)
    batch = spark.createDataFrame([later, later, stored[1], stored[2]], AD_DAILY_METRICS)
    assert inc.upsert_current_lines(spark, batch, f"{out_dir}/lines") == [dt.date(2023, 2, 5)]
    assert seen == [["line_id", "extracted_at", "date"]]
    assert sorted(map(tuple, inc.read_current_lines(spark, f"{out_dir}/lines").collect())) == [stored[0], later, *stored[2:]]
