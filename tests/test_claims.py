"""The claim check on streams: batches, order of the logs and restarts don't matter. All events are made up."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from kpiflow.plans.engagement_sql import CLAIM_CHECK_SQL
from kpiflow.sources.schemas import AD_CONVERSIONS, AD_IMPRESSIONS
from kpiflow.streaming import claim_check
from tests.compare import diff, duckdb_views

START = dt.datetime(2023, 1, 20)


@pytest.fixture(scope="module")
def logs(spark, tmp_path_factory):
    """Impressions and conversions over five weeks, some resent, with instants exactly one lookback apart."""
    rng, folder = random.Random(5), tmp_path_factory.mktemp("logs")

    def moment() -> dt.datetime:
        return START + dt.timedelta(days=rng.randrange(35), hours=rng.choice([0, 12]))

    shown = [(i, rng.randrange(4), rng.choice([None, *range(6)]), moment()) for i in range(300)]
    bought = [(i, rng.choice([None, *range(5)]), rng.choice([None, *range(7)]), moment(), rng.choice([None, -1.5, 20.0])) for i in range(120)]
    spark.createDataFrame(shown + shown[:9], AD_IMPRESSIONS).coalesce(1).write.parquet(f"{folder}/parts/ad_impressions")
    spark.createDataFrame(bought + bought[:9], AD_CONVERSIONS).coalesce(1).write.parquet(f"{folder}/parts/ad_conversions")
    for name in ("ad_impressions", "ad_conversions"):
        next((folder / "parts" / name).glob("part*.parquet")).rename(folder / f"{name}.parquet")
    return folder


def test_claims_equal_expected_sql(spark, logs):
    found = claim_check.check_claims(spark.read.parquet(f"{logs}/ad_conversions.parquet"), spark.read.parquet(f"{logs}/ad_impressions.parquet"))
    assert diff(found, duckdb_views(str(logs)), CLAIM_CHECK_SQL) == ""


@pytest.mark.parametrize("first", ["ad_conversions", "ad_impressions"])
def test_either_log_may_run_ahead_and_a_restart_resumes(spark, logs, tmp_path, first):
    times = {"ad_conversions": "converted_at", "ad_impressions": "shown_at"}
    middle = START + dt.timedelta(days=17)
    for name in times:
        (tmp_path / name).mkdir()

    def arrive(name: str, condition: str) -> None:
        spark.read.parquet(f"{logs}/{name}.parquet").where(condition.format(times[name], middle)).write.mode("append").parquet(f"{tmp_path}/{name}")

    def run() -> None:
        feed = claim_check.read_event_feed(spark, f"{tmp_path}/ad_conversions", f"{tmp_path}/ad_impressions", 1)
        claim_check.start_claim_check(spark, feed, f"{tmp_path}/out").awaitTermination()

    assert claim_check.read_verdicts(spark, f"{tmp_path}/out").count() == 0
    second = next(name for name in times if name != first)
    arrive(first, "true")
    run()
    arrive(second, "{} < '{}'")
    run()
    arrive(second, "{} >= '{}'")
    run()
    assert diff(claim_check.read_verdicts(spark, f"{tmp_path}/out"), duckdb_views(str(logs)), CLAIM_CHECK_SQL) == ""
