"""Physical plans: pruning reaches the scan, no Python evaluation, the report lines are shuffled
once (by line) and never funnelled through a single partition."""

from __future__ import annotations

import contextlib
import io
import os

from pyspark.sql import functions as F

from kpiflow.plans import advertising as ad
from kpiflow.plans import insurance as ins


def _plan(df) -> str:
    """The physical plan as ``explain()`` prints it."""
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


def test_daily_table_shuffles_lines_once_and_broadcasts_dimensions(spark, data_dir):
    plan = _plan(ad.daily(spark, os.path.join(data_dir, "sf0.01")))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert plan.count("Exchange hashpartitioning(line_id") == 1
    assert "SinglePartition" not in plan
    assert "EvalPython" not in plan


def test_reports_have_no_single_partition_exchange(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    for job in (ad.platform_monthly_kpis, ad.top_ads_by_ctr, ad.campaign_group_spend_share, ad.placement_mix,
                ad.ad_spend_month_over_month, ad.campaign_cumulative_spend, ad.late_lines):
        plan = _plan(job(spark, root))
        assert "SinglePartition" not in plan, job.__name__
        assert "EvalPython" not in plan, job.__name__


def test_scan_reads_only_needed_columns(spark, data_dir):
    df = ad.platform_monthly_kpis(spark, os.path.join(data_dir, "sf0.01"))
    plan = _plan(df)
    scan = [line for line in plan.splitlines() if "ad_daily_metrics.parquet" in line][0]
    assert "placement" not in scan and "quartile_25" not in scan and "interactions" not in scan


def test_partition_filter_reaches_the_published_table(spark, data_dir, tmp_path):
    out = str(tmp_path / "monthly")
    ad.ad_monthly_kpis(spark, os.path.join(data_dir, "sf0.001"), out=out)
    df = ad.read_monthly(spark, out).where((F.col("year") == 2023) & (F.col("month") == 5))
    plan = _plan(df)
    assert "PartitionFilters: [isnotnull(year" in plan
    assert df.count() == df.where("year = 2023 AND month = 5").count() > 0


def test_snapshot_partition_is_pruned(spark, data_dir, tmp_path):
    out = str(tmp_path / "snap")
    root = os.path.join(data_dir, "sf0.001")
    ins.policy_snapshot(spark, root, "2024-01-01", out=out)
    ins.policy_snapshot(spark, root, "2024-01-02", out=out)
    df = ins.read_snapshot(spark, out, "2024-01-02")
    assert "PartitionFilters" in _plan(df) and "load_date" in _plan(df).split("PartitionFilters")[1][:200]
    assert df.count() == spark.read.parquet(os.path.join(root, "policies.parquet")).count()


def test_shuffle_join_path_matches_broadcast_path(spark, data_dir):
    from kpiflow.operators import hierarchy as H

    root = os.path.join(data_dir, "odd")
    lines = ad.current_lines(spark, root)
    shuffled = H.daily_table(lines, ad.checked_hierarchy(spark, root, max_bytes=0))
    # without the broadcast hint the line-to-ad join is planned as a shuffle join (adaptive
    # execution may still switch it at runtime from measured sizes)
    assert "SortMergeJoin" in _plan(shuffled)
    broadcast = ad.daily(spark, root)
    assert sorted(map(tuple, shuffled.collect()), key=repr) == sorted(map(tuple, broadcast.collect()), key=repr)


def test_copies_of_one_line_are_reduced_before_the_shuffle(spark):
    import datetime as dt

    from kpiflow.operators.lines import current_versions

    # made-up feed: line 1 resent 20,000 times across partitions, plus one restatement
    base = spark.range(20_000).select(
        F.lit(1).cast("bigint").alias("line_id"),
        F.lit(dt.datetime(2022, 1, 2, tzinfo=dt.timezone.utc)).alias("extracted_at"),
        F.lit(5).alias("impressions"),
    )
    later = spark.createDataFrame(
        [(1, dt.datetime(2022, 1, 9, tzinfo=dt.timezone.utc), 7), (2, dt.datetime(2022, 1, 3, tzinfo=dt.timezone.utc), 1)],
        "line_id bigint, extracted_at timestamp, impressions int",
    )
    feed = base.unionByName(later).repartition(8)
    cur = current_versions(feed)
    plan = _plan(cur)
    assert "WindowGroupLimit" in plan and "Partial" in plan.split("Exchange hashpartitioning(line_id")[1]
    assert sorted((r.line_id, r.impressions) for r in cur.collect()) == [(1, 7), (2, 1)]
