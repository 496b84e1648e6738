"""Invariants: the star round trip returns the input, joins on unique keys keep the row count,
monthly totals equal daily totals, and re-partitioning the input changes no value."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from kpiflow.operators import rollup as U
from kpiflow.operators import star as S
from kpiflow.operators.hierarchy import daily_table
from kpiflow.operators.lines import current_versions
from kpiflow.plans import advertising as ad
from kpiflow.sources.schemas import POLICY_COLUMNS
from kpiflow.sources.tables import read_hierarchy, read_lines, read_policies


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_star_split_and_rejoin_returns_the_input(spark, data_dir):
    policies = read_policies(spark, os.path.join(data_dir, "odd"))
    in_dict = (
        F.col("policy_type").isin(list(S.POLICY_TYPE_IDS))
        & F.col("policy").isin(list(S.POLICY_LEVEL_IDS))
        & F.col("state").isin(list(S.STATE_IDS))
    )
    snap = S.snapshot(S.star_fact(policies), "2024-01-01")
    assert snap.count() == policies.count()
    assert _rows(snap.where(in_dict).select(*POLICY_COLUMNS)) == _rows(policies.where(in_dict))
    # a label outside its dictionary comes back NULL
    for label, _, dictionary, _ in S.DIMENSIONS:
        assert snap.where(F.col(label).isNotNull() & ~F.col(label).isin(list(dictionary))).count() == 0


def test_daily_table_keeps_one_row_per_current_line(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    cur = current_versions(read_lines(spark, root))
    d = ad.daily(spark, root)
    assert d.count() == cur.count() == d.select("line_id").distinct().count()


def test_monthly_totals_equal_daily_totals(spark, data_dir):
    rows = ad.ad_monthly_reconcile(spark, os.path.join(data_dir, "odd")).collect()
    assert rows and all(r.ok for r in rows)


def test_repartitioned_input_gives_identical_values(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    lines = read_lines(spark, root)
    ads, groups, campaigns = read_hierarchy(spark, root)
    from kpiflow.operators.hierarchy import hierarchy_dim

    shuffled = lines.repartition(13).sortWithinPartitions(F.rand(11))
    a = U.monthly_kpis(daily_table(current_versions(lines), hierarchy_dim(ads, groups, campaigns)), "2024-01-01")
    b = U.monthly_kpis(daily_table(current_versions(shuffled), hierarchy_dim(ads, groups, campaigns)), "2024-01-01")
    assert _rows(a) == _rows(b)


def test_published_schemas(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.001")
    daily = ad.ad_daily_table(spark, root, out=str(tmp_path / "daily"), database=None)
    assert [(f.name, f.dataType.simpleString()) for f in daily.schema.fields][:4] == [
        ("line_id", "bigint"), ("campaign_id", "string"), ("ad_group_id", "string"), ("ad_group_name", "string")]
    monthly = ad.ad_monthly_kpis(spark, root, out=str(tmp_path / "monthly"))
    types = {f.name: f.dataType.simpleString() for f in monthly.schema.fields}
    assert types["conversions_3m"] == "bigint" and types["last_updated_date"] == "date"
    assert types["year"] == "int" and types["month"] == "int" and types["CTR_3m"] == "double"
    assert monthly.columns[-2:] == ["year", "month"] and len(monthly.columns) == 27
