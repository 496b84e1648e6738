"""Laws of the current-version and merge operators on the report-line feed."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from kpiflow.operators.lines import current_versions, merge_versions
from kpiflow.sources.tables import read_lines


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_current_versions_laws(spark, data_dir):
    lines = read_lines(spark, os.path.join(data_dir, "odd"))
    cur = current_versions(lines)
    assert cur.count() == cur.select("line_id").distinct().count() == lines.select("line_id").distinct().count()
    assert _rows(current_versions(cur)) == _rows(cur)
    assert _rows(current_versions(lines.repartition(7).sortWithinPartitions(F.rand(5)))) == _rows(cur)
    latest = lines.groupBy("line_id").agg(F.max("extracted_at").alias("m"))
    assert cur.join(latest, "line_id").where(F.col("m") != F.col("extracted_at")).count() == 0


def test_merge_versions_is_idempotent_and_order_free(spark, data_dir):
    lines = read_lines(spark, os.path.join(data_dir, "sf0.001"))
    cutoff = F.lit("2023-07-01 00:00:00").cast("timestamp")
    stored = current_versions(lines.where(F.col("extracted_at") < cutoff))
    batch = lines.where(F.col("extracted_at") >= cutoff)
    full = _rows(current_versions(lines))
    once = merge_versions(stored, batch)
    assert _rows(once) == full
    assert _rows(merge_versions(once, batch)) == full
    a, b = batch.randomSplit([0.5, 0.5], seed=1)
    assert _rows(merge_versions(merge_versions(stored, b), a)) == full


def test_refresh_from_lines_table_equals_full_build(spark, data_dir, tmp_path):
    from kpiflow.operators import rollup as U
    from kpiflow.operators.hierarchy import daily_table, hierarchy_dim
    from kpiflow.plans import incremental as inc
    from kpiflow.sources.tables import read_hierarchy

    root = os.path.join(data_dir, "odd")
    lines = read_lines(spark, root)
    ads, groups, campaigns = read_hierarchy(spark, root)
    cutoff = F.lit("2023-07-01 00:00:00").cast("timestamp")
    table, published = str(tmp_path / "lines"), str(tmp_path / "monthly")
    # first load: upsert the early feed and publish from the lines table
    inc.upsert_current_lines(spark, lines.where(F.col("extracted_at") < cutoff), table)
    first = daily_table(inc.read_current_lines(spark, table), hierarchy_dim(ads, groups, campaigns))
    U.monthly_kpis(first, "2024-01-01").write.partitionBy("year", "month").parquet(published)
    # later feed: upsert, then refresh only the months of the touched days
    inc.clear_changed_days(spark, table)
    days = inc.upsert_current_lines(spark, lines.where(F.col("extracted_at") >= cutoff), table)
    assert inc.changed_days(spark, table) == days
    inc.refresh_monthly_from_lines_table(spark, table, ads, groups, campaigns, published, "2024-01-01")
    full = U.monthly_kpis(daily_table(current_versions(lines), hierarchy_dim(ads, groups, campaigns)), "2024-01-01")
    assert _rows(inc.read_published(spark, published)) == _rows(full)
    assert inc.upsert_current_lines(spark, lines, table) == inc.changed_days(spark, table) == []
