"""Micro-batch steps of the streams are idempotent and independent of how the feed is cut."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from kpiflow.operators import hierarchy as H
from kpiflow.operators import rollup as U
from kpiflow.operators.lines import current_versions
from kpiflow.sources.schemas import AD_DAILY_METRICS
from kpiflow.sources.tables import read_hierarchy, read_lines
from kpiflow.streaming import line_feed as LF


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_replayed_batches_change_nothing(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "odd")
    lines = read_lines(spark, root)
    ads, groups, campaigns = read_hierarchy(spark, root)
    hierarchy = H.hierarchy_dim(ads, groups, campaigns)
    out = str(tmp_path / "monthly")
    state, sums, sink = out + "/state", out + "/sums", out + "/sink"
    cut = F.lit("2023-03-01 00:00:00").cast("timestamp")
    first, second = lines.where(F.col("extracted_at") < cut), lines.where(F.col("extracted_at") >= cut)
    for batch in (first, second, second, first):  # the later pair replays earlier batches
        LF.monthly_rollup_batch(spark, batch, state, sums, sink, hierarchy)
    want = U.monthly_rollup(H.daily_table(current_versions(lines), hierarchy)).select(*LF.ROLLUP_COLUMNS)
    got = spark.read.schema(LF.ROLLUP_DDL).parquet(sink).select(*LF.ROLLUP_COLUMNS)
    assert _rows(got) == _rows(want)


def test_platform_daily_independent_of_batch_cut(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "odd")
    lines = read_lines(spark, root)
    results = []
    for i, parts in enumerate(([1.0], [0.4, 0.6])):
        out = str(tmp_path / f"p{i}")
        for batch in lines.randomSplit(parts, seed=5):
            LF.platform_daily_batch(spark, batch, out + "/state", out + "/sink")
        results.append(_rows(spark.read.schema(LF.PLATFORM_DAILY_DDL).parquet(out + "/sink").select(*LF.PLATFORM_DAILY_COLUMNS)))
    assert results[0] == results[1] and results[0]


def test_tasks_share_the_lines_of_one_day(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(LF, "TASK_LINES", 100)
    columns = [F.lit(None).cast(f.dataType).alias(f.name) for f in AD_DAILY_METRICS if f.name not in ("line_id", "date")]
    # made-up lines, half of them copies of one
    lines = spark.range(1000).select(F.greatest("id", F.lit(500)).alias("line_id"), F.lit("2023-05-01").cast("date").alias("date"), *columns)
    log = str(tmp_path / "log")
    assert LF.append_versions(spark, lines, log) == [dt.date(2023, 5, 1)]
    sizes = [r["count"] for r in spark.read.parquet(log).groupBy(F.input_file_name()).count().collect()]
    assert sum(sizes) == 1000 and max(sizes) <= 200


def test_tasks_share_the_lines_that_are_sorted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(LF, "TASK_LINES", 100)
    columns = [F.lit(None).cast(f.dataType).alias(f.name) for f in AD_DAILY_METRICS if f.name not in ("line_id", "date")]
    # made-up lines of one day
    lines = spark.range(3000).select(F.col("id").alias("line_id"), F.lit("2023-05-01").cast("date").alias("date"), *columns)
    log = str(tmp_path / "log")
    current = LF.current_on_days(spark, log, LF.append_versions(spark, lines, log))
    sizes = [r["count"] for r in current.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 3000 and max(sizes) <= 200


def test_compacted_log_holds_each_line_once(spark, data_dir, tmp_path):
    lines = read_lines(spark, os.path.join(data_dir, "odd"))
    log = str(tmp_path / "log")
    days = LF.append_versions(spark, lines, log)
    assert LF.append_versions(spark, lines, log) == days and LF.append_versions(spark, lines.limit(0), log) == []
    before = _rows(LF.current_on_days(spark, log, days))
    LF.compact_versions(spark, log, LF.months_of_days(days))
    assert spark.read.parquet(log).count() == len(before)
    assert _rows(LF.current_on_days(spark, log, days)) == before == _rows(current_versions(lines).select(*LF.LINE_COLUMNS))
