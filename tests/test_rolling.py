"""The block-wise rolling operators equal Spark's plain windows, including across blocks."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from kpiflow.operators.rolling import number_rows, rolling_range, rolling_rows
from kpiflow.operators import rollup as U


def _rows(n=400, seed=3):
    rng = random.Random(seed)
    segs = ["a", "b", None]
    out = []
    for i in range(n):
        out.append((rng.choice(segs), rng.choice(["x", None]), i, rng.choice([None, 1.5, 2.0, 3.25, -1.0])))
    return out


def test_rolling_rows_equals_plain_window(spark):
    df = spark.createDataFrame(_rows(), "s string, t string, o long, v double")
    aggs = {"avg_v": lambda w: F.avg("v").over(w), "sum_v": lambda w: F.sum("v").over(w), "n": lambda w: F.count("v").over(w)}
    w = Window.partitionBy("s", "t").orderBy(F.col("o").asc_nulls_first()).rowsBetween(-2, 0)
    want = sorted((tuple(r) for r in df.select("*", *[fn(w).alias(k) for k, fn in aggs.items()]).collect()), key=repr)
    for block in (3, 7, 50, 10_000):
        got = sorted((tuple(r) for r in rolling_rows(df, ["s", "t"], ["o"], aggs, 2, block_rows=block).collect()), key=repr)
        assert got == want, block


def test_number_rows_is_consecutive(spark):
    df = spark.createDataFrame([(i % 7, i) for i in range(1000)], "k int, o int").repartition(5)
    got = number_rows(df, ["k", "o"]).orderBy("_pos").collect()
    assert [r._pos for r in got] == list(range(1000))
    assert [(r.k, r.o) for r in got] == sorted((i % 7, i) for i in range(1000))


def test_calendar_frame_example(spark):
    # one segment, (ad, month, spend) = (a,1,10) (b,1,20) (a,2,30) (b,2,40) (a,6,50)
    rows = [("a", 1, 10.0), ("b", 1, 20.0), ("a", 2, 30.0), ("b", 2, 40.0), ("a", 6, 50.0)]
    df = spark.createDataFrame(rows, "ad string, month int, spend double")
    seg = df.select(
        F.lit("P").alias("platform"), F.lit("M").alias("marca"), F.lit("T").alias("tipo"), F.lit("A").alias("audience"),
        F.lit("V").alias("ad_type"), F.lit("c").alias("campaign_id"), F.lit("g").alias("ad_group_name"),
        F.col("ad").alias("ad_name"), F.lit(2022).alias("year"), "month", "spend",
        F.lit(1).cast("bigint").alias("conversions"), F.lit(0.1).alias("CTR"), F.lit(1.0).alias("CPA"), F.lit(2.0).alias("ROI"),
    )
    cal = {(r.ad_name, r.month): r.spend_3m for r in U.calendar_rolling_kpis(seg).collect()}
    assert [cal[k] for k in [("a", 1), ("b", 1), ("a", 2), ("b", 2), ("a", 6)]] == [30.0, 30.0, 100.0, 100.0, 50.0]
    rows_frame = {(r.ad_name, r.month): r.spend_3m for r in U.rolling_kpis(seg).collect()}
    assert [rows_frame[k] for k in [("a", 1), ("b", 1), ("a", 2), ("b", 2), ("a", 6)]] == [10.0, 30.0, 60.0, 90.0, 120.0]


def test_rolling_range_matches_range_window(spark):
    df = spark.createDataFrame(_rows(200, seed=9), "s string, t string, o long, v double").withColumn("m", F.col("o") % 13)
    got = sorted((tuple(r) for r in rolling_range(df, ["s"], F.col("m"), {"fs": F.col("v")}, -2).collect()), key=repr)
    w = Window.partitionBy("s").orderBy("m").rangeBetween(-2, 0)
    want = sorted((tuple(r) for r in df.withColumn("fs", F.sum("v").over(w)).collect()), key=repr)
    assert len(got) == len(want)
    for g, e in zip(got, want):
        assert g[:5] == e[:5] and (g[5] is None and e[5] is None or abs(g[5] - e[5]) < 1e-9)


def test_monthly_kpis_with_small_blocks_match_expected_sql(spark, data_dir):
    import os

    from kpiflow.plans import advertising as ad
    from kpiflow.plans import advertising_sql as ad_sql
    from tests.compare import diff, duckdb_views

    root = os.path.join(data_dir, "sf0.01")
    # 50-row blocks split every segment over many window partitions
    df = U.monthly_kpis(ad.daily(spark, root), "2024-01-01", block_rows=50)
    assert diff(df, duckdb_views(root), ad_sql.MONTHLY_KPIS_SQL) == ""
