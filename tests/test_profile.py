"""Approximate profiles stay within their stated error of brute-force answers."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from kpiflow.operators import profile as Q
from kpiflow.plans import advertising as ad
from kpiflow.plans import insurance as ins
from kpiflow.plans import profiling as prof
from kpiflow.sources.schemas import METRIC_COLUMNS
from kpiflow.sources.tables import read_lines, read_policies


def _rank_ok(values, approx, p, tol=0.01):
    """approx is one of the values and its rank is within tol*n of the exact p-quantile rank."""
    values = sorted(values)
    n = len(values)
    if n == 0:
        return approx is None
    target = p * n
    lo = sum(1 for v in values if v < approx)
    hi = sum(1 for v in values if v <= approx)
    return approx in values and lo - tol * n <= target <= hi + tol * n + 1


def test_distinct_counts_within_five_percent(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    got = {r.column_name: r.approx_distinct for r in prof.ad_metrics_distinct_counts(spark, root).collect()}
    exact = {r.column_name: r.approx_distinct for r in Q.distinct_counts_exact(read_lines(spark, root)).collect()}
    assert set(got) == set(exact) and len(got) == 15
    for c, e in exact.items():
        assert abs(got[c] - e) <= 0.05 * e, c


def test_active_ads_within_five_percent(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    got = {(r.platform, r.year, r.month): r.approx_active_ads for r in ad.active_ads_approx(spark, root).collect()}
    d = ad.daily(spark, root)
    from kpiflow.operators.rollup import keep_valid, with_year_month

    exact = {
        (r.platform, r.year, r.month): r.n
        for r in with_year_month(keep_valid(d)).groupBy("platform", "year", "month").agg(F.count_distinct("ad_id").alias("n")).collect()
    }
    assert set(got) == set(exact)
    for k, e in exact.items():
        assert abs(got[k] - e) <= 0.05 * e, k


def test_metric_summary_matches_brute_force(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    lines = read_lines(spark, root)
    got = {r.column_name: r for r in prof.ad_metrics_summary_stats(spark, root).collect()}
    assert sorted(got) == sorted(METRIC_COLUMNS)
    pdf = lines.select(*METRIC_COLUMNS).toPandas()
    for c in METRIC_COLUMNS:
        vals = [float(v) for v in pdf[c].dropna()]
        r = got[c]
        assert r["count"] == len(vals)
        assert abs(r["mean"] - sum(vals) / len(vals)) <= 1e-9 * max(1.0, abs(r["mean"]))
        assert r["min"] == min(vals) and r["max"] == max(vals)
        for p, q in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            assert _rank_ok(vals, q, p), (c, p)


def test_policy_summary_on_text(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    got = {r.column_name: r for r in prof.policy_summary_stats(spark, root).collect()}
    assert len(got) == 24
    pdf = read_policies(spark, root).toPandas()
    import re

    pat = re.compile(r"^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$")
    for c, r in got.items():
        col = [v for v in pdf[c] if v is not None]
        assert r["count"] == len(col)
        assert r["min"] == (min(col) if col else None) and r["max"] == (max(col) if col else None)
        nums = [float(v) for v in col if pat.match(v)]
        if nums:
            assert abs(r["mean"] - sum(nums) / len(nums)) <= 1e-6 * max(1.0, abs(r["mean"]))
            assert _rank_ok(nums, r.p50, 0.5)
        else:
            assert r["mean"] is None and r.p50 is None


def test_summary_on_strings_is_lexical(spark):
    df = spark.createDataFrame([("9",), ("10",), ("100",), ("20",)], "x string")
    r = Q.text_summary(df, ["x"]).first()
    assert (r["min"], r["max"], r["mean"], r.p50) == ("10", "9", 34.75, 10.0)


def test_percentiles_by_platform(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    got = {r.platform: r for r in ad.spend_percentiles_by_platform(spark, root).collect()}
    pdf = ad.current_lines(spark, root).where("spend IS NOT NULL").select("platform", "spend").toPandas()
    for platform, grp in pdf.groupby(pdf["platform"].fillna("\\0")):
        key = None if platform == "\\0" else platform
        vals = list(grp["spend"])
        r = got[key]
        assert r.n == len(vals)
        for p, q in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(vals, q, p), (key, p)


def test_clv_quantiles(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    got = {r.coverage: r for r in ins.policy_clv_quantiles(spark, root).collect()}
    pdf = read_policies(spark, root).toPandas()
    pdf["v"] = [float(v) if v is not None and v.replace(".", "", 1).isdigit() else None for v in pdf["customer_lifetime_value"]]
    pdf = pdf.dropna(subset=["v"])
    for cov, grp in pdf.groupby(pdf["coverage"].fillna("\\0")):
        key = None if cov == "\\0" else cov
        vals = list(grp["v"])
        assert got[key].n == len(vals)
        for p, q in ((0.1, got[key].p10), (0.5, got[key].p50), (0.9, got[key].p90)):
            assert _rank_ok(vals, q, p), (key, p)


def test_preview_returns_input_rows(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    rows = prof.table_preview(spark, root).collect()
    assert len(rows) == 10
    full = {tuple(r) for r in read_policies(spark, root).collect()}
    assert all(tuple(r) in full for r in rows)
