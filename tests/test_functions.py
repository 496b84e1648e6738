"""Edge cases of names, filters, KPIs, rounding, bands and dates, on rows built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from kpiflow.functions.dates import parse_date, utc_date
from kpiflow.functions.numbers import parse_decimal, ratio, round_half_up
from kpiflow.functions.tokens import joined, token
from kpiflow.operators import hierarchy as H
from kpiflow.operators import policy as P
from kpiflow.operators import rollup as U
from kpiflow.operators import star as S


@pytest.fixture(params=["true", "false"], ids=["ansi", "non-ansi"])
def ansi(spark, request):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield request.param
    spark.conf.set("spark.sql.ansi.enabled", before)


def test_name_tokens(spark, ansi):
    rows = [("Campaign-1-Brand A-Launch",), ("Campaign-1-Big-Co-Launch",), ("Ad-7",), ("Ad",), (None,), ("  x-Y ",)]
    df = spark.createDataFrame(rows, "n string")
    got = df.select(joined("n").alias("j"), token("n", 2).alias("t2"), token("n", 3).alias("t3")).collect()
    assert [tuple(r) for r in got] == [
        ("Campaign_1", "Brand A", "Launch"),
        ("Campaign_1", "Big", "Co"),
        ("Ad_7", None, None),
        (None, None, None),
        (None, None, None),
        ("  x_Y ", None, None),
    ]


def test_campaign_attributes_keep_unicode_and_case(spark, ansi):
    df = spark.createDataFrame([(1, "campaign-16-café aurora-awareness"), (2, "C12_Launch_Qordo")], "campaign_id long, campaign_name string")
    got = {r.campaign_id: tuple(r)[1:] for r in H.campaign_attributes(df).collect()}
    assert got[1] == ("campaign_16", "café aurora", "awareness")
    assert got[2] == (None, None, None)


def test_daily_table_platform_mismatch_keeps_metrics(spark, ansi):
    lines = spark.createDataFrame(
        [(1, dt.date(2022, 1, 1), 10, "Facebook ", 100), (2, dt.date(2022, 1, 1), 10, "Facebook", 50), (3, dt.date(2022, 1, 2), 99, None, 7)],
        "line_id long, date date, ad_id long, platform string, impressions int",
    )
    for m in ["clicks", "interactions", "conversions", "quartile_25", "quartile_50", "quartile_75", "completed"]:
        lines = lines.withColumn(m, F.lit(1))
    lines = lines.withColumn("spend", F.lit(1.0))
    ads = spark.createDataFrame([(10, 20, "Ad-7-Video", "Facebook")], "ad_id long, ad_group_id long, ad_name string, platform string")
    groups = spark.createDataFrame([(20, 30, "Group-3-Men")], "ad_group_id long, campaign_id long, ad_group_name string")
    camps = spark.createDataFrame([(31, "Campaign-1-A-B")], "campaign_id long, campaign_name string")
    got = {r.line_id: r for r in H.daily_table(lines, H.hierarchy_dim(ads, groups, camps)).collect()}
    assert got[1].ad_name is None and got[1].ad_group_id is None and got[1].impressions == 100
    assert got[2].ad_name == "Ad_7" and got[2].audience == "Men" and got[2].ad_group_id == "20"
    # the group's campaign is missing: campaign_id kept from the group, brand and type NULL
    assert got[2].campaign_id == "30" and got[2].marca is None
    assert got[3].ad_id == "99" and got[3].platform is None


def test_validity_filter(spark, ansi):
    df = spark.createDataFrame([(0, 1, 1.0), (5, -1, 1.0), (5, 1, None), (5, 1, 0.0)], "impressions int, clicks int, spend double")
    assert U.keep_valid(df).collect() == [(5, 1, 0.0)]


def test_kpis_and_zero_divisors(spark, ansi):
    df = spark.createDataFrame([(1000, 50, 20.0, 5, 100), (1000, 0, 20.0, 0, 0)], "impressions long, clicks long, spend double, conversions long, completed long")
    r = U.ratio_kpis(df).collect()
    assert (r[0].CTR, r[0].CPC, r[0].CPA, r[0].ROI, r[0].CPM, r[0].completion_rate) == (0.05, 0.4, 4.0, 25.0, 20.0, 0.1)
    assert r[1].CPC is None and r[1].CPA is None
    assert U.ratio_kpis(df, roi_factor=1).first().ROI == 0.25


def test_round_half_up(spark, ansi):
    df = spark.createDataFrame([(1.005,), (2.675,), (-1.005,), (None,)], "x double")
    assert [r[0] for r in df.select(round_half_up("x", 2)).collect()] == [1.01, 2.68, -1.01, None]


def test_parse_decimal_rejects_words(spark, ansi):
    df = spark.createDataFrame([(" 12.5 ",), ("n/a",), ("unknown",), ("1e3",), ("NaN",), (None,), ("-3",)], "x string")
    assert [r[0] for r in df.select(parse_decimal("x")).collect()] == [12.5, None, None, None, None, None, -3.0]


def test_policy_dates(spark, ansi):
    df = spark.createDataFrame([("2/24/11",), ("1/1/99",), ("2/30/11",), ("2012-07-24",), ("Jul 3 2012",)], "x string")
    assert [r[0] for r in df.select(parse_date("x")).collect()] == [dt.date(2011, 2, 24), dt.date(2099, 1, 1), None, None, None]


def test_utc_date_ignores_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([(dt.datetime(2022, 1, 2, 1, 0, tzinfo=dt.timezone.utc),)], "ts timestamp")
        assert df.select(utc_date("ts")).first()[0] == dt.date(2022, 1, 2)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_band_edges(spark, ansi):
    vals = [4000.0, 4000.5, 4001.0, 6000.0, 6000.5, 6001.0, None]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    got = [r[0] for r in df.select(P.clv_band(F.col("v"))).collect()]
    assert got == ["BAJO", "DESCONOCIDO", "MEDIO", "MEDIO", "DESCONOCIDO", "ALTO", "DESCONOCIDO"]
    got = [r[0] for r in df.select(P.clv_band_contiguous(F.col("v"))).collect()]
    assert got == ["BAJO", "MEDIO", "MEDIO", "MEDIO", "ALTO", "ALTO", "DESCONOCIDO"]


def _policy_rows(spark, rows):
    from kpiflow.sources.schemas import POLICY_COLUMNS

    full = []
    for r in rows:
        d = {c: None for c in POLICY_COLUMNS}
        d.update(r)
        full.append(tuple(d[c] for c in POLICY_COLUMNS))
    return spark.createDataFrame(full, ", ".join(f"{c} string" for c in POLICY_COLUMNS))


def test_customer_metrics(spark, ansi):
    base = {"employment_status": "Employed", "policy_type": "Personal Auto", "policy": "Personal L1", "state": "Oregon"}
    df = _policy_rows(
        spark,
        [
            {**base, "customer": "A", "customer_lifetime_value": "2763.52", "income": "60000", "monthly_premium_auto": "100",
             "number_of_open_complaints": "1", "months_since_policy_inception": "8", "effective_to_date": "2/24/11"},
            {**base, "customer": "B", "customer_lifetime_value": "7000", "income": "0", "months_since_policy_inception": "0",
             "number_of_open_complaints": "1", "monthly_premium_auto": "90"},
            {**base, "customer": "C", "customer_lifetime_value": "7000.1", "income": "unknown"},
            {**base, "customer": "D", "employment_status": "Unemployed", "customer_lifetime_value": "100"},
        ],
    )
    snap = S.snapshot(S.star_fact(df), "2024-01-01")
    got = {r.customer: r for r in P.customer_metrics(snap, "2024-01-01").collect()}
    assert set(got) == {"A", "B", "C"}
    a = got["A"]
    assert a.customer_lifetime_value == 2763.52001953125
    assert (a.income_by_month, a.premium_income_ratio, a.complaint_rate) == (5000.0, 2.0, 12.5)
    assert a.clv_categorical == "BAJO" and a.clv_categorical_percent == 33.3
    assert got["B"].premium_income_ratio is None and got["B"].complaint_rate is None
    assert got["C"].clv_categorical_percent == 66.7 and got["C"].income_by_month is None
    assert a.effective_to_date == dt.date(2011, 2, 24)


def test_star_dictionaries(spark, ansi):
    df = _policy_rows(spark, [{"customer": "A", "state": "Texas", "policy_type": "Fleet Auto", "policy": "Personal L4"},
                              {"customer": "B", "state": "Oregon", "policy_type": "Special Auto", "policy": "Special L3"}])
    got = {r.customer: (r.policy_type_id, r.policy_lvl_id, r.state_id) for r in S.star_fact(df).collect()}
    assert got == {"A": (99, None, 99), "B": (3, 9, 5)}
    snap = {r.customer: (r.policy_type, r.policy, r.state) for r in S.snapshot(S.star_fact(df), "2024-01-01").collect()}
    assert snap == {"A": (None, None, None), "B": ("Special Auto", "Special L3", "Oregon")}
    with pytest.raises(ValueError, match="state"):
        S.require_dictionary_labels(df)
    S.require_dictionary_labels(df.where(F.col("customer") == "B"))


def test_ratio_is_null_on_zero(spark, ansi):
    df = spark.createDataFrame([(1, 0), (1, None), (3, 2)], "a int, b int")
    assert [r[0] for r in df.select(ratio("a", "b")).collect()] == [None, None, 1.5]


def test_rerun_appends_or_replaces(spark, tmp_path):
    from kpiflow.sources import files

    df = spark.createDataFrame([(1, "2024-01-01")], "v int, load_date string")
    path = str(tmp_path / "t")
    files.write_parquet(df, path, ("load_date",), mode="append")
    files.write_parquet(df, path, ("load_date",), mode="append")
    assert spark.read.parquet(path).count() == 2
    files.write_parquet(df, path, ("load_date",))
    assert spark.read.parquet(path).count() == 1


def test_static_overwrite_replaces_every_partition(spark, tmp_path):
    from kpiflow.sources import files

    path = str(tmp_path / "p")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    files.write_parquet(spark.createDataFrame([(1, "a"), (2, "b")], "v int, k string"), path, ("k",), dynamic=False)
    files.write_parquet(spark.createDataFrame([(3, "c")], "v int, k string"), path, ("k",), dynamic=False)
    assert [tuple(r) for r in spark.read.parquet(path).collect()] == [(3, "c")]
    files.write_parquet(spark.createDataFrame([(4, "d")], "v int, k string"), path, ("k",))
    assert sorted(tuple(r) for r in spark.read.parquet(path).collect()) == [(3, "c"), (4, "d")]


def test_measured_bytes_and_broadcast_bound(spark):
    from kpiflow.operators.joins import ROW_OVERHEAD_BYTES, measured_bytes, small_dimension

    df = spark.createDataFrame([(1, "ab"), (2, "cde"), (3, None)], "id long, name string")
    assert measured_bytes(df) == 3 * ROW_OVERHEAD_BYTES + 3 * 8 + 2 + 3
    hinted = small_dimension(df, max_bytes=1_000)
    plain = small_dimension(df, max_bytes=10)
    big = spark.range(100).select(F.col("id"))
    import contextlib
    import io

    def plan(x):
        buf = io.StringIO()
        with contextlib.redirect_stdout(buf):
            big.join(x, "id").explain()
        return buf.getvalue()

    assert "BroadcastHashJoin" in plan(hinted)
    assert measured_bytes(df) > 10 and plain is df
