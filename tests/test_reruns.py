"""Reruns, restarts and values that must pass through jobs unchanged. All rows are made up here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from kpiflow.operators.profile import approx_distinct_counts
from kpiflow.operators import star as S
from kpiflow.plans import advertising as ad
from kpiflow.plans import incremental as inc
from kpiflow.plans import insurance as ins
from kpiflow.sources import files
from kpiflow.sources.schemas import ADS, AD_DAILY_METRICS, AD_GROUPS, CAMPAIGNS, POLICIES, POLICY_COLUMNS

DAY = dt.datetime(2023, 1, 10)


def line(number: int, date: str, spend: float = 1.0, extracted_at: dt.datetime = DAY, impressions: int = 10) -> tuple:
    return (number, dt.date.fromisoformat(date), 7, "Facebook", "feed", impressions, 2, 3, 1, 4, 3, 2, 1, spend, extracted_at)


@pytest.fixture
def hierarchy(spark):
    return (
        spark.createDataFrame([(7, 5, "Ad-7-Video", "Facebook")], ADS),
        spark.createDataFrame([(5, 3, "Group-5-Youth")], AD_GROUPS),
        spark.createDataFrame([(3, "Campaign-3-Lumora-Launch")], CAMPAIGNS),
    )


def write_raw(folder: str, lines, hierarchy) -> str:
    for name, df in zip(("ads", "ad_groups", "campaigns", "ad_daily_metrics"), (*hierarchy, lines)):
        df.write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder


def policy(**values: str | None) -> tuple:
    usual = {"customer": "C1", "employment_status": "Employed", "policy_type": "Personal Auto", "policy": "Personal L1", "state": "Oregon"}
    return tuple((usual | values).get(c, "x") for c in POLICY_COLUMNS)


def test_rerun_drops_months_that_left_the_input(spark, out_dir, hierarchy):
    lines = spark.createDataFrame([line(1, "2023-01-05"), line(2, "2023-02-05")], AD_DAILY_METRICS)
    root = write_raw(f"{out_dir}/raw", lines, hierarchy)
    assert ad.ad_monthly_kpis(spark, root, out=f"{out_dir}/monthly").count() == 2
    write_raw(root, lines.where("line_id = 2"), hierarchy)
    assert [r.month for r in ad.ad_monthly_kpis(spark, root, out=f"{out_dir}/monthly").collect()] == [2]


def test_rerun_without_rows_empties_the_partition(spark, out_dir):
    snapshot = spark.range(5).select(F.col("id").cast("string").alias("customer"), F.lit("2024-01-01").cast("date").alias("load_date"))
    assert ins.write_snapshot(snapshot, f"{out_dir}/t", "2024-01-01") == 5
    assert ins.write_snapshot(snapshot.withColumn("load_date", F.lit("2024-01-02").cast("date")), f"{out_dir}/t", "2024-01-02") == 5
    assert ins.write_snapshot(snapshot.limit(0), f"{out_dir}/t", "2024-01-01") == 0
    assert spark.read.parquet(f"{out_dir}/t").count() == 5


def test_amounts_below_a_cent_add_up(spark, out_dir, hierarchy):
    lines = spark.createDataFrame([line(i, "2023-01-05", 0.004) for i in range(1000)], AD_DAILY_METRICS)
    root = write_raw(f"{out_dir}/raw", lines, hierarchy)
    assert ad.ad_monthly_rollup(spark, root).first().spend == 4.0


def test_line_extracted_at_the_recorded_instant_is_counted(spark, out_dir, hierarchy):
    first = spark.createDataFrame([line(1, "2023-01-05")], AD_DAILY_METRICS)
    both = first.union(spark.createDataFrame([line(2, "2023-01-06", impressions=20)], AD_DAILY_METRICS))
    inc.publish_monthly_kpis(spark, first, *hierarchy, f"{out_dir}/m", "2024-01-01")
    assert inc.refresh_monthly_kpis(spark, both, *hierarchy, f"{out_dir}/m", "2024-01-01") == [(2023, 1)]
    assert inc.read_published(spark, f"{out_dir}/m").first().impressions == 30
    assert inc.refresh_monthly_kpis(spark, both, *hierarchy, f"{out_dir}/m", "2024-01-01") == []


def test_stop_while_partitions_are_replaced_loses_no_line(spark, out_dir, monkeypatch):
    table = f"{out_dir}/lines"
    inc.upsert_current_lines(spark, spark.createDataFrame([line(i, "2023-01-05") for i in range(9)], AD_DAILY_METRICS), table)
    batch = spark.createDataFrame([line(3, "2023-01-05", 5.0, DAY + dt.timedelta(1))], AD_DAILY_METRICS)
    write = files.write_parquet

    def stopped(df, path, *args, **kwargs):
        if path == table:  # the old partition is gone, the new one not there yet
            write(df.limit(0), f"{table}/date=2023-01-05")
            raise InterruptedError
        write(df, path, *args, **kwargs)

    monkeypatch.setattr(files, "write_parquet", stopped)
    with pytest.raises(InterruptedError):
        inc.upsert_current_lines(spark, batch, table)
    monkeypatch.undo()
    inc.upsert_current_lines(spark, batch, table)
    assert sorted((r.line_id, r.spend) for r in inc.read_current_lines(spark, table).collect()) == [(i, 5.0 if i == 3 else 1.0) for i in range(9)]


def test_changed_days_outlive_a_stop_before_the_refresh(spark, out_dir, hierarchy, monkeypatch):
    table, published = f"{out_dir}/lines", f"{out_dir}/monthly"
    first = spark.createDataFrame([line(1, "2023-01-05"), line(2, "2023-02-05")], AD_DAILY_METRICS)
    inc.upsert_current_lines(spark, first, table)
    inc.publish_monthly_kpis(spark, first, *hierarchy, published, "2024-01-01")
    inc.clear_changed_days(spark, table)
    batch = spark.createDataFrame([line(1, "2023-01-05"), line(3, "2023-02-06"), line(2, "2023-02-05", 9.0, DAY - dt.timedelta(1))], AD_DAILY_METRICS)
    assert inc.upsert_current_lines(spark, batch, table) == [dt.date(2023, 2, 6)]
    assert inc.upsert_current_lines(spark, batch, table) == []
    # The run stops here; the next one knows from the table alone what to refresh. It stops too, before the table is done.
    monkeypatch.setattr(inc, "clear_changed_days", lambda *_: (_ for _ in ()).throw(InterruptedError))
    with pytest.raises(InterruptedError):
        inc.refresh_monthly_from_lines_table(spark, table, *hierarchy, published, "2024-01-01")
    monkeypatch.undo()
    assert inc.changed_days(spark, table) == [dt.date(2023, 2, 6)]
    assert inc.refresh_monthly_from_lines_table(spark, table, *hierarchy, published, "2024-01-01") == []
    assert inc.changed_days(spark, table) == [] and inc.refresh_monthly_from_lines_table(spark, table, *hierarchy, published, "2024-01-01") == []
    assert sorted((r.month, r.impressions) for r in inc.read_published(spark, published).collect()) == [(1, 10), (2, 20)]


def test_text_survives_the_star_split(spark, out_dir):
    odd = ["two\nlines", 'a "quote"', "back\\slash", "", None, " spaces ", "com,ma", "\\"]
    spark.createDataFrame([policy(customer=f"C{i}", education=text) for i, text in enumerate(odd)], POLICIES).write.parquet(f"{out_dir}/policies.parquet")
    split = ins.policy_star_split(spark, out_dir, f"{out_dir}/star")
    assert [r.education for r in split.orderBy("customer").collect()] == odd
    text = files.read_csv(spark, f"{out_dir}/star/transactions", ins.FACT_DDL)
    assert [r.education for r in text.orderBy("customer").collect()] == odd


def test_star_split_reads_the_policy_file_once(spark, out_dir, monkeypatch):
    spark.createDataFrame([policy(), policy(state=None)], POLICIES).write.parquet(f"{out_dir}/policies.parquet")
    sources, write = [], files.write_csv
    monkeypatch.setattr(files, "write_csv", lambda df, path: (sources.extend(df.inputFiles()), write(df, path)))
    ins.policy_star_split(spark, out_dir, f"{out_dir}/star")
    assert sources and all("/star/fact/" in path for path in sources)
    states = files.read_csv(spark, f"{out_dir}/star/states", "state_id int, state string").collect()
    assert sorted(map(tuple, states)) == sorted(map(tuple, S.dimension(files.read_parquet(spark, f"{out_dir}/policies.parquet"), "state").collect()))


def test_every_platform_reads_back_as_written(spark, out_dir):
    platforms = ["", None, " ", " Facebook ", "facebook", "Facebook", "a/b=c%20", "007", "__HIVE_DEFAULT_PARTITION__"]
    columns = [f"CAST(NULL AS {kind}) AS {name}" for name, kind in (c.split(" ") for c in ad.MONTHLY_KPI_DDL.split(", ")) if name not in ("platform", "year", "month", "clicks")]
    rows = spark.createDataFrame([*enumerate(platforms)], "clicks bigint, platform string").selectExpr("*", *columns, "2023 AS year", "5 AS month")
    for _ in range(2):
        ad.publish_by_platform(rows, f"{out_dir}/published")
        assert sorted((r.clicks, r.platform) for r in ad.read_by_platform(spark, f"{out_dir}/published").collect()) == [*enumerate(platforms)]


def test_strict_split_writes_nothing_unless_every_label_is_known(spark, out_dir):
    spark.createDataFrame([policy(), policy()], POLICIES).write.parquet(f"{out_dir}/policies_next.parquet")
    spark.createDataFrame([policy(), policy(state=" Oregon ")], POLICIES).write.parquet(f"{out_dir}/policies.parquet")
    found = ins.policy_star_split_strict(spark, out_dir, f"{out_dir}/good").collect()
    assert len(found) == 2 and None not in (found[0].policy_type_id, found[0].policy_lvl_id, found[0].state_id)
    with pytest.raises(ValueError, match="state"):
        ins.policy_star_split_strict(spark, out_dir, f"{out_dir}/bad", table="policies")
    assert not files.path_exists(spark, f"{out_dir}/bad/fact")


def test_empty_text_is_a_distinct_value(spark):
    assert approx_distinct_counts(spark.createDataFrame([("",), ("a",), (None,)], "v string")).first().approx_distinct == 2


def test_ended_versions_are_stored_once_over_many_deliveries(spark, out_dir):
    dates = ["2024-01-01", "2024-02-01", "2024-03-01", "2024-04-01"]

    def load(i: int) -> None:
        records = [policy(customer="same"), policy(customer="moves", education=str(i))] + [policy(customer="first")] * (i == 0)
        ins.load_customer_history(spark.createDataFrame(records, POLICIES), dates[i], f"{out_dir}/history")

    for i in (0, 1, 1, 2, 3):
        load(i)
    found = ins.read_customer_history(spark, f"{out_dir}/history", dates[3]).collect()
    days = [dt.date.fromisoformat(date) for date in dates]
    assert sorted((r.customer, r.valid_from, r.valid_to or dt.date.max) for r in found) == [
        ("first", days[0], days[1]), *(("moves", start, end) for start, end in zip(days, [*days[1:], dt.date.max])), ("same", days[0], dt.date.max)]
    assert spark.read.parquet(f"{out_dir}/history").where("is_current = 'false'").count() == 4
    assert ins.read_customer_history(spark, f"{out_dir}/history", dates[1]).count() == 4


def test_history_keeps_every_version_and_reloads_change_nothing(spark, out_dir):
    first = [policy(customer=c, education=e) for c, e in (("same", None), ("changed", "a"), ("left", "b"))]
    following = [policy(customer=c, education=e) for c, e in (("same", None), ("changed", ""), ("new", "c"))]
    for name, rows in (("policies", first), ("policies_next", following)):
        spark.createDataFrame(rows, POLICIES).write.parquet(f"{out_dir}/{name}.parquet")
    start, end = dt.date(2024, 1, 1), dt.date(2024, 2, 1)
    for _ in range(2):
        found = ins.policy_customer_history(spark, out_dir, out=f"{out_dir}/history").collect()
        assert {(r.customer, r.education, r.valid_from, r.valid_to, r.is_current) for r in found} == {
            ("same", None, start, None, True), ("changed", "a", start, end, False), ("changed", "", end, None, True),
            ("left", "b", start, end, False), ("new", "c", end, None, True)}
        assert len(found) == 5
