"""Advertising jobs: from the raw hierarchy and report-line tables to daily and monthly tables
and the delivery reports built on them.

Every job takes the SparkSession and the folder holding the raw tables (``root``) and returns a
DataFrame. Jobs that publish write under ``out`` (default: a folder under the session's shared
checkpoint folder) and return what they read back.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiflow.operators import hierarchy as H
from kpiflow.operators import reports as R
from kpiflow.operators import rollup as U
from kpiflow.operators.joins import BROADCAST_MAX_BYTES, small_dimension
from kpiflow.operators.lines import current_versions, late_line_report
from kpiflow.operators.validate import conform, conform_report, line_quarantine, read_held, reason_summary, split_quarantine, write_split
from kpiflow.session import output_path
from kpiflow.sources import catalog, files
from kpiflow.sources.schemas import (
    AD_DAILY_METRICS,
    DAILY_TABLE_DDL,
    MONTHLY_KPI_COLUMNS,
    ddl,
)
from kpiflow.sources.tables import read_hierarchy, read_lines, table_path

log = logging.getLogger(__name__)

# Date stamped as the run date when a job is not given one (last_updated_date is the day before).
DEFAULT_RUN_DATE = "2024-01-01"

# Types of the monthly table's columns; the others are text.
MONTHLY_KPI_TYPES = {
    **dict.fromkeys(["impressions", "clicks", "conversions", "completed", "conversions_3m"], "bigint"),
    **dict.fromkeys(["spend", "CTR", "CPC", "CPA", "ROI", "CPM", "completion_rate", "CTR_3m", "CPA_3m", "ROI_3m", "spend_3m"], "double"),
    "last_updated_date": "date", "year": "int", "month": "int",
}
MONTHLY_KPI_DDL = ", ".join(f"{c} {MONTHLY_KPI_TYPES.get(c, 'string')}" for c in MONTHLY_KPI_COLUMNS)


# ---------------------------------------------------------------- building blocks


def current_lines(spark: SparkSession, root: str) -> DataFrame:
    """Each report line at its current version."""
    return current_versions(read_lines(spark, root))


def hierarchy(spark: SparkSession, root: str) -> DataFrame:
    """The flat ad dimension: each ad with its group's and campaign's attributes."""
    ads, groups, campaigns = read_hierarchy(spark, root)
    return H.hierarchy_dim(ads, groups, campaigns)


def checked_hierarchy(spark: SparkSession, root: str, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """The flat ad dimension, marked for broadcast when its measured size is at most
    ``max_bytes``."""
    ads, groups, campaigns = read_hierarchy(spark, root)
    return small_dimension(H.hierarchy_dim(ads, groups, campaigns), max_bytes)


def checked_ads(spark: SparkSession, root: str, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """The ads table, marked for broadcast when its measured size is at most ``max_bytes``."""
    return small_dimension(read_hierarchy(spark, root)[0], max_bytes)


def daily(spark: SparkSession, root: str) -> DataFrame:
    """The daily campaign table as one lazy plan (no staging hand-off)."""
    return H.daily_table(current_lines(spark, root), checked_hierarchy(spark, root))


def monthly(spark: SparkSession, root: str, run_date: dt.date | str = DEFAULT_RUN_DATE, **kw) -> DataFrame:
    """The monthly KPI table as one lazy plan from the raw tables (rolling windows are checkpointed)."""
    return U.monthly_kpis(daily(spark, root), run_date, **kw)


# ---------------------------------------------------------------- name attributes


def campaign_attributes(spark: SparkSession, root: str) -> DataFrame:
    """Campaign id with short name, brand (marca) and type (tipo) parsed from the name."""
    return H.campaign_attributes(read_hierarchy(spark, root)[2])


def ad_group_attributes(spark: SparkSession, root: str) -> DataFrame:
    """Ad group id and campaign id with short group name and audience parsed from the name."""
    return H.ad_group_attributes(read_hierarchy(spark, root)[1])


def ad_attributes(spark: SparkSession, root: str) -> DataFrame:
    """Ad id, group id and platform with short ad name and creative format parsed from the name."""
    return H.ad_attributes(read_hierarchy(spark, root)[0])


def campaign_name_split(spark: SparkSession, root: str) -> DataFrame:
    """Every campaign name beside its four positional parts."""
    return H.campaign_name_split(read_hierarchy(spark, root)[2])


def ad_hierarchy_dim(spark: SparkSession, root: str) -> DataFrame:
    """One row per ad with its own, its group's and its campaign's attributes."""
    return hierarchy(spark, root)


# ---------------------------------------------------------------- line versions and checks


def ad_lines_current(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the current-lines table and return it as read back."""
    out = out or output_path(spark, root, "tables", "ad_lines_current")
    files.write_parquet(current_lines(spark, root), out)
    return files.read_parquet(spark, out, ddl(AD_DAILY_METRICS))


def ad_metrics_quarantine(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Quarantined current lines with their reason codes.

    They are written to a table of their own under ``out``, and the lines passed on to another, which
    ``read_passed`` returns.
    """
    out = out or output_path(spark, root, "tables", "ad_metrics_quarantine")
    write_split(line_quarantine(current_lines(spark, root), checked_ads(spark, root)), out)
    return read_held(spark, out).select("line_id", "ad_id", "date", "reasons", "first_reason")


def ad_quarantine_summary(spark: SparkSession, root: str) -> DataFrame:
    """Data-quality trend: per delivery month and reason code, the current lines carrying it
    and their share of the month's lines."""
    return reason_summary(line_quarantine(current_lines(spark, root), checked_ads(spark, root)))


def valid_lines(spark: SparkSession, root: str) -> DataFrame:
    """Current lines that carry no quarantine reason: what the reports should read."""
    passed, _ = split_quarantine(line_quarantine(current_lines(spark, root), checked_ads(spark, root)))
    return passed


EXPECTED_LINE_COLUMNS = [f.name for f in AD_DAILY_METRICS.fields]


def ad_daily_conform_check(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Report expected columns of the report-line input as ok / missing / extra; fail after
    reporting when any is missing. The conformed lines are written to ``out`` for later steps."""
    raw = spark.read.parquet(table_path(root, "ad_daily_metrics"))
    report = conform_report(spark, raw.columns, EXPECTED_LINE_COLUMNS)
    problems = [(r.column_name, r.status) for r in report.where(F.col("status") != "ok").collect()]
    if problems:
        log.warning("ad_daily_metrics columns not as expected: %s", problems)
    conformed = conform(raw, EXPECTED_LINE_COLUMNS)  # raises, naming the missing columns
    files.write_parquet(conformed, out or output_path(spark, root, "tables", "ad_lines_conformed"))
    return report


def ad_join_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Broken links and short names across the hierarchy and the current lines."""
    ads, groups, campaigns = read_hierarchy(spark, root)
    return H.join_quality_report(current_lines(spark, root), checked_ads(spark, root), groups, campaigns)


def late_lines(spark: SparkSession, root: str) -> DataFrame:
    """Per delivery month: lines, late lines, restated lines and the largest lag."""
    return late_line_report(read_lines(spark, root))


# ---------------------------------------------------------------- daily and monthly tables


STAGING_DATABASE = "campaign_staging"


def ad_daily_table(
    spark: SparkSession, root: str, out: str | None = None, database: str | None = STAGING_DATABASE
) -> DataFrame:
    """Build the daily table from the raw tables (read with declared schemas), replace the
    staging folder, register it as ``<database>.meta_daily_campaigns`` and return the staging
    table as read back with its declared types."""
    out = out or output_path(spark, root, "staging", "meta_daily_campaigns")
    files.write_parquet(daily(spark, root), out)
    if database:
        catalog.create_database(spark, database)
        schema = spark.createDataFrame([], DAILY_TABLE_DDL).schema
        catalog.register_table(spark, database, "meta_daily_campaigns", schema, out)
    return files.read_parquet(spark, out, DAILY_TABLE_DDL)


def ad_monthly_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Valid daily rows summed per ad attributes and calendar month."""
    return U.monthly_rollup(daily(spark, root)).select(
        "campaign_id", "ad_group_name", "ad_name", "platform", "marca", "tipo", "audience", "ad_type",
        "year", "month", "impressions", "clicks", "spend", "conversions", "completed",
    )


def publish_monthly(df: DataFrame, out: str, partition_by: tuple[str, ...] = ("year", "month")) -> None:
    """Write the monthly table as Parquet partitioned by ``partition_by``, replacing whatever an
    earlier run wrote, also months that have left the input."""
    files.write_parquet(df, out, partition_by, dynamic=False)


def read_monthly(spark: SparkSession, out: str) -> DataFrame:
    return files.read_parquet(spark, out, MONTHLY_KPI_DDL).select(*MONTHLY_KPI_COLUMNS)


def ad_monthly_kpis(
    spark: SparkSession,
    root: str,
    run_date: dt.date | str = DEFAULT_RUN_DATE,
    out: str | None = None,
    staging: str | None = None,
) -> DataFrame:
    """Monthly KPIs per ad from the staging daily table (refreshed from the raw tables and read
    back with its declared types), published by year and month and returned as read back."""
    out = out or output_path(spark, root, "published", "meta_monthly_summary")
    staged = ad_daily_table(spark, root, out=staging, database=None)
    publish_monthly(U.monthly_kpis(staged, run_date), out)
    return read_monthly(spark, out)


def ad_monthly_kpis_roi_fraction(spark: SparkSession, root: str, run_date: dt.date | str = DEFAULT_RUN_DATE) -> DataFrame:
    """The exploratory variant: ROI as conversions per unit of spend, CPM divided first."""
    return monthly(spark, root, run_date, roi_factor=1, cpm_divide_first=True)


def ad_monthly_platform_publish(
    spark: SparkSession, root: str, run_date: dt.date | str = DEFAULT_RUN_DATE, out: str | None = None
) -> DataFrame:
    """Publish the monthly table partitioned by platform, year and month, replacing whatever an
    earlier run wrote in the folder; return it as read back."""
    out = out or output_path(spark, root, "published", "meta_monthly_by_platform")
    publish_by_platform(monthly(spark, root, run_date), out)
    return read_by_platform(spark, out)


def publish_by_platform(monthly_kpis: DataFrame, out: str) -> None:
    """Write the monthly table partitioned by platform, year and month.

    NULL, an empty platform and the name of the folder for both share that folder, so the files hold
    each row's platform too.
    """
    folder = F.when(F.col("platform") != "__HIVE_DEFAULT_PARTITION__", F.col("platform"))
    rows = monthly_kpis.withColumns({"reported_platform": F.col("platform"), "platform": folder})
    files.write_parquet(rows, out, ("platform", "year", "month"), dynamic=False)


def read_by_platform(spark: SparkSession, out: str) -> DataFrame:
    """The table that ``publish_by_platform`` wrote, with every platform as it was."""
    rows = files.read_parquet(spark, out, f"{MONTHLY_KPI_DDL}, reported_platform string")
    return rows.withColumn("platform", F.col("reported_platform")).select(*MONTHLY_KPI_COLUMNS)


def ad_rolling_kpis_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Rolling KPIs over true calendar months per segment."""
    rolled = U.ratio_kpis(U.monthly_rollup(daily(spark, root)))
    return U.calendar_rolling_kpis(rolled).select(
        "campaign_id", "ad_group_name", "ad_name", "platform", "marca", "tipo", "audience", "ad_type",
        "year", "month", "CTR_3m", "CPA_3m", "ROI_3m", "spend_3m", "conversions_3m",
    )


def ad_monthly_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Per month, valid daily totals against the monthly table's totals.

    Ratios and rolling KPIs don't enter the totals, so only the table's sums are built.
    """
    lines = daily(spark, root)
    return R.monthly_reconcile(lines, U.monthly_rollup(lines))


# ---------------------------------------------------------------- reports


def platform_monthly_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Totals and ratio KPIs of sums per platform and month."""
    return R.platform_monthly_kpis(daily(spark, root))


def brand_type_monthly_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Totals, CTR, CPA, ROI and CPM per brand, campaign type and month."""
    return R.brand_type_monthly_kpis(daily(spark, root))


def audience_platform_performance(spark: SparkSession, root: str) -> DataFrame:
    """Reach, engagement and efficiency per audience and platform."""
    return R.audience_platform_performance(daily(spark, root))


def video_quartile_retention(spark: SparkSession, root: str) -> DataFrame:
    """Share of impressions reaching each video quartile per format and month."""
    return R.video_quartile_retention(daily(spark, root))


def campaign_conversion_rates(spark: SparkSession, root: str) -> DataFrame:
    """Conversion and interaction rates per campaign."""
    return R.campaign_conversion_rates(daily(spark, root))


def top_ads_by_ctr(spark: SparkSession, root: str) -> DataFrame:
    """The ten ads with the highest CTR per platform and month."""
    return R.top_ads_by_ctr(daily(spark, root))


def campaign_cumulative_spend(spark: SparkSession, root: str) -> DataFrame:
    """Daily spend per campaign with its running total."""
    return R.campaign_cumulative_spend(daily(spark, root))


def ad_spend_month_over_month(spark: SparkSession, root: str) -> DataFrame:
    """Monthly spend per ad with the previous month's and the change."""
    return R.ad_spend_month_over_month(daily(spark, root))


def ad_lifetime_summary(spark: SparkSession, root: str) -> DataFrame:
    """One profile row per ad: active span, days, lines and totals."""
    return R.ad_lifetime_summary(daily(spark, root))


def campaign_group_spend_share(spark: SparkSession, root: str) -> DataFrame:
    """Each ad group's share of its campaign's spend."""
    return R.campaign_group_spend_share(daily(spark, root))


def placement_mix(spark: SparkSession, root: str) -> DataFrame:
    """Impressions and spend per placement with its share of the platform-month."""
    return R.placement_mix(current_lines(spark, root))


def spend_percentiles_by_platform(spark: SparkSession, root: str) -> DataFrame:
    """Approximate spend percentiles per line and platform."""
    return R.spend_percentiles_by_platform(current_lines(spark, root))


def ad_spend_outliers(spark: SparkSession, root: str, factor: float = 5) -> DataFrame:
    """Days on which an ad spent far more or less than it usually does on that weekday."""
    return R.spend_outliers(current_lines(spark, root), factor)


def active_ads_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct delivering ads per platform and month."""
    return R.active_ads_approx(daily(spark, root))
