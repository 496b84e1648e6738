"""Delivery reports over the daily campaign table and the current report lines.

Every report aggregates first (partial aggregation per input partition, then one shuffle on the
report's keys) and computes ratios from the sums. Windows run only over pre-aggregated tables
whose partitions are bounded by a dimension (placements of a platform-month, months of an ad,
days of a campaign), never over raw lines of a key.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kpiflow.functions.dates import month_index
from kpiflow.functions.numbers import MONEY, money, money_sum, ratio
from kpiflow.operators.rollup import ROI_FACTOR, keep_valid, sum_metrics, with_year_month


def platform_monthly_kpis(daily: DataFrame) -> DataFrame:
    """Per platform (as on the line) and month: totals and ratio KPIs of the sums."""
    sums = with_year_month(keep_valid(daily)).groupBy("platform", "year", "month").agg(*sum_metrics())
    return sums.select(
        "platform",
        "year",
        "month",
        "impressions",
        "clicks",
        "spend",
        "conversions",
        "completed",
        ratio("clicks", "impressions").alias("CTR"),
        ratio("spend", "clicks").alias("CPC"),
        ratio("spend", "conversions").alias("CPA"),
        ratio(F.col("conversions") * F.lit(ROI_FACTOR), "spend").alias("ROI"),
        ratio(F.col("spend") * F.lit(1000.0), "impressions").alias("CPM"),
        ratio("completed", "impressions").alias("completion_rate"),
    )


def brand_type_monthly_kpis(daily: DataFrame) -> DataFrame:
    """Per brand (marca), campaign type (tipo) and month: totals, CTR, CPA, ROI and CPM."""
    sums = (
        with_year_month(keep_valid(daily))
        .groupBy("marca", "tipo", "year", "month")
        .agg(*sum_metrics(("impressions", "clicks", "spend", "conversions")))
    )
    return sums.select(
        "marca",
        "tipo",
        "year",
        "month",
        "impressions",
        "clicks",
        "spend",
        "conversions",
        ratio("clicks", "impressions").alias("CTR"),
        ratio("spend", "conversions").alias("CPA"),
        ratio(F.col("conversions") * F.lit(ROI_FACTOR), "spend").alias("ROI"),
        ratio(F.col("spend") * F.lit(1000.0), "impressions").alias("CPM"),
    )


def audience_platform_performance(daily: DataFrame) -> DataFrame:
    """Per audience and platform over the whole period: reach, engagement and efficiency."""
    sums = keep_valid(daily).groupBy("audience", "platform").agg(
        *sum_metrics(("impressions", "clicks", "interactions", "conversions", "spend"))
    )
    return sums.select(
        "audience",
        "platform",
        "impressions",
        "clicks",
        "interactions",
        "conversions",
        "spend",
        ratio("clicks", "impressions").alias("CTR"),
        ratio("interactions", "impressions").alias("interaction_rate"),
        ratio("conversions", "clicks").alias("conversion_rate"),
        ratio("spend", "conversions").alias("CPA"),
    )


def video_quartile_retention(daily: DataFrame) -> DataFrame:
    """Per creative format (ad_type) and month: share of impressions reaching each quartile."""
    sums = (
        with_year_month(keep_valid(daily))
        .groupBy("ad_type", "year", "month")
        .agg(*sum_metrics(("impressions", "quartile_25", "quartile_50", "quartile_75", "completed")))
    )
    return sums.select(
        "ad_type",
        "year",
        "month",
        "impressions",
        "quartile_25",
        "quartile_50",
        "quartile_75",
        "completed",
        ratio("quartile_25", "impressions").alias("retention_25"),
        ratio("quartile_50", "impressions").alias("retention_50"),
        ratio("quartile_75", "impressions").alias("retention_75"),
        ratio("completed", "impressions").alias("completion_rate"),
    )


def campaign_conversion_rates(daily: DataFrame) -> DataFrame:
    """Per campaign (id, brand, type): conversion rate per click and interaction rate."""
    sums = keep_valid(daily).groupBy("campaign_id", "marca", "tipo").agg(
        *sum_metrics(("impressions", "clicks", "interactions", "conversions"))
    )
    return sums.select(
        "campaign_id",
        "marca",
        "tipo",
        "impressions",
        "clicks",
        "interactions",
        "conversions",
        ratio("conversions", "clicks").alias("conversion_rate"),
        ratio("interactions", "impressions").alias("interaction_rate"),
    )


def top_ads_by_ctr(daily: DataFrame, k: int = 10, min_impressions: int = 1000) -> DataFrame:
    """The ``k`` ads with the highest CTR per platform and month among ads with at least
    ``min_impressions`` impressions; ties by ad_id ascending.

    The rank filter is pushed below the shuffle by Spark (per-partition top-k first), so a
    platform-month with very many ads never sends all of them to one task.
    """
    per_ad = (
        with_year_month(keep_valid(daily))
        .withColumn("ad_id", F.col("ad_id").cast("bigint"))
        .groupBy("platform", "year", "month", "ad_id")
        .agg(F.sum(F.col("impressions").cast("bigint")).alias("impressions"), F.sum(F.col("clicks").cast("bigint")).alias("clicks"))
        .where(F.col("impressions") >= min_impressions)
        .withColumn("ctr", ratio("clicks", "impressions"))
    )
    w = Window.partitionBy("platform", "year", "month").orderBy(F.col("ctr").desc(), F.col("ad_id").asc())
    return (
        per_ad.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("platform", "year", "month", F.col("rank").cast("int"), "ad_id", "impressions", "clicks", "ctr")
    )


def campaign_cumulative_spend(daily: DataFrame) -> DataFrame:
    """Daily spend per campaign and its running total to date (exact decimal running sum)."""
    per_day = (
        keep_valid(daily)
        .withColumn("date", F.col("date").cast("date"))
        .groupBy("campaign_id", "date")
        .agg(F.sum(F.col("spend").try_cast(MONEY)).alias("_spend"))
    )
    w = Window.partitionBy("campaign_id").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return per_day.select(
        "campaign_id",
        "date",
        F.col("_spend").cast("double").alias("spend"),
        F.sum("_spend").over(w).cast("double").alias("cumulative_spend"),
    )


def ad_spend_month_over_month(daily: DataFrame) -> DataFrame:
    """Per ad and month: spend, the previous calendar month's spend, change and relative change."""
    per_month = (
        with_year_month(keep_valid(daily))
        .withColumn("ad_id", F.col("ad_id").cast("bigint"))
        .groupBy("ad_id", "year", "month")
        .agg(money_sum("spend").alias("spend"))
        .withColumn("_m", month_index("year", "month"))
    )
    w = Window.partitionBy("ad_id").orderBy("_m")
    prev = F.when(F.lag("_m").over(w) == F.col("_m") - 1, F.lag("spend").over(w))
    with_prev = per_month.withColumn("prev_spend", prev)
    change = F.col("spend") - F.col("prev_spend")
    return with_prev.select(
        "ad_id",
        "year",
        "month",
        "spend",
        "prev_spend",
        change.alias("change"),
        F.try_divide(change, F.col("prev_spend")).alias("pct_change"),
    )


def ad_lifetime_summary(daily: DataFrame) -> DataFrame:
    """One profile row per ad: first and last delivery day, active days, lines and totals."""
    rows = keep_valid(daily).withColumn("ad_id", F.col("ad_id").cast("bigint")).withColumn("date", F.col("date").cast("date"))
    return rows.groupBy("ad_id").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count_distinct("date").cast("int").alias("active_days"),
        F.count("*").alias("lines"),
        *sum_metrics(("impressions", "clicks", "conversions", "spend")),
    )


def campaign_group_spend_share(daily: DataFrame) -> DataFrame:
    """How each campaign's spend divides among its ad groups over the whole period."""
    per_group = keep_valid(daily).groupBy("campaign_id", "ad_group_id").agg(
        F.sum(F.col("spend").try_cast(MONEY)).alias("_spend")
    )
    per_campaign = per_group.groupBy("campaign_id").agg(F.sum("_spend").alias("_campaign_spend"))
    joined = per_group.join(
        per_campaign.withColumnRenamed("campaign_id", "_cid"),
        per_group["campaign_id"].eqNullSafe(F.col("_cid")),
        "left",
    )
    spend = F.col("_spend").cast("double")
    campaign_spend = F.col("_campaign_spend").cast("double")
    return joined.select(
        "campaign_id",
        "ad_group_id",
        spend.alias("spend"),
        campaign_spend.alias("campaign_spend"),
        F.try_divide(spend, campaign_spend).alias("share"),
    )


def placement_mix(current_lines: DataFrame) -> DataFrame:
    """Per platform and month, how impressions and spend divide among placements."""
    sums = (
        with_year_month(keep_valid(current_lines))
        .groupBy("platform", "placement", "year", "month")
        .agg(F.sum(F.col("impressions").cast("bigint")).alias("impressions"), money_sum("spend").alias("spend"))
    )
    w = Window.partitionBy("platform", "year", "month")
    return sums.select(
        "platform",
        "placement",
        "year",
        "month",
        "impressions",
        "spend",
        ratio("impressions", F.sum("impressions").over(w)).alias("impression_share"),
    )


def spend_percentiles_by_platform(current_lines: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per platform: line count and approximate p50, p90, p99 of spend per line.

    ``percentile_approx`` keeps a mergeable quantile summary per partition (relative rank
    error 1/accuracy), so a platform with most lines is still combined from partial summaries.
    """
    rows = current_lines.where(F.col("spend").isNotNull())
    q = F.percentile_approx("spend", [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy("platform").agg(F.count("*").alias("n"), q.alias("_q")).select(
        "platform", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )


def active_ads_approx(daily: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct delivering ads per platform and month.

    One mergeable HLL sketch per group and partition (relative standard error about 0.8% at
    k=14), unioned after the shuffle; a hot platform-month costs one sketch per map task.
    """
    ad = F.col("ad_id").cast("bigint")
    return (
        with_year_month(keep_valid(daily))
        .groupBy("platform", "year", "month")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg(ad, lg_config_k)).alias("approx_active_ads"))
    )


def monthly_reconcile(daily: DataFrame, monthly: DataFrame, rel_tol: float = 1e-9) -> DataFrame:
    """Per month: valid daily totals against the monthly table's totals, with an ok flag."""
    d = with_year_month(keep_valid(daily)).groupBy("year", "month").agg(
        F.sum(F.col("impressions").cast("bigint")).alias("daily_impressions"),
        money_sum("spend").alias("daily_spend"),
    )
    m = monthly.groupBy(F.col("year").alias("_y"), F.col("month").alias("_mo")).agg(
        F.sum("impressions").alias("monthly_impressions"),
        F.sum(F.col("spend").try_cast(MONEY)).cast("double").alias("monthly_spend"),
    )
    j = d.join(m, (d["year"] == m["_y"]) & (d["month"] == m["_mo"]), "full")
    spend_ok = F.abs(F.col("daily_spend") - F.col("monthly_spend")) <= F.lit(rel_tol) * F.greatest(
        F.abs(F.col("daily_spend")), F.abs(F.col("monthly_spend"))
    )
    ok = F.coalesce(
        (F.col("daily_impressions") == F.col("monthly_impressions"))
        & (spend_ok | (F.col("daily_spend").isNull() & F.col("monthly_spend").isNull())),
        F.lit(False),
    )
    return j.select(
        F.coalesce("year", "_y").cast("int").alias("year"),
        F.coalesce("month", "_mo").cast("int").alias("month"),
        "daily_impressions",
        "monthly_impressions",
        "daily_spend",
        "monthly_spend",
        ok.alias("ok"),
    )


def spend_outliers(current_lines: DataFrame, factor: float = 5) -> DataFrame:
    """Days on which an ad's spend is further from its median on that weekday than ``factor`` median deviations.

    An ad has one amount per day, so a weekday's amounts fit one array. Amounts stay decimal: twice the median
    is the sum of the middle two, which needs no division.
    """
    daily = current_lines.where("spend IS NOT NULL").groupBy("ad_id", "date").agg(F.sum(money("spend")).cast(MONEY).alias("spend"))

    def middle_two(values: Column) -> Column:
        size = F.size(values)
        return F.get(values, F.floor((size - 1) / 2).cast("int")) + F.get(values, F.floor(size / 2).cast("int"))

    habits = daily.groupBy("ad_id", F.weekday("date").alias("weekday")).agg(F.array_sort(F.collect_list(F.struct("spend", "date"))).alias("days"))
    habits = habits.withColumn("usual", middle_two(F.col("days.spend")))
    habits = habits.withColumn("gap", middle_two(F.array_sort(F.transform("days", lambda day: F.abs(2 * day["spend"] - F.col("usual"))))))
    days = habits.select("ad_id", "usual", "gap", F.explode("days").alias("day"))
    far = 2 * F.abs(2 * F.col("day.spend") - F.col("usual")) > F.lit(Decimal(str(factor))) * F.col("gap")
    return days.where(far).select(
        "ad_id", "day.date", F.col("day.spend").cast("double").alias("spend"),
        (F.col("usual").cast("double") / 2).alias("usual_spend"), (F.col("gap").cast("double") / 4).alias("deviation"))
