"""Who the campaigns reach: people they share, and people who see one of them too often.

Impressions resent by their source count once. Impressions of unknown campaigns or people are left out.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kpiflow.functions.dates import MICROS_PER_DAY, utc_date
from kpiflow.functions.numbers import ratio
from kpiflow.plans.engagement import ad_campaigns
from kpiflow.sources.tables import read_raw

WEEK = 7 * MICROS_PER_DAY


def campaign_impressions(spark: SparkSession, root: str) -> DataFrame:
    """Impressions of known people with their campaign; resent rows still repeat."""
    shown = read_raw(spark, root, "ad_impressions").where("person_id IS NOT NULL")
    return shown.join(ad_campaigns(spark, root).where("campaign_id IS NOT NULL"), "ad_id")


def campaign_audience_overlap(
    spark: SparkSession, root: str, from_day: dt.date | str | None = None, to_day: dt.date | str | None = None
) -> DataFrame:
    """People that each two campaigns both reached between two UTC days (both included, open by default).

    People reached by the same set of campaigns are counted first, so that pairs are built once per set and
    not once per person. A set holds each campaign once, however often a shared screen showed it.
    """
    shown, day = campaign_impressions(spark, root), utc_date("shown_at")
    if from_day:
        shown = shown.where(day >= F.lit(str(from_day)).cast("date"))
    if to_day:
        shown = shown.where(day <= F.lit(str(to_day)).cast("date"))
    reached = shown.groupBy("person_id").agg(F.array_sort(F.collect_set("campaign_id")).alias("campaigns"))
    audiences = reached.groupBy("campaigns").agg(F.count("*").alias("people")).checkpoint()
    sizes = audiences.select(F.explode("campaigns").alias("campaign"), "people").groupBy("campaign").agg(F.sum("people").alias("reach"))
    first = audiences.select("people", "campaigns", F.posexplode("campaigns").alias("place", "campaign_a"))
    rest = F.slice("campaigns", F.col("place") + 2, F.size("campaigns"))
    both = first.select("people", "campaign_a", F.explode(rest).alias("campaign_b")).groupBy("campaign_a", "campaign_b").agg(F.sum("people").alias("people_both"))
    for side in ("a", "b"):
        both = both.join(sizes.toDF(f"campaign_{side}", f"people_{side}"), f"campaign_{side}")
    return both.select("campaign_a", "campaign_b", "people_a", "people_b", "people_both", ratio("people_both", F.least("people_a", "people_b")).alias("overlap"))


def ad_frequency_capping_report(spark: SparkSession, root: str, cap: int = 3) -> DataFrame:
    """People who saw one campaign more than ``cap`` times in less than seven days, and the exposures wasted.

    An impression is wasted when it and those in the seven days before it exceed the cap. Impressions are
    grouped by campaign, person and week, and each also enters the next week, where it only counts. So
    a screen that many people share is split over its weeks.
    """
    at = F.unix_micros("shown_at")
    shown = campaign_impressions(spark, root).select("campaign_id", "person_id", "impression_id", "shown_at", at.alias("at"), F.floor(at / WEEK).alias("own_week"))
    shown = shown.select("*", F.explode(F.array("own_week", F.col("own_week") + 1)).alias("week"))
    group = ("campaign_id", "person_id", "week")
    shown = shown.repartition(*group).distinct()
    by_time = Window.partitionBy(*group).orderBy("at")
    older = F.count("*").over(by_time.rangeBetween(Window.unboundedPreceding, -WEEK))
    counted = shown.withColumn("in_week", F.row_number().over(by_time.orderBy("at", "impression_id")) - older).where("week = own_week")
    wasted = F.col("in_week") > cap
    return counted.groupBy("campaign_id", "person_id").agg(
        F.count("*").alias("exposures"), F.count_if(wasted).alias("wasted_exposures"), F.max("in_week").cast("bigint").alias("peak_in_week"),
        F.min(F.when(wasted, F.col("shown_at"))).alias("first_wasted_at")).where("wasted_exposures > 0")
