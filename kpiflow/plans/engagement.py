"""People reached, conversions credited and visits won by the ads, from the event logs.

Events resent by their source count once. Campaigns come from the hierarchy of ads and ad groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kpiflow.functions.numbers import money_sum, ratio
from kpiflow.operators.joins import small_dimension
from kpiflow.plans.advertising import current_lines
from kpiflow.sources.tables import read_hierarchy, read_raw


def ad_campaigns(spark: SparkSession, root: str) -> DataFrame:
    """(ad_id, campaign_id) of every ad whose group is known."""
    ads, groups, _ = read_hierarchy(spark, root)
    return small_dimension(ads.join(groups.select("ad_group_id", "campaign_id"), "ad_group_id").select("ad_id", "campaign_id"))


def ad_reach_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Unique people reached and exposures per person, per campaign and month.

    Exposures without a recognised person count in ``exposures`` only. Unknown ads form the NULL campaign.
    """
    shown = read_raw(spark, root, "ad_impressions").dropDuplicates(["impression_id"]).join(ad_campaigns(spark, root), "ad_id", "left")
    keys = ["campaign_id", F.year("shown_at").alias("year"), F.month("shown_at").alias("month")]
    people = shown.groupBy(*keys, "person_id").agg(F.count("*").alias("times"))
    reached = people.groupBy("campaign_id", "year", "month").agg(
        F.sum("times").alias("exposures"), F.count("person_id").alias("reach"), F.sum(F.when(F.col("person_id").isNotNull(), F.col("times"))).alias("_known"))
    return reached.withColumn("frequency", ratio("_known", "reach")).drop("_known")


def ad_return_on_ad_spend(spark: SparkSession, root: str) -> DataFrame:
    """Revenue of the conversions that the platform credits to a campaign's ads per unit of spend, per month."""
    campaigns = ad_campaigns(spark, root)

    def monthly(events: DataFrame, date: str, value: str) -> DataFrame:
        keys = ["campaign_id", F.year(date).alias("year"), F.month(date).alias("month")]
        return events.join(campaigns, "ad_id", "left").groupBy(*keys).agg(money_sum(value).alias(value))

    spend = monthly(current_lines(spark, root), "date", "spend").withColumn("revenue", F.lit(None).cast("double"))
    earned = monthly(read_raw(spark, root, "ad_conversions").dropDuplicates(["conversion_id"]), "converted_at", "revenue").withColumn("spend", F.lit(None).cast("double"))
    both = spend.unionByName(earned).groupBy("campaign_id", "year", "month").agg(F.sum("spend").alias("spend"), F.sum("revenue").alias("revenue"))
    return both.withColumn("roas", ratio("revenue", "spend"))


def landing_page_engagement(spark: SparkSession, root: str) -> DataFrame:
    """Visits from ads per landing page: bounce rate, pages per visit and mean seconds on the landing page.

    Redirects, which last no time, are not pages seen. Pages are compared in lower case without a closing
    slash. A visit bounces if it saw one page at most; times that end before they begin don't count.
    """
    views = read_raw(spark, root, "landing_views").dropDuplicates(["view_id"])
    page = F.regexp_replace(F.lower("page"), "(?<=.)/$", "")
    seen = F.coalesce(F.col("left_at") != F.col("entered_at"), F.lit(True))
    seconds = F.when(F.col("left_at") >= F.col("entered_at"), (F.unix_micros("left_at") - F.unix_micros("entered_at")) / 1e6)
    visits = views.groupBy("visit_id").agg(
        F.max("ad_id").alias("ad_id"), F.count_if(seen).alias("pages"),
        F.min(F.when(seen, F.struct("entered_at", "view_id", page.alias("page"), seconds.alias("seconds")))).alias("landing"))
    return visits.where("ad_id IS NOT NULL").groupBy(F.col("landing.page").alias("page")).agg(
        F.count("*").alias("visits"), F.avg((F.col("pages") <= 1).cast("double")).alias("bounce_rate"),
        F.avg("pages").alias("pages_per_visit"), F.avg("landing.seconds").alias("seconds_on_page"))


def ad_last_touch_attribution(spark: SparkSession, root: str, lookback_days: int = 7) -> DataFrame:
    """Each conversion with the last impression its buyer saw within the lookback, beside the ad the platform claims.

    People and periods of one lookback form the groups, and an impression also enters the period after its
    own. So a group stays small even for a screen that many people share.
    """
    span = lookback_days * 86_400_000_000
    shown = read_raw(spark, root, "ad_impressions").dropDuplicates(["impression_id"]).where("person_id IS NOT NULL")
    bought = read_raw(spark, root, "ad_conversions").dropDuplicates(["conversion_id"])
    at = F.unix_micros("shown_at")
    touches = shown.select(
        "person_id", at.alias("_at"), F.struct(at.alias("at"), "impression_id", "ad_id", "shown_at").alias("_touch"),
        F.explode(F.array(F.floor(at / span), F.floor(at / span) + 1)).alias("_period"))
    at = F.unix_micros("converted_at")
    buyers = bought.withColumns({"_at": at, "_period": F.floor(at / span)})
    known = buyers.where("person_id IS NOT NULL").unionByName(touches, allowMissingColumns=True)
    # at one instant impressions come first, the greatest id last
    order = Window.partitionBy("person_id", "_period").orderBy("_at", F.col("conversion_id").isNotNull(), "_touch.impression_id")
    last = F.last("_touch", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0))
    credited = known.withColumn("_touch", last).where("conversion_id IS NOT NULL").unionByName(buyers.where("person_id IS NULL"), allowMissingColumns=True)
    touch = F.when(F.col("_touch.at") >= F.col("_at") - span, F.col("_touch"))
    found = credited.select(
        "conversion_id", "converted_at", "revenue", F.col("ad_id").alias("claimed_ad_id"), touch["impression_id"].alias("credited_impression_id"),
        touch["ad_id"].alias("credited_ad_id"), touch["shown_at"].alias("credited_at"))
    campaigns = ad_campaigns(spark, root)
    for role in ("claimed", "credited"):
        found = found.join(campaigns.toDF(f"{role}_ad_id", f"{role}_campaign_id"), f"{role}_ad_id", "left")
    return found.select("conversion_id", "converted_at", "revenue", "claimed_ad_id", "claimed_campaign_id", "credited_impression_id", "credited_ad_id", "credited_at", "credited_campaign_id")
