"""One monthly table of delivery, reach, revenue and site visits at every level of the campaign hierarchy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiflow.functions.dates import utc_date
from kpiflow.functions.numbers import money, ratio
from kpiflow.operators.joins import small_dimension
from kpiflow.plans.advertising import current_lines, publish_monthly
from kpiflow.session import output_path
from kpiflow.sources import catalog
from kpiflow.sources.tables import read_hierarchy, read_raw

SCORECARD_DDL = (
    "level string, id bigint, impressions bigint, clicks bigint, spend double, reach bigint, frequency double, revenue double, "
    "roas double, visits bigint, bounce_rate double, year int, month int"
)
COLUMNS = ["level", "id", "year", "month", "impressions", "clicks", "spend", "reach", "frequency", "revenue", "roas", "visits", "bounce_rate"]


def campaign_scorecard(spark: SparkSession, root: str, out: str | None = None, database: str = "campaign_reporting") -> DataFrame:
    """The scorecard, published by year and month, registered as ``<database>.campaign_scorecard`` and read back from there."""
    out = out or output_path(spark, root, "published", "campaign_scorecard")
    publish_monthly(scorecard(spark, root), out)
    catalog.create_database(spark, database)
    schema = spark.createDataFrame([], SCORECARD_DDL).schema
    table = catalog.register_table(spark, database, "campaign_scorecard", schema, out, partition_by=("year", "month"))
    catalog.recover_partitions(spark, table)
    return spark.table(table).select(*COLUMNS)


def scorecard(spark: SparkSession, root: str) -> DataFrame:
    """One row per level (all, campaign, ad_group, ad), id and UTC month with any input.

    Sums add up alike at every level. People don't, so they are counted anew at each. Each input is reduced to ads
    and months (and people) before its rows are repeated for the levels.
    """
    delivery = current_lines(spark, root).where("impressions > 0 AND clicks >= 0 AND spend >= 0")
    delivery = _per_ad(delivery, F.col("date"), impressions=F.sum(F.col("impressions").cast("bigint")), clicks=F.sum(F.col("clicks").cast("bigint")), spend=F.sum(money("spend")))
    bought = _per_ad(read_raw(spark, root, "ad_conversions").distinct(), utc_date("converted_at"), revenue=F.sum(money("revenue")))
    views = read_raw(spark, root, "landing_views").distinct()
    visits = views.groupBy("visit_id").agg(F.min(F.struct("entered_at", "view_id", "ad_id")).alias("opened"), F.count("*").alias("views"))
    visits = visits.select("opened.ad_id", "opened.entered_at", "views").where("ad_id IS NOT NULL")
    visits = _per_ad(visits, utc_date("entered_at"), visits=F.count("*"), bounces=F.count_if(F.col("views") == 1))
    shown = read_raw(spark, root, "ad_impressions").distinct().withColumn("known", F.col("person_id").isNotNull().cast("bigint"))
    people = _per_ad(shown, utc_date("shown_at"), "person_id", exposures=F.sum("known"))

    levels = _levels(spark, root)
    keys = ["level", "id", "year", "month"]
    reached = _at_levels(people, levels).groupBy(*keys, "person_id").agg(F.sum("exposures").alias("exposures"))
    parts = [reached.groupBy(*keys).agg(F.count("person_id").alias("reach"), F.sum("exposures").alias("exposures"))]
    parts += (_at_levels(part, levels) for part in (delivery, bought, visits))
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part.drop("ad_id"), allowMissingColumns=True)
    sums = rows.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in rows.columns if name not in keys))
    return sums.na.fill(0, ["reach", "visits"]).select(
        *keys, "impressions", "clicks", F.col("spend").cast("double").alias("spend"), "reach", ratio("exposures", "reach").alias("frequency"),
        F.col("revenue").cast("double").alias("revenue"), ratio("revenue", "spend").alias("roas"), "visits", ratio("bounces", "visits").alias("bounce_rate"))


def _per_ad(rows: DataFrame, date: F.Column, *keys: str, **sums: F.Column) -> DataFrame:
    return rows.groupBy("ad_id", F.year(date).alias("year"), F.month(date).alias("month"), *keys).agg(*(value.alias(name) for name, value in sums.items()))


def _levels(spark: SparkSession, root: str) -> DataFrame:
    """(ad_id, ad_group_id, campaign_id) of every ad."""
    ads, groups, _ = read_hierarchy(spark, root)
    return small_dimension(ads.select("ad_id", "ad_group_id").join(groups.select("ad_group_id", "campaign_id"), "ad_group_id", "left"))


def _at_levels(rows: DataFrame, levels: DataFrame) -> DataFrame:
    """Each row once per level, with its id there."""
    ids = {"all": F.lit(None).cast("bigint"), "campaign": F.col("campaign_id"), "ad_group": F.col("ad_group_id"), "ad": F.col("ad_id")}
    level = F.explode(F.array(*(F.struct(F.lit(name).alias("level"), value.alias("id")) for name, value in ids.items())))
    return rows.join(levels, "ad_id", "left").withColumn("at", level).select("at.*", *rows.columns)
