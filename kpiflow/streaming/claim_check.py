"""Checks the ads that the platform credits with conversions, while both logs arrive.

Each micro-batch adds its events to a log of their own, stored by month and sorted by day. Then it checks the
conversions of the days it touched anew: those of its own conversions, and those on which its impressions
may still count. So it doesn't matter which log runs ahead, how the events are cut into batches, or
whether a batch is replayed after a stop.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kpiflow.functions.dates import MICROS_PER_DAY, utc_date
from kpiflow.operators.rollup import with_year_month
from kpiflow.plans.incremental import MONTH, months_of_days, path_exists, touched_days
from kpiflow.session import join_path
from kpiflow.sources import files
from kpiflow.sources.schemas import AD_CONVERSIONS, AD_IMPRESSIONS
from kpiflow.streaming.line_feed import replace_days

VERDICT_COLUMNS = ["conversion_id", "claimed_ad_id", "converted_at", "revenue", "exposures", "last_seen_at", "verdict"]
VERDICTS_DDL = (
    "conversion_id bigint, claimed_ad_id bigint, converted_at timestamp, revenue double, exposures bigint, last_seen_at timestamp, "
    "verdict string, date date, year int, month int"
)
EVENTS_DDL = "id bigint, ad_id bigint, person_id bigint, at timestamp, revenue double, shown boolean"


def check_claims(conversions: DataFrame, impressions: DataFrame, lookback_days: int = 7) -> DataFrame:
    """Each conversion with the impressions of the claimed ad to its buyer within the lookback, and a verdict.

    Impressions are counted per ad, person and period of one lookback, and each also enters the next
    period. Running counts give the number in any span without pairing events.
    """
    span = lookback_days * MICROS_PER_DAY
    bought = conversions.select("conversion_id", "ad_id", "person_id", "converted_at", "revenue", F.unix_micros("converted_at").alias("_at"))
    period = F.floor(F.col("_at") / span)
    shown = impressions.select("impression_id", "ad_id", "person_id", "shown_at", F.unix_micros("shown_at").alias("_at"))
    shown = shown.where("person_id IS NOT NULL").select("*", F.explode(F.array(period, period + 1)).alias("_period"))
    group = ("person_id", "ad_id", "_period")
    both = bought.withColumn("_period", period).unionByName(shown, allowMissingColumns=True).repartition(*group).distinct()
    by_time = Window.partitionBy(*group).orderBy("_at")
    until, before = by_time.rangeBetween(Window.unboundedPreceding, 0), by_time.rangeBetween(Window.unboundedPreceding, -span - 1)
    matched = F.col("ad_id").isNotNull() & F.col("person_id").isNotNull()
    seen = both.withColumns({
        "exposures": F.when(matched, F.count("impression_id").over(until) - F.count("impression_id").over(before)).otherwise(0),
        "last_seen_at": F.max("shown_at").over(until)}).where("conversion_id IS NOT NULL")
    verdict = F.when(F.col("ad_id").isNull(), "no_claim").when(F.col("person_id").isNull(), "unknown_person").when(F.col("exposures") > 0, "seen").otherwise("not_seen")
    return seen.select(
        "conversion_id", F.col("ad_id").alias("claimed_ad_id"), "converted_at", "revenue", "exposures",
        F.when(F.col("exposures") > 0, F.col("last_seen_at")).alias("last_seen_at"), verdict.alias("verdict"))


def read_event_feed(spark: SparkSession, conversions: str, impressions: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Both log folders as one stream of events."""

    def read(path: str, schema, columns: list[str]) -> DataFrame:
        reader = spark.readStream.schema(schema)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.parquet(path).selectExpr(*columns)

    bought = read(conversions, AD_CONVERSIONS, ["conversion_id AS id", "ad_id", "person_id", "converted_at AS at", "revenue", "false AS shown"])
    return bought.union(read(impressions, AD_IMPRESSIONS, ["impression_id AS id", "ad_id", "person_id", "shown_at AS at", "CAST(NULL AS double) AS revenue", "true AS shown"]))


def claim_batch(spark: SparkSession, batch: DataFrame, log: str, sink: str, lookback_days: int) -> None:
    """Log one micro-batch of events and renew the verdicts that it may change."""
    events = batch.withColumn("date", utc_date("at")).persist()
    bought, shown = (set(touched_days(events.where(kind))) for kind in ("NOT shown", "shown"))
    if bought or shown:
        files.write_parquet(with_year_month(events), log, (*MONTH, "shown"), mode="append", sort_by=["date"])
        reached = {day + dt.timedelta(days=later) for day in shown for later in range(lookback_days + 1)}
        stored = files.read_parquet(spark, log, f"{EVENTS_DDL}, date date, year int, month int")
        days = bought | set(touched_days(_on_days(stored.where("NOT shown"), reached))) if reached else bought
        if days:
            conversions = _on_days(stored.where("NOT shown"), days)
            impressions = _on_days(stored.where("shown"), {day - dt.timedelta(days=ago) for day in days for ago in range(lookback_days + 1)})
            found = check_claims(
                conversions.selectExpr("id AS conversion_id", "ad_id", "person_id", "at AS converted_at", "revenue"),
                impressions.selectExpr("id AS impression_id", "ad_id", "person_id", "at AS shown_at"), lookback_days)
            replace_days(spark, found.withColumn("date", utc_date("converted_at")), sink, VERDICTS_DDL, sorted(days))
    events.unpersist()


def _on_days(events: DataFrame, days: set) -> DataFrame:
    """Events on these days; other months' folders aren't read."""
    months = [year * 100 + month for year, month in months_of_days(list(days))]
    return events.where((F.col("year") * 100 + F.col("month")).isin(months) & F.col("date").isin(list(days)))


def start_claim_check(spark: SparkSession, feed: DataFrame, out: str, lookback_days: int = 7, trigger: dict | None = None) -> StreamingQuery:
    """Start keeping ``<out>/sink`` equal to the verdicts on all conversions seen so far.

    The default trigger processes what is available and stops.
    """
    log, sink = join_path(out, "state", "events"), join_path(out, "sink")

    def process(batch: DataFrame, epoch_id: int) -> None:
        claim_batch(spark, batch, log, sink, lookback_days)

    writer = feed.writeStream.foreachBatch(process).option("checkpointLocation", join_path(out, "checkpoint"))
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_verdicts(spark: SparkSession, out: str) -> DataFrame:
    """The verdicts so far; none before the first conversion."""
    path = join_path(out, "sink")
    if not path_exists(spark, path):
        return spark.createDataFrame([], VERDICTS_DDL).select(*VERDICT_COLUMNS)
    return files.read_parquet(spark, path, VERDICTS_DDL).select(*VERDICT_COLUMNS)
