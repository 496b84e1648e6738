"""Rollups kept current from the report-line feed read as a stream.

The feed delivers line versions in extraction order, with resends, restatements and lines that
arrive months late. A streaming aggregation cannot retract a superseded version, so each
micro-batch instead

1. appends its versions to a log (Parquet by delivery month, sorted by day), which rewrites nothing
   however late the lines are;
2. picks the current versions of the days it touched from the log and replaces those days in a small
   table of per-day sums. The monthly rollup re-sums its touched months from there, so a month is never
   rebuilt from its lines.

Progress (which feed files are done) lives in the stream's checkpoint. A batch replayed after a stop
appends exact copies, which count once: the restarted stream resumes without losing or double
counting lines, and the result never depends on how the feed was cut into batches.
``compact_versions`` merges the log's many small files now and then.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kpiflow.functions.numbers import MONEY, money_sum
from kpiflow.operators import hierarchy as H
from kpiflow.operators import rollup as U
from kpiflow.operators.joins import small_dimension
from kpiflow.operators.lines import current_versions
from kpiflow.plans.incremental import LINE_COLUMNS, LINES_DDL, MONTH, months_of_days, path_exists
from kpiflow.session import join_path
from kpiflow.sources import files
from kpiflow.sources.schemas import AD_DAILY_METRICS, MONTHLY_KEYS

# Lines that one task sorts, sums or writes to the log, at most about this many.
TASK_LINES = 500_000
ROLLUP_COLUMNS = [*MONTHLY_KEYS, "year", "month", "impressions", "clicks", "spend", "conversions", "completed"]
ROLLUP_DDL = ", ".join(
    [f"{c} string" for c in MONTHLY_KEYS]
    + ["impressions bigint", "clicks bigint", "spend double", "conversions bigint", "completed bigint", "year int", "month int"]
)
PLATFORM_DAILY_COLUMNS = ["platform", "date", "lines", "impressions", "clicks", "conversions", "spend"]
PLATFORM_DAILY_DDL = (
    "platform string, date date, lines bigint, impressions bigint, clicks bigint, conversions bigint, spend double, "
    "year int, month int"
)


def read_line_feed(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The report-line feed folder as a stream with the declared line schema."""
    reader = spark.readStream.schema(AD_DAILY_METRICS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _months_of(months: list[tuple[int, int]]) -> F.Column:
    return (F.year("date") * 100 + F.month("date")).isin([y * 100 + m for y, m in months])


DAY_SUMS_DDL = ", ".join(
    [f"{c} string" for c in MONTHLY_KEYS]
    + ["impressions bigint", "clicks bigint", "spend decimal(38,9)", "conversions bigint", "completed bigint", "date date"]
    + ["year int", "month int"]
)


def _tasks(lines: int, at_least: int = 1) -> int:
    return max(at_least, math.ceil(lines / TASK_LINES))


def append_versions(spark: SparkSession, batch: DataFrame, log: str) -> list:
    """Add the batch's line versions to the log; returns the delivery days they touch."""
    lines = {r["date"]: r["count"] for r in batch.groupBy("date").count().collect()}
    if lines:
        files.finish_replacement(spark, log, MONTH)  # of a compaction that was stopped
        versions = U.with_year_month(batch.select(*LINE_COLUMNS))
        files.write_parquet(versions, log, MONTH, mode="append", sort_by=["date"], tasks=_tasks(sum(lines.values())))
    return sorted(lines)


def _read_log(spark: SparkSession, log: str, months: list[tuple[int, int]]) -> DataFrame:
    stored = files.read_parquet(spark, log, f"{LINES_DDL}, year int, month int")
    return stored.where((F.col("year") * 100 + F.col("month")).isin([y * 100 + m for y, m in months]))


def _versions_on_days(spark: SparkSession, log: str, days: list) -> DataFrame:
    return _read_log(spark, log, months_of_days(days)).where(F.col("date").isin(days)).select(*LINE_COLUMNS)


def _tasks_for_days(spark: SparkSession, log: str, days: list) -> int:
    """How many tasks share the versions of ``days``: one per core, more when these would hold too many lines."""
    return _tasks(_versions_on_days(spark, log, days).count(), spark.sparkContext.defaultParallelism)


def current_on_days(spark: SparkSession, log: str, days: list, tasks: int | None = None) -> DataFrame:
    """The current version of each line delivered on ``days``. Reads only their months' folders.

    The versions are dealt by line to ``tasks`` tasks before any are sorted, by default to as many as their number
    asks for. So a task's memory follows neither the size of the log nor the session's number of shuffle partitions.
    """
    tasks = tasks or _tasks_for_days(spark, log, days)
    return current_versions(_versions_on_days(spark, log, days).repartition(tasks, "line_id"))


def compact_versions(spark: SparkSession, log: str, months: list[tuple[int, int]]) -> None:
    """Rewrite ``months`` of the log with one version per line, in few files. Run it while no stream
    appends to the log; one that was stopped is finished by the next batch."""
    files.finish_replacement(spark, log, MONTH)
    versions = current_versions(_read_log(spark, log, months))
    files.replace_partitions(versions, log, MONTH, months)


def replace_days(spark: SparkSession, fresh: DataFrame, table: str, ddl: str, days: list) -> None:
    """Replace the rows of ``days`` in a small table stored by month (``ddl`` names its columns)."""
    months = months_of_days(days)
    files.finish_replacement(spark, table, MONTH)
    if path_exists(spark, table):
        stored = files.read_parquet(spark, table, ddl).where(_months_of(months) & ~F.col("date").isin(days))
        fresh = stored.select(*fresh.columns).unionByName(fresh)
    files.replace_partitions(U.with_year_month(fresh), table, MONTH, months)


def _start(feed: DataFrame, process, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    writer = feed.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def monthly_rollup_batch(
    spark: SparkSession, batch: DataFrame, state: str, day_sums: str, sink: str, hierarchy: DataFrame
) -> None:
    """Log one micro-batch, refresh the per-day group sums of the days it touched, and
    replace the monthly rollup of the months those days belong to."""
    days = append_versions(spark, batch, state)
    if not days:
        return
    tasks = _tasks_for_days(spark, state, days)
    current = current_on_days(spark, state, days, tasks)
    valid = U.keep_valid(H.daily_table(current, hierarchy)).withColumn("date", F.col("date").cast("date"))
    # Most ads have few lines a day, so summing before the shuffle would fill memory and save little.
    dealt = valid.repartition(tasks, *MONTHLY_KEYS, "date")
    fresh = dealt.groupBy(*MONTHLY_KEYS, "date").agg(
        *[F.sum(F.col(m).cast("bigint")).alias(m) for m in ("impressions", "clicks")],
        F.sum(F.col("spend").try_cast(MONEY)).alias("spend"),
        *[F.sum(F.col(m).cast("bigint")).alias(m) for m in ("conversions", "completed")],
    )
    replace_days(spark, fresh, day_sums, DAY_SUMS_DDL, days)
    months = months_of_days(days)
    merged = files.read_parquet(spark, day_sums, DAY_SUMS_DDL).where(_months_of(months))
    rollup = merged.groupBy(*MONTHLY_KEYS, "year", "month").agg(
        *[F.sum(m).alias(m) for m in ("impressions", "clicks")],
        F.sum("spend").cast("double").alias("spend"),
        *[F.sum(m).alias(m) for m in ("conversions", "completed")],
    )
    files.replace_partitions(rollup.select(*ROLLUP_COLUMNS), sink, MONTH, months)


def start_monthly_rollup(
    spark: SparkSession,
    feed: DataFrame,
    ads: DataFrame,
    ad_groups: DataFrame,
    campaigns: DataFrame,
    out: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start keeping ``<out>/sink`` equal to the monthly rollup of every line seen so far.

    ``out`` holds the sink, the log of line versions, the per-day sums and the stream checkpoint. The default
    trigger processes what is available and stops; pass e.g. ``{"processingTime": "5 minutes"}``
    to keep running.
    """
    state, sink = join_path(out, "state", "versions"), join_path(out, "sink")
    day_sums = join_path(out, "state", "day_sums")

    def process(batch: DataFrame, epoch_id: int) -> None:
        # measured per batch, as the dimension may outgrow a broadcast while the stream runs
        hierarchy = small_dimension(H.hierarchy_dim(ads, ad_groups, campaigns))
        monthly_rollup_batch(spark, batch, state, day_sums, sink, hierarchy)

    return _start(feed, process, join_path(out, "checkpoint"), trigger)


def read_monthly_rollup(spark: SparkSession, out: str) -> DataFrame:
    return files.read_parquet(spark, join_path(out, "sink"), ROLLUP_DDL).select(*ROLLUP_COLUMNS)


def platform_daily_batch(spark: SparkSession, batch: DataFrame, state: str, sink: str) -> None:
    """Log one micro-batch and replace the per-platform totals of the days it touched."""
    days = append_versions(spark, batch, state)
    if not days:
        return
    daily = current_on_days(spark, state, days).groupBy("platform", "date").agg(
        F.count("*").alias("lines"),
        F.sum(F.col("impressions").cast("bigint")).alias("impressions"),
        F.sum(F.col("clicks").cast("bigint")).alias("clicks"),
        F.sum(F.col("conversions").cast("bigint")).alias("conversions"),
        money_sum("spend").alias("spend"),
    )
    replace_days(spark, daily, sink, PLATFORM_DAILY_DDL, days)


def start_platform_daily(spark: SparkSession, feed: DataFrame, out: str, trigger: dict | None = None) -> StreamingQuery:
    """Start keeping ``<out>/sink`` equal to per-platform daily delivery and spend over the
    current version of every line seen so far (no validity filter)."""
    state, sink = join_path(out, "state", "versions"), join_path(out, "sink")

    def process(batch: DataFrame, epoch_id: int) -> None:
        platform_daily_batch(spark, batch, state, sink)

    return _start(feed, process, join_path(out, "checkpoint"), trigger)


def read_platform_daily(spark: SparkSession, out: str) -> DataFrame:
    return files.read_parquet(spark, join_path(out, "sink"), PLATFORM_DAILY_DDL).select(*PLATFORM_DAILY_COLUMNS)
