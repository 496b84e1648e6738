"""Incremental maintenance: merge new line versions into the stored current-lines table, and
refresh the published monthly KPI table with new and late lines.

Both jobs rewrite only the partitions they touch (dynamic partition overwrite) and are
idempotent: running the same batch again, or restarting after a stop, recomputes the same
partitions with the same content. A line's delivery date never changes between its versions,
so a batch touches exactly the delivery days of its lines: the current-lines table is
partitioned by delivery day, and a batch of fresh lines rewrites a day or two of it, not the
whole history.

Spark's file commit replaces partitions one by one, so the new partitions are first written beside
the table (``files.replace_partitions``) and a run after a stop puts them in place again. Readers may see
some partitions replaced before others. Everything is plain Parquet on any shared file system.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kpiflow.functions.dates import month_index
from kpiflow.operators import hierarchy as H
from kpiflow.operators import rollup as U
from kpiflow.operators.joins import join_null_safe, small_dimension
from kpiflow.operators.lines import current_versions, merge_versions
from kpiflow.plans.advertising import read_monthly
from kpiflow.session import join_path
from kpiflow.sources import files
from kpiflow.sources.files import path_exists
from kpiflow.sources.schemas import AD_DAILY_METRICS, MONTHLY_KEYS, SEGMENT_KEYS, SEGMENT_ORDER, ddl

MONTH = ["year", "month"]
ROW_KEYS = [*MONTHLY_KEYS, *MONTH]
SUM_COLUMNS = ["impressions", "clicks", "spend", "conversions", "completed"]
LINE_COLUMNS = [f.name for f in AD_DAILY_METRICS.fields]
# The current-lines table is partitioned by delivery day; the partition column is the line's date.
LINES_DDL = ddl(AD_DAILY_METRICS)
# The table is large and rewritten by the day, so it is stored smaller than published tables.
LINES_CODEC = "zstd"


def touched_months(rows: DataFrame) -> list[tuple[int, int]]:
    """The (year, month) delivery months of ``rows``."""
    return _months(rows.select(F.year("date").alias("year"), F.month("date").alias("month")))


def _months(*parts: DataFrame) -> list[tuple[int, int]]:
    """The distinct months in the columns year and month of all ``parts`` - at most one per calendar month."""
    months = reduce(DataFrame.union, [rows.select(*MONTH).distinct() for rows in parts]).distinct()
    return sorted((r.year, r.month) for r in months.collect())


def touched_days(rows: DataFrame) -> list:
    """The delivery days of ``rows`` - at most one per calendar day of the feed's history."""
    return sorted(r.date for r in rows.select("date").distinct().collect())


def months_of_days(days: list) -> list[tuple[int, int]]:
    return sorted({(d.year, d.month) for d in days})


def _in_months(months: list[tuple[int, int]]) -> F.Column:
    keys = [y * 100 + m for y, m in months]
    return (F.col("year") * 100 + F.col("month")).isin(keys) if keys else F.lit(False)


# ---------------------------------------------------------------- current-lines table


def upsert_current_lines(spark: SparkSession, batch: DataFrame, table: str) -> list:
    """Merge ``batch`` into the current-lines table stored at ``table`` (Parquet partitioned
    by delivery day), keyed by line_id: a later version replaces the stored one, a new line is
    inserted, an older or equal version changes nothing.

    Only days with a new or later version are rewritten. They are noted beside the table first, where
    they stay until a refresh has used them. A stop while they are replaced loses nothing: the next call
    finishes the replacement first. Returns the days rewritten.
    """
    days = touched_days(batch)
    if not days:
        return []
    files.finish_replacement(spark, table, ("date",), LINES_CODEC)
    if path_exists(spark, table):
        # Which days change is told by keys and versions alone, so whole lines are shuffled only once, to merge them.
        stored = read_current_lines(spark, table)
        known = stored.where(F.col("date").isin(days)).select("line_id", F.col("extracted_at").alias("_known"))
        latest = current_versions(batch.select("line_id", "extracted_at", "date"))
        if not (days := touched_days(latest.join(known, "line_id", "left").where("_known IS NULL OR extracted_at > _known"))):
            return []
        merged = merge_versions(stored.where(F.col("date").isin(days)), batch.where(F.col("date").isin(days)))
    else:
        merged = current_versions(batch).select(*LINE_COLUMNS)
    noted = spark.createDataFrame([(day,) for day in days], "date date")
    files.write_parquet(noted, _changes_path(table), mode="append")
    files.replace_partitions(merged, table, ("date",), [(d,) for d in days], LINES_CODEC)
    return days


def _changes_path(table: str) -> str:
    return f"{table.rstrip('/')}_changed_days"


def changed_days(spark: SparkSession, table: str) -> list:
    """The days that upserts have rewritten since the last refresh."""
    path = _changes_path(table)
    return touched_days(files.read_parquet(spark, path, "date date")) if path_exists(spark, path) else []


def clear_changed_days(spark: SparkSession, table: str) -> None:
    """Forget the days noted so far, once the published table holds them (also after a full build)."""
    files.write_parquet(spark.createDataFrame([], "date date"), _changes_path(table))


def read_current_lines(spark: SparkSession, table: str) -> DataFrame:
    return files.read_parquet(spark, table, LINES_DDL).select(*LINE_COLUMNS)


# ---------------------------------------------------------------- monthly KPI table


def _state_path(published: str) -> str:
    return join_path(published + "_state")


def read_extraction_point(spark: SparkSession, published: str):
    """The latest ``extracted_at`` already reflected in the published table, or None."""
    path = _state_path(published)
    if not path_exists(spark, path):
        return None
    row = spark.read.parquet(path).agg(F.max("extracted_at")).first()
    return row[0]


def _record_extraction_point(spark: SparkSession, lines: DataFrame, published: str) -> None:
    point = lines.agg(F.max("extracted_at").alias("extracted_at"))
    point.write.mode("overwrite").parquet(_state_path(published))


def publish_monthly_kpis(
    spark: SparkSession,
    lines: DataFrame,
    ads: DataFrame,
    ad_groups: DataFrame,
    campaigns: DataFrame,
    published: str,
    run_date: dt.date | str,
) -> None:
    """Full build: monthly KPIs over every line, written by year and month, and the
    extraction point reached recorded beside the table."""
    hierarchy = small_dimension(H.hierarchy_dim(ads, ad_groups, campaigns))
    daily = H.daily_table(current_versions(lines), hierarchy)
    files.write_parquet(U.monthly_kpis(daily, run_date), published, MONTH, dynamic=False)
    _record_extraction_point(spark, lines, published)


def refresh_monthly_kpis(
    spark: SparkSession,
    lines: DataFrame,
    ads: DataFrame,
    ad_groups: DataFrame,
    campaigns: DataFrame,
    published: str,
    run_date: dt.date | str,
) -> list[tuple[int, int]]:
    """Bring the published monthly table up to date with ``lines`` (the whole feed).

    1. new versions are the lines extracted at or after the recorded extraction point (others may
       share its instant); their delivery months are the touched months;
    2. the touched months are re-aggregated from the feed's lines of those months only, as a line
       keeps its date; the other months' sums come from the published table;
    3. ratio and rolling KPIs are recomputed for rows whose sums changed and for the two rows behind
       them in the same segment, whose frames hold them;
    4. only months whose rows differ from the published ones are rewritten (a month left
       without rows is emptied);
    5. the new extraction point is recorded last, so a stop before it replays the same work.

    Returns the months rewritten.
    """
    point = read_extraction_point(spark, published)
    fresh = lines if point is None else lines.where(F.col("extracted_at") >= F.lit(point))
    months = touched_months(fresh)
    if not months:
        return []
    hierarchy = small_dimension(H.hierarchy_dim(ads, ad_groups, campaigns))
    current_in_months = current_versions(lines.where(_date_in_months(months)))
    recomputed = U.monthly_rollup(H.daily_table(current_in_months, hierarchy))

    changed = _republish_months(spark, recomputed, months, published, run_date)
    _record_extraction_point(spark, lines, published)
    return changed


def refresh_monthly_from_lines_table(
    spark: SparkSession,
    lines_table: str,
    ads: DataFrame,
    ad_groups: DataFrame,
    campaigns: DataFrame,
    published: str,
    run_date: dt.date | str,
) -> list[tuple[int, int]]:
    """Refresh the published monthly table after upserts into the current-lines table at ``lines_table``.

    The table already holds one current version per line, partitioned by delivery day, so the
    touched months are read from their day partitions only: no scan or shuffle of the raw
    feed. The noted days are cleared last, so that a stopped refresh starts over. Returns the months
    rewritten.
    """
    months = months_of_days(changed_days(spark, lines_table))
    if not months:
        return []
    hierarchy = small_dimension(H.hierarchy_dim(ads, ad_groups, campaigns))
    in_months = read_current_lines(spark, lines_table).where(_date_in_months(months))
    recomputed = U.monthly_rollup(H.daily_table(in_months, hierarchy))
    changed = _republish_months(spark, recomputed, months, published, run_date)
    clear_changed_days(spark, lines_table)
    return changed


def _republish_months(
    spark: SparkSession, recomputed: DataFrame, months: list[tuple[int, int]], published: str, run_date: dt.date | str
) -> list[tuple[int, int]]:
    """Bring the published table in line with the recomputed sums of ``months``; return the months rewritten.

    Ratio and rolling KPIs are computed again only where sums differ from the published ones, and for the rows
    behind them whose frames reach back that far. All other rows are copied, and only within months that
    change. Each row states the run's date, so the first refresh of another date copies every month.
    """
    files.finish_replacement(spark, published, MONTH)
    current = read_published(spark, published)
    sums = current.select(*ROW_KEYS, *SUM_COLUMNS)
    now, before = recomputed.select(*sums.columns).checkpoint(), sums.where(_in_months(months))
    differing = now.exceptAll(before).unionByName(before.exceptAll(now)).select(*ROW_KEYS).distinct().checkpoint()

    frames = rows_in_reach(sums.where(~_in_months(months)).unionByName(now), differing)
    kpis = U.finish_monthly_kpis(frames.drop("context"), run_date)
    fresh = join_null_safe(kpis, frames.where("context").select(*ROW_KEYS), ROW_KEYS, "left_anti").checkpoint()

    old = join_null_safe(current.where(_in_months(_months(fresh))), fresh.select(*ROW_KEYS), ROW_KEYS, "left_semi")
    outdated = current.where(~F.col("last_updated_date").eqNullSafe(U.freshness_date(run_date)))
    changed = _months(differing, fresh.exceptAll(old), outdated)
    if changed:
        replaced = differing.union(fresh.select(*ROW_KEYS)).distinct()
        kept = join_null_safe(current.where(_in_months(changed)), replaced, ROW_KEYS, "left_anti")
        kept = kept.withColumn("last_updated_date", U.freshness_date(run_date))
        files.replace_partitions(kept.unionByName(fresh.where(_in_months(changed))), published, MONTH, changed)
    return changed


def rows_in_reach(rollup: DataFrame, differing: DataFrame) -> DataFrame:
    """The rows of ``rollup`` needed to renew the rolling KPIs after the rows ``differing`` came, changed or went.

    Per segment these are the months from the first to the last difference, the rows next behind them, whose
    frames reach back into them, and the rows next before them, marked ``context``, which only fill frames.
    """
    index = month_index("year", "month")
    spans = differing.groupBy(*SEGMENT_KEYS).agg(F.min(index).alias("first"), F.max(index).alias("last"))
    rows = join_null_safe(rollup, small_dimension(spans), SEGMENT_KEYS)
    side = F.when(index < F.col("first"), -1).when(index > F.col("last"), 1).otherwise(0)
    rows = rows.withColumn("side", side).drop("first", "last")
    segment = Window.partitionBy(*SEGMENT_KEYS)
    nearest = {-1: segment.orderBy(*[F.col(c).desc_nulls_last() for c in SEGMENT_ORDER]), 1: segment.orderBy(*[F.col(c).asc_nulls_first() for c in SEGMENT_ORDER])}
    found = rows.where("side = 0")
    for at, window in nearest.items():
        # Each task passes on only its own nearest rows, so that a large segment isn't gathered in one.
        ranked = rows.where(F.col("side") == at).withColumn("nth", F.row_number().over(window))
        found = found.unionByName(ranked.where(F.col("nth") <= U.PRECEDING_ROWS).drop("nth"))
    return found.withColumn("context", F.col("side") == -1).drop("side").checkpoint()


def _date_in_months(months: list[tuple[int, int]]) -> F.Column:
    keys = [y * 100 + m for y, m in months]
    return (F.year("date") * 100 + F.month("date")).isin(keys)


def read_published(spark: SparkSession, published: str) -> DataFrame:
    return read_monthly(spark, published)
