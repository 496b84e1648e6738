"""Report-line versions: current version per line, merging new versions, lateness.

A report line (``line_id``) can arrive several times: resends are exact copies and restatements
are later versions with revised metrics. The version with the greatest ``extracted_at`` holds the
line's current values, and two rows with the same line_id and extracted_at are identical.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kpiflow.functions.dates import utc_date

LINE_KEY = "line_id"
VERSION = "extracted_at"


def current_versions(lines: DataFrame, key: str = LINE_KEY, version: str = VERSION) -> DataFrame:
    """Keep, per ``key``, the row with the greatest ``version``; columns unchanged.

    One hash shuffle on the line key (lines are never hot: a line has a handful of versions).
    The rank filter lets Spark drop superseded versions before the shuffle when they meet in
    the same input partition. Idempotent: applied to its own output it returns it unchanged.
    """
    w = Window.partitionBy(key).orderBy(F.col(version).desc())
    return lines.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def merge_versions(stored: DataFrame, batch: DataFrame, key: str = LINE_KEY, version: str = VERSION) -> DataFrame:
    """Upsert ``batch`` into ``stored`` by ``key``: a later version replaces, a new key inserts.

    An older or equal version changes nothing, so merging the same batch again, or the pieces
    of a batch in any order, gives the same table.
    """
    both = stored.unionByName(batch.select(*stored.columns))
    return current_versions(both, key, version)


def line_lateness(lines: DataFrame, late_after_days: int = 3) -> DataFrame:
    """One row per line: its date, first arrival, lag in days and whether it was restated."""
    per_line = lines.groupBy(LINE_KEY).agg(
        F.min("date").alias("date"),
        F.min(VERSION).alias("first_seen"),
        F.max(VERSION).alias("last_seen"),
    )
    lag = F.datediff(utc_date("first_seen"), F.col("date"))
    return per_line.select(
        LINE_KEY,
        "date",
        "first_seen",
        lag.alias("lag_days"),
        (lag > late_after_days).alias("late"),
        (F.col("last_seen") > F.col("first_seen")).alias("restated"),
    )


def late_line_report(lines: DataFrame, late_after_days: int = 3) -> DataFrame:
    """Per delivery month: lines, late lines and their share, restated lines, the largest lag."""
    per_line = line_lateness(lines, late_after_days)
    return (
        per_line.groupBy(F.year("date").alias("year"), F.month("date").alias("month"))
        .agg(
            F.count("*").alias("lines"),
            F.count_if(F.col("late")).alias("late_lines"),
            F.count_if(F.col("restated")).alias("restated_lines"),
            F.max("lag_days").cast("int").alias("max_lag_days"),
        )
        .select(
            "year",
            "month",
            "lines",
            "late_lines",
            (F.col("late_lines") / F.col("lines")).alias("late_share"),
            "restated_lines",
            "max_lag_days",
        )
    )
