"""Multi-touch attribution: conversions credited to platforms by what would be lost without each.

People's ways to a conversion form a Markov chain over the platforms that showed them ads. Without a platform,
everyone who would move on to it is lost. The drop in conversions that follows is its effect.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kpiflow.functions.dates import MICROS_PER_DAY
from kpiflow.operators.joins import small_dimension
from kpiflow.sources.tables import read_hierarchy, read_raw

#: States beside the platforms, which are written as `=` and their name, or as an empty text for NULL.
START, WON, LOST = "start", "won", "lost"
#: People's events are ordered month by month, so that a screen that many people share is split.
PERIOD = 30 * MICROS_PER_DAY


def platform_multi_touch_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Journeys, removal effect and credited conversions per platform that people met on their way.

    A person's impressions since the last conversion lead to the next one (won) or to none (lost). Events resent by
    their source count once, those without a person are left out.
    """
    events = journey_events(spark, root).checkpoint()
    counted = moves(events).groupBy("before", "after").agg(F.count("*").alias("times"))
    # One row per pair of platforms at most, however many people there are.
    effects, won = removal_effects({(row.before, row.after): row.times for row in counted.collect()})
    total = sum(effects.values())
    rows = [(state[1:] if state else None, state, effects[state] if won else None, won * effects[state] / total if won else None) for state in effects]
    credited = spark.createDataFrame(rows, "platform string, step string, removal_effect double, credited_journeys double")
    return credited.join(journeys(events), "step").select("platform", "journeys", "removal_effect", "credited_journeys")


def journey_events(spark: SparkSession, root: str) -> DataFrame:
    """(person_id, period, at, id, step, wins): impressions with their platform as step, conversions with none.

    ``wins`` counts the person's conversions before the event within its period.
    """
    ads = small_dimension(read_hierarchy(spark, root)[0].select("ad_id", F.coalesce(F.concat(F.lit("="), "platform"), F.lit("")).alias("platform")))
    shown = read_raw(spark, root, "ad_impressions").join(ads, "ad_id", "left")
    shown = shown.select("person_id", F.unix_micros("shown_at").alias("at"), F.col("impression_id").alias("id"), F.coalesce("platform", F.lit("")).alias("step"))
    bought = read_raw(spark, root, "ad_conversions").select("person_id", F.unix_micros("converted_at").alias("at"), F.col("conversion_id").alias("id"), F.lit(None).cast("string").alias("step"))
    events = shown.union(bought).where("person_id IS NOT NULL").withColumn("period", F.floor(F.col("at") / PERIOD))
    events = events.repartition("person_id", "period").distinct()
    return events.withColumn("wins", F.count_if(F.col("step").isNull()).over(_in_order().rowsBetween(Window.unboundedPreceding, -1)))


def _in_order():
    # at one instant impressions come before the conversion
    return Window.partitionBy("person_id", "period").orderBy("at", F.col("step").isNull(), "id")


def moves(events: DataFrame) -> DataFrame:
    """(before, after) for every move between states; a period's first event follows the last one of an earlier period."""
    place = F.row_number().over(_in_order())
    near = events.select("person_id", "period", "step", place.alias("place"), F.lag("step").over(_in_order()).alias("before"), F.lead("at").over(_in_order()).isNull().alias("last"))
    edges = near.where("place = 1 OR last").groupBy("person_id", "period").agg(
        F.max(F.when(F.col("place") == 1, F.struct("step"))).alias("first"), F.max(F.when(F.col("last"), F.struct("step"))).alias("last"))
    by_period = Window.partitionBy("person_id").orderBy("period")
    edges = edges.select(F.col("first.step").alias("step"), F.lag("last.step").over(by_period).alias("before"), F.col("last.step").alias("final"), F.lead("period").over(by_period).isNull().alias("over"))
    steps = near.where("place > 1").select("before", "step").union(edges.select("before", "step"))
    steps = steps.where("before IS NOT NULL OR step IS NOT NULL").select(F.coalesce("before", F.lit(START)).alias("before"), F.coalesce("step", F.lit(WON)).alias("after"))
    return steps.union(edges.where("over AND final IS NOT NULL").select("final", F.lit(LOST)))


def journeys(events: DataFrame) -> DataFrame:
    """(step, journeys): in how many journeys each platform occurs."""
    parts = events.where("step IS NOT NULL").select("person_id", "period", "wins", "step").distinct()
    won = events.where("step IS NULL").groupBy("person_id", "period").agg(F.count("*").alias("won"))
    # A journey may go on for several periods: it's known by all conversions before it.
    periods = parts.select("person_id", "period").distinct().join(won, ["person_id", "period"], "full")
    earlier = Window.partitionBy("person_id").orderBy("period").rowsBetween(Window.unboundedPreceding, -1)
    periods = periods.withColumn("earlier", F.coalesce(F.sum("won").over(earlier), F.lit(0)))
    numbered = parts.join(periods, ["person_id", "period"]).select("person_id", (F.col("earlier") + F.col("wins")).alias("journey"), "step").distinct()
    return numbered.groupBy("step").agg(F.count("*").alias("journeys"))


def removal_effects(counts: dict[tuple[str, str], int]) -> tuple[dict[str, float], int]:
    """The share of conversions lost without each platform, and the number of conversions won."""
    states = sorted({state for move in counts for state in move} - {START, WON, LOST})
    names = [START, *states]
    place = {state: i for i, state in enumerate(names)}
    onward, won = np.zeros((len(names), len(names))), np.zeros(len(names))
    for (before, after), times in counts.items():
        if after == WON:
            won[place[before]] += times
        elif after != LOST:
            onward[place[before], place[after]] += times
    leaving = np.zeros(len(names))
    for (before, _), times in counts.items():
        leaving[place[before]] += times
    leaving = np.maximum(leaving, 1)

    def chance(removed: int | None) -> float:
        kept = onward / leaving[:, None]
        if removed is not None:
            kept[:, removed] = 0
        return float(np.linalg.solve(np.eye(len(names)) - kept, won / leaving)[0])

    if not won.sum():
        return dict.fromkeys(states, 0.0), 0
    whole = chance(None)
    return {state: 1 - chance(place[state]) / whole for state in states}, int(won.sum())
