"""Multi-touch attribution and delivery drift against plain versions, on made-up rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest
from kpiflow.plans.attribution import platform_multi_touch_attribution
from kpiflow.sources.schemas import AD_CONVERSIONS, AD_GROUPS, AD_IMPRESSIONS, ADS, CAMPAIGNS


def write(spark, root: str, shown: list, bought: list) -> None:
    ads = [(1, 5, "Ad-1-Video", "Facebook"), (2, 5, "Ad-2-Video", "start"), (3, 5, "Ad-3-Video", None), (4, 5, "Ad-4-Video", "Messenger")]
    tables = {"ads": (ads, ADS), "ad_groups": ([(5, 3, "G")], AD_GROUPS), "campaigns": ([(3, "C")], CAMPAIGNS),
              "ad_impressions": (shown, AD_IMPRESSIONS), "ad_conversions": (bought, AD_CONVERSIONS)}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")


def plain_attribution(shown: list, bought: list) -> dict:
    """Journeys person by person; chances by following the chain until nobody is left on the way."""
    platform = {1: "Facebook", 2: "start", 4: "Messenger"}
    events = defaultdict(list)
    for i, ad, person, at in {*shown}:
        events[person].append((at, 0, i, platform.get(ad)))
    for i, _, person, at, _ in {*bought}:
        events[person].append((at, 1, i, None))
    events.pop(None, None)
    journeys = []
    for found in events.values():
        steps = []
        for _, wins, _, step in sorted(found, key=lambda event: event[:3]):
            if wins and steps:
                journeys.append((steps, True))
            steps = [] if wins else [*steps, step]
        if steps:
            journeys.append((steps, False))
    moves = defaultdict(Counter)
    for steps, won in journeys:
        for before, after in zip([("start",), *steps], [*steps, ("won",) if won else ("lost",)]):
            moves[before][after] += 1

    def chance(removed=("none",)) -> float:
        here, won = {("start",): 1.0}, 0.0
        for _ in range(3000):
            onward = defaultdict(float)
            for state, share in here.items():
                for after, times in moves[state].items():
                    onward[after] += share * times / moves[state].total()
            won += onward.pop(("won",), 0.0)
            onward.pop(("lost",), None)
            onward.pop(removed, None)
            here = onward
        return won

    wins = sum(won for _, won in journeys)
    effects = {step: 1 - chance(step) / chance() if wins else None for steps, _ in journeys for step in steps}
    total = sum(effects.values()) if wins else 1
    return {step: (sum(step in steps for steps, _ in journeys), effect, wins * effect / total if wins else None) for step, effect in effects.items()}


@pytest.mark.parametrize("conversions", [60, 0])
def test_attribution_equals_plain_chain(spark, out_dir, conversions):
    rng = random.Random(7)

    def moment() -> dt.datetime:
        return dt.datetime(2023, 1, 1) + dt.timedelta(days=rng.randrange(200), hours=rng.choice([0, 12]))

    shown = [(i, rng.randint(1, 5), rng.choice([None, *range(25)]), moment()) for i in range(400)]
    bought = [(i, 1, rng.choice([None, *range(30)]), moment(), 1.0) for i in range(conversions)]
    write(spark, out_dir, shown + shown[:5], bought + bought[:5])
    found = {row.platform: tuple(row)[1:] for row in platform_multi_touch_attribution(spark, out_dir).collect()}
    expected = plain_attribution(shown, bought)
    assert found.keys() == expected.keys()
    for platform, values in expected.items():
        assert found[platform] == pytest.approx(values) if conversions else found[platform] == values
