"""The response propensity model beats a constant score on held-out records and scores every
record with a probability."""

from __future__ import annotations

import os

from kpiflow.operators import propensity
from kpiflow.plans import insurance as ins
from kpiflow.sources.tables import read_policies


def test_held_out_auc_beats_constant(spark, data_dir):
    auc, const = propensity.held_out_auc(read_policies(spark, os.path.join(data_dir, "sf0.01")))
    assert const == 0.5
    assert auc > 0.54


def test_every_record_is_scored(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    scored = ins.offer_response_propensity(spark, root)
    assert scored.count() == read_policies(spark, root).count()
    stats = scored.selectExpr("min(propensity)", "max(propensity)", "count(propensity)").first()
    assert 0.0 <= stats[0] <= stats[1] <= 1.0 and stats[2] == scored.count()
