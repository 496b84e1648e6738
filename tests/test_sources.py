"""Raw tables exported as text with a header give the same results as the Parquet tables."""

from __future__ import annotations

import os

from kpiflow.plans import advertising as ad
from kpiflow.plans import insurance as ins
from kpiflow.sources import files

TABLES = ["campaigns", "ad_groups", "ads", "ad_daily_metrics", "policies"]


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_text_exports_read_like_parquet(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.001")
    text_root = str(tmp_path / "raw")
    for t in TABLES:
        files.write_csv(spark.read.parquet(os.path.join(root, f"{t}.parquet")), os.path.join(text_root, f"{t}.csv"))
    assert _rows(ad.monthly(spark, text_root)) == _rows(ad.monthly(spark, root))
    assert _rows(ins.policy_state_summary(spark, text_root)) == _rows(ins.policy_state_summary(spark, root))
    assert _rows(ad.current_lines(spark, text_root)) == _rows(ad.current_lines(spark, root))
