"""The command-line entry runs jobs with input, output and run date."""

from __future__ import annotations

import os

import pytest

from kpiflow.__main__ import JOBS, parse, run
from kpiflow.plans import advertising as ad


def test_every_job_is_callable_with_spark_and_root():
    import inspect

    for name, job in JOBS.items():
        params = list(inspect.signature(job).parameters)
        assert params[:2] == ["spark", "root"], name


def test_report_job_writes_its_result(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.001")
    out = str(tmp_path / "platform")
    run(spark, parse(["platform_monthly_kpis", "--root", root, "--out", out]))
    got = sorted(map(tuple, spark.read.parquet(out).collect()), key=repr)
    assert got == sorted(map(tuple, ad.platform_monthly_kpis(spark, root).collect()), key=repr)


def test_publishing_job_takes_run_date_and_out(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.001")
    out = str(tmp_path / "monthly")
    df = run(spark, parse(["ad_monthly_kpis", "--root", root, "--out", out, "--run-date", "2024-02-01"]))
    assert {r[0] for r in df.select("last_updated_date").distinct().collect()} == {__import__("datetime").date(2024, 1, 31)}
    assert os.path.isdir(os.path.join(out, "year=2022"))


def test_unknown_job_is_rejected():
    with pytest.raises(SystemExit):
        parse(["no_such_job", "--root", "/x"])
