"""The advertising flow on text exports; the rows are made up."""

from __future__ import annotations

import datetime as dt

import pytest
from kpiflow.sources import files


def test_text_tables_keep_null_apart_from_every_text(spark, out_dir):
    values = [None, "", "\\N", "\\\\N", "007", "1e3", "2024-01-05", " ", '""', '"', "a\r\nb", "NULL", "\ufffe"]
    rows = [(i, value, value) for i, value in enumerate(values)]
    files.write_csv(spark.createDataFrame(rows, "id int, a string, b string"), f"{out_dir}/t")
    assert sorted(map(tuple, files.read_csv(spark, f"{out_dir}/t", "id int, a string, b string").collect())) == rows
    assert sorted(map(tuple, files.read_csv(spark, f"{out_dir}/t", infer=True, text=["A", "b"]).collect())) == rows
    with pytest.raises(ValueError, match="two columns"):
        files.write_csv(spark.range(1), f"{out_dir}/one")


def test_large_parts_are_cut_into_files(spark, out_dir):
    rows = 500_000
    files.write_csv(spark.range(0, rows, 1, 1).selectExpr("id", "id AS other"), f"{out_dir}/t")
    found = files.read_csv(spark, f"{out_dir}/t", "id bigint, other bigint")
    assert len(found.inputFiles()) == 3 and found.selectExpr("count(*)", "sum(id)").first()[:] == (rows, rows * (rows - 1) // 2)
