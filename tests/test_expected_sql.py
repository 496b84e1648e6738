"""Every job with expected-result SQL returns the same rows as DuckDB, on the regular tables and on
the odd tables (NULLs, repeated rows and repeated keys)."""

from __future__ import annotations

import os

import pytest

from tests.compare import diff, duckdb_views
from tests.sql_cases import CASES, WRITING_CASES

SCALES = ["sf0.01", "odd"]


@pytest.fixture(scope="module")
def views(data_dir):
    return {s: duckdb_views(os.path.join(data_dir, s)) for s in SCALES}


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_expected_sql(spark, data_dir, views, name, scale):
    job, sql = CASES[name]
    root = os.path.join(data_dir, scale)
    assert diff(job(spark, root), views[scale], sql) == ""


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(WRITING_CASES))
def test_written_tables_match_expected_sql(spark, data_dir, views, out_dir, name, scale):
    job, sql = WRITING_CASES[name]
    root = os.path.join(data_dir, scale)
    assert diff(job(spark, root, out=out_dir), views[scale], sql) == ""
