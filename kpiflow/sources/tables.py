"""Readers for the raw tables.

Each raw table lives in ``<root>/<name>.parquet`` (a file or a folder of part files), or, for
text exports, in ``<root>/<name>.csv`` (a file or folder of files with a header row, UTF-8).
Columns are selected by the declared schema, so the scan reads only what a job projects and a
missing column fails at once.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiflow.session import join_path
from kpiflow.sources import files
from kpiflow.sources.schemas import RAW_SCHEMAS


def table_path(root: str, name: str) -> str:
    return join_path(root, f"{name}.parquet")


def csv_path(root: str, name: str) -> str:
    return join_path(root, f"{name}.csv")


def _read_any(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet table, or else the text export with a header (every column as text)."""
    try:
        return spark.read.parquet(table_path(root, name))
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
    return files.read_csv(spark, csv_path(root, name))


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema (case-insensitive column match). Text
    exports are cast to the declared types; values that do not convert become NULL."""
    schema = RAW_SCHEMAS[name]
    df = _read_any(spark, root, name)
    actual = {c.lower(): c for c in df.columns}
    missing = [f.name for f in schema.fields if f.name.lower() not in actual]
    if missing:
        raise ValueError(f"table {name} lacks columns {missing}")
    return df.select([F.col(actual[f.name.lower()]).try_cast(f.dataType).alias(f.name) for f in schema.fields])


def read_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_raw(spark, root, "ad_daily_metrics")


def read_hierarchy(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(ads, ad_groups, campaigns)."""
    return (
        read_raw(spark, root, "ads"),
        read_raw(spark, root, "ad_groups"),
        read_raw(spark, root, "campaigns"),
    )


def read_policies(spark: SparkSession, root: str) -> DataFrame:
    return read_raw(spark, root, "policies")
