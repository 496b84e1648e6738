"""Exploratory profiles of the raw tables: missing values, summary statistics, value
frequencies, top values, cardinalities and a preview."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kpiflow.operators import profile as Q
from kpiflow.sources.schemas import METRIC_COLUMNS
from kpiflow.sources.tables import read_lines, read_policies

# The fourteen category columns of the policy file.
POLICY_CATEGORY_COLUMNS = [
    "state",
    "response",
    "coverage",
    "education",
    "employment_status",
    "gender",
    "location_code",
    "marital_status",
    "policy_type",
    "policy",
    "renew_offer_type",
    "sales_channel",
    "vehicle_class",
    "vehicle_size",
]


def ad_metrics_null_counts(spark: SparkSession, root: str) -> DataFrame:
    """Missing values per column of the raw line table."""
    return Q.null_counts(read_lines(spark, root))


def ad_metrics_summary_stats(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, stddev, extremes and approximate quartiles per delivery metric."""
    return Q.numeric_summary(read_lines(spark, root), METRIC_COLUMNS)


def ad_metrics_distinct_counts(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct values per column of the raw line table."""
    return Q.approx_distinct_counts(read_lines(spark, root))


def policy_null_counts(spark: SparkSession, root: str) -> DataFrame:
    """Missing values per column of the policy file."""
    return Q.null_counts(read_policies(spark, root))


def policy_summary_stats(spark: SparkSession, root: str) -> DataFrame:
    """Summary statistics per column of the all-text policy file."""
    policies = read_policies(spark, root)
    return Q.text_summary(policies, policies.columns)


def policy_value_frequencies(spark: SparkSession, root: str) -> DataFrame:
    """Frequency of every value of the fourteen category columns."""
    return Q.value_frequencies(read_policies(spark, root), POLICY_CATEGORY_COLUMNS)


def policy_top_values(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The ``k`` most frequent values per category column."""
    return Q.top_values(Q.value_frequencies(read_policies(spark, root), POLICY_CATEGORY_COLUMNS), k)


def table_preview(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """A handful of raw policy records, unordered."""
    return Q.preview(read_policies(spark, root), n)
