"""Insurance jobs: split the flat policy file into a star, rejoin it as a dated snapshot, derive
customer metrics, and the portfolio summaries of the file.

Jobs take the SparkSession and the folder holding the raw tables (``root``). Jobs that write
put their tables under ``out`` (default: a folder under the session's shared checkpoint folder)
and return what they read back.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiflow.functions.numbers import parse_decimal
from kpiflow.operators import policy as P
from kpiflow.operators import star as S
from kpiflow.operators.deliveries import drift_report, retention_report
from kpiflow.operators.validate import read_held, split_quarantine, write_split
from kpiflow.session import join_path, output_path
from kpiflow.sources import files
from kpiflow.sources.schemas import POLICY_COLUMNS
from kpiflow.sources.tables import read_policies, read_raw

log = logging.getLogger(__name__)

# Date stamped as load_date when a job is not given one.
DEFAULT_RUN_DATE = "2024-01-01"

FACT_DDL = ", ".join([f"`{c}` string" for c in S.FACT_COLUMNS] + ["policy_type_id int", "policy_lvl_id int", "state_id int"])
SNAPSHOT_DDL = ", ".join([f"`{c}` string" for c in S.FACT_COLUMNS + S.LABEL_COLUMNS] + ["load_date date"])
HISTORY_DDL = ", ".join([f"`{c}` string" for c in POLICY_COLUMNS] + ["valid_from date", "valid_to date", "is_current boolean", "load_date date"])
# Types of the metrics table's columns; the others are text.
METRICS_TYPES = {
    **dict.fromkeys(["total_claim_amount", "customer_lifetime_value", "income_by_month", "premium_income_ratio", "complaint_rate", "clv_categorical_percent"], "double"),
    "effective_to_date": "date", "load_date": "date",
}
METRICS_DDL = ", ".join(f"`{c}` {METRICS_TYPES.get(c, 'string')}" for c in P.METRIC_COLUMNS)


def _write_partition_counted(df: DataFrame, out: str, run_date: str) -> int:
    """Write ``df`` (rows of one load_date) as its partition, replacing it even without any rows,
    and return the rows written (a count of Parquet footers, no data read)."""
    folder = join_path(out, f"load_date={run_date}")
    files.write_parquet(df.drop("load_date"), folder)
    rows = files.read_parquet(df.sparkSession, folder).count()
    log.info("wrote %d rows to %s", rows, out)
    return rows


# ---------------------------------------------------------------- star split


def star_tables(policies: DataFrame) -> dict[str, DataFrame]:
    """The fact table and the three dimension tables of the policy file."""
    return {
        "transactions": S.star_fact(policies),
        "policies_types": S.dimension(policies, "policy_type"),
        "policies_levels": S.dimension(policies, "policy"),
        "states": S.dimension(policies, "state"),
    }


def write_star(policies: DataFrame, out: str) -> None:
    """Four separate text outputs with a header, UTF-8, each replacing its previous run.

    The policy file is read once: records with their ids and labels go to Parquet, from which the outputs
    are written and later steps read the fact table.
    """
    files.write_parquet(S.star_fact(policies, S.LABEL_COLUMNS), join_path(out, "fact"))
    encoded = files.read_parquet(policies.sparkSession, join_path(out, "fact"))
    for name, df in star_tables(encoded).items():
        files.write_csv(df, join_path(out, name))


def read_fact(spark: SparkSession, out: str) -> DataFrame:
    """The fact table of the star written to ``out``."""
    return files.read_parquet(spark, join_path(out, "fact"), FACT_DDL)


def policy_star_split(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the fact and dimension tables; return the fact table as read back."""
    out = out or output_path(spark, root, "star")
    write_star(read_policies(spark, root), out)
    return read_fact(spark, out)


def policy_star_split_strict(spark: SparkSession, root: str, out: str | None = None, table: str = "policies_next") -> DataFrame:
    """The star split of the next delivery, whose source corrects its labels. It validates all three
    label columns in one pass and fails, naming the columns, before writing anything."""
    policies = read_raw(spark, root, table)
    S.require_dictionary_labels(policies)
    out = out or output_path(spark, root, "star_strict")
    write_star(policies, out)
    return read_fact(spark, out)


def policy_type_dim(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (policy type id, label) pairs present in the file."""
    return S.dimension(read_policies(spark, root), "policy_type")


def policy_level_dim(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (policy level id, label) pairs present in the file."""
    return S.dimension(read_policies(spark, root), "policy")


def policy_state_dim(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (state id, label) pairs present in the file."""
    return S.dimension(read_policies(spark, root), "state")


# ---------------------------------------------------------------- snapshot and metrics


def write_snapshot(snap: DataFrame, out: str, run_date: str) -> int:
    """Write the snapshot under its load_date partition, replacing that partition on a rerun;
    return the rows written."""
    return _write_partition_counted(snap, out, run_date)


def policy_snapshot(spark: SparkSession, root: str, run_date: str = DEFAULT_RUN_DATE, out: str | None = None) -> DataFrame:
    """Rejoin the star into the dated snapshot, write it, and return the run date's partition."""
    out = out or output_path(spark, root, "staging", "stg_policies")
    fact = S.star_fact(read_policies(spark, root))
    write_snapshot(S.snapshot(fact, run_date), out, run_date)
    return read_snapshot(spark, out, run_date)


def read_snapshot(spark: SparkSession, out: str, run_date: str) -> DataFrame:
    return (
        files.read_parquet(spark, out, SNAPSHOT_DDL)
        .where(F.col("load_date") == F.lit(str(run_date)).cast("date"))
        .select(*S.FACT_COLUMNS, *S.LABEL_COLUMNS, "load_date")
    )


def write_metrics(metrics: DataFrame, out: str, run_date: str) -> int:
    return _write_partition_counted(metrics, out, run_date)


def read_metrics(spark: SparkSession, out: str, run_date: str) -> DataFrame:
    return (
        files.read_parquet(spark, out, METRICS_DDL)
        .where(F.col("load_date") == F.lit(str(run_date)).cast("date"))
        .select(*P.METRIC_COLUMNS)
    )


def policy_customer_metrics(
    spark: SparkSession, root: str, run_date: str = DEFAULT_RUN_DATE, out: str | None = None
) -> DataFrame:
    """Customer metrics of the run date's snapshot, written under load_date and read back."""
    snap = S.snapshot(S.star_fact(read_policies(spark, root)), run_date)
    out = out or output_path(spark, root, "published", "policies_final_table")
    write_metrics(P.customer_metrics(snap, run_date), out, run_date)
    return read_metrics(spark, out, run_date)


def clv_band_shares(spark: SparkSession, root: str) -> DataFrame:
    """Employed records per lifetime-value band (with gaps) and each band's share."""
    rows = P.employed(read_policies(spark, root))
    v = F.round(parse_decimal("customer_lifetime_value", "decimal(28,9)"), 2)
    return P.band_shares(rows.withColumn("clv_categorical", P.clv_band(v)))


def policy_clv_band_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Employed records per state and lifetime-value band, with each band's share of its state."""
    rows = P.employed(S.snapshot(S.star_fact(read_policies(spark, root)), DEFAULT_RUN_DATE))
    v = F.round(parse_decimal("customer_lifetime_value", "decimal(28,9)"), 2)
    return P.band_shares(rows.withColumn("clv_categorical", P.clv_band(v)), within=("state",))


def clv_bands_contiguous(spark: SparkSession, root: str) -> DataFrame:
    """Employed records per gap-free lifetime-value band and each band's share."""
    rows = P.employed(read_policies(spark, root))
    v = F.round(parse_decimal("customer_lifetime_value", "decimal(28,9)"), 2)
    return P.band_shares(rows.withColumn("clv_categorical", P.clv_band_contiguous(v)))


# ---------------------------------------------------------------- summaries and checks


def policy_state_summary(spark: SparkSession, root: str) -> DataFrame:
    """Records, customers, mean value, total claims and mean premium per state label."""
    return P.state_summary(read_policies(spark, root))


def policy_response_rates(spark: SparkSession, root: str) -> DataFrame:
    """Offers, answers and response rate per offer type and sales channel."""
    return P.response_rates(read_policies(spark, root))


def policy_segment_value(spark: SparkSession, root: str) -> DataFrame:
    """Mean value, premium and claim, and claims relative to premiums per coverage and vehicle class."""
    return P.segment_value(read_policies(spark, root))


def policy_quarantine(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Set aside records that the star split or the metrics would mishandle, with their reasons, in a
    table of their own. The rest is written beside it, which ``read_passed`` returns."""
    out = out or output_path(spark, root, "tables", "policy_quarantine")
    write_split(P.policy_quarantine(read_policies(spark, root)), out)
    return read_held(spark, out).select("customer", "reasons", "first_reason")


def policy_passed(spark: SparkSession, root: str) -> DataFrame:
    """Policy records without any quarantine reason, unchanged."""
    passed, _ = split_quarantine(P.policy_quarantine(read_policies(spark, root)))
    return passed.select(*POLICY_COLUMNS)


def policy_clv_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate lifetime-value percentiles per coverage."""
    return P.clv_quantiles(read_policies(spark, root))


def policy_duplicate_customers(spark: SparkSession, root: str) -> DataFrame:
    """Customers on more than one record, with whether their records conflict."""
    return P.duplicate_customers(read_policies(spark, root), POLICY_COLUMNS)


def policy_customer_dim(spark: SparkSession, root: str) -> DataFrame:
    """One current record per customer."""
    return P.customer_dim(read_policies(spark, root), POLICY_COLUMNS)


def policy_customer_history(
    spark: SparkSession, root: str, first_date: str = DEFAULT_RUN_DATE, next_date: str = "2024-02-01", out: str | None = None
) -> DataFrame:
    """Versions of every customer's record over two deliveries of the policy file, with their validity."""
    out = out or output_path(spark, root, "tables", "policy_customer_history")
    for table, date in (("policies", first_date), ("policies_next", next_date)):
        load_customer_history(P.customer_dim(read_raw(spark, root, table), POLICY_COLUMNS), date, out)
    return read_customer_history(spark, out, next_date)


def load_customer_history(records: DataFrame, date: str, out: str) -> None:
    """Merge a delivery (one record per customer) into the history stored under ``out``.

    Each delivery has a partition of its own with the versions that it ended and those current after it, made from
    the current ones of the delivery before. Versions that ended earlier are neither read nor written. Loading a
    file again, or after a stop, gives the same history.
    """
    spark, before, records = records.sparkSession, None, records.select(*POLICY_COLUMNS)
    if files.path_exists(spark, out):
        before = files.read_parquet(spark, out, HISTORY_DDL).where(F.col("load_date") < F.lit(date)).agg(F.max("load_date")).first()[0]
    if before is None:
        versions = P.new_versions(records, date)
    else:
        current = files.read_parquet(spark, out, HISTORY_DDL).where(F.col("is_current") & (F.col("load_date") == F.lit(before)))
        versions = P.next_versions(current.drop("load_date"), records, date, POLICY_COLUMNS)
    files.write_parquet(versions, join_path(out, f"load_date={date}"), ("is_current",), dynamic=False)


def read_customer_history(spark: SparkSession, out: str, date: str) -> DataFrame:
    """All versions as of the delivery loaded on ``date``: the current ones and all that had ended by then."""
    stored, loaded = files.read_parquet(spark, out, HISTORY_DDL), F.lit(date).cast("date")
    known = (F.col("load_date") == loaded) | (~F.col("is_current") & (F.col("load_date") < loaded))
    return stored.where(known).select(*POLICY_COLUMNS, "valid_from", "valid_to", "is_current")


def policy_retention_report(spark: SparkSession, root: str) -> DataFrame:
    """Customers who left before the next delivery, and the lifetime value lost, per renewal offer and sales channel."""
    return retention_report(read_policies(spark, root), read_raw(spark, root, "policies_next"))


def policy_delivery_drift(spark: SparkSession, root: str, limit: float = 0.05) -> DataFrame:
    """How far each column of the next delivery is from the present one."""
    return drift_report(read_policies(spark, root), read_raw(spark, root, "policies_next"), limit)


def offer_response_propensity(spark: SparkSession, root: str) -> DataFrame:
    """Every policy record scored with the probability that the customer answers the renewal
    offer, from a logistic regression fitted on the records whose response is known."""
    from kpiflow.operators import propensity

    policies = read_policies(spark, root)
    return propensity.score(propensity.fit(policies), policies)
