"""Customer metrics of the policy snapshot and portfolio summaries of the policy file.

Every number in the policy file is text; it is parsed with ``parse_decimal`` (NULL when the
text is not a decimal number) before any arithmetic, so the jobs behave the same with ANSI mode
on or off. Band shares use a per-band count table (at most four rows) joined back by broadcast,
never a window over the band, which would send a whole band to one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kpiflow.functions.dates import parse_date
from kpiflow.functions.numbers import MONEY, is_decimal, is_integer, parse_decimal, ratio, round_half_up
from kpiflow.operators.star import POLICY_LEVEL_IDS, POLICY_TYPE_IDS, STATE_IDS
from kpiflow.operators.validate import with_reasons

EMPLOYED = "Employed"

# Lifetime-value band labels: low, medium, high, unknown.
BAND_LOW, BAND_MEDIUM, BAND_HIGH, BAND_UNKNOWN = "BAJO", "MEDIO", "ALTO", "DESCONOCIDO"
# Band edges: low up to 4000, medium from 4001 to 6000, high from 6001.
LOW_MAX, MEDIUM_MIN, MEDIUM_MAX, HIGH_MIN = 4000, 4001, 6000, 6001

METRIC_COLUMNS = [
    "customer",
    "response",
    "coverage",
    "education",
    "effective_to_date",
    "employment_status",
    "gender",
    "location_code",
    "marital_status",
    "monthly_premium_auto",
    "months_since_last_claim",
    "months_since_policy_inception",
    "number_of_open_complaints",
    "number_of_policies",
    "renew_offer_type",
    "sales_channel",
    "total_claim_amount",
    "vehicle_class",
    "vehicle_size",
    "policy_type",
    "policy",
    "state",
    "customer_lifetime_value",
    "income_by_month",
    "premium_income_ratio",
    "complaint_rate",
    "clv_categorical",
    "clv_categorical_percent",
    "load_date",
]


def clv_band(value: Column) -> Column:
    """Bands with gaps: values strictly between 4000 and 4001 or 6000 and 6001, and NULL,
    are unknown."""
    return (
        F.when(value <= LOW_MAX, BAND_LOW)
        .when((value >= MEDIUM_MIN) & (value <= MEDIUM_MAX), BAND_MEDIUM)
        .when(value >= HIGH_MIN, BAND_HIGH)
        .otherwise(BAND_UNKNOWN)
    )


def clv_band_contiguous(value: Column) -> Column:
    """Gap-free bands: only a missing value is unknown."""
    return (
        F.when(value <= LOW_MAX, BAND_LOW)
        .when(value <= MEDIUM_MAX, BAND_MEDIUM)
        .when(value > MEDIUM_MAX, BAND_HIGH)
        .otherwise(BAND_UNKNOWN)
    )


def with_band_share(df: DataFrame, band_col: str = "clv_categorical", out: str = "clv_categorical_percent") -> DataFrame:
    """Add each row's band share: rows in its band / all rows x 100, rounded half up to 1."""
    shares = band_shares(df, band_col).select(F.col(band_col).alias("_band"), F.col(out).alias("_share"))
    joined = df.join(F.broadcast(shares), df[band_col].eqNullSafe(F.col("_band")), "left")
    return joined.withColumn(out, F.col("_share")).drop("_band", "_share")


def band_shares(df: DataFrame, band_col: str = "clv_categorical", within: tuple[str, ...] = ()) -> DataFrame:
    """One row per band: rows and the band's share of all rows (x 100, rounded to 1), or of the rows
    with equal ``within`` columns.

    The per-band counts come from one partial aggregation; the total is a window over that
    table, which has one row per band label (at most four).
    """
    counts = df.groupBy(*within, band_col).agg(F.count("*").alias("rows"))
    total = F.sum("rows").over(Window.partitionBy(*within))
    return counts.select(
        *within,
        band_col,
        "rows",
        round_half_up(F.col("rows") / total * F.lit(100), 1).alias("clv_categorical_percent"),
    )


def employed(df: DataFrame) -> DataFrame:
    return df.where(F.col("employment_status") == EMPLOYED)


def customer_metrics(snap: DataFrame, run_date: str) -> DataFrame:
    """Employed customers of the run date's snapshot with income, premium, complaint and
    lifetime-value metrics, the value band and the band's share."""
    rows = employed(snap.where(F.col("load_date") == F.lit(str(run_date)).cast("date")))
    clv = F.round(parse_decimal("customer_lifetime_value", "decimal(28,9)"), 2).cast("float").cast("double")
    income_by_month = round_half_up(parse_decimal("income") / F.lit(12.0), 2)
    derived = rows.withColumns(
        {
            "customer_lifetime_value": clv,
            "income_by_month": income_by_month,
        }
    ).withColumns(
        {
            "premium_income_ratio": round_half_up(
                ratio(parse_decimal("monthly_premium_auto"), "income_by_month") * F.lit(100), 2
            ),
            "complaint_rate": round_half_up(
                ratio(parse_decimal("number_of_open_complaints"), parse_decimal("months_since_policy_inception"))
                * F.lit(100),
                2,
            ),
            "clv_categorical": clv_band(F.col("customer_lifetime_value")),
            "effective_to_date": parse_date("effective_to_date"),
            "total_claim_amount": parse_decimal("total_claim_amount"),
        }
    )
    return with_band_share(derived).select(*METRIC_COLUMNS)


def parsed_value(text: str) -> Column:
    """Text read as an exact decimal (NULL when it is not a decimal number)."""
    return parse_decimal(text, MONEY)


def mean_of(text: str) -> Column:
    v = parsed_value(text)
    return F.try_divide(F.sum(v).cast("double"), F.count(v).cast("double"))


def state_summary(policies: DataFrame) -> DataFrame:
    """Per state label as written: rows, distinct customers, mean lifetime value, total claims
    and mean premium."""
    return policies.groupBy("state").agg(
        F.count("*").alias("rows"),
        F.count_distinct("customer").alias("customers"),
        mean_of("customer_lifetime_value").alias("avg_clv"),
        F.sum(parsed_value("total_claim_amount")).cast("double").alias("total_claims"),
        mean_of("monthly_premium_auto").alias("avg_premium"),
    )


def response_rates(policies: DataFrame) -> DataFrame:
    """Per renewal offer type and sales channel: offers answered either way, answers 'Yes',
    and the response rate."""
    sums = policies.groupBy("renew_offer_type", "sales_channel").agg(
        F.count("response").alias("offers"),
        F.count_if(F.col("response") == "Yes").alias("responses"),
    )
    return sums.withColumn("response_rate", ratio("responses", "offers"))


def segment_value(policies: DataFrame) -> DataFrame:
    """Per coverage and vehicle class: mean value, premium and claim, and claims / premiums
    over the rows where both parse."""
    claim, premium = parsed_value("total_claim_amount"), parsed_value("monthly_premium_auto")
    both = claim.isNotNull() & premium.isNotNull()
    sums = policies.groupBy("coverage", "vehicle_class").agg(
        F.count("*").alias("rows"),
        mean_of("customer_lifetime_value").alias("avg_clv"),
        mean_of("monthly_premium_auto").alias("avg_premium"),
        mean_of("total_claim_amount").alias("avg_claim"),
        F.sum(F.when(both, claim)).cast("double").alias("_claims"),
        F.sum(F.when(both, premium)).cast("double").alias("_premiums"),
    )
    return sums.withColumn("claims_to_premium", ratio("_claims", "_premiums")).drop("_claims", "_premiums")


def policy_rules() -> list[tuple[str, Column]]:
    """Reason codes of a policy record, in reporting order."""
    return [
        ("state_unmapped", ~F.coalesce(F.col("state").isin(list(STATE_IDS)), F.lit(False))),
        ("policy_type_unmapped", ~F.coalesce(F.col("policy_type").isin(list(POLICY_TYPE_IDS)), F.lit(False))),
        ("policy_unmapped", ~F.coalesce(F.col("policy").isin(list(POLICY_LEVEL_IDS)), F.lit(False))),
        ("clv_invalid", ~is_decimal("customer_lifetime_value")),
        ("income_invalid", ~is_integer("income")),
        ("effective_date_invalid", parse_date("effective_to_date").isNull()),
    ]


def policy_quarantine(policies: DataFrame) -> DataFrame:
    """Every policy record with its reason codes (possibly none)."""
    return with_reasons(policies, policy_rules())


def clv_quantiles(policies: DataFrame, probabilities=(0.1, 0.5, 0.9), accuracy: int = 10_000) -> DataFrame:
    """Per coverage: rows whose lifetime value parses, and approximate percentiles of it."""
    v = parse_decimal("customer_lifetime_value")
    q = F.percentile_approx(v, list(probabilities), accuracy)
    out = (
        policies.where(v.isNotNull())
        .groupBy("coverage")
        .agg(F.count("*").alias("n"), q.alias("_q"))
    )
    names = [f"p{round(p * 100)}" for p in probabilities]
    return out.select("coverage", "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def duplicate_customers(policies: DataFrame, columns: list[str]) -> DataFrame:
    """Customers on more than one row: rows, distinct records (NULL equal to NULL) and whether
    the records conflict. Distinct records are counted by grouping on every column first, which
    spreads a customer with many rows over the shuffle."""
    per_record = policies.groupBy(*columns).agg(F.count("*").alias("_n"))
    per_customer = per_record.groupBy("customer").agg(
        F.sum("_n").alias("rows"), F.count("*").alias("distinct_rows")
    )
    return per_customer.where(F.col("rows") > 1).withColumn("conflicting", F.col("distinct_rows") > 1)


def customer_dim(policies: DataFrame, columns: list[str]) -> DataFrame:
    """One current record per customer.

    The file has no version column, so the current record is the one with the latest
    effective date; among records with the same date the greatest record (comparing columns in
    file order) wins, which makes the choice deterministic. ``records`` counts the customer's
    rows, ``versions`` its distinct records, and ``conflicting`` flags customers whose records
    differ.
    """
    others = [c for c in columns if c != "customer"]
    per_record = policies.groupBy(*columns).agg(F.count("*").alias("_n"))
    ranked = F.struct(parse_date("effective_to_date").alias("_eff"), *[F.col(c) for c in others])
    chosen = per_record.groupBy("customer").agg(
        F.max(ranked).alias("_rec"),
        F.sum("_n").alias("records"),
        F.count("*").alias("versions"),
    )
    return chosen.select(
        "customer",
        *[F.col("_rec")[c].alias(c) for c in others],
        "records",
        "versions",
        (F.col("versions") > 1).alias("conflicting"),
    )


def new_versions(records: DataFrame, date: str) -> DataFrame:
    """Records as current versions valid from ``date``."""
    return records.select(
        "*", F.lit(date).cast("date").alias("valid_from"), F.lit(None).cast("date").alias("valid_to"), F.lit(True).alias("is_current")
    )


def next_versions(history: DataFrame, records: DataFrame, date: str, columns: list[str]) -> DataFrame:
    """``history`` after a delivery: equal records stay current, changed and missing ones end at
    ``date``, and new or changed records start there. NULL equals NULL."""
    record = F.struct(*columns)
    delivered = records.select(F.col("customer").alias("_customer"), record.alias("_record"))
    known = history.join(delivered, F.col("is_current") & (F.col("customer") == F.col("_customer")), "left")
    ends = F.col("is_current") & ~F.col("_record").eqNullSafe(record)
    kept = known.withColumn("valid_to", F.when(ends, F.lit(date).cast("date")).otherwise(F.col("valid_to")))
    kept = kept.withColumn("is_current", F.col("valid_to").isNull()).select(history.columns)
    current = history.where("is_current").select(F.col("customer").alias("_customer"), record.alias("_record"))
    same = (F.col("customer") == F.col("_customer")) & F.col("_record").eqNullSafe(record)
    return kept.unionByName(new_versions(records.join(current, same, "left_anti"), date))
