"""Declared schemas of the raw tables and of the published tables.

Reading with a declared schema skips inference and makes a drifted export fail loudly at the
scan instead of deep inside a job.
"""

from __future__ import annotations

from pyspark.sql import types as T

CAMPAIGNS = T.StructType(
    [
        T.StructField("campaign_id", T.LongType()),
        T.StructField("campaign_name", T.StringType()),
    ]
)

AD_GROUPS = T.StructType(
    [
        T.StructField("ad_group_id", T.LongType()),
        T.StructField("campaign_id", T.LongType()),
        T.StructField("ad_group_name", T.StringType()),
    ]
)

ADS = T.StructType(
    [
        T.StructField("ad_id", T.LongType()),
        T.StructField("ad_group_id", T.LongType()),
        T.StructField("ad_name", T.StringType()),
        T.StructField("platform", T.StringType()),
    ]
)

# The nine delivery metrics of a report line, in table order.
METRIC_COLUMNS = [
    "impressions",
    "clicks",
    "interactions",
    "conversions",
    "quartile_25",
    "quartile_50",
    "quartile_75",
    "completed",
    "spend",
]

AD_DAILY_METRICS = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("date", T.DateType()),
        T.StructField("ad_id", T.LongType()),
        T.StructField("platform", T.StringType()),
        T.StructField("placement", T.StringType()),
        T.StructField("impressions", T.IntegerType()),
        T.StructField("clicks", T.IntegerType()),
        T.StructField("interactions", T.IntegerType()),
        T.StructField("conversions", T.IntegerType()),
        T.StructField("quartile_25", T.IntegerType()),
        T.StructField("quartile_50", T.IntegerType()),
        T.StructField("quartile_75", T.IntegerType()),
        T.StructField("completed", T.IntegerType()),
        T.StructField("spend", T.DoubleType()),
        T.StructField("extracted_at", T.TimestampType()),
    ]
)

# The policy file: every column is text, in file order.
POLICY_COLUMNS = [
    "customer",
    "state",
    "customer_lifetime_value",
    "response",
    "coverage",
    "education",
    "effective_to_date",
    "employment_status",
    "gender",
    "income",
    "location_code",
    "marital_status",
    "monthly_premium_auto",
    "months_since_last_claim",
    "months_since_policy_inception",
    "number_of_open_complaints",
    "number_of_policies",
    "policy_type",
    "policy",
    "renew_offer_type",
    "sales_channel",
    "total_claim_amount",
    "vehicle_class",
    "vehicle_size",
]

AD_IMPRESSIONS = T.StructType(
    [
        T.StructField("impression_id", T.LongType()),
        T.StructField("ad_id", T.LongType()),
        T.StructField("person_id", T.LongType()),
        T.StructField("shown_at", T.TimestampType()),
    ]
)
AD_CONVERSIONS = T.StructType(
    [
        T.StructField("conversion_id", T.LongType()),
        T.StructField("ad_id", T.LongType()),
        T.StructField("person_id", T.LongType()),
        T.StructField("converted_at", T.TimestampType()),
        T.StructField("revenue", T.DoubleType()),
    ]
)
LANDING_VIEWS = T.StructType(
    [
        T.StructField("view_id", T.LongType()),
        T.StructField("visit_id", T.LongType()),
        T.StructField("ad_id", T.LongType()),
        T.StructField("page", T.StringType()),
        T.StructField("entered_at", T.TimestampType()),
        T.StructField("left_at", T.TimestampType()),
    ]
)
POLICIES = T.StructType([T.StructField(c, T.StringType()) for c in POLICY_COLUMNS])

def ddl(schema: T.StructType) -> str:
    """The schema as a DDL string (``name type, ...``) for ``DataFrameReader.schema``."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


RAW_SCHEMAS = {
    "campaigns": CAMPAIGNS,
    "ad_groups": AD_GROUPS,
    "ads": ADS,
    "ad_daily_metrics": AD_DAILY_METRICS,
    "policies": POLICIES,
    "policies_next": POLICIES,
    "ad_impressions": AD_IMPRESSIONS,
    "ad_conversions": AD_CONVERSIONS,
    "landing_views": LANDING_VIEWS,
}

# Daily campaign table: one row per current report line, ids and date as text.
DAILY_TABLE_COLUMNS = [
    ("line_id", "bigint"),
    ("campaign_id", "string"),
    ("ad_group_id", "string"),
    ("ad_group_name", "string"),
    ("ad_id", "string"),
    ("ad_name", "string"),
    ("platform", "string"),
    ("date", "string"),
    ("marca", "string"),
    ("tipo", "string"),
    ("audience", "string"),
    ("ad_type", "string"),
    ("impressions", "int"),
    ("clicks", "int"),
    ("spend", "double"),
    ("interactions", "int"),
    ("conversions", "int"),
    ("quartile_25", "int"),
    ("quartile_50", "int"),
    ("quartile_75", "int"),
    ("completed", "int"),
]

DAILY_TABLE_DDL = ", ".join(f"{n} {t}" for n, t in DAILY_TABLE_COLUMNS)

# Group keys of the monthly tables, in published order.
MONTHLY_KEYS = [
    "campaign_id",
    "ad_group_name",
    "ad_name",
    "platform",
    "marca",
    "tipo",
    "audience",
    "ad_type",
]

# Segment of the rolling KPIs and the order of rows inside it.
SEGMENT_KEYS = ["platform", "marca", "tipo", "audience", "ad_type"]
SEGMENT_ORDER = ["year", "month", "campaign_id", "ad_group_name", "ad_name"]

MONTHLY_KPI_COLUMNS = [
    *MONTHLY_KEYS,
    "impressions",
    "clicks",
    "spend",
    "conversions",
    "completed",
    "CTR",
    "CPC",
    "CPA",
    "ROI",
    "CPM",
    "completion_rate",
    "CTR_3m",
    "CPA_3m",
    "ROI_3m",
    "spend_3m",
    "conversions_3m",
    "last_updated_date",
    "year",
    "month",
]
