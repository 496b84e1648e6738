"""Expected-result SQL (DuckDB dialect) for the exact profiles of the raw tables."""

from kpiflow.plans.profiling import POLICY_CATEGORY_COLUMNS
from kpiflow.sources.schemas import AD_DAILY_METRICS, POLICY_COLUMNS


def _null_counts_sql(table: str, columns: list[str]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, COUNT(*) FILTER (WHERE {c} IS NULL) AS null_count, COUNT(*) AS rows FROM {table}"
        for c in columns
    )


AD_METRICS_NULL_COUNTS_SQL = _null_counts_sql("ad_daily_metrics", [f.name for f in AD_DAILY_METRICS.fields])

POLICY_NULL_COUNTS_SQL = _null_counts_sql("policies", POLICY_COLUMNS)

POLICY_VALUE_FREQUENCIES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, COUNT(*) AS count FROM policies GROUP BY {c}"
    for c in POLICY_CATEGORY_COLUMNS
)

POLICY_TOP_VALUES_SQL = f"""
SELECT column_name, CAST(rank AS INTEGER) AS rank, value, count FROM (
  SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY count DESC, value ASC NULLS FIRST) AS rank
  FROM ({POLICY_VALUE_FREQUENCIES_SQL}))
WHERE rank <= 5"""
