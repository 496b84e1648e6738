"""Expected-result SQL (DuckDB dialect) stating what the advertising jobs return.

The tables are views named after the raw tables. Tests run each statement and compare it with
the Spark job. Money is summed as DECIMAL(18,2), ratios guard their divisor with NULLIF, and
half-up rounding goes through DECIMAL(28,9), matching the jobs' definitions.
"""

# Current version of every report line, the flat ad dimension and the daily campaign table.
DAILY_TABLE_CTES = """
cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY extracted_at DESC) AS rn
    FROM ad_daily_metrics) WHERE rn = 1
),
a AS (
  SELECT ad_id, ad_group_id, platform,
         string_split(ad_name, '-')[1] || '_' || string_split(ad_name, '-')[2] AS ad_name,
         string_split(ad_name, '-')[3] AS ad_type
  FROM ads
),
g AS (
  SELECT ad_group_id, campaign_id,
         string_split(ad_group_name, '-')[1] || '_' || string_split(ad_group_name, '-')[2] AS ad_group_name,
         string_split(ad_group_name, '-')[3] AS audience
  FROM ad_groups
),
c AS (
  SELECT campaign_id,
         string_split(campaign_name, '-')[1] || '_' || string_split(campaign_name, '-')[2] AS campaign_name,
         string_split(campaign_name, '-')[3] AS marca,
         string_split(campaign_name, '-')[4] AS tipo
  FROM campaigns
),
hier AS (
  SELECT a.ad_id, a.ad_name, a.ad_type, a.platform, a.ad_group_id, g.ad_group_name, g.audience,
         g.campaign_id, c.marca, c.tipo
  FROM a LEFT JOIN g ON a.ad_group_id = g.ad_group_id
         LEFT JOIN c ON g.campaign_id = c.campaign_id
),
daily AS (
  SELECT cur.line_id,
         CAST(h.campaign_id AS VARCHAR) AS campaign_id,
         CAST(h.ad_group_id AS VARCHAR) AS ad_group_id,
         h.ad_group_name,
         CAST(cur.ad_id AS VARCHAR) AS ad_id,
         h.ad_name,
         cur.platform,
         CAST(cur.date AS VARCHAR) AS date,
         h.marca, h.tipo, h.audience, h.ad_type,
         cur.impressions, cur.clicks, cur.spend, cur.interactions, cur.conversions,
         cur.quartile_25, cur.quartile_50, cur.quartile_75, cur.completed
  FROM cur LEFT JOIN hier h ON cur.ad_id = h.ad_id AND cur.platform = h.platform
),
valid AS (
  SELECT *, CAST(year(CAST(date AS DATE)) AS INTEGER) AS year,
            CAST(month(CAST(date AS DATE)) AS INTEGER) AS month
  FROM daily WHERE impressions > 0 AND clicks >= 0 AND spend >= 0
)"""

CURRENT_LINES_SQL = "WITH" + DAILY_TABLE_CTES + "\nSELECT * FROM cur"

DAILY_TABLE_SQL = "WITH" + DAILY_TABLE_CTES + "\nSELECT * FROM daily"

HIERARCHY_DIM_SQL = "WITH" + DAILY_TABLE_CTES + "\nSELECT * FROM hier"

CAMPAIGN_ATTRIBUTES_SQL = "WITH" + DAILY_TABLE_CTES + "\nSELECT * FROM c"

AD_GROUP_ATTRIBUTES_SQL = "WITH" + DAILY_TABLE_CTES + "\nSELECT * FROM g"

AD_ATTRIBUTES_SQL = "WITH" + DAILY_TABLE_CTES + "\nSELECT * FROM a"

CAMPAIGN_NAME_SPLIT_SQL = """
SELECT campaign_id, campaign_name,
       string_split(campaign_name, '-')[1] AS prefijo,
       string_split(campaign_name, '-')[2] AS nombre,
       string_split(campaign_name, '-')[3] AS marca,
       string_split(campaign_name, '-')[4] AS tipo
FROM campaigns"""

MONTHLY_ROLLUP_CTE = """,
roll AS (
  SELECT campaign_id, ad_group_name, ad_name, platform, marca, tipo, audience, ad_type, year, month,
         CAST(SUM(impressions) AS BIGINT) AS impressions,
         CAST(SUM(clicks) AS BIGINT) AS clicks,
         CAST(SUM(CAST(spend AS DECIMAL(18,2))) AS DOUBLE) AS spend,
         CAST(SUM(conversions) AS BIGINT) AS conversions,
         CAST(SUM(completed) AS BIGINT) AS completed
  FROM valid
  GROUP BY campaign_id, ad_group_name, ad_name, platform, marca, tipo, audience, ad_type, year, month
)"""

MONTHLY_ROLLUP_SQL = "WITH" + DAILY_TABLE_CTES + MONTHLY_ROLLUP_CTE + "\nSELECT * FROM roll"


def _monthly_kpis_sql(roi: str, cpm: str, run_date: str) -> str:
    return (
        "WITH"
        + DAILY_TABLE_CTES
        + MONTHLY_ROLLUP_CTE
        + f""",
k AS (
  SELECT *,
         CAST(clicks AS DOUBLE) / NULLIF(impressions, 0) AS CTR,
         spend / NULLIF(clicks, 0) AS CPC,
         spend / NULLIF(conversions, 0) AS CPA,
         {roi} AS ROI,
         {cpm} AS CPM,
         CAST(completed AS DOUBLE) / NULLIF(impressions, 0) AS completion_rate
  FROM roll
)
SELECT campaign_id, ad_group_name, ad_name, platform, marca, tipo, audience, ad_type,
       impressions, clicks, spend, conversions, completed, CTR, CPC, CPA, ROI, CPM, completion_rate,
       CAST(round(CAST(avg(CTR) OVER w AS DECIMAL(28,9)), 4) AS DOUBLE) AS CTR_3m,
       CAST(round(CAST(avg(CPA) OVER w AS DECIMAL(28,9)), 4) AS DOUBLE) AS CPA_3m,
       CAST(round(CAST(avg(ROI) OVER w AS DECIMAL(28,9)), 4) AS DOUBLE) AS ROI_3m,
       CAST(SUM(CAST(spend AS DECIMAL(18,2))) OVER w AS DOUBLE) AS spend_3m,
       CAST(SUM(conversions) OVER w AS BIGINT) AS conversions_3m,
       DATE '{run_date}' - 1 AS last_updated_date,
       year, month
FROM k
WINDOW w AS (PARTITION BY platform, marca, tipo, audience, ad_type
             ORDER BY year, month, campaign_id NULLS FIRST, ad_group_name NULLS FIRST, ad_name NULLS FIRST
             ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)"""
    )


MONTHLY_KPIS_SQL = _monthly_kpis_sql(
    "CAST(conversions * 100 AS DOUBLE) / NULLIF(spend, 0)",
    "spend * 1000 / NULLIF(impressions, 0)",
    "2024-01-01",
)

MONTHLY_KPIS_ROI_FRACTION_SQL = _monthly_kpis_sql(
    "CAST(conversions AS DOUBLE) / NULLIF(spend, 0)",
    "spend / NULLIF(impressions, 0) * 1000",
    "2024-01-01",
)


def _with_daily(body: str) -> str:
    return "WITH" + DAILY_TABLE_CTES + "\n" + body


PLATFORM_MONTHLY_KPIS_SQL = _with_daily("""
SELECT platform, year, month, impressions, clicks, spend, conversions, completed,
       CAST(clicks AS DOUBLE) / NULLIF(impressions, 0) AS CTR,
       spend / NULLIF(clicks, 0) AS CPC,
       spend / NULLIF(conversions, 0) AS CPA,
       CAST(conversions * 100 AS DOUBLE) / NULLIF(spend, 0) AS ROI,
       spend * 1000 / NULLIF(impressions, 0) AS CPM,
       CAST(completed AS DOUBLE) / NULLIF(impressions, 0) AS completion_rate
FROM (
  SELECT platform, year, month,
         CAST(SUM(impressions) AS BIGINT) AS impressions, CAST(SUM(clicks) AS BIGINT) AS clicks,
         CAST(SUM(CAST(spend AS DECIMAL(18,2))) AS DOUBLE) AS spend,
         CAST(SUM(conversions) AS BIGINT) AS conversions, CAST(SUM(completed) AS BIGINT) AS completed
  FROM valid GROUP BY platform, year, month)""")

BRAND_TYPE_MONTHLY_KPIS_SQL = _with_daily("""
SELECT marca, tipo, year, month, impressions, clicks, spend, conversions,
       CAST(clicks AS DOUBLE) / NULLIF(impressions, 0) AS CTR,
       spend / NULLIF(conversions, 0) AS CPA,
       CAST(conversions * 100 AS DOUBLE) / NULLIF(spend, 0) AS ROI,
       spend * 1000 / NULLIF(impressions, 0) AS CPM
FROM (
  SELECT marca, tipo, year, month,
         CAST(SUM(impressions) AS BIGINT) AS impressions, CAST(SUM(clicks) AS BIGINT) AS clicks,
         CAST(SUM(CAST(spend AS DECIMAL(18,2))) AS DOUBLE) AS spend,
         CAST(SUM(conversions) AS BIGINT) AS conversions
  FROM valid GROUP BY marca, tipo, year, month)""")

AUDIENCE_PLATFORM_PERFORMANCE_SQL = _with_daily("""
SELECT audience, platform, impressions, clicks, interactions, conversions, spend,
       CAST(clicks AS DOUBLE) / NULLIF(impressions, 0) AS CTR,
       CAST(interactions AS DOUBLE) / NULLIF(impressions, 0) AS interaction_rate,
       CAST(conversions AS DOUBLE) / NULLIF(clicks, 0) AS conversion_rate,
       spend / NULLIF(conversions, 0) AS CPA
FROM (
  SELECT audience, platform,
         CAST(SUM(impressions) AS BIGINT) AS impressions, CAST(SUM(clicks) AS BIGINT) AS clicks,
         CAST(SUM(interactions) AS BIGINT) AS interactions, CAST(SUM(conversions) AS BIGINT) AS conversions,
         CAST(SUM(CAST(spend AS DECIMAL(18,2))) AS DOUBLE) AS spend
  FROM valid GROUP BY audience, platform)""")

VIDEO_QUARTILE_RETENTION_SQL = _with_daily("""
SELECT ad_type, year, month, impressions, quartile_25, quartile_50, quartile_75, completed,
       CAST(quartile_25 AS DOUBLE) / NULLIF(impressions, 0) AS retention_25,
       CAST(quartile_50 AS DOUBLE) / NULLIF(impressions, 0) AS retention_50,
       CAST(quartile_75 AS DOUBLE) / NULLIF(impressions, 0) AS retention_75,
       CAST(completed AS DOUBLE) / NULLIF(impressions, 0) AS completion_rate
FROM (
  SELECT ad_type, year, month,
         CAST(SUM(impressions) AS BIGINT) AS impressions,
         CAST(SUM(quartile_25) AS BIGINT) AS quartile_25, CAST(SUM(quartile_50) AS BIGINT) AS quartile_50,
         CAST(SUM(quartile_75) AS BIGINT) AS quartile_75, CAST(SUM(completed) AS BIGINT) AS completed
  FROM valid GROUP BY ad_type, year, month)""")

CAMPAIGN_CONVERSION_RATES_SQL = _with_daily("""
SELECT campaign_id, marca, tipo, impressions, clicks, interactions, conversions,
       CAST(conversions AS DOUBLE) / NULLIF(clicks, 0) AS conversion_rate,
       CAST(interactions AS DOUBLE) / NULLIF(impressions, 0) AS interaction_rate
FROM (
  SELECT campaign_id, marca, tipo,
         CAST(SUM(impressions) AS BIGINT) AS impressions, CAST(SUM(clicks) AS BIGINT) AS clicks,
         CAST(SUM(interactions) AS BIGINT) AS interactions, CAST(SUM(conversions) AS BIGINT) AS conversions
  FROM valid GROUP BY campaign_id, marca, tipo)""")

TOP_ADS_BY_CTR_SQL = _with_daily("""
SELECT platform, year, month, CAST(rank AS INTEGER) AS rank, ad_id, impressions, clicks, ctr
FROM (
  SELECT *, row_number() OVER (PARTITION BY platform, year, month ORDER BY ctr DESC, ad_id ASC) AS rank
  FROM (
    SELECT platform, year, month, CAST(ad_id AS BIGINT) AS ad_id,
           CAST(SUM(impressions) AS BIGINT) AS impressions, CAST(SUM(clicks) AS BIGINT) AS clicks,
           CAST(SUM(clicks) AS DOUBLE) / NULLIF(SUM(impressions), 0) AS ctr
    FROM valid GROUP BY platform, year, month, CAST(ad_id AS BIGINT)
    HAVING SUM(impressions) >= 1000))
WHERE rank <= 10""")

CAMPAIGN_CUMULATIVE_SPEND_SQL = _with_daily("""
SELECT campaign_id, date, CAST(spend AS DOUBLE) AS spend,
       CAST(SUM(spend) OVER (PARTITION BY campaign_id ORDER BY date
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS cumulative_spend
FROM (
  SELECT campaign_id, CAST(date AS DATE) AS date, SUM(CAST(spend AS DECIMAL(18,2))) AS spend
  FROM valid GROUP BY campaign_id, CAST(date AS DATE))""")

AD_SPEND_MONTH_OVER_MONTH_SQL = _with_daily("""
SELECT m.ad_id, m.year, m.month, m.spend, p.spend AS prev_spend,
       m.spend - p.spend AS change,
       (m.spend - p.spend) / NULLIF(p.spend, 0) AS pct_change
FROM (
  SELECT CAST(ad_id AS BIGINT) AS ad_id, year, month, year * 12 + month AS mi,
         CAST(SUM(CAST(spend AS DECIMAL(18,2))) AS DOUBLE) AS spend
  FROM valid GROUP BY CAST(ad_id AS BIGINT), year, month) m
LEFT JOIN (
  SELECT CAST(ad_id AS BIGINT) AS ad_id, year * 12 + month AS mi,
         CAST(SUM(CAST(spend AS DECIMAL(18,2))) AS DOUBLE) AS spend
  FROM valid GROUP BY CAST(ad_id AS BIGINT), year, month) p
ON m.ad_id = p.ad_id AND m.mi = p.mi + 1""")

AD_LIFETIME_SUMMARY_SQL = _with_daily("""
SELECT CAST(ad_id AS BIGINT) AS ad_id,
       MIN(CAST(date AS DATE)) AS first_date, MAX(CAST(date AS DATE)) AS last_date,
       CAST(COUNT(DISTINCT date) AS INTEGER) AS active_days,
       COUNT(*) AS lines,
       CAST(SUM(impressions) AS BIGINT) AS impressions, CAST(SUM(clicks) AS BIGINT) AS clicks,
       CAST(SUM(conversions) AS BIGINT) AS conversions,
       CAST(SUM(CAST(spend AS DECIMAL(18,2))) AS DOUBLE) AS spend
FROM valid GROUP BY CAST(ad_id AS BIGINT)""")

CAMPAIGN_GROUP_SPEND_SHARE_SQL = _with_daily("""
SELECT campaign_id, ad_group_id, CAST(spend AS DOUBLE) AS spend,
       CAST(campaign_spend AS DOUBLE) AS campaign_spend,
       CAST(spend AS DOUBLE) / NULLIF(CAST(campaign_spend AS DOUBLE), 0) AS share
FROM (
  SELECT campaign_id, ad_group_id, spend,
         SUM(spend) OVER (PARTITION BY campaign_id) AS campaign_spend
  FROM (
    SELECT campaign_id, ad_group_id, SUM(CAST(spend AS DECIMAL(18,2))) AS spend
    FROM valid GROUP BY campaign_id, ad_group_id))""")

PLACEMENT_MIX_SQL = _with_daily("""
SELECT platform, placement, year, month, impressions, spend,
       CAST(impressions AS DOUBLE) / NULLIF(SUM(impressions) OVER (PARTITION BY platform, year, month), 0)
         AS impression_share
FROM (
  SELECT platform, placement, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
         CAST(SUM(impressions) AS BIGINT) AS impressions,
         CAST(SUM(CAST(spend AS DECIMAL(18,2))) AS DOUBLE) AS spend
  FROM cur WHERE impressions > 0 AND clicks >= 0 AND spend >= 0
  GROUP BY platform, placement, year(date), month(date))""")

MONTHLY_RECONCILE_SQL = (
    "WITH"
    + DAILY_TABLE_CTES
    + MONTHLY_ROLLUP_CTE
    + """,
d AS (
  SELECT year, month, CAST(SUM(impressions) AS BIGINT) AS daily_impressions,
         CAST(SUM(CAST(spend AS DECIMAL(18,2))) AS DOUBLE) AS daily_spend
  FROM valid GROUP BY year, month),
m AS (
  SELECT year, month, CAST(SUM(impressions) AS BIGINT) AS monthly_impressions,
         CAST(SUM(CAST(spend AS DECIMAL(18,2))) AS DOUBLE) AS monthly_spend
  FROM roll GROUP BY year, month)
SELECT CAST(COALESCE(d.year, m.year) AS INTEGER) AS year, CAST(COALESCE(d.month, m.month) AS INTEGER) AS month,
       daily_impressions, monthly_impressions, daily_spend, monthly_spend,
       COALESCE(daily_impressions = monthly_impressions
                AND abs(daily_spend - monthly_spend) <= 1e-9 * greatest(abs(daily_spend), abs(monthly_spend)),
                false) AS ok
FROM d FULL OUTER JOIN m ON d.year = m.year AND d.month = m.month"""
)

ROLLING_KPIS_CALENDAR_SQL = (
    "WITH"
    + DAILY_TABLE_CTES
    + MONTHLY_ROLLUP_CTE
    + """,
k AS (
  SELECT *, CAST(clicks AS DOUBLE) / NULLIF(impressions, 0) AS CTR,
         spend / NULLIF(conversions, 0) AS CPA,
         CAST(conversions * 100 AS DOUBLE) / NULLIF(spend, 0) AS ROI,
         year * 12 + month AS mi
  FROM roll
)
SELECT campaign_id, ad_group_name, ad_name, platform, marca, tipo, audience, ad_type, year, month,
       CAST(round(CAST(avg(CTR) OVER w AS DECIMAL(28,9)), 4) AS DOUBLE) AS CTR_3m,
       CAST(round(CAST(avg(CPA) OVER w AS DECIMAL(28,9)), 4) AS DOUBLE) AS CPA_3m,
       CAST(round(CAST(avg(ROI) OVER w AS DECIMAL(28,9)), 4) AS DOUBLE) AS ROI_3m,
       CAST(SUM(CAST(spend AS DECIMAL(18,2))) OVER w AS DOUBLE) AS spend_3m,
       CAST(SUM(conversions) OVER w AS BIGINT) AS conversions_3m
FROM k
WINDOW w AS (PARTITION BY platform, marca, tipo, audience, ad_type ORDER BY mi
             RANGE BETWEEN 2 PRECEDING AND CURRENT ROW)"""
)

JOIN_QUALITY_REPORT_SQL = """
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY extracted_at DESC) AS rn
    FROM ad_daily_metrics) WHERE rn = 1
),
lc AS (
  SELECT COUNT(*) FILTER (WHERE a.ad_id IS NULL) AS unknown_ad,
         COUNT(*) FILTER (WHERE a.ad_id IS NOT NULL AND NOT COALESCE(cur.platform = a.platform, false)) AS mismatch,
         COUNT(*) AS total
  FROM cur LEFT JOIN ads a ON cur.ad_id = a.ad_id
),
ac AS (
  SELECT COUNT(*) FILTER (WHERE g.ad_group_id IS NULL) AS unknown_group,
         COUNT(*) FILTER (WHERE ad_name IS NULL OR len(string_split(ad_name, '-')) < 3) AS short_name,
         COUNT(*) AS total
  FROM ads LEFT JOIN ad_groups g ON ads.ad_group_id = g.ad_group_id
),
gc AS (
  SELECT COUNT(*) FILTER (WHERE c.campaign_id IS NULL) AS unknown_campaign,
         COUNT(*) FILTER (WHERE ad_group_name IS NULL OR len(string_split(ad_group_name, '-')) < 3) AS short_name,
         COUNT(*) AS total
  FROM ad_groups LEFT JOIN campaigns c ON ad_groups.campaign_id = c.campaign_id
),
cc AS (
  SELECT COUNT(*) FILTER (WHERE campaign_name IS NULL OR len(string_split(campaign_name, '-')) < 4) AS short_name,
         COUNT(*) AS total
  FROM campaigns
)
SELECT check_name AS "check", CAST(failing AS BIGINT) AS failing, CAST(total AS BIGINT) AS total,
       CAST(failing AS DOUBLE) / NULLIF(total, 0) AS share
FROM (
  SELECT 'line_unknown_ad' AS check_name, unknown_ad AS failing, total FROM lc
  UNION ALL SELECT 'line_platform_mismatch', mismatch, total FROM lc
  UNION ALL SELECT 'ad_unknown_group', unknown_group, total FROM ac
  UNION ALL SELECT 'group_unknown_campaign', unknown_campaign, total FROM gc
  UNION ALL SELECT 'campaign_name_short', short_name, total FROM cc
  UNION ALL SELECT 'group_name_short', short_name, total FROM gc
  UNION ALL SELECT 'ad_name_short', short_name, total FROM ac)"""

LATE_LINE_REPORT_SQL = """
WITH per_line AS (
  SELECT line_id, MIN(date) AS date, MIN(extracted_at) AS first_seen, MAX(extracted_at) AS last_seen
  FROM ad_daily_metrics GROUP BY line_id
),
l AS (
  SELECT *, CAST(CAST(first_seen AT TIME ZONE 'UTC' AS DATE) - date AS INTEGER) AS lag_days FROM per_line
)
SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       COUNT(*) AS lines,
       COUNT(*) FILTER (WHERE lag_days > 3) AS late_lines,
       CAST(COUNT(*) FILTER (WHERE lag_days > 3) AS DOUBLE) / COUNT(*) AS late_share,
       COUNT(*) FILTER (WHERE last_seen > first_seen) AS restated_lines,
       CAST(MAX(lag_days) AS INTEGER) AS max_lag_days
FROM l GROUP BY year(date), month(date)"""

QUARANTINE_SQL = """
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY extracted_at DESC) AS rn
    FROM ad_daily_metrics) WHERE rn = 1
),
r AS (
  SELECT cur.line_id, cur.ad_id, cur.date,
         list_filter([
           CASE WHEN impressions IS NULL OR clicks IS NULL OR interactions IS NULL OR conversions IS NULL
                  OR quartile_25 IS NULL OR quartile_50 IS NULL OR quartile_75 IS NULL OR completed IS NULL
                  OR spend IS NULL THEN 'null_metric' END,
           CASE WHEN impressions = 0 THEN 'zero_impressions' END,
           CASE WHEN clicks < 0 THEN 'negative_clicks' END,
           CASE WHEN spend < 0 THEN 'negative_spend' END,
           CASE WHEN a.ad_id IS NULL THEN 'unknown_ad' END,
           CASE WHEN a.ad_id IS NOT NULL AND NOT COALESCE(cur.platform = a.platform, false)
                THEN 'platform_mismatch' END], lambda x: x IS NOT NULL) AS reasons
  FROM cur LEFT JOIN ads a ON cur.ad_id = a.ad_id
)
SELECT line_id, ad_id, date, reasons, reasons[1] AS first_reason FROM r WHERE len(reasons) > 0"""

VALID_LINES_SQL = QUARANTINE_SQL.replace(
    "SELECT line_id, ad_id, date, reasons, reasons[1] AS first_reason FROM r WHERE len(reasons) > 0",
    "SELECT cur.* FROM cur JOIN r USING (line_id) WHERE len(r.reasons) = 0",
)

DAILY_CONFORM_CHECK_SQL = """
WITH expected(column_name) AS (
  VALUES ('line_id'), ('date'), ('ad_id'), ('platform'), ('placement'), ('impressions'), ('clicks'),
         ('interactions'), ('conversions'), ('quartile_25'), ('quartile_50'), ('quartile_75'),
         ('completed'), ('spend'), ('extracted_at')
),
actual AS (SELECT column_name FROM (DESCRIBE ad_daily_metrics))
SELECT e.column_name, CASE WHEN a.column_name IS NULL THEN 'missing' ELSE 'ok' END AS status
FROM expected e LEFT JOIN actual a ON lower(e.column_name) = lower(a.column_name)
UNION ALL
SELECT a.column_name, 'extra' FROM actual a
WHERE lower(a.column_name) NOT IN (SELECT lower(column_name) FROM expected)"""

QUARANTINE_SUMMARY_SQL = QUARANTINE_SQL.replace(
    "SELECT line_id, ad_id, date, reasons, reasons[1] AS first_reason FROM r WHERE len(reasons) > 0",
    """,
m AS (SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, COUNT(*) AS month_lines
      FROM r GROUP BY 1, 2),
x AS (SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, unnest(reasons) AS reason
      FROM r)
SELECT x.year, x.month, x.reason, COUNT(*) AS lines, m.month_lines,
       CAST(COUNT(*) AS DOUBLE) / m.month_lines AS share
FROM x JOIN m ON x.year = m.year AND x.month = m.month
GROUP BY x.year, x.month, x.reason, m.month_lines""",
)
