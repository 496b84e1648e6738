"""Expected-result SQL (DuckDB dialect) of the jobs over event logs and policy deliveries."""

REACHED_CTES = """
groups_of AS (SELECT a.ad_id, g.campaign_id FROM ads a JOIN ad_groups g USING (ad_group_id) WHERE g.campaign_id IS NOT NULL),
seen AS (
  SELECT c.campaign_id, i.person_id, i.impression_id, i.shown_at
  FROM (SELECT DISTINCT * FROM ad_impressions) i JOIN groups_of c USING (ad_id) WHERE i.person_id IS NOT NULL
)"""

FREQUENCY_CAPPING_SQL = "WITH" + REACHED_CTES + """,
counted AS (
  SELECT *, (SELECT COUNT(*) FROM seen b WHERE b.campaign_id = a.campaign_id AND b.person_id = a.person_id
             AND b.shown_at > a.shown_at - INTERVAL 7 DAY AND (b.shown_at, b.impression_id) <= (a.shown_at, a.impression_id)) AS n
  FROM seen a
)
SELECT campaign_id, person_id, COUNT(*) AS exposures, COUNT(*) FILTER (n > 3) AS wasted_exposures, MAX(n) AS peak_in_week,
       MIN(shown_at) FILTER (n > 3) AS first_wasted_at
FROM counted GROUP BY ALL HAVING COUNT(*) FILTER (n > 3) > 0"""

AUDIENCE_OVERLAP_SQL = "WITH" + REACHED_CTES + """,
reached AS (SELECT DISTINCT campaign_id, person_id FROM seen),
sizes AS (SELECT campaign_id, COUNT(*) AS people FROM reached GROUP BY campaign_id),
both_reached AS (
  SELECT a.campaign_id AS campaign_a, b.campaign_id AS campaign_b, COUNT(*) AS people_both
  FROM reached a JOIN reached b ON a.person_id = b.person_id AND a.campaign_id < b.campaign_id GROUP BY ALL
)
SELECT campaign_a, campaign_b, a.people AS people_a, b.people AS people_b, people_both,
       people_both::DOUBLE / LEAST(a.people, b.people) AS overlap
FROM both_reached JOIN sizes a ON a.campaign_id = campaign_a JOIN sizes b ON b.campaign_id = campaign_b"""

SPEND_OUTLIERS_SQL = """
WITH cur AS (SELECT * FROM ad_daily_metrics QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY extracted_at DESC) = 1),
daily AS (
  SELECT ad_id, date, SUM(CAST(spend AS DECIMAL(18,2))) AS spend FROM cur WHERE spend IS NOT NULL GROUP BY ad_id, date
),
cents AS (SELECT *, CAST(spend * 100 AS BIGINT) AS c, dayofweek(date) AS weekday FROM daily),
placed AS (
  SELECT *, row_number() OVER (PARTITION BY ad_id, weekday ORDER BY c) AS r, COUNT(*) OVER (PARTITION BY ad_id, weekday) AS n FROM cents
),
usual AS (SELECT ad_id, weekday, SUM(c) * (3 - COUNT(*)) AS twice FROM placed WHERE r IN ((n + 1) // 2, n // 2 + 1) GROUP BY ALL),
gaps AS (SELECT cents.*, twice, ABS(2 * c - twice) AS gap FROM cents JOIN usual USING (ad_id, weekday)),
gaps_placed AS (
  SELECT *, row_number() OVER (PARTITION BY ad_id, weekday ORDER BY gap) AS r, COUNT(*) OVER (PARTITION BY ad_id, weekday) AS n FROM gaps
),
spread AS (SELECT ad_id, weekday, SUM(gap) * (3 - COUNT(*)) AS twice_gap FROM gaps_placed WHERE r IN ((n + 1) // 2, n // 2 + 1) GROUP BY ALL)
SELECT ad_id, date, c / 100.0 AS spend, twice / 200.0 AS usual_spend, twice_gap / 400.0 AS deviation
FROM gaps JOIN spread USING (ad_id, weekday) WHERE 2 * gap > 5 * twice_gap"""

SCORECARD_SQL = """
WITH cur AS (SELECT * FROM ad_daily_metrics QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY extracted_at DESC) = 1),
hierarchy AS (SELECT a.ad_id, a.ad_group_id, g.campaign_id FROM ads a LEFT JOIN ad_groups g USING (ad_group_id)),
inputs AS (
  SELECT ad_id, date AS day, impressions, clicks, CAST(spend AS DECIMAL(18,2)) AS spend, NULL AS person_id, NULL AS seen, NULL AS revenue, NULL AS views
  FROM cur WHERE impressions > 0 AND clicks >= 0 AND spend >= 0
  UNION ALL SELECT ad_id, CAST(shown_at AS DATE), NULL, NULL, NULL, person_id, person_id IS NOT NULL, NULL, NULL FROM (SELECT DISTINCT * FROM ad_impressions)
  UNION ALL SELECT ad_id, CAST(converted_at AS DATE), NULL, NULL, NULL, NULL, NULL, CAST(revenue AS DECIMAL(18,2)), NULL FROM (SELECT DISTINCT * FROM ad_conversions)
  UNION ALL SELECT * FROM (
    SELECT arg_min(struct_pack(ad_id), (entered_at, view_id)).ad_id AS ad_id, CAST(MIN(entered_at) AS DATE), NULL, NULL, NULL, NULL, NULL, NULL, COUNT(*)
    FROM (SELECT DISTINCT * FROM landing_views) GROUP BY visit_id) WHERE ad_id IS NOT NULL
),
levelled AS (
  SELECT 'all' AS level, NULL AS id, i.* FROM inputs i
  UNION ALL SELECT 'campaign', h.campaign_id, i.* FROM inputs i LEFT JOIN hierarchy h USING (ad_id)
  UNION ALL SELECT 'ad_group', h.ad_group_id, i.* FROM inputs i LEFT JOIN hierarchy h USING (ad_id)
  UNION ALL SELECT 'ad', i.ad_id, i.* FROM inputs i
)
SELECT level, id, CAST(year(day) AS INTEGER) AS year, CAST(month(day) AS INTEGER) AS month,
       CAST(SUM(impressions) AS BIGINT), CAST(SUM(clicks) AS BIGINT), CAST(SUM(spend) AS DOUBLE), COUNT(DISTINCT person_id),
       COUNT(*) FILTER (seen) / NULLIF(COUNT(DISTINCT person_id), 0)::DOUBLE, CAST(SUM(revenue) AS DOUBLE),
       CAST(SUM(revenue) AS DOUBLE) / NULLIF(CAST(SUM(spend) AS DOUBLE), 0), COUNT(views), COUNT(*) FILTER (views = 1) / NULLIF(COUNT(views), 0)::DOUBLE
FROM levelled GROUP BY level, id, year(day), month(day)"""

RETENTION_SQL = r"""
WITH members AS (
  SELECT renew_offer_type, sales_channel, customer,
         MAX(CASE WHEN regexp_full_match(customer_lifetime_value, ' *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *')
             THEN CAST(TRIM(customer_lifetime_value) AS DECIMAL(28,9)) END) AS clv
  FROM policies GROUP BY ALL
),
told AS (SELECT *, customer NOT IN (SELECT customer FROM policies_next) AS gone FROM members)
SELECT renew_offer_type, sales_channel, COUNT(*) AS customers, COUNT(*) FILTER (gone) AS left_customers,
       1 - COUNT(*) FILTER (gone) / COUNT(*)::DOUBLE AS retention_rate, CAST(SUM(clv) FILTER (gone) AS DOUBLE) AS lost_value
FROM told GROUP BY ALL"""

CLAIM_CHECK_SQL = """
WITH bought AS (SELECT DISTINCT * FROM ad_conversions), shown AS (SELECT DISTINCT * FROM ad_impressions),
told AS (
  SELECT c.*, COUNT(i.impression_id) AS exposures, MAX(i.shown_at) AS last_seen_at
  FROM bought c LEFT JOIN shown i ON i.ad_id = c.ad_id AND i.person_id = c.person_id
       AND i.shown_at <= c.converted_at AND i.shown_at >= c.converted_at - INTERVAL 7 DAY
  GROUP BY ALL
)
SELECT conversion_id, ad_id AS claimed_ad_id, converted_at, revenue, exposures, last_seen_at,
       CASE WHEN ad_id IS NULL THEN 'no_claim' WHEN person_id IS NULL THEN 'unknown_person' WHEN exposures > 0 THEN 'seen' ELSE 'not_seen' END AS verdict
FROM told"""
