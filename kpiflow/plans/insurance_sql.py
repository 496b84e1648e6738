"""Expected-result SQL (DuckDB dialect) stating what the insurance jobs return.

The policy file is a view named ``policies``. Text reads as a number only when it matches the
decimal pattern; effective dates are M/d/yy with years 2000-2099.
"""

# A decimal number as written in the file: sign, digits, optional fraction, optional spaces.
DECIMAL_RE = r"^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$"
INTEGER_RE = r"^ *[+-]?[0-9]+ *$"


def num(col: str, to: str = "DOUBLE") -> str:
    return f"(CASE WHEN regexp_full_match({col}, '{DECIMAL_RE}') THEN TRY_CAST(trim({col}) AS {to}) END)"


def policy_date(col: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({col}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{2}}') THEN "
        f"TRY_CAST(printf('20%s-%02d-%02d', split_part({col}, '/', 3), "
        f"CAST(split_part({col}, '/', 1) AS INTEGER), CAST(split_part({col}, '/', 2) AS INTEGER)) AS DATE) END)"
    )


def half_up(expr: str, places: int) -> str:
    return f"CAST(round(CAST({expr} AS DECIMAL(28,9)), {places}) AS DOUBLE)"


FACT_COLUMNS_SQL = (
    "customer, customer_lifetime_value, response, coverage, education, effective_to_date, "
    "employment_status, gender, income, location_code, marital_status, monthly_premium_auto, "
    "months_since_last_claim, months_since_policy_inception, number_of_open_complaints, "
    "number_of_policies, renew_offer_type, sales_channel, total_claim_amount, vehicle_class, vehicle_size"
)

POLICY_TYPE_ID = (
    "CAST(CASE policy_type WHEN 'Corporate Auto' THEN 1 WHEN 'Personal Auto' THEN 2 "
    "WHEN 'Special Auto' THEN 3 ELSE 99 END AS INTEGER)"
)
POLICY_LEVEL_ID = (
    "CAST(CASE policy WHEN 'Corporate L3' THEN 1 WHEN 'Personal L3' THEN 2 WHEN 'Corporate L2' THEN 3 "
    "WHEN 'Personal L1' THEN 4 WHEN 'Special L2' THEN 5 WHEN 'Corporate L1' THEN 6 "
    "WHEN 'Personal L2' THEN 7 WHEN 'Special L1' THEN 8 WHEN 'Special L3' THEN 9 END AS INTEGER)"
)
STATE_ID = (
    "CAST(CASE state WHEN 'Washington' THEN 1 WHEN 'Arizona' THEN 2 WHEN 'Nevada' THEN 3 "
    "WHEN 'California' THEN 4 WHEN 'Oregon' THEN 5 ELSE 99 END AS INTEGER)"
)

STAR_FACT_SQL = f"""
SELECT {FACT_COLUMNS_SQL},
       {POLICY_TYPE_ID} AS policy_type_id, {POLICY_LEVEL_ID} AS policy_lvl_id, {STATE_ID} AS state_id
FROM policies"""

POLICY_TYPE_DIM_SQL = f"SELECT DISTINCT {POLICY_TYPE_ID} AS policy_type_id, policy_type FROM policies"
POLICY_LEVEL_DIM_SQL = f"SELECT DISTINCT {POLICY_LEVEL_ID} AS policy_lvl_id, policy FROM policies"
POLICY_STATE_DIM_SQL = f"SELECT DISTINCT {STATE_ID} AS state_id, state FROM policies"

RESTORED_LABELS = (
    "CASE WHEN policy_type IN ('Corporate Auto', 'Personal Auto', 'Special Auto') THEN policy_type END AS policy_type, "
    "CASE WHEN policy IN ('Corporate L1', 'Corporate L2', 'Corporate L3', 'Personal L1', 'Personal L2', "
    "'Personal L3', 'Special L1', 'Special L2', 'Special L3') THEN policy END AS policy, "
    "CASE WHEN state IN ('Washington', 'Arizona', 'Nevada', 'California', 'Oregon') THEN state END AS state"
)

SNAPSHOT_SQL = f"""
SELECT {FACT_COLUMNS_SQL}, {RESTORED_LABELS}, DATE '2024-01-01' AS load_date
FROM policies"""

CUSTOMER_METRICS_SQL = f"""
WITH snap AS (
  SELECT {FACT_COLUMNS_SQL}, {RESTORED_LABELS}, DATE '2024-01-01' AS load_date FROM policies
),
e AS (
  SELECT *,
         CAST(CAST(round({num('customer_lifetime_value', 'DECIMAL(28,9)')}, 2) AS FLOAT) AS DOUBLE) AS clv,
         {half_up(num('income') + ' / 12.0', 2)} AS ibm
  FROM snap WHERE employment_status = 'Employed'
),
b AS (
  SELECT *,
         CASE WHEN clv <= 4000 THEN 'BAJO' WHEN clv >= 4001 AND clv <= 6000 THEN 'MEDIO'
              WHEN clv >= 6001 THEN 'ALTO' ELSE 'DESCONOCIDO' END AS band
  FROM e
)
SELECT customer, response, coverage, education, {policy_date('effective_to_date')} AS effective_to_date,
       employment_status, gender, location_code, marital_status, monthly_premium_auto,
       months_since_last_claim, months_since_policy_inception, number_of_open_complaints,
       number_of_policies, renew_offer_type, sales_channel, {num('total_claim_amount')} AS total_claim_amount,
       vehicle_class, vehicle_size, policy_type, policy, state,
       clv AS customer_lifetime_value, ibm AS income_by_month,
       {half_up(num('monthly_premium_auto') + ' / NULLIF(ibm, 0) * 100', 2)} AS premium_income_ratio,
       {half_up(num('number_of_open_complaints') + ' / NULLIF(' + num('months_since_policy_inception') + ', 0) * 100', 2)}
         AS complaint_rate,
       band AS clv_categorical,
       {half_up('CAST(COUNT(*) OVER (PARTITION BY band) AS DOUBLE) / COUNT(*) OVER () * 100', 1)}
         AS clv_categorical_percent,
       load_date
FROM b"""


def _band_shares_sql(band: str) -> str:
    return f"""
WITH e AS (
  SELECT round({num('customer_lifetime_value', 'DECIMAL(28,9)')}, 2) AS v
  FROM policies WHERE employment_status = 'Employed'
),
b AS (SELECT {band} AS clv_categorical FROM e),
c AS (SELECT clv_categorical, COUNT(*) AS rows FROM b GROUP BY clv_categorical)
SELECT clv_categorical, rows,
       {half_up('CAST(rows AS DOUBLE) / SUM(rows) OVER () * 100', 1)} AS clv_categorical_percent
FROM c"""


CLV_BAND_SHARES_SQL = _band_shares_sql(
    "CASE WHEN v <= 4000 THEN 'BAJO' WHEN v >= 4001 AND v <= 6000 THEN 'MEDIO' "
    "WHEN v >= 6001 THEN 'ALTO' ELSE 'DESCONOCIDO' END"
)
CLV_BANDS_CONTIGUOUS_SQL = _band_shares_sql(
    "CASE WHEN v <= 4000 THEN 'BAJO' WHEN v <= 6000 THEN 'MEDIO' WHEN v > 6000 THEN 'ALTO' ELSE 'DESCONOCIDO' END"
)


def _mean(col: str) -> str:
    v = num(col, "DECIMAL(18,2)")
    return f"CAST(SUM({v}) AS DOUBLE) / NULLIF(CAST(COUNT({v}) AS DOUBLE), 0)"


STATE_SUMMARY_SQL = f"""
SELECT state, COUNT(*) AS rows, COUNT(DISTINCT customer) AS customers,
       {_mean('customer_lifetime_value')} AS avg_clv,
       CAST(SUM({num('total_claim_amount', 'DECIMAL(18,2)')}) AS DOUBLE) AS total_claims,
       {_mean('monthly_premium_auto')} AS avg_premium
FROM policies GROUP BY state"""

RESPONSE_RATES_SQL = """
SELECT renew_offer_type, sales_channel, COUNT(response) AS offers,
       COUNT(*) FILTER (WHERE response = 'Yes') AS responses,
       CAST(COUNT(*) FILTER (WHERE response = 'Yes') AS DOUBLE) / NULLIF(COUNT(response), 0) AS response_rate
FROM policies GROUP BY renew_offer_type, sales_channel"""

SEGMENT_VALUE_SQL = f"""
WITH p AS (
  SELECT coverage, vehicle_class, customer_lifetime_value, monthly_premium_auto, total_claim_amount,
         {num('total_claim_amount', 'DECIMAL(18,2)')} AS claim,
         {num('monthly_premium_auto', 'DECIMAL(18,2)')} AS premium
  FROM policies
)
SELECT coverage, vehicle_class, COUNT(*) AS rows,
       {_mean('customer_lifetime_value')} AS avg_clv,
       {_mean('monthly_premium_auto')} AS avg_premium,
       {_mean('total_claim_amount')} AS avg_claim,
       CAST(SUM(claim) FILTER (WHERE claim IS NOT NULL AND premium IS NOT NULL) AS DOUBLE)
         / NULLIF(CAST(SUM(premium) FILTER (WHERE claim IS NOT NULL AND premium IS NOT NULL) AS DOUBLE), 0)
         AS claims_to_premium
FROM p GROUP BY coverage, vehicle_class"""

QUARANTINE_SQL = f"""
WITH r AS (
  SELECT *, list_filter([
    CASE WHEN state IS NULL OR state NOT IN ('Washington', 'Arizona', 'Nevada', 'California', 'Oregon')
         THEN 'state_unmapped' END,
    CASE WHEN policy_type IS NULL OR policy_type NOT IN ('Corporate Auto', 'Personal Auto', 'Special Auto')
         THEN 'policy_type_unmapped' END,
    CASE WHEN policy IS NULL OR policy NOT IN ('Corporate L1', 'Corporate L2', 'Corporate L3', 'Personal L1',
         'Personal L2', 'Personal L3', 'Special L1', 'Special L2', 'Special L3') THEN 'policy_unmapped' END,
    CASE WHEN NOT COALESCE(regexp_full_match(customer_lifetime_value, '{DECIMAL_RE}'), false) THEN 'clv_invalid' END,
    CASE WHEN NOT COALESCE(regexp_full_match(income, '{INTEGER_RE}'), false) THEN 'income_invalid' END,
    CASE WHEN {policy_date('effective_to_date')} IS NULL THEN 'effective_date_invalid' END
  ], lambda x: x IS NOT NULL) AS reasons
  FROM policies
)
SELECT customer, reasons, reasons[1] AS first_reason FROM r WHERE len(reasons) > 0"""

PASSED_RECORDS_SQL = QUARANTINE_SQL.replace(
    "SELECT customer, reasons, reasons[1] AS first_reason FROM r WHERE len(reasons) > 0",
    "SELECT * EXCLUDE (reasons) FROM r WHERE len(reasons) = 0",
)

DUPLICATE_CUSTOMERS_SQL = """
WITH d AS (SELECT *, COUNT(*) AS n FROM policies GROUP BY ALL)
SELECT customer, CAST(SUM(n) AS BIGINT) AS rows, COUNT(*) AS distinct_rows, COUNT(*) > 1 AS conflicting
FROM d GROUP BY customer HAVING SUM(n) > 1"""
