"""DuckDB SQL stating what the policy jobs return."""

POLICY_PREMIUMS_SQL = """SELECT policy_id, CAST(coverage_amount AS DOUBLE) AS coverage_amount,
  printf('%.2f', CAST(coverage_amount AS DOUBLE) * 0.004::DOUBLE / 12.0::DOUBLE)::DOUBLE AS premium_monthly_calc,
  printf('%.2f', CAST(coverage_amount AS DOUBLE) * 0.004::DOUBLE / 12.0::DOUBLE * 12.0::DOUBLE)::DOUBLE AS premium_annual_calc
FROM policy_details"""

POLICY_START_CHECK_SQL = """WITH s AS (
  SELECT policy_id, CASE WHEN regexp_full_match(policy_start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    THEN CAST(try_strptime(policy_start_date, '%Y-%m-%d') AS DATE) END AS start_date
  FROM policy_details
)
SELECT policy_id, start_date, CAST(date_diff('day', start_date, DATE '2026-07-01') AS INTEGER) AS policy_age_days,
  start_date IS NOT NULL AS valid_start
FROM s"""

POLICY_KEY_CHECK_SQL = """SELECT policy_id, customer_id,
  coalesce(regexp_full_match(policy_id, 'POL[0-9]{10}'), false) AS well_formed,
  coalesce(regexp_full_match(customer_id, 'CUST[0-9]{8}') AND regexp_full_match(policy_id, 'POL[0-9]{10}')
    AND substr(policy_id, 4, 8) = substr(customer_id, 5, 8), false) AS owner_matches,
  CASE WHEN regexp_full_match(policy_id, 'POL[0-9]{10}') THEN CAST(substr(policy_id, 12, 2) AS INTEGER) END AS sequence,
  coalesce(regexp_full_match(product_code, '[A-Z]{3}[0-9]+') AND starts_with(product_code, upper(substr(policy_type, 1, 3))), false)
    AS product_code_matches
FROM policy_details"""
