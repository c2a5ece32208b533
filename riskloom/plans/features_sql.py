"""DuckDB SQL stating what the feature-view jobs return, over the source
tables registered as views under their own names. Tests run it beside the
Spark jobs and compare results."""

from __future__ import annotations

AS_OF_SQL = "TIMESTAMPTZ '2026-07-01 00:00:00+00'"

PROFILE_REST = (
    "age, gender, marital_status, occupation, education_level, state, zip_code, urban_rural, "
    "region_risk_zone, customer_tenure_months, num_policies, loyalty_tier, has_agent"
)
CREDIT_REST = (
    "credit_score, credit_score_change_3m, credit_history_length_months, num_credit_accounts, "
    "num_delinquencies, bankruptcy_flag, annual_income, debt_to_income_ratio, payment_history_score, "
    "insurance_score, prior_coverage_lapse"
)
RISK_REST = (
    "overall_risk_score, claims_risk_score, fraud_risk_score, churn_risk_score, num_claims_1y, "
    "num_claims_3y, total_claims_amount_1y, avg_claim_amount, policy_changes_1y, late_payments_1y, "
    "inquiry_count_30d, driving_violations_3y, at_fault_accidents_3y, dui_flag"
)


def _newest(table: str, rest: str, where: str) -> str:
    order = ", ".join(f"{c.strip()} DESC NULLS LAST" for c in rest.split(","))
    return (
        f"SELECT * FROM {table} WHERE {where} QUALIFY row_number() OVER (PARTITION BY customer_id "
        f"ORDER BY event_timestamp DESC, created_at DESC NULLS LAST, {order}) = 1"
    )


def snapshot_ctes(where: str = f"event_timestamp <= {AS_OF_SQL}") -> str:
    """CTEs p, c, r (newest rows) and v (the 41-field view) for a time filter."""
    return f"""
p AS ({_newest('customer_profiles', PROFILE_REST, where)}),
c AS ({_newest('customer_credit_data', CREDIT_REST, where)}),
r AS ({_newest('customer_risk_metrics', RISK_REST, where)}),
v AS (
  SELECT p.customer_id, p.age, p.gender, p.marital_status, p.occupation, p.education_level, p.state,
    p.zip_code, p.urban_rural, p.region_risk_zone, p.customer_tenure_months, p.num_policies,
    p.loyalty_tier, p.has_agent, c.credit_score,
    CASE WHEN c.credit_score IS NULL THEN NULL WHEN c.credit_score >= 800 THEN 'A'
      WHEN c.credit_score >= 740 THEN 'B' WHEN c.credit_score >= 670 THEN 'C'
      WHEN c.credit_score >= 580 THEN 'D' ELSE 'F' END AS credit_score_tier,
    c.credit_score_change_3m, c.credit_history_length_months, c.num_credit_accounts,
    c.num_delinquencies, c.bankruptcy_flag, CAST(c.annual_income AS DOUBLE) AS annual_income,
    CAST(c.debt_to_income_ratio AS FLOAT) AS debt_to_income_ratio,
    CAST(c.payment_history_score AS FLOAT) AS payment_history_score, c.insurance_score,
    c.prior_coverage_lapse,
    CAST(r.overall_risk_score AS FLOAT) AS overall_risk_score,
    CAST(r.claims_risk_score AS FLOAT) AS claims_risk_score,
    CAST(r.fraud_risk_score AS FLOAT) AS fraud_risk_score,
    CAST(r.churn_risk_score AS FLOAT) AS churn_risk_score, r.num_claims_1y, r.num_claims_3y,
    CAST(r.total_claims_amount_1y AS DOUBLE) AS total_claims_amount_1y,
    CAST(r.avg_claim_amount AS DOUBLE) AS avg_claim_amount, r.policy_changes_1y, r.late_payments_1y,
    r.inquiry_count_30d, r.driving_violations_3y, r.at_fault_accidents_3y, r.dui_flag,
    CASE WHEN r.overall_risk_score IS NULL THEN NULL WHEN r.overall_risk_score < 40 THEN 'low'
      WHEN r.overall_risk_score < 70 THEN 'medium' ELSE 'high' END AS risk_segment,
    CASE WHEN r.overall_risk_score IS NULL THEN NULL WHEN r.overall_risk_score < 30 THEN 'preferred'
      WHEN r.overall_risk_score < 50 THEN 'standard' WHEN r.overall_risk_score < 70 THEN 'substandard'
      ELSE 'decline' END AS underwriting_tier,
    p.event_timestamp, p.created_at AS created_timestamp
  FROM p JOIN c USING (customer_id) JOIN r USING (customer_id)
)"""


VIEW_COLUMNS = (
    "age, gender, marital_status, occupation, education_level, state, zip_code, urban_rural, "
    "region_risk_zone, customer_tenure_months, num_policies, loyalty_tier, has_agent, credit_score, "
    "credit_score_tier, credit_score_change_3m, credit_history_length_months, num_credit_accounts, "
    "num_delinquencies, bankruptcy_flag, annual_income, debt_to_income_ratio, payment_history_score, "
    "insurance_score, prior_coverage_lapse, overall_risk_score, claims_risk_score, fraud_risk_score, "
    "churn_risk_score, num_claims_1y, num_claims_3y, total_claims_amount_1y, avg_claim_amount, "
    "policy_changes_1y, late_payments_1y, inquiry_count_30d, driving_violations_3y, "
    "at_fault_accidents_3y, dui_flag, risk_segment, underwriting_tier"
)


def pricing_cte(source: str, key: str, age: str, zone: str, vehicle: str, coverage: str, deductible: str, credit: str) -> str:
    """CTEs q_in (inputs with defaults), q_f (factors) and quote (the eight outputs)."""

    def d(expr: str, default: str) -> str:
        x = f"CAST({expr} AS DOUBLE)"
        return f"coalesce(CASE WHEN isnan({x}) THEN NULL ELSE {x} END, {default}::DOUBLE)"

    return f"""
q_in AS (
  SELECT {key} AS qkey, {d(age, '35')} AS a, {d(zone, '3')} AS z, {d(vehicle, '3')} AS va,
    {d(coverage, '100000')} AS cov, {d(deductible, '500')} AS ded, {d(credit, '700')} AS cs
  FROM {source}
),
q_f AS (
  SELECT qkey,
    CASE WHEN a < 25 THEN 1.4::DOUBLE WHEN a < 30 THEN 1.1::DOUBLE WHEN a <= 65 THEN 1.0::DOUBLE
      WHEN a <= 75 THEN 1.2::DOUBLE ELSE 1.5::DOUBLE END AS age_factor,
    CASE WHEN z = 1 THEN 0.85::DOUBLE WHEN z = 2 THEN 0.95::DOUBLE WHEN z = 3 THEN 1.0::DOUBLE
      WHEN z = 4 THEN 1.15::DOUBLE WHEN z = 5 THEN 1.35::DOUBLE ELSE 1.0::DOUBLE END AS location_factor,
    CASE WHEN va <= 2 THEN 1.15::DOUBLE WHEN va <= 5 THEN 1.0::DOUBLE WHEN va <= 10 THEN 0.9::DOUBLE
      ELSE 0.85::DOUBLE END AS vehicle_age_factor,
    greatest(0.8::DOUBLE, least(1.4::DOUBLE, 0.8::DOUBLE + (cov / 500000.0::DOUBLE) * 0.4::DOUBLE)) AS coverage_factor,
    greatest(0.7::DOUBLE, least(1.0::DOUBLE, 1.0::DOUBLE - ded / 5000.0::DOUBLE)) AS deductible_credit,
    CASE WHEN cs >= 800 THEN 0.85::DOUBLE WHEN cs >= 700 THEN 1.0::DOUBLE WHEN cs >= 600 THEN 1.15::DOUBLE
      ELSE 1.35::DOUBLE END AS credit_mult
  FROM q_in
),
q_b AS (
  SELECT *, printf('%.2f', 800.0::DOUBLE * age_factor * location_factor * vehicle_age_factor
    * coverage_factor * deductible_credit)::DOUBLE AS estimated_base_premium FROM q_f
),
q_a AS (
  SELECT *, printf('%.2f', estimated_base_premium * credit_mult)::DOUBLE AS estimated_annual_premium FROM q_b
),
quote AS (
  SELECT qkey, age_factor, location_factor, vehicle_age_factor, coverage_factor, deductible_credit,
    estimated_base_premium, printf('%.2f', estimated_annual_premium / 12.0::DOUBLE)::DOUBLE AS estimated_monthly_premium,
    estimated_annual_premium
  FROM q_a
)"""


QUOTE_COLUMNS = (
    "quote.age_factor, quote.location_factor, quote.vehicle_age_factor, quote.coverage_factor, "
    "quote.deductible_credit, quote.estimated_base_premium, quote.estimated_monthly_premium, "
    "quote.estimated_annual_premium"
)

CONSOLIDATE_CUSTOMER_VIEW_SQL = f"WITH {snapshot_ctes()} SELECT customer_id, {VIEW_COLUMNS}, event_timestamp, created_timestamp FROM v"

FEATURE_GROUP_CREDIT_SQL = f"""WITH {snapshot_ctes()}
SELECT customer_id, credit_score, credit_score_tier, credit_score_change_3m, credit_history_length_months,
  num_credit_accounts, num_delinquencies, bankruptcy_flag, annual_income, debt_to_income_ratio,
  payment_history_score, insurance_score, prior_coverage_lapse FROM v"""

SELECT_FEATURES_FULL_NAMES_SQL = f"""WITH {snapshot_ctes()}
SELECT customer_id, age AS customer_consolidated_features__age, gender AS customer_consolidated_features__gender,
  state AS customer_consolidated_features__state, credit_score AS customer_consolidated_features__credit_score,
  overall_risk_score AS customer_consolidated_features__overall_risk_score FROM v"""

LOOKUP_WITH_DEFAULT_SQL = f"""WITH ids AS (SELECT DISTINCT customer_id FROM customer_profiles),
c AS ({_newest('customer_credit_data', CREDIT_REST, 'TRUE')})
SELECT ids.customer_id, CASE WHEN c.customer_id IS NULL THEN 700 ELSE c.credit_score END AS credit_score,
  c.customer_id IS NOT NULL AS has_credit
FROM ids LEFT JOIN c ON ids.customer_id = c.customer_id"""

MULTI_VIEW_LOOKUP_SQL = f"""WITH {snapshot_ctes()}
SELECT h.claim_id, h.customer_id, h.policy_id, v.age, v.overall_risk_score, pd.policy_type,
  CAST(pd.coverage_amount AS DOUBLE) AS coverage_amount
FROM claims_history h LEFT JOIN v ON h.customer_id = v.customer_id
LEFT JOIN policy_details pd ON h.policy_id = pd.policy_id"""

TTL_FILTER_PROFILES_SQL = f"""SELECT * FROM customer_profiles
WHERE event_timestamp >= {AS_OF_SQL} - INTERVAL 1 DAY AND event_timestamp <= {AS_OF_SQL}"""

CONFORM_SCHEMA_SQL = """SELECT customer_id, CAST(overall_risk_score AS FLOAT) AS overall_risk_score,
  CAST(claims_risk_score AS FLOAT) AS claims_risk_score, CAST(fraud_risk_score AS FLOAT) AS fraud_risk_score,
  CAST(churn_risk_score AS FLOAT) AS churn_risk_score, num_claims_1y, num_claims_3y,
  CAST(total_claims_amount_1y AS DOUBLE) AS total_claims_amount_1y, CAST(avg_claim_amount AS DOUBLE) AS avg_claim_amount,
  policy_changes_1y, late_payments_1y, inquiry_count_30d, driving_violations_3y, at_fault_accidents_3y, dui_flag,
  event_timestamp, created_at AS created_timestamp
FROM customer_risk_metrics"""

CREDIT_TIER_SQL = """SELECT customer_id, event_timestamp, created_at, credit_score,
  CASE WHEN credit_score IS NULL THEN NULL WHEN credit_score >= 800 THEN 'A' WHEN credit_score >= 740 THEN 'B'
    WHEN credit_score >= 670 THEN 'C' WHEN credit_score >= 580 THEN 'D' ELSE 'F' END AS credit_score_tier
FROM customer_credit_data"""

CREDIT_RISK_SCORE_SQL = """SELECT customer_id, event_timestamp, created_at, credit_score,
  CASE WHEN credit_score IS NULL THEN NULL ELSE round_even(greatest(0.0::DOUBLE, least(100.0::DOUBLE, 100.0::DOUBLE - (credit_score::DOUBLE - 300.0::DOUBLE) / 5.5::DOUBLE)) * 10.0::DOUBLE, 0) / 10.0::DOUBLE END AS credit_risk_score
FROM customer_credit_data"""

RISK_SEGMENT_SQL = """SELECT customer_id, event_timestamp, created_at, overall_risk_score,
  CASE WHEN overall_risk_score IS NULL THEN NULL WHEN overall_risk_score < 40 THEN 'low'
    WHEN overall_risk_score < 70 THEN 'medium' ELSE 'high' END AS risk_segment
FROM customer_risk_metrics"""

UNDERWRITING_TIER_SQL = """SELECT customer_id, event_timestamp, created_at, overall_risk_score,
  CASE WHEN overall_risk_score IS NULL THEN NULL WHEN overall_risk_score < 30 THEN 'preferred'
    WHEN overall_risk_score < 50 THEN 'standard' WHEN overall_risk_score < 70 THEN 'substandard'
    ELSE 'decline' END AS underwriting_tier
FROM customer_risk_metrics"""

_REQ_VIEW = "(SELECT q.*, v.age AS v_age, v.region_risk_zone AS v_zone, v.credit_score AS v_credit FROM quote_requests q LEFT JOIN v ON q.customer_id = v.customer_id)"
_SERVED_PRICING = pricing_cte(
    _REQ_VIEW, "request_id", "v_age", "v_zone", "vehicle_age", "requested_coverage", "requested_deductible", "v_credit"
)

QUOTE_REQUESTS_QUICK_SQL = f"""WITH {snapshot_ctes()}, {_SERVED_PRICING}
SELECT q.request_id, q.customer_id, v.age, v.state, v.region_risk_zone, v.credit_score, v.overall_risk_score, {QUOTE_COLUMNS}
FROM quote_requests q LEFT JOIN v ON q.customer_id = v.customer_id JOIN quote ON quote.qkey = q.request_id"""

SERVE_PREMIUM_ONLY_SQL = f"""WITH {snapshot_ctes()}, {_SERVED_PRICING}
SELECT q.request_id, q.customer_id, v.age, v.region_risk_zone, v.credit_score, {QUOTE_COLUMNS}
FROM quote_requests q LEFT JOIN v ON q.customer_id = v.customer_id JOIN quote ON quote.qkey = q.request_id"""

SERVE_COMPREHENSIVE_QUOTE_SQL = f"""WITH {snapshot_ctes()}, {_SERVED_PRICING}
SELECT q.request_id, q.customer_id, {', '.join('v.' + c.strip() for c in VIEW_COLUMNS.split(','))}, {QUOTE_COLUMNS}
FROM quote_requests q LEFT JOIN v ON q.customer_id = v.customer_id JOIN quote ON quote.qkey = q.request_id"""

SERVE_CUSTOMER_5_FEATURES_SQL = f"""WITH {snapshot_ctes()}
SELECT q.request_id, q.customer_id, v.age, v.gender, v.state, v.credit_score, v.overall_risk_score
FROM quote_requests q LEFT JOIN v ON q.customer_id = v.customer_id"""

SERVE_CUSTOMER_BASELINE_SQL = f"""WITH {snapshot_ctes()}
SELECT q.request_id, q.customer_id, {', '.join('v.' + c.strip() for c in VIEW_COLUMNS.split(','))}
FROM quote_requests q LEFT JOIN v ON q.customer_id = v.customer_id"""

PREMIUM_REQUEST_ONLY_SQL = f"""WITH {pricing_cte('quote_requests', 'request_id', 'NULL', 'NULL', 'vehicle_age', 'requested_coverage', 'requested_deductible', 'NULL')}
SELECT qkey AS request_id, age_factor, location_factor, vehicle_age_factor, coverage_factor, deductible_credit,
  estimated_base_premium, estimated_monthly_premium, estimated_annual_premium FROM quote"""

PORTFOLIO_REPRICING_SQL = f"""WITH {snapshot_ctes()}, {pricing_cte('v', 'customer_id', 'age', 'region_risk_zone', '3', '100000', '500', 'credit_score')}
SELECT qkey AS customer_id, age_factor, location_factor, vehicle_age_factor, coverage_factor, deductible_credit,
  estimated_base_premium, estimated_monthly_premium, estimated_annual_premium FROM quote"""

BUILD_TRAINING_SET_SQL = """WITH
pp AS (
  SELECT q.request_id, p.age, p.state, p.region_risk_zone FROM quote_requests q JOIN customer_profiles p
    ON p.customer_id = q.customer_id AND p.event_timestamp <= q.request_timestamp
    AND p.event_timestamp >= q.request_timestamp - INTERVAL 7 DAY
  QUALIFY row_number() OVER (PARTITION BY q.request_id ORDER BY p.event_timestamp DESC, p.created_at DESC NULLS LAST) = 1
),
cc AS (
  SELECT q.request_id, c.credit_score FROM quote_requests q JOIN customer_credit_data c
    ON c.customer_id = q.customer_id AND c.event_timestamp <= q.request_timestamp
    AND c.event_timestamp >= q.request_timestamp - INTERVAL 7 DAY
  QUALIFY row_number() OVER (PARTITION BY q.request_id ORDER BY c.event_timestamp DESC, c.created_at DESC NULLS LAST) = 1
),
rr AS (
  SELECT q.request_id, r.overall_risk_score FROM quote_requests q JOIN customer_risk_metrics r
    ON r.customer_id = q.customer_id AND r.event_timestamp <= q.request_timestamp
    AND r.event_timestamp >= q.request_timestamp - INTERVAL 7 DAY
  QUALIFY row_number() OVER (PARTITION BY q.request_id ORDER BY r.event_timestamp DESC, r.created_at DESC NULLS LAST) = 1
)
SELECT q.request_id, q.customer_id, q.request_timestamp, pp.age, pp.state, pp.region_risk_zone, cc.credit_score,
  CAST(rr.overall_risk_score AS FLOAT) AS overall_risk_score
FROM quote_requests q LEFT JOIN pp USING (request_id) LEFT JOIN cc USING (request_id) LEFT JOIN rr USING (request_id)"""

VALIDATE_REQUESTS_SQL = """SELECT request_id,
  list_filter([
    CASE WHEN requested_coverage IS NULL OR isnan(requested_coverage) THEN 'requested_coverage' END,
    CASE WHEN requested_deductible IS NULL OR isnan(requested_deductible) THEN 'requested_deductible' END,
    CASE WHEN policy_type IS NULL THEN 'policy_type' END,
    CASE WHEN term_months IS NULL THEN 'term_months' END,
    CASE WHEN additional_drivers IS NULL THEN 'additional_drivers' END,
    CASE WHEN vehicle_age IS NULL THEN 'vehicle_age' END], lambda x: x IS NOT NULL) AS missing_fields,
  NOT (requested_coverage IS NULL OR isnan(requested_coverage) OR requested_deductible IS NULL
    OR isnan(requested_deductible) OR policy_type IS NULL OR term_months IS NULL
    OR additional_drivers IS NULL OR vehicle_age IS NULL) AS complete
FROM quote_requests"""

REQUEST_KEY_CHECK_SQL = """SELECT customer_id, regexp_full_match(customer_id, 'CUST[0-9]{8}') AS well_formed,
  CASE WHEN regexp_full_match(customer_id, 'CUST[0-9]{8}') THEN CAST(substr(customer_id, 5, 8) AS BIGINT) END AS customer_number,
  count(*) AS request_count
FROM quote_requests GROUP BY customer_id"""

REQUEST_CLAIMS_FEATURES_SQL = """SELECT q.request_id, q.customer_id, q.request_timestamp,
  count(c.customer_id) AS claims_to_date,
  CAST(coalesce(sum(c.claim_amount_requested), 0) AS DECIMAL(25,2)) AS requested_to_date,
  count(c.customer_id) FILTER (WHERE c.event_timestamp > q.request_timestamp - INTERVAL 365 DAY) AS claims_last_365d,
  CAST(coalesce(sum(c.claim_amount_requested) FILTER (WHERE c.event_timestamp > q.request_timestamp - INTERVAL 365 DAY), 0)
    AS DECIMAL(25,2)) AS requested_last_365d
FROM quote_requests q LEFT JOIN claims_history c
  ON c.customer_id = q.customer_id AND c.event_timestamp <= q.request_timestamp
GROUP BY ALL"""
