"""DuckDB SQL stating what the claims jobs return, over the source tables
registered as views under their own names."""

from __future__ import annotations

AS_OF_SQL = "TIMESTAMPTZ '2026-07-01 00:00:00+00'"
_IDS = "ids AS (SELECT customer_id FROM customer_profiles UNION SELECT customer_id FROM claims_history)"
_UPTO = f"h AS (SELECT * FROM claims_history WHERE event_timestamp <= {AS_OF_SQL})"
_DAY_US = "86400000000"

CLAIMS_BY_CUSTOMER_SQL = """SELECT customer_id, count(*) AS claim_count,
  CAST(sum(claim_amount_requested) AS DECIMAL(25,2)) AS total_requested,
  avg(CAST(claim_amount_requested AS DOUBLE)) AS avg_requested,
  max(claim_amount_requested) AS max_requested,
  CAST(sum(claim_amount_approved) AS DECIMAL(25,2)) AS total_approved,
  count(*) FILTER (WHERE siu_referral) AS siu_referral_count,
  avg(CAST(fraud_score AS DOUBLE)) AS avg_fraud_score,
  avg(CAST(days_to_settlement AS DOUBLE)) AS avg_settlement_days,
  avg(CAST(litigation_flag AS INTEGER)) AS litigation_rate
FROM claims_history GROUP BY customer_id"""

CLAIMS_HORIZONS_SQL = f"""WITH {_IDS}, {_UPTO}
SELECT ids.customer_id, count(h.claim_id) AS total_claims_lifetime,
  count(h.claim_id) FILTER (WHERE h.event_timestamp > {AS_OF_SQL} - INTERVAL 1 YEAR) AS claims_count_1y,
  count(h.claim_id) FILTER (WHERE h.event_timestamp > {AS_OF_SQL} - INTERVAL 3 YEAR) AS claims_count_3y,
  count(h.claim_id) FILTER (WHERE h.event_timestamp > {AS_OF_SQL} - INTERVAL 5 YEAR) AS claims_count_5y,
  CAST(coalesce(sum(h.claim_amount_requested) FILTER (WHERE h.event_timestamp > {AS_OF_SQL} - INTERVAL 1 YEAR), 0) AS DECIMAL(25,2)) AS total_claims_amount_1y,
  CAST(coalesce(sum(h.claim_amount_requested) FILTER (WHERE h.event_timestamp > {AS_OF_SQL} - INTERVAL 3 YEAR), 0) AS DECIMAL(25,2)) AS total_claims_amount_3y
FROM ids LEFT JOIN h USING (customer_id) GROUP BY ids.customer_id"""

CLAIMS_OUTCOME_MIX_SQL = """SELECT customer_id,
  avg(CASE WHEN claim_status = 'Approved' THEN 1.0 ELSE 0.0 END::DOUBLE) AS pct_claims_approved,
  avg(CASE WHEN claim_status = 'Denied' THEN 1.0 ELSE 0.0 END::DOUBLE) AS pct_claims_denied,
  avg(CASE WHEN claim_amount_approved IS NOT NULL AND claim_amount_requested > 0
    THEN CAST(claim_amount_approved AS DOUBLE) / CAST(claim_amount_requested AS DOUBLE) END) AS avg_approval_ratio,
  count(*) FILTER (WHERE fraud_score >= 45) AS fraud_claims_count,
  avg(CASE WHEN suspicious_indicators_count > 0 THEN 1.0 ELSE 0.0 END::DOUBLE) AS suspicious_claim_ratio,
  count(*) FILTER (WHERE claim_type IS NOT NULL AND claim_type NOT IN ('Liability', 'Medical', 'Property', 'Weather')) AS auto_claims_count,
  count(*) FILTER (WHERE claim_type IN ('Property', 'Weather')) AS property_claims_count,
  count(*) FILTER (WHERE claim_type = 'Liability') AS liability_claims_count,
  count(*) FILTER (WHERE claim_type = 'Medical') AS medical_claims_count
FROM claims_history GROUP BY customer_id"""

CLAIM_RECENCY_SQL = f"""WITH {_IDS}, {_UPTO}
SELECT ids.customer_id, count(h.claim_id) AS claim_count,
  CASE WHEN count(h.claim_id) < 2 THEN 0.0::DOUBLE
    ELSE ((epoch_us(max(h.event_timestamp)) - epoch_us(min(h.event_timestamp))) / {_DAY_US}.0) / (count(h.claim_id) - 1) END
    AS avg_days_between_claims,
  coalesce(CAST(floor((epoch_us({AS_OF_SQL}) - epoch_us(max(h.event_timestamp))) / {_DAY_US}) AS INTEGER), 9999)
    AS days_since_last_claim
FROM ids LEFT JOIN h USING (customer_id) GROUP BY ids.customer_id"""

ENRICH_CLAIMS_SQL = f"""WITH {_UPTO},
a AS (
  SELECT customer_id, count(*) AS total_claims_lifetime,
    count(*) FILTER (WHERE event_timestamp > {AS_OF_SQL} - INTERVAL 1 YEAR) AS claims_count_1y,
    CAST(sum(claim_amount_requested) AS DECIMAL(25,2)) AS total_claims_amount_lifetime,
    avg(CAST(claim_amount_requested AS DOUBLE)) AS avg_claim_amount,
    max(claim_amount_requested) AS max_claim_amount,
    count(*) FILTER (WHERE siu_referral) AS siu_referral_count,
    CAST(floor((epoch_us({AS_OF_SQL}) - epoch_us(max(event_timestamp))) / {_DAY_US}) AS INTEGER) AS days_since_last_claim,
    least(count(*) / 3.0::DOUBLE, 1.0::DOUBLE) AS claim_frequency_score
  FROM h GROUP BY customer_id
)
SELECT c.claim_id, c.customer_id, coalesce(a.total_claims_lifetime, 0) AS total_claims_lifetime,
  coalesce(a.claims_count_1y, 0) AS claims_count_1y, a.total_claims_amount_lifetime, a.avg_claim_amount,
  a.max_claim_amount, coalesce(a.siu_referral_count, 0) AS siu_referral_count, a.days_since_last_claim,
  coalesce(a.claim_frequency_score, 0.0::DOUBLE) AS claim_frequency_score
FROM claims_history c LEFT JOIN a USING (customer_id)"""

PROVIDER_ACTIVITY_SQL = """SELECT provider_id, CAST(date_trunc('month', event_timestamp) AS DATE) AS month,
  count(*) AS claim_count, count(DISTINCT customer_id) AS distinct_customers,
  avg(CAST(claim_amount_requested AS DOUBLE)) AS avg_requested,
  count(*) FILTER (WHERE siu_referral) AS siu_referrals
FROM claims_history WHERE provider_id IS NOT NULL GROUP BY ALL"""

PROVIDER_RISK_REVIEW_SQL = """WITH a AS (
  SELECT provider_id, count(*) AS claim_count,
    avg(CASE WHEN siu_referral THEN 1.0 ELSE 0.0 END::DOUBLE) AS siu_referral_share,
    avg(CAST(fraud_score AS DOUBLE)) AS avg_fraud_score, sum(claim_amount_requested) AS total_requested
  FROM claims_history WHERE provider_id IS NOT NULL GROUP BY provider_id
)
SELECT p.provider_id, p.provider_name, p.network_status, p.suspended_flag,
  coalesce(a.claim_count, 0) AS claim_count, a.siu_referral_share, a.avg_fraud_score,
  CAST(coalesce(a.total_requested, 0) AS DECIMAL(25,2)) AS total_requested
FROM provider_network p LEFT JOIN a USING (provider_id)"""

CLAIMS_TRIAGE_SQL = f"""WITH ranked AS (
  SELECT *, rank() OVER (PARTITION BY customer_id ORDER BY event_timestamp) - 1 AS prior_claims FROM claims_history
)
SELECT r.claim_id, r.customer_id, r.claim_status, r.fraud_score, r.prior_claims,
  p.suspended_flag AS provider_suspended, p.quality_score AS provider_quality_score,
  CAST(floor((epoch_us({AS_OF_SQL}) - epoch_us(r.event_timestamp)) / {_DAY_US}) AS INTEGER) AS days_open
FROM ranked r LEFT JOIN provider_network p ON r.provider_id = p.provider_id
WHERE r.claim_status IN ('Pending', 'Under Review')"""

CLAIM_PAYOUTS_SQL = """SELECT claim_id,
  round_even(CAST(claim_amount_requested AS DOUBLE) * 0.85::DOUBLE * 100.0::DOUBLE, 0) / 100.0::DOUBLE AS approved_estimate,
  round_even(CAST(claim_amount_requested AS DOUBLE) * 0.85::DOUBLE * 0.95::DOUBLE * 100.0::DOUBLE, 0) / 100.0::DOUBLE AS paid_estimate
FROM claims_history WHERE claim_amount_requested IS NOT NULL"""

PREVIEW_ROWS_SQL = """SELECT claim_id, customer_id, claim_type, claim_status, claim_amount_requested, event_timestamp
FROM claims_history ORDER BY claim_id LIMIT 5"""
