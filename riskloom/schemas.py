"""Declared schemas of the source tables and the served feature view.

Every table is read with the schema declared here, never an inferred one, so a
file whose columns or types drift fails loudly instead of being coerced.
"""

from __future__ import annotations

# Declared layout of each source table, as Spark DDL.
TABLE_DDL: dict[str, str] = {
    "customer_profiles": (
        "customer_id STRING, age INT, gender STRING, marital_status STRING, occupation STRING, "
        "education_level STRING, state STRING, zip_code STRING, urban_rural STRING, "
        "region_risk_zone INT, customer_tenure_months INT, num_policies INT, loyalty_tier STRING, "
        "has_agent BOOLEAN, event_timestamp TIMESTAMP, created_at TIMESTAMP"
    ),
    "customer_credit_data": (
        "customer_id STRING, credit_score INT, credit_score_change_3m INT, "
        "credit_history_length_months INT, num_credit_accounts INT, num_delinquencies INT, "
        "bankruptcy_flag BOOLEAN, annual_income DECIMAL(15,2), debt_to_income_ratio DECIMAL(5,2), "
        "payment_history_score DECIMAL(5,1), insurance_score INT, prior_coverage_lapse BOOLEAN, "
        "event_timestamp TIMESTAMP, created_at TIMESTAMP"
    ),
    "customer_risk_metrics": (
        "customer_id STRING, overall_risk_score DECIMAL(5,1), claims_risk_score DECIMAL(5,1), "
        "fraud_risk_score DECIMAL(5,1), churn_risk_score DECIMAL(5,1), num_claims_1y INT, "
        "num_claims_3y INT, total_claims_amount_1y DECIMAL(15,2), avg_claim_amount DECIMAL(15,2), "
        "policy_changes_1y INT, late_payments_1y INT, inquiry_count_30d INT, "
        "driving_violations_3y INT, at_fault_accidents_3y INT, dui_flag BOOLEAN, "
        "event_timestamp TIMESTAMP, created_at TIMESTAMP"
    ),
    "policy_details": (
        "policy_id STRING, customer_id STRING, policy_type STRING, product_code STRING, "
        "coverage_amount DECIMAL(15,2), deductible DECIMAL(10,2), premium_monthly DECIMAL(10,2), "
        "premium_annual DECIMAL(10,2), policy_start_date STRING, policy_term_months INT, "
        "days_until_renewal INT, has_collision BOOLEAN, has_comprehensive BOOLEAN, "
        "has_liability BOOLEAN, has_uninsured_motorist BOOLEAN, has_roadside BOOLEAN, "
        "multi_policy_discount BOOLEAN, safe_driver_discount BOOLEAN, paperless_discount BOOLEAN, "
        "total_discount_pct DECIMAL(5,2), vehicle_year INT, vehicle_make STRING, "
        "vehicle_value DECIMAL(15,2), event_timestamp TIMESTAMP, created_at TIMESTAMP"
    ),
    "claims_history": (
        "claim_id STRING, customer_id STRING, policy_id STRING, provider_id STRING, "
        "claim_type STRING, claim_subtype STRING, claim_status STRING, "
        "claim_amount_requested DECIMAL(15,2), claim_amount_approved DECIMAL(15,2), "
        "claim_amount_paid DECIMAL(15,2), days_to_first_contact INT, days_to_settlement INT, "
        "claim_age_days INT, injury_flag BOOLEAN, fatality_flag BOOLEAN, litigation_flag BOOLEAN, "
        "attorney_represented BOOLEAN, num_parties_involved INT, siu_referral BOOLEAN, "
        "fraud_score DECIMAL(5,1), suspicious_indicators_count INT, adjuster_id STRING, "
        "adjuster_workload INT, priority_score DECIMAL(5,1), event_timestamp TIMESTAMP, "
        "created_at TIMESTAMP"
    ),
    "provider_network": (
        "provider_id STRING, provider_name STRING, provider_type STRING, specialty STRING, "
        "network_status STRING, quality_score DECIMAL(3,1), patient_satisfaction_score DECIMAL(5,1), "
        "cost_efficiency_score DECIMAL(5,1), outcome_score DECIMAL(5,1), claims_volume_monthly INT, "
        "unique_patients_monthly INT, avg_claim_amount DECIMAL(15,2), fraud_risk_score DECIMAL(5,1), "
        "billing_anomaly_score DECIMAL(5,1), siu_investigation_count INT, suspended_flag BOOLEAN, "
        "referral_count_to INT, referral_count_from INT, network_centrality_score DECIMAL(5,2), "
        "state STRING, region STRING, urban_rural STRING, accredited_flag BOOLEAN, "
        "years_in_network INT, event_timestamp TIMESTAMP, created_at TIMESTAMP"
    ),
    "transactions": (
        "transaction_id STRING, customer_id STRING, merchant_id STRING, amount DECIMAL(15,2), "
        "currency STRING, transaction_type STRING, channel STRING, merchant_category STRING, "
        "merchant_country STRING, merchant_risk_score DECIMAL(5,2), device_type STRING, "
        "device_fingerprint_match BOOLEAN, ip_country STRING, distance_from_home DECIMAL(10,1), "
        "risk_score DECIMAL(5,1), fraud_probability DECIMAL(5,3), high_risk_merchant_flag BOOLEAN, "
        "unusual_amount_flag BOOLEAN, unusual_time_flag BOOLEAN, unusual_location_flag BOOLEAN, "
        "event_timestamp TIMESTAMP, created_at TIMESTAMP"
    ),
    "quote_requests": (
        "request_id STRING, customer_id STRING, feature_service STRING, requested_coverage DOUBLE, "
        "requested_deductible DOUBLE, policy_type STRING, term_months INT, additional_drivers INT, "
        "vehicle_age INT, request_timestamp TIMESTAMP"
    ),
    "feature_calls": (
        "call_id BIGINT, feature_service STRING, customer_ids ARRAY<STRING>, "
        "customer_inputs STRUCT<requested_coverage: ARRAY<DOUBLE>, requested_deductible: ARRAY<DOUBLE>, "
        "policy_type: ARRAY<STRING>, term_months: ARRAY<INT>, additional_drivers: ARRAY<INT>, "
        "vehicle_age: ARRAY<INT>>, request_context STRUCT<requested_coverage: DOUBLE, "
        "requested_deductible: DOUBLE, policy_type: STRING, term_months: INT, "
        "additional_drivers: INT, vehicle_age: INT>, called_at TIMESTAMP"
    ),
    "feature_request_log": (
        "log_id STRING, run_id STRING, feature_service STRING, variant STRING, entity_key STRING, "
        "request_timestamp TIMESTAMP, batch_size INT, concurrency INT, features_requested STRING, "
        "latency_ms DOUBLE, response_time_ms INT, success BOOLEAN, error STRING"
    ),
    "service_profiles": (
        "name STRING, features INT, feature_views INT, odfvs INT, odfv_complexity STRING, "
        "target_p99_ms INT"
    ),
    "transaction_events": (
        "msg_offset BIGINT, msg_partition INT, msg_key STRING, msg_value STRING, "
        "msg_timestamp TIMESTAMP"
    ),
    "claim_events": (
        "msg_offset BIGINT, msg_partition INT, msg_key STRING, msg_value STRING, "
        "msg_timestamp TIMESTAMP"
    ),
}


# Primary key, distribution key and the NOT NULL and VARCHAR(n) declarations
# of the seven domain tables in their relational source.
DOMAIN_TABLES = (
    "customer_profiles",
    "customer_credit_data",
    "customer_risk_metrics",
    "policy_details",
    "claims_history",
    "provider_network",
    "transactions",
)

PRIMARY_KEY = {
    "customer_profiles": "customer_id",
    "customer_credit_data": "customer_id",
    "customer_risk_metrics": "customer_id",
    "policy_details": "policy_id",
    "claims_history": "claim_id",
    "provider_network": "provider_id",
    "transactions": "transaction_id",
}

DISTRIBUTION_KEY = {
    "customer_profiles": "customer_id",
    "customer_credit_data": "customer_id",
    "customer_risk_metrics": "customer_id",
    "policy_details": "customer_id",
    "claims_history": "customer_id",
    "provider_network": "provider_id",
    "transactions": "customer_id",
}

NOT_NULL = {
    "customer_profiles": ("customer_id", "event_timestamp"),
    "customer_credit_data": ("customer_id", "event_timestamp"),
    "customer_risk_metrics": ("customer_id", "event_timestamp"),
    "policy_details": ("policy_id", "customer_id", "event_timestamp"),
    "claims_history": ("claim_id", "customer_id", "event_timestamp"),
    "provider_network": ("provider_id", "event_timestamp"),
    "transactions": ("transaction_id", "customer_id", "event_timestamp"),
}

# VARCHAR(n) lengths declared by the relational source for the columns present
# in the stored tables.
VARCHAR_LENGTH = {
    "customer_profiles": {
        "customer_id": 20, "gender": 10, "marital_status": 20, "occupation": 50,
        "education_level": 50, "state": 2, "zip_code": 10, "urban_rural": 20, "loyalty_tier": 20,
    },
    "customer_credit_data": {"customer_id": 20},
    "customer_risk_metrics": {"customer_id": 20},
    "policy_details": {
        "policy_id": 20, "customer_id": 20, "policy_type": 20, "product_code": 20,
        "policy_start_date": 20, "vehicle_make": 50,
    },
    "claims_history": {
        "claim_id": 20, "customer_id": 20, "policy_id": 20, "provider_id": 20, "claim_type": 30,
        "claim_subtype": 30, "claim_status": 20, "adjuster_id": 20,
    },
    "provider_network": {
        "provider_id": 20, "provider_name": 200, "provider_type": 50, "specialty": 100,
        "network_status": 20, "state": 2, "region": 50, "urban_rural": 20,
    },
    "transactions": {
        "transaction_id": 20, "customer_id": 20, "merchant_id": 20, "currency": 5,
        "transaction_type": 20, "channel": 20, "merchant_category": 50, "merchant_country": 50,
        "device_type": 20, "ip_country": 50,
    },
}

# The consolidated customer view: name and served type of its 41 fields, in
# view order. The first 13 come from the profile, the next 12 from credit
# data and the last 16 from risk metrics.
VIEW_NAME = "customer_consolidated_features"

PROFILE_FIELDS = (
    ("age", "int"), ("gender", "string"), ("marital_status", "string"), ("occupation", "string"),
    ("education_level", "string"), ("state", "string"), ("zip_code", "string"),
    ("urban_rural", "string"), ("region_risk_zone", "int"), ("customer_tenure_months", "int"),
    ("num_policies", "int"), ("loyalty_tier", "string"), ("has_agent", "boolean"),
)
CREDIT_FIELDS = (
    ("credit_score", "int"), ("credit_score_tier", "string"), ("credit_score_change_3m", "int"),
    ("credit_history_length_months", "int"), ("num_credit_accounts", "int"),
    ("num_delinquencies", "int"), ("bankruptcy_flag", "boolean"), ("annual_income", "double"),
    ("debt_to_income_ratio", "float"), ("payment_history_score", "float"),
    ("insurance_score", "int"), ("prior_coverage_lapse", "boolean"),
)
RISK_FIELDS = (
    ("overall_risk_score", "float"), ("claims_risk_score", "float"), ("fraud_risk_score", "float"),
    ("churn_risk_score", "float"), ("num_claims_1y", "int"), ("num_claims_3y", "int"),
    ("total_claims_amount_1y", "double"), ("avg_claim_amount", "double"),
    ("policy_changes_1y", "int"), ("late_payments_1y", "int"), ("inquiry_count_30d", "int"),
    ("driving_violations_3y", "int"), ("at_fault_accidents_3y", "int"), ("dui_flag", "boolean"),
    ("risk_segment", "string"), ("underwriting_tier", "string"),
)
VIEW_FIELDS = PROFILE_FIELDS + CREDIT_FIELDS + RISK_FIELDS
VIEW_FIELD_NAMES = tuple(name for name, _ in VIEW_FIELDS)

# Named feature groups of the consolidated view.
FEATURE_GROUPS: dict[str, tuple[str, ...]] = {
    "basic_5": ("age", "gender", "state", "credit_score", "overall_risk_score"),
    "standard_10": (
        "age", "gender", "state", "region_risk_zone", "credit_score", "insurance_score",
        "overall_risk_score", "claims_risk_score", "num_claims_3y", "customer_tenure_months",
    ),
    "comprehensive_20": (
        "age", "gender", "marital_status", "occupation", "state", "region_risk_zone",
        "customer_tenure_months", "num_policies", "credit_score", "credit_score_tier",
        "insurance_score", "bankruptcy_flag", "overall_risk_score", "claims_risk_score",
        "fraud_risk_score", "num_claims_3y", "avg_claim_amount", "late_payments_1y",
        "risk_segment", "underwriting_tier",
    ),
    "profile": tuple(name for name, _ in PROFILE_FIELDS),
    "credit": tuple(name for name, _ in CREDIT_FIELDS),
    "risk": tuple(name for name, _ in RISK_FIELDS),
    "all": VIEW_FIELD_NAMES,
}

# Output columns of the premium transform, in declared order.
QUOTE_FIELDS = (
    "age_factor", "location_factor", "vehicle_age_factor", "coverage_factor",
    "deductible_credit", "estimated_base_premium", "estimated_monthly_premium",
    "estimated_annual_premium",
)

# Declared inputs of a quote request, in declared order.
REQUEST_FIELDS = (
    ("requested_coverage", "double"), ("requested_deductible", "double"),
    ("policy_type", "string"), ("term_months", "int"), ("additional_drivers", "int"),
    ("vehicle_age", "int"),
)
