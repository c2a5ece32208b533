"""The feature-view jobs agree with their DuckDB statements on the shared
tables and on the copy with nulls, repeated rows and repeated keys."""

import pytest

from riskloom.plans import features, features_sql
from tests.support import assert_same_rows, duck

CASES = [
    ("consolidate_customer_view", features_sql.CONSOLIDATE_CUSTOMER_VIEW_SQL),
    ("feature_group_credit", features_sql.FEATURE_GROUP_CREDIT_SQL),
    ("select_features_full_names", features_sql.SELECT_FEATURES_FULL_NAMES_SQL),
    ("lookup_with_default", features_sql.LOOKUP_WITH_DEFAULT_SQL),
    ("multi_view_lookup", features_sql.MULTI_VIEW_LOOKUP_SQL),
    ("ttl_filter_profiles", features_sql.TTL_FILTER_PROFILES_SQL),
    ("conform_schema", features_sql.CONFORM_SCHEMA_SQL),
    ("credit_tier", features_sql.CREDIT_TIER_SQL),
    ("credit_risk_score", features_sql.CREDIT_RISK_SCORE_SQL),
    ("risk_segment", features_sql.RISK_SEGMENT_SQL),
    ("underwriting_tier", features_sql.UNDERWRITING_TIER_SQL),
    ("quote_requests_quick", features_sql.QUOTE_REQUESTS_QUICK_SQL),
    ("serve_premium_only", features_sql.SERVE_PREMIUM_ONLY_SQL),
    ("serve_comprehensive_quote", features_sql.SERVE_COMPREHENSIVE_QUOTE_SQL),
    ("serve_customer_5_features", features_sql.SERVE_CUSTOMER_5_FEATURES_SQL),
    ("serve_customer_baseline", features_sql.SERVE_CUSTOMER_BASELINE_SQL),
    ("premium_request_only", features_sql.PREMIUM_REQUEST_ONLY_SQL),
    ("portfolio_repricing", features_sql.PORTFOLIO_REPRICING_SQL),
    ("build_training_set", features_sql.BUILD_TRAINING_SET_SQL),
    ("validate_requests", features_sql.VALIDATE_REQUESTS_SQL),
    ("request_key_check", features_sql.REQUEST_KEY_CHECK_SQL),
    ("request_claims_features", features_sql.REQUEST_CLAIMS_FEATURES_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, name, sql):
    data_dir = request.getfixturevalue(which)
    got = getattr(features, name)(spark, data_dir)
    assert_same_rows(got, duck(data_dir), sql)


@pytest.mark.parametrize(
    "name",
    ["quote_requests_quick", "serve_customer_5_features", "serve_premium_only", "serve_comprehensive_quote", "serve_customer_baseline"],
)
def test_serving_keeps_one_row_per_request(spark, odd, name):
    requests = spark.read.parquet(f"{odd}/quote_requests.parquet")
    served = getattr(features, name)(spark, odd)
    assert served.count() == requests.count()
    assert served.select("request_id").distinct().count() == requests.select("request_id").distinct().count()
