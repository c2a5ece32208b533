"""Claims, policy, transaction and request-log jobs agree with their DuckDB
statements on the shared tables and on the copy with odd rows."""

import pytest

from riskloom.plans import claims, claims_sql, policies, policies_sql, request_logs, request_logs_sql
from riskloom.plans import transactions, transactions_sql
from tests.support import assert_same_rows, duck

CASES = [
    (claims, "claims_by_customer", claims_sql.CLAIMS_BY_CUSTOMER_SQL),
    (claims, "claims_horizons", claims_sql.CLAIMS_HORIZONS_SQL),
    (claims, "claims_outcome_mix", claims_sql.CLAIMS_OUTCOME_MIX_SQL),
    (claims, "claim_recency", claims_sql.CLAIM_RECENCY_SQL),
    (claims, "enrich_claims", claims_sql.ENRICH_CLAIMS_SQL),
    (claims, "provider_activity", claims_sql.PROVIDER_ACTIVITY_SQL),
    (claims, "provider_risk_review", claims_sql.PROVIDER_RISK_REVIEW_SQL),
    (claims, "claims_triage", claims_sql.CLAIMS_TRIAGE_SQL),
    (claims, "claim_payouts", claims_sql.CLAIM_PAYOUTS_SQL),
    (claims, "preview_rows", claims_sql.PREVIEW_ROWS_SQL),
    (policies, "policy_premiums", policies_sql.POLICY_PREMIUMS_SQL),
    (policies, "policy_start_check", policies_sql.POLICY_START_CHECK_SQL),
    (policies, "policy_key_check", policies_sql.POLICY_KEY_CHECK_SQL),
    (transactions, "trailing_aggregates", transactions_sql.TRAILING_AGGREGATES_SQL),
    (transactions, "transaction_velocity", transactions_sql.TRANSACTION_VELOCITY_SQL),
    (transactions, "daily_transaction_features", transactions_sql.DAILY_TRANSACTION_FEATURES_SQL),
    (request_logs, "benchmark_report", request_logs_sql.BENCHMARK_REPORT_SQL),
    (request_logs, "error_samples", request_logs_sql.ERROR_SAMPLES_SQL),
    (request_logs, "pool_runs", request_logs_sql.POOL_RUNS_SQL),
    (request_logs, "sla_check", request_logs_sql.SLA_CHECK_SQL),
    (request_logs, "baseline_overhead", request_logs_sql.BASELINE_OVERHEAD_SQL),
    (request_logs, "transform_overhead", request_logs_sql.TRANSFORM_OVERHEAD_SQL),
    (request_logs, "ab_comparison", request_logs_sql.AB_COMPARISON_SQL),
    (request_logs, "scaling_fit", request_logs_sql.SCALING_FIT_SQL),
    (request_logs, "batch_efficiency", request_logs_sql.BATCH_EFFICIENCY_SQL),
    (request_logs, "p99_pivot", request_logs_sql.P99_PIVOT_SQL),
    (request_logs, "latency_summary_report", request_logs_sql.LATENCY_SUMMARY_SQL),
]


@pytest.mark.parametrize("module,name,sql", CASES, ids=[c[1] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, module, name, sql):
    data_dir = request.getfixturevalue(which)
    got = getattr(module, name)(spark, data_dir)
    assert_same_rows(got, duck(data_dir), sql)


def test_claims_aggregation_table_agrees_with_parts(spark, odd):
    table = {r["customer_id"]: r for r in claims.build_claims_aggregations(spark, odd).collect()}
    horizons = {r["customer_id"]: r for r in claims.claims_horizons(spark, odd).collect()}
    recency = {r["customer_id"]: r for r in claims.claim_recency(spark, odd).collect()}
    mix = {r["customer_id"]: r for r in claims.claims_outcome_mix(spark, odd).collect()}
    assert set(table) == set(horizons) == set(recency)
    for c, row in table.items():
        h = horizons[c]
        assert row["total_claims_lifetime"] == h["total_claims_lifetime"]
        assert row["claims_count_5y"] == h["claims_count_5y"]
        assert row["total_claims_amount_3y"] == h["total_claims_amount_3y"]
        assert row["days_since_last_claim"] == recency[c]["days_since_last_claim"]
        if c in mix:
            # Claims after the as-of time are left out of the table, never added.
            assert row["fraud_claims_count"] <= mix[c]["fraud_claims_count"]
        else:
            assert row["total_claims_lifetime"] == 0 and row["days_since_last_claim"] == 9999


def test_scaling_fit_worked_example(spark, tmp_path):
    import datetime as dt

    # A made-up request log: three lookup-only services with known mean latency,
    # a failed request that must be ignored, and a service with a transform.
    t = dt.datetime(2026, 6, 30, tzinfo=dt.timezone.utc)
    rows = []
    for i, (svc, ms) in enumerate([("s3", 56.8), ("s12", 63.9), ("s40", 66.9), ("s40", None), ("p", 99.0)]):
        rows.append((f"L{i}", "run1", svc, "python", "CUST00000001", t, 1, 1, "a,b", ms, None, ms is not None, None))
    log = spark.createDataFrame(
        rows,
        "log_id string, run_id string, feature_service string, variant string, entity_key string, request_timestamp timestamp, "
        "batch_size int, concurrency int, features_requested string, latency_ms double, response_time_ms int, success boolean, error string",
    )
    profiles = spark.createDataFrame(
        [("s3", 3, 1, 0, "none", 10), ("s12", 12, 3, 0, "none", 30), ("s40", 40, 3, 0, "none", 75), ("p", 3, 1, 1, "light", 50)],
        "name string, features int, feature_views int, odfvs int, odfv_complexity string, target_p99_ms int",
    )
    log.write.parquet(str(tmp_path / "feature_request_log.parquet"))
    profiles.write.parquet(str(tmp_path / "service_profiles.parquet"))
    got = request_logs.scaling_fit(spark, str(tmp_path)).collect()[0]
    assert got["n_points"] == 3
    assert round(got["slope"], 5) == 0.23348 and round(got["intercept"], 5) == 58.25282
    assert round(got["endpoint_slope"], 5) == 0.27297


def test_benchmark_report_json_nests_scenarios_per_run(spark, odd, tmp_path):
    summary = request_logs.benchmark_summary(spark, odd)
    target = str(tmp_path / "report")
    request_logs.write_benchmark_report(summary, target)
    report = spark.read.json(target)
    per_run = {r["run_id"]: r["n"] for r in summary.groupBy("run_id").count().withColumnRenamed("count", "n").collect()}
    got = {r["run_id"]: r for r in report.collect()}
    assert set(got) == set(per_run)
    for run, row in got.items():
        assert len(row["scenarios"]) == per_run[run]
        first = row["scenarios"][0]
        assert {"feature_service", "variant", "batch_size", "concurrency", "metrics"} <= set(first.asDict())
        assert "p99_ms" in first["metrics"].asDict()
