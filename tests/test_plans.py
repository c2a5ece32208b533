"""Physical plans: pricing stays in generated code, the point-in-time join
has no nested-loop or cartesian join, scans read only the needed columns,
and top-k per group is limited before its shuffle."""

import contextlib
import io

from pyspark.sql import functions as F

from riskloom.operators.retrieval import attach_request_context
from riskloom.plans import features, request_logs, transactions
from riskloom.sources.tables import query_source


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_pricing_runs_without_python(spark, sf001):
    p = plan(features.quote_requests_quick(spark, sf001))
    assert "PythonUDF" not in p and "EvalPython" not in p


def test_point_in_time_join_has_no_range_join(spark, sf001):
    p = plan(features.build_training_set(spark, sf001))
    assert "NestedLoopJoin" not in p and "CartesianProduct" not in p


def test_windows_have_no_range_join(spark, sf001):
    for df in (transactions.trailing_aggregates(spark, sf001), transactions.transaction_velocity(spark, sf001)):
        p = plan(df)
        assert "NestedLoopJoin" not in p and "CartesianProduct" not in p


def test_service_scans_only_served_columns(spark, sf001):
    p = plan(features.serve_customer_5_features(spark, sf001))
    schemas = [line for line in p.splitlines() if line.startswith("ReadSchema")]
    assert schemas and not any("occupation" in s or "zip_code" in s or "insurance_score" in s for s in schemas)
    assert any("PushedFilters: [IsNotNull(event_timestamp), LessThanOrEqual(event_timestamp" in line for line in p.splitlines())


def test_newest_row_combines_before_shuffle(spark, sf001):
    p = plan(features.consolidate_customer_view(spark, sf001))
    # Each table is aggregated on both sides of its exchange.
    assert p.count("SortAggregate") + p.count("HashAggregate") >= 6


def test_first_errors_are_limited_before_shuffle(spark, sf001):
    p = plan(request_logs.error_samples(spark, sf001))
    assert "WindowGroupLimit" in p


def test_query_source_and_request_context(spark, odd):
    df = query_source(
        spark, odd,
        "SELECT p.customer_id, count(*) AS versions FROM customer_profiles p GROUP BY p.customer_id",
    )
    assert df.count() == spark.read.parquet(f"{odd}/customer_profiles.parquet").select("customer_id").distinct().count()
    req = spark.createDataFrame([("r1",), ("r2",)], "request_id string")
    ctx = spark.createDataFrame([("r1", 250000.0)], "request_id string, requested_coverage double")
    assert attach_request_context(req, {"vehicle_age": 3}).where(F.col("vehicle_age") == 3).count() == 2
    assert attach_request_context(req, ctx).where(F.col("requested_coverage").isNull()).count() == 1
