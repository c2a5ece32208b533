"""Latency verdicts over small, hand-worked request logs."""

import pytest

from riskloom.plans import request_logs, request_logs_sql
from riskloom.schemas import TABLE_DDL
from riskloom.session import new_run_dir
from tests.support import assert_same_rows, duck


@pytest.fixture
def logged(spark):
    """Write a request log of (service, latencies) for one run and return its folder;
    a latency of None is a failed request."""

    def write(**services):
        rows = [{"log_id": f"{s}-{i}", "run_id": "r", "feature_service": s, "variant": "python", "batch_size": 1, "concurrency": 1, "latency_ms": x, "success": x is not None} for s, xs in services.items() for i, x in enumerate(xs)]
        names = spark.createDataFrame([], TABLE_DDL["feature_request_log"]).columns
        folder = new_run_dir(spark, "test-log")
        spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], TABLE_DDL["feature_request_log"]).write.parquet(f"{folder}/feature_request_log.parquet")
        return folder

    return write


def test_overhead_needs_successes_of_both_services(spark, logged):
    folder = logged(
        customer_5_with_premium=[30.0, 34.0], customer_5_features=[20.0], customer_10_with_premium=[40.0], customer_10_features=[None],
        premium_only=[9.0], customer_baseline=[80.0, None],
    )
    got = {r[0]: tuple(r)[1:] for r in request_logs.transform_overhead(spark, folder).collect()}
    assert got == {
        "customer_5": (32.0, 20.0, 12.0, "good"),
        "customer_10": (None, None, None, None),
        "customer_20": (None, None, None, None),
        "customer_40": (None, None, None, None),
        "premium_only_isolated": (9.0, 6.0, 3.0, "excellent"),
    }


def test_calculator_limits_are_strict(spark, logged):
    def verdict(*latencies):
        return tuple(request_logs.calculator_latency_check(spark, logged(premium_only=latencies, quick_quote=[1.0])).first())[2:]

    assert verdict(*[8.0] * 95, *[15.0] * 5)[3:] == (15.0, pytest.approx(1.533, abs=1e-3), False, True, "excellent")
    assert verdict(*[10.0] * 96, *[15.0] * 4)[3:] == (10.0, pytest.approx(0.985, abs=1e-3), True, True, "good")
    assert verdict(19.0, None, 23.0) == (3, 2, 21.0, 23.0, pytest.approx(8**0.5), False, False, "optimize")
    assert verdict(5.0) == (1, 1, 5.0, 5.0, 0.0, True, True, "excellent")
    assert verdict(None) == (1, 0, None, None, None, None, None, None)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_calculator_check_matches_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(request_logs.calculator_latency_check(spark, data_dir), duck(data_dir), request_logs_sql.CALCULATOR_LATENCY_CHECK_SQL)
