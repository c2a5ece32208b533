"""Calls served by the service they name, snapshot differences, and latency summaries."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from riskloom.operators.snapshots import SnapshotStore
from riskloom.plans import features, request_logs, request_logs_sql
from riskloom.plans.services import SERVICES, serve_calls, unknown_service_calls
from riskloom.schemas import QUOTE_FIELDS, TABLE_DDL, VIEW_FIELD_NAMES, VIEW_FIELDS
from riskloom.session import new_run_dir
from tests.support import assert_same_rows, duck


def test_calls_take_own_inputs_then_the_context(spark):
    nothing = {"policy_type": None, "term_months": None, "additional_drivers": None}
    own = nothing | {"requested_coverage": [250000.0, None, float("nan")], "requested_deductible": [1000.0], "vehicle_age": [1]}
    context = nothing | {"requested_coverage": 50000.0, "requested_deductible": 250.0, "vehicle_age": 9}
    rows = [
        (1, "premium_only", ["a", None, "a"], own, context, None),
        (2, "customer_5_features", ["a", "unknown"], None, None, None),
        (3, "no such service", ["a"], None, None, None),
        (4, None, ["a"], None, None, None),
        (5, "quick_quote", None, None, None, None),
    ]
    calls = spark.createDataFrame(rows, TABLE_DDL["feature_calls"])
    values = {"age": 40, "region_risk_zone": 3, "credit_score": 700, "state": "CA"}
    schema = "customer_id string, " + ", ".join(f"{n} {t}" for n, t in VIEW_FIELDS)
    view = spark.createDataFrame([("a", *[values.get(n) for n in VIEW_FIELD_NAMES])], schema)

    got = {(r.call_id, r.position): r for r in serve_calls(calls, view).collect()}
    assert sorted(got) == [(1, 0), (1, 1), (1, 2), (2, 0), (2, 1)]
    # The first customer has a coverage of its own; the others take the call's 50,000.
    assert got[1, 0].coverage_factor > got[1, 1].coverage_factor == got[1, 2].coverage_factor
    assert len({got[1, i].deductible_credit for i in range(3)}) == 1
    assert got[1, 1].age is None and got[1, 1].estimated_annual_premium > 0
    assert got[1, 0].state is None and got[2, 0].state == "CA"
    assert all(got[2, 0][q] is None for q in QUOTE_FIELDS)
    assert {r.call_id for r in unknown_service_calls(calls).collect()} == {3, 4}


def test_services_return_their_own_number_of_columns():
    assert {s.name: len(s.features) for s in SERVICES.values() if not s.premium} == {
        "customer_5_features": 5, "customer_10_features": 10, "customer_20_features": 20,
        "customer_40_features": 41, "customer_baseline": 41,
    }
    assert len(SERVICES) == 13


def test_changes_turn_the_old_snapshot_into_the_new(spark, sf001):
    def snapshot(as_of):
        view = features.customer_view(spark, sf001, VIEW_FIELD_NAMES, as_of=as_of)
        return {r.customer_id: tuple(r) for r in view.collect()}

    old, new = snapshot("2026-06-15 00:00:00"), snapshot(features.AS_OF)
    changes = features.snapshot_changes(spark, sf001).collect()
    assert {r.customer_id for r in changes} == {c for c in new if new[c] != old.get(c)}
    assert old | {r.customer_id: (r.customer_id, *r[3:]) for r in changes} == new
    for r in changes:
        before = old.get(r.customer_id, [None] * 42)
        differing = [f for f, a, b in zip(VIEW_FIELD_NAMES, before[1:], r[3:]) if r.change == "added" or a != b]
        assert r.changed_fields == differing


def test_the_recorded_versions_are_compared(spark, odd):
    root = new_run_dir(spark, "test-compared")
    store = SnapshotStore(spark, root)
    view = features.customer_view(spark, odd, VIEW_FIELD_NAMES, as_of=features.AS_OF)
    # What was served in June lacked one customer and had another age for a second.
    first, second = (r.customer_id for r in view.orderBy("customer_id").limit(2).collect())
    served = view.where(F.col("customer_id") != first).withColumn("age", F.when(F.col("customer_id") == second, -1).otherwise(F.col("age")))
    store.write_version(served, datetime(2026, 6, 15))
    changes = {r.customer_id: (r.change, r.changed_fields) for r in features.snapshot_changes(spark, odd, root=root).collect()}
    assert changes == {first: ("added", list(VIEW_FIELD_NAMES)), second: ("changed", ["age"])}
    assert store.runs().count() == 2


@pytest.mark.parametrize("name", ["ab_overall", "latency_expectations"])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_latency_summaries_match_sql(spark, request, which, name):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(getattr(request_logs, name)(spark, data_dir), duck(data_dir), getattr(request_logs_sql, f"{name.upper()}_SQL"))
