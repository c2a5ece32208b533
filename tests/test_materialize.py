"""Snapshot versions and incremental materialization."""

import uuid
from datetime import datetime, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from riskloom.operators.latest import between_times, latest_per_key
from riskloom.operators.snapshots import MOST_CHANGES, SnapshotStore, days_between, materialize_incremental, write_by_day
from riskloom.plans import materialize, materialize_sql
from riskloom.session import shared_dir
from riskloom.sources.tables import read_table
from tests.support import assert_same_rows, duck, spark_rows

CASES = [
    ("materialize_customer_snapshot", materialize_sql.MATERIALIZE_CUSTOMER_SNAPSHOT_SQL),
    ("materialize_incremental", materialize_sql.MATERIALIZE_INCREMENTAL_SQL),
    ("incremental_replay", materialize_sql.INCREMENTAL_REPLAY_SQL),
    ("materialize_query_view", materialize_sql.MATERIALIZE_QUERY_VIEW_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, odd, name, sql):
    got = getattr(materialize, name)(spark, odd)
    assert_same_rows(got, duck(odd), sql)


def _root(spark):
    return f"{shared_dir(spark)}/test-store-{uuid.uuid4().hex[:8]}"


def test_rerun_and_resume_change_nothing(spark, odd):
    root = _root(spark)
    first = spark_rows(materialize.materialize_incremental(spark, odd, root=root))
    again = spark_rows(materialize.materialize_incremental(spark, odd, root=root))
    assert sorted(first, key=repr) == sorted(again, key=repr)
    store = SnapshotStore(spark, root)
    assert store.last_run()[0].replace(tzinfo=None) == datetime(2026, 7, 1)


def test_stop_before_record_is_redone(spark, odd):
    root = _root(spark)
    store = SnapshotStore(spark, root)
    history = read_table(spark, odd, "customer_risk_metrics")
    materialize_incremental(store, history, datetime(2026, 6, 15), timedelta(days=7))
    # A stopped run left a version folder but no run entry.
    store.spark.range(1).write.parquet(f"{root}/versions/20260701T000000-stopped")
    assert store.last_run()[0].replace(tzinfo=None) == datetime(2026, 6, 15)
    resumed = materialize_incremental(store, history, datetime(2026, 7, 1), timedelta(days=7))
    assert_same_rows(resumed, duck(odd), materialize_sql.MATERIALIZE_INCREMENTAL_SQL)


def test_versions_are_never_overwritten(spark, odd):
    root = _root(spark)
    a = materialize.materialize_customer_snapshot(spark, odd, root=root)
    files_a = set(a.inputFiles())
    materialize.materialize_customer_snapshot(spark, odd, root=root)
    assert all(spark.read.parquet(f.rsplit("/", 1)[0]).count() >= 0 for f in files_a)
    assert SnapshotStore(spark, root).runs().count() == 2



@settings(max_examples=6, deadline=None)
@given(
    rows=st.lists(
        st.tuples(
            st.sampled_from(["c1", "c2", "c3"]),
            st.integers(min_value=0, max_value=40),
            st.one_of(st.none(), st.integers(min_value=0, max_value=3)),
            st.integers(min_value=0, max_value=9),
        ),
        min_size=1,
        max_size=40,
    ),
    ends=st.lists(st.integers(min_value=1, max_value=40), min_size=1, max_size=5),
)
def test_incremental_equals_full(spark, rows, ends):
    base = datetime(2026, 6, 1)
    history = spark.createDataFrame(
        [(k, base + timedelta(days=d), None if c is None else base + timedelta(hours=c), v) for k, d, c, v in rows],
        "customer_id string, event_timestamp timestamp, created_at timestamp, v int",
    )
    ttl = timedelta(days=7)
    store = SnapshotStore(spark, _root(spark))
    ends = sorted(set(ends))
    for e in ends:
        got = materialize_incremental(store, history, base + timedelta(days=e), ttl)
    last = base + timedelta(days=ends[-1])
    full = latest_per_key(between_times(history, base + timedelta(days=ends[0]) - ttl, last))
    assert sorted(spark_rows(got), key=repr) == sorted(spark_rows(full.select(*history.columns)), key=repr)


def test_snapshot_records_its_range(spark, odd):
    root = _root(spark)
    materialize.materialize_customer_snapshot(spark, odd, root=root)
    runs = SnapshotStore(spark, root).runs().collect()
    assert len(runs) == 1
    assert runs[0]["end"].replace(tzinfo=None) == datetime(2026, 7, 1)
    assert runs[0]["start"].replace(tzinfo=None) == datetime(2026, 6, 1)
    assert spark.read.parquet(runs[0]["path"]).count() > 0


def test_runs_write_only_what_changed_and_compact_now_and_then(spark):
    base = datetime(2026, 6, 1)
    rows = [(f"c{i}", base, None, 0) for i in range(100)]
    rows += [(f"c{d}", base + timedelta(days=d), None, d) for d in range(1, 25)]
    history = spark.createDataFrame(rows, "customer_id string, event_timestamp timestamp, created_at timestamp, v int")
    store = SnapshotStore(spark, _root(spark))
    written = []
    for d in range(25):
        got = materialize_incremental(store, history, base + timedelta(days=d), timedelta(days=7))
        written.append(store.read(store.last_run()[1]).count())
    assert written == [100] + [1] * MOST_CHANGES + [100] + [1] * (24 - MOST_CHANGES - 1)
    assert {r["customer_id"]: r["v"] for r in got.collect()} == {f"c{i}": i if i < 25 else 0 for i in range(100)}
    # A new process finds the same snapshot, and the same place to go on from.
    reopened = SnapshotStore(spark, store.root)
    assert reopened.chain() == store.chain() and len(reopened.chain()) == 25 - MOST_CHANGES - 1
    assert sorted(reopened.current().collect()) == sorted(got.collect())


def test_a_day_is_read_alone(spark):
    base = datetime(2026, 6, 1)
    rows = [(i, base + timedelta(hours=i)) for i in range(96)]
    stored = write_by_day(spark.createDataFrame(rows, "n int, event_timestamp timestamp"), _root(spark))
    day = days_between(stored, base + timedelta(hours=24), base + timedelta(hours=30))
    assert sorted(r["n"] for r in day.collect()) == list(range(24, 48))
    assert "PartitionFilters: [isnotnull(_day" in day._jdf.queryExecution().toString()


def test_a_view_follows_its_query(spark):
    folder = _root(spark)
    t = datetime(2026, 1, 1)
    claims = [
        ("k1", "a", "p1", 5, t, t),
        ("k2", "a", "p1", None, t + timedelta(days=1), None),  # newest of a: its null stays
        ("k3", "a", "none", 7, t + timedelta(days=2), t),  # no such policy
        ("k4", "b", "p1", 1, t, t),
        ("k5", "b", "p1", 2, t, t),  # ties on both times: the greater claim
        ("k6", "b", "p1", 3, t, None),
        ("k7", "c", "p1", 3, datetime(2025, 7, 1), t),
        ("k8", "d", "p1", 3, datetime(2025, 6, 30, 23), t),
    ]
    schema = "claim_id string, customer_id string, policy_id string, claim_amount_requested int, event_timestamp timestamp, created_at timestamp"
    spark.createDataFrame(claims, schema).withColumn("claim_amount_requested", F.col("claim_amount_requested").cast("decimal(15,2)")).write.parquet(f"{folder}/claims_history.parquet")
    spark.createDataFrame([("p1", "Auto")], "policy_id string, policy_type string").write.parquet(f"{folder}/policy_details.parquet")
    got = materialize.materialize_query_view(spark, folder, root=f"{folder}/store")
    assert {r["customer_id"]: (r["claim_id"], r["claim_amount_requested"]) for r in got.collect()} == {"a": ("k2", None), "b": ("k5", 2), "c": ("k7", 3)}
    assert SnapshotStore(spark, f"{folder}/store").last_run()[0] == datetime(2026, 7, 1)

    by_policy = materialize.QueryView("policies", "SELECT policy_id, max(event_timestamp) AS seen, min(created_at) AS made, count(*) AS n FROM claims_history GROUP BY 1", "policy_id", "seen", "made")
    got = materialize.materialize_query_view(spark, folder, by_policy, end=datetime(2026, 1, 2))
    assert [(r["policy_id"], r["n"]) for r in got.collect()] == [("p1", 7)]
