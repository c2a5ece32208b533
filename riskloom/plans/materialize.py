"""Materialization jobs: online snapshot versions of the consolidated view and of
views defined by a query, and incremental materialization of the risk snapshot."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators.latest import between_times, latest_per_key
from riskloom.operators.snapshots import SnapshotStore, days_between, materialize_range, write_by_day
from riskloom.operators.snapshots import materialize_incremental as merge_since_last
from riskloom.operators.views import customer_view
from riskloom.schemas import TABLE_DDL, VIEW_FIELD_NAMES, VIEW_NAME
from riskloom.session import new_run_dir, shared_dir, use_utc
from riskloom.sources.tables import query_source, read_table

RISK_TTL = timedelta(days=7)


def materialize_customer_snapshot(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2026, 6, 1),
    end: datetime = datetime(2026, 7, 1),
    root: str | None = None,
) -> DataFrame:
    """Materialize the consolidated view over ``[start, end]`` (newest row per
    customer in each table within the range) as a new snapshot version that
    records ``end``; return the version read back."""
    use_utc(spark)
    store = SnapshotStore(spark, root or f"{shared_dir(spark)}/snapshots/{VIEW_NAME}")
    view = customer_view(spark, data_dir, VIEW_FIELD_NAMES, as_of=end, start=start, with_times=True)
    return materialize_range(store, view, start, end)


def materialize_incremental(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Two runs over the risk history: a first run ending 2026-06-15 and an
    incremental run ending 2026-07-01; return the snapshot after the second.
    Rerunning either run, or resuming after a stop, gives the same snapshot."""
    use_utc(spark)
    store = SnapshotStore(spark, root or new_run_dir(spark, "snapshots/risk_incremental"), TABLE_DDL["customer_risk_metrics"])
    history = read_table(spark, data_dir, "customer_risk_metrics")
    merge_since_last(store, history, datetime(2026, 6, 15), RISK_TTL)
    return merge_since_last(store, history, datetime(2026, 7, 1), RISK_TTL)


def incremental_replay(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Daily incremental runs of the risk snapshot with ends 2026-06-02 to
    2026-07-01; return the final snapshot, equal to one full materialization
    over 2026-05-26 to 2026-07-01. The history is first stored by day, so that
    each run reads only its own day."""
    use_utc(spark)
    root = root or new_run_dir(spark, "snapshots/risk_replay")
    store = SnapshotStore(spark, root, TABLE_DDL["customer_risk_metrics"])
    first, last = datetime(2026, 6, 2), datetime(2026, 7, 1)
    reached = store.last_run()
    start = reached[0] if reached else first - RISK_TTL
    history = between_times(read_table(spark, data_dir, "customer_risk_metrics"), start, last)
    stored = write_by_day(history, new_run_dir(spark, "snapshots/risk_by_day"))
    end = first
    while end <= last:
        if start < end:
            merge_since_last(store, days_between(stored, start, end), end, RISK_TTL)
            start = end
        end += timedelta(days=1)
    return store.current()


@dataclass(frozen=True)
class QueryView:
    """A feature view whose source is a SQL query over the stored tables. The
    query returns the view's columns, the key and both times among them."""

    name: str
    query: str
    key: str = "customer_id"
    event_time: str = "event_timestamp"
    created_time: str = "created_timestamp"


LATEST_CLAIM = QueryView(
    "latest_claim_with_policy",
    """SELECT c.customer_id, c.claim_id, c.claim_type, c.claim_amount_requested, p.policy_type, p.coverage_amount,
    c.event_timestamp, c.created_at AS created_timestamp
FROM claims_history c JOIN policy_details p ON c.policy_id = p.policy_id""",
)


def materialize_query_view(
    spark: SparkSession,
    data_dir: str,
    view: QueryView = LATEST_CLAIM,
    start: datetime = datetime(2025, 7, 1),
    end: datetime = datetime(2026, 7, 1),
    root: str | None = None,
) -> DataFrame:
    """Materialize a view defined by query text over ``[start, end]``: each key's
    newest row by event time, then creation time (null lowest), then the other
    columns in their order. It is taken whole; its nulls are never filled from
    older rows. The rows are written as a new snapshot version that records
    ``end``, and read back. By default: each customer's latest claim with the
    policy it was made on."""
    use_utc(spark)
    store = SnapshotStore(spark, root or f"{shared_dir(spark)}/snapshots/{view.name}")
    rows = between_times(query_source(spark, data_dir, view.query), start, end, view.event_time)
    return materialize_range(store, latest_per_key(rows, view.key, (view.event_time, view.created_time)), start, end)
