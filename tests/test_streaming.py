"""Streaming jobs: final tables equal their batch statements, restarts neither
lose nor repeat rows, and the watermarked windows stay within their bounds."""

import json
import os
import uuid

import pyarrow.parquet as pq
import pytest

from riskloom.schemas import TABLE_DDL
from riskloom.session import shared_dir
from riskloom.streaming import jobs, jobs_sql
from riskloom.streaming.store import ChangeLog
from tests.support import assert_same_rows, duck, spark_rows

CASES = [
    ("ingest_transaction_stream", jobs_sql.INGEST_TRANSACTION_STREAM_SQL),
    ("ingest_claim_stream", jobs_sql.INGEST_CLAIM_STREAM_SQL),
    ("upsert_claim_status_stream", jobs_sql.UPSERT_CLAIM_STATUS_STREAM_SQL),
    ("stream_claims_by_customer", jobs_sql.STREAM_CLAIMS_BY_CUSTOMER_SQL),
    ("push_risk_updates", jobs_sql.PUSH_RISK_UPDATES_SQL),
    ("push_transaction_updates", jobs_sql.PUSH_TRANSACTION_UPDATES_SQL),
    ("stream_latency_by_service", jobs_sql.STREAM_LATENCY_BY_SERVICE_SQL),
    ("enrich_transaction_stream", jobs_sql.ENRICH_TRANSACTION_STREAM_SQL),
]
SOURCE = {
    "ingest_transaction_stream": "transaction_events",
    "ingest_claim_stream": "claim_events",
    "upsert_claim_status_stream": "claim_events",
    "stream_claims_by_customer": "claim_events",
    "push_risk_updates": "customer_risk_metrics",
    "push_transaction_updates": "transactions",
    "stream_latency_by_service": "feature_request_log",
    "enrich_transaction_stream": "transaction_events",
}
#: Stored tables that a stream is joined with.
ALSO = {"enrich_transaction_stream": ("transactions", "customer_profiles", "customer_credit_data", "customer_risk_metrics")}


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_final_table_matches_sql(spark, request, which, name, sql):
    data_dir = request.getfixturevalue(which)
    got = getattr(jobs, name)(spark, data_dir)
    assert_same_rows(got, duck(data_dir), sql)


def _split(src_dir: str, table: str, out_dir: str, parts: int) -> list[str]:
    """Cut one table into ``parts`` files, in stored order."""
    t = pq.read_table(os.path.join(src_dir, f"{table}.parquet"))
    step = -(-t.num_rows // parts)
    paths = []
    for i in range(parts):
        p = os.path.join(out_dir, f"{table}.part{i}.parquet")
        pq.write_table(t.slice(i * step, step), p)
        paths.append(p)
    return paths


@pytest.mark.parametrize("name", [c[0] for c in CASES])
def test_restart_in_many_batches(spark, odd, tmp_path, name):
    """Input arrives as three files, one per micro-batch; the job is stopped
    after the first two and restarted with the third."""
    table = SOURCE[name]
    paths = _split(odd, table, str(tmp_path), 3)
    for other in ALSO.get(name, ()):
        os.symlink(os.path.join(odd, f"{other}.parquet"), tmp_path / f"{other}.parquet")
    staging = tmp_path / "later"
    staging.mkdir()
    held = staging / os.path.basename(paths[2])
    os.rename(paths[2], held)
    root = f"{shared_dir(spark)}/restart-{name}-{uuid.uuid4().hex[:6]}"
    fn = getattr(jobs, name)
    fn(spark, str(tmp_path), root=root, files_per_batch=1)
    os.rename(held, paths[2])
    got = fn(spark, str(tmp_path), root=root, files_per_batch=1)
    again = fn(spark, str(tmp_path), root=root, files_per_batch=1)
    assert sorted(spark_rows(got), key=repr) == sorted(spark_rows(again), key=repr)
    assert_same_rows(got, duck(odd), dict(CASES)[name])


def test_transaction_windows_within_bounds(spark, odd):
    got = {(r[0], r[1]): r for r in spark_rows(jobs.stream_transaction_windows(spark, odd))}
    con = duck(odd)
    sql = jobs_sql.INGEST_TRANSACTION_STREAM_SQL
    full = con.execute(
        f"""WITH x AS ({sql}) SELECT customer_id, time_bucket(INTERVAL 1 HOUR, event_timestamp::TIMESTAMP) AS ws,
        count(*) AS n, sum(amount) AS s FROM x GROUP BY ALL"""
    ).fetchall()
    max_t = con.execute(f"WITH x AS ({sql}) SELECT max(event_timestamp)::TIMESTAMP FROM x").fetchone()[0]
    allowed = {(c, w): (n, s) for c, w, n, s in full}
    for key, row in got.items():
        assert key in allowed
        assert 1 <= row[3] <= allowed[key][0]
    import datetime as dt

    for (c, w), (n, s) in allowed.items():
        if w + dt.timedelta(hours=1) <= max_t - dt.timedelta(minutes=5):
            assert (c, w) in got


def test_trailing_totals_from_tiles(spark, odd):
    got = spark_rows(jobs.stream_trailing_transaction_totals(spark, odd))
    assert got
    con = duck(odd)
    sql = jobs_sql.INGEST_TRANSACTION_STREAM_SQL
    import datetime as dt

    rows = con.execute(f"WITH x AS ({sql}) SELECT customer_id, event_timestamp::TIMESTAMP, amount FROM x").fetchall()
    max_t = max(r[1] for r in rows)
    by_customer = {}
    for c, t, a in rows:
        by_customer.setdefault(c, []).append((t, a))
    emitted = {(r[0], r[1]) for r in got}
    for c, start, end, n, s in got:
        inside = [a for t, a in by_customer[c] if start <= t < end]
        assert n == len(inside)
        assert abs(s - sum(x for x in inside if x is not None)) < 1e-6
    for c, events in by_customer.items():
        for t, _ in events:
            hour = t.replace(minute=0, second=0, microsecond=0)
            for k in range(24):
                start = hour - dt.timedelta(hours=k)
                if start + dt.timedelta(hours=24) <= max_t - dt.timedelta(minutes=5):
                    assert (c, start) in emitted


@pytest.mark.parametrize("name,table", [("ingest_transaction_stream", "transaction_events"), ("ingest_claim_stream", "claim_events")])
def test_quarantine_holds_exactly_the_invalid_messages(spark, odd, name, table):
    root = f"{shared_dir(spark)}/quarantine-{name}-{uuid.uuid4().hex[:6]}"
    getattr(jobs, name)(spark, odd, root=root)
    bad = jobs.quarantined(spark, root)
    got = {(r["msg_offset"], r["msg_partition"], r["msg_value"]) for r in bad.collect()}
    assert bad.where("reason IS NULL").count() == 0
    decoded_sql = jobs_sql.INGEST_TRANSACTION_STREAM_SQL if table == "transaction_events" else jobs_sql.INGEST_CLAIM_STREAM_SQL
    cte = decoded_sql.split("\nSELECT")[0]
    con = duck(odd)
    valid = {r[0] for r in con.execute(f"{cte} SELECT msg_offset FROM ok").fetchall()}
    everything = con.execute(f"SELECT msg_offset, msg_partition, msg_value FROM {table}").fetchall()
    want = {r for r in everything if r[0] not in valid}
    assert got == want


def test_a_claim_counts_for_every_customer_it_named(spark, tmp_path):
    # Made-up messages: claim k moves from customer a to b, and its first event comes last.
    def message(offset, claim, customer, amount, status, time):
        value = {"claim_id": claim, "customer_id": customer, "claim_amount": amount, "claim_type": "Glass", "status": status, "event_timestamp": time}
        return offset, 0, customer, json.dumps(value), None

    rows = [
        message(1, "k", "b", 70.0, "Pending", "2026-06-30 12:00:00"),
        message(2, "m", "a", 5.0, "Closed", "2026-06-30 09:00:00"),
        message(3, "k", "a", 50.0, "Approved", "2026-06-30 11:00:00"),
        message(4, "k", "b", 70.0, "Pending", "2026-06-30 12:00:00"),
    ]
    spark.createDataFrame(rows, TABLE_DDL["claim_events"]).write.parquet(str(tmp_path / "claim_events.parquet"))
    got = jobs.stream_claims_by_customer(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, got)) == [("a", 2, 1, 75.0), ("b", 1, 1, 70.0)]
    status = jobs.upsert_claim_status_stream(spark, str(tmp_path))
    assert {r["claim_id"]: (r["customer_id"], r["claim_status"], r["events"]) for r in status.collect()} == {"k": ("b", "Pending", 2), "m": ("a", "Closed", 1)}


def test_changes_are_merged_now_and_then_and_replays_change_nothing(spark):
    log = ChangeLog(spark, f"{shared_dir(spark)}/changes-{uuid.uuid4().hex[:6]}", "k int, v int", ["k"], merge_every=3)
    assert log.current().collect() == []
    want = {}
    for batch in range(8):
        rows = [(batch, batch), (0, 10 * batch), (batch - 1, -batch)]
        want |= dict(rows)
        for _ in range(2 if batch in (2, 3, 7) else 1):  # some are replayed
            log.append(spark.createDataFrame(list(dict(rows).items()), "k int, v int"), batch)
        assert dict(map(tuple, log.current().collect())) == want
    # The last span starts from a table and holds two batches of its own, one of them twice.
    assert spark.read.parquet(f"{log.root}/tables/2").count() == 7
    assert spark.read.parquet(f"{log.root}/changes/2").select("_batch").distinct().count() == 2
