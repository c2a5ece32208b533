"""Streaming jobs over the raw topics, the request log and pushed rows.

Every job reads its input as a file stream, runs until all available input
is processed (``availableNow``), and keeps its progress in a checkpoint under
``root``; running it again with the same ``root`` resumes where it stopped,
neither losing nor repeating rows (:mod:`riskloom.streaming.store` says how the
results are kept).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators.latest import ts_lit
from riskloom.operators.views import customer_view
from riskloom.plans.services import AS_OF
from riskloom.schemas import TABLE_DDL
from riskloom.session import new_run_dir, use_utc
from riskloom.sources.tables import read_table, stream_table
from riskloom.streaming.decode import CLAIM_PAYLOAD, TRANSACTION_PAYLOAD, decode, payload_columns, quarantine_rows
from riskloom.streaming.store import ChangeLog, read_appended

QUARANTINE_SCHEMA = "msg_offset bigint, msg_partition int, msg_timestamp timestamp, msg_value string, reason string"
TRANSACTION_EVENT_SCHEMA = (
    "transaction_id string, customer_id string, amount double, transaction_type string, "
    "merchant_category string, event_timestamp timestamp"
)
CLAIM_EVENT_SCHEMA = (
    "claim_id string, customer_id string, claim_amount_requested double, claim_type string, "
    "claim_status string, event_timestamp timestamp"
)
CLAIM_RENAMES = {"claim_amount": "claim_amount_requested", "status": "claim_status"}
OPEN_STATUSES = ("Pending", "Under Review")


def _run(stream: DataFrame, root: str, table: ChangeLog | None = None, sink_path: str | None = None) -> None:
    """Process all input there is: append rows to the files of ``sink_path``, or
    changed keys to ``table``."""
    writer = stream.writeStream.option("checkpointLocation", f"{root}/checkpoint")
    if table is not None:
        writer = writer.outputMode("update").foreachBatch(table.append)
    else:
        writer = writer.outputMode("append").format("parquet").option("path", sink_path)
    writer.trigger(availableNow=True).start().awaitTermination()


def quarantined(spark: SparkSession, root: str) -> DataFrame:
    """The invalid messages that an ingesting job with this ``root`` set aside."""
    return read_appended(spark, f"{root}/quarantine", QUARANTINE_SCHEMA)


def _first_payloads(decoded: DataFrame) -> DataFrame:
    """Each transaction once, with the payload of its lowest-offset valid message.
    Every transaction id keeps that payload in Spark's state store."""
    valid = decoded.where(F.col("_valid")).select(*payload_columns(TRANSACTION_PAYLOAD), "msg_offset")
    rest = [c for c, _ in TRANSACTION_PAYLOAD if c != "transaction_id"]
    return valid.groupBy("transaction_id").agg(F.min_by(F.struct(*rest), "msg_offset").alias("_p")).select("transaction_id", "_p.*")


def ingest_transaction_stream(
    spark: SparkSession, data_dir: str, root: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Parse and check transaction messages, quarantine invalid ones with
    their offset and raw text, and keep each transaction once, with the
    payload of its lowest-offset valid message.

    Two queries share the topic: a stateless one appends invalid messages to
    the quarantine; a stateful one appends each micro-batch's touched ids to the
    history's change log. The history is each id's latest entry, so a micro-batch
    costs what it brings, not the size of the history.
    """
    use_utc(spark)
    root = root or new_run_dir(spark, "streams/transactions")
    history = ChangeLog(spark, f"{root}/history", TRANSACTION_EVENT_SCHEMA, ["transaction_id"])
    decoded = decode(stream_table(spark, data_dir, "transaction_events", files_per_batch), TRANSACTION_PAYLOAD)
    _run(quarantine_rows(decoded), f"{root}/quarantine_query", sink_path=f"{root}/quarantine")
    _run(_first_payloads(decoded), f"{root}/history_query", history)
    return history.current()


ENRICHED_SCHEMA = (
    "transaction_id string, customer_id string, amount double, event_timestamp timestamp, fraud_risk_score float, "
    "risk_segment string, usual_purchase double, amount_ratio double"
)


def usual_purchases(transactions: DataFrame, before: str) -> DataFrame:
    """Each customer's mean purchase amount before a time. Copies of a transaction
    count once, null amounts not at all."""
    bought = transactions.where((F.col("transaction_type") == "Purchase") & (F.col("event_timestamp") < ts_lit(before)))
    once = bought.select("transaction_id", "customer_id", "amount").dropDuplicates(["transaction_id"])
    mean = F.sum("amount").cast("double") / F.count("amount")
    return once.where("amount IS NOT NULL").groupBy("customer_id").agg(mean.alias("usual_purchase"))


def enrich_transaction_stream(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    files_per_batch: int | None = None,
    purchases_before: str = "2026-06-30 00:00:00",
) -> DataFrame:
    """Every streamed transaction with its customer's fraud risk, risk segment and
    usual purchase amount, and its own amount as a multiple of that, for fraud
    monitoring. Unknown customers keep their row; late messages are kept.

    The features come from stored tables. They are computed and written once when
    the job starts, not in every micro-batch, and the stream is joined with that
    table. Rows written before a restart keep the features they were served with.
    """
    use_utc(spark)
    root = root or new_run_dir(spark, "streams/enriched")
    view = customer_view(spark, data_dir, ["fraud_risk_score", "risk_segment"], as_of=AS_OF)
    stored = new_run_dir(spark, "streams/customer_features")
    view.join(usual_purchases(read_table(spark, data_dir, "transactions"), purchases_before), "customer_id", "full").write.parquet(stored)
    features = spark.read.parquet(stored)

    enriched = ChangeLog(spark, f"{root}/transactions", ENRICHED_SCHEMA, ["transaction_id"])
    decoded = decode(stream_table(spark, data_dir, "transaction_events", files_per_batch), TRANSACTION_PAYLOAD)
    ratio = F.when(F.col("usual_purchase") != 0, F.col("amount") / F.col("usual_purchase"))
    joined = _first_payloads(decoded).join(features, "customer_id", "left").withColumn("amount_ratio", ratio)
    _run(joined.select(*enriched.columns), root, enriched)
    return enriched.current()


def ingest_claim_stream(
    spark: SparkSession, data_dir: str, root: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Parse and check claim-event messages, quarantine invalid ones, and
    append each distinct valid event once under the batch table's names.
    Re-sent copies are dropped by a streaming de-duplication on the whole
    payload, whose seen payloads live in Spark's state store."""
    use_utc(spark)
    root = root or new_run_dir(spark, "streams/claims")
    decoded = decode(stream_table(spark, data_dir, "claim_events", files_per_batch), CLAIM_PAYLOAD)
    _run(quarantine_rows(decoded), f"{root}/quarantine_query", sink_path=f"{root}/quarantine")
    events = decoded.where(F.col("_valid")).select(*payload_columns(CLAIM_PAYLOAD, CLAIM_RENAMES)).dropDuplicates()
    _run(events, f"{root}/history_query", sink_path=f"{root}/history")
    return read_appended(spark, f"{root}/history", CLAIM_EVENT_SCHEMA)


CLAIM_STATUS_SCHEMA = "claim_id string, customer_id string, claim_amount double, claim_type string, claim_status string, status_time timestamp"


def _claim_events(spark: SparkSession, data_dir: str, files_per_batch: int | None) -> DataFrame:
    decoded = decode(stream_table(spark, data_dir, "claim_events", files_per_batch), CLAIM_PAYLOAD)
    return decoded.where(F.col("_valid")).select(*payload_columns(CLAIM_PAYLOAD, {"status": "claim_status"}), "msg_offset")


def _keep_claim_status(events: DataFrame, root: str) -> DataFrame:
    """The current status of every claim: its event with the greatest event time,
    ties to the greatest offset, so a late older event never wins."""
    status = ChangeLog(events.sparkSession, f"{root}/status", CLAIM_STATUS_SCHEMA, ["claim_id"])
    newest = F.max(F.struct(F.col("event_timestamp").alias("status_time"), "msg_offset", "customer_id", "claim_amount", "claim_type", "claim_status"))
    _run(events.groupBy("claim_id").agg(newest.alias("_e")).select("claim_id", "_e.*").select(*status.columns), f"{root}/status_query", status)
    return status.current()


def upsert_claim_status_stream(
    spark: SparkSession, data_dir: str, root: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Keep a current-status table per claim from the claim-event stream: the
    valid event with the greatest event time (ties to the greatest offset),
    so a late older event never overwrites a newer status, and the number of
    distinct valid events.

    Two queries share the topic, because they keep different state: one holds each
    claim's newest event, the other drops re-sent payloads and counts the rest."""
    use_utc(spark)
    root = root or new_run_dir(spark, "streams/claim_status")
    events = _claim_events(spark, data_dir, files_per_batch)
    status = _keep_claim_status(events, root)
    counts = ChangeLog(spark, f"{root}/counts", "claim_id string, events bigint", ["claim_id"])
    _run(events.drop("msg_offset").dropDuplicates().groupBy("claim_id").agg(F.count("*").alias("events")), f"{root}/counts_query", counts)
    return status.join(counts.current(), "claim_id")


def stream_claims_by_customer(
    spark: SparkSession, data_dir: str, root: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Per customer: claims, open claims and the total amount of their current
    events. A claim counts for every customer that its valid messages name, also
    when a later one moved it to somebody else.

    Each micro-batch updates the claims' current status and appends new pairs of
    claim and customer; the totals are the sums over both."""
    use_utc(spark)
    root = root or new_run_dir(spark, "streams/claims_by_customer")
    events = _claim_events(spark, data_dir, files_per_batch)
    status = _keep_claim_status(events, root)
    _run(events.select("claim_id", "customer_id").dropDuplicates(), f"{root}/customers_query", sink_path=f"{root}/customers")
    named = read_appended(spark, f"{root}/customers", "claim_id string, customer_id string")
    return named.join(status.drop("customer_id"), "claim_id").groupBy("customer_id").agg(
        F.count("*").alias("claims"),
        F.count_if(F.col("claim_status").isin(*OPEN_STATUSES)).alias("open_claims"),
        F.sum("claim_amount").alias("latest_amount_total"),
    )


def push_risk_updates(
    spark: SparkSession, data_dir: str, root: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Apply pushed risk rows per micro-batch: append every pushed row to the
    risk history once per batch id, and keep the online snapshot (newest row
    per customer by event time, then creation time, null lowest; an older row
    arriving later never wins) in Spark's state store, appending each batch's
    changed customers to the snapshot's change log."""
    use_utc(spark)
    root = root or new_run_dir(spark, "streams/risk_push")
    schema = TABLE_DDL["customer_risk_metrics"]
    columns = spark.createDataFrame([], schema).columns
    changes = ChangeLog(spark, f"{root}/snapshot", schema, ["customer_id"])
    pushed = stream_table(spark, data_dir, "customer_risk_metrics", files_per_batch)

    _run(pushed, f"{root}/history_query", sink_path=f"{root}/history")
    rest = [c for c in columns if c not in ("customer_id", "event_timestamp", "created_at")]
    newest = pushed.groupBy("customer_id").agg(
        F.max(F.struct("event_timestamp", "created_at", *rest)).alias("_row")
    ).select("customer_id", *[F.col("_row")[c].alias(c) for c in columns if c != "customer_id"])
    _run(newest, f"{root}/snapshot_query", changes)
    return changes.current()


def push_transaction_updates(
    spark: SparkSession, data_dir: str, root: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Apply pushed transactions per micro-batch: append them to history once
    per batch id, and keep each customer's latest transaction (greatest event
    time, then id) and count of distinct transactions in Spark's state store,
    appending each batch's changed customers to the snapshot's change log."""
    use_utc(spark)
    root = root or new_run_dir(spark, "streams/transaction_push")
    schema = "customer_id string, transaction_id string, amount decimal(15,2), event_timestamp timestamp, transactions_pushed bigint"
    changes = ChangeLog(spark, f"{root}/snapshot", schema, ["customer_id"])
    pushed = stream_table(spark, data_dir, "transactions", files_per_batch)

    _run(pushed, f"{root}/history_query", sink_path=f"{root}/history")
    latest = (
        pushed.dropDuplicates(["transaction_id"])
        .groupBy("customer_id")
        .agg(F.max(F.struct("event_timestamp", "transaction_id", "amount")).alias("c"), F.count(F.lit(1)).alias("n"))
        .select(
            "customer_id", F.col("c.transaction_id").alias("transaction_id"), F.col("c.amount").alias("amount"),
            F.col("c.event_timestamp").alias("event_timestamp"), F.col("n").alias("transactions_pushed"),
        )
    )
    _run(latest, f"{root}/snapshot_query", changes)
    return changes.current()


def stream_transaction_windows(
    spark: SparkSession, data_dir: str, root: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Hourly event-time windows of valid transactions per customer under a
    five-minute watermark. Re-sent copies count once; a window is emitted
    once the watermark passes its end, and later messages for it are dropped."""
    use_utc(spark)
    root = root or new_run_dir(spark, "streams/transaction_windows")
    decoded = decode(stream_table(spark, data_dir, "transaction_events", files_per_batch), TRANSACTION_PAYLOAD)
    events = (
        decoded.where(F.col("_valid"))
        .select(*payload_columns(TRANSACTION_PAYLOAD))
        .withWatermark("event_timestamp", "5 minutes")
        .select("customer_id", "transaction_id", "amount", F.window("event_timestamp", "1 hour").alias("w"))
        .dropDuplicates(["transaction_id", "w"])
    )
    windows = events.groupBy("customer_id", "w").agg(
        F.count(F.lit(1)).alias("txn_count"), F.sum("amount").alias("amount_sum")
    ).select(
        "customer_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "txn_count", "amount_sum"
    )
    out = f"{root}/windows"
    _run(windows, root, sink_path=out)
    return spark.read.schema(
        "customer_id string, window_start timestamp, window_end timestamp, txn_count bigint, amount_sum double"
    ).parquet(out)


def stream_latency_by_service(
    spark: SparkSession, data_dir: str, root: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Per service and five-minute window of request time: requests,
    successes and mean successful latency, counting every row however late."""
    use_utc(spark)
    root = root or new_run_dir(spark, "streams/latency")
    schema = "feature_service string, window_start timestamp, requests bigint, successes bigint, mean_latency_ms double"
    changes = ChangeLog(spark, f"{root}/table", schema, ["feature_service", "window_start"])
    log = stream_table(spark, data_dir, "feature_request_log", files_per_batch)
    ok = F.coalesce(F.col("success"), F.lit(False)) & F.col("latency_ms").isNotNull()
    agg = log.groupBy("feature_service", F.window("request_timestamp", "5 minutes").alias("w")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(ok).alias("successes"),
        F.avg(F.when(ok, F.col("latency_ms"))).alias("mean_latency_ms"),
    ).select("feature_service", F.col("w.start").alias("window_start"), "requests", "successes", "mean_latency_ms")
    _run(agg, root, changes)
    return changes.current()


def stream_trailing_transaction_totals(
    spark: SparkSession, data_dir: str, root: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """24-hour trailing transaction count and amount per customer, sliding
    every hour, on the transaction stream under a five-minute watermark.

    Valid transactions are first summed into hourly tiles per customer; the
    tiles are then re-aggregated by a 24-hour window sliding by one hour. Each
    transaction lands in one tile instead of being copied into 24 overlapping
    windows, and the state holds sums and counts, never rows. A window is
    emitted once the watermark passes its end.
    """
    use_utc(spark)
    root = root or new_run_dir(spark, "streams/trailing_totals")
    decoded = decode(stream_table(spark, data_dir, "transaction_events", files_per_batch), TRANSACTION_PAYLOAD)
    events = (
        decoded.where(F.col("_valid"))
        .select(*payload_columns(TRANSACTION_PAYLOAD))
        .withWatermark("event_timestamp", "5 minutes")
        .select("customer_id", "transaction_id", "amount", F.window("event_timestamp", "1 hour").alias("tile"))
        .dropDuplicates(["transaction_id", "tile"])
    )
    tiles = events.groupBy("customer_id", "tile").agg(
        F.count(F.lit(1)).alias("tile_count"), F.sum("amount").alias("tile_amount")
    )
    trailing = tiles.groupBy(
        "customer_id", F.window(F.window_time("tile"), "24 hours", "1 hour").alias("w")
    ).agg(F.sum("tile_count").alias("txn_count_24h"), F.sum("tile_amount").alias("amount_sum_24h"))
    out = f"{root}/trailing"
    _run(
        trailing.select(
            "customer_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
            "txn_count_24h", "amount_sum_24h",
        ),
        root,
        sink_path=out,
    )
    return spark.read.schema(
        "customer_id string, window_start timestamp, window_end timestamp, txn_count_24h bigint, amount_sum_24h double"
    ).parquet(out)
