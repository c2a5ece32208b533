"""Transaction jobs: trailing aggregates, velocity features, daily fraud
features and amount quantiles.

Repeated rows of one transaction (same ``transaction_id``) are identical
copies and count once everywhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators.claims import count_where
from riskloom.operators.prefix import partitions_for, running_totals
from riskloom.session import use_utc
from riskloom.sources.tables import read_table

MICROS = 1_000_000
HOUR = 3600 * MICROS
DAY = 24 * HOUR


def _transactions(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    df = read_table(spark, data_dir, "transactions")
    return df.select(*cols) if cols else df


def _dealt_transactions(spark: SparkSession, data_dir: str, points: int, *cols: str) -> tuple[DataFrame, int]:
    """Each transaction once, and the number of partitions for running totals
    at ``points`` times per transaction."""
    tx = _transactions(spark, data_dir, "transaction_id", *cols)
    parts = partitions_for(spark, tx.count() * points)
    return tx.repartition(parts, "transaction_id").dropDuplicates(["transaction_id"]), parts


def trailing_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per transaction: the customer's 24-hour trailing amount sum and mean and
    one-hour trailing count, over ``(t - w, t]``: running totals at ``t``
    minus running totals at ``t - w``."""
    tx, parts = _dealt_transactions(spark, data_dir, 3, "customer_id", "event_timestamp", "amount")
    t = running_totals(
        tx, "transaction_id", "customer_id", "event_timestamp", {"day": -DAY, "hour": -HOUR}, sums=("amount",), partitions=parts
    )
    n_amounts = F.col("cnt_at_amount") - F.coalesce(F.col("cnt_day_amount"), F.lit(0))
    amount_sum = F.when(
        n_amounts > 0, F.coalesce(F.col("sum_at_amount"), F.lit(0)) - F.coalesce(F.col("sum_day_amount"), F.lit(0))
    ).cast("decimal(25,2)")
    return t.select(
        "transaction_id", "customer_id", "event_timestamp",
        amount_sum.alias("amount_sum_24h"),
        (amount_sum.cast("double") / n_amounts).alias("amount_mean_24h"),
        (F.col("n_at") - F.col("n_hour")).cast("bigint").alias("txn_count_1h"),
    )


def transaction_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per transaction: first-transaction flag, whole minutes since the previous
    one (order by time, then id), and counts in ``[t - 1h, t)`` and
    ``[t - 24h, t)`` (running totals just before ``t`` minus just before
    ``t - w``)."""
    tx, parts = _dealt_transactions(spark, data_dir, 4, "customer_id", "event_timestamp")
    t = running_totals(
        tx, "transaction_id", "customer_id", "event_timestamp",
        {"before": -1, "hour": -(HOUR + 1), "day": -(DAY + 1)}, previous=True, partitions=parts,
    )
    minutes = F.floor((F.unix_micros(F.col("event_timestamp")) - F.unix_micros(F.col("prev_ts"))) / F.lit(60 * MICROS))
    return t.select(
        "transaction_id", "customer_id", "event_timestamp",
        F.col("prev_ts").isNull().alias("is_first_transaction"),
        minutes.cast("bigint").alias("minutes_since_last_txn"),
        (F.col("n_before") - F.col("n_hour")).cast("bigint").alias("txn_count_last_hour"),
        (F.col("n_before") - F.col("n_day")).cast("bigint").alias("txn_count_last_24h"),
    )


def daily_transaction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer and UTC day: counts, amounts, merchants, high-risk
    merchants and foreign-IP activity."""
    use_utc(spark)
    tx = _transactions(
        spark, data_dir, "transaction_id", "customer_id", "event_timestamp", "amount", "transaction_type",
        "merchant_id", "high_risk_merchant_flag", "ip_country",
    ).dropDuplicates(["transaction_id"])
    amount = F.col("amount")
    return tx.groupBy("customer_id", F.to_date("event_timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.sum(amount).alias("total_amount"),
        F.coalesce(F.sum(F.when(F.col("transaction_type") == "Purchase", amount)), F.lit(0).cast("decimal(25,2)")).alias(
            "purchase_amount"
        ),
        F.max(amount).alias("max_amount"),
        F.count_distinct("merchant_id").alias("distinct_merchants"),
        count_where(F.col("high_risk_merchant_flag")).alias("high_risk_merchant_count"),
        count_where(F.col("ip_country").isNotNull() & (F.col("ip_country") != "US")).alias("foreign_ip_count"),
    )


def approx_transaction_amount_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Median and 95th percentile amount per merchant category, within a rank
    error of ``1 / accuracy`` of the category's transactions."""
    tx = (
        _transactions(spark, data_dir, "transaction_id", "merchant_category", "amount")
        .dropDuplicates(["transaction_id"])
        .where(F.col("merchant_category").isNotNull() & F.col("amount").isNotNull())
    )
    q = F.percentile_approx(F.col("amount").cast("double"), [0.5, 0.95], accuracy)
    agg = tx.groupBy("merchant_category").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select("merchant_category", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"))
