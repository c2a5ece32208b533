"""Jobs over the provider network: who is central in it, and who stands out."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators.centrality import hub_ranks
from riskloom.operators.latest import ts_lit
from riskloom.session import use_utc
from riskloom.sources.tables import read_table


def _network_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims billed through a provider of the network."""
    providers = read_table(spark, data_dir, "provider_network").select("provider_id")
    return read_table(spark, data_dir, "claims_history").join(providers, "provider_id", "left_semi")


def provider_network_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every provider's distinct customers and its centrality in the network of
    customers that providers share through claims. The most central provider has
    1, providers without claims 0."""
    ranks = hub_ranks(_network_claims(spark, data_dir), "provider_id", "customer_id").checkpoint()
    highest = ranks.agg(F.max("rank")).first()[0] or 1.0
    return read_table(spark, data_dir, "provider_network").select("provider_id").join(ranks, "provider_id", "left").select(
        "provider_id",
        F.coalesce("members", F.lit(0)).cast("long").alias("linked_customers"),
        F.coalesce(F.col("rank") / highest, F.lit(0.0)).alias("centrality"),
    )


def provider_fraud_watchlist(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2025, 7, 1),
    end: datetime = datetime(2026, 7, 1),
    errors: float = 2.0,
) -> DataFrame:
    """Providers whose claims from ``start`` up to ``end`` lie at least ``errors``
    standard errors above the network, both in their share of referrals to special
    investigations and in their mean fraud score. A provider with few claims needs
    a larger difference."""
    use_utc(spark)
    claims = _network_claims(spark, data_dir).where((F.col("event_timestamp") >= ts_lit(start)) & (F.col("event_timestamp") < ts_lit(end)))
    referred = F.avg(F.coalesce("siu_referral", F.lit(False)).cast("int"))
    score = F.col("fraud_score").cast("double")
    share, mean, deviation = claims.agg(referred, F.avg(score), F.stddev_pop(score)).first()
    by_provider = claims.groupBy("provider_id").agg(
        F.count("*").alias("claim_count"), referred.alias("siu_referral_share"), F.avg(score).alias("avg_fraud_score"), F.count(score).alias("_scores")
    )
    if not deviation or not 0 < share < 1:  # no claims, or none that stand out
        by_provider, share, mean, deviation = by_provider.limit(0), 0.0, 0.0, 0.0
    referred_more = F.col("siu_referral_share") - share >= errors * F.sqrt(share * (1 - share) / F.col("claim_count"))
    scored_higher = F.col("avg_fraud_score") - mean >= errors * deviation / F.sqrt("_scores")
    names = read_table(spark, data_dir, "provider_network").select("provider_id", "provider_name")
    return by_provider.where(referred_more & scored_higher).join(names, "provider_id").select(
        "provider_id", "provider_name", "claim_count", "siu_referral_share", "avg_fraud_score",
        F.lit(share).alias("network_referral_share"), F.lit(mean).alias("network_avg_fraud_score"),
    )
