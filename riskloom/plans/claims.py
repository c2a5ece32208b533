"""Claims jobs: per-customer claim features, provider activity and review,
triage context, payout estimates and the claims aggregation table."""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.rounding import round_scaled
from riskloom.operators.claims import (
    FRAUD_SCORE_THRESHOLD,
    OPEN_STATUSES,
    count_where,
    days_between,
    line_of_business,
    share_where,
    whole_days_since,
    with_customers,
    years_before,
)
from riskloom.operators.latest import ts_lit
from riskloom.operators.ordering import count_earlier
from riskloom.session import new_run_dir, use_utc
from riskloom.sources.tables import read_table

AS_OF = "2026-07-01 00:00:00"


def _claims(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "claims_history")


def claims_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer with claims: count, requested and approved amounts,
    referrals, mean fraud score, settlement days and litigation rate."""
    claims = _claims(spark, data_dir)
    req = F.col("claim_amount_requested")
    return claims.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("claim_count"),
        F.sum(req).alias("total_requested"),
        F.avg(req.cast("double")).alias("avg_requested"),
        F.max(req).alias("max_requested"),
        F.sum("claim_amount_approved").alias("total_approved"),
        count_where(F.col("siu_referral")).alias("siu_referral_count"),
        F.avg(F.col("fraud_score").cast("double")).alias("avg_fraud_score"),
        F.avg(F.col("days_to_settlement").cast("double")).alias("avg_settlement_days"),
        F.avg(F.col("litigation_flag").cast("int")).alias("litigation_rate"),
    )


def _horizon_aggs(as_of: str) -> dict:
    ts = F.col("event_timestamp")
    claim = F.col("_is_claim") & (ts <= ts_lit(as_of))
    within = {n: claim & (ts > ts_lit(years_before(as_of, n))) for n in (1, 3, 5)}
    req = F.col("claim_amount_requested")
    zero = F.lit(0).cast("decimal(25,2)")
    return {
        "total_claims_lifetime": count_where(claim),
        "claims_count_1y": count_where(within[1]),
        "claims_count_3y": count_where(within[3]),
        "claims_count_5y": count_where(within[5]),
        "total_claims_amount_1y": F.coalesce(F.sum(F.when(within[1], req)), zero),
        "total_claims_amount_3y": F.coalesce(F.sum(F.when(within[3], req)), zero),
    }


def claims_horizons(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Claim counts over 1, 3 and 5 years and requested sums over 1 and 3
    years, for every customer known to profiles or claims."""
    use_utc(spark)
    rows = with_customers(_claims(spark, data_dir), read_table(spark, data_dir, "customer_profiles"))
    aggs = _horizon_aggs(as_of)
    return rows.groupBy("customer_id").agg(*[c.alias(n) for n, c in aggs.items()])


def _outcome_aggs() -> dict:
    status, claim = F.col("claim_status"), F.col("_is_claim")
    req, appr = F.col("claim_amount_requested"), F.col("claim_amount_approved")
    ratio = F.when(req.isNotNull() & appr.isNotNull() & (req > 0), appr.cast("double") / req.cast("double"))
    line = line_of_business(F.col("claim_type"))
    return {
        "pct_claims_approved": share_where(status == "Approved", claim),
        "pct_claims_denied": share_where(status == "Denied", claim),
        "avg_approval_ratio": F.avg(ratio),
        "fraud_claims_count": count_where(F.col("fraud_score") >= FRAUD_SCORE_THRESHOLD),
        "suspicious_claim_ratio": share_where(F.col("suspicious_indicators_count") > 0, claim),
        "auto_claims_count": count_where(line == "auto"),
        "property_claims_count": count_where(line == "property"),
        "liability_claims_count": count_where(line == "liability"),
        "medical_claims_count": count_where(line == "medical"),
    }


def claims_outcome_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer with claims: outcome shares, approval ratio, fraud and
    suspicious claims, and counts by line of business."""
    aggs = _outcome_aggs()
    return _claims(spark, data_dir).withColumn("_is_claim", F.lit(True)).groupBy("customer_id").agg(*[c.alias(n) for n, c in aggs.items()])


def claim_recency(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Mean gap between claims and days since the last claim per customer,
    0 below two claims and 9999 without claims."""
    use_utc(spark)
    rows = with_customers(_claims(spark, data_dir), read_table(spark, data_dir, "customer_profiles"))
    ts = F.col("event_timestamp")
    counted = F.col("_is_claim") & (ts <= ts_lit(as_of))
    agg = rows.groupBy("customer_id").agg(
        count_where(counted).alias("claim_count"),
        F.min(F.when(counted, ts)).alias("_first"),
        F.max(F.when(counted, ts)).alias("_last"),
    )
    n = F.col("claim_count")
    return agg.select(
        "customer_id",
        "claim_count",
        F.when(n < 2, F.lit(0.0))
        .otherwise(days_between(F.col("_last"), F.col("_first")) / (n - 1))
        .alias("avg_days_between_claims"),
        F.coalesce(whole_days_since(F.col("_last"), as_of), F.lit(9999)).alias("days_since_last_claim"),
    )


def enrich_claims(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Every claim with eight claim aggregates of its customer."""
    use_utc(spark)
    claims = _claims(spark, data_dir)
    ts = F.col("event_timestamp")
    req = F.col("claim_amount_requested")
    per_customer = (
        claims.where(ts <= ts_lit(as_of))
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("total_claims_lifetime"),
            count_where(ts > ts_lit(years_before(as_of, 1))).alias("claims_count_1y"),
            F.sum(req).alias("total_claims_amount_lifetime"),
            F.avg(req.cast("double")).alias("avg_claim_amount"),
            F.max(req).alias("max_claim_amount"),
            count_where(F.col("siu_referral")).alias("siu_referral_count"),
            whole_days_since(F.max(ts), as_of).alias("days_since_last_claim"),
        )
        .withColumn(
            "claim_frequency_score",
            F.least(F.col("total_claims_lifetime") / F.lit(3.0), F.lit(1.0)),
        )
    )
    out = claims.select("claim_id", "customer_id").join(per_customer, "customer_id", "left")
    return out.select(
        "claim_id", "customer_id",
        F.coalesce(F.col("total_claims_lifetime"), F.lit(0)).cast("bigint").alias("total_claims_lifetime"),
        F.coalesce(F.col("claims_count_1y"), F.lit(0)).cast("bigint").alias("claims_count_1y"),
        "total_claims_amount_lifetime", "avg_claim_amount", "max_claim_amount",
        F.coalesce(F.col("siu_referral_count"), F.lit(0)).cast("bigint").alias("siu_referral_count"),
        "days_since_last_claim",
        F.coalesce(F.col("claim_frequency_score"), F.lit(0.0)).alias("claim_frequency_score"),
    )


def provider_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per provider and calendar month: claims, distinct customers, mean
    requested amount and referrals."""
    use_utc(spark)
    claims = _claims(spark, data_dir).where(F.col("provider_id").isNotNull())
    month = F.trunc(F.to_date(F.col("event_timestamp")), "month")
    return claims.groupBy("provider_id", month.alias("month")).agg(
        F.count(F.lit(1)).alias("claim_count"),
        F.count_distinct("customer_id").alias("distinct_customers"),
        F.avg(F.col("claim_amount_requested").cast("double")).alias("avg_requested"),
        count_where(F.col("siu_referral")).alias("siu_referrals"),
    )


def provider_risk_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every network provider with the volume, referral share, mean fraud
    score and requested total of the claims billed through it."""
    providers = read_table(spark, data_dir, "provider_network").select(
        "provider_id", "provider_name", "network_status", "suspended_flag"
    )
    per_provider = (
        _claims(spark, data_dir)
        .where(F.col("provider_id").isNotNull())
        .groupBy("provider_id")
        .agg(
            F.count(F.lit(1)).alias("claim_count"),
            share_where(F.col("siu_referral")).alias("siu_referral_share"),
            F.avg(F.col("fraud_score").cast("double")).alias("avg_fraud_score"),
            F.sum("claim_amount_requested").alias("total_requested"),
        )
    )
    out = providers.join(per_provider, "provider_id", "left")
    return out.select(
        "provider_id", "provider_name", "network_status", "suspended_flag",
        F.coalesce(F.col("claim_count"), F.lit(0)).cast("bigint").alias("claim_count"),
        "siu_referral_share", "avg_fraud_score",
        F.coalesce(F.col("total_requested"), F.lit(0).cast("decimal(25,2)")).alias("total_requested"),
    )


def claims_triage(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Open claims with fraud score, the customer's earlier claims, the
    provider's standing and days open."""
    use_utc(spark)
    claims = _claims(spark, data_dir).select(
        "claim_id", "customer_id", "provider_id", "claim_status", "fraud_score", "event_timestamp"
    )
    open_claims = count_earlier(
        claims, "customer_id", "event_timestamp", "claim_id", out="prior_claims",
        asked=F.col("claim_status").isin(*OPEN_STATUSES),
    )
    providers = read_table(spark, data_dir, "provider_network").select(
        "provider_id",
        F.col("suspended_flag").alias("provider_suspended"),
        F.col("quality_score").alias("provider_quality_score"),
    )
    out = open_claims.join(providers, "provider_id", "left")
    return out.select(
        "claim_id", "customer_id", "claim_status", "fraud_score", "prior_claims",
        "provider_suspended", "provider_quality_score",
        whole_days_since(F.col("event_timestamp"), as_of).alias("days_open"),
    )


def claim_payouts(
    spark: SparkSession, data_dir: str, approval_ratio: float = 0.85, paid_ratio: float = 0.95
) -> DataFrame:
    """Estimated approved and paid amounts of every claim under given ratios."""
    ratio = min(max(approval_ratio, 0.0), 1.0)
    claims = _claims(spark, data_dir).where(F.col("claim_amount_requested").isNotNull())
    approved = F.col("claim_amount_requested").cast("double") * F.lit(ratio)
    return claims.select(
        "claim_id",
        round_scaled(approved, 2).alias("approved_estimate"),
        round_scaled(approved * F.lit(paid_ratio), 2).alias("paid_estimate"),
    )


def preview_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` claims by claim id with their main fields."""
    return (
        _claims(spark, data_dir)
        .select("claim_id", "customer_id", "claim_type", "claim_status", "claim_amount_requested", "event_timestamp")
        .orderBy("claim_id")
        .limit(n)
    )


def approx_provider_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims and an estimate (within a few percent) of distinct customers per provider."""
    claims = _claims(spark, data_dir).where(F.col("provider_id").isNotNull())
    return claims.groupBy("provider_id").agg(
        F.count(F.lit(1)).alias("claim_count"),
        F.approx_count_distinct("customer_id", rsd=0.01).alias("customers_estimate"),
    )


def claims_aggregation_table(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """The 25-feature claims aggregation table for every customer known to
    profiles or claims, in one aggregation: counts and amounts over horizons,
    outcome mix, recency, settlement and litigation. Customers without claims
    get zeros, and 9999 days since the last claim. Claims after ``as_of`` are
    left out."""
    use_utc(spark)
    claims = _claims(spark, data_dir).where(F.col("event_timestamp") <= ts_lit(as_of))
    rows = with_customers(claims, read_table(spark, data_dir, "customer_profiles"))
    ts = F.col("event_timestamp")
    req = F.col("claim_amount_requested")
    aggs = {
        **_horizon_aggs(as_of),
        "total_claims_amount_lifetime": F.coalesce(F.sum(req), F.lit(0).cast("decimal(25,2)")),
        "_avg": F.avg(req.cast("double")),
        "max_claim_amount": F.max(req),
        "_first": F.min(F.when(F.col("_is_claim"), ts)),
        "_last": F.max(F.when(F.col("_is_claim"), ts)),
        **{n: c for n, c in _outcome_aggs().items()},
        "siu_referral_count": count_where(F.col("siu_referral")),
        "avg_settlement_days": F.avg(F.col("days_to_settlement").cast("double")),
        "litigation_rate": F.avg(F.when(F.col("_is_claim"), F.col("litigation_flag").cast("int"))),
    }
    agg = rows.groupBy("customer_id").agg(*[c.alias(n) for n, c in aggs.items()])
    n = F.col("total_claims_lifetime")
    has = n > 0

    def dec(c, t: str):
        return F.coalesce(c, F.lit(0)).cast(t)

    def share(name: str):
        return F.when(has, F.col(name)).otherwise(F.lit(0.0))

    return agg.select(
        "customer_id",
        n.cast("int").alias("total_claims_lifetime"),
        F.col("claims_count_1y").cast("int").alias("claims_count_1y"),
        F.col("claims_count_3y").cast("int").alias("claims_count_3y"),
        F.col("claims_count_5y").cast("int").alias("claims_count_5y"),
        F.col("total_claims_amount_lifetime").cast("decimal(15,2)").alias("total_claims_amount_lifetime"),
        F.col("total_claims_amount_1y").cast("decimal(15,2)").alias("total_claims_amount_1y"),
        F.col("total_claims_amount_3y").cast("decimal(15,2)").alias("total_claims_amount_3y"),
        dec(F.col("_avg"), "decimal(15,2)").alias("avg_claim_amount"),
        dec(F.col("max_claim_amount"), "decimal(15,2)").alias("max_claim_amount"),
        dec(F.when(n >= 2, days_between(F.col("_last"), F.col("_first")) / (n - 1)), "decimal(10,2)").alias(
            "avg_days_between_claims"
        ),
        F.coalesce(whole_days_since(F.col("_last"), as_of), F.lit(9999)).alias("days_since_last_claim"),
        F.least(n / F.lit(3.0), F.lit(1.0)).cast("decimal(5,2)").alias("claim_frequency_score"),
        dec(share("pct_claims_approved"), "decimal(5,2)").alias("pct_claims_approved"),
        dec(share("pct_claims_denied"), "decimal(5,2)").alias("pct_claims_denied"),
        dec(F.col("avg_approval_ratio"), "decimal(5,2)").alias("avg_approval_ratio"),
        F.col("fraud_claims_count").cast("int").alias("fraud_claims_count"),
        F.col("siu_referral_count").cast("int").alias("siu_referral_count"),
        dec(share("suspicious_claim_ratio"), "decimal(5,2)").alias("suspicious_claim_ratio"),
        F.col("auto_claims_count").cast("int").alias("auto_claims_count"),
        F.col("property_claims_count").cast("int").alias("property_claims_count"),
        F.col("liability_claims_count").cast("int").alias("liability_claims_count"),
        F.col("medical_claims_count").cast("int").alias("medical_claims_count"),
        dec(F.col("avg_settlement_days"), "decimal(10,2)").alias("avg_settlement_days"),
        dec(F.col("litigation_rate"), "decimal(5,2)").alias("litigation_rate"),
        ts_lit(as_of).alias("event_timestamp"),
        ts_lit(as_of).alias("created_at"),
    )


def build_claims_aggregations(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Build the claims aggregation table, write it as Parquet under the shared
    folder, and return the table read back."""
    table = claims_aggregation_table(spark, data_dir, as_of)
    target = new_run_dir(spark, "claims_aggregations")
    table.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)
