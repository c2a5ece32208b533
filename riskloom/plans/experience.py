"""Jobs that compare what was charged with what was paid: loss ratios, reserves,
settlement times and renewal offers."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.functions.keys import date_after
from riskloom.functions.rating import price
from riskloom.operators.latest import ts_lit
from riskloom.operators.views import customer_view
from riskloom.plans.services import AS_OF, PRICING_FIELDS
from riskloom.session import use_utc
from riskloom.sources.tables import read_table

YEAR = (datetime(2025, 7, 1), datetime(2026, 7, 1))


def loss_ratio_report(spark: SparkSession, data_dir: str, start: datetime = YEAR[0], end: datetime = YEAR[1]) -> DataFrame:
    """A year's claim payments against annual premiums, per policy type and
    underwriting tier (``level`` tier), per policy type (type) and in all (all).

    Claims are summed per policy before they meet the policies, so no policy counts
    twice. All three levels come from one aggregation. A policy without a type or
    tier belongs to a group of its own, which ``level`` tells from a subtotal."""
    use_utc(spark)
    in_year = (F.col("event_timestamp") >= ts_lit(start)) & (F.col("event_timestamp") < ts_lit(end))
    claims = read_table(spark, data_dir, "claims_history").where(in_year & F.col("policy_id").isNotNull())
    paid = claims.groupBy("policy_id").agg(F.count("*").alias("claims"), F.sum("claim_amount_paid").alias("paid"))
    tiers = customer_view(spark, data_dir, ["underwriting_tier"], as_of=AS_OF)
    policies = read_table(spark, data_dir, "policy_details").select("policy_id", "customer_id", "policy_type", "premium_annual")
    rows = policies.join(tiers, "customer_id", "left").join(paid, "policy_id", "left")

    def total(c: str, kind: str) -> Column:
        return F.coalesce(F.sum(c), F.lit(0)).cast(kind)

    sums = rows.rollup("policy_type", "underwriting_tier").agg(
        F.grouping_id().alias("_rolled"),
        F.count("*").alias("policies"),
        total("premium_annual", "decimal(25,2)").alias("annual_premium"),
        total("claims", "bigint").alias("claim_count"),
        total("paid", "decimal(25,2)").alias("claims_paid"),
    )
    return sums.select(
        F.when(F.col("_rolled") == 0, "tier").when(F.col("_rolled") == 1, "type").otherwise("all").alias("level"),
        "policy_type", "underwriting_tier", "policies", "annual_premium", "claim_count", "claims_paid",
        F.when(F.col("annual_premium") != 0, F.col("claims_paid").cast("double") / F.col("annual_premium").cast("double")).alias("loss_ratio"),
    )


def _quarter(ts: Column) -> Column:
    """Calendar quarters since year 0."""
    return F.year(ts) * 4 + F.quarter(ts)


def claim_reserves(spark: SparkSession, data_dir: str, as_of: datetime = datetime(2026, 7, 1)) -> DataFrame:
    """What is still to be paid on each quarter's claims, by chain ladder.

    Payments form a triangle: by the claim's quarter, and by how many quarters later
    they were made. The average growth from one column to the next, over all quarters
    that have reached it, carries every quarter on to its final amount. A payment
    is made ``days_to_settlement`` days after the claim; without it, or from
    ``as_of`` on, nothing counts as paid.

    After the first aggregation there is one row per pair of quarters, so the rest
    is small whatever the number of claims."""
    use_utc(spark)
    made, end = F.col("event_timestamp"), ts_lit(as_of)
    last = as_of - timedelta(microseconds=1)
    paid_at = made + F.make_dt_interval(F.col("days_to_settlement"))
    claims = read_table(spark, data_dir, "claims_history").where(made < end).select(
        F.to_date(F.date_trunc("quarter", made)).alias("claim_quarter"),
        (last.year * 4 + (last.month + 2) // 3 - _quarter(made)).alias("age"),
        F.when(paid_at < end, F.greatest(_quarter(paid_at) - _quarter(made), F.lit(0))).alias("later"),
        "claim_amount_paid",
    )
    cells = claims.groupBy("claim_quarter", "age", "later").agg(F.count("*").alias("n"), F.sum("claim_amount_paid").alias("paid"))
    by_quarter = cells.groupBy("claim_quarter", "age").agg(
        F.sum("n").alias("claim_count"), F.map_from_entries(F.collect_list(F.when(F.col("later").isNotNull(), F.struct("later", "paid")))).alias("paid")
    ).checkpoint()
    # The triangle: what was paid up to each column that the quarter has reached.
    steps = by_quarter.select("claim_quarter", "age", "claim_count", F.explode(F.sequence(F.lit(0), "age")).alias("column"), F.coalesce(F.try_element_at("paid", F.col("column")), F.lit(0)).alias("paid"))
    row = Window.partitionBy("claim_quarter").orderBy("column")
    triangle = steps.withColumn("so_far", F.sum("paid").over(row)).withColumn("next", F.lead("so_far").over(row))
    growth = triangle.where("next IS NOT NULL").groupBy("column").agg((F.sum("next").cast("double") / F.nullif(F.sum("so_far"), F.lit(0)).cast("double")).alias("growth"))
    # Growth from a column to the last one; one row per column.
    onward = Window.partitionBy(F.lit(0)).orderBy(F.desc("column"))
    growth = growth.select("column", F.product(F.coalesce("growth", F.lit(1.0))).over(onward).alias("growth"))
    money = "decimal(25,2)"
    reached = triangle.where("column = age").join(growth, "column", "left").withColumn("paid_to_date", F.col("so_far").cast(money))
    ultimate = F.round(F.col("paid_to_date").cast("double") * F.coalesce("growth", F.lit(1.0)), 2).cast(money)
    return reached.withColumn("ultimate_paid", ultimate).select(
        "claim_quarter", "claim_count", "paid_to_date", "ultimate_paid", (F.col("ultimate_paid") - F.col("paid_to_date")).cast(money).alias("reserve")
    )


def claim_settlement_curve(spark: SparkSession, data_dir: str, as_of: datetime = datetime(2026, 7, 1)) -> DataFrame:
    """Per claim type, the share of claims settled after so many days. Claims that
    are still open count as long as they have been seen, which a mean of the
    settlement days would leave out (the product-limit estimate).

    Claims are first counted per type and day, so the windows see days, not claims."""
    use_utc(spark)
    made, end = F.col("event_timestamp"), ts_lit(as_of)
    days = F.greatest("days_to_settlement", F.lit(0))
    settled = F.coalesce(made + F.make_dt_interval(days) < end, F.lit(False)) & F.col("days_to_settlement").isNotNull()
    open_for = F.floor((F.unix_micros(end) - F.unix_micros(made)) / F.lit(86_400_000_000)).cast("int")
    claims = read_table(spark, data_dir, "claims_history").where(made < end)
    counts = claims.groupBy("claim_type", F.when(settled, days).otherwise(open_for).alias("days")).agg(F.count("*").alias("_seen"), F.count_if(settled).alias("settled"))
    later = Window.partitionBy("claim_type").orderBy(F.desc("days"))
    earlier = Window.partitionBy("claim_type").orderBy("days")
    at_risk = counts.withColumn("at_risk", F.sum("_seen").over(later)).where("settled > 0")
    return at_risk.select("claim_type", "days", "at_risk", "settled", (1 - F.product(1 - F.col("settled") / F.col("at_risk")).over(earlier)).alias("settled_share"))


def renewal_offers(spark: SparkSession, data_dir: str, first: date = date(2026, 7, 1), last: date = date(2026, 7, 31)) -> DataFrame:
    """Every auto policy due for renewal from ``first`` to ``last``, priced anew
    from the policy and its customer's current features, beside its present premium."""
    use_utc(spark)
    due = date_after(F.col("event_timestamp"), F.col("days_until_renewal"))
    policies = read_table(spark, data_dir, "policy_details").where("policy_type = 'Auto'").withColumn("renewal_date", due)
    policies = policies.where(F.col("renewal_date").between(first.isoformat(), last.isoformat()))
    view = customer_view(spark, data_dir, PRICING_FIELDS, as_of=AS_OF)
    priced = price(policies.join(view, "customer_id", "left"), vehicle_age=first.year - F.col("vehicle_year"), coverage="coverage_amount", deductible="deductible")
    new = F.col("estimated_annual_premium").cast("decimal(15,2)")
    return priced.select(
        "policy_id", "customer_id", "renewal_date", F.col("premium_annual").alias("current_premium"), new.alias("new_premium"),
        (new - F.col("premium_annual")).cast("decimal(16,2)").alias("premium_change"),
    )
