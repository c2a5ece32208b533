"""Policy jobs: premium recomputation and start-date checks."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.keys import (
    POLICY_KEY_PATTERN,
    PRODUCT_CODE_PATTERN,
    customer_key_well_formed,
    customer_number,
    policy_key,
    product_code_prefix,
    strict_date,
)
from riskloom.functions.rounding import round_exact
from riskloom.sources.tables import read_table


def policy_premiums(spark: SparkSession, data_dir: str, rate: float = 0.004) -> DataFrame:
    """Monthly premium ``coverage * rate / 12`` and annual premium (the
    unrounded monthly times 12), both rounded to cents."""
    policies = read_table(spark, data_dir, "policy_details")
    coverage = F.col("coverage_amount").cast("double")
    monthly = coverage * F.lit(rate) / F.lit(12.0)
    return policies.select(
        "policy_id",
        coverage.alias("coverage_amount"),
        round_exact(monthly).alias("premium_monthly_calc"),
        round_exact(monthly * F.lit(12.0)).alias("premium_annual_calc"),
    )


def policy_start_check(spark: SparkSession, data_dir: str, as_of: date = date(2026, 7, 1)) -> DataFrame:
    """Each policy's start date parsed from text, its age in days at ``as_of``
    and whether the text was a valid date."""
    policies = read_table(spark, data_dir, "policy_details")
    start = strict_date(F.col("policy_start_date"))
    return policies.select(
        "policy_id",
        start.alias("start_date"),
        F.datediff(F.lit(as_of), start).alias("policy_age_days"),
        start.isNotNull().alias("valid_start"),
    )


def policy_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each policy's key against its owner and its product code against
    its type: whether the id is ``POL`` + ten digits, whether those digits
    start with the owner's customer number, the two-digit sequence, and
    whether the product code starts with the type's first three letters."""
    policies = read_table(spark, data_dir, "policy_details")
    pid = F.col("policy_id")
    well_formed = F.coalesce(pid.rlike(POLICY_KEY_PATTERN), F.lit(False))
    sequence = F.when(well_formed, F.substring(pid, 12, 2).cast("int"))
    owner = customer_key_well_formed(F.col("customer_id")) & well_formed & (
        policy_key(customer_number(F.col("customer_id")), sequence) == pid
    )
    code = F.col("product_code")
    return policies.select(
        "policy_id", "customer_id",
        well_formed.alias("well_formed"),
        F.coalesce(owner, F.lit(False)).alias("owner_matches"),
        sequence.alias("sequence"),
        F.coalesce(
            code.rlike(PRODUCT_CODE_PATTERN) & code.startswith(product_code_prefix(F.col("policy_type"))), F.lit(False)
        ).alias("product_code_matches"),
    )
