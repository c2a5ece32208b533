"""Aggregate builders over claims history.

Every per-customer claims feature is a conditional aggregate, so any set of
them runs as one ``groupBy`` with map-side partial aggregation. Customers
without claims are included by unioning their keys in as rows that match no
condition, which keeps the whole table to a single shuffle.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.operators.latest import ts_lit

OPEN_STATUSES = ("Pending", "Under Review")

# Line of business of each claim type; any other non-null type is auto.
LINE_OF_TYPE = {"Liability": "liability", "Medical": "medical", "Property": "property", "Weather": "property"}

FRAUD_SCORE_THRESHOLD = 45


def line_of_business(claim_type: Column) -> Column:
    out = F.when(claim_type.isNull(), F.lit(None).cast("string"))
    for t, line in LINE_OF_TYPE.items():
        out = out.when(claim_type == t, line)
    return out.otherwise("auto")


def years_before(as_of: str | datetime, years: int) -> datetime:
    end = datetime.fromisoformat(as_of) if isinstance(as_of, str) else as_of
    try:
        return end.replace(year=end.year - years)
    except ValueError:  # 29 February
        return end.replace(year=end.year - years, day=28)


def with_customers(claims: DataFrame, customers: DataFrame, key: str = "customer_id") -> DataFrame:
    """Claims plus one marker row per known customer; ``_is_claim`` tells them apart."""
    marked = claims.withColumn("_is_claim", F.lit(True))
    keys = customers.select(key).withColumn("_is_claim", F.lit(False))
    return marked.unionByName(keys, allowMissingColumns=True)


def count_where(cond: Column) -> Column:
    return F.count_if(F.coalesce(cond, F.lit(False)))


def share_where(cond: Column, counted: Column | None = None) -> Column:
    """The share of rows that meet ``cond``, among those ``counted`` if given
    (0 if none is)."""
    met = F.coalesce(cond, F.lit(False)).cast("int")
    return F.avg(met) if counted is None else F.coalesce(F.avg(F.when(counted, met)), F.lit(0.0))


def days_between(later: Column, earlier: Column) -> Column:
    """Elapsed days (fractional, 86,400 s each) between two timestamps."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(86_400_000_000.0)


def whole_days_since(ts: Column, as_of: str | datetime) -> Column:
    """Whole days elapsed (rounded down) from ``ts`` to ``as_of``."""
    micros = F.unix_micros(ts_lit(as_of)) - F.unix_micros(ts)
    return F.floor(micros / F.lit(86_400_000_000)).cast("int")
