"""The consolidated customer feature view and its projections.

The view joins each customer's current profile, credit and risk rows into 41
served fields. Stored decimals are served as FLOAT (scores and ratios) or
DOUBLE (money); the credit tier, risk segment and underwriting tier are
derived. A customer missing from any of the three tables has no view row.

Only the columns a caller needs are read from each table, so a five-feature
service scans five feature columns, not 41. The three per-table newest-row
aggregations all hash-partition by ``customer_id``, so the joins that follow
reuse that partitioning instead of shuffling again.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.tiers import credit_tier, risk_segment, underwriting_tier
from riskloom.operators.latest import CREATED_TS, EVENT_TS, between_times, latest_per_key, up_to
from riskloom.schemas import CREDIT_FIELDS, PROFILE_FIELDS, RISK_FIELDS, VIEW_FIELD_NAMES, VIEW_FIELDS, VIEW_NAME
from riskloom.sources.tables import read_table

KEY = "customer_id"
SERVED_TYPE = dict(VIEW_FIELDS)

# Derived fields and the stored column each is computed from.
DERIVED_FROM = {
    "credit_score_tier": "credit_score",
    "risk_segment": "overall_risk_score",
    "underwriting_tier": "overall_risk_score",
}
DERIVE = {
    "credit_score_tier": credit_tier,
    "risk_segment": risk_segment,
    "underwriting_tier": underwriting_tier,
}

SOURCES = (
    ("customer_profiles", tuple(n for n, _ in PROFILE_FIELDS)),
    ("customer_credit_data", tuple(n for n, _ in CREDIT_FIELDS)),
    ("customer_risk_metrics", tuple(n for n, _ in RISK_FIELDS)),
)


def stored_columns(fields: Iterable[str], table_fields: tuple[str, ...]) -> list[str]:
    """Stored columns of one table needed to serve ``fields``."""
    need: list[str] = []
    for f in fields:
        if f not in table_fields:
            continue
        col = DERIVED_FROM.get(f, f)
        if col not in need:
            need.append(col)
    return need


def served(field: str) -> Column:
    """Serve one view field from the stored columns of its table."""
    if field in DERIVE:
        return DERIVE[field](F.col(DERIVED_FROM[field])).alias(field)
    return F.col(field).cast(SERVED_TYPE[field]).alias(field)


def current_rows(
    df: DataFrame,
    columns: list[str],
    as_of: str | datetime | None = None,
    start: str | datetime | None = None,
    keep_times: bool = False,
) -> DataFrame:
    """Each customer's newest row up to ``as_of`` (from ``start`` if given),
    keeping only ``columns`` (plus the key, and the two times if asked)."""
    if start is not None:
        df = between_times(df, start, as_of)
    elif as_of is not None:
        df = up_to(df, as_of)
    df = df.select(KEY, *columns, EVENT_TS, CREATED_TS)
    newest = latest_per_key(df, KEY)
    if keep_times:
        return newest
    return newest.select(KEY, *columns)


def customer_view(
    spark: SparkSession,
    data_dir: str,
    fields: Iterable[str] = VIEW_FIELD_NAMES,
    as_of: str | datetime | None = None,
    start: str | datetime | None = None,
    with_times: bool = False,
) -> DataFrame:
    """The consolidated view for every customer present in all three tables.

    ``fields`` picks the served fields (view order is kept by the caller's
    projection). With ``with_times`` the profile row's ``event_timestamp`` and
    ``created_timestamp`` are added.
    """
    fields = list(fields)
    parts = []
    for i, (table, table_fields) in enumerate(SOURCES):
        cols = stored_columns(fields, table_fields)
        rows = current_rows(read_table(spark, data_dir, table), cols, as_of, start, keep_times=(with_times and i == 0))
        parts.append(rows)
    joined = parts[0].join(parts[1], KEY).join(parts[2], KEY)
    out = [F.col(KEY)] + [served(f) for f in fields]
    if with_times:
        out += [F.col(EVENT_TS), F.col(CREATED_TS).alias("created_timestamp")]
    return joined.select(*out)


def full_feature_names(df: DataFrame, fields: Iterable[str], view: str = VIEW_NAME) -> DataFrame:
    """Rename feature columns to ``<view>__<feature>``."""
    return df.withColumnsRenamed({f: f"{view}__{f}" for f in fields})
