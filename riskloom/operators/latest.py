"""Newest row per key and time-range filters over feature histories.

Histories hold several versions per key. The current version is the one with
the greatest event time, ties broken by the greatest creation time (a null
creation time counts lowest). Picking it is an aggregation, not a window:
``max`` over a struct led by the ordering columns, so Spark combines rows
inside each map task before the shuffle and a key holding a large share of
the rows costs one partial row per task, not one task holding all its rows.
Rows that tie on both ordering columns are resolved by the remaining columns,
so the choice is deterministic.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EVENT_TS = "event_timestamp"
CREATED_TS = "created_at"


def ts_lit(value: str | datetime) -> Column:
    """A timestamp literal for a UTC wall-clock time such as '2026-07-01 00:00'."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return F.lit(value)


def latest_per_key(
    df: DataFrame,
    keys: str | list[str] = "customer_id",
    order: tuple[str, ...] = (EVENT_TS, CREATED_TS),
) -> DataFrame:
    """One row per key: the row that is greatest by ``order`` (nulls lowest)."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in (*order, *rest)])
    newest = df.groupBy(*keys).agg(F.max(packed).alias("_newest"))
    return newest.select(*keys, *[F.col("_newest")[c].alias(c) for c in df.columns if c not in keys])


def up_to(df: DataFrame, as_of: str | datetime, ts: str = EVENT_TS) -> DataFrame:
    """Rows whose event time is not after ``as_of``."""
    return df.where(F.col(ts) <= ts_lit(as_of))


def between_times(df: DataFrame, start: str | datetime, end: str | datetime, ts: str = EVENT_TS) -> DataFrame:
    """Rows with ``start <= ts <= end`` (both ends inclusive)."""
    return df.where((F.col(ts) >= ts_lit(start)) & (F.col(ts) <= ts_lit(end)))


def after_until(df: DataFrame, start: str | datetime, end: str | datetime, ts: str = EVENT_TS) -> DataFrame:
    """Rows with ``start < ts <= end``."""
    return df.where((F.col(ts) > ts_lit(start)) & (F.col(ts) <= ts_lit(end)))


def fresh(df: DataFrame, as_of: str | datetime, ttl: timedelta, ts: str = EVENT_TS) -> DataFrame:
    """Rows still fresh at ``as_of`` under a time-to-live:
    ``as_of - ttl <= ts <= as_of``."""
    end = datetime.fromisoformat(as_of) if isinstance(as_of, str) else as_of
    return between_times(df, end - ttl, end, ts)
