"""Per-key ordering features that stay balanced when one key is hot:
counts of earlier rows and each row's predecessor, from running totals over
range-partitioned rows (see :mod:`riskloom.operators.prefix`)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.operators.prefix import as_of_totals, running_totals


def count_earlier(df: DataFrame, key: str, ts: str, row_id: str, out: str = "earlier_count", asked: Column | None = None) -> DataFrame:
    """Add ``out``: the number of rows of the same key with a strictly
    earlier ``ts`` (at or before one microsecond earlier). ``row_id`` must be
    unique. With ``asked``, only the rows it selects are returned; all rows
    still count."""
    chosen = df if asked is None else df.where(asked)
    totals = as_of_totals(df, chosen, row_id, key, ts, ts, {"before": -1})
    return chosen.join(totals.select(row_id, F.col("n_before").cast("bigint").alias(out)), row_id)


def previous_in_order(df: DataFrame, key: str, ts: str, row_id: str, out_ts: str = "previous_ts") -> DataFrame:
    """Add ``out_ts``: the ``ts`` of the row just before this one when the
    key's rows are ordered by ``(ts, row_id)``; null for the key's first row.
    ``row_id`` must be unique."""
    totals = running_totals(df, row_id, key, ts, {}, previous=True)
    return df.join(totals.select(row_id, F.col("prev_ts").alias(out_ts)), row_id)
