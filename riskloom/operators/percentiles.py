"""Exact order statistics per group without ranking a whole group in one task.

1. Values are counted per group and distinct value. Equal values combine
   map-side, so one that makes up half of a group is one row.
2. Those rows are range-partitioned by group and value, which splits a large group
   over many partitions. How many values of a group lie in each partition gives
   the count before every partition.
3. Only the partitions that hold a wanted position keep running counts, each of
   its own rows. The value whose running count reaches the position is exact.

The range-partitioned rows are checkpointed to the shared folder, since both uses
must see each row in the same partition.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.session import shared_dir


@dataclass(frozen=True)
class Target:
    """An order statistic: ``index(n)`` is the 0-based position wanted in the
    ascending order of ``n`` values."""

    name: str
    index: Callable[[Column], Column]


def floor_percentile(name: str, p: float) -> Target:
    """``x[min(floor(p * n / 100), n - 1)]``."""
    return Target(name, lambda n: F.least(F.floor(F.lit(p) * n / F.lit(100.0)).cast("bigint"), n - 1))


def lower_middle(name: str = "_mid_lo") -> Target:
    return Target(name, lambda n: F.floor((n - 1) / F.lit(2)).cast("bigint"))


def upper_middle(name: str = "_mid_hi") -> Target:
    return Target(name, lambda n: F.floor(n / F.lit(2)).cast("bigint"))


def order_statistics(df: DataFrame, keys: list[str], value: str, targets: list[Target]) -> DataFrame:
    """One row per group of ``keys`` with at least one non-null ``value``:
    the keys, ``_n`` (the group's count) and one column per target holding the
    exact value at that target's index. Null keys form groups like others."""
    shared_dir(df.sparkSession)
    # As one struct, keys with nulls in them join like any others.
    counted = df.where(F.col(value).isNotNull()).groupBy(F.struct(*keys).alias("_g"), F.col(value).cast("double").alias("_v")).agg(F.count("*").alias("_c"))
    ranged = counted.repartitionByRange("_g", "_v").withColumn("_part", F.spark_partition_id()).checkpoint()

    whole = Window.partitionBy("_g")
    earlier = whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (
        ranged.groupBy("_g", "_part")
        .agg(F.sum("_c").alias("_here"))
        .select("_g", "_part", "_here", F.coalesce(F.sum("_here").over(earlier), F.lit(0)).alias("_before"), F.sum("_here").over(whole).alias("_n"))
    )
    wanted = {t.name: t.index(F.col("_n")) for t in targets}
    holds = F.exists(F.array(*wanted.values()), lambda i: (i >= F.col("_before")) & (i < F.col("_before") + F.col("_here")))
    local = Window.partitionBy("_g", "_part").orderBy("_v")
    near = ranged.join(parts.where(holds), ["_g", "_part"]).withColumn("_upto", F.col("_before") + F.sum("_c").over(local))
    hit = {name: (i < F.col("_upto")) & (i >= F.col("_upto") - F.col("_c")) for name, i in wanted.items()}
    found = near.groupBy("_g").agg(F.max("_n").alias("_n"), *[F.max(F.when(here, F.col("_v"))).alias(name) for name, here in hit.items()])
    return found.select("_g.*", "_n", *wanted)
