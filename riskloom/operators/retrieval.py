"""Feature retrieval: lookups against a snapshot and point-in-time joins.

A lookup keeps one output row per request row (repeated keys included) and
gives nulls for unknown keys: a left join of the requests to the snapshot on
the exact key. Spark's adaptive execution picks a broadcast only when the
snapshot's measured size is under the broadcast threshold, and otherwise a
sort-merge join whose skewed request partitions it splits.

The point-in-time join attaches to every entity row the feature values that
were current at its own time, never later ones, within a time-to-live.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.session import shared_dir


def lookup(requests: DataFrame, snapshot: DataFrame, key: str = "customer_id") -> DataFrame:
    """Left-join ``snapshot`` (one row per key) to every request row."""
    return requests.join(snapshot, key, "left")


def attach_request_context(
    requests: DataFrame, context: dict | DataFrame, on: str = "request_id"
) -> DataFrame:
    """Add request-time inputs to entity rows: a dict gives every row the same
    values; a DataFrame gives each request its own, joined on ``on``."""
    if isinstance(context, dict):
        return requests.withColumns({k: F.lit(v) for k, v in context.items()})
    return requests.join(context, on, "left")


def lookup_with_default(
    entities: DataFrame,
    values: DataFrame,
    value: str,
    default,
    key: str = "customer_id",
    found: str = "has_value",
) -> DataFrame:
    """Left-join one value per key; keys without a row get ``default`` and
    ``found`` false. A row whose value is null keeps the null."""
    side = values.select(key, value).withColumn(found, F.lit(True))
    joined = entities.join(side, key, "left")
    hit = F.coalesce(F.col(found), F.lit(False))
    return joined.select(
        *[c for c in entities.columns],
        F.when(hit, F.col(value)).otherwise(F.lit(default)).alias(value),
        hit.alias(found),
    )


def point_in_time_join(
    entities: DataFrame,
    key: str,
    entity_ts: str,
    features: list[tuple[str, DataFrame, list[str]]],
    ttl: timedelta | None,
    feature_ts: str = "event_timestamp",
    feature_created: str = "created_at",
    partitions: int | None = None,
) -> DataFrame:
    """Attach, per entity row and per feature table, the newest feature row at
    or before the entity time and no older than ``ttl``.

    ``features`` lists ``(name, history, columns)``. For each table the
    chosen row is the one with ``entity_ts - ttl <= feature_ts <= entity_ts``
    and the greatest ``feature_ts``, then ``feature_created`` (null lowest);
    all its columns come from that one row, nulls included. No row gives
    nulls.

    No range join is used. Entity and feature rows are unioned and
    range-partitioned by (key, time), which splits even one key's single day
    across tasks. Within a partition the newest feature row is carried
    forward to each entity row as one struct (feature rows sort before entity
    rows at the same instant). A key that continues from earlier partitions
    takes, where its partition has no newer row, the newest row of those
    partitions; only a partition's first key can continue, so that carry
    table has at most one row per partition and is broadcast with that bound.
    The partitioned rows are checkpointed to the session's shared folder so
    both uses agree on each row's partition.
    """
    spark = entities.sparkSession
    shared_dir(spark)
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ent_cols = entities.columns
    n = len(features)
    ent_struct = F.struct(*[F.col(c) for c in ent_cols])
    ent_type = entities.select(ent_struct).schema[0].dataType
    # Each feature row travels as one struct led by its ordering columns, so
    # that max() picks the newest row.
    packs = [
        F.struct(F.col(feature_ts).alias("_ts"), F.col(feature_created).alias("_cr"), *[F.col(c) for c in cols])
        for _, _, cols in features
    ]
    pack_types = [hist.select(p).schema[0].dataType for (_, hist, _), p in zip(features, packs)]

    def slots(own: int | None, value) -> list:
        return [(value if j == own else F.lit(None).cast(pack_types[j])).alias(f"_f{j}") for j in range(n)]

    unioned = entities.select(
        F.col(key).alias("_k"),
        F.col(entity_ts).alias("_t"),
        F.lit(n).alias("_kind"),
        F.lit(None).cast("timestamp").alias("_c"),
        ent_struct.alias("_entity"),
        *slots(None, None),
    )
    for i, (_, hist, _) in enumerate(features):
        unioned = unioned.unionByName(
            hist.select(
                F.col(key).alias("_k"),
                F.col(feature_ts).alias("_t"),
                F.lit(i).alias("_kind"),
                F.col(feature_created).alias("_c"),
                F.lit(None).cast(ent_type).alias("_entity"),
                *slots(i, packs[i]),
            )
        )
    ranged = unioned.repartitionByRange(n_parts, "_k", "_t").withColumn("_pid", F.spark_partition_id()).checkpoint()

    w = (
        Window.partitionBy("_pid", "_k")
        .orderBy(F.col("_t"), F.col("_kind"), F.col("_c").asc_nulls_first())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    in_part = ranged.select(
        "_pid", "_k", "_entity", "_t", "_kind",
        *[F.last(F.col(f"_f{i}"), ignorenulls=True).over(w).alias(f"_f{i}") for i in range(n)],
    ).where(F.col("_kind") == F.lit(n))
    # Newest feature row of each table in each (partition, key), then the
    # newest over the key's earlier partitions.
    per_part = ranged.groupBy("_pid", "_k").agg(*[F.max(f"_f{i}").alias(f"_f{i}") for i in range(n)])
    earlier = Window.partitionBy("_k").orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_part.select(
        "_pid", "_k", F.min("_pid").over(Window.partitionBy("_k")).alias("_first"),
        *[F.max(f"_f{i}").over(earlier).alias(f"_c{i}") for i in range(n)],
    ).where(F.col("_pid") > F.col("_first")).drop("_first")
    current = in_part.join(F.broadcast(carried), ["_pid", "_k"], "left")

    out = [F.col("_entity")[c].alias(c) for c in ent_cols]
    for i, (_, _, cols) in enumerate(features):
        s = F.coalesce(F.col(f"_f{i}"), F.col(f"_c{i}"))
        if ttl is not None:
            floor_ts = F.col("_t") - F.expr(f"INTERVAL {int(ttl.total_seconds())} SECONDS")
            s = F.when(s["_ts"] >= floor_ts, s)
        out += [s[c].alias(c) for c in cols]
    return current.select(*out)
