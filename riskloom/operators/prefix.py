"""Per-key running totals at arbitrary time points, balanced under any skew.

Trailing-window features ("rows of this customer in the last 24 hours") are
differences of running totals: the count in ``(t - w, t]`` is ``P(t) -
P(t - w)``, where ``P(x)`` counts the key's rows with time at or before ``x``.
This operator computes ``P`` (and running sums) at each row's own time and at
any number of probe times derived from it, plus each row's predecessor.

A window partitioned by key would put a hot key in one task. Instead, rows
and probes are range-partitioned by (key, time), which splits even a single
key, or a single key-day, across many partitions. Each partition computes
local running totals; a key that continues from earlier partitions gets a
carry: its totals there. Only a partition's first key can continue from an
earlier partition, so the carry table holds at most one row per partition and
is broadcast with that bound. Rows with the same key and time always share a
partition, so totals "at or before x" are exact.

The range-partitioned rows are checkpointed to the shared folder named by the
session, which fixes the partition each row was given (the local totals and
the carries must agree on it) and cuts the lineage before the rows are read
twice.

Cost: the rows and probes are shuffled by range, again by (partition, key)
for the local totals, and once more by row id to gather each row's probes;
every shuffle is balanced whatever the skew. The number of partitions follows
the number of rows, so a task sorts no more of them when the table grows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.session import shared_dir

#: Rows and probes that a partition is meant to hold.
PART_ROWS = 500_000


def partitions_for(spark: SparkSession, rows: int) -> int:
    """Partitions for so many rows and probes: the session's number or, if they
    would hold more than ``PART_ROWS`` each, as many as it takes."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-rows // PART_ROWS))


def running_totals(
    df: DataFrame,
    row_id: str,
    key: str,
    ts: str,
    probes: dict[str, int],
    sums: tuple[str, ...] = (),
    previous: bool = False,
    partitions: int | None = None,
) -> DataFrame:
    """One row per ``row_id`` with its key and time and, for the row's own
    time and for every probe
    (``name -> offset`` in microseconds, added to the row's time):

    * ``n_<name>`` (``n_at`` for the own time): the key's rows at or before it;
    * ``sum_<name>_<col>`` and ``cnt_<name>_<col>``: sum and count of the
      non-null ``col`` values over those rows (sum null when none);

    and, with ``previous``, ``prev_ts``: the time of the key's row just before
    this one when rows are ordered by (time, ``row_id``), null for the first.
    ``row_id`` must be unique.
    """
    spark = df.sparkSession
    shared_dir(spark)
    n_parts = partitions or partitions_for(spark, df.count() * (1 + len(probes)))
    x = F.unix_micros(F.col(ts))
    names = ["at", *probes]
    at = [
        F.struct(
            (x + F.lit(offset)).alias("_x"), F.lit(j).alias("_kind"),
            *[(F.lit(None).cast(df.schema[c].dataType) if j else F.col(c)).alias(f"_m{i}") for i, c in enumerate(sums)],
        )
        for j, offset in enumerate([0, *probes.values()])
    ]
    rows = df.select(F.col(row_id).alias("_id"), F.col(key).alias("_k"), F.explode(F.array(*at)).alias("_at")).select("_id", "_k", "_at.*")
    return _totals(rows, row_id, key, ts, names, sums, previous, n_parts)


def as_of_totals(
    events: DataFrame,
    probes: DataFrame,
    probe_id: str,
    key: str,
    event_ts: str,
    probe_ts: str,
    offsets: dict[str, int],
    sums: tuple[str, ...] = (),
    partitions: int | None = None,
) -> DataFrame:
    """For every row of ``probes``: over the ``events`` of the same key, the
    count (``n_<name>``) and the sum and count of non-null values of each
    ``sums`` column (``sum_<name>_<col>``, ``cnt_<name>_<col>``) at or before
    the probe time plus each offset (``name -> microseconds``). Same balanced
    plan as :func:`running_totals`; ``probe_id`` must be unique."""
    spark = events.sparkSession
    shared_dir(spark)
    n_parts = partitions or partitions_for(spark, events.count() + probes.count() * len(offsets))
    names = list(offsets)
    real = events.select(
        F.lit(None).cast(probes.schema[probe_id].dataType).alias("_id"), F.col(key).alias("_k"),
        F.unix_micros(F.col(event_ts)).alias("_x"), F.lit(0).alias("_kind"),
        *[F.col(c).alias(f"_m{i}") for i, c in enumerate(sums)],
    )
    rows = real
    for j, offset in enumerate(offsets.values(), start=1):
        rows = rows.unionByName(
            probes.select(
                F.col(probe_id).alias("_id"), F.col(key).alias("_k"),
                (F.unix_micros(F.col(probe_ts)) + F.lit(offset)).alias("_x"), F.lit(j).alias("_kind"),
                *[F.lit(None).cast(real.schema[f"_m{i}"].dataType).alias(f"_m{i}") for i in range(len(sums))],
            )
        )
    out = _totals(rows, probe_id, key, None, ["_events", *names], sums, False, n_parts)
    return out.drop(*[c for c in out.columns if c.endswith("__events") or "__events_" in c or c == "n__events"])


def _totals(
    rows: DataFrame,
    row_id: str,
    key: str,
    ts: str | None,
    names: list[str],
    sums: tuple[str, ...],
    previous: bool,
    n_parts: int,
) -> DataFrame:
    """Running totals over prepared rows: ``_id``, ``_k``, ``_x`` (microseconds),
    ``_kind`` (0 for counted rows, ``j`` for the ``j``-th name's probes) and
    measures ``_m<i>``."""
    measures = list(sums)
    # The checkpoint fixes each row's partition: the two uses of these rows
    # below must see the same range bounds, which separate executions of the
    # range exchange would sample independently.
    ranged = rows.repartitionByRange(n_parts, "_k", "_x").withColumn("_pid", F.spark_partition_id()).checkpoint()

    is_real = F.col("_kind") == 0
    upto = Window.partitionBy("_pid", "_k").orderBy("_x").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    local_cols: list[Column] = [F.count(F.when(is_real, F.lit(1))).over(upto).alias("_lc")]
    for i in range(len(measures)):
        local_cols += [
            F.sum(F.when(is_real, F.col(f"_m{i}"))).over(upto).alias(f"_ls{i}"),
            F.count(F.when(is_real, F.col(f"_m{i}"))).over(upto).alias(f"_ln{i}"),
        ]
    if previous:
        before = Window.partitionBy("_pid", "_k").orderBy("_x", "_kind", "_id").rowsBetween(Window.unboundedPreceding, -1)
        local_cols.append(F.last(F.when(is_real, F.struct("_x", "_id")), ignorenulls=True).over(before).alias("_lp"))
    # Dealt out by number, since partitions that are small when compressed would be merged.
    local = ranged.repartition(n_parts, "_pid", "_k").select("_id", "_k", "_x", "_kind", "_pid", *local_cols)

    # Totals of each key within each partition (taken at its last row), then
    # the running total over the key's earlier partitions.
    last_row = F.struct("_x", "_kind", "_id")
    summary = local.groupBy("_pid", "_k").agg(
        F.max("_lc").alias("_tc"),
        *[F.max_by(f"_ls{i}", last_row).alias(f"_ts{i}") for i in range(len(measures))],
        *[F.max(f"_ln{i}").alias(f"_tn{i}") for i in range(len(measures))],
        *([F.max(F.when(is_real, F.struct("_x", "_id"))).alias("_tl")] if previous else []),
    )
    earlier = Window.partitionBy("_k").orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(
        "_pid", "_k",
        F.sum("_tc").over(earlier).alias("_cc"),
        *[F.sum(f"_ts{i}").over(earlier).alias(f"_cs{i}") for i in range(len(measures))],
        *[F.sum(f"_tn{i}").over(earlier).alias(f"_cn{i}") for i in range(len(measures))],
        *([F.max("_tl").over(earlier).alias("_cl")] if previous else []),
    ).where(F.col("_cc").isNotNull())
    joined = local.join(F.broadcast(carry), ["_pid", "_k"], "left")

    total_n = F.col("_lc") + F.coalesce(F.col("_cc"), F.lit(0))
    totals: list[Column] = []
    for j, name in enumerate(names):
        here = F.col("_kind") == j
        totals.append(F.max(F.when(here, total_n)).alias(f"n_{name}"))
        for i, c in enumerate(sums):
            s = F.when(
                F.col(f"_ls{i}").isNotNull() | F.col(f"_cs{i}").isNotNull(),
                F.coalesce(F.col(f"_ls{i}"), F.lit(0)) + F.coalesce(F.col(f"_cs{i}"), F.lit(0)),
            )
            cnt = F.col(f"_ln{i}") + F.coalesce(F.col(f"_cn{i}"), F.lit(0))
            totals += [F.max(F.when(here, s)).alias(f"sum_{name}_{c}"), F.max(F.when(here, cnt)).alias(f"cnt_{name}_{c}")]
    if previous:
        prev = F.coalesce(F.col("_lp"), F.col("_cl"))["_x"]
        totals.append(F.max(F.when(F.col("_kind") == 0, prev)).alias("_prev_x"))
    own = F.col("_kind") == 0
    keep = []
    if ts is not None:
        keep = [F.max(F.when(own, F.col("_k"))).alias(key), F.timestamp_micros(F.max(F.when(own, F.col("_x")))).alias(ts)]
    gathered = joined.where(F.col("_id").isNotNull()).groupBy("_id")
    out = gathered.agg(*keep, *totals).withColumnRenamed("_id", row_id)
    if previous:
        out = out.withColumn("prev_ts", F.timestamp_micros(F.col("_prev_x"))).drop("_prev_x")
    return out
