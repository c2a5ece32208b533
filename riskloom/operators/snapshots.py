"""Versioned snapshot store for materialized features on plain Parquet.

Plain Parquet has no atomic replace, and a snapshot may be read while the next
one is written. So every run writes a new folder, and only after the write
completes records a run entry (its end time and the folder's path). Readers follow
the run entries, so they never see a half-written or replaced version, and no
folder is ever overwritten or deleted. A run that stopped before recording its
entry is simply redone into a fresh folder.

An incremental run costs what it changes: its folder holds only the keys that are
new or changed since the run before. A snapshot is the last full version and the
changes after it, merged when it is read. Every so often a run writes a full
version instead, which bounds what a reader has to merge.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType
from pyspark.sql.utils import AnalysisException

from riskloom.operators.latest import EVENT_TS, after_until, between_times, latest_per_key, ts_lit

#: Folders of changes that may follow a full version.
MOST_CHANGES = 15


def _stamp(end: datetime) -> str:
    return end.strftime("%Y%m%dT%H%M%S")


class SnapshotStore:
    """Snapshot versions and their run log under ``root``. With ``schema`` the
    versions are read with it instead of asking their files."""

    def __init__(self, spark: SparkSession, root: str, schema: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self._chain: list[tuple[datetime, str]] | None = None

    def runs(self) -> DataFrame | None:
        try:
            return (
                self.spark.read.schema("end timestamp, start timestamp, path string, changes boolean")
                .option("recursiveFileLookup", "true")
                .json(f"{self.root}/runs")
            )
        except AnalysisException:
            return None

    def chain(self) -> list[tuple[datetime, str]]:
        """End time and path of the newest full version and of all changes after
        it, oldest first. The log is read once; runs recorded through this store
        are tracked as written."""
        if self._chain is None:
            runs = self.runs()
            self._chain = []
            if runs is not None:
                # As a number, the end doesn't depend on the time zone of the process that reads it.
                run = F.struct(F.unix_micros("end").alias("end"), "path")
                full = runs.where("changes IS NOT TRUE").agg(F.max(run).alias("run")).select("run.*")
                later = runs.where("changes").select(run.alias("run")).join(full.select(F.col("end").alias("full")), F.col("run.end") > F.col("full")).select("run.*")
                rows = full.where("end IS NOT NULL").unionByName(later).groupBy("end").agg(F.min("path").alias("path")).orderBy("end").collect()
                self._chain = [(datetime(1970, 1, 1) + timedelta(microseconds=r["end"]), r["path"]) for r in rows]
        return self._chain

    def last_run(self) -> tuple[datetime, str] | None:
        """The newest recorded run: its end time and the path it wrote."""
        chain = self.chain()
        return chain[-1] if chain else None

    def write_version(self, df: DataFrame, end: datetime, start: datetime | None = None, changes: bool = False) -> str:
        """Write ``df`` as a new version, then record the run. With ``changes``,
        ``df`` holds only the rows that differ from the version before. Returns
        the path written."""
        chain = self.chain()
        path = f"{self.root}/versions/{_stamp(end)}-{uuid.uuid4().hex[:12]}"
        df.write.mode("errorifexists").parquet(path)
        record = self.spark.range(1).select(
            ts_lit(end).alias("end"),
            (ts_lit(start) if start else F.lit(None).cast("timestamp")).alias("start"),
            F.lit(path).alias("path"),
            F.lit(changes).alias("changes"),
        )
        record.coalesce(1).write.mode("errorifexists").json(f"{self.root}/runs/{_stamp(end)}-{uuid.uuid4().hex[:8]}")
        end = end.replace(tzinfo=None)
        if not chain or end >= chain[-1][0]:  # an older version recorded later is not the current one
            self._chain = [*(chain if changes else []), (end, path)]
        return path

    def version_at(self, end: datetime) -> str | None:
        """The path of the full version recorded for exactly ``end``, if any; the first of several."""
        runs = self.runs()
        found = None if runs is None else runs.where((F.col("end") == ts_lit(end)) & F.expr("changes IS NOT TRUE")).agg(F.min("path")).first()[0]
        return found

    def read(self, *paths: str) -> DataFrame:
        reader = self.spark.read if self.schema is None else self.spark.read.schema(self.schema)
        return reader.parquet(*paths)

    def current(self, key: str = "customer_id") -> DataFrame | None:
        """The newest snapshot, or None before the first run."""
        paths = [path for _, path in self.chain()]
        if not paths:
            return None
        rows = self.read(*paths)
        return rows if len(paths) == 1 else latest_per_key(rows, key)


def materialize_range(
    store: SnapshotStore, view: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Write ``view`` (already restricted to ``[start, end]``) as a new
    version recording ``end``; return the version read back."""
    path = store.write_version(view, end, start)
    return store.read(path)


def materialize_incremental(
    store: SnapshotStore,
    history: DataFrame,
    end: datetime,
    ttl: timedelta,
    key: str = "customer_id",
) -> DataFrame:
    """Bring the store's snapshot up to ``end``.

    The first run takes rows with event time in ``[end - ttl, end]``; a later
    run takes only rows in ``(previous end, end]``. Those are newer than all that
    the snapshot holds, so each key's newest one (by event time, then creation
    time, null lowest) replaces its row, and the snapshot itself need not be read.
    A run whose end is not after the recorded one changes nothing.
    """
    last = store.last_run()
    if last is None:
        first = latest_per_key(between_times(history, end - ttl, end), key)
        store.write_version(first, end, end - ttl)
    elif last[0] < end.replace(tzinfo=None):
        changes = latest_per_key(after_until(history, last[0], end), key)
        if len(store.chain()) > MOST_CHANGES:
            store.write_version(latest_per_key(store.current(key).unionByName(changes), key), end, last[0])
        else:
            store.write_version(changes, end, last[0], changes=True)
    return store.current(key)


def write_by_day(history: DataFrame, path: str, ts: str = EVENT_TS) -> DataFrame:
    """Store ``history`` in one folder for each UTC day of ``ts`` and return it
    with the column ``_day``, by which a reader opens only the days it needs.
    Rows are dealt out by time, so a busy day is written by several tasks."""
    history.repartitionByRange(ts).withColumn("_day", F.to_date(ts)).write.partitionBy("_day").parquet(path)
    return history.sparkSession.read.schema(StructType([*history.schema.fields, StructField("_day", DateType())])).parquet(path)


def days_between(stored: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """The rows of :func:`write_by_day` from the days of ``start`` to ``end``."""
    return stored.where(F.col("_day").between(F.lit(start.date()), F.lit(end.date()))).drop("_day")
