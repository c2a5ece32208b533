"""Tables kept by streaming jobs on plain Parquet.

Histories and quarantines only grow, so Spark's own file sink writes them, exactly
once; :func:`read_appended` reads them back.

A keyed table changes. Its current rows live in Spark's state store, and each
micro-batch passes on the keys it touched. :class:`ChangeLog` stores those.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

#: Micro-batches whose changes are read together before they are merged.
MERGE_EVERY = 100


def read_appended(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows of a file sink, or none before its first micro-batch."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


class ChangeLog:
    """Changed rows of a keyed table, appended with the id of their micro-batch.

    The table is each key's row of the latest batch. A batch that is replayed after
    a failure brings the same rows under the same id, so writing it twice changes
    nothing, and no record of finished batches is needed.

    Batches are grouped in spans of ``MERGE_EVERY``. The first batch of a span
    writes the table as it stands before it, then notes the span; readers take that
    table and the changes of its span. What a reader merges therefore stays bounded
    however long the stream runs. Folders of earlier spans are no longer read and
    may be archived.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str, keys: list[str], merge_every: int = MERGE_EVERY):
        self.spark, self.root, self.keys, self.merge_every = spark, root.rstrip("/"), keys, merge_every
        self.schema = f"{schema}, _batch bigint"
        self.columns = spark.createDataFrame([], schema).columns

    def append(self, changes: DataFrame, batch_id: int) -> None:
        """Store the rows that micro-batch ``batch_id`` changed."""
        span = batch_id // self.merge_every
        if span and batch_id % self.merge_every == 0:
            self._latest(span - 1).write.mode("append").parquet(f"{self.root}/tables/{span}")
            self.spark.range(1).select(F.lit(span).alias("span")).coalesce(1).write.mode("append").json(f"{self.root}/spans")
        changes.withColumn("_batch", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(f"{self.root}/changes/{span}")

    def _latest(self, span: int) -> DataFrame:
        rows = [read_appended(self.spark, f"{self.root}/{part}/{span}", self.schema) for part in ("tables", "changes")]
        rest = [c for c in (*self.columns, "_batch") if c not in self.keys]
        newest = rows[0].unionByName(rows[1]).groupBy(*self.keys).agg(F.max_by(F.struct(*rest), "_batch").alias("_row"))
        return newest.select(*self.keys, "_row.*").select(*self.columns, "_batch")

    def current(self) -> DataFrame:
        """The table after the last finished micro-batch."""
        try:
            span = self.spark.read.schema("span int").json(f"{self.root}/spans").agg(F.max("span")).first()[0] or 0
        except AnalysisException:
            span = 0
        return self._latest(span).select(*self.columns)
