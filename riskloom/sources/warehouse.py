"""Warehouse tables in the session catalog.

Tables are external: their files live in a fresh folder under the shared
folder for each run, and the catalog entry points at it. Dropping or
replacing a table therefore only changes the catalog; no earlier files are
deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.session import new_run_dir, shared_dir

#: Stored bytes of a bucket, about.
BUCKET_BYTES = 128 * 2**20


def ensure_database(spark: SparkSession, database: str) -> None:
    """Create ``database`` if missing, located under the shared folder."""
    if not spark.catalog.databaseExists(database):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{shared_dir(spark)}/warehouse/{database}.db'")


def bucket_count(df: DataFrame, bucket_bytes: int = BUCKET_BYTES) -> int:
    """Buckets for a table of ``df``'s estimated size. Powers of two, so that Spark
    can join tables of different sizes bucket by bucket."""
    size = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    return 1 << max(0, -(-size // bucket_bytes) - 1).bit_length()


def replace_table(
    spark: SparkSession,
    df: DataFrame,
    table: str,
    bucket_key: str | None = None,
    buckets: int | None = None,
    sort_by: tuple[str, ...] = (),
) -> str:
    """Drop ``table`` if it exists and recreate it from ``df`` in a new folder.

    With ``bucket_key`` the rows are hash-bucketed into ``buckets`` files (by
    default as many as the table's size asks for) by that key (so later joins and aggregations on it need no shuffle) and
    sorted by ``sort_by`` within each bucket. The rows are shuffled into the
    buckets first so each task writes one file per bucket it owns.
    """
    path = new_run_dir(spark, "tables/" + table.replace(".", "/"))
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    writer_df = df
    writer = None
    if bucket_key is not None:
        n = buckets or bucket_count(df)
        writer_df = df.repartition(n, bucket_key)
        if sort_by:
            writer_df = writer_df.sortWithinPartitions(*sort_by)
        writer = writer_df.write.format("parquet").option("path", path).bucketBy(n, bucket_key)
        if sort_by:
            writer = writer.sortBy(*sort_by)
    else:
        writer = writer_df.write.format("parquet").option("path", path)
    writer.mode("error").saveAsTable(table)
    return path


def append_by_name(spark: SparkSession, df: DataFrame, table: str) -> None:
    """Append ``df`` to an existing table, matching columns by name."""
    target_cols = spark.table(table).columns
    df.select(*target_cols).write.insertInto(table)


def create_empty_like(spark: SparkSession, df: DataFrame, table: str) -> str:
    """Create ``table`` (replacing any catalog entry) empty, with ``df``'s schema."""
    return replace_table(spark, df.limit(0), table)
