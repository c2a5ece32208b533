"""Table jobs agree with their DuckDB statements, and sinks round-trip."""

import os

import pytest
from riskloom.sources.tables import SchemaMismatch, read_table
from riskloom.sources.warehouse import bucket_count


def test_buckets_follow_the_size(spark, odd):
    rows = read_table(spark, odd, "transactions")
    size = os.path.getsize(f"{odd}/transactions.parquet")
    assert bucket_count(rows) == 1
    assert [bucket_count(rows, size // n + 1) for n in (1, 2, 3, 8, 9)] == [1, 2, 4, 8, 16]


def test_schema_mismatch_fails(spark, tmp_path, odd):
    # A made-up file whose amount column has the wrong type.
    bad = tmp_path / "transactions.parquet"
    from pyspark.sql import functions as F

    read_table(spark, odd, "transactions").withColumn("amount", F.col("amount").cast("string")).write.parquet(str(bad))
    with pytest.raises(SchemaMismatch):
        read_table(spark, str(tmp_path), "transactions", check=True)
