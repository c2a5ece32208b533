"""Read the source tables with their declared schemas."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from riskloom.schemas import TABLE_DDL


class SchemaMismatch(ValueError):
    """A source file's columns or types differ from the declared schema."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, check: bool = False) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema.

    With ``check`` the file's own schema is compared first (column names,
    order and types) and a difference raises :class:`SchemaMismatch` instead
    of being coerced. Only the file footer is read for the check.
    """
    schema = TABLE_DDL[name]
    path = table_path(data_dir, name)
    if check:
        found = spark.read.parquet(path).schema
        declared = spark.read.schema(schema).parquet(path).schema
        want = [(f.name, f.dataType.simpleString()) for f in declared.fields]
        got = [(f.name, f.dataType.simpleString()) for f in found.fields]
        if want != got:
            raise SchemaMismatch(f"{name}: declared {want} but file has {got}")
    return spark.read.schema(schema).parquet(path)


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` as a file stream, in arrival order: the file or
    folder ``<name>.parquet`` of ``data_dir``, and files ``<name>.part*.parquet``."""
    reader = spark.readStream.schema(TABLE_DDL[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}{{.parquet,.part*.parquet}}")


def query_source(spark: SparkSession, data_dir: str, sql: str) -> DataFrame:
    """A SQL query used as a source. Every declared table that ``sql`` names is
    read with its declared schema and registered as a temporary view under its own
    name. The result is an ordinary lazy DataFrame, so later filters reach the scans."""
    for name in TABLE_DDL:
        if re.search(rf"\b{name}\b", sql, re.IGNORECASE):
            read_table(spark, data_dir, name).createOrReplaceTempView(name)
    return spark.sql(sql)
