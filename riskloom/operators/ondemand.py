"""On-demand feature views: a user's transform with declared typed outputs,
applied to every row of a request table.

* :func:`on_demand_python` runs a row function (dict of inputs to dict of
  outputs) as an Arrow-batched Python UDF returning one struct, expanded into
  the declared columns.
* :func:`on_demand_pandas` runs a frame-to-frame function over Arrow batches
  with ``mapInPandas``; it receives a pandas DataFrame of the inputs and
  returns one of the declared outputs, row for row.

Both keep the request's key columns and never move data through the driver.
Built-in column expressions remain the fast path (see
:mod:`riskloom.functions.rating`); these exist for transforms a user writes
in Python.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _schema(df: DataFrame, declared: str | T.StructType) -> T.StructType:
    if isinstance(declared, T.StructType):
        return declared
    return df.sparkSession.createDataFrame([], declared).schema


def on_demand_python(
    df: DataFrame,
    fn: Callable[[dict], dict],
    inputs: list[str],
    outputs: str | T.StructType,
    keep: list[str],
) -> DataFrame:
    """``keep`` columns plus the declared ``outputs`` of ``fn`` for every row."""
    schema = _schema(df, outputs)
    names = list(inputs)

    def row(*values):
        return fn(dict(zip(names, values)))

    udf = F.udf(row, returnType=schema, useArrow=True)
    return df.select(*keep, udf(*inputs).alias("_odfv")).select(*keep, *[F.col("_odfv")[f.name].alias(f.name) for f in schema.fields])


def on_demand_pandas(
    df: DataFrame,
    fn: Callable[[pd.DataFrame], pd.DataFrame],
    inputs: list[str],
    outputs: str | T.StructType,
    keep: list[str],
) -> DataFrame:
    """``keep`` columns plus the declared ``outputs`` of ``fn`` applied to
    Arrow batches of the ``inputs``."""
    schema = _schema(df, outputs)
    source = df.select(*dict.fromkeys([*keep, *inputs]))
    result = T.StructType([source.schema[k] for k in keep] + list(schema.fields))
    out_names = [f.name for f in schema.fields]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            produced = fn(pdf[inputs].reset_index(drop=True))
            yield pd.concat([pdf[keep].reset_index(drop=True), produced[out_names]], axis=1)

    return source.mapInPandas(run, schema=result)
