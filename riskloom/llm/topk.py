"""Exact top-k search by distributed histogram selection.

Every vector is scored against every query, but no scores are kept. Each pass
rescores the data and counts, per query, how many scores fall into each slice
of the range that must hold the k-th best one; the slice that does is the next
pass's range, until it is a single score. A last pass keeps what scores above
it, and of the ties at it only as many of the smallest ids as can matter.

A task sends, per query, the slices that its own k best scores fall into: the
k-th best of all data cannot lie below the k-th best of one task. So what is
shuffled grows with the queries and tasks, not with the scored pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.session import shared_dir

#: Bytes of query vectors that are broadcast at a time; more queries take more turns.
QUERY_BYTES = 16 * 2**20
#: Queries at a time, which bounds a task's histograms and, with ``ROWS``, its score matrix.
QUERIES = 1024
SLICES = 2048
#: Rows scored at a time, which bounds a task's score matrix.
ROWS = 2048
#: Beyond this, sums of products may not be exact as doubles.
EXACT = 2.0**53


def _scores(rows: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Integer inner products, (rows, queries). Doubles carry them exactly
    while they stay below 2**53; larger ones use 64-bit integers."""
    peak = float(np.abs(rows).max(initial=0)) * float(np.abs(queries).max(initial=0)) * max(rows.shape[1], 1)
    if peak < EXACT:
        return (rows @ queries.T).astype(np.int64)
    return rows.astype(np.int64) @ queries.astype(np.int64).T


def _blocks(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS):
            part = batch.slice(at, ROWS)
            yield part.column(0).to_numpy(), part.column(1).flatten().to_numpy().reshape(-1, width).astype(np.float64)


def _histogram(sent, width: int, k: int):
    """Count scores per query and slice. ``sent`` holds the query ids, their
    vectors, each one's current range start and the slice width."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, queries, low, step = sent.value
        counts = np.zeros((len(ids), SLICES), np.int64)
        row = np.arange(len(ids)) * SLICES
        for vec_ids, rows in _blocks(batches, width):
            at = (_scores(rows, queries) - low) // step
            keep = (at >= 0) & (at < SLICES) & (vec_ids[:, None] != ids)
            counts += np.bincount((at + row)[keep], minlength=counts.size).reshape(counts.shape)
        # Slices under the one with this task's own k-th best cannot hold the overall k-th best.
        above = counts[:, ::-1].cumsum(1)[:, ::-1] - counts
        query, at = np.nonzero((counts > 0) & (above < k))
        yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(at), pa.array(counts[query, at])], names=["query", "slice", "n"])

    return run


def _survivors(sent, width: int, k: int):
    """Pairs that score above the k-th best, and the k smallest ids at it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, queries, kth = sent.value
        ties = {}
        for vec_ids, rows in _blocks(batches, width):
            scores = _scores(rows, queries)
            other = vec_ids[:, None] != ids
            at, query = np.nonzero((scores > kth) & other)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[query]), pa.array(vec_ids[at]), pa.array(scores[at, query])], names=["query_id", "vec_id", "score"]
            )
            at, query = np.nonzero((scores == kth) & other)
            order = np.lexsort((vec_ids[at], query))
            at, query = at[order], query[order]
            first = np.flatnonzero(np.r_[True, query[1:] != query[:-1]]) if len(query) else []
            for q, found in zip(query[first], np.split(vec_ids[at], first[1:])) if len(query) else []:
                ties[q] = np.sort(np.r_[ties.get(q, found[:0]), found[:k]])[:k]
        for q, found in ties.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(found), ids[q])), pa.array(found), pa.array(np.full(len(found), kth[q]))],
                names=["query_id", "vec_id", "score"],
            )

    return run


def top_k(vectors: DataFrame, is_query: Column, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding", scale: int = 1024) -> DataFrame:
    """The ``k`` best matches of every query vector among all other vectors.

    Components become integers, ``floor(scale * x)``; the score is their inner
    product, ties going to the smaller id. Vectors that are null or empty, hold a null
    or non-finite component or have another length than the most common one
    take no part, nor do rows with a null id. Of rows that repeat an id, the
    one with the smallest vector counts. ``is_query`` selects the queries,
    which are compared in blocks with all rows; with fewer than ``k`` other
    vectors a query gets all of them.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``.
    """
    spark = vectors.sparkSession
    shared_dir(spark)
    x = F.col(vector_col)
    usable = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    clean = vectors.where(x.isNotNull() & (F.size(x) > 0) & F.col(id_col).isNotNull() & usable).select(
        F.col(id_col).cast("long").alias("vec_id"),
        F.transform(x, lambda v: F.floor(v.cast("double") * scale).cast("long")).alias("v"),
        is_query.alias("asks"),
    )
    clean = clean.groupBy("vec_id").agg(F.min("v").alias("v"), F.max("asks").alias("asks")).checkpoint()
    widths = clean.groupBy(F.size("v").alias("width")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), "width").first()
    out = None
    if widths:
        width = widths["width"]
        clean = clean.where(F.size("v") == width)
        asking = clean.where("asks").select("vec_id", "v")
        asked = asking.count()
        turns = max(-(-asked * width * 8 // QUERY_BYTES), -(-asked // QUERIES))
        norm = F.sqrt(F.aggregate("v", F.lit(0.0), lambda total, v: total + v.cast("double") * v))
        peak = clean.agg(F.max(norm)).first()[0]
        for turn in range(turns):
            block = asking.where(F.pmod(F.xxhash64("vec_id"), F.lit(turns)) == turn)
            found = _select(clean.select("vec_id", "v"), block, width, k, peak)
            out = found if out is None else out.unionByName(found)
    if out is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return out.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _select(rows: DataFrame, block: DataFrame, width: int, k: int, peak: float) -> DataFrame:
    """Locate each query's k-th best score, then return what reaches it.
    ``peak`` is the largest norm of all rows, which bounds every score."""
    spark = rows.sparkSession
    asked = block.toArrow().combine_chunks()  # at most about QUERY_BYTES
    ids = asked["vec_id"].to_numpy()
    queries = np.array(asked["v"].to_pylist(), np.float64).reshape(-1, width)
    reach = min(int(peak * np.sqrt((queries**2).sum(1).max(initial=0)) * 1.0001) + 1, 2**62)
    low = np.full(len(ids), -reach)
    step = 1
    while step * SLICES < 2 * reach:
        step *= SLICES  # so that each slice is cut exactly
    left = np.full(len(ids), k)
    while True:
        sent = spark.sparkContext.broadcast((ids, queries, low, step))
        counts = rows.mapInArrow(_histogram(sent, width, k), "query long, slice long, n long").groupBy("query", "slice").agg(F.sum("n").alias("n"))
        down = Window.partitionBy("query").orderBy(F.desc("slice"))
        place = counts.withColumn("upto", F.sum("n").over(down)).join(
            spark.createDataFrame(list(enumerate(left.tolist())), "query long, want long"), "query"
        )
        # The slice with the wanted rank, or the lowest one if there are fewer scores.
        hit = place.groupBy("query").agg(
            F.coalesce(F.max(F.when(F.col("upto") >= F.col("want"), F.struct("slice", "n", "upto"))), F.min(F.struct("slice", "n", "upto"))).alias("s")
        ).select("query", "s.*").toArrow()
        query, at, n, upto = (hit[c].to_numpy() for c in ("query", "slice", "n", "upto"))
        left[query] -= upto - n
        low[query] += at * step
        if step == 1:
            break
        step //= SLICES
    sent = spark.sparkContext.broadcast((ids, queries, low))
    return rows.mapInArrow(_survivors(sent, width, k), "query_id long, vec_id long, score long")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth vector, among all."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return top_k(vectors, F.col("vec_id") % 100 == 0)
