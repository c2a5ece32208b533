"""Connected components of links between documents, as DataFrame rounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from riskloom.session import shared_dir


def _lowest(pairs: DataFrame) -> DataFrame:
    """Each ``u`` of ``pairs`` (u, v) with ``m``, the least of u and its v's."""
    return pairs.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))


def _state(edges: DataFrame) -> Row:
    return edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()


def components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Resolve links into components: one row ``(id, component_id)`` for every
    id that is linked to a smaller one, where ``component_id`` is the smallest
    id it can reach. Ids without links, and each component's smallest id, have
    no row.

    Alternates two star contractions until nothing changes: larger neighbours
    are hooked to a node's least neighbour, then smaller ones are. The number
    of links never grows, and a node with many links is an aggregation and a
    join, not one task. Rounds grow with the logarithm of the longest chain.
    """
    shared_dir(links.sparkSession)
    edges = (
        links.where(F.col(left) != F.col(right))
        .select(F.greatest(left, right).alias("u"), F.least(left, right).alias("v"))
        .distinct()
        .checkpoint()
    )
    before = _state(edges)
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = (
            both.join(_lowest(both), "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        )
        low = _lowest(large)
        small = (
            large.join(low, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
            .union(low.select("u", F.col("m").alias("v")))
            .distinct()
        )
        edges = small.checkpoint()
        state = _state(edges)
        if state == before:
            return edges.select(F.col("u").alias("id"), F.col("v").alias("component_id"))
        before = state
