"""How central each hub is in a network of hubs and the members they share.

Ranks follow a walk along the links: at every node it goes on over a link chosen
by weight, or, with the remaining probability, starts anew at any node.

Every round takes two balanced joins and aggregations over the links. Plain
rounds would shrink the error by a quarter only; combining each with the two before
it (Chebyshev's method, as the rounds' eigenvalues lie between 0 and the squared
damping) shrinks it to a third, so a dozen rounds settle it. Ranks are checkpointed
after every round, which cuts the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.session import shared_dir

ROUNDS = 14


def hub_ranks(links: DataFrame, hub: str, member: str, damping: float = 0.85, rounds: int = ROUNDS) -> DataFrame:
    """One row per ``hub`` of ``links``, where every row is a link of weight one:
    its number of distinct members, ``members``, and its ``rank``. All ranks,
    members' included, add up to 1."""
    shared_dir(links.sparkSession)
    pairs = links.groupBy(F.col(hub).alias("_hub"), F.col(member).alias("_member")).agg(F.count("*").alias("_n")).checkpoint()
    hubs = pairs.groupBy("_hub").agg(F.sum("_n").alias("_of_hub"), F.count("*").alias("members")).checkpoint()
    members = pairs.groupBy("_member").agg(F.sum("_n").alias("_of_member"))
    shares = pairs.join(hubs, "_hub").join(members, "_member").select(
        "_hub", "_member", (F.col("_n") / F.col("_of_hub")).alias("_out"), (F.col("_n") / F.col("_of_member")).alias("_back")
    ).checkpoint()
    total = hubs.agg(F.sum("_of_hub")).first()[0]
    if not total:
        return hubs.select(F.col("_hub").alias(hub), "members", F.lit(0.0).alias("rank"))
    anew = (1 - damping) / (hubs.count() + members.count())

    # Without new starts, ranks would be the shares of all links.
    ranks = hubs.select("_hub", (F.col("_of_hub") / F.lit(2 * total)).alias("rank"), F.lit(0.0).alias("_before"))
    spread = damping**2 / (2 - damping**2)
    weight = 1.0
    for i in range(rounds):
        reached = shares.join(ranks, "_hub").groupBy("_member").agg((anew + damping * F.sum(F.col("_out") * F.col("rank"))).alias("_rank"))
        returned = shares.join(reached, "_member").groupBy("_hub").agg((anew + damping * F.sum(F.col("_back") * F.col("_rank"))).alias("_next"))
        if i:
            weight = 1 / (1 - spread**2 * weight / (2 if i == 1 else 4))
        step = 2 / (2 - damping**2) * (F.col("_next") - F.col("rank")) + F.col("rank") - F.col("_before")
        ranks = returned.join(ranks, "_hub").select("_hub", (weight * step + F.col("_before")).alias("_new"), F.col("rank").alias("_before"))
        ranks = ranks.withColumnRenamed("_new", "rank").checkpoint()
    return hubs.join(ranks, "_hub").select(F.col("_hub").alias(hub), "members", "rank")
