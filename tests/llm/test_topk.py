import math

import numpy as np
from pyspark.sql import functions as F

from riskloom.llm import topk
from riskloom.llm.topk import nearest_vectors, top_k

SCHEMA = "vec_id long, embedding array<float>, rank string"


def brute_force(rows, asks, k):
    """Score every pair in plain Python."""
    usable = {}
    for i, v, *_ in rows:
        if i is not None and v and all(x is not None and math.isfinite(x) for x in v):
            v = [math.floor(1024 * float(x)) for x in v]
            usable[i] = min(usable.get(i, v), v)
    out = []
    for q in filter(asks, usable):
        scored = sorted((-sum(a * b for a, b in zip(usable[q], v)), i) for i, v in usable.items() if i != q)
        out += [(q, r, i, -s) for r, (s, i) in enumerate(scored[:k], 1)]
    return sorted(out)


def test_matches_brute_force_with_ties_and_odd_rows(spark):
    rng = np.random.default_rng(3)
    rows = [(i, [float(np.float32(x)) for x in rng.normal(size=8)], "x") for i in range(300)]
    rows += [(i, [0.5] * 8, None) for i in range(300, 340)]  # one vector many times
    rows += [(340, None, "x"), (341, [1.0, None] * 4, "x"), (342, [float("nan")] * 8, "x"), (343, [], "x"), (None, [1.0] * 8, "x")]
    rows += [rows[5], (400, [float("inf")] * 8, "x")]
    got = top_k(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 20 == 0, k=7).collect()
    assert sorted(map(tuple, got)) == brute_force(rows, lambda i: i % 20 == 0, 7)


def test_more_queries_than_fit_one_turn(spark, monkeypatch):
    monkeypatch.setattr(topk, "QUERIES", 8)
    rng = np.random.default_rng(5)
    rows = [(i, [float(np.float32(x)) for x in rng.normal(size=4)], "x") for i in range(60)]
    got = top_k(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 3 == 0, k=4).collect()
    assert sorted(map(tuple, got)) == brute_force(rows, lambda i: i % 3 == 0, 4)


def test_large_components_stay_exact(spark):
    rows = [(i, [float(2**20 + i), -float(2**18 * i), 1.0], "x") for i in range(40)]
    got = top_k(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") < 3, k=5).collect()
    assert sorted(map(tuple, got)) == brute_force(rows, lambda i: i < 3, 5)


def test_few_or_no_vectors(spark):
    two = spark.createDataFrame([(0, [1.0], "x"), (7, [2.0], "x")], SCHEMA)
    assert [tuple(r) for r in top_k(two, F.col("vec_id") == 0).collect()] == [(0, 1, 7, 1024 * 2048)]
    assert top_k(two.limit(0), F.lit(True)).collect() == []
    assert top_k(two, F.lit(False)).collect() == []


def test_whole_table(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/embeddings.parquet").select("vec_id", "embedding").collect()
    got = sorted(map(tuple, nearest_vectors(spark, sf001).collect()))
    assert got == brute_force(rows, lambda i: i % 100 == 0, 10)
