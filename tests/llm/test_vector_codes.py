import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.llm.vector_codes import compress, compressed_embeddings, grow_tree, nearest_entries

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def brute_force(rows, parts, entries, rounds, scale=256):
    """Compare every part with every entry, in plain Python."""
    usable = [(i, [math.floor(scale * float(np.float32(x))) for x in v], label) for i, v, label, *_ in rows if v and all(x is not None and math.isfinite(x) for x in v)]
    w = len(usable[0][1]) // parts
    start = sorted((i, v) for i, v, _ in usable if i is not None)[:entries]
    books = [[v[k * w : k * w + w] for _, v in start] for k in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, e)), j) for j, e in enumerate(book))

    for _ in range(rounds):
        for k, book in enumerate(books):
            groups = {}
            for _, v, _ in usable:
                part = v[k * w : k * w + w]
                groups.setdefault(nearest(part, book)[1], []).append(part)
            books[k] = [[sum(c) // len(c) for c in zip(*groups[j])] if j in groups else e for j, e in enumerate(book)]
    out = []
    for i, v, label in usable:
        hits = [nearest(v[k * w : k * w + w], book) for k, book in enumerate(books)]
        out.append((i, label, "".join(f"{j:02x}" for _, j in hits), sum(d for d, _ in hits)))
    return out, books


def known(rows):
    return sorted(rows, key=repr)


def test_trees_give_each_point_its_nearest_entry():
    rng = np.random.default_rng(1)
    for spread, width in ((3, 2), (40, 4), (4000, 1)):
        points = rng.integers(-spread, spread, (3000, width))
        points[:400] = points[0]  # many equal points
        book = np.concatenate([points[rng.integers(0, 3000, 30)], points[:2], [[2**20] * width]])
        tree = grow_tree(points)
        assert sorted(tree.order) == list(range(3000)) and (tree.total[-1] == points.sum(0)).all()
        owned, owners, rest, entries = nearest_entries(tree, points, book)
        got = np.full(3000, -1)
        for a, b, entry in zip(tree.first[owned], tree.last[owned], owners):
            got[tree.order[a:b]] = entry
        got[rest] = entries
        assert (got == ((points[:, None] - book) ** 2).sum(2).argmin(1)).all()
        assert len(rest) < 3000  # some balls are settled whole


def test_matches_brute_force_with_odd_rows(spark):
    rng = np.random.default_rng(2)
    rows = [(i, [float(x) for x in rng.normal(size=8)], i % 5, "x") for i in range(700)]
    rows += [(i, [0.5] * 8, None, None) for i in range(700, 1000)]  # one vector many times
    rows += [(2000, None, 1, "x"), (2001, [1.0, None] * 4, 1, "x"), (2002, [float("nan")] * 8, 1, "x"), (2003, [], 1, "x"), (2004, [float("-inf")] * 8, 1, "x")]
    rows += [rows[3], (None, [0.25] * 8, None, "x")]
    got, books = compress(spark.createDataFrame(rows, SCHEMA).repartition(3), ["vec_id", "label"], parts=4, entries=20)
    want, want_books = brute_force(rows, 4, 20, 2)
    assert books.tolist() == want_books
    assert known(map(tuple, got.collect())) == known(want)


def test_few_or_no_vectors(spark):
    few = spark.createDataFrame([(2, [1.0, -0.001], 0, "x"), (1, [3.0, 0.0], 0, "x")], SCHEMA)
    codes, books = compress(few, ["vec_id"], parts=2)
    assert known(map(tuple, codes.collect())) == [(1, "0000", 0), (2, "0101", 0)]
    assert books.tolist() == [[[768], [256]], [[0], [-1]]]
    codes, books = compress(few.where("vec_id > 5"), ["vec_id"], parts=2)
    assert codes.collect() == [] and books.size == 0
    with pytest.raises(ValueError, match="equal parts"):
        compress(few, ["vec_id"], parts=3)


def test_whole_table(spark, sf001):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf001}/embeddings.parquet").select("vec_id", "embedding", "label").collect()]
    codes, books = brute_force(rows, 16, 64, 2)
    by_label = {}
    for _, label, _, error in codes:
        by_label[label] = by_label.get(label, 0) + error
    digest = hashlib.sha256(",".join(str(x) for book in books for e in book for x in e).encode()).hexdigest()
    got = compressed_embeddings(spark, sf001)
    assert got.columns == ["vec_id", "code", "error", "label_error", "codebooks_sha256"]
    assert known(map(tuple, got.collect())) == known((i, c, e, by_label[label], digest) for i, label, c, e in codes)
    assert got.where(F.col("label_error").isNull()).count() == 0
