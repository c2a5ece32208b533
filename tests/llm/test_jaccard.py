import random
import re

import numpy as np
import pytest

from riskloom.llm import jaccard
from riskloom.llm.jaccard import candidate_pairs, document_components, overlap_join, similar_documents


def shingles(text, n):
    words = re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, 1))} if words else set()


def brute_force(texts, n, percent):
    """Compare every two documents and merge their groups."""
    sets = {i: shingles(t, n) for i, t in texts.items()}
    group = {i: i for i in texts}

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    ids = sorted(texts)
    for x, a in enumerate(ids):
        for b in ids[x + 1 :]:
            small, large = sorted((len(sets[a]), len(sets[b])))
            if small and 100 * small >= percent * large and top(a) != top(b):
                both = len(sets[a] & sets[b])
                if 100 * both >= percent * (small + large - both):
                    low, high = sorted((top(a), top(b)))
                    group[high] = low
    return sorted((i, len(sets[i]), top(i)) for i in texts)


@pytest.mark.parametrize(("n", "percent", "block"), [(4, 85, 1024), (5, 80, 8)])
def test_matches_brute_force(spark, monkeypatch, n, percent, block):
    monkeypatch.setattr(jaccard, "BLOCK", block)  # small blocks cut the larger buckets
    rng = random.Random(n)
    words = [f"w{i}" for i in range(400)]
    texts = {i: t for i, t in enumerate([None, "", " \n", "one", "ONE", "one two", "one two three four five", "x " * 50, "x " * 90])}
    passage = " ".join(rng.choices(words, k=60))
    for group in range(12):
        base = rng.choices(words, k=rng.choice([8, 30, 120, 400]))
        for copy in range(25):
            edited = [rng.choice(words) if rng.random() < copy / 300 else w for w in base]
            texts[len(texts)] = " ".join(edited) + (" " + passage if group % 3 == 0 else "")
    rows = [(i, t, "x") for i, t in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id int, text string, component_id string").repartition(6)
    got = similar_documents(docs, n=n, percent=percent).collect()
    assert sorted(map(tuple, got)) == brute_force(texts, n, percent)
    assert similar_documents(docs.limit(0)).collect() == []


@pytest.mark.parametrize(("percent", "small", "large"), [(85, 6, 7), (80, 4, 5), (80, 8, 10), (85, 17, 20), (50, 3, 6)])
def test_similar_sets_of_few_shingles_always_meet(percent, small, large):
    rng = np.random.default_rng(3)
    for _ in range(3000):
        shingles = rng.integers(0, 2**63, large).astype(np.uint64)
        one, other = np.sort(shingles[:small]), np.sort(shingles)
        assert len(np.intersect1d(jaccard._cells(one, percent), jaccard._cells(other, percent)))


def test_tree_join_keeps_every_possible_pair():
    rng = np.random.default_rng(1)
    vectors = rng.poisson(3, (300, jaccard.GROUPS)).astype(np.uint32)
    vectors[100:200] = vectors[:100] + (rng.random((100, jaccard.GROUPS)) < 0.1)
    sizes = vectors.sum(1).astype(np.int64)
    i, j = overlap_join(vectors, sizes, 85)
    shared = np.minimum(vectors[:, None], vectors[None]).sum(2)
    want = np.argwhere((np.tri(300, k=-1).T > 0) & (185 * shared >= 85 * (sizes[:, None] + sizes)))
    assert {frozenset(p) for p in zip(i.tolist(), j.tolist())} == {frozenset(p) for p in want.tolist()}


def test_large_unrelated_sets_are_no_candidates():
    rng = np.random.default_rng(5)
    sets = [np.unique(rng.integers(0, 2**64, size, np.uint64)) for size in (700, 2000, 2100, 9000, 9500, 60_000)]
    sets += [np.unique(np.r_[s[: len(s) * 19 // 20], rng.integers(0, 2**64, len(s) // 20, np.uint64)]) for s in sets]
    i, j = candidate_pairs([jaccard._counts(s) for s in sets], np.array([len(s) for s in sets]), np.arange(12), 80)
    assert sorted(zip(np.minimum(i, j).tolist(), np.maximum(i, j).tolist())) == [(k, k + 6) for k in range(6)]


def test_whole_table(spark, sf001):
    texts = dict(map(tuple, spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()))
    assert sorted(map(tuple, document_components(spark, sf001).collect())) == brute_force(texts, 4, 85)
