import math
import random
import re
from collections import Counter

import pytest

from riskloom.llm import lexical
from riskloom.llm.lexical import benchmark_matches, rank_documents
from riskloom.llm.lexical_sql import BENCHMARK_MATCHES_SQL
from tests.support import assert_same_rows, duck

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def brute_force(docs, items, k):
    """Score every document for every item in plain Python."""
    held = [(i, Counter(TERM.findall(text.translate(LOWER)))) for i, text, *_ in docs if i is not None and text]
    held = [(i, c) for i, c in held if c]
    total, df = sum(sum(c.values()) for _, c in held), Counter(t for _, c in held for t in c)
    asked = {}
    for i, text, *_ in items:
        if i is not None and text:
            asked.setdefault(i, set()).update(TERM.findall(text.translate(LOWER)))
    out = []
    for item, terms in asked.items():
        scores = []
        for doc, c in held:
            m = 50 + 50 * sum(c.values()) * len(held) // total
            score = sum(math.floor(1000 * math.log((2 * len(held) + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in terms & c.keys())
            scores += [(-score, doc)] if score else []
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(4)
    words = [f"w{i}" for i in range(300)] + ["Été", "ÉTÉ", "été", "x-ray", "日本語"]
    weights = [1 / (i + 1) for i in range(len(words))]
    docs = [(i, " ".join(rng.choices(words, weights, k=rng.choice([1, 5, 40, 300]))), "x") for i in range(1500)]
    docs += [(i, "W1 w2 w3, w4!", "x") for i in range(1500, 1700)]  # one text many times: ties
    docs += [(2000, None, "x"), (2001, "", "x"), (2002, " .,- \n", "x"), (2003, "w7 " * 200_000, "x"), (None, "w1", "x"), docs[3]]
    items = [(i, " ".join(rng.choices(words, k=12)), 1) for i in range(40)]
    items += [(50, None, 1), (51, "...", 1), (52, "absent words", 1), (53, "w1 w1 W2", 1), (None, "w1", 1), items[0], (1, "w9 w200", 1)]
    return docs, items


@pytest.mark.parametrize("query_bytes", [lexical.QUERY_BYTES, 20_000])
def test_matches_brute_force_with_odd_rows(spark, corpus, monkeypatch, query_bytes):
    monkeypatch.setattr(lexical, "QUERY_BYTES", query_bytes)  # in one turn, and in several
    docs, items = corpus
    got = rank_documents(spark.createDataFrame(docs, "doc_id long, text string, score string"), spark.createDataFrame(items, "item_id long, text string, rank int"), k=7)
    assert sorted(map(tuple, got.collect())) == brute_force(docs, items, 7)


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert [tuple(r)[:3] for r in rank_documents(docs, items).collect()] == [(1, 1, 1)]
    assert rank_documents(docs.limit(0), items).collect() == []
    assert rank_documents(docs, items.limit(0)).collect() == []


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_whole_table(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    assert assert_same_rows(benchmark_matches(spark, data_dir), duck(data_dir), BENCHMARK_MATCHES_SQL)
