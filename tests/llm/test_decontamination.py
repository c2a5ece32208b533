"""Test items and leaked passages are made up from random words."""

import random

import numpy as np

from riskloom.llm.decontamination import align, benchmark_leaks, find_leaks


def slow_score(a, b):
    h = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a, 1):
        for j, y in enumerate(b, 1):
            h[i][j] = max(0, h[i - 1][j - 1] + (2 if x == y else -1), h[i - 1][j] - 1, h[i][j - 1] - 1)
    return max(map(max, h))


def test_alignment_matches_textbook_table():
    rng = random.Random(2)
    for _ in range(200):
        a, b = rng.choices(range(5), k=rng.randrange(1, 12)), rng.choices(range(5), k=rng.randrange(1, 20))
        assert align(np.array(a), np.array(b))[0] == slow_score(a, b)


def test_finds_edited_copies_only(spark):
    rng = random.Random(7)
    words = ["".join(rng.choices("abcdefghij", k=6)) for _ in range(3000)]
    items = [(i, " ".join(rng.sample(words, 30)), "x") for i in range(20)]

    def edited(text, every):
        return " ".join("changed" if i % every == every - 1 else w for i, w in enumerate(text.split()))

    noise = [" ".join(rng.choices(words, k=200)) for _ in range(60)]
    texts = {i: t for i, t in enumerate(noise)}
    texts[100] = noise[0] + "\n" + items[3][1].upper().replace(" ", ", ") + ". " + noise[1]
    texts[101] = noise[2] + " " + edited(items[4][1], 6) + " " + noise[3]
    texts |= {200 + i: "copied " + items[5][1] for i in range(300)}
    texts |= {900: None, 901: "", 902: "two words"}
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id int, text string, item_id string")
    bench = spark.createDataFrame(items + [(30, items[3][1], "copy"), (31, None, ""), (32, "too short", ""), (None, "", "")], "item_id int, text string, doc_id string")
    got = {(r.doc_id, r.item_id): r for r in find_leaks(docs, bench).collect()}
    assert set(got) == {(100, 3), (101, 4)} | {(200 + i, 5) for i in range(300)}
    assert (got[100, 3].similarity, got[100, 3].first_word, got[100, 3].end_word) == (1.0, 200, 230)
    assert find_leaks(docs.limit(0), bench).collect() == [] == find_leaks(docs, bench.limit(0)).collect()


def test_finds_every_edited_copy_of_an_item_that_leaked_often(spark):
    rng = random.Random(11)
    words = ["".join(rng.choices("abcdefghij", k=6)) for _ in range(3000)]
    item = rng.sample(words, 36)

    def around(passage):
        return " ".join([*rng.choices(words, k=20), *passage, *rng.choices(words, k=20)])

    copies = {i: around([rng.choice(words) if rng.random() < 0.1 else w for w in item]) for i in range(2000)}
    # An everyday phrase of the item alone is no copy.
    phrases = {5000 + i: around(item[10:14]) for i in range(300)}
    docs = spark.createDataFrame(list((copies | phrases).items()), "doc_id int, text string")
    found = find_leaks(docs, spark.createDataFrame([(1, " ".join(item))], "item_id int, text string")).collect()
    assert {r.doc_id for r in found} == set(copies) and len(found) == len(copies)
    assert all(r.similarity >= 0.5 and 15 <= r.first_word < r.end_word <= 61 for r in found)


def test_matches_an_alignment_of_every_pair(spark):
    rng = random.Random(13)
    words = ["".join(rng.choices("abcdefghij", k=5)) for _ in range(400)]
    items = {i: rng.sample(words, rng.choice([8, 40])) for i in range(12)}

    def edited(item):
        out = []
        for w in item:
            kind = rng.random() * rng.choice([1, 3])
            out += [] if kind < 0.1 else [rng.choice(words)] if kind < 0.2 else [w, rng.choice(words)] if kind < 0.6 else [w]
        return out

    docs = {i: rng.choices(words, k=60) + edited(items[i % 12]) + rng.choices(words, k=60) for i in range(240)}
    # A word after all but two of the item's words: as long as a copy can get.
    docs[300] = [x for i, w in enumerate(items[next(i for i in items if len(items[i]) == 40)]) for x in ([w] if i in (37, 38) else [w, "added"])]
    number = {w: i for i, w in enumerate([*words, "added"])}
    want = set()
    for d, text in docs.items():
        seeds = set(zip(text, text[1:], text[2:]))
        for i, item in items.items():
            if seeds & set(zip(item, item[1:], item[2:])):
                score = align(np.array([number[w] for w in item]), np.array([number[w] for w in text]))[0]
                want |= {(d, i)} if score >= len(item) else set()
    assert (300, next(i for i in items if len(items[i]) == 40)) in want and len(want) > 100
    frame = spark.createDataFrame([(d, " ".join(t)) for d, t in docs.items()], "doc_id int, text string")
    bench = spark.createDataFrame([(i, " ".join(t)) for i, t in items.items()], "item_id int, text string")
    assert {(r.doc_id, r.item_id) for r in find_leaks(frame, bench).collect()} == want
    # Other items, longer or not, change nothing for one.
    for i in (0, next(i for i in items if len(items[i]) == 40)):
        assert {(r.doc_id, r.item_id) for r in find_leaks(frame, bench.where(f"item_id = {i}")).collect()} == {w for w in want if w[1] == i}


def test_whole_table_finds_every_exact_copy(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()
    items = spark.read.parquet(f"{sf001}/benchmark.parquet").select("item_id", "text").collect()
    want = {d for d, text in docs if text and any(t and len(t.split()) > 3 and t in text for _, t in items)}
    assert want <= {r.doc_id for r in benchmark_leaks(spark, sf001).collect()}
