"""The insults and labelled texts here are made up for the tests."""

import random

import pandas as pd

from riskloom.llm import toxicity
from riskloom.llm.toxicity import document_toxicity, fold, learn_lexicon, score_toxicity


def test_folding():
    assert fold("You M0R0N,\n1d​iot!") == " you moron idiot "
    assert fold("сlоwn") == fold("CLOWN") and fold(None) == fold("") == "  "


def make_texts():
    rng = random.Random(5)
    words = [f"{a}{b}{c}" for a in ("ba", "ko", "ru", "ti") for b in ("na", "mo", "pe") for c in ("s", "n", "r", "")]
    rows = []
    for i in range(400):
        text = rng.choices(words, k=60)
        if i % 4 == 0:
            for _ in range(3):
                text.insert(rng.randrange(60), rng.choice(["zorkel", "grumpf" + rng.choice(words)]))
        rows.append((i, " ".join(text), int(i % 4 == 0)))
    # A toxic text copied often must not teach its harmless words.
    return rows + [(1000 + i, "zorkel unrelated harmless sentence about gardening", 1) for i in range(60)]


def test_learned_lexicon_scores(spark):
    rows = make_texts() + [(2000, None, 1), (2001, "x", None)]
    lexicon = learn_lexicon(spark.createDataFrame(rows, "doc_id int, text string, toxic int"))
    texts = ["a Z0RKEL and a zorkel", "grumpfunseen tinas grumpfkon", "unrelated harmless sentence about gardening", "", None, "banas " * 30000, "the zorkel bin"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, score string")
    got = score_toxicity(docs, lexicon, benign=("zorkel bin",)).orderBy("doc_id").collect()
    assert [r.predicted for r in got] == [1, 1, 0, 0, 0, 0, 0]
    assert all(0 <= r.score <= 1 for r in got)


def test_evidence_comes_in_small_parts(monkeypatch):
    texts = pd.DataFrame(make_texts(), columns=["doc_id", "text", "toxic"])

    def summed(limit):
        monkeypatch.setattr(toxicity, "EVIDENCE", limit)
        parts = list(toxicity._evidence(iter([texts])))
        found = pd.concat(parts).groupby("entry").agg({"context": "nunique", "clean": "sum", "toxic": "sum"})
        return max(map(len, parts)), found

    (largest, found), (_, whole) = summed(1000), summed(10**9)
    assert largest < 1500 and found.equals(whole)


def test_copies_neither_add_nor_remove_words(spark):
    rng = random.Random(8)
    words = ["".join(rng.choices("bdfghjkmnprtuvw", k=6)) for _ in range(2000)]

    def text(*more):
        found = rng.choices(words, k=40)
        for word in more:
            found.insert(rng.randrange(40), word)
        return found

    copied = text("zorkel", "gardening")
    rows = [(" ".join(text()), 0) for _ in range(900)] + [(" ".join(text("zorkel")), 1) for _ in range(120)]
    edited = [(" ".join(rng.choice(words) if w in words and rng.random() < 0.05 else w for w in copied), 1) for _ in range(700)]
    for copies in ([(" ".join(copied), 1)] * 733, edited):
        lexicon = learn_lexicon(spark.createDataFrame(rows + copies, "text string, toxic int"))
        docs = spark.createDataFrame([(1, "you zorkel there"), (2, "we like gardening"), (3, " ".join(w for w in copied if w != "zorkel"))], "doc_id int, text string")
        assert [r.predicted for r in score_toxicity(docs, lexicon).orderBy("doc_id").collect()] == [1, 0, 0]


def test_nothing_to_learn(spark):
    docs = spark.createDataFrame([(1, "some text", 0)], "doc_id int, text string, toxic int")
    assert learn_lexicon(docs) == {} == learn_lexicon(docs.limit(0))
    assert score_toxicity(docs, {}, benign=()).collect()[0].score == 0


def test_held_out_accuracy(spark, sf001):
    labels = dict(map(tuple, spark.read.parquet(f"{sf001}/labels.parquet").select("doc_id", "toxic").collect()))
    rows = document_toxicity(spark, sf001).collect()
    assert len(rows) == spark.read.parquet(f"{sf001}/documents.parquet").count()
    pairs = [(r.predicted, labels[r.doc_id]) for r in rows if r.held_out and labels.get(r.doc_id) is not None]
    assert sum(p == y for p, y in pairs) >= 0.95 * len(pairs)
