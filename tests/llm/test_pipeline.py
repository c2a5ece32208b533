"""Every stage of the corpus pipeline on odd rows. Texts and secrets are made up."""

import pytest

import corpus_pipeline
from corpus_pipeline import STAGES, drop_benchmark_leaks, drop_near_duplicates, drop_toxic, pack_sequences, redact_secrets

#: Columns of documents, and some that operators use for their own results.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, predicted string, secret_spans string, component_id string"


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "en", "s", None if t is None else len(t), "own", "own", "own", "own") for i, t in texts], SCHEMA)


@pytest.fixture(scope="module")
def words(spark, sf001):
    """Longer clean texts of the corpus, free of near copies of each other."""
    rows = spark.read.parquet(f"{sf001}/documents.parquet").where("lang = 'en' AND length(text) BETWEEN 800 AND 3000").orderBy("doc_id").limit(60)
    clean = drop_benchmark_leaks(spark, drop_near_duplicates(spark, drop_toxic(spark, rows, sf001), sf001), sf001)
    return [r["text"] for r in redact_secrets(spark, clean, sf001).orderBy("doc_id").collect()]


def kept(df):
    rows = df.collect()
    assert all(r["score"] == r["predicted"] == r["secret_spans"] == r["component_id"] == "own" for r in rows)
    return sorted(((r["doc_id"], r["text"]) for r in rows), key=repr)


def test_stages_keep_clean_and_odd_rows(spark, sf001, words):
    rows = [*enumerate(words[:8]), (100, None), (101, ""), (102, "   "), (None, "a text without an id"), (None, None)]
    docs = documents(spark, rows)
    for name, stage in STAGES[:-1]:
        assert kept(stage(spark, docs, sf001)) == sorted(rows, key=repr), name
        empty = stage(spark, docs.limit(0), sf001)
        assert empty.collect() == [] and empty.columns == docs.columns, name


def test_toxic_documents_go(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    left = {r["doc_id"] for r in drop_toxic(spark, docs, sf001).select("doc_id").collect()}
    marked = {r["doc_id"]: r["toxic"] for r in labels.collect() if r["toxic"] is not None}
    toxic, clean = {d for d, t in marked.items() if t}, {d for d, t in marked.items() if not t}
    assert len(toxic & left) <= 0.1 * len(toxic) and len(clean & left) >= 0.98 * len(clean)


def test_one_of_each_group_stays(spark, sf001, words):
    near = words[0].split()
    near[5] = "changed"
    rows = [(1, words[0]), (2, words[0]), (3, " ".join(near)), (4, words[1]), (4, words[1]), (5, words[2]), (None, words[0])]
    assert kept(drop_near_duplicates(spark, documents(spark, rows), sf001)) == sorted([(1, words[0]), (4, words[1]), (5, words[2]), (None, words[0])], key=repr)


def test_benchmark_copies_go(spark, sf001, words):
    item = spark.read.parquet(f"{sf001}/benchmark.parquet").where("text IS NOT NULL").orderBy("item_id").first()["text"]
    rows = [(1, words[0]), (2, f"{words[1]} {item} {words[2]}")]
    assert kept(drop_benchmark_leaks(spark, documents(spark, rows), sf001)) == rows[:1]


def test_secrets_are_replaced(spark, sf001):
    got = redact_secrets(spark, documents(spark, [(1, "é password=hunter2222 end"), (2, "nothing")]), sf001).orderBy("doc_id").collect()
    assert [(r["text"], r["n_chars"], r["secret_spans"]) for r in got] == [("é [secret] end", 14, "own"), ("nothing", 7, "own")]


def test_the_rest_is_packed(spark, sf001, words):
    packed = pack_sequences(spark, documents(spark, [*enumerate(words[:5]), (9, None)]), sf001).collect()
    assert {r["doc_id"] for r in packed} == {0, 1, 2, 3, 4, 9}


def test_whole_run(spark, sf001):
    packed = corpus_pipeline.run(spark, sf001)
    ids = {r["doc_id"] for r in packed.select("doc_id").distinct().collect()}
    assert 0.3 * 1000 < len(ids) < 1000 and packed.where("length > 2048").count() == 0
