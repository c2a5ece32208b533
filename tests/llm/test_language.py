"""Sentences are built from common words of each language for the tests."""

import random

from riskloom.llm.language import document_languages, identify_languages, learn_languages

WORDS = {
    "en": "the and with that from have this will which would there their about house water",
    "de": "der und mit nicht auch werden eine sich haben nach über wieder schon Haus Wasser",
    "fr": "le les avec pour dans être cette nous leur mais aussi très maison eau toujours",
    "es": "el los con para una esta como pero también muy cuando siempre casa agua nosotros",
}


def texts(seed, n, length):
    rng = random.Random(seed)
    return [(" ".join(rng.choices(words.split(), k=length)), lang) for lang, words in WORDS.items() for _ in range(n)]


def test_new_texts_and_odd_rows(spark):
    learned = texts(1, 40, 60) + [(None, "en"), ("no language", None), ("123", "de")]
    model = learn_languages(spark.createDataFrame(learned, "text string, lang string"))
    new = texts(2, 20, 8) + [(None, "und"), ("", "und"), ("12 + 34!", "und"), (texts(3, 1, 60_000)[1][0], "de")]
    docs = spark.createDataFrame([(t, want, "x") for t, want in new], "text string, want string, lang_pred string")
    rows = identify_languages(docs, model).collect()
    assert len(rows) == len(new) and all(0 <= r.score <= 1 for r in rows)
    assert sum(r.lang_pred == r.want for r in rows) >= 0.95 * len(rows)
    assert all(r.lang_pred == r.want for r in rows[-4:])
    assert identify_languages(docs.limit(0), model).collect() == []


def test_one_or_no_language(spark):
    docs = spark.createDataFrame([("some text", "en")], "text string, lang string")
    assert identify_languages(docs, learn_languages(docs)).first().lang_pred == "en"
    assert learn_languages(docs.limit(0)) is None
    assert identify_languages(docs, None).first().lang_pred == "und"


def test_held_out_accuracy(spark, sf001):
    truth = dict(map(tuple, spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang").collect()))
    rows = [r for r in document_languages(spark, sf001).collect() if r.held_out and truth[r.doc_id]]
    assert sum(r.lang_pred == truth[r.doc_id] for r in rows) >= 0.9 * len(rows)
