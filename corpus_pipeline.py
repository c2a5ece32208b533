"""Turn a raw document table into packed training sequences.

Each stage is a function of (spark, docs, data_dir) that works on all documents
its predecessor kept. All but the last return document rows with unchanged
columns; null and empty texts pass through them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.decontamination import find_leaks
from riskloom.llm.jaccard import similar_documents
from riskloom.llm.packing import pack_documents
from riskloom.llm.secrets import find_secrets, redact
from riskloom.llm.toxicity import labelled_texts, learn_lexicon, score_toxicity
from riskloom.session import new_run_dir

#: Ids of about 32 MB are broadcast; more are joined by a shuffle.
BROADCAST_IDS = 4_000_000


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` less those with the given ids. Rows without an id stay."""
    ids = ids.select("doc_id").distinct().checkpoint()
    return docs.join(F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids, "doc_id", "left_anti")


def _carried(docs: DataFrame) -> DataFrame:
    """The texts, with each whole row beside its text, so that columns which an
    operator adds can't replace the document's own."""
    return docs.select("text", F.struct(*docs.columns).alias("_row"))


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove documents that the lexicon learned from ``labels`` finds toxic."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    scored = score_toxicity(_carried(docs), learn_lexicon(labelled_texts(docs, labels)))
    return scored.where("predicted = 0").select("_row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the smallest id of every group of documents that share 80 percent
    of their five-word shingles, and one row of each repeated id."""
    repeated = docs.groupBy("doc_id").count().where("count > 1 AND doc_id IS NOT NULL").select("doc_id").checkpoint()
    if repeated.count():
        docs = _without(docs, repeated).unionByName(docs.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(*docs.columns))
    return _without(docs, similar_documents(docs, n=5, percent=80).where("component_id != doc_id")).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove documents that hold a copy of a benchmark item."""
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return _without(docs, find_leaks(docs, items)).select(*docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace every secret in the texts; ``n_chars`` follows the new text."""
    found = find_secrets(_carried(docs)).withColumn("text", redact(F.col("text"), F.col("secret_spans")))
    size = F.when(F.size("secret_spans") > 0, F.length("text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("_row.n_chars"))
    new = {"text": F.col("text"), "n_chars": size}
    return found.select(*[new.get(c, F.col("_row").getField(c)).alias(c) for c in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the remaining documents into sequences of 2,048 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the document table of ``data_dir``."""
    root = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        path = f"{root}/{name.replace(' ', '-')}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
