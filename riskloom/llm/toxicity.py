"""Toxicity scores from a weighted lexicon.

The lexicon is learned from labelled documents: words, and word beginnings
that many inflected forms share, which toxic documents use in many different
contexts and clean ones hardly ever. Copies and near copies of a text count
once, so that they neither add nor remove words. Texts are folded first, so that look-alike
letters and digits written for letters don't hide a word. One Aho-Corasick pass
finds all lexicon entries of a text; a benign phrase around an entry excuses it,
and the summed weight is set against the text's length.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.words import mix, shingle_set, words
from riskloom.session import shared_dir

#: Labelled rows that the lexicon is learned from, at most (about).
TRAINING_ROWS = 20_000
#: Contexts in toxic documents that an entry needs, and its least log-odds.
CONTEXTS, WEIGHT = 8, 2.0
#: Log-odds against a text being toxic before any entry is found.
DOUBT = 4.5
#: Word beginnings of these lengths may become entries.
BEGINNINGS = range(4, 9)
THRESHOLD = 0.3
#: Texts are near copies from this similarity of their three-word sequences on.
COPY = 0.3
#: Least hashes in a text's signature; near copies share some ``KEY`` neighbouring ones.
SIGNATURE, KEY = 64, 2
_SALTS = mix(np.arange(1, SIGNATURE + 1, dtype=np.uint64))[:, None]
#: Sequences hashed at a time, which bounds a task's memory.
SEQUENCES = 4096
#: Entries and contexts, and texts to be signed, that a task holds at a time.
EVIDENCE, TEXTS = 100_000, 500
#: Everyday phrases in which an otherwise abusive word is harmless.
BENIGN = ("trash can", "trash cans", "trash bin", "trash bag", "trash bags", "trash collection", "clown fish", "circus clown", "pond scum", "soap scum", "sore loser")

# Cyrillic and Greek letters that look like Latin ones, then digits and signs written
# for letters. i, l and 1 stand for each other, so all three become i.
_FOLD = str.maketrans(
    "авекмнорстухѕіјԁһԛԝ" "αβεικνορτυχ" "013457@$l",
    "abekmhopctyxsijdhqw" "abeiknoptyx" "oieastasi",
    "­​‌‍⁠﻿",
)
_BREAKS = re.compile(r"[\W_]+")


def fold(text: str | None) -> str:
    """Lower case, look-alikes as Latin letters, words set apart by one blank."""
    return f" {_BREAKS.sub(' ', (text or '').lower().translate(_FOLD)).strip()} "


def _entries(word: str) -> Iterator[str]:
    """What a word can be found by: itself, or one of its beginnings."""
    yield f" {word} "
    for n in BEGINNINGS:
        if n < len(word):
            yield f" {word[:n]}"


def _evidence(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per entry: the toxic contexts it has (its neighbours and its own ending),
    and how many toxic and clean documents hold it. Both come in several parts,
    so that a task holds few at a time."""

    def parts() -> Iterator[pd.DataFrame]:
        clean, toxic = docs
        yield pd.DataFrame([(e, c, 0, 0) for e, c in contexts], columns=["entry", "context", "clean", "toxic"])
        yield pd.DataFrame([(e, None, clean.get(e, 0), toxic.get(e, 0)) for e in clean | toxic], columns=["entry", "context", "clean", "toxic"])

    contexts, docs = set(), (defaultdict(int), defaultdict(int))
    for frame in frames:
        for text, toxic in zip(frame["text"], frame["toxic"]):
            found = fold(text).split()
            if toxic:
                for before, word, after in zip(["", *found], found, [*found[1:], ""]):
                    for entry in _entries(word):
                        contexts.add((entry, f"{before} {word} {after}"))
            for entry in {e for word in set(found) for e in _entries(word)}:
                docs[toxic][entry] += 1
            if len(contexts) + len(docs[0]) + len(docs[1]) > EVIDENCE:
                yield from parts()
                contexts, docs = set(), (defaultdict(int), defaultdict(int))
    yield from parts()


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per text, the least value of each of ``SIGNATURE`` hashes over its sequences.
    Two texts agree in about as many as their similarity says."""
    for batch in (b.slice(i, TEXTS) for b in batches for i in range(0, b.num_rows, TEXTS)):
        found, signs = words(batch.column(2), marks=False), []
        for a, b in zip(found.first, found.first[1:]):
            own = shingle_set(found.hashes[a:b], 3) if a < b else np.zeros(1, np.uint64)
            least = [mix(own[i : i + SEQUENCES] ^ _SALTS).min(axis=1) for i in range(0, len(own), SEQUENCES)]
            signs.append(np.min(least, axis=0).tobytes())
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(signs, pa.binary())], names=["toxic", "key", "signature"])


def _without_copies(signatures: np.ndarray) -> list[int]:
    """Places of the texts that are no near copies of one kept before."""
    kept, holders = [], defaultdict(list)
    for i, own in enumerate(signatures):
        keys = [(k, own[k : k + KEY].tobytes()) for k in range(0, SIGNATURE, KEY)]
        met = list({j for key in keys for j in holders.get(key, ())})
        if not met or (signatures[met] == own).mean(axis=1).max() < COPY:
            kept.append(i)
            for key in keys:
                holders[key].append(i)
    return kept


def learn_lexicon(labelled: DataFrame, rows: int = TRAINING_ROWS, text_col: str = "text", label_col: str = "toxic") -> dict[str, float]:
    """Entries and weights from ``labelled`` texts (label 1 or 0; rows without
    text or label teach nothing). Of the copies and near copies of a text with
    the same label, one is learned from. ``rows`` bounds the different texts
    used, about, and so the entries, each of which needs ``CONTEXTS`` contexts in
    them. Without both labels the result is empty."""
    spark = labelled.sparkSession
    shared_dir(spark)
    labelled = labelled.select(F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("toxic")).where("text IS NOT NULL AND toxic IN (0, 1)")
    labelled = labelled.select("toxic", F.xxhash64("text").alias("key"), "text")
    counts = dict(map(tuple, labelled.select("toxic", "key").distinct().groupBy("toxic").count().collect()))
    if not counts.get(0) or not counts.get(1):
        return {}
    share = F.lit(min(1.0, rows / sum(counts.values())))
    sample = labelled.where(F.pmod("key", F.lit(1_000_003)) < share * 1_000_003).distinct().checkpoint()
    # About ``rows`` signatures of 512 bytes reach the driver.
    signed = sample.mapInArrow(_signatures, "toxic int, key long, signature binary").toArrow().sort_by([("toxic", "ascending"), ("key", "ascending")])
    chosen = []
    for toxic in (0, 1):
        own = signed.filter(pc.equal(signed["toxic"], toxic))
        signatures = np.frombuffer(b"".join(own["signature"].to_pylist()), np.uint64).reshape(-1, SIGNATURE)
        chosen.append(own.select(["toxic", "key"]).take(pa.array(_without_copies(signatures), pa.int64())))
        counts[toxic] = max(len(chosen[-1]), 1)
    texts = sample.join(F.broadcast(spark.createDataFrame(pa.concat_tables(chosen))), ["toxic", "key"], "left_semi")
    seen = texts.select("text", "toxic").mapInPandas(_evidence, "entry string, context string, clean long, toxic long")
    table = (
        seen.groupBy("entry").agg(F.count_distinct("context").alias("contexts"), F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        # Words of a phrase that many texts repeat have far fewer contexts than documents.
        .where((F.col("contexts") >= CONTEXTS) & (F.col("contexts") >= F.col("toxic") / 2))
        .withColumn("weight", F.log(F.col("toxic") / counts[1]) - F.log((F.col("clean") + 0.5) / counts[0]))
        .where(F.col("weight") >= WEIGHT)
    )
    found = {r["entry"]: r for r in table.orderBy("entry").collect()}
    names = sorted(found)
    chosen = {}
    # A beginning stands for the longer entries under it, unless one of them has nearly all of its contexts.
    for entry in sorted(found, key=len):
        under = names[bisect_left(names, entry) + 1 : bisect_left(names, entry + chr(0x10FFFF))]
        longer = max((found[e]["contexts"] for e in under), default=0)
        if longer < 0.9 * found[entry]["contexts"] and not any(entry[:n] in chosen for n in range(len(entry))):
            chosen[entry] = min(found[entry]["weight"], 8.0)
    return chosen


def score_toxicity(docs: DataFrame, lexicon: dict[str, float], text_col: str = "text", benign: tuple[str, ...] = BENIGN) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from ``THRESHOLD`` on).

    Each entry found adds its weight, except inside a ``benign`` phrase. The
    sum is divided by a slowly growing function of the number of words. Null
    and empty texts, and any text without an entry, score 0. Every row stays,
    with its columns; columns with the two new names are replaced.
    """
    machine = ahocorasick.Automaton()
    for entry, weight in lexicon.items():
        machine.add_word(entry, (len(entry), weight))
    for phrase in benign:
        machine.add_word(fold(phrase), (len(fold(phrase)), 0.0))
    machine.make_automaton()

    def score(text: str | None) -> float:
        folded = fold(text)
        hits, excused = [], []
        for end, (length, weight) in machine.iter(folded) if len(machine) else ():
            (hits if weight else excused).append((end - length + 1, end, weight))
        weight = sum(w for a, b, w in hits if not any(x <= a and b <= y for x, y, _ in excused))
        evidence = weight / (1 + math.log1p(folded.count(" ") / 2000))
        return 1 / (1 + math.exp(DOUBT - min(evidence, 40.0))) if evidence else 0.0

    @F.pandas_udf("double")
    def scores(texts: pd.Series) -> pd.Series:
        return texts.map(score).astype(float)

    return docs.withColumn("score", scores(F.col(text_col))).withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def labelled_texts(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> DataFrame:
    """Texts with their toxicity label, for about ``rows`` of the labels (all,
    if there are fewer), chosen by a hash of the id. At most one label per id."""
    labels = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = min(1.0, rows / max(labels.count(), 1))
    some = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < F.lit(share) * 1_000_003)
    # At most about ``rows`` small rows are broadcast, so the texts needn't be shuffled.
    return docs.select("doc_id", "text").join(F.broadcast(some), "doc_id")


def held_out(doc_id: Column, folds: int, fold_no: int) -> Column:
    return F.crc32(doc_id.cast("string")) % folds == fold_no


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a quarter of the labels is held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out(F.col("doc_id"), 4, 2))
    lexicon = learn_lexicon(labelled_texts(docs, labels))
    scored = score_toxicity(docs.select("doc_id", "text"), lexicon)
    return scored.select("doc_id", held_out(F.col("doc_id"), 4, 2).alias("held_out"), "score", "predicted")
