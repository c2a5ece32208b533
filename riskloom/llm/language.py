"""Language identification in two steps: first the family, then the language.

Both steps are linear support vector machines over letter trigrams, one for
every two classes, and each machine only ever separates two families or two
languages of one family. Because the machines are linear, a text's margin is
the mean of its trigrams' weights: a lookup per byte of the whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.words import text_bytes

#: Related languages by ISO code; a language that isn't listed is a family of its own.
FAMILIES = {
    "germanic": "af da de en fy is lb nb nl nn no sv yi",
    "romance": "ca es fr gl it oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "uralic": "et fi hu",
    "turkic": "az kk ky tk tr uz",
    "indic": "bn gu hi mr ne pa ur",
}
FAMILY_OF = {language: family for family, languages in FAMILIES.items() for language in languages.split()}
#: Labelled texts per language that the machines are trained on, at most (about).
TEXTS = 800
#: Lengths of the passages cut from them, so that short texts are learned too.
PASSAGES = (40, 160, 640)
BITS = 12
_LETTERS = np.arange(256, dtype=np.uint8)
_LETTERS[65:91] += 32
_LETTERS[[i for i in range(128) if not chr(i).isalpha()]] = 32


def _trigrams(data: np.ndarray) -> np.ndarray:
    """The hashed trigram that begins at each byte; the last two are cut short."""
    x = np.zeros(len(data) + 2, np.uint32)
    x[:-2] = _LETTERS[data]
    x[-2:] = 32
    return ((x[:-2] * np.uint32(0x9E3779B1) ^ x[1:-1] * np.uint32(0x85EBCA77) ^ x[2:] * np.uint32(0xC2B2AE3D)) * np.uint32(0x27D4EB2F)) >> np.uint32(32 - BITS)


class Model(NamedTuple):
    """Machine ``i`` tells ``pairs[i][0]`` (positive) from ``pairs[i][1]``."""

    languages: tuple[str, ...]
    pairs: tuple[tuple[str, str], ...]
    weights: np.ndarray  # (trigrams, machines)
    offsets: np.ndarray

    def margins(self, texts: pa.Array) -> np.ndarray:
        """(texts, machines); texts are read in pieces of bounded size."""
        data, at = text_bytes(texts)
        total = np.zeros((len(texts), len(self.pairs)))
        row = 0
        while row < len(texts):
            end = max(row + 1, int(np.searchsorted(at, at[row] + 2**20, "right")) - 1)
            for a in range(at[row], at[end], 2**20):
                b = min(a + 2**20, at[end])
                values = self.weights[_trigrams(data[a:b])]
                rows = np.arange(row, end)[at[row + 1 : end + 1] > at[row:end]]
                total[rows] += np.add.reduceat(values, np.maximum(at[rows], a) - a, axis=0)
            row = end
        return total / np.maximum(np.diff(at), 1)[:, None] + self.offsets

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """Each text's language and a confidence from 0 to 1."""
        sure = 1 / (1 + np.exp(-4 * np.clip(self.margins(texts), -9, 9)))
        families = sorted({family(x) for x in self.languages})
        chosen, score = self._vote(families, sure, np.arange(len(texts)))
        out = np.empty(len(texts), object)
        for f in families:
            rows = np.flatnonzero(chosen == f)
            found, sub = self._vote([x for x in self.languages if family(x) == f], sure, rows)
            out[rows], score[rows] = found, np.minimum(score[rows], sub)
        return out.tolist(), score

    def _vote(self, classes: list[str], sure: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The class that wins most of its duels, and its mean certainty there."""
        won, mean = np.zeros((len(rows), len(classes))), np.zeros((len(rows), len(classes)))
        for i, pair in enumerate(self.pairs):
            if pair[0] in classes and pair[1] in classes:
                for name, p in zip(pair, (sure[rows, i], 1 - sure[rows, i])):
                    won[:, classes.index(name)] += p >= 0.5
                    mean[:, classes.index(name)] += p / (len(classes) - 1)
        best = (won + mean / 2).argmax(1)
        certain = mean[np.arange(len(rows)), best] if len(classes) > 1 else np.ones(len(rows))
        return np.array(classes, object)[best], certain


def family(language: str) -> str:
    """A family's name never equals a language's."""
    return f"family {FAMILY_OF.get(language, language)}"


def _fit(x: np.ndarray, y: np.ndarray, penalty: float = 1e-4, steps: int = 150) -> np.ndarray:
    """A linear support vector machine (squared hinge loss) by accelerated
    gradient steps. ``x`` has a constant last column, ``y`` is 1 or -1."""
    share = np.where(y > 0, 0.5 / max((y > 0).sum(), 1), 0.5 / max((y < 0).sum(), 1)).astype(np.float32)
    v = np.ones(x.shape[1], np.float32)
    for _ in range(10):  # the curvature bounds the step
        v = x.T @ (share * (x @ v))
        size = np.linalg.norm(v)
        v /= size
    rate = 1 / (2.2 * size + penalty)
    w = last = np.zeros(x.shape[1], np.float32)
    for t in range(steps):
        z = w + t / (t + 3) * (w - last)
        slack = np.maximum(1 - y * (x @ z), 0) * share * y
        last, w = w, z - rate * (penalty * z - 2 * (x.T @ slack))
    return w


def train(texts: list[str], languages: list[str]) -> Model:
    """Fit all machines on labelled passages; needs at least one."""
    x = np.zeros((len(texts), 2**BITS + 1), np.float32)
    for row, text in zip(x, texts):
        data = np.frombuffer(text.encode(), np.uint8)
        row[:-1] = np.bincount(_trigrams(data), minlength=2**BITS) / max(len(data), 1)
    x[:, :-1] *= 32
    x[:, -1] = 1
    language = np.array(languages, object)
    families = np.array([family(v) for v in languages], object)
    known = tuple(sorted(set(languages)))
    pairs = [*combinations(sorted(set(families)), 2), *(p for p in combinations(known, 2) if family(p[0]) == family(p[1]))]
    weights = np.zeros((2**BITS + 1, len(pairs)), np.float32)
    for i, (a, b) in enumerate(pairs):
        of = families if a.startswith("family ") else language
        rows = (of == a) | (of == b)
        weights[:, i] = _fit(x[rows], np.where(of[rows] == a, 1, -1).astype(np.float32))
    return Model(known, tuple(pairs), weights[:-1] * 32, weights[-1])


def learn_languages(docs: DataFrame, texts: int = TEXTS, text_col: str = "text", lang_col: str = "lang") -> Model | None:
    """Train on about ``texts`` documents of each language, chosen by a hash of
    the text; rows without text or language teach nothing. None if no row does."""
    known = docs.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("text RLIKE '\\\\p{L}' AND lang IS NOT NULL")
    counts = known.groupBy("lang").count().collect()
    if not counts:
        return None
    share = F.create_map(*[F.lit(v) for r in counts for v in (r["lang"], min(1.0, texts / r["count"]))])
    place = F.pmod(F.xxhash64("text"), F.lit(1_000_003))
    sample = known.where(place < share[F.col("lang")] * 1_000_003)
    passages = sample.select(
        "lang", F.explode(F.array(*[F.substring("text", 1 + F.pmod(place * (i + 7), F.greatest(F.length("text") - n, F.lit(1))).cast("int"), F.lit(n)) for i, n in enumerate(PASSAGES)])).alias("text")
    ).where("text RLIKE '\\\\p{L}'").orderBy("lang", "text").toPandas()
    return train(passages["text"].tolist(), passages["lang"].tolist())


def identify_languages(docs: DataFrame, model: Model | None, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to every row.

    The whole text is read. Null and empty texts, and texts without a letter,
    are ``und`` with score 0, as is everything without a model. Every row stays
    with its columns; columns with the two new names are replaced.
    """

    @F.pandas_udf("struct<lang_pred:string,score:double>")
    def predict(texts: pd.Series) -> pd.DataFrame:
        names, score = model.predict(pa.array(texts, pa.large_string()))
        return pd.DataFrame({"lang_pred": names, "score": score})

    text = F.col(text_col)
    letters = text.rlike(r"\p{L}")
    none = F.struct(F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    found = F.when(letters, predict(text)).otherwise(none) if model else none
    return docs.withColumn("_language", found).withColumns({"lang_pred": F.col("_language.lang_pred"), "score": F.col("_language.score")}).drop("_language")


def held_out(doc_id: Column) -> Column:
    return F.crc32(doc_id.cast("string")) % 5 == 0


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned without the held-out fifth."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = learn_languages(docs.where(~held_out(F.col("doc_id"))))
    found = identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
