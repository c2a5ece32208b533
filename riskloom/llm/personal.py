"""Find personal data in texts: mail addresses, IP addresses, card and phone numbers.

Plain patterns give the certain finds. Beside them stand candidates that the
patterns miss: numbers that run into their neighbours, addresses written with
"(at)", numbers without a country code. Nobody has labelled these, so several
weak labelers vote on every candidate: its form, its check digits or ranges, lists
of known issuers, dialling codes and domains, the words before it and the
characters around it. Expectation-maximisation weighs agreement and disagreement
over the whole corpus and estimates how reliable each labeler is, hence how
likely each combination of votes means personal data. With those likelihoods as
labels, a span classifier learns from how candidates are written and what
surrounds them, and decides which ones are added.

Texts are read once. What is counted is the distinct written value, so copies of a
document add no weight. Finding takes time in proportion to a text's length.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.session import shared_dir

KINDS = ("email", "ip", "card", "phone")
EMAIL, IP, CARD, PHONE = range(4)

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
DOTTED = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
DIGITS = re.compile(r"[0-9]++(?:[\x20-][0-9]++)*+")
PLUS = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

#: Written by people who hide an address from programs.
SPELLED_AT = re.compile(r"\x20?[\[(]at[\])]\x20?", re.IGNORECASE)
SPELLED_DOMAIN = re.compile(r"[A-Za-z0-9-]{1,63}(?:(?:\.|\x20?[\[(]dot[\])]\x20?)[A-Za-z0-9-]{1,63}){1,4}", re.IGNORECASE)
#: Candidates of fixed length, wherever no further digit adjoins.
LOOSE = (
    (CARD, re.compile(r"(?<![0-9])(?:[0-9]{4}([\x20-])[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{4}([\x20-])[0-9]{6}\2[0-9]{5}|[0-9]{13,19})(?![0-9])")),
    (PHONE, re.compile(r"(?:\+[0-9]{1,3}[\x20.-]?)?\([0-9]{2,4}\)[\x20.-]?[0-9]{3,4}[\x20.-]?[0-9]{3,4}(?![0-9])")),
    (PHONE, re.compile(r"(?<![0-9.-])(?:\+[0-9]{1,3}[\x20.-])?[0-9]{3}([\x20.-])[0-9]{3}\1[0-9]{4}(?![0-9])")),
    (IP, re.compile(r"(?<![0-9A-Za-z:])(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}(?![0-9A-Za-z:])")),
)

#: Leading digits of card issuers, international dialling codes, and endings of domain names.
ISSUERS = re.compile(r"4|5[1-5]|2[2-7]|3[47]|30[0-5]|3[689]|35|6011|64[4-9]|65|62")
DIALLING = re.compile(r"1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|21[1-8]|2[2-69][0-9]|3[578][0-9]|42[0-3]|5[09][0-9]|6[789][0-9]|8[058][0-9]|9[679][0-9]")
ENDINGS = frozenset("com org net edu gov mil int info biz io co me app dev ai eu us uk de fr es it nl be ch at pl pt se no dk fi ie gr cz hu ro ru ua tr il in cn jp kr tw hk sg au nz ca mx br ar cl za".split())
#: Words in the 24 characters before a span that speak for its kind, or for something else.
BEFORE = 24
CUES = (
    re.compile(r"mail|contact|write|reach|reply|sent by|from:", re.IGNORECASE),
    re.compile(r"\bip\b|address|host|server|client|login|logged", re.IGNORECASE),
    re.compile(r"card|visa|master|amex|credit|debit|payment|paid|charge", re.IGNORECASE),
    re.compile(r"phone|call|tel\b|tel[.:]|mobile|cell|fax|sms|whatsapp|dial", re.IGNORECASE),
)
OTHERWISE = re.compile(r"version|release|order|invoice|serial|isbn|issn|doi|part|model|build|hash|ticket|tracking|\bid\b|\bno\b|#", re.IGNORECASE)

LABELERS = 5
SMOOTHING, ROUNDS = 5.0, 100
#: Before seeing data, a labeler's vote is taken to be right this often.
TRUST = 0.8
SPAN = "struct<kind:int,start:int,end:int>"
CANDIDATE = "struct<kind:int,start:int,end:int,votes:int,value:long,traits:array<string>>"


def passes_luhn(digits: str) -> bool:
    own = [int(d) for d in reversed(digits)]
    return (sum(own[::2]) + sum(sum(divmod(2 * d, 10)) for d in own[1::2])) % 10 == 0


def _only_digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _byte(part: str) -> bool:
    part = part.lstrip("0")
    return len(part) <= 3 and int(part or 0) <= 255


def _addresses(text: str, at: Iterator[re.Match], domain: re.Pattern) -> Iterator[tuple[int, int]]:
    """Addresses around every "at" sign: no local part can hold one, so each is settled by itself."""
    free = 0
    for sign in at:
        if sign.start() < free:
            continue
        before = text[free : sign.start()]
        start = free + len(before.rstrip(LOCAL_PART))
        found = domain.match(text, sign.end()) if start < sign.start() else None
        if found:
            yield start, found.end()
        free = found.end() if found else sign.end()


def certain_spans(text: str) -> list[tuple[int, int, int]]:
    """Kind, start and end of what the plain patterns find, by kind and start."""
    out = [(EMAIL, *span) for span in _addresses(text, re.finditer("@", text), DOMAIN)]
    out += [(IP, *m.span()) for m in DOTTED.finditer(text) if all(map(_byte, m[0].split(".")))]
    for m in DIGITS.finditer(text):
        if m.end() - m.start() >= 16 and 16 <= len(digits := m[0].replace(" ", "").replace("-", "")) <= 19 and passes_luhn(digits):
            out.append((CARD, *m.span()))
    return out + [(PHONE, *m.span()) for m in PLUS.finditer(text) if 8 <= len(_only_digits(m[0])) <= 15]


def _votes(kind: int, text: str, start: int, end: int) -> tuple[int, ...]:
    """One vote per labeler: 1 for personal data, -1 against it, 0 for no opinion."""
    own = text[start:end]
    digits = _only_digits(own)
    if kind == EMAIL:
        last = re.split(r"[.\])\x20]+", own)[-1].lower()
        form = -1 if ".." in own or own[0] in ".-%" else 1
        check, known = (1 if last.isalpha() else -1), (1 if last in ENDINGS else 0)
    elif kind == IP:
        parts = own.split(".") if "." in own else []
        form = -1 if any(len(p) > 1 and p[0] == "0" for p in parts) else 1
        check = 1 if not parts or all(map(_byte, parts)) else -1
        known = -1 if parts and parts[0].lstrip("0") in ("", "127", "255") else 0
    elif kind == CARD:
        form = 1 if re.fullmatch(r"[0-9]{15,16}|(?:[0-9]{4}[\x20-]){3}[0-9]{4}|[0-9]{4}[\x20-][0-9]{6}[\x20-][0-9]{5}", own) else -1
        check, known = (1 if passes_luhn(digits) else -1), (1 if ISSUERS.match(digits) else -1)
    else:
        form = 1 if own[0] == "+" or "(" in own else 0
        check = 1 if 10 <= len(digits) <= 13 else -1
        known = 0 if own[0] != "+" else 1 if DIALLING.match(digits) else -1
    before = max(start - BEFORE, 0)
    cue = 1 if CUES[kind].search(text, before, start) else -1 if OTHERWISE.search(text, before, start) else 0
    around = text[max(start - 1, 0) : start] + text[end : end + 1]
    edges = -1 if any(c.isalnum() or c in "_=/#%+@" for c in around) else 1
    return form, check, known, cue, edges


def _side(char: str) -> str:
    return "end" if not char else "letter" if char.isalpha() else "digit" if char.isdigit() else "blank" if char.isspace() else char


def _traits(text: str, start: int, end: int, votes: tuple[int, ...]) -> list[str]:
    """How a candidate is written and what surrounds it. The form is shortened to
    runs of letters and digits, so there are few of them."""
    own = text[start:end]
    form = re.sub("[A-Za-z]+", "a", re.sub("[0-9]+", "9", own))
    return [f"form {form[:12]}", f"digits {len(_only_digits(own))}", f"left {_side(text[max(start - 1, 0) : start])}", f"right {_side(text[end : end + 1])}", f"check {votes[1]}", f"cue {votes[3]}"]


def candidates(text: str, certain: list[tuple[int, int, int]]) -> list[tuple]:
    """All spans to judge, the certain ones and number-like ones beside them
    included, which show the labelers what agreement looks like."""
    spans = dict.fromkeys(certain)
    spans |= dict.fromkeys((EMAIL, *span) for span in _addresses(text, SPELLED_AT.finditer(text), SPELLED_DOMAIN))
    spans |= dict.fromkeys((IP, *m.span()) for m in DOTTED.finditer(text) if m.end() - m.start() < 40)
    for kind, pattern in LOOSE:
        spans |= dict.fromkeys((kind, *m.span()) for m in pattern.finditer(text))
    out = []
    for kind, start, end in spans:
        votes = _votes(kind, text, start, end)
        code = sum((v + 1) * 3**i for i, v in enumerate(votes))
        out.append((kind, start, end, code, zlib.crc32(text[start:end].encode("utf-8", "replace")), _traits(text, start, end, votes)))
    return out


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ("kind", "start", "end", "votes", "value", "traits")
    span = pa.struct([(n, pa.int32()) for n in names[:3]])
    candidate = pa.struct([*[(n, pa.int32()) for n in names[:4]], ("value", pa.int64()), ("traits", pa.list_(pa.string()))])
    for batch in batches:
        certain, judged = [], []
        for text in batch.column(1):
            text = text.as_py() or ""
            spans = certain_spans(text)
            certain.append([dict(zip(names, s)) for s in spans])
            judged.append([dict(zip(names, c)) for c in candidates(text, spans)])
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(certain, pa.list_(span)), pa.array(judged, pa.list_(candidate))], names=["doc_id", "certain", "judged"])


def vote_likelihoods(votes: np.ndarray, n: np.ndarray) -> np.ndarray:
    """How likely each combination of ``votes``, seen ``n`` times, means personal
    data. Estimates by turns the labelers' habits, given the likelihoods, and the
    likelihoods, given the habits."""
    # Prior habits: by class (no, yes), labeler and vote (-1, 0, 1).
    prior = SMOOTHING * np.array([[[TRUST, 1, 1 - TRUST]] * votes.shape[1], [[1 - TRUST, 1, TRUST]] * votes.shape[1]])
    likely = 1 / (1 + np.exp(-votes.sum(1)))
    for _ in range(ROUNDS):
        share = np.stack([1 - likely, likely]) * n
        habits = prior.copy()
        for v in (-1, 0, 1):
            habits[:, :, v + 1] += share @ (votes == v)
        habits /= habits.sum(2, keepdims=True)
        log = np.log(share.sum(1) + SMOOTHING)[:, None] + sum(np.log(habits[:, j, votes[:, j] + 1]) for j in range(votes.shape[1]))
        before, likely = likely, 1 / (1 + np.exp(np.clip(log[0] - log[1], -500, 500)))
        if np.abs(likely - before).max() < 1e-6:
            break
    return likely


class Classifier(NamedTuple):
    """Log odds that a span of a kind is personal data, and what each trait adds."""

    prior: dict[int, float]
    traits: dict[tuple[int, str], float]

    def likelihood(self, kind: int, traits: list[str]) -> float:
        odds = self.prior.get(kind, 0.0) + sum(self.traits.get((kind, t), 0.0) for t in traits)
        return 1 / (1 + math.exp(-max(min(odds, 500), -500)))


def learn_classifier(judged: DataFrame) -> Classifier:
    """Learn from all candidates, each distinct value of a document counting once."""
    distinct = judged.groupBy("kind", "votes", "value").agg(F.min("traits").alias("traits"))
    seen = defaultdict(list)
    for kind, votes, n in distinct.groupBy("kind", "votes").count().orderBy("kind", "votes").collect():  # at most 3**5 a kind
        seen[kind].append((votes, n))
    labels = []
    for kind, rows in seen.items():
        codes, n = np.array(rows).T
        votes = codes[:, None] // 3 ** np.arange(LABELERS) % 3 - 1
        labels += zip([kind] * len(rows), codes.tolist(), vote_likelihoods(votes, n).tolist())
    if not labels:
        return Classifier({}, {})
    labels = judged.sparkSession.createDataFrame(labels, "kind int, votes int, likely double")
    # Grouping sets would repeat the traits; the trait "" stands for all candidates of a kind.
    traits = distinct.join(F.broadcast(labels), ["kind", "votes"]).select("kind", "likely", F.explode(F.concat(F.array(F.lit("")), "traits")).alias("trait"))
    rows = traits.groupBy("kind", "trait").agg(F.sum("likely").alias("yes"), F.count("*").alias("n")).collect()  # the forms are few and short
    total = {r["kind"]: (r["yes"], r["n"] - r["yes"]) for r in rows if not r["trait"]}
    prior = {kind: math.log((yes + 1) / (no + 1)) for kind, (yes, no) in total.items()}
    weights = {}
    for r in rows:
        if r["trait"]:
            yes, no = total[r["kind"]]
            share = min(max(yes / (yes + no), 1e-6), 1 - 1e-6)  # one more candidate of average likelihood, so that rare traits say little
            weights[r["kind"], r["trait"]] = math.log((r["yes"] + share) / (yes + 1)) - math.log((r["n"] - r["yes"] + 1 - share) / (no + 1))
    return Classifier(prior, weights)


def _decide(model: Classifier, least: float):
    """All spans of every document: the certain ones, and the likeliest others that overlap none."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = []
            for certain, judged in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                kept = [(s["kind"], s["start"], s["end"]) for s in certain]
                added = [(-model.likelihood(c["kind"], c["traits"]), c["start"] - c["end"], c["start"], c["end"], c["kind"]) for c in judged]
                taken = sorted((start, end) for _, start, end in kept)
                for score, _, start, end, kind in sorted(added):
                    if -score >= least and not any(a < end and start < b for a, b in taken):
                        kept.append((kind, start, end))
                        taken.append((start, end))
                spans.append([dict(zip(("kind", "start", "end"), s)) for s in sorted(kept)])
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(spans, batch.column(1).type)], names=["doc_id", "certain", "spans"])

    return run


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: float = 0.5) -> DataFrame:
    """Spans of personal data in every text.

    A span has a ``kind`` (its place in ``KINDS``), a ``start`` and an ``end`` in
    characters, the end not included. ``certain`` holds those that the plain
    patterns find; ``spans`` adds candidates that the classifier gives a
    likelihood of at least ``least`` and that overlap no other. Null and empty
    texts have none. Every row returns one row with its id, whether the id is
    null, repeated or neither. Other columns are not read.
    """
    shared_dir(docs.sparkSession)
    id_type = docs.select(id_col).schema[0].dataType.simpleString()
    read = docs.select(id_col, text_col).mapInArrow(_read, f"doc_id {id_type}, certain array<{SPAN}>, judged array<{CANDIDATE}>").checkpoint()
    model = learn_classifier(read.select(F.explode("judged").alias("c")).select("c.*"))
    return read.mapInArrow(_decide(model, least), f"doc_id {id_type}, certain array<{SPAN}>, spans array<{SPAN}>")


def written(spans: Column) -> Column:
    """Spans as text, ``kind:start:end`` joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: certain finds by kind with a digest of
    their places, and all spans."""
    found = find_personal_data(spark.read.parquet(f"{data_dir}/documents.parquet"))
    kinds = F.transform("certain", lambda s: s["kind"])
    # What is left without a kind, taken from all.
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{name}") for k, name in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(written(F.col("certain")), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))
