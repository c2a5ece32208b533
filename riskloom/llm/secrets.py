"""Secret scanning with DataFrame functions only.

Three patterns find credentials by their shape. A fourth search takes every
long run of key characters, slides a window over it and computes the window's
Shannon entropy from character counts that are updated by the one character
that enters and the one that leaves. Runs that reach their character class's
threshold are reported, unless an allow-list pattern explains them.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: kind: pattern, group whose length counts, least length.
PATTERNS = {
    "assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),  # all of a run of 24 or more
}
#: Runs of key characters that hold a digit and a letter are examined. Each is tried at
#: its start only, and no pattern for runs steps back, so time stays in proportion to length.
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*+[0-9])(?=[0-9+/_=-]*+[A-Za-z])[A-Za-z0-9+/_=-]{20,}+"
WINDOW = 20
#: Bits per character of a full window; a random one has about 3.3 (hexadecimal) and 4.0 (base 64).
HEX_ENTROPY, KEY_ENTROPY = 2.9, 3.7
#: Long runs that are no secrets: identifiers of words and numbers joined by marks, paths, dates.
#: Ruled lines need no pattern: their windows hold few different characters.
ALLOWED = r"\A(?:[A-Za-z]++|[0-9]++)(?:[+/_=-]++(?:[A-Za-z]++|[0-9]++))*+[+/_=-]*+\z"
#: Matches whose spans are collected together.
PART = 128
SPAN = "array<struct<start:int,place:int,end:int,kind:string>>"
#: Runs that hold a match of the patterns for keys.
COVERED = r"[0-9a-f]{24}|AKIA[A-Z0-9]{16}"


def _in_parts(items: Column, start: Column, join: Callable[[Column, Column], Column]) -> Column:
    """Fold ``items`` by parts of ``PART``: ``join`` adds a part to the state before
    it. What grows at every step is copied at every step, so a state that collects
    results should take them part by part."""

    def part(state: Column, first: Column) -> Column:
        return F.struct(join(state["state"], F.slice(state["items"], first, PART)).alias("state"), state["items"].alias("items"))

    whole = F.struct(start.alias("state"), items.alias("items"))
    return F.aggregate(F.sequence(F.lit(1), F.size(items), F.lit(PART)), whole, part, lambda s: s["state"])


def _spans(text: Column, found: Column, pattern: str, kind: str, place: int, keep: Callable[[Column], Column]) -> Column:
    """Code-point spans of the matches ``found`` that pass ``keep``. The text
    between matches, from splitting it by the same pattern, gives positions."""
    gaps = F.split(text, pattern, -1)
    none = F.array().cast(SPAN)

    def step(state: Column, pair: Column) -> Column:
        begin = state["at"] + F.length(pair["gap"])
        end = begin + F.length(pair["match"])
        span = F.struct(begin.alias("start"), F.lit(place).alias("place"), end.alias("end"), F.lit(kind).alias("kind"))
        spans = F.when(keep(pair["match"]), F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    def part(state: Column, pairs: Column) -> Column:
        own = F.struct(state["at"].alias("at"), none.alias("spans"))
        return F.aggregate(pairs, own, step, lambda new: F.struct(new["at"].alias("at"), F.concat(state["spans"], new["spans"]).alias("spans")))

    pairs = F.zip_with(F.slice(gaps, 1, F.size(found)), found, lambda gap, match: F.struct(gap.alias("gap"), match.alias("match")))
    start = F.struct(F.lit(0).alias("at"), none.alias("spans"))
    return F.when(F.size(found) > 0, _in_parts(pairs, start, part)["spans"]).otherwise(none)


def window_entropy(run: Column, window: int = WINDOW) -> Column:
    """The highest Shannon entropy, in bits per character, of any ``window``
    consecutive characters of ``run``; 0 if it is shorter."""
    terms = F.array(*[F.lit(n * math.log2(n) if n else 0.0) for n in range(window + 2)])

    def count(text: Column, char: Column) -> Column:
        return F.length(text) - F.length(F.replace(text, char, F.lit("")))

    def step(state: Column, new: Column) -> Column:
        # The window so far without the character that leaves it, if any does.
        full = F.length(state["window"]) == window
        rest = F.when(full, F.substring(state["window"], 2, window)).otherwise(state["window"])
        before = count(state["window"], F.substring(state["window"], 1, 1))
        gone = F.when(full, F.get(terms, before) - F.get(terms, before - 1)).otherwise(0.0)
        same = count(rest, new)
        total = state["total"] - gone + F.get(terms, same + 1) - F.get(terms, same)
        least = F.when(F.length(rest) == window - 1, F.least(state["least"], total)).otherwise(state["least"])
        return F.struct(F.concat(rest, new).alias("window"), total.alias("total"), least.alias("least"))

    # A window's entropy is log2(window) less the sum of n * log2(n) over its counts, divided by the window.
    none = window * math.log2(window)
    start = F.struct(F.lit("").alias("window"), F.lit(0.0).alias("total"), F.lit(none).alias("least"))
    return F.aggregate(F.split(run, ""), start, step, lambda state: F.lit(math.log2(window)) - state["least"] / window)


def _random_looking(run: Column) -> Column:
    least = F.when(run.rlike(r"\A(?:[0-9a-f]+|[0-9A-F]+)\z"), HEX_ENTROPY).otherwise(KEY_ENTROPY)
    return F.when(run.rlike(ALLOWED) | run.rlike(COVERED), False).otherwise(window_entropy(run) >= least)


def _untouched(runs: Column, base: Column) -> Column:
    """The ``runs`` that overlap no ``base`` span, by one sweep over both in order
    of start. Runs don't overlap each other, so only the last can still meet one."""

    def step(state: Column, span: Column) -> Column:
        is_run = span["place"] == len(PATTERNS)
        kept = F.when(is_run & state["last"].isNotNull(), F.concat(state["kept"], F.array(state["last"]))).otherwise(state["kept"])
        free = F.when(is_run, span["start"] >= state["reach"]).otherwise(span["start"] >= state["last"]["end"])
        last = F.when(free, F.when(is_run, span).otherwise(state["last"]))
        reach = F.when(is_run, state["reach"]).otherwise(F.greatest(state["reach"], span["end"]))
        return F.struct(reach.alias("reach"), last.alias("last"), kept.alias("kept"))

    def part(state: Column, spans: Column) -> Column:
        own = F.struct(state["reach"].alias("reach"), state["last"].alias("last"), F.array().cast(SPAN).alias("kept"))
        return F.aggregate(spans, own, step, lambda new: F.struct(new["reach"].alias("reach"), new["last"].alias("last"), F.concat(state["kept"], new["kept"]).alias("kept")))

    none = F.array().cast(SPAN)
    start = F.struct(F.lit(0).alias("reach"), F.get(none, 0).alias("last"), none.alias("kept"))
    # One span behind all others settles the last run.
    end = F.array(F.struct(F.lit(2**31 - 1).alias("start"), F.lit(len(PATTERNS)).alias("place"), F.lit(2**31 - 1).alias("end"), F.lit("").alias("kind")))
    return _in_parts(F.concat(F.array_sort(F.concat(base, runs)), end), start, part)["kept"]


def find_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``base_spans`` and ``secret_spans`` to every row of ``docs``.

    Both are arrays of (start, place, end, kind), sorted by start and then by
    kind in the order assign, access, hex, entropy; positions are code points
    and ends exclusive. ``base_spans`` come from the three patterns;
    ``secret_spans`` add high-entropy runs that touch none of those. Null and
    empty texts have none. A row keeps its columns, whatever they are called;
    columns with these two names are replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = docs
    for kind, (pattern, _, _) in PATTERNS.items():
        found = found.withColumn(f"_found_{kind}", F.regexp_extract_all(text, F.lit(pattern), F.lit(0)))
    found = found.withColumn("_found_run", F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0)))
    base = [
        _spans(text, F.col(f"_found_{kind}"), pattern, kind, place, lambda m, p=pattern, g=group, n=least: F.length(F.regexp_extract(m, p, g)) >= n)
        for place, (kind, (pattern, group, least)) in enumerate(PATTERNS.items())
    ]
    runs = _spans(text, F.col("_found_run"), CANDIDATE, "entropy", len(PATTERNS), _random_looking)
    found = found.withColumns({"base_spans": F.array_sort(F.concat(*base)), "_runs": runs})
    new = _untouched(F.col("_runs"), F.col("base_spans"))
    found = found.withColumn("secret_spans", F.when(F.size("_runs") == 0, F.col("base_spans")).otherwise(F.array_sort(F.concat("base_spans", new))))
    return found.drop("_runs", "_found_run", *[f"_found_{kind}" for kind in PATTERNS])


def redact(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """``text`` with every span replaced by ``mark``; overlapping spans count as one."""

    def cut(source: Column, before: Column, own: Column) -> Column:
        """Replace the spans ``own`` in ``source``, which begins at code point ``before["at"]``."""

        def step(state: Column, span: Column) -> Column:
            between = F.substring(source, state["at"] - before["at"] + 1, span["start"] - state["at"])
            return F.when(
                span["start"] >= state["at"], F.struct(F.concat(state["out"], between, F.lit(mark)).alias("out"), span["end"].alias("at"))
            ).otherwise(F.struct(state["out"].alias("out"), F.greatest(state["at"], span["end"]).alias("at")))

        return F.aggregate(own, F.struct(F.lit("").alias("out"), before["at"].alias("at")), step)

    def part(state: Column, own: Column) -> Column:
        # Only the text up to the part's last end is searched for its spans.
        last = F.array_max(F.transform(own, lambda s: s["end"]))
        source = F.substring(state["rest"], 1, last - state["at"])
        done = F.array(cut(source, state, own))
        return F.element_at(
            F.transform(done, lambda d: F.struct(
                d["at"].alias("at"), F.concat(state["out"], F.array(d["out"])).alias("out"),
                F.substring(state["rest"], d["at"] - state["at"] + 1, F.length(state["rest"])).alias("rest"),
            )), 1,
        )

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"), text.alias("rest"))
    done = _in_parts(spans, start, part)
    return F.when(F.size(spans) > 0, F.concat(F.array_join(done["out"], ""), done["rest"])).otherwise(text)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts per pattern, a digest of the pattern
    spans, and all spans as ``kind:start:end`` text."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = find_secrets(docs).drop("text")
    kinds = F.transform("base_spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in PATTERNS]
    return found.select("doc_id", *counts, F.sha2(_listed(F.col("base_spans")), 256).alias("base_sha256"), _listed(F.col("secret_spans")).alias("spans"))
