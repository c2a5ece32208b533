"""URL filtering with a bit-parallel wildcard automaton.

All rules are glob patterns packed one after another into the bits of a few
64-bit words, one bit per pattern position. Reading a URL character moves all
patterns at once (Shift-And): shift the live positions by one, keep those whose
character fits, and let a wildcard's position stay alive. A batch of URLs is
read side by side, a character column at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


class Rule(NamedTuple):
    """``verdict`` for a host, its subdomains and paths starting with ``path``."""

    verdict: str
    host: str
    path: str


RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)
#: Hosts and pages that hold no text worth keeping, for URLs without a rule: advertising and
#: tracking, link farms, gambling and adult sites, accounts, baskets, searches and downloads.
UNWANTED = (
    "*.ad.", "*.ads.", "*.ads-", "*.adserver", "*.banner", "*.track.", "*.tracker", "*.tracking", "*-track.", "*.spam", "*.linkfarm",
    "*.casino", "*.poker", "*.porn", "*.sex.", "*.xxx.",
    "*/login", "*/signin", "*/signup", "*/register", "*/logout", "*/account", "*/cart", "*/checkout", "*/search", "*/wp-admin", "*/cgi-bin/",
    "*/*.exe", "*/*.zip", "*/*.iso", "*/*.apk", "*/*.mp4", "*/*.jpg", "*/*.png", "*/*.css", "*/*.js",
)


class GlobSet:
    """Globs compiled to bit masks. ``*`` stands for any run of characters but
    ``/``; patterns need only match a prefix of the text."""

    def __init__(self, patterns: list[str]):
        bits, loops, starts, ends, chars = 0, [], [], [], {}
        for pattern in patterns:
            starts.append(bits)
            for c in pattern:
                if c == "*":
                    loops.append(bits)  # the position before the next character stays alive
                else:
                    chars.setdefault(ord(c), []).append(bits)
                    bits += 1
            ends.append(bits)  # reached when the whole pattern has been read
            bits += 1
        self.words = bits // 64 + 1
        self.codes = np.array(sorted(chars), np.uint32)
        # masks[i]: positions that the i-th known character moves on from; the last row is for all others.
        self.masks = np.stack([*(self._mask(chars[c]) for c in self.codes), self._mask([])])
        self.loops, self.starts = self._mask(loops), self._mask(starts)
        self.ends = ends
        self.final = self._mask(ends)

    def _mask(self, positions: list[int]) -> np.ndarray:
        out = np.zeros(self.words, np.uint64)
        for p in positions:
            out[p // 64] |= np.uint64(1 << (p % 64))
        return out

    def matches(self, texts: list[str]) -> np.ndarray:
        """Which patterns match a prefix of each text: (texts, patterns)."""
        order = np.argsort([-len(t) for t in texts], kind="stable")
        length = np.array([len(texts[i]) for i in order], np.int64)
        data = np.frombuffer("".join(texts[i] for i in order).encode("utf-32-le", "surrogatepass"), np.uint32)
        begin = np.cumsum(length) - length
        state = np.tile(self.starts, (len(texts), 1))
        seen = state & self.final
        active = np.arange(len(texts))
        at = 0
        while True:
            active = active[length[active] > at]
            active = active[(state[active] & ~self.final).any(1)]  # every pattern read or ruled out
            if not len(active):
                break
            code = data[begin[active] + at]
            known = np.minimum(np.searchsorted(self.codes, code), len(self.codes) - 1)
            known = np.where(self.codes[known] == code, known, len(self.codes))
            now = state[active]
            moved = now & self.masks[known]
            shifted = moved << np.uint64(1)
            shifted[:, 1:] |= moved[:, :-1] >> np.uint64(63)
            shifted |= np.where((code == ord("/"))[:, None], np.uint64(0), now & self.loops)
            state[active] = shifted
            seen[active] |= shifted & self.final
            at += 1
        out = np.zeros((len(texts), len(self.ends)), bool)
        for i, p in enumerate(self.ends):
            out[order, i] = (seen[:, p // 64] >> np.uint64(p % 64)) & np.uint64(1) == 1
        return out


def host_and_path(url: Column) -> tuple[Column, Column]:
    """A URL's host (A-Z lower-cased) and path; both empty without ``://``."""
    start = F.instr(url, "://")
    after = F.substring(url, start + 3, F.length(url))
    host = F.regexp_extract(after, r"\A([^/?#]*)", 1)
    path = F.regexp_extract(after, r"\A[^/?#]*([^?#]*)", 1)
    lower = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.when(start > 0, lower).otherwise(""), F.when(start > 0, path).otherwise("")


def filter_urls(
    pages: DataFrame, rules: tuple[Rule, ...] = RULES, unwanted: tuple[str, ...] = UNWANTED, default: str = "allow", id_col: str = "page_id", url_col: str = "url"
) -> DataFrame:
    """Judge every URL by the longest rule that fits its host and path.

    A rule fits its own host and all subdomains, for paths that start with the
    rule's. Among rules of equal length the earlier one wins. URLs that no rule
    fits are blocked if an ``unwanted`` glob does; its text is ``.host/path``, in
    which ``*`` doesn't cross a slash. All others get ``default``, and so do null,
    empty or malformed URLs, whose host and path are empty. Every input row is returned.

    Returns the id, ``host``, ``path``, ``rule`` (host and path of the rule
    that decided, else null) and ``verdict``.
    """
    ranked = sorted(rules, key=lambda r: -len(r.host + r.path))
    # A leading wildcard covers subdomains and cannot leave the host.
    automaton = GlobSet([*(f"*.{r.host}{r.path}" for r in ranked), *unwanted])
    names = np.array([*(r.host + r.path for r in ranked), None, None], object)
    verdicts = np.array([*(r.verdict for r in ranked), "block", default], object)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [f".{host}{path}" for host, path in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())]
            found = automaton.matches(texts)
            # The rules by length, then whether any glob fits, then everything else.
            fits = np.column_stack([found[:, : len(ranked)], found[:, len(ranked) :].any(1), np.ones(len(texts), bool)])
            first = fits.argmax(1)
            decided = [pa.array(of[first].tolist(), pa.string()) for of in (names, verdicts)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *decided], names=[id_col, "host", "path", "rule", "verdict"])

    host, path = host_and_path(F.col(url_col))
    parts = pages.select(F.col(id_col), host.alias("host"), path.alias("path"))
    kind = parts.schema[0].dataType.simpleString()
    return parts.mapInArrow(judge, f"`{id_col}` {kind}, host string, path string, rule string, verdict string")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every crawled page by its URL."""
    return filter_urls(spark.read.parquet(f"{data_dir}/pages.parquet"))
