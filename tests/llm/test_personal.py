"""All addresses and numbers here are made up for the tests."""

import hashlib
import random
import re
import time

import numpy as np

from riskloom.llm.personal import KINDS, candidates, certain_spans, document_personal_data, find_personal_data, passes_luhn, vote_likelihoods

PATTERNS = (
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+",
    r"\+[0-9][\x20().0-9-]+[0-9]",
)


def plain_search(text):
    """The patterns as they stand, each match checked afterwards."""
    out = []
    for kind, pattern in enumerate(PATTERNS):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if kind == 0 or (
                all(int(p) <= 255 for p in m[0].split(".")) if kind == 1 else 16 <= len(digits) <= 19 and passes_luhn(digits) if kind == 2 else 8 <= len(digits) <= 15
            ):
                out.append((kind, *m.span()))
    return out


def card(rng, start="4"):
    digits = start + "".join(rng.choices("0123456789", k=15 - len(start)))
    return next(digits + d for d in "0123456789" if passes_luhn(digits + d))


def test_certain_spans_match_the_plain_patterns():
    rng = random.Random(5)
    pieces = ["a", "b.c", "@", ".", "-", "_x@y.z", " ", "+", "1", "22", "255", "256", "0001", "(", ")", "é", "\n", "4111 1111 1111 1111", "4111111111111111", "+1 (555) 010-9999", "٣", "10.0.0.1"]
    for _ in range(20_000):
        text = "".join(rng.choices(pieces, k=rng.randrange(12)))
        assert certain_spans(text) == plain_search(text), text


def test_long_texts_take_little_time():
    started = time.monotonic()
    for unit in ("a", "1", "@", "+", " ", "a@", "1.", "+1", "1 ", "(at)", "é", "1:", "a.", "(1", "12-"):
        text = unit * (1_000_000 // len(unit))
        candidates(text, certain_spans(text))
    assert time.monotonic() - started < 60


def test_votes_reveal_unreliable_labelers():
    rng = np.random.default_rng(6)
    truth = rng.random(20_000) < 0.3
    right = np.array([0.95, 0.9, 0.85, 0.5, 0.8])  # the fourth only guesses
    votes = np.where((rng.random((20_000, 5)) < right) == truth[:, None], 1, -1)
    votes[rng.random(votes.shape) < 0.2] = 0
    patterns, which, n = np.unique(votes, axis=0, return_inverse=True, return_counts=True)
    likely = vote_likelihoods(patterns, n)[which.ravel()]
    assert ((likely > 0.5) == truth).mean() > ((votes.sum(1) > 0) == truth).mean() > 0.8
    assert ((likely > 0.5) == truth).mean() > 0.95


def test_finds_what_the_patterns_miss(spark):
    rng = random.Random(7)
    rows, planted = [], {}
    for i in range(1200):
        digits = f"{rng.randrange(10**10):010d}"
        phone = f"+1 ({digits[:3]}) {digits[3:6]}-{digits[6:]}"
        missed = [card(rng), phone] if i % 4 == 0 else ["jane%d (at) example (dot) com" % i] if i % 4 == 1 else []
        known = {2: [card(rng)], 3: [phone]}.get(i % 4, [])
        junk = rng.choice(["build 20240131120000", "part 4000123412341234567", f"order {rng.randrange(10**14, 10**15)}", "plain words"])
        # A phone number right before a card number hides both from the patterns.
        text = f"Some text {junk}, then {' '.join(reversed(missed) if len(missed) == 2 else known or missed)} and more."
        rows.append((i, text, "x"))
        planted[i] = (missed, known)
    right = wrong = missing = 0
    for r in find_personal_data(spark.createDataFrame(rows, "doc_id long, text string, spans string")).collect():
        text = rows[r["doc_id"]][1]
        found = {text[s["start"] : s["end"]] for s in r["spans"]}
        want = set(sum(planted[r["doc_id"]], []))
        right, wrong, missing = right + len(found & want), wrong + len(found - want), missing + len(want - found)
        assert {text[s["start"] : s["end"]] for s in r["certain"]} <= found
    assert right > 0.95 * (right + missing) and right > 0.95 * (right + wrong), (right, wrong, missing)


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (None, "a@b.cd"), (3, "a@b.cd"), (3, "a@b.cd")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = [(r["doc_id"], [tuple(s) for s in r["spans"]]) for r in find_personal_data(docs).collect()]
    assert sorted(got, key=repr) == sorted([(1, []), (2, []), (None, [(0, 0, 6)]), (3, [(0, 0, 6)]), (3, [(0, 0, 6)])], key=repr)
    assert find_personal_data(docs.limit(0)).collect() == []


def test_whole_table(spark, sf001):
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    got = document_personal_data(spark, sf001)
    assert got.columns == ["doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans"]
    rows = got.collect()
    assert len(rows) == len(texts)
    for doc, *counts, digest, spans in rows:
        want = plain_search(texts[doc])
        listed = [f"{KINDS[k]}:{a}:{b}" for k, a, b in want]
        assert counts == [sum(s[0] == k for s in want) for k in range(4)]
        assert digest == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert set(listed) <= set(spans.split(",")) | {""} and len(listed) <= len(spans.split(","))
