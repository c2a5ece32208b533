"""The captures are made up for the tests."""

import datetime as dt
import random

from pyspark.sql import functions as F

from riskloom.llm.revisits import canonical_url, resolve_revisits

SCHEMA = "record_id string, url string, fetched_at timestamp, status int, headers map<string,string>, outcome string"


def at(hour):
    return dt.datetime(2026, 1, 1) + dt.timedelta(hours=hour)


def test_canonical_urls(spark):
    same = ["http://www.Example.org/a?b=1", "https://example.org:443/a?b=1#part", "HTTPS://user@EXAMPLE.org/a?b=1"]
    rows = spark.createDataFrame([(u,) for u in [*same, "http://x.org/", "http://x.org", "no url", "", None]], "u string")
    got = [r[0] for r in rows.select(canonical_url(F.col("u"))).collect()]
    assert got == ["example.org/a?b=1"] * 3 + ["x.org"] * 2 + [None] * 3


def test_outcomes_and_headers(spark):
    page = {"ETag": 'W/"1"', "Content-Type": "text/html", "Content-Length": "9", "Cache-Control": "old"}
    rows = [
        ("r1", "http://x.org/a", at(1), 200, page, "x"),
        ("r2", "http://x.org/a", at(5), 200, {"ETag": '"2"'}, "x"),
        ("v1", "https://www.x.org/a#top", at(3), 304, {"etag": '"1"', "Cache-Control": "new", "Content-Length": "0"}, "x"),
        ("v2", "http://x.org/a", at(7), 304, {"ETag": '"1"'}, "x"),
        ("v3", "http://x.org/a", at(1), 304, {}, "x"),
        ("v4", None, at(9), 304, None, "x"),
        ("v5", "http://x.org/a", None, 304, None, "x"),
        ("v6", "http://x.org/a", at(8), 304, None, "x"),
    ]
    df = spark.createDataFrame(rows + rows[2:3], SCHEMA)
    got = sorted((r.record_id, r.outcome, r.response_id) for r in resolve_revisits(df).collect())
    assert got == [("v1", "resolved", "r1")] * 2 + [("v2", "changed", "r2"), ("v3", "missing", None), ("v4", "missing", None), ("v5", "missing", None), ("v6", "resolved", "r2")]
    merged = resolve_revisits(df).where("record_id = 'v1'").first().headers
    assert merged == {"etag": '"1"', "content-type": "text/html", "content-length": "9", "cache-control": "new"}
    assert resolve_revisits(df.limit(0)).collect() == []


def test_matches_brute_force_with_a_hot_url(spark):
    rng = random.Random(4)
    rows = []
    for i in range(600):
        url = "http://hot.org/" if rng.random() < 0.4 else f"http://h{rng.randrange(20)}.org/"
        rows.append((f"{i:04}", url, at(rng.randrange(100)), rng.choice([200, 304, 404]), {"ETag": str(rng.randrange(3))}, None))
    want = []
    for rid, url, t, status, headers, _ in rows:
        if status == 304:
            best = max(((r[2], r[0], r[4]) for r in rows if r[1] == url and r[3] == 200 and r[2] < t), key=lambda r: r[:2], default=None)
            want.append((rid, "missing" if not best else "resolved" if best[2] == headers else "changed", best and best[1]))
    got = resolve_revisits(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.record_id, r.outcome, r.response_id) for r in got) == sorted(want)
