import re

from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm.urls import RULES, UNWANTED, GlobSet, Rule, filter_urls, page_verdicts


def judge(url, rules=RULES):
    """The rules in plain string operations."""
    host = path = ""
    if url and "://" in url:
        host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1]).groups()
        host = "".join(c.lower() if c.isascii() else c for c in host)
    fits = [r for r in rules if ("." + host).endswith("." + r.host) and path.startswith(r.path)]
    best = max(fits, key=lambda r: len(r.host + r.path), default=None)
    junk = any(re.match(re.escape(g).replace(r"\*", "[^/]*"), f".{host}{path}") for g in UNWANTED)
    return host, path, best and best.host + best.path, best.verdict if best else "block" if junk else "allow"


URLS = [
    None, "", "no scheme", "http://", "http://org", "http://ORG/", "https://a.b.example.org/es/1", "http://example.org/en/12",
    "http://badexample.org/en/12", "http://x.com/de/?q=/fr/", "http://x.com/fr#a", "http://x.com/.example.org/es/", "http://com/de/",
    "http://x.com?u=http://example.org/es/", "http://é.org/é", "http://example.org/en/1" + "9" * 5000, "//org/://com/de/x", "http://a.org\n/x",
    "http://Ads.x.net/en/", "http://adsl.x.net/en/", "https://spam-farm.example.net/", "http://x.net/Login", "http://x.net/login?next=/", "http://x.net/a/b.exe", "http://x.net/b.exe",
]


def test_verdicts(spark):
    rows = [(i, u, "clash") for i, u in enumerate(URLS + URLS)]
    got = filter_urls(spark.createDataFrame(rows, "page_id int, url string, rule string")).collect()
    assert sorted(map(tuple, got)) == [(i, *judge(u)) for i, u, _ in rows]
    assert filter_urls(spark.createDataFrame([], "page_id int, url string")).collect() == []


def test_large_ids_survive_beside_null_ones(spark):
    ids = [None, 2**60 + 1, 2**60 + 3]
    got = filter_urls(spark.createDataFrame([(i, "http://x.net/") for i in ids], "page_id long, url string").coalesce(1)).collect()
    assert [r["page_id"] for r in got] == ids


def test_many_rules_span_several_words(spark):
    rules = tuple(Rule("block" if i % 2 else "allow", f"h{i}.example.net", f"/{'p' * (i % 7)}") for i in range(60))
    urls = [f"http://www.h{i}.example.net/{'p' * (i % 5)}/x" for i in range(70)]
    got = filter_urls(spark.createDataFrame(list(enumerate(urls)), "page_id int, url string"), rules, default="block").collect()
    for row, url in zip(sorted(got), urls):
        want = judge(url, rules)
        assert tuple(row)[1:] == (*want[:3], want[3] if want[2] else "block")


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text("ab*/", min_size=1, max_size=6), min_size=1, max_size=25), st.lists(st.text("ab/c", max_size=9), min_size=1, max_size=5))
def test_globs_match_like_regular_expressions(patterns, texts):
    found = GlobSet(patterns).matches(texts)
    for text, row in zip(texts, found):
        assert list(row) == [bool(re.match(re.escape(p).replace(r"\*", "[^/]*"), text)) for p in patterns]


def test_whole_table(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/pages.parquet").select("page_id", "url").collect()
    assert sorted(map(tuple, page_verdicts(spark, sf001).collect())) == sorted((i, *judge(u)) for i, u in rows)
