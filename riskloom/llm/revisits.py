"""Resolve "not modified" captures of a web archive to the page they confirm.

A crawler that asks for a known page may be told that it hasn't changed; the
archive then holds only a few headers. Its content is that of the newest full
response captured earlier under the same canonical URL, found by an as-of join
that stays balanced when one URL has most captures. The validators say whether
the two belong together; the revisit's headers then update the stored ones,
except those that describe the body that wasn't sent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.operators.retrieval import point_in_time_join

NOT_MODIFIED = 304
#: Headers that describe a message's own body or connection; a revisit never changes them.
KEPT = (
    "connection", "content-encoding", "content-length", "content-md5", "content-range", "content-type",
    "digest", "keep-alive", "proxy-authenticate", "proxy-connection", "te", "trailer", "transfer-encoding", "upgrade",
)
RESULT = "record_id, url_key, fetched_at, outcome, response_id, response_at, headers"


def canonical_url(url: Column) -> Column:
    """The key that captures of one page share: without scheme, ``www.``,
    default port, fragment and a bare final slash; the host in lower case.
    Null without ``://``."""
    rest = F.regexp_replace(F.regexp_extract(url, r"(?s)\A[^:/?#]+://([^#]*)", 1), r"\A[^/?]*@", "")
    host = F.lower(F.regexp_extract(rest, r"\A([^/?]*)", 1))
    host = F.regexp_replace(F.regexp_replace(host, r"\Awww\.", ""), r":(80|443)?\z", "")
    after = F.regexp_replace(F.regexp_extract(rest, r"(?s)\A[^/?]*(.*)\z", 1), r"\A/\z", "")
    return F.when(rest != "", F.concat(host, after))


def _headers(headers: Column) -> Column:
    """Name and value pairs sorted by lower-case name; the last of equal names counts."""
    return F.array_sort(F.transform(F.map_entries(headers), lambda h: F.struct(F.lower(h["key"]).alias("key"), h["value"].alias("value"))))


def _value(headers: Column, name: str) -> Column:
    return F.get(F.filter(headers, lambda h: h["key"] == name), F.lit(0))["value"]


def _agrees(revisit: Column, response: Column) -> Column:
    """Entity tags decide (compared weakly); without them, modification times;
    captures that share no validator are taken to agree."""

    def tag(headers: Column) -> Column:
        return F.regexp_replace(_value(headers, "etag"), r"\AW/", "")

    same_time = _value(revisit, "last-modified") == _value(response, "last-modified")
    return F.coalesce(tag(revisit) == tag(response), same_time, F.lit(True))


def _merged(revisit: Column, response: Column) -> Column:
    new = F.filter(revisit, lambda h: ~h["key"].isin(*KEPT))
    names = F.transform(new, lambda h: h["key"])
    old = F.filter(response, lambda h: ~F.array_contains(names, h["key"]))
    unique = F.aggregate(F.concat(old, new), F.create_map().cast("map<string,string>"), lambda m, h: F.map_concat(F.map_filter(m, lambda k, _: k != h["key"]), F.create_map(h["key"], h["value"])))
    return unique


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """One row for every capture with status 304.

    ``captures`` has ``record_id``, ``url``, ``fetched_at`` (timestamp),
    ``status`` and ``headers`` (a map); other columns are ignored, so bodies
    stay where they are. ``outcome`` is ``resolved`` when the newest full
    response (status 200) before the revisit agrees with its validators,
    ``changed`` when it doesn't, and ``missing`` when there is none, or when
    the revisit has no time or usable URL. ``response_id`` and ``response_at``
    name that response; ``headers`` are the merged ones if resolved, else the
    revisit's own. Of responses at one instant the greatest id counts; repeated
    rows are resolved one by one. Null headers count as none.
    """
    rows = captures.select(
        "record_id", canonical_url(F.col("url")).alias("url_key"), "fetched_at", "status",
        _headers(F.coalesce("headers", F.create_map().cast("map<string,string>"))).alias("sent"),
    )
    usable = F.col("url_key").isNotNull() & F.col("fetched_at").isNotNull()
    revisits = rows.where(F.col("status") == NOT_MODIFIED).drop("status")
    responses = rows.where((F.col("status") == 200) & usable).select(
        "url_key", F.col("fetched_at").alias("response_at"), F.col("record_id").alias("response_id"), F.col("sent").alias("stored")
    )
    # A response of the same instant isn't an earlier one.
    asked = revisits.where(usable).withColumn("before", F.timestamp_micros(F.unix_micros("fetched_at") - 1))
    joined = point_in_time_join(
        asked, "url_key", "before", [("response", responses, ["response_id", "response_at", "stored"])], None,
        feature_ts="response_at", feature_created="response_at",
    ).drop("before")
    alone = revisits.where(~usable)
    for name in ("response_id", "response_at", "stored"):
        alone = alone.withColumn(name, F.lit(None).cast(joined.schema[name].dataType))
    found = joined.unionByName(alone)
    outcome = F.when(F.col("response_at").isNull(), "missing").when(_agrees(F.col("sent"), F.col("stored")), "resolved").otherwise("changed")
    found = found.withColumn("outcome", outcome)
    nothing = F.array().cast(found.schema["sent"].dataType)
    headers = F.when(F.col("outcome") == "resolved", _merged(F.col("sent"), F.col("stored"))).otherwise(_merged(F.col("sent"), nothing))
    return found.withColumn("headers", headers).select(*RESULT.split(", "))
