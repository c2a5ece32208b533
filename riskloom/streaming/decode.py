"""Decoding raw topic messages into typed events.

A message is valid when its value is a JSON object holding every declared
payload field, non-null, with numbers where a number is declared and strings
elsewhere, and an event time written as ``yyyy-MM-ddTHH:mm:ss[.fraction]Z``
or ``yyyy-MM-dd HH:mm:ss[.fraction]`` (UTC). Extra fields are ignored.
Values are not trimmed or recased.

Parsing goes through Spark's VARIANT type, which keeps each JSON value's own
type, so a quoted number or a numeric id is told apart from the declared
type. Decoding is independent of the transport: it takes any DataFrame with
the message columns, batch or streaming.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Declared payload fields of each topic, in declared order, with their JSON
# kind ("number" or "string").
TRANSACTION_PAYLOAD = (
    ("transaction_id", "string"),
    ("customer_id", "string"),
    ("amount", "number"),
    ("transaction_type", "string"),
    ("merchant_category", "string"),
    ("event_timestamp", "string"),
)
CLAIM_PAYLOAD = (
    ("claim_id", "string"),
    ("customer_id", "string"),
    ("claim_amount", "number"),
    ("claim_type", "string"),
    ("status", "string"),
    ("event_timestamp", "string"),
)

NUMBER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(.*\))$"
EVENT_TIME_TEXT = (
    r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z\z"
    r"|\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?\z"
)


def event_time(text: Column) -> Column:
    """The event time of a well-formed text, else null. A ``Z`` suffix is
    UTC; text without a zone is read in the session zone (UTC)."""
    return F.when(text.rlike(EVENT_TIME_TEXT), text.try_cast("timestamp"))


def decode(messages: DataFrame, payload: tuple[tuple[str, str], ...]) -> DataFrame:
    """Message columns plus one typed column per payload field and ``_valid``
    and ``_reason`` (the first rule a bad message breaks)."""
    doc = F.try_parse_json(F.col("msg_value"))
    kinds = {name: F.schema_of_variant(F.variant_get(doc, f"$.{name}", "variant")) for name, _ in payload}
    reason = F.when(doc.isNull(), F.lit("not_json")).when(~F.schema_of_variant(doc).startswith("OBJECT"), F.lit("not_object"))
    for name, kind in payload:
        k = kinds[name]
        reason = reason.when(k.isNull() | (k == "VOID"), F.lit(f"missing_{name}"))
        if kind == "number":
            reason = reason.when(~k.rlike(NUMBER_TYPES), F.lit(f"not_number_{name}"))
        else:
            reason = reason.when(k != "STRING", F.lit(f"not_string_{name}"))
    values = {
        name: F.try_variant_get(doc, f"$.{name}", "double" if kind == "number" else "string") for name, kind in payload
    }
    ts = event_time(values["event_timestamp"])
    reason = reason.when(ts.isNull(), F.lit("bad_event_time"))
    out = messages.select(
        "*",
        *[v.alias(f"_p_{n}") for n, v in values.items() if n != "event_timestamp"],
        ts.alias("_p_event_timestamp"),
        reason.alias("_reason"),
    )
    return out.withColumn("_valid", F.col("_reason").isNull())


def payload_columns(payload: tuple[tuple[str, str], ...], rename: dict[str, str] | None = None) -> list[Column]:
    rename = rename or {}
    return [F.col(f"_p_{n}").alias(rename.get(n, n)) for n, _ in payload]


def quarantine_rows(decoded: DataFrame) -> DataFrame:
    """Invalid messages with their offset, partition, raw text and reason."""
    return decoded.where(~F.col("_valid")).select(
        "msg_offset", "msg_partition", "msg_timestamp", "msg_value", F.col("_reason").alias("reason")
    )
