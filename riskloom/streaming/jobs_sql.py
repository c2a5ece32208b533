"""DuckDB SQL stating what the streaming jobs leave behind once all input is
processed (batch form of the same rules)."""

from __future__ import annotations

from riskloom.plans.features_sql import CONSOLIDATE_CUSTOMER_VIEW_SQL, RISK_REST, _newest

_TIME_TEXT = r"'^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z$|^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?$'"
_NUMBER = "('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')"


def _decoded(table: str, fields: tuple[tuple[str, str], ...]) -> str:
    checks = []
    values = []
    for name, kind in fields:
        t = f"TRY(json_type(msg_value, '$.{name}'))"
        checks.append(f"{t} IN {_NUMBER}" if kind == "number" else f"{t} = 'VARCHAR'")
        if name == "event_timestamp":
            text = f"TRY(msg_value ->> '$.{name}')"
            values.append(
                f"CASE WHEN regexp_matches({text}, {_TIME_TEXT}) THEN TRY_CAST({text} AS TIMESTAMPTZ) END AS event_timestamp"
            )
        elif kind == "number":
            values.append(f"TRY(CAST(msg_value ->> '$.{name}' AS DOUBLE)) AS {name}")
        else:
            values.append(f"TRY(msg_value ->> '$.{name}') AS {name}")
    ok = " AND ".join(checks)
    return f"""d AS (
  SELECT msg_offset, {', '.join(values)},
    coalesce(TRY(json_valid(msg_value)) AND TRY(json_type(msg_value)) = 'OBJECT' AND {ok}, false) AS shaped
  FROM {table}
), ok AS (SELECT * FROM d WHERE shaped AND event_timestamp IS NOT NULL)"""


_TX = _decoded(
    "transaction_events",
    (("transaction_id", "string"), ("customer_id", "string"), ("amount", "number"), ("transaction_type", "string"),
     ("merchant_category", "string"), ("event_timestamp", "string")),
)
_CLAIM = _decoded(
    "claim_events",
    (("claim_id", "string"), ("customer_id", "string"), ("claim_amount", "number"), ("claim_type", "string"),
     ("status", "string"), ("event_timestamp", "string")),
)

INGEST_TRANSACTION_STREAM_SQL = f"""WITH {_TX}
SELECT transaction_id, customer_id, amount, transaction_type, merchant_category, event_timestamp FROM ok
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY msg_offset) = 1"""

INGEST_CLAIM_STREAM_SQL = f"""WITH {_CLAIM}
SELECT DISTINCT claim_id, customer_id, claim_amount AS claim_amount_requested, claim_type, status AS claim_status,
  event_timestamp FROM ok"""

_STATUS = f"""{_CLAIM}, st AS (
  SELECT claim_id, last.customer_id AS customer_id, last.claim_amount AS claim_amount, last.claim_type AS claim_type,
    last.status AS claim_status, status_time, events
  FROM (
    SELECT claim_id, arg_max(struct_pack(customer_id := customer_id, claim_amount := claim_amount,
        claim_type := claim_type, status := status), (event_timestamp, msg_offset)) AS last,
      max(event_timestamp) AS status_time,
      count(DISTINCT (customer_id, claim_amount, claim_type, status, event_timestamp)) AS events
    FROM ok GROUP BY claim_id
  )
)"""

UPSERT_CLAIM_STATUS_STREAM_SQL = f"WITH {_STATUS} SELECT * FROM st"

STREAM_CLAIMS_BY_CUSTOMER_SQL = f"""WITH {_STATUS}, named AS (SELECT DISTINCT claim_id, customer_id FROM ok)
SELECT named.customer_id, count(*) AS claims, count(*) FILTER (WHERE claim_status IN ('Pending', 'Under Review')) AS open_claims,
  sum(claim_amount) AS latest_amount_total
FROM named JOIN st USING (claim_id) GROUP BY named.customer_id"""

ENRICH_TRANSACTION_STREAM_SQL = f"""WITH {_TX}, message AS (
  SELECT * FROM ok QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY msg_offset) = 1
), view AS ({CONSOLIDATE_CUSTOMER_VIEW_SQL}), bought AS (
  SELECT DISTINCT ON (transaction_id) customer_id, amount FROM transactions
  WHERE transaction_type = 'Purchase' AND event_timestamp < TIMESTAMPTZ '2026-06-30 00:00:00+00'
), usual AS (SELECT customer_id, sum(amount)::DOUBLE / count(amount) AS usual_purchase FROM bought WHERE amount IS NOT NULL GROUP BY customer_id)
SELECT transaction_id, message.customer_id, message.amount, message.event_timestamp, fraud_risk_score, risk_segment,
  usual_purchase, CASE WHEN usual_purchase <> 0 THEN message.amount / usual_purchase END AS amount_ratio
FROM message LEFT JOIN view USING (customer_id) LEFT JOIN usual USING (customer_id)"""

PUSH_RISK_UPDATES_SQL = _newest("customer_risk_metrics", RISK_REST, "TRUE")

PUSH_TRANSACTION_UPDATES_SQL = """WITH t AS (SELECT DISTINCT ON (transaction_id) * FROM transactions),
g AS (
  SELECT customer_id, arg_max({'id': transaction_id, 'amount': amount}, (event_timestamp, transaction_id)) AS last,
    max(event_timestamp) AS event_timestamp, count(*) AS transactions_pushed
  FROM t GROUP BY customer_id
)
SELECT customer_id, last.id AS transaction_id, last.amount AS amount, event_timestamp, transactions_pushed FROM g"""

STREAM_LATENCY_BY_SERVICE_SQL = """SELECT feature_service, to_timestamp(floor(epoch(request_timestamp) / 300) * 300) AS window_start,
  count(*) AS requests, count(*) FILTER (WHERE success AND latency_ms IS NOT NULL) AS successes,
  avg(latency_ms) FILTER (WHERE success AND latency_ms IS NOT NULL) AS mean_latency_ms
FROM feature_request_log GROUP BY ALL"""
