"""DuckDB SQL stating what the materialization jobs return."""

from riskloom.plans.features_sql import RISK_REST, VIEW_COLUMNS, _newest, snapshot_ctes

_RANGE = "event_timestamp BETWEEN TIMESTAMPTZ '2026-06-01 00:00:00+00' AND TIMESTAMPTZ '2026-07-01 00:00:00+00'"

MATERIALIZE_CUSTOMER_SNAPSHOT_SQL = (
    f"WITH {snapshot_ctes(_RANGE)} SELECT customer_id, {VIEW_COLUMNS}, event_timestamp, created_timestamp FROM v"
)

MATERIALIZE_INCREMENTAL_SQL = _newest(
    "customer_risk_metrics",
    RISK_REST,
    "event_timestamp BETWEEN TIMESTAMPTZ '2026-06-08 00:00:00+00' AND TIMESTAMPTZ '2026-07-01 00:00:00+00'",
)

INCREMENTAL_REPLAY_SQL = _newest(
    "customer_risk_metrics",
    RISK_REST,
    "event_timestamp BETWEEN TIMESTAMPTZ '2026-05-26 00:00:00+00' AND TIMESTAMPTZ '2026-07-01 00:00:00+00'",
)

MATERIALIZE_QUERY_VIEW_SQL = """
SELECT c.customer_id, c.claim_id, c.claim_type, c.claim_amount_requested, p.policy_type, p.coverage_amount,
    c.event_timestamp, c.created_at AS created_timestamp
FROM claims_history c JOIN policy_details p ON c.policy_id = p.policy_id
WHERE c.event_timestamp BETWEEN TIMESTAMPTZ '2025-07-01 00:00:00+00' AND TIMESTAMPTZ '2026-07-01 00:00:00+00'
QUALIFY row_number() OVER (
    PARTITION BY c.customer_id ORDER BY c.event_timestamp DESC, c.created_at DESC NULLS LAST, c.claim_id DESC
) = 1
"""
