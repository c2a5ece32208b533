"""DuckDB SQL stating what the table jobs return."""

from __future__ import annotations

from riskloom.plans.services import SERVICES
from riskloom.plans.tables import SOURCE_TABLES
from riskloom.schemas import DISTRIBUTION_KEY, DOMAIN_TABLES, NOT_NULL, PRIMARY_KEY, VARCHAR_LENGTH


def _rules(table: str) -> str:
    parts = [
        f"SELECT '{table}' AS table_name, 'not_null' AS rule, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS violations FROM {table}"
        for c in NOT_NULL[table]
    ]
    key = PRIMARY_KEY[table]
    parts.append(
        f"SELECT '{table}', 'primary_key', '{key}', count(*) - count(DISTINCT {key}) FROM {table}"
    )
    parts += [
        f"SELECT '{table}', 'max_length', '{c}', count(*) FILTER (WHERE length({c}) > {n}) FROM {table}"
        for c, n in VARCHAR_LENGTH[table].items()
    ]
    return "\nUNION ALL ".join(parts)


CONSTRAINT_REPORT_SQL = "\nUNION ALL ".join(_rules(t) for t in DOMAIN_TABLES)

LOAD_SOURCE_TABLES_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in SOURCE_TABLES
)

CREATE_KEYED_TABLES_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{DISTRIBUTION_KEY[t]}' AS distribution_key, count(*) AS row_count FROM {t}"
    for t in DOMAIN_TABLES
)

STAGED_BULK_LOAD_SQL = "SELECT 'transactions' AS table_name, count(*) AS staged_rows, count(*) AS table_rows FROM transactions"

BATCH_INSERT_SQL = """SELECT coalesce(customer_id, '') AS customer_id, age, coalesce(gender, '') AS gender,
  coalesce(marital_status, '') AS marital_status, coalesce(occupation, '') AS occupation,
  coalesce(education_level, '') AS education_level, coalesce(state, '') AS state, coalesce(zip_code, '') AS zip_code,
  coalesce(urban_rural, '') AS urban_rural, region_risk_zone, customer_tenure_months, num_policies,
  coalesce(loyalty_tier, '') AS loyalty_tier, has_agent,
  strftime(event_timestamp, '%Y-%m-%d %H:%M:%S') AS event_timestamp,
  strftime(created_at, '%Y-%m-%d %H:%M:%S') AS created_at
FROM customer_profiles"""

_FEATURES_CASE = "CASE feature_service " + " ".join(
    f"WHEN '{name}' THEN '{','.join(s.features)}'" for name, s in SERVICES.items()
) + " END"

WRITE_REQUEST_LOG_SQL = f"""SELECT request_id AS log_id, feature_service, customer_id AS entity_key, request_timestamp,
  {_FEATURES_CASE} AS features_requested, CAST(NULL AS INTEGER) AS response_time_ms
FROM quote_requests"""

TABLE_ROW_COUNTS_SQL = LOAD_SOURCE_TABLES_SQL
