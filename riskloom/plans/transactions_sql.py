"""DuckDB SQL stating what the transaction jobs return."""

_DISTINCT = "t AS (SELECT DISTINCT ON (transaction_id) * FROM transactions)"

TRAILING_AGGREGATES_SQL = f"""WITH {_DISTINCT}
SELECT transaction_id, customer_id, event_timestamp,
  CAST(sum(amount) OVER d AS DECIMAL(25,2)) AS amount_sum_24h,
  avg(CAST(amount AS DOUBLE)) OVER d AS amount_mean_24h,
  count(*) OVER h AS txn_count_1h
FROM t
WINDOW d AS (PARTITION BY customer_id ORDER BY epoch_us(event_timestamp) RANGE BETWEEN 86399999999 PRECEDING AND CURRENT ROW),
  h AS (PARTITION BY customer_id ORDER BY epoch_us(event_timestamp) RANGE BETWEEN 3599999999 PRECEDING AND CURRENT ROW)"""

TRANSACTION_VELOCITY_SQL = f"""WITH {_DISTINCT}
SELECT transaction_id, customer_id, event_timestamp,
  (lag(event_timestamp) OVER s) IS NULL AS is_first_transaction,
  CAST(floor((epoch_us(event_timestamp) - epoch_us(lag(event_timestamp) OVER s)) / 60000000) AS BIGINT) AS minutes_since_last_txn,
  count(*) OVER h AS txn_count_last_hour,
  count(*) OVER d AS txn_count_last_24h
FROM t
WINDOW s AS (PARTITION BY customer_id ORDER BY event_timestamp, transaction_id),
  h AS (PARTITION BY customer_id ORDER BY epoch_us(event_timestamp) RANGE BETWEEN 3600000000 PRECEDING AND 1 PRECEDING),
  d AS (PARTITION BY customer_id ORDER BY epoch_us(event_timestamp) RANGE BETWEEN 86400000000 PRECEDING AND 1 PRECEDING)"""

DAILY_TRANSACTION_FEATURES_SQL = f"""WITH {_DISTINCT}
SELECT customer_id, CAST(event_timestamp AS DATE) AS day, count(*) AS txn_count,
  CAST(sum(amount) AS DECIMAL(25,2)) AS total_amount,
  CAST(coalesce(sum(amount) FILTER (WHERE transaction_type = 'Purchase'), 0) AS DECIMAL(25,2)) AS purchase_amount,
  max(amount) AS max_amount, count(DISTINCT merchant_id) AS distinct_merchants,
  count(*) FILTER (WHERE high_risk_merchant_flag) AS high_risk_merchant_count,
  count(*) FILTER (WHERE ip_country IS NOT NULL AND ip_country <> 'US') AS foreign_ip_count
FROM t GROUP BY ALL"""
