"""DuckDB SQL stating what the provider jobs return."""

PROVIDER_FRAUD_WATCHLIST_SQL = """WITH c AS (
  SELECT provider_id, coalesce(siu_referral, false)::INTEGER AS referred, fraud_score::DOUBLE AS score
  FROM claims_history SEMI JOIN provider_network USING (provider_id)
  WHERE event_timestamp >= TIMESTAMPTZ '2025-07-01 00:00:00+00' AND event_timestamp < TIMESTAMPTZ '2026-07-01 00:00:00+00'
), network AS (SELECT avg(referred) AS p, avg(score) AS m, stddev_pop(score) AS s FROM c),
g AS (SELECT provider_id, count(*) AS n, avg(referred) AS share, avg(score) AS mean, count(score) AS scores FROM c GROUP BY provider_id)
SELECT provider_id, provider_name, n AS claim_count, share AS siu_referral_share, mean AS avg_fraud_score,
  p AS network_referral_share, m AS network_avg_fraud_score
FROM g JOIN provider_network USING (provider_id), network
WHERE p > 0 AND p < 1 AND s > 0 AND scores > 0 AND share - p >= 2 * sqrt(p * (1 - p) / n) AND mean - m >= 2 * s / sqrt(scores)"""
