"""DuckDB SQL stating what the jobs on payments and premiums return."""

from riskloom.plans.features_sql import pricing_cte, snapshot_ctes

LOSS_RATIO_REPORT_SQL = f"""WITH {snapshot_ctes()}, paid AS (
  SELECT policy_id, count(*) AS n, sum(claim_amount_paid) AS paid FROM claims_history
  WHERE event_timestamp >= TIMESTAMPTZ '2025-07-01 00:00:00+00' AND event_timestamp < TIMESTAMPTZ '2026-07-01 00:00:00+00'
  GROUP BY policy_id
), t AS (
  SELECT grouping(d.policy_type, v.underwriting_tier) AS g, d.policy_type, v.underwriting_tier, count(*) AS policies,
    coalesce(sum(d.premium_annual), 0)::DECIMAL(25,2) AS annual_premium, coalesce(sum(n), 0)::BIGINT AS claim_count,
    coalesce(sum(paid), 0)::DECIMAL(25,2) AS claims_paid
  FROM policy_details d LEFT JOIN v USING (customer_id) LEFT JOIN paid USING (policy_id)
  GROUP BY GROUPING SETS ((d.policy_type, v.underwriting_tier), (d.policy_type), ())
)
SELECT CASE g WHEN 0 THEN 'tier' WHEN 1 THEN 'type' ELSE 'all' END AS level, policy_type, underwriting_tier, policies,
  annual_premium, claim_count, claims_paid, claims_paid::DOUBLE / nullif(annual_premium::DOUBLE, 0) AS loss_ratio
FROM t"""

CLAIM_RESERVES_SQL = """WITH c AS (
  SELECT date_trunc('quarter', event_timestamp::TIMESTAMP) AS i, event_timestamp + to_days(days_to_settlement) AS at, claim_amount_paid
  FROM claims_history WHERE event_timestamp < TIMESTAMPTZ '2026-07-01 00:00:00+00'
), q AS (SELECT i, count(*) AS n, date_diff('quarter', i, TIMESTAMP '2026-04-01') AS age FROM c GROUP BY i),
grid AS (
  SELECT q.i, q.age, j, coalesce(sum(claim_amount_paid), 0)::DECIMAL(25,2) AS paid
  FROM q CROSS JOIN range(0, 1000) r(j) LEFT JOIN c ON c.i = q.i AND c.at < TIMESTAMPTZ '2026-07-01 00:00:00+00'
    AND date_diff('quarter', q.i, date_trunc('quarter', c.at::TIMESTAMP)) <= j
  WHERE j <= q.age GROUP BY ALL
), f AS (
  SELECT a.j, CASE WHEN sum(a.paid) = 0 THEN 1 ELSE sum(b.paid)::DOUBLE / sum(a.paid)::DOUBLE END AS growth
  FROM grid a JOIN grid b ON a.i = b.i AND b.j = a.j + 1 GROUP BY a.j
), u AS (
  SELECT grid.i, grid.paid, round(grid.paid::DOUBLE * coalesce(product(growth), 1), 2)::DECIMAL(25,2) AS final
  FROM grid LEFT JOIN f ON f.j >= grid.j WHERE grid.j = grid.age GROUP BY grid.i, grid.paid
)
SELECT i::DATE AS claim_quarter, n AS claim_count, paid AS paid_to_date, final AS ultimate_paid, (final - paid)::DECIMAL(25,2) AS reserve
FROM u JOIN q USING (i)"""

CLAIM_SETTLEMENT_CURVE_SQL = """WITH c AS (
  SELECT claim_type, greatest(days_to_settlement, 0) AS d,
    days_to_settlement IS NOT NULL AND event_timestamp + to_days(greatest(days_to_settlement, 0)) < TIMESTAMPTZ '2026-07-01 00:00:00+00' AS done,
    floor(epoch(TIMESTAMPTZ '2026-07-01 00:00:00+00' - event_timestamp) / 86400)::INTEGER AS seen
  FROM claims_history WHERE event_timestamp < TIMESTAMPTZ '2026-07-01 00:00:00+00'
), k AS (SELECT claim_type, CASE WHEN done THEN d ELSE seen END AS days, count(*) AS n, count(*) FILTER (done) AS settled FROM c GROUP BY ALL),
r AS (SELECT *, (sum(n) OVER (PARTITION BY claim_type ORDER BY days DESC))::BIGINT AS at_risk FROM k QUALIFY settled > 0)
SELECT claim_type, days, at_risk, settled,
  1 - product(1 - settled / at_risk) OVER (PARTITION BY claim_type ORDER BY days) AS settled_share
FROM r"""

RENEWAL_OFFERS_SQL = f"""WITH {snapshot_ctes()}, due AS (
  SELECT d.*, v.age, v.region_risk_zone, v.credit_score,
    strftime(d.event_timestamp::TIMESTAMP::DATE + d.days_until_renewal, '%Y-%m-%d') AS renewal_date
  FROM policy_details d LEFT JOIN v USING (customer_id)
  WHERE d.policy_type = 'Auto' AND d.event_timestamp::TIMESTAMP::DATE + d.days_until_renewal BETWEEN DATE '2026-07-01' AND DATE '2026-07-31'
), {pricing_cte('due', 'policy_id', 'age', 'region_risk_zone', '2026 - vehicle_year', 'coverage_amount', 'deductible', 'credit_score')}
SELECT policy_id, customer_id, renewal_date, premium_annual AS current_premium, estimated_annual_premium::DECIMAL(15,2) AS new_premium,
  (estimated_annual_premium::DECIMAL(15,2) - premium_annual)::DECIMAL(16,2) AS premium_change
FROM due JOIN quote ON qkey = policy_id"""
