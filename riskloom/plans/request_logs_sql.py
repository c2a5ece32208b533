"""DuckDB SQL stating what the request-log jobs return."""

_OK = "(success AND latency_ms IS NOT NULL)"


def _pct(p: int) -> str:
    return (
        f"coalesce(list_sort(list(latency_ms) FILTER (WHERE {_OK}))"
        f"[least(CAST(floor({p} * count(*) FILTER (WHERE {_OK}) / 100.0) AS BIGINT), count(*) FILTER (WHERE {_OK}) - 1) + 1], 0.0)"
    )


BENCHMARK_REPORT_SQL = f"""SELECT run_id, feature_service, variant, batch_size, concurrency, count(*) AS requests,
  count(*) FILTER (WHERE {_OK}) AS successes,
  100.0::DOUBLE * count(*) FILTER (WHERE {_OK}) / count(*) AS success_pct,
  coalesce(avg(latency_ms) FILTER (WHERE {_OK}), 0.0) AS mean_ms,
  coalesce(median(latency_ms) FILTER (WHERE {_OK}), 0.0) AS median_ms,
  coalesce(min(latency_ms) FILTER (WHERE {_OK}), 0.0) AS min_ms,
  coalesce(max(latency_ms) FILTER (WHERE {_OK}), 0.0) AS max_ms,
  coalesce(stddev_samp(latency_ms) FILTER (WHERE {_OK}), 0.0) AS stdev_ms,
  {_pct(50)} AS p50_ms, {_pct(90)} AS p90_ms, {_pct(95)} AS p95_ms, {_pct(99)} AS p99_ms,
  coalesce(1000.0 / avg(latency_ms) FILTER (WHERE {_OK}), 0.0) AS throughput_rps
FROM feature_request_log GROUP BY ALL"""

ERROR_SAMPLES_SQL = """SELECT run_id, feature_service, CAST(sample_rank AS INTEGER) AS sample_rank, log_id, error_100 FROM (
  SELECT run_id, feature_service, log_id, substr(error, 1, 100) AS error_100,
    row_number() OVER (PARTITION BY run_id, feature_service ORDER BY request_timestamp, log_id) AS sample_rank
  FROM feature_request_log WHERE success = false
) WHERE sample_rank <= 5"""

POOL_RUNS_SQL = f"""WITH s AS (
  SELECT feature_service, count(*) FILTER (WHERE {_OK}) AS successes,
    avg(latency_ms) FILTER (WHERE {_OK}) AS mean_ms, {_pct(95)} AS p95_ms, {_pct(99)} AS p99_ms
  FROM feature_request_log GROUP BY feature_service
)
SELECT *, CASE WHEN p95_ms < 100 THEN 'excellent' WHEN p95_ms < 200 THEN 'good' ELSE 'needs_optimization' END AS grade
FROM s WHERE successes > 0"""

SLA_CHECK_SQL = f"""WITH s AS (
  SELECT run_id, feature_service, count(*) AS requests, count(*) FILTER (WHERE {_OK}) AS successes, {_pct(99)} AS p99_ms
  FROM feature_request_log GROUP BY ALL
)
SELECT s.run_id, s.feature_service, s.requests, s.successes, s.successes / s.requests AS success_rate, s.p99_ms,
  sp.target_p99_ms,
  CASE WHEN sp.target_p99_ms IS NULL THEN NULL ELSE s.successes > 0 AND s.p99_ms <= sp.target_p99_ms END AS passed,
  s.successes / s.requests > 0.95 AS valid
FROM s LEFT JOIN service_profiles sp ON sp.name = s.feature_service"""

_MEANS = f"m AS (SELECT feature_service, avg(latency_ms) AS mean_ms FROM feature_request_log WHERE {_OK} GROUP BY feature_service)"

BASELINE_OVERHEAD_SQL = f"""WITH {_MEANS},
j AS (SELECT m.*, sp.odfvs FROM m LEFT JOIN service_profiles sp ON sp.name = m.feature_service),
b AS (SELECT feature_service AS baseline_service, mean_ms AS base_ms FROM j WHERE odfvs = 0 ORDER BY mean_ms, feature_service LIMIT 1)
SELECT j.feature_service, j.mean_ms, b.baseline_service, j.mean_ms - b.base_ms AS overhead_ms,
  100.0 * (j.mean_ms - b.base_ms) / b.base_ms AS overhead_pct,
  CASE WHEN j.odfvs > 0 THEN (j.mean_ms - b.base_ms) / j.odfvs END AS overhead_per_transform_ms
FROM j LEFT JOIN b ON TRUE"""

TRANSFORM_OVERHEAD_SQL = f"""WITH {_MEANS},
pairs(comparison, with_s, without_s, scale) AS (VALUES
  ('customer_5', 'customer_5_with_premium', 'customer_5_features', 1.0::DOUBLE),
  ('customer_10', 'customer_10_with_premium', 'customer_10_features', 1.0::DOUBLE),
  ('customer_20', 'customer_20_with_premium', 'customer_20_features', 1.0::DOUBLE),
  ('customer_40', 'customer_40_with_premium', 'customer_40_features', 1.0::DOUBLE),
  ('premium_only_isolated', 'premium_only', 'customer_baseline', 3.0::DOUBLE / 40.0::DOUBLE)),
r AS (
  SELECT pairs.comparison, w.mean_ms AS with_ms,
    CASE WHEN pairs.scale = 1.0 THEN o.mean_ms ELSE o.mean_ms / 40.0 * 3.0 END AS without_ms
  FROM pairs LEFT JOIN (m w CROSS JOIN m o) ON w.feature_service = pairs.with_s AND o.feature_service = pairs.without_s
    AND w.mean_ms IS NOT NULL AND o.mean_ms IS NOT NULL
)
SELECT comparison, with_ms, without_ms, with_ms - without_ms AS overhead_ms,
  CASE WHEN with_ms - without_ms < 10 THEN 'excellent' WHEN with_ms - without_ms < 20 THEN 'good'
    WHEN with_ms - without_ms IS NOT NULL THEN 'needs_optimization' END AS grade
FROM r"""

AB_COMPARISON_SQL = f"""WITH g AS (
  SELECT feature_service, batch_size, concurrency,
    count(*) FILTER (WHERE variant = 'pandas') AS pr, count(*) FILTER (WHERE variant = 'pandas' AND {_OK}) AS po,
    avg(latency_ms) FILTER (WHERE variant = 'pandas' AND {_OK}) AS pandas_mean_ms,
    count(*) FILTER (WHERE variant = 'python') AS yr, count(*) FILTER (WHERE variant = 'python' AND {_OK}) AS yo,
    avg(latency_ms) FILTER (WHERE variant = 'python' AND {_OK}) AS python_mean_ms
  FROM feature_request_log GROUP BY ALL
)
SELECT feature_service, batch_size, concurrency, pandas_mean_ms, python_mean_ms, po / pr AS pandas_success_rate,
  yo / yr AS python_success_rate, (po / pr > 0.8 AND yo / yr > 0.8) AS valid,
  CASE WHEN po / pr > 0.8 AND yo / yr > 0.8 THEN printf('%.2f', pandas_mean_ms - python_mean_ms)::DOUBLE END AS gain_ms,
  CASE WHEN po / pr > 0.8 AND yo / yr > 0.8 THEN printf('%.1f', 100.0 * (pandas_mean_ms - python_mean_ms) / pandas_mean_ms)::DOUBLE END AS gain_pct
FROM g WHERE pr > 0 AND yr > 0"""

SCALING_FIT_SQL = f"""WITH {_MEANS},
pts AS (SELECT CAST(sp.features AS DOUBLE) AS x, m.mean_ms AS y FROM m JOIN service_profiles sp ON sp.name = m.feature_service WHERE sp.odfvs = 0),
px AS (SELECT x, avg(y) AS ybar FROM pts GROUP BY x)
SELECT (SELECT count(*) FROM pts) AS n_points, (SELECT regr_slope(y, x) FROM pts) AS slope,
  (SELECT regr_intercept(y, x) FROM pts) AS intercept,
  (SELECT CASE WHEN max(x) > min(x) THEN (max_by(ybar, x) - min_by(ybar, x)) / (max(x) - min(x)) END FROM px) AS endpoint_slope"""

BATCH_EFFICIENCY_SQL = f"""WITH g AS (
  SELECT feature_service, batch_size, concurrency, avg(latency_ms) FILTER (WHERE {_OK}) AS mean_ms
  FROM feature_request_log GROUP BY ALL
), e AS (SELECT *, mean_ms / batch_size AS ms_per_entity FROM g)
SELECT e.feature_service, e.batch_size, e.concurrency, e.mean_ms, e.ms_per_entity,
  s.ms_per_entity / e.ms_per_entity AS gain_vs_batch_1, 1000.0 * e.batch_size / e.mean_ms AS entities_per_sec,
  CAST(sp.features * e.batch_size / e.mean_ms AS DOUBLE) AS features_per_ms
FROM e LEFT JOIN e s ON s.feature_service = e.feature_service AND s.concurrency = e.concurrency AND s.batch_size = 1
LEFT JOIN service_profiles sp ON sp.name = e.feature_service"""

P99_PIVOT_SQL = f"""WITH s AS (
  SELECT feature_service, concurrency, batch_size, {_pct(99)} AS p99
  FROM feature_request_log GROUP BY ALL
)
SELECT feature_service, concurrency,
  max(p99) FILTER (WHERE batch_size = 1) AS p99_batch_1, max(p99) FILTER (WHERE batch_size = 5) AS p99_batch_5,
  max(p99) FILTER (WHERE batch_size = 10) AS p99_batch_10, max(p99) FILTER (WHERE batch_size = 25) AS p99_batch_25,
  max(p99) FILTER (WHERE batch_size = 50) AS p99_batch_50
FROM s GROUP BY ALL"""

LATENCY_SUMMARY_SQL = f"""SELECT run_id, feature_service, count(*) AS requests, count(*) FILTER (WHERE {_OK}) AS successes,
  coalesce(avg(latency_ms) FILTER (WHERE {_OK}), 0.0) AS mean_ms,
  coalesce(median(latency_ms) FILTER (WHERE {_OK}), 0.0) AS median_ms,
  coalesce(min(latency_ms) FILTER (WHERE {_OK}), 0.0) AS min_ms,
  coalesce(max(latency_ms) FILTER (WHERE {_OK}), 0.0) AS max_ms,
  coalesce(stddev_samp(latency_ms) FILTER (WHERE {_OK}), 0.0) AS stdev_ms
FROM feature_request_log GROUP BY ALL"""

AB_OVERALL_SQL = f"""SELECT count(*) AS pairs, count(*) FILTER (valid) AS valid_pairs,
  sum(gain_ms) FILTER (valid) AS total_gain_ms, avg(gain_pct) FILTER (valid) AS mean_gain_pct
FROM ({AB_COMPARISON_SQL})"""

LATENCY_EXPECTATIONS_SQL = """WITH e(feature_service, expected_ms) AS (VALUES
  ('customer_5_features', 15), ('customer_10_features', 25), ('customer_20_features', 40), ('customer_40_features', 60),
  ('customer_5_with_premium', 30), ('customer_10_with_premium', 40), ('customer_20_with_premium', 60),
  ('customer_40_with_premium', 80), ('customer_baseline', 50), ('premium_only', 25))
SELECT e.feature_service, count(l.log_id) AS requests, count(l.latency_ms) FILTER (l.success) AS successes,
  avg(l.latency_ms) FILTER (l.success) AS mean_ms, e.expected_ms,
  avg(l.latency_ms) FILTER (l.success) <= 1.2::DOUBLE * e.expected_ms AS within_expected
FROM e LEFT JOIN feature_request_log l ON l.feature_service = e.feature_service AND l.batch_size = 1
GROUP BY e.feature_service, e.expected_ms"""

CALCULATOR_LATENCY_CHECK_SQL = """
WITH s AS (
    SELECT run_id, variant, count(*) AS requests, count(latency_ms) FILTER (success) AS successes,
        avg(latency_ms) FILTER (success) AS mean_ms,
        list_sort(list(latency_ms) FILTER (success AND latency_ms IS NOT NULL)) AS x,
        coalesce(stddev_samp(latency_ms) FILTER (success), 0) AS deviation
    FROM feature_request_log
    WHERE feature_service = 'premium_only' AND batch_size = 1 AND concurrency = 1
    GROUP BY run_id, variant
), t AS (
    SELECT *, x[95 * successes // 100 + 1] AS p95_ms, CASE WHEN successes > 0 THEN deviation END AS stdev_ms FROM s
)
SELECT run_id, variant, requests, successes, mean_ms, p95_ms, stdev_ms, p95_ms < 15 AS p95_met, stdev_ms < 2 AS consistent,
    CASE WHEN mean_ms < 10 THEN 'excellent' WHEN mean_ms < 20 THEN 'good' WHEN mean_ms IS NOT NULL THEN 'optimize' END AS grade
FROM t
"""
