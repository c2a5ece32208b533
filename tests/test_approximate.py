"""Approximate queries stay within their stated error against exact brute
force over the same rows."""


import pytest

from riskloom.plans import claims, request_logs, transactions
from tests.support import duck


def _within_rank_band(sorted_values, value, q, n):
    lo = q * (n - 1) - 0.01 * n
    hi = q * (n - 1) + 0.01 * n
    positions = [i for i, v in enumerate(sorted_values) if v == value]
    return any(lo <= i <= hi for i in positions)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_latency_percentiles_within_rank_band(spark, request, which):
    d = request.getfixturevalue(which)
    got = {r["feature_service"]: r for r in request_logs.approx_latency_percentiles(spark, d).collect()}
    rows = duck(d).execute(
        "SELECT feature_service, list_sort(list(latency_ms)) FROM feature_request_log "
        "WHERE success AND latency_ms IS NOT NULL GROUP BY feature_service"
    ).fetchall()
    assert set(got) == {r[0] for r in rows}
    for svc, values in rows:
        n = len(values)
        assert got[svc]["n"] == n
        for col, q in (("p50_ms", 0.5), ("p90_ms", 0.9), ("p99_ms", 0.99)):
            assert _within_rank_band(values, got[svc][col], q, n)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_amount_quantiles_within_rank_band(spark, request, which):
    d = request.getfixturevalue(which)
    got = {r["merchant_category"]: r for r in transactions.approx_transaction_amount_quantiles(spark, d).collect()}
    rows = duck(d).execute(
        "WITH t AS (SELECT DISTINCT ON (transaction_id) * FROM transactions) "
        "SELECT merchant_category, list_sort(list(CAST(amount AS DOUBLE))) FROM t "
        "WHERE merchant_category IS NOT NULL AND amount IS NOT NULL GROUP BY merchant_category"
    ).fetchall()
    assert set(got) == {r[0] for r in rows}
    for cat, values in rows:
        n = len(values)
        assert got[cat]["n"] == n
        assert _within_rank_band(values, got[cat]["p50"], 0.5, n)
        assert _within_rank_band(values, got[cat]["p95"], 0.95, n)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_provider_reach_within_five_percent(spark, request, which):
    d = request.getfixturevalue(which)
    got = {r["provider_id"]: r for r in claims.approx_provider_reach(spark, d).collect()}
    rows = duck(d).execute(
        "SELECT provider_id, count(*), count(DISTINCT customer_id) FROM claims_history "
        "WHERE provider_id IS NOT NULL GROUP BY provider_id"
    ).fetchall()
    assert set(got) == {r[0] for r in rows}
    for pid, n, distinct in rows:
        assert got[pid]["claim_count"] == n
        assert abs(got[pid]["customers_estimate"] - distinct) <= max(0.05 * distinct, 1)
