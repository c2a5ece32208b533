"""Payments against premiums, and the provider network, on shared tables and on
small hand-worked ones."""

import math
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal

import numpy as np
import pytest

from riskloom.operators.centrality import hub_ranks
from riskloom.operators.drift import population_stability
from riskloom.plans import experience, experience_sql, features, providers, providers_sql
from riskloom.schemas import TABLE_DDL, VIEW_FIELD_NAMES
from riskloom.session import new_run_dir
from tests.support import assert_same_rows, duck

CASES = [
    (experience.loss_ratio_report, experience_sql.LOSS_RATIO_REPORT_SQL),
    (experience.claim_reserves, experience_sql.CLAIM_RESERVES_SQL),
    (experience.claim_settlement_curve, experience_sql.CLAIM_SETTLEMENT_CURVE_SQL),
    (experience.renewal_offers, experience_sql.RENEWAL_OFFERS_SQL),
    (providers.provider_fraud_watchlist, providers_sql.PROVIDER_FRAUD_WATCHLIST_SQL),
]


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir), duck(data_dir), sql)


@pytest.fixture
def stored(spark):
    """Write tables of rows given as dictionaries, missing columns being null, and return their folder."""

    def write(**tables):
        folder = new_run_dir(spark, "test-tables")
        for name, rows in tables.items():
            columns = spark.createDataFrame([], TABLE_DDL[name]).columns
            spark.createDataFrame([tuple(r.get(c) for c in columns) for r in rows], TABLE_DDL[name]).write.parquet(f"{folder}/{name}.parquet")
        return folder

    return write


def test_reserves_of_a_small_triangle(spark, stored):
    def claim(made, paid, days):
        return {"claim_id": f"{made}{paid}", "customer_id": "c", "event_timestamp": made, "claim_amount_paid": None if paid is None else Decimal(paid), "days_to_settlement": days}

    q3, q4, q2 = datetime(2025, 7, 1), datetime(2025, 10, 5), datetime(2026, 4, 2)  # no claims from January to March
    folder = stored(claims_history=[
        claim(q3, "100.00", 5), claim(q3, "50.00", 100), claim(q3, "30.00", 190), claim(q3, "9.00", 400), claim(q3, "7.00", None),
        claim(q4, "200.00", 10), claim(q4, "40.00", 90),
        claim(q2, "10.00", 1), claim(q2, "33.35", 89), claim(q2, None, 2), claim(datetime(2026, 7, 1), "99.00", 0),
    ])
    got = {r["claim_quarter"]: tuple(r)[1:] for r in experience.claim_reserves(spark, folder).collect()}
    # Columns grow by (150 + 240) / (100 + 200), then (180 + 240) / (150 + 240), then 180 / 180.
    first, second = 390 / 300, 420 / 390
    final = Decimal(str(round(43.35 * first * second, 2)))
    assert got == {
        date(2025, 7, 1): (5, Decimal("180.00"), Decimal("180.00"), Decimal("0.00")),
        date(2025, 10, 1): (2, Decimal("240.00"), Decimal("240.00"), Decimal("0.00")),
        date(2026, 4, 1): (3, Decimal("43.35"), final, final - Decimal("43.35")),
    }


def test_open_claims_lower_the_settled_share(spark, stored):
    as_of = datetime(2026, 7, 1)
    rows = [(10, 3), (10, 5), (10, None), (4, None), (4, 9), (20, -2)]  # days since the claim, days to settlement
    folder = stored(claims_history=[{"claim_id": str(i), "customer_id": "c", "event_timestamp": as_of - timedelta(days=a), "days_to_settlement": s} for i, (a, s) in enumerate(rows)])
    got = sorted(tuple(r)[1:] for r in experience.claim_settlement_curve(spark, folder).collect())
    assert got == [(0, 6, 1, pytest.approx(1 / 6)), (3, 5, 1, pytest.approx(1 / 3)), (5, 2, 1, pytest.approx(2 / 3))]


def test_renewals_at_both_ends_of_the_month(spark, stored):
    def policy(i, made, days, kind="Auto"):
        return {"policy_id": f"p{i}", "customer_id": "nobody", "policy_type": kind, "event_timestamp": made, "days_until_renewal": days, "premium_annual": None if i == 2 else Decimal("800.00")}

    made = datetime(2026, 6, 30, 23, 59)
    folder = stored(
        policy_details=[policy(0, made, 0), policy(1, made, 1), policy(2, made, 31), policy(3, made, 32), policy(4, made, None), policy(5, made, 9, "auto")],
        customer_profiles=[], customer_credit_data=[], customer_risk_metrics=[],
    )
    got = {r["policy_id"]: tuple(r)[2:] for r in experience.renewal_offers(spark, folder).collect()}
    # All defaults: 800 * 0.88 for coverage * 0.9 for the deductible.
    assert got == {
        "p1": ("2026-07-01", Decimal("800.00"), Decimal("633.60"), Decimal("-166.40")),
        "p2": ("2026-07-31", None, Decimal("633.60"), None),
    }


def exact_ranks(links, damping=0.85):
    """Solve the ranks' equations directly."""
    nodes = sorted({("h", h) for h, _ in links} | {("m", m) for _, m in links})
    at = {n: i for i, n in enumerate(nodes)}
    w = np.zeros((len(nodes), len(nodes)))
    for (h, m), n in Counter(links).items():
        w[at["h", h], at["m", m]] = w[at["m", m], at["h", h]] = n
    ranks = np.linalg.solve(np.eye(len(nodes)) - damping * w / w.sum(0), np.full(len(nodes), (1 - damping) / len(nodes)))
    return {h: ranks[i] for (kind, h), i in at.items() if kind == "h"}


def test_ranks_solve_their_equations(spark):
    rng = np.random.default_rng(8)
    links = [(int(h), int(m)) for h, m in zip(rng.zipf(1.5, 4000) % 60, rng.integers(0, 900, 4000))]
    links += [(500, 5000)] * 7 + [(501, m) for m in range(6000, 6400)]  # parts of their own: one pair, one star
    got = {r["h"]: r for r in hub_ranks(spark.createDataFrame(links, "h int, m int"), "h", "m").collect()}
    want = exact_ranks(links)
    assert got.keys() == want.keys()
    assert max(abs(got[h]["rank"] / want[h] - 1) for h in want) < 1e-4
    assert got[501]["members"] == 400 and got[500]["members"] == 1
    assert hub_ranks(spark.createDataFrame([], "h int, m int"), "h", "m").collect() == []


def test_centrality_of_all_providers(spark, odd):
    got = {r["provider_id"]: r for r in providers.provider_network_centrality(spark, odd).collect()}
    con = duck(odd)
    links = con.execute("SELECT provider_id, customer_id FROM claims_history SEMI JOIN provider_network USING (provider_id)").fetchall()
    want = exact_ranks(links)
    assert len(got) == con.execute("SELECT count(*) FROM provider_network").fetchone()[0]
    for provider, row in got.items():
        assert row["centrality"] == pytest.approx(want.get(provider, 0) / max(want.values()), rel=1e-3)
        assert row["linked_customers"] == len({c for p, c in links if p == provider})


def plain_drift(old, new):
    """The index of one column's values in plain Python."""
    numbers = sorted(x for x in old if x is not None)
    if all(isinstance(x, (int, float)) and not isinstance(x, bool) for x in [*numbers, *[x for x in new if x is not None]]):
        cuts = {numbers[min(p * len(numbers) // 100, len(numbers) - 1)] for p in range(10, 100, 10)} if numbers else set()
        old, new = ([None if x is None else sum(c <= x for c in cuts) for x in xs] for xs in (old, new))
    b, c = Counter(old), Counter(new)
    shares = [(max(b[k] / len(old), 1e-4), max(c[k] / len(new), 1e-4)) for k in {*b, *c}]
    return b[None] / len(old), c[None] / len(new), sum((y - x) * math.log(y / x) for x, y in shares)


def test_drift_of_served_features(spark, odd):
    got = {r["feature"]: tuple(r)[1:] for r in features.feature_drift_report(spark, odd).collect()}
    columns = []
    for as_of in ("2026-06-15 00:00:00", features.AS_OF):
        by_name = defaultdict(list)
        for row in features.customer_view(spark, odd, VIEW_FIELD_NAMES, as_of=as_of).collect():
            for name in VIEW_FIELD_NAMES:
                by_name[name].append(row[name])
        columns.append(by_name)
    assert set(got) == set(VIEW_FIELD_NAMES)
    for name in VIEW_FIELD_NAMES:
        assert got[name] == pytest.approx(plain_drift(columns[0][name], columns[1][name]), abs=1e-9), name


def test_a_known_shift(spark):
    old = spark.createDataFrame([(i, "a" if i % 2 else "b", None) for i in range(10)], "n int, t string, gone int")
    new = spark.createDataFrame([(i, "a", 1) for i in range(10)], "n int, t string, gone int")
    assert {tuple(r) for r in population_stability(old, old, ["n", "t", "gone"]).collect()} == {("n", 0.0, 0.0, 0.0), ("t", 0.0, 0.0, 0.0), ("gone", 1.0, 1.0, 0.0)}
    got = {r["feature"]: tuple(r)[1:] for r in population_stability(old, new, ["t", "gone"]).collect()}
    assert got["t"] == pytest.approx((0, 0, 0.5 * math.log(2) + (1e-4 - 0.5) * math.log(2e-4)))
    assert got["gone"] == pytest.approx((1, 0, 2 * (1e-4 - 1) * math.log(1e-4)))
