"""Operators checked on small rows built here, against hand-worked values or
brute force."""

import datetime as dt
import json
import random

import pytest

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from riskloom.functions import tiers
from riskloom.functions.rating import first_item, quote_columns
from riskloom.functions.rounding import round_exact, round_scaled
from riskloom.operators.latest import latest_per_key
from riskloom.operators.ordering import count_earlier, previous_in_order
from riskloom.operators.percentiles import floor_percentile, lower_middle, order_statistics, upper_middle
from riskloom.operators.retrieval import point_in_time_join
from riskloom.streaming.decode import TRANSACTION_PAYLOAD, decode

T0 = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)


def quote(spark, rows):
    df = spark.createDataFrame(rows, "age double, zone double, veh double, cov double, ded double, credit double")
    cols = quote_columns(*(F.col(c) for c in df.columns))
    return [r.asDict() for r in df.select(*[c.alias(n) for n, c in cols.items()]).collect()]


def test_hand_worked_premiums(spark):
    rows = [
        (35.0, 3.0, 5.0, 250000.0, 1000.0, 720.0),
        (None, None, None, None, None, None),
        (22.0, 5.0, 1.0, 1000000.0, 0.0, 550.0),
        (40.0, 1.0, 12.0, 0.0, 2000.0, 820.0),
        (70.0, 9.0, 8.0, 500000.0, 250.0, 650.0),
        (float("nan"), float("nan"), float("nan"), float("nan"), float("nan"), float("nan")),
    ]
    want = [(640.00, 640.00, 53.33), (633.60, 633.60, 52.80), (2434.32, 3286.33, 273.86), (323.68, 275.13, 22.93), (984.96, 1132.70, 94.39), (633.60, 633.60, 52.80)]
    got = [(q["estimated_base_premium"], q["estimated_annual_premium"], q["estimated_monthly_premium"]) for q in quote(spark, rows)]
    assert got == want


def test_band_edges(spark):
    ages = [24, 25, 29, 30, 65, 66, 75, 76]
    rows = [(float(a), 3.0, 3.0, 100000.0, 500.0, 700.0) for a in ages]
    assert [q["age_factor"] for q in quote(spark, rows)] == [1.4, 1.1, 1.1, 1.0, 1.0, 1.2, 1.2, 1.5]
    vehicles = [2, 3, 5, 6, 10, 11]
    rows = [(35.0, 3.0, float(v), 100000.0, 500.0, 700.0) for v in vehicles]
    assert [q["vehicle_age_factor"] for q in quote(spark, rows)] == [1.15, 1.0, 1.0, 0.9, 0.9, 0.85]
    rows = [(35.0, 3.0, 3.0, c, d, 700.0) for c, d in [(0.0, 0.0), (750000.0, 1500.0), (-1.0, -1.0), (750001.0, 1501.0)]]
    got = [(q["coverage_factor"], q["deductible_credit"]) for q in quote(spark, rows)]
    assert got == [(0.8, 1.0), (1.4, 0.7), (0.8, 1.0), (1.4, 0.7)]
    zones = [0, 1, 2, 3, 4, 5, 6, 9]
    rows = [(35.0, float(z), 3.0, 100000.0, 500.0, 700.0) for z in zones]
    assert [q["location_factor"] for q in quote(spark, rows)] == [1.0, 0.85, 0.95, 1.0, 1.15, 1.35, 1.0, 1.0]


def test_credit_bands(spark):
    scores = [599, 600, 699, 700, 799, 800, None]
    df = spark.createDataFrame([(s,) for s in scores], "s int")
    tier_scores = [579, 580, 669, 670, 739, 740, 799, 800, None]
    tdf = spark.createDataFrame([(s,) for s in tier_scores], "s int")
    assert [r[0] for r in tdf.select(tiers.credit_tier(F.col("s"))).collect()] == ["F", "D", "D", "C", "C", "B", "B", "A", None]
    risk = spark.createDataFrame([(x,) for x in ["29.9", "30.0", "39.9", "40.0", "49.9", "50.0", "69.9", "70.0", None]], "x string").select(
        F.col("x").cast("decimal(5,1)").alias("x")
    )
    assert [r[0] for r in risk.select(tiers.risk_segment(F.col("x"))).collect()] == ["low", "low", "low", "medium", "medium", "medium", "medium", "high", None]
    assert [r[0] for r in risk.select(tiers.underwriting_tier(F.col("x"))).collect()] == [
        "preferred", "standard", "standard", "standard", "standard", "substandard", "substandard", "decline", None
    ]
    assert df.count() == 7


def test_first_item_of_list_inputs(spark):
    df = spark.createDataFrame([([40.0, 70.0],), ([],), (None,)], "a array<double>")
    assert [r[0] for r in df.select(first_item(F.col("a"))).collect()] == [40.0, None, None]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.floats(min_value=-1e7, max_value=1e7, allow_nan=False), min_size=1, max_size=200))
def test_round_exact_is_python_round(spark, xs):
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    got = [r[0] for r in df.select(round_exact(F.col("x"), 2)).collect()]
    assert got == [round(x, 2) for x in xs]


def test_rounding_vectors(spark):
    df = spark.createDataFrame([(340.255,), (340.425,), (460.575,)], "x double")
    assert [r[0] for r in df.select(round_exact(F.col("x"))).collect()] == [340.25, 340.43, 460.57]
    assert [r[0] for r in df.select(round_scaled(F.col("x"), 2)).collect()] == [round(x * 100) / 100 for x in (340.255, 340.425, 460.575)]


def test_latest_per_key_ties_and_nulls(spark):
    rows = [
        ("c1", 10, T0, None),
        ("c1", 20, T0, T0),  # a correction: same event time, later creation
        ("c1", 30, T0 - dt.timedelta(days=1), T0 + dt.timedelta(days=1)),  # older event, newer creation
        ("c2", None, T0, T0),  # the newest version has a null value
        ("c2", 5, T0 - dt.timedelta(hours=1), T0),
        ("c3", 7, T0, None),
        ("c3", 7, T0, None),  # an exact repeated row
    ]
    df = spark.createDataFrame(rows, "customer_id string, v int, event_timestamp timestamp, created_at timestamp")
    got = {r["customer_id"]: r["v"] for r in latest_per_key(df).collect()}
    assert got == {"c1": 20, "c2": None, "c3": 7}


def _pit_brute(entities, feats, ttl):
    out = {}
    for rid, key, t in entities:
        cands = [f for f in feats if f[0] == key and t - ttl <= f[1] <= t]
        if not cands:
            out[rid] = None
            continue
        best = max(cands, key=lambda f: (f[1], f[2] is not None, f[2] or T0, f[3] is not None, f[3] or 0))
        out[rid] = best[3]
    return out


def test_point_in_time_edges(spark):
    ttl = dt.timedelta(days=7)
    t = T0 + dt.timedelta(days=20)
    entities = [("r1", "c1", t), ("r2", "c2", t), ("r3", "c3", t), ("r4", "c4", t), ("r5", "c5", t), ("r6", "unknown", t)]
    feats = [
        ("c1", t, None, 1),  # at the request time: used
        ("c1", t + dt.timedelta(microseconds=1), None, 99),  # later: never used
        ("c2", t - ttl, None, 2),  # exactly at the time-to-live edge: used
        ("c3", t - ttl - dt.timedelta(microseconds=1), None, 3),  # just past it: not used
        ("c4", t - dt.timedelta(hours=1), T0, 4),
        ("c4", t - dt.timedelta(hours=1), T0 + dt.timedelta(seconds=1), 5),  # tie on event time: newer creation wins
        ("c5", t - dt.timedelta(hours=2), None, 6),
        ("c5", t - dt.timedelta(hours=1), None, None),  # newest row has a null: kept as null
    ]
    e = spark.createDataFrame(entities, "request_id string, customer_id string, request_timestamp timestamp")
    f = spark.createDataFrame(feats, "customer_id string, event_timestamp timestamp, created_at timestamp, v int")
    got = {r["request_id"]: r["v"] for r in point_in_time_join(e, "customer_id", "request_timestamp", [("f", f, ["v"])], ttl).collect()}
    assert got == {"r1": 1, "r2": 2, "r3": None, "r4": 5, "r5": None, "r6": None}


@pytest.mark.parametrize("partitions", [1, 4, 32])
def test_point_in_time_matches_brute_force(spark, partitions):
    rng = random.Random(7)
    ttl = dt.timedelta(days=3)
    keys = ["hot"] * 6 + ["a", "b", "c"]
    feats = [(rng.choice(keys), T0 + dt.timedelta(hours=rng.randint(0, 24 * 30)), None if rng.random() < 0.3 else T0 + dt.timedelta(seconds=rng.randint(0, 99)), i) for i in range(400)]
    entities = [(f"r{i}", rng.choice(keys + ["zzz"]), T0 + dt.timedelta(hours=rng.randint(0, 24 * 32))) for i in range(300)]
    e = spark.createDataFrame(entities, "request_id string, customer_id string, request_timestamp timestamp")
    f = spark.createDataFrame(feats, "customer_id string, event_timestamp timestamp, created_at timestamp, v int")
    joined = point_in_time_join(e, "customer_id", "request_timestamp", [("f", f, ["v"])], ttl, partitions=partitions)
    got = {r["request_id"]: r["v"] for r in joined.collect()}
    want = _pit_brute(entities, feats, ttl)
    # Rows tying on both times may be resolved either way; the data above has none
    # that matter when both the winner's value and times are compared.
    assert got == want


def test_count_earlier_and_previous(spark):
    rng = random.Random(3)
    rows = [(rng.choice(["hot", "hot", "hot", "x", "y"]), T0 + dt.timedelta(minutes=rng.randint(0, 60 * 24 * 20)), f"id{i:04d}") for i in range(500)]
    df = spark.createDataFrame(rows, "k string, ts timestamp, id string")
    earlier = {r["id"]: r["n"] for r in count_earlier(df, "k", "ts", "id", out="n").collect()}
    some = count_earlier(df, "k", "ts", "id", out="n", asked=F.col("k") == "x").collect()
    assert {r["id"]: r["n"] for r in some} == {i: earlier[i] for k, _, i in rows if k == "x"}
    prev = {r["id"]: r["p"] for r in previous_in_order(df, "k", "ts", "id", out_ts="p").collect()}
    for k, ts, i in rows:
        assert earlier[i] == sum(1 for k2, t2, _ in rows if k2 == k and t2 < ts)
        before = [(t2, i2) for k2, t2, i2 in rows if k2 == k and (t2, i2) < (ts, i)]
        want = max(before)[0] if before else None
        got = prev[i]
        assert (got is None and want is None) or got.replace(tzinfo=None) == want.replace(tzinfo=None)


def test_order_statistics_exact_for_large_and_small_groups(spark):
    n_big = 60_000
    big = spark.range(n_big).select(F.lit("big").alias("g"), (F.hash("id") % 100000 / 7.0).alias("v"))
    small = spark.createDataFrame([("small", float(x)) for x in [5, 1, 3, 3, 9]], "g string, v double")
    one = spark.createDataFrame([("one", 42.0)], "g string, v double")
    df = big.unionByName(small).unionByName(one)
    targets = [floor_percentile("p50", 50), floor_percentile("p90", 90), floor_percentile("p99", 99), lower_middle("lo"), upper_middle("hi")]
    got = {r["g"]: r for r in order_statistics(df, ["g"], "v", targets).collect()}
    for g in ("big", "small", "one"):
        vals = sorted(r[0] for r in df.where(F.col("g") == g).select("v").collect())
        n = len(vals)
        for name, p in (("p50", 50), ("p90", 90), ("p99", 99)):
            assert got[g][name] == vals[min(p * n // 100, n - 1)]
        assert got[g]["lo"] == vals[(n - 1) // 2] and got[g]["hi"] == vals[n // 2]
    assert got["small"]["p50"] == 3.0 and got["one"]["p99"] == 42.0


def test_order_statistics_with_a_dominant_value_and_null_keys(spark):
    rows = [("a", None, 7.0)] * 500 + [("a", None, float(x)) for x in range(-250, 250)] + [(None, None, 1.0), (None, None, 2.0), ("b", "c", None)]
    df = spark.createDataFrame(rows, "g string, h string, v double").repartition(5)
    targets = [floor_percentile(f"p{p}", p) for p in range(0, 101, 5)]
    got = {(r["g"], r["h"]): r for r in order_statistics(df, ["g", "h"], "v", targets).collect()}
    assert set(got) == {("a", None), (None, None)}
    for key, row in got.items():
        vals = sorted(v for g, h, v in rows if (g, h) == key)
        assert row["_n"] == len(vals)
        assert [row[f"p{p}"] for p in range(0, 101, 5)] == [vals[min(p * len(vals) // 100, len(vals) - 1)] for p in range(0, 101, 5)]


def test_decode_rules(spark):
    # Made-up topic messages, valid and deliberately broken.
    good = {"transaction_id": "T1", "customer_id": "C1", "amount": 12.5, "transaction_type": "Purchase",
            "merchant_category": "grocery", "event_timestamp": "2026-06-30T12:00:00.123Z"}
    cases = {
        "valid": json.dumps(good),
        "valid_plain_time": json.dumps({**good, "event_timestamp": "2026-06-30 12:00:00"}),
        "valid_extra": json.dumps({**good, "note": "x" * 500}),
        "truncated": json.dumps(good)[:-5],
        "amount_text": json.dumps({**good, "amount": "12.5"}),
        "missing": json.dumps({k: v for k, v in good.items() if k != "customer_id"}),
        "null_field": json.dumps({**good, "merchant_category": None}),
        "bad_time": json.dumps({**good, "event_timestamp": "not a time"}),
        "impossible_date": json.dumps({**good, "event_timestamp": "2026-02-30 00:00:00"}),
        "numeric_id": json.dumps({**good, "customer_id": 17}),
        "array": "[1, 2]",
    }
    rows = [(i, 0, "k", v, T0) for i, v in enumerate(cases.values())]
    df = spark.createDataFrame(rows, "msg_offset bigint, msg_partition int, msg_key string, msg_value string, msg_timestamp timestamp")
    got = dict(zip(cases, [r["_valid"] for r in decode(df, TRANSACTION_PAYLOAD).orderBy("msg_offset").collect()]))
    assert got == {k: k.startswith("valid") for k in cases}


def test_key_builders(spark):
    from riskloom.functions.keys import customer_key, customer_number, days_before, policy_key, strict_date

    df = spark.createDataFrame([(139, 0, "2026-07-01", "CUST00000139"), (7, 12, "2026-03-01", "cust00000007")], "n int, s int, d string, k string")
    got = df.select(
        customer_key(F.col("n")), policy_key(F.col("n"), F.col("s")), days_before(F.to_date("d"), F.lit(1)),
        customer_number(F.col("k")), strict_date(F.lit("2026-02-30")),
    ).collect()
    assert [tuple(r) for r in got] == [
        ("CUST00000139", "POL0000013900", "2026-06-30", 139, None),
        ("CUST00000007", "POL0000000712", "2026-02-28", None, None),
    ]


def test_running_totals_use_more_partitions_for_more_rows(spark, monkeypatch):
    from riskloom.operators import prefix

    seen = []
    monkeypatch.setattr(prefix, "PART_ROWS", 10)
    monkeypatch.setattr(prefix, "_totals", lambda *args: seen.append(args[-1]) or args[0])
    for n in (1000, 2000):
        df = spark.range(n).select("id", F.lit("a").alias("k"), F.timestamp_micros("id").alias("ts"))
        prefix.running_totals(df, "id", "k", "ts", {"before": -1})
        prefix.as_of_totals(df, df, "id", "k", "ts", "ts", {"before": -1})
    assert seen == [200, 200, 400, 400]


def test_running_totals_match_brute_force_across_partitions(spark):
    from decimal import Decimal

    from riskloom.operators.prefix import running_totals

    rng = random.Random(11)
    rows = []
    for i in range(300):
        k = "hot" if rng.random() < 0.7 else rng.choice(["a", "b"])
        t = T0 + dt.timedelta(minutes=rng.choice([0, 0, 5]) + 10 * rng.randint(0, 400))  # many tied times
        amount = None if rng.random() < 0.15 else Decimal(rng.randint(-5000, 50000)) / 100
        rows.append((f"id{i:04d}", k, t, amount))
    df = spark.createDataFrame(rows, "id string, k string, ts timestamp, amount decimal(15,2)")
    day = 24 * 3600 * 1_000_000
    got = {
        r["id"]: r
        for r in running_totals(df, "id", "k", "ts", {"day": -day, "before": -1}, sums=("amount",), previous=True, partitions=16).collect()
    }
    for i, k, t, _ in rows:
        mine = [(t2, i2, a2) for i2, k2, t2, a2 in rows if k2 == k]
        upto = [a for t2, _, a in mine if t2 <= t]
        upto_day = [a for t2, _, a in mine if t2 <= t - dt.timedelta(days=1)]
        r = got[i]
        assert r["n_at"] == len(upto) and r["n_day"] == len(upto_day)
        assert r["n_before"] == sum(1 for t2, _, _ in mine if t2 < t)
        vals = [a for a in upto if a is not None]
        assert r["cnt_at_amount"] == len(vals) and r["sum_at_amount"] == (sum(vals) if vals else None)
        before = [(t2, i2) for t2, i2, _ in mine if (t2, i2) < (t, i)]
        want = max(before)[0] if before else None
        assert (r["prev_ts"] is None and want is None) or r["prev_ts"].replace(tzinfo=None) == want.replace(tzinfo=None)
