"""Approximate queries checked against exact brute-force answers and their error bounds."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from callstar.plans import approx, etl
from callstar.plans.warehouse import folded_tower


@pytest.fixture(scope="module")
def calls(spark, sf001):
    return etl.enriched_calls(spark, sf001)


def _rank_ok(values, v, q, m):
    """Rank within 1 % of m of q*m; below 50 values no integer rank may fit, so allow one rank."""
    le = sum(1 for x in values if x <= v)
    return abs(le - q * m) <= max(0.01 * m, 1) + 1e-9 and v in values


def test_threshold_rank(spark, sf001):
    validated = etl.validate(etl.read_raw_records(spark, sf001))
    row = approx.revenue_threshold_approx(validated).first()
    values = [r[0] for r in validated.where(F.col("revenue_naira").isNotNull()).select("revenue_naira").collect()]
    assert _rank_ok(values, row["threshold"], 0.8, len(values))
    assert row["high_value_calls"] == sum(1 for v in values if v > row["threshold"])


def test_percentiles_rank(calls):
    got = approx.revenue_percentiles_approx(calls).collect()
    exact = {}
    for r in calls.where(F.col("call_type").isNotNull() & F.col("revenue_naira").isNotNull()).select(
            "call_type", "revenue_naira").collect():
        exact.setdefault(r[0], []).append(r[1])
    assert {r["call_type"] for r in got} == set(exact)
    for r in got:
        vals = exact[r["call_type"]]
        assert r["revenue_rows"] == len(vals)
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert _rank_ok(vals, r[name], q, len(vals))


def _within(est, exact):
    return abs(est - exact) <= max(0.1 * exact, 1)


def test_distinct_phones(calls):
    got = approx.distinct_phones_approx(calls).join(
        calls.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
            F.count_distinct("phone_number").alias("exact")), "customer_id").collect()
    ok = sum(1 for r in got if _within(r["approx_phones"], r["exact"]))
    assert ok >= 0.95 * len(got)


def test_daily_active(calls):
    exact = calls.where(F.col("customer_id").isNotNull()).groupBy(F.to_date("call_timestamp").alias("call_date")).agg(
        F.count_distinct("customer_id").alias("exact"))
    got = approx.daily_active_customers_approx(calls).join(exact, "call_date").collect()
    assert len(got) == exact.count()
    assert sum(1 for r in got if _within(r["active_customers"], r["exact"])) >= 0.95 * len(got)


def test_heavy_hitters(calls):
    n = calls.count()
    exact = {r[0]: r[1] for r in calls.groupBy(folded_tower(F.col("tower_id"))).count().collect()}
    got = {r["tower_id"]: r["est_calls"] for r in approx.tower_heavy_hitters(calls).collect()}
    for t, c in exact.items():
        if c >= 0.01 * n:
            assert t in got
        if c < 0.009 * n:
            assert t not in got
    for t, est in got.items():
        assert abs(est - exact[t]) <= 0.001 * n
