"""Distributed paths of the quantile and numbering operators against direct answers."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from callstar.operators import quantiles
from callstar.operators.keys import number_rows
from callstar.operators.quantiles import exact_quantiles


def _linear(values, p):
    v = sorted(values)
    h = p * (len(v) - 1)
    lo = math.floor(h)
    hi = min(lo + 1, len(v) - 1)
    return v[lo] + (h - lo) * (v[hi] - v[lo])


def test_quantiles(spark):
    rnd = random.Random(3)
    # Made-up readings with heavy repeats, a hot value and nulls.
    vals = [float(rnd.randint(-130, -20)) for _ in range(3000)] + [-75.0] * 2000 + [0.5, -0.5]
    df = spark.createDataFrame([(v,) for v in vals] + [(None,)] * 7, "v double").repartition(5)
    got, n = exact_quantiles(df, "v", [0.0, 0.5, 0.8, 0.99, 1.0])
    assert n == len(vals)
    for g, p in zip(got, [0.0, 0.5, 0.8, 0.99, 1.0]):
        assert math.isclose(g, _linear(vals, p), rel_tol=1e-12, abs_tol=1e-12)


def test_quantiles_small_and_empty(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "v double")
    (t,), n = exact_quantiles(df, "v", [0.8])
    assert n == 4 and math.isclose(t, 5.8)
    (e,), n = exact_quantiles(df.where(F.col("v") > 100), "v", [0.5])
    assert e is None and n == 0


def test_quantiles_narrowed_in_many_rounds(spark, monkeypatch):
    # Few values may be read at the end, so that small tables need several rounds of cuts.
    monkeypatch.setattr(quantiles, "READ_VALUES", 3)
    rnd = random.Random(5)
    spread = [rnd.gauss(0, 1000) for _ in range(4000)]
    cases = {
        "distinct": spread,
        "one value holds a third": spread + [12.5] * 2000,
        "two values": [1.0] * 800 + [2.0] * 200,
        "equal": [7.0] * 50,
    }
    probs = [0.0, 0.5, 0.9999]
    for name, vals in cases.items():
        df = spark.createDataFrame([(v,) for v in vals], "v double").repartition(4)
        edge = [sum(v < 12.5 for v in vals) / (len(vals) - 1)] if 12.5 in vals else []
        got, n = exact_quantiles(df, "v", probs + edge)
        assert n == len(vals)
        for g, p in zip(got, probs + edge):
            assert math.isclose(g, _linear(vals, p), rel_tol=1e-9, abs_tol=1e-9), (name, p)


def test_numbering(spark):
    rows = [(f"k{i % 700:04d}", i % 3) for i in range(2100)] + [(None, 1)]
    df = spark.createDataFrame(rows, "k string, x int").repartition(6)
    out = number_rows(df, ["k", "x"], "sk")
    got = sorted((r["sk"], r["k"] or "", r["x"]) for r in out.collect())
    assert [g[0] for g in got] == list(range(1, len(rows) + 1))
    keys = [(g[1], g[2]) for g in got]
    assert keys == sorted(keys)


def test_keeping_numbers_computes_the_rows_once(spark):
    from callstar.operators.keys import keep_numbers

    seen = spark.sparkContext.accumulator(0)

    def counted(name):
        seen.add(1)
        return name

    rows = spark.range(4).select(F.udf(counted, "string").asNondeterministic()(F.col("id").cast("string")).alias("name"))
    numbered = spark.createDataFrame([("2", 1)], "name string, sk long")
    got = {r["name"]: r["sk"] for r in keep_numbers(rows, numbered, ["name"], "sk").collect()}
    assert got == {"2": 1, "0": 2, "1": 3, "3": 4}
    assert seen.value == 4
