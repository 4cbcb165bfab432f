"""Edge cases of each rule, on small rows built here (all values are made up for the test)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from callstar.functions import (
    BATCH_SIGNAL_BANDS,
    NOTEBOOK_SIGNAL_BANDS,
    duration_minutes,
    normalize_phone,
    parse_call_time,
    phone_is_valid,
    signal_band,
    signal_is_valid,
    title_case,
    to_flag,
)
from callstar.plans import etl, reports, warehouse
from callstar.schema import RAW_COLUMNS, ddl

RAW_DDL = ddl(RAW_COLUMNS)


def _one_col(spark, values, typ):
    return spark.createDataFrame([(v,) for v in values], f"c {typ}")


def test_phones(spark):
    cases = [
        ("+2348031234567", "08031234567", True), ("234-803-123-4567", "08031234567", True),
        ("08031234567", "08031234567", True), ("8031234567", "8031234567", False),
        ("+23408031234567", "008031234567", False), ("23412345678", "012345678", False),
        ("12345678901", "12345678901", True), ("abc", "", False), (None, None, False),
    ]
    df = _one_col(spark, [c[0] for c in cases], "string").select(
        "c", normalize_phone(F.col("c")).alias("n")).select("c", "n", phone_is_valid(F.col("n")).alias("v"))
    got = {r["c"]: (r["n"], r["v"]) for r in df.collect()}
    assert got == {c[0]: (c[1], c[2]) for c in cases}


def test_signal_bands(spark):
    cases = [
        (-121.0, False, "Poor", "Poor"), (-120.0, True, "Poor", "Poor"), (-110.0, True, "Fair", "Poor"),
        (-100.0, True, "Fair", "Fair"), (-90.0, True, "Good", "Fair"), (-70.0, True, "Excellent", "Good"),
        (-40.0, True, "Excellent", "Excellent"), (-30.0, True, "Excellent", "Excellent"),
        (-29.0, False, "Excellent", "Excellent"), (None, None, "Unknown", "Unknown"),
    ]
    c = F.col("c")
    df = _one_col(spark, [x[0] for x in cases], "double").select(
        "c", signal_is_valid(c).alias("v"), signal_band(c, BATCH_SIGNAL_BANDS).alias("b"),
        signal_band(c, NOTEBOOK_SIGNAL_BANDS).alias("n"))
    got = {r["c"]: (r["v"], r["b"], r["n"]) for r in df.collect()}
    assert got == {x[0]: x[1:] for x in cases}


def test_flags_title_minutes(spark):
    flags = {"Yes": True, "TRUE": True, "1": True, "y": True, "No": False, "false": False, "0": False,
             "N": False, " yes": None, "t": None, "1.0": None, "maybe": None}
    got = {r["c"]: r["f"] for r in _one_col(spark, list(flags), "string").select(
        "c", to_flag(F.col("c")).alias("f")).collect()}
    assert got == flags
    titles = {"SMS": "Sms", "video-call": "Video-Call", "3g call": "3G Call", "": ""}
    got = {r["c"]: r["t"] for r in _one_col(spark, list(titles), "string").select(
        "c", title_case(F.col("c")).alias("t")).collect()}
    assert got == titles
    minutes = {125.0: 2.08, 7.5: 0.12, 60.9: 1.01, -30.0: -0.5}
    got = {r["c"]: r["m"] for r in _one_col(spark, list(minutes), "double").select(
        "c", duration_minutes(F.col("c")).alias("m")).collect()}
    assert got == minutes


def test_call_time_parse(spark):
    cases = {"2024-04-30 00:00:00": dt.datetime(2024, 4, 30), "2024-02-30 10:00:00": None,
             "2024-04-01T10:00:00": None, "01/04/2024 10:00": None, " 2024-04-01 10:00:00": None,
             "2024-04-01 10:00:00 ": None, "": None}
    got = {r["c"]: r["t"] for r in _one_col(spark, list(cases), "string").select(
        "c", parse_call_time(F.col("c")).alias("t")).collect()}
    assert got == cases


def _raw(spark, rows):
    base = {n: None for n, _ in RAW_COLUMNS}
    full = [tuple({**base, **r}[n] for n, _ in RAW_COLUMNS) for r in rows]
    return spark.createDataFrame(full, RAW_DDL)


def _row(i, **kw):
    r = {"call_id": f"id{i}", "customer_id": "CU1", "phone_number": "08031234567",
         "call_timestamp": "2024-04-01 10:00:00", "call_duration_seconds": 10.0}
    r.update(kw)
    return r


def test_median_taken_before_dedup(spark):
    rows = [_row(1, signal_strength_dbm=-60.0)] * 3 + [_row(2, signal_strength_dbm=-100.0), _row(3)]
    out = {r["call_id"]: r["signal_strength_dbm"] for r in etl.clean(_raw(spark, rows)).collect()}
    assert out["id3"] == -60.0


def test_median_after_key_drop(spark):
    rows = [_row(1, signal_strength_dbm=-75.0), _row(2, signal_strength_dbm=-76.0), _row(3),
            _row(4, signal_strength_dbm=-120.0, customer_id=None)]
    out = {r["call_id"]: r["signal_strength_dbm"] for r in etl.clean(_raw(spark, rows)).collect()}
    assert out["id3"] == -75.5


def test_dedup_after_fill_before_casing(spark):
    rows = [_row(1, call_duration_seconds=None), _row(1, call_duration_seconds=0.0),
            _row(2, call_type="voice"), _row(2, call_type="VOICE")]
    out = etl.clean(_raw(spark, rows))
    assert out.where(F.col("call_id") == "id1").count() == 1
    assert [r["call_type"] for r in out.where(F.col("call_id") == "id2").collect()] == ["Voice", "Voice"]


def test_high_value_threshold(spark):
    rows = [_row(i, revenue_naira=v) for i, v in enumerate([1.0, 2.0, 3.0, 10.0, None])]
    out = {r["revenue_naira"]: r["high_value_customer"] for r in etl.enriched(_raw(spark, rows)).collect()}
    assert out == {1.0: False, 2.0: False, 3.0: False, 10.0: True, None: False}


def test_tiers_and_tower_keys(spark):
    rows = ([_row(1, customer_id="A", revenue_naira=800.01)] + [_row(2, customer_id="B", revenue_naira=800.0)]
            + [_row(3, customer_id="C", revenue_naira=300.0)] + [_row(4, customer_id="D")]
            + [_row(5, tower_id=None), _row(6, tower_id="INVALID_7"), _row(7, tower_id="TWR1")])
    calls = etl.enriched(_raw(spark, rows))
    star = warehouse.build_star(calls)
    tiers = {r["customer_id"]: r["customer_type"] for r in star.customer.collect()}
    assert tiers["A"] == "Premium" and tiers["B"] == "Standard" and tiers["C"] == "Basic" and tiers["D"] == "Basic"
    towers = {r["tower_id"]: r["tower_sk"] for r in star.tower.collect()}
    fact = {r["call_id"]: r["tower_sk"] for r in star.fact.collect()}
    assert fact["id5"] == towers["UNKNOWN"] and fact["id6"] is None and fact["id7"] == towers["TWR1"]


def test_time_dimension(spark):
    t = {r["hour_24"]: r for r in warehouse.dim_time(spark).collect()}
    assert len(t) == 24
    assert [(t[h]["hour_12"], t[h]["am_pm"]) for h in (0, 12, 13)] == [(12, "AM"), (12, "PM"), (1, "PM")]
    assert [t[h]["time_period"] for h in (5, 6, 12, 18, 22)] == ["Night", "Morning", "Afternoon", "Evening", "Night"]
    assert [t[h]["is_business_hours"] for h in (7, 8, 17, 18)] == [False, True, True, False]
    assert t[9]["time_value"] == "09:00:00"


def test_date_dimension(spark):
    d = {r["full_date"]: r for r in warehouse.dim_date(spark).collect()}
    assert len(d) == 366
    a, b = d[dt.date(2024, 12, 29)], d[dt.date(2024, 12, 30)]
    assert (a["day_of_week"], a["week_of_year"], a["is_weekend"]) == (0, 52, True)
    assert (b["day_of_week"], b["week_of_year"], b["year_num"], b["is_weekend"]) == (1, 1, 2024, False)
    assert a["date_sk"] == 20241229 and a["day_name"] == "Sunday" and a["month_name"] == "December"


def test_outside_calendar_counts_in_dimension_only(spark):
    rows = [_row(1, call_timestamp="2025-01-01 10:00:00", revenue_naira=5.0), _row(2, revenue_naira=1.0)]
    star = warehouse.build_star(etl.enriched(_raw(spark, rows)))
    assert star.customer.first()["total_calls"] == 2
    assert [r["call_id"] for r in star.fact.collect()] == ["id2"]


def test_customer_calls_bounds(spark):
    rows = [_row(1, call_timestamp="2024-04-30 00:00:00"), _row(2, call_timestamp="2024-04-30 00:00:01"),
            _row(3, call_timestamp="2024-04-01 00:00:00"), _row(4, call_timestamp="2024-03-31 23:59:59")]
    got = reports.calls_of_customer(etl.enriched(_raw(spark, rows)), "CU1").select("call_id").collect()
    assert sorted(r[0] for r in got) == ["id1", "id3"]


def test_null_revenue_ranks_first(spark):
    rows = [_row(1, customer_id="A", revenue_naira=None), _row(2, customer_id="B", revenue_naira=50.0),
            _row(3, customer_id="C", revenue_naira=70.0)]
    top = reports.top_customers(warehouse.build_star(etl.enriched(_raw(spark, rows)))).collect()
    assert [(r["customer_id"], r["revenue"]) for r in top] == [("A", None), ("C", 70.0), ("B", 50.0)]


def test_empty_input(spark):
    calls = etl.enriched(_raw(spark, []))
    star = warehouse.build_star(calls)
    assert calls.count() == 0 and star.fact.count() == 0 and star.customer.count() == 0
    assert star.time.count() == 24 and star.date.count() == 366


@pytest.mark.parametrize("bad", ["not a date", "2024-02-30 00:00:00"])
def test_notebook_strict_parse(spark, bad):
    rows = [_row(1), _row(2, call_timestamp=bad), _row(3, call_timestamp=None)]
    with pytest.raises(ValueError):
        etl.notebook_enriched(_raw(spark, rows))
    out = etl.notebook_enriched(_raw(spark, rows), drop_bad_timestamps=True)
    assert sorted(r["call_id"] for r in out.collect()) == ["id1", "id3"]
