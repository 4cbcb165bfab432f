"""Calls that run at the same time, against SQL over the tables and by hand on small rows."""

from __future__ import annotations

import datetime as dt

import pytest

from callstar.plans import history, history_sql, overlaps, overlaps_sql
from tests.compare import assert_same

SCHEMA = "call_id string, phone_number string, phone_valid boolean, tower_id string, call_timestamp timestamp_ntz, call_duration_seconds double"


def _at(day, clock):
    return dt.datetime.fromisoformat(f"2024-03-{day:02d} {clock}")


def _calls(spark, rows):
    return spark.createDataFrame([(i, p, True, t, at, s) for i, p, t, at, s in rows], SCHEMA)


@pytest.mark.parametrize("job, sql", [
    (overlaps.tower_peak_load_job, overlaps_sql.TOWER_PEAK_LOAD_SQL),
    (overlaps.simultaneous_number_use_job, overlaps_sql.SIMULTANEOUS_NUMBER_USE_SQL),
    (history.tier_history_job, history_sql.TIER_HISTORY_SQL),
])
def test_jobs_match_sql(spark, sf001, odd_dir, job, sql):
    for tables in (sf001, odd_dir):
        assert_same(job(spark, tables), tables, sql)


def test_peaks_at_midnight_and_at_touching_ends(spark):
    calls = _calls(spark, [
        ("a", "1", "T1", _at(1, "23:59:00"), 120.0), ("b", "1", "T1", _at(1, "23:59:30"), 3 * 86400.0),  # b runs over two whole days
        ("c", "1", "T1", _at(2, "10:00:00"), 60.0), ("d", "1", "T1", _at(2, "10:01:00"), 0.5), ("d", "1", "T1", _at(2, "10:01:00"), 0.5),
        ("e", "1", "T2", _at(5, "12:00:00"), 43200.0),  # ends at midnight and leaves the next day alone
        (None, "1", "T3", _at(5, "12:00:00"), 1.0), (None, "1", "T3", _at(5, "12:00:00"), 1.0),
        ("f", "1", None, _at(5, "12:00:00"), 1.0), ("g", "1", "INVALID_1", _at(5, "12:00:00"), 1.0), ("h", "1", "T4", _at(5, "12:00:00"), 0.0),
    ])
    got = {(r["tower_id"], r["call_date"].day): (r["peak_calls"], r["peak_start"]) for r in overlaps.tower_peak_load(calls).collect()}
    assert got == {
        ("T1", 1): (2, _at(1, "23:59:30")), ("T1", 2): (2, _at(2, "00:00:00")), ("T1", 3): (1, _at(3, "00:00:00")),
        ("T1", 4): (1, _at(4, "00:00:00")), ("T2", 5): (1, _at(5, "12:00:00")), ("T3", 5): (2, _at(5, "12:00:00")),
    }


def test_number_at_two_towers(spark):
    calls = _calls(spark, [
        ("a", "1", "T1", _at(1, "10:00:00"), 60.0), ("b", "1", "T2", _at(1, "10:01:00"), 60.0),  # touch
        ("c", "2", "T1", _at(1, "10:00:00"), 60.0), ("d", "2", "T2", _at(1, "10:00:00"), 5.0),  # begin together: both clash
        ("e", "3", "T1", _at(1, "23:59:00"), 120.0), ("f", "3", "T2", _at(2, "00:00:30"), 1.0), ("g", "3", " t1 ", _at(2, "00:00:40"), 1.0),
        ("h", "4", "T1", _at(1, "10:00:00"), 60.0), ("i", "4", "t1", _at(1, "10:00:30"), 5.0), ("j", "4", None, _at(1, "10:00:30"), 5.0),
    ])
    got = {tuple(r) for r in overlaps.simultaneous_number_use(calls).collect()}
    ten, after = _at(1, "10:00:00"), _at(2, "00:00:30")
    assert got == {("2", 2, ten, ten), ("3", 1, after, after)}


def test_no_step_pairs_calls(spark):
    calls = _calls(spark, [(str(i), "1", f"T{i % 2}", _at(1, "10:00:00"), 60.0) for i in range(500)])
    out = overlaps.simultaneous_number_use(calls)
    assert out.first()["clashing_calls"] == 500
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan


def test_tier_periods_join_up(spark):
    schema = "customer_id string, call_timestamp timestamp_ntz, revenue_naira double"
    rows = [("A", _at(1, "10:00:00"), None), ("A", _at(2, "10:00:00"), 900.0), ("A", _at(2, "11:00:00"), 900.0), ("A", _at(4, "10:00:00"), 100.0),
            ("A", _at(9, "10:00:00"), 5000.0), ("B", _at(3, "10:00:00"), None), (None, _at(3, "10:00:00"), 1.0)]
    got = [tuple(r) for r in history.tier_history(spark.createDataFrame(rows, schema)).orderBy("customer_id", "effective_date").collect()]
    day, end = lambda n: dt.date(2024, 3, n), dt.date(9999, 12, 31)
    assert got == [
        ("A", "Basic", day(1), day(1), False, 1, None), ("A", "Premium", day(2), day(3), False, 3, 1800.0),
        ("A", "Standard", day(4), day(8), False, 4, 1900.0), ("A", "Premium", day(9), end, True, 5, 6900.0),
        ("B", "Basic", day(3), end, True, 1, None),
    ]
