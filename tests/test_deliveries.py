"""Line outcomes, restated months and silent towers, against SQL over the tables and by hand on small rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from callstar.plans import silence, silence_sql, warehouse
from callstar.schema import LANDED_COLUMNS, RAW_NAMES
from tests.compare import assert_same


@pytest.mark.parametrize("job, sql", [
    (silence.silent_towers_job, silence_sql.SILENT_TOWERS_SQL),
])
def test_jobs_match_sql(spark, sf0001, odd_dir, job, sql):
    for tables in (sf0001, odd_dir):
        assert_same(job(spark, tables), tables, sql)


def _file(name, arrived, *calls):
    """A made-up delivered file: a header and one line per (call_id, time, revenue)."""
    rows = [(name, 1, ",".join(RAW_NAMES), arrived)]
    for n, (call_id, at, revenue) in enumerate(calls, 2):
        given = {"call_id": call_id, "customer_id": "CU1", "phone_number": "08031234567", "call_timestamp": at, "revenue_naira": revenue}
        rows.append((name, n, ",".join(given.get(c, "") for c in RAW_NAMES), arrived))
    return rows


def test_longest_silence(spark):
    def call(tower, month, day):
        return (tower, dt.datetime(2024, month, day, 12), "CU1")

    calls = spark.createDataFrame(
        [call("T1", 3, 1), call("T1", 3, 1), call("T1", 3, 4), call("T1", 3, 7), call("T1", 3, 10)]  # three equal gaps
        + [call("T2", 3, 2), call(None, 3, 3), call("INVALID_7", 3, 10), call("T3", 3, 10)],
        "tower_id string, call_timestamp timestamp_ntz, customer_id string")
    others = [F.lit(None).cast(t).alias(n) for n, t in LANDED_COLUMNS if n not in calls.columns]
    got = sorted(tuple(r) for r in silence.silent_towers(warehouse.build_star(calls.select("*", *others))).collect())
    assert got == [
        ("T1", 5, 2, dt.date(2024, 3, 2), 1.0, 0),
        ("T2", 1, 8, dt.date(2024, 3, 3), 8 / 9, 8),
        ("T3", 1, 0, None, 0.0, 0),
    ]
