"""Delivered-CSV parsing and delivery reports against their SQL statements."""

from __future__ import annotations

import pytest

from callstar.plans import feed as feed_jobs
from callstar.plans import feed_sql
from tests.compare import assert_same

CASES = [
    (feed_jobs.csv_scan_job, feed_sql.CSV_SCAN_SQL),
    (feed_jobs.csv_quarantine_job, feed_sql.CSV_QUARANTINE_SQL),
    (feed_jobs.feed_input_check_job, feed_sql.FEED_INPUT_CHECK_SQL),
    (feed_jobs.late_arrivals_job, feed_sql.LATE_ARRIVALS_SQL),
    (feed_jobs.resent_records_job, feed_sql.RESENT_RECORDS_SQL),
    (feed_jobs.feed_call_id_conflicts_job, feed_sql.FEED_CALL_ID_CONFLICTS_SQL),
]


@pytest.mark.parametrize("job, sql", CASES)
def test_feed_jobs(spark, sf001, odd_dir, job, sql):
    for d in (sf001, odd_dir):
        assert_same(job(spark, d), d, sql)


HEADER = ("call_id,customer_id,phone_number,tower_id,call_type,call_duration_seconds,data_usage_mb,"
          "signal_strength_dbm,call_timestamp,call_success,revenue_naira,network_type,roaming")


def _lines(spark, rows):
    # Made-up delivery lines for the test, not real switch output.
    data = [(i + 1, f, n, line, None) for i, (f, n, line) in enumerate(rows)]
    return spark.createDataFrame(data, "line_id long, file_name string, line_no int, line string, arrived_at timestamp_ntz")
