"""Long fields, late corrections, failed audits and interrupted logs."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from callstar.plans import daily_load, etl, reports, warehouse
from callstar.schema import RAW_NAMES
from callstar.streaming import hourly, ingest

LINE_SCHEMA = "line_id long, file_name string, line_no int, line string, arrived_at timestamp_ntz"


def _delivery(spark, name, day, call_time):
    """A made-up delivered file with one call."""
    values = {"call_id": "c1", "customer_id": "CU1", "tower_id": "TWR1", "call_timestamp": call_time, "revenue_naira": "5.0"}
    at = dt.datetime(2024, 5, day)
    rows = [(2 * day, name, 1, ",".join(RAW_NAMES), at), (2 * day + 1, name, 2, ",".join(values.get(n, "") for n in RAW_NAMES), at)]
    return spark.createDataFrame(rows, LINE_SCHEMA)


def test_correction_without_a_time_removes_the_old_hour(spark, tmp_out):
    source, folders = os.path.join(tmp_out, "landing"), ingest.StreamFolders(os.path.join(tmp_out, "state"))
    counts = []
    for day, call_time in ((1, "2024-05-01 10:15:00"), (2, "unreadable")):
        _delivery(spark, f"cdr_sw001_2024050{day}.csv", day, call_time).coalesce(1).write.mode("append").parquet(source)
        ingest.start_ingest(spark, source, folders).awaitTermination()
        hourly.start_hourly(spark, folders).awaitTermination()
        counts.append(hourly.hourly_table(spark, folders).count())
    assert counts == [1, 0]


def test_stream_reads_a_table_stored_as_a_folder(spark, sf0001, tmp_out):
    lines = spark.read.parquet(f"{sf0001}/cdr_feed_lines.parquet")
    lines.repartition(3).write.parquet(f"{tmp_out}/cdr_feed_lines.parquet")
    one, many = ingest.feed_stream_ingest_job(spark, sf0001), ingest.feed_stream_ingest_job(spark, tmp_out)
    assert one.count() > 0 and one.exceptAll(many).isEmpty() and many.exceptAll(one).isEmpty()


def test_failed_audit_leaves_published_tables(spark, sf0001, tmp_out):
    calls = etl.described_calls(spark, sf0001)
    warehouse.publish_star(spark, warehouse.build_star(calls), tmp_out)
    before = spark.table("dim.customer").count()

    def refuse(stored):
        assert stored.customer.count() < before
        raise RuntimeError("planted violation")

    with pytest.raises(RuntimeError, match="planted"):
        warehouse.publish_star(spark, warehouse.build_star(calls.limit(20)), tmp_out, refuse)
    assert spark.table("dim.customer").count() == before


def test_unreadable_log_is_not_an_empty_log(spark, tmp_out):
    folders = daily_load.LoadFolders(tmp_out)
    assert daily_load.load_log(spark, folders).isEmpty()
    with pytest.raises(Exception, match="nostore"):
        daily_load.load_log(spark, daily_load.LoadFolders("nostore://bucket/x"))


def test_rows_count_only_when_their_own_file_is_logged(spark, tmp_out):
    folders = daily_load.LoadFolders(tmp_out)
    raw = spark.createDataFrame([("a.csv", 2), ("b.csv", 2)], "file_name string, line_no int")
    raw.write.parquet(f"{folders.raw}/load_id=1")
    log = spark.createDataFrame([("a.csv", "loaded")], "file_name string, status string")
    log.write.parquet(f"{folders.log}/load_id=1")
    assert [r["file_name"] for r in daily_load.raw_table(spark, folders).collect()] == ["a.csv"]


def test_reports_without_the_value_flag_skip_the_quantile(spark, sf0001, monkeypatch):
    monkeypatch.setattr(etl, "revenue_threshold", lambda rows: pytest.fail("revenue quantile computed"))
    assert reports.roaming_share_job(spark, sf0001).count() > 0
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == 0
