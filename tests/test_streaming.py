"""Streaming ingest: batch grouping, restarts and split files do not change the result."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from callstar.streaming import ingest


def _same(a, b):
    assert a.exceptAll(b.select(a.columns)).count() == 0
    assert b.select(a.columns).exceptAll(a).count() == 0


def _deliveries(lines, parts):
    """Split the lines into groups of whole delivered files."""
    files = [r[0] for r in lines.select("file_name").distinct().orderBy("file_name").collect()]
    return [lines.where(F.col("file_name").isin(files[i::parts])) for i in range(parts)]


def test_correction_without_time_leaves_its_hour(spark, tmp_out):
    from callstar.streaming import hourly

    # Made-up records: call b is corrected to another hour, call a to a time that cannot be read.
    folders = ingest.StreamFolders(tmp_out)
    batches = [
        [("a", 1, "2024-04-01 10:05:00", 5.0), ("b", 1, "2024-04-01 10:59:59", None), ("c", 3, "2024-04-01 11:00:00", 1.0)],
        [("a", 2, "soon", 5.0), ("b", 2, "2024-04-01 11:00:00", 2.0), ("c", 2, "2024-04-01 10:00:00", 9.0)],
    ]
    for batch_id, rows in enumerate(batches):
        records = spark.createDataFrame(rows, "call_id string, line_no int, call_timestamp string, revenue_naira double")
        records = records.selectExpr("*", "'t' AS tower_id", "'f' AS file_name", "TIMESTAMP_NTZ'2024-04-02 00:00:00' AS arrived_at")
        for _ in range(2):  # a replay changes nothing
            hourly.count_batch(records, batch_id, folders)
    got = [(r["window_start"].hour, r["calls"], r["revenue"]) for r in hourly.hourly_table(spark, folders).collect()]
    assert got == [(11, 2, 3.0)]


def test_hourly_state_is_merged_as_batches_pile_up(spark, tmp_out, monkeypatch):
    from callstar.streaming import hourly

    assert max(len(hourly.version_folders(n)) for n in range(5000)) <= 7 * 5
    monkeypatch.setattr(hourly, "MERGED_BATCHES", 2)
    folders = ingest.StreamFolders(tmp_out)
    # Made-up records: call "moving" is corrected to a later hour in every batch, each batch adds a call of its own.
    for batch_id in range(6):
        rows = [("moving", f"2024-04-01 {10 + batch_id}:00:00", 1.0), (f"own{batch_id}", "2024-04-01 09:00:00", 2.0)]
        records = spark.createDataFrame(rows, "call_id string, call_timestamp string, revenue_naira double").selectExpr(
            "*", "'t' AS tower_id", "'f' AS file_name", f"{batch_id} AS line_no", "TIMESTAMP_NTZ'2024-04-02 00:00:00' AS arrived_at")
        for _ in range(2 if batch_id in (3, 4) else 1):  # replays of a batch that merges and of the one after it
            hourly.count_batch(records, batch_id, folders)
    got = sorted((r["window_start"].hour, r["calls"], r["revenue"]) for r in hourly.hourly_table(spark, folders).collect())
    assert got == [(9, 6, 12.0), (15, 1, 1.0)]
    assert hourly.version_folders(6) == ["from_0_batches_4", "from_4_batches_2"]
    kept = spark.read.parquet(*[f"{tmp_out}/hourly_versions/{name}" for name in hourly.version_folders(6)])
    assert kept.where("call_id = 'moving'").count() == 2


def test_lines_are_parsed_where_they_are_read(spark, sf0001, tmp_out, monkeypatch):
    lines = spark.read.parquet(f"{sf0001}/cdr_feed_lines.parquet")
    folders, written, write = ingest.StreamFolders(tmp_out), {}, ingest._write
    monkeypatch.setattr(ingest, "_write", lambda df, path, batch_id: written.update({path: df}) or write(df, path, batch_id))
    ingest.process_batch(lines, 0, folders)
    for path in (folders.records, folders.quarantine):
        assert "hashpartitioning" not in written[path]._jdf.queryExecution().executedPlan().toString()
