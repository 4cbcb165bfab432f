"""Incremental daily loads: exactly once per file, whatever the run times and stops."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from callstar.plans import daily_load


def test_only_finished_log_entries_are_brought_together(spark, sf0001, tmp_out, monkeypatch):
    lines = spark.read.parquet(f"{sf0001}/cdr_feed_lines.parquet")
    together = []
    frame = type(lines)
    monkeypatch.setattr(frame, "coalesce", lambda df, parts: together.append(parts) or df)
    folders = daily_load.LoadFolders(os.path.join(tmp_out, "load"))
    daily_load.run_load(lines, folders, lines.agg(F.max("arrived_at")).first()[0])
    assert together == []  # would run the counting of all lines in one task
    assert len([name for name in os.listdir(f"{folders.log}/load_id=1") if name.endswith(".parquet")]) == 1
