"""The stored star after a rebuild, after deliveries, and after the same deliveries again."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from callstar.plans import warehouse, warehouse_update, warehouse_update_sql
from callstar.session import scratch_path
from callstar.sources.tables import read_landed
from tests.compare import assert_same

TABLE = "landed_update_test"


def _day_folders(spark):
    rows = spark.table("fact.call_details").select("date_sk", F.input_file_name().alias("file")).distinct().collect()
    return {r["date_sk"]: r["file"].rsplit("/", 1)[0] for r in rows}


def test_members_match_sql(spark, sf0001, odd_dir):
    for tables in (sf0001, odd_dir):
        assert_same(warehouse_update.warehouse_daily_update(spark, tables, TABLE), tables, warehouse_update_sql.WAREHOUSE_MEMBERS_SQL)


def test_a_day_whose_last_call_moves_leaves_the_fact(spark, sf0001):
    start = read_landed(spark, sf0001)
    day = start.where("call_timestamp IS NOT NULL AND call_id IS NOT NULL").select(F.to_date("call_timestamp").alias("d")).first()["d"]
    current = start.where(F.to_date("call_timestamp") == F.lit(day)).limit(1)
    warehouse.publish_star(spark, warehouse.build_star(current), scratch_path(spark, "warehouse"))
    folders = _day_folders(spark)
    moved = warehouse.build_star(current.withColumn("call_timestamp", F.col("call_timestamp") + F.expr("interval 1 day"))).fact
    folder = scratch_path(spark, "moved-day")
    warehouse.write_fact_layout(moved, folder)
    both = [*folders, moved.first()["date_sk"]]
    warehouse.point_days(spark, "fact.call_details", folder, both)
    assert list(_day_folders(spark)) == both[1:]


def test_build_counts_its_eight_tables_also_after_a_rebuild(spark, sf0001, odd_dir):
    for tables in (odd_dir, sf0001):
        star = warehouse.star_from_tables(spark, tables)[1]
        want = {name: df.count() for name, df in star.tables().items()}
        got = {r["table_name"]: r["row_count"] for r in warehouse.warehouse_build(spark, tables).collect()}
        assert got == want and min(got.values()) > 0


def test_a_date_filter_reads_only_its_day_folders(spark, sf0001):
    rows = warehouse.fact_layout_pruning(spark, sf0001, 20240401, 20240430).collect()
    assert {r["in_range"] for r in rows} == {True, False}
    assert all(r["was_read"] == r["in_range"] for r in rows)
    assert all(20240401 <= r["date_sk"] <= 20240430 for r in rows if r["in_range"])
    assert sum(r["fact_rows"] for r in rows) == warehouse.call_fact(spark, sf0001).count()
