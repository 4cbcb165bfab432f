"""Physical plan shapes that matter at scale."""

from __future__ import annotations

import contextlib
import io

from pyspark.sql import functions as F

from callstar.operators.keys import number_rows
from callstar.plans import etl, reports, warehouse
from callstar.sources.tables import read_raw_records


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_no_python_in_pipeline(spark, sf0001):
    text = plan_text(etl.enriched_calls(spark, sf0001))
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_scan_prunes_and_pushes(spark, sf0001):
    raw = read_raw_records(spark, sf0001)
    text = plan_text(raw.where(F.col("call_duration_seconds") < 0).select("call_id", "call_duration_seconds"))
    assert "PushedFilters: [IsNotNull(call_duration_seconds), LessThan(call_duration_seconds,0.0)]" in text
    assert "ReadSchema: struct<call_id:string,call_duration_seconds:double>" in text


def test_day_filter_prunes_laid_out_fact(spark, sf0001, tmp_out):
    calls = etl.enriched_calls(spark, sf0001)
    star = warehouse.build_star(calls)
    warehouse.publish_star(spark, star, tmp_out)
    stored = warehouse.Star.from_tables({n: spark.table(n) for n in warehouse.TABLE_ATTRS})
    text = plan_text(reports.top_customers(stored))
    assert "dynamicpruning" in text.lower()
    day = plan_text(spark.table("fact.call_details").where(F.col("date_sk").between(20240401, 20240407)))
    assert "PartitionFilters: [isnotnull(date_sk" in day


def test_ranged_numbering_has_no_global_window(spark):
    df = spark.range(5000).select((F.col("id") % 97).alias("k"), F.col("id"))
    text = plan_text(number_rows(df, ["k", "id"], "sk"))
    assert "row_number" not in text
    # Any single-partition exchange may only carry the per-partition row counts (one row per partition).
    lines = text.splitlines()
    for i, line in enumerate(lines):
        if line.startswith("Arguments: SinglePartition"):
            inputs = lines[i - 1]
            assert inputs.startswith("Input [2]") and "_part" in inputs and "_rows" in inputs, inputs
