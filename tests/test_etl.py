"""The cleaning, validation and enrichment jobs against their SQL statements."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from callstar.functions import KNOWN_TIME_LAYOUTS, parse_call_time
from callstar.plans import etl, etl_sql
from tests.compare import assert_same


@pytest.mark.parametrize(
    "job, sql",
    [
        (etl.cleaned_calls, etl_sql.CLEANED_CALLS_SQL),
        (etl.validation_summary, etl_sql.VALIDATION_SUMMARY_SQL),
        (etl.signal_median_report, etl_sql.SIGNAL_MEDIAN_SQL),
        (etl.revenue_threshold_report, etl_sql.REVENUE_THRESHOLD_SQL),
        (etl.enriched_calls, etl_sql.ENRICHED_CALLS_SQL),
    ],
)
def test_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


def test_odd_tables(spark, odd_dir):
    assert_same(etl.enriched_calls(spark, odd_dir), odd_dir, etl_sql.ENRICHED_CALLS_SQL)


def test_recovered_calls_match_sql(spark, sf001, odd_dir):
    for d in (sf001, odd_dir):
        assert_same(etl.recovered_calls(spark, d), d, etl_sql.RECOVERED_CALLS_SQL)


def test_time_layouts(spark):
    # Made-up time texts.
    texts = ["2024-02-29 10:00:01", "2023-02-29T10:00:00", "2024-02-29T10:00:00", "31/12/2024 23:59", "1/12/2024 23:59", "12/31/2024 23:59", None]
    times = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    read = times.select("i", parse_call_time(F.col("t"), KNOWN_TIME_LAYOUTS).cast("string").alias("t")).orderBy("i").collect()
    assert [r["t"] for r in read] == ["2024-02-29 10:00:01", None, "2024-02-29 10:00:00", "2024-12-31 23:59:00", None, None, None]


def test_validate_keeps_rows(spark, sf001):
    cleaned = etl.cleaned_calls(spark, sf001).count()
    assert etl.validated_calls(spark, sf001).count() == cleaned


def test_notebook_fails_on_bad_times(spark, sf0001):
    with pytest.raises(ValueError):
        etl.notebook_calls(spark, sf0001, drop_bad_timestamps=False)


def test_notebook_matches_sql(spark, sf001, odd_dir):
    for d in (sf001, odd_dir):
        assert_same(etl.notebook_calls(spark, d), d, etl_sql.NOTEBOOK_CALLS_SQL)


def test_notebook_preset(spark, sf0001):
    out = etl.notebook_calls(spark, sf0001)
    assert "high_value_customers" in out.columns
    assert dict(out.dtypes)["call_month"] == "int"
    bands = {r[0] for r in out.select("signal_quality").distinct().collect()}
    assert bands <= {"Excellent", "Good", "Fair", "Poor", "Unknown"}
    # Null call times are kept in this variant, with null calendar columns.
    nulls = out.where(F.col("call_timestamp").isNull())
    assert nulls.where(F.col("call_month").isNotNull()).count() == 0
