"""Raw-batch profiles against their SQL statements, on regular and odd tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from callstar.operators import duplicates
from callstar.plans import profiling, profiling_sql
from tests.compare import assert_same

CASES = [
    (profiling.preview_job, profiling_sql.PREVIEW_SQL),
    (profiling.shape_job, profiling_sql.PROFILE_SHAPE_SQL),
    (profiling.columns_job, profiling_sql.PROFILE_COLUMNS_SQL),
    (profiling.nulls_job, profiling_sql.PROFILE_NULLS_SQL),
    (profiling.missing_pct_job, profiling_sql.PROFILE_MISSING_PCT_SQL),
    (profiling.duplicate_count_job, profiling_sql.DUPLICATE_COUNT_SQL),
    (profiling.duplicate_rows_job, profiling_sql.DUPLICATE_ROWS_SQL),
    (profiling.value_counts_job, profiling_sql.VALUE_COUNTS_SQL),
    (profiling.category_profile_job, profiling_sql.CATEGORY_PROFILE_SQL),
    (profiling.negative_durations_job, profiling_sql.NEGATIVE_DURATIONS_SQL),
    (profiling.length_histogram_job, profiling_sql.LENGTH_HISTOGRAM_SQL),
    (profiling.length_filter_job, profiling_sql.LENGTH_FILTER_SQL),
    (profiling.coerce_flag_job, profiling_sql.COERCE_FLAG_SQL),
]


@pytest.mark.parametrize("job, sql", CASES)
def test_profiles(spark, sf001, odd_dir, job, sql):
    for d in (sf001, odd_dir):
        assert_same(job(spark, d), d, sql)


def test_clean_length_histogram(spark, sf001):
    out = profiling.length_histogram_job(spark, sf001, stage="clean")
    assert_same(out, sf001, profiling_sql.CLEAN_LENGTH_HISTOGRAM_SQL)


def test_value_counts_order(spark, sf001):
    rows = profiling.value_counts_job(spark, sf001).collect()
    counts = [r["count"] for r in rows]
    assert counts == sorted(counts, reverse=True)


def test_repeat_rows_splits_big_groups(spark):
    df = spark.createDataFrame([("a", 25), ("b", 1), (None, 3)], "k string, n long")
    out = duplicates.repeat_rows(df, "n", chunk=4)
    got = {r["k"]: r["c"] for r in out.groupBy("k").agg(F.count("*").alias("c")).collect()}
    assert got == {"a": 25, "b": 1, None: 3}


def test_category_profile_skips_absent(spark, sf0001):
    out = profiling.category_profile_job(spark, sf0001, columns=("roaming", "no_such_column"))
    assert {r["column_name"] for r in out.collect()} == {"roaming"}
