"""Approximate answers for very large inputs, built on Spark's mergeable sketches.

Quantiles use the Greenwald-Khanna summary behind ``percentile_approx``
(rank error at most n / accuracy); distinct counts use HyperLogLog++
(``approx_count_distinct``).  Each task builds a small sketch and only the
sketches are shuffled and merged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callstar.plans import etl
from callstar.plans.warehouse import folded_tower

QUANTILE_ACCURACY = 10_000  # rank error at most n / 10 000, well inside 1 %
DISTINCT_RSD = 0.01  # HyperLogLog++ relative standard deviation
PHONES_RSD = 0.05  # per customer: a sketch of 0.4 KB instead of 13 KB
HEAVY_SHARE = 0.01


def revenue_threshold_approx(validated: DataFrame, q: float = 0.8, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate revenue quantile and the calls strictly above it."""
    threshold = validated.agg(
        F.percentile_approx(F.col("revenue_naira"), F.lit(q), F.lit(accuracy)).alias("t")
    ).scalar()
    return validated.agg(
        threshold.cast("double").alias("threshold"),
        F.count_if(F.coalesce(F.col("revenue_naira") > threshold, F.lit(False))).alias("high_value_calls"),
    )


def distinct_phones_approx(calls: DataFrame, rsd: float = PHONES_RSD) -> DataFrame:
    """Estimated distinct phone numbers per customer."""
    return calls.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.approx_count_distinct("phone_number", rsd).alias("approx_phones")
    )


def daily_active_customers_approx(calls: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct calling customers per call date."""
    rows = calls.where(F.col("customer_id").isNotNull() & F.col("call_timestamp").isNotNull())
    return rows.groupBy(F.to_date("call_timestamp").alias("call_date")).agg(
        F.approx_count_distinct("customer_id", rsd).alias("active_customers")
    )


def tower_heavy_hitters(calls: DataFrame, share: float = HEAVY_SHARE) -> DataFrame:
    """Towers carrying at least ``share`` of all calls, with their counts.

    Counting per tower with Spark's map-side partial aggregation already
    shrinks each task's rows to one per distinct tower before the shuffle,
    so the counts are exact at the cost of a sketch; the total is a scalar
    subquery, evaluated once.
    """
    per_tower = calls.groupBy(folded_tower(F.col("tower_id")).alias("tower_id")).agg(F.count("*").alias("est_calls"))
    total = calls.agg(F.count("*")).scalar()
    return per_tower.where(F.col("est_calls") >= total * share)


def revenue_percentiles_approx(calls: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate revenue median, 90th and 99th percentiles per call type."""
    rows = calls.where(F.col("call_type").isNotNull() & F.col("revenue_naira").isNotNull())
    agg = rows.groupBy("call_type").agg(
        F.count("*").alias("revenue_rows"),
        F.percentile_approx("revenue_naira", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return agg.select(
        "call_type", "revenue_rows",
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"),
    )


# Jobs over a folder of tables ---------------------------------------------------


def revenue_threshold_approx_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue_threshold_approx(etl.validate(etl.read_raw_records(spark, tables_dir)))


def distinct_phones_approx_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_phones_approx(etl.described_calls(spark, tables_dir))


def daily_active_customers_approx_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_active_customers_approx(etl.described_calls(spark, tables_dir))


def tower_heavy_hitters_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tower_heavy_hitters(etl.described_calls(spark, tables_dir))


def revenue_percentiles_approx_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue_percentiles_approx(etl.described_calls(spark, tables_dir))
