"""Each customer's revenue tier over time, in periods with start and end dates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callstar.functions import exact_money
from callstar.plans import etl
from callstar.plans.warehouse import OPEN_END_DATE, customer_tier


def tier_history(calls: DataFrame) -> DataFrame:
    """One row per customer and unbroken period of one tier.

    A day's tier rests on all calls of the customer up to its end.  Calls
    are summed per customer and day before anything is put in order, so even
    the busiest customer is a short list of days.
    """
    daily = calls.where(F.col("customer_id").isNotNull() & F.col("call_timestamp").isNotNull()).groupBy(
        "customer_id", F.to_date("call_timestamp").alias("_day")
    ).agg(
        F.count("*").alias("_calls"), F.sum(exact_money(F.col("revenue_naira"))).alias("_revenue"),
        F.count("revenue_naira").alias("_revenue_rows"),
    )
    in_order = Window.partitionBy("customer_id").orderBy("_day")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = daily.select("customer_id", "_day", *[F.sum(c).over(so_far).alias(c) for c in ("_calls", "_revenue", "_revenue_rows")])
    tiers = totals.withColumn("customer_type", customer_tier(F.col("_revenue"), F.col("_revenue_rows")))
    begins = F.coalesce(F.lag("customer_type").over(in_order) != F.col("customer_type"), F.lit(True))
    periods = tiers.withColumn("_begins", begins).withColumn("_period", F.count_if("_begins").over(so_far))
    # Totals only grow, so the last day of a period has the largest.
    rows = periods.groupBy("customer_id", "_period").agg(
        F.first("customer_type").alias("customer_type"), F.min("_day").alias("effective_date"),
        F.max("_calls").alias("total_calls"), F.max_by("_revenue", "_day").cast("double").alias("total_revenue"),
    )
    following = F.lead("effective_date").over(Window.partitionBy("customer_id").orderBy("_period"))
    return rows.withColumn("_next", following).select(
        "customer_id", "customer_type", "effective_date",
        F.coalesce(F.date_sub("_next", 1), F.lit(OPEN_END_DATE)).alias("expiry_date"), F.col("_next").isNull().alias("is_current"),
        "total_calls", "total_revenue",
    )


def tier_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tier_history(etl.described_calls(spark, tables_dir))
