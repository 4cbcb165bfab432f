"""Customer, revenue, traffic and signal reports.

Star reports join the fact to the dimensions they name on surrogate keys
(facts with a null key drop out of that join).  Flat reports read the
enriched (landed) call records directly.  Sums of money and volumes are
exact decimal sums, so results do not change with partitioning.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callstar.functions import (
    exact_money,
    money_sum,
    normalize_phone,
    parse_call_time,
    phone_is_valid,
    signal_is_valid,
    to_flag,
    year_month,
)
from callstar.plans import etl, warehouse
from callstar.plans.warehouse import Star, folded_tower
from callstar.sources.tables import read_landed, read_raw_records
from callstar.schema import LANDED_NAMES, RAW_NAMES

DEFAULT_CUSTOMER = "CU00000042"
APRIL_START = dt.datetime(2024, 4, 1, 0, 0, 0)
APRIL_END = dt.datetime(2024, 4, 30, 0, 0, 0)


def exact_mean(col: Column) -> Column:
    """Mean of non-null values computed on decimals, as a double."""
    return F.avg(exact_money(col)).cast("double")


# Lookups on the flat table ------------------------------------------------------


def calls_of_customer(calls: DataFrame, customer: str = DEFAULT_CUSTOMER,
                      start: dt.datetime = APRIL_START, end: dt.datetime = APRIL_END) -> DataFrame:
    """Every call of one customer with start <= call time <= end."""
    ts = F.col("call_timestamp")
    return calls.where(
        (F.col("customer_id") == F.lit(customer))
        & (ts >= F.lit(start).cast("timestamp_ntz"))
        & (ts <= F.lit(end).cast("timestamp_ntz"))
    )


# Star reports -------------------------------------------------------------------


def top_customers(star: Star, month: int = 4, k: int = 10) -> DataFrame:
    """The k customers with the highest revenue in one month (any year).

    Revenue ranks descending with nulls first, ties by customer id.  The
    month is tested on the call time, so over fresh calls it filters before
    anything else, and on the 366-row date dimension, which on a fact stored
    by day prunes the day folders at run time.
    """
    facts = star.facts_with({"date_sk": ["month_num", "month_name"], "customer_sk": ["customer_id"]})
    of_month = (F.month("call_timestamp") == month) & (F.col("month_num") == month)
    agg = facts.where(of_month).groupBy("customer_id", "month_name").agg(
        F.count("*").alias("calls"), money_sum(F.col("revenue_naira")).alias("revenue")
    )
    return agg.orderBy(F.col("revenue").desc_nulls_first(), F.col("customer_id").asc()).limit(k)


def top_customers_by_month(star: Star, k: int = 10) -> DataFrame:
    """The k highest-revenue customers of every month, ranked 1..k.

    The rank filter lets Spark keep only k rows per month in each task
    before the shuffle.
    """
    facts = star.facts_with({"date_sk": ["month_num", "month_name"], "customer_sk": ["customer_id"]})
    agg = facts.groupBy("month_num", "month_name", "customer_id").agg(
        F.count("*").alias("calls"), money_sum(F.col("revenue_naira")).alias("revenue")
    )
    w = Window.partitionBy("month_num").orderBy(F.col("revenue").desc_nulls_first(), F.col("customer_id").asc())
    ranked = agg.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return ranked.select("month_num", "month_name", "rank", "customer_id", "calls", "revenue")


def daily_traffic(star: Star) -> DataFrame:
    """Per day and call type: calls, successful calls, duration, data, revenue."""
    facts = star.facts_with({"date_sk": ["full_date"], "call_type_sk": ["call_type"]})
    return facts.groupBy("full_date", "call_type").agg(
        F.count("*").alias("calls"),
        F.count_if(F.col("call_success")).alias("successful_calls"),
        money_sum(F.col("call_duration_seconds")).alias("duration_seconds"),
        money_sum(F.col("data_usage_mb")).alias("data_mb"),
        money_sum(F.col("revenue_naira")).alias("revenue"),
    )


def network_monthly_revenue(star: Star) -> DataFrame:
    """Monthly revenue per network type and its share of the month."""
    facts = star.facts_with({"date_sk": ["month_num"], "network_type_sk": ["network_type"]})
    agg = facts.groupBy("month_num", "network_type").agg(
        F.count("*").alias("calls"), F.sum(exact_money(F.col("revenue_naira"))).alias("_rev")
    )
    total = F.sum("_rev").over(Window.partitionBy("month_num"))
    share = F.when((total != 0) & F.col("_rev").isNotNull(), F.col("_rev").cast("double") / total.cast("double"))
    return agg.select(
        "month_num", "network_type", "calls", F.col("_rev").cast("double").alias("revenue"), share.alias("revenue_share")
    )


def hourly_traffic_by_period(star: Star) -> DataFrame:
    """Calls, revenue and mean duration per period of day and business hours."""
    facts = star.facts_with({"time_sk": ["time_period", "is_business_hours"]})
    return facts.groupBy("time_period", "is_business_hours").agg(
        F.count("*").alias("calls"),
        money_sum(F.col("revenue_naira")).alias("revenue"),
        exact_mean(F.col("call_duration_seconds")).alias("avg_duration_seconds"),
    )


def weekend_usage(star: Star) -> DataFrame:
    """Weekday against weekend usage per call type."""
    facts = star.facts_with({"date_sk": ["is_weekend"], "call_type_sk": ["call_type"]})
    agg = facts.groupBy("is_weekend", "call_type").agg(
        F.count("*").alias("calls"),
        F.count_distinct("date_sk").alias("days"),
        exact_mean(F.col("call_duration_seconds")).alias("avg_duration_seconds"),
        money_sum(F.col("revenue_naira")).alias("revenue"),
    )
    return agg.select(
        "is_weekend", "call_type", "calls", "days",
        (F.col("calls") / F.col("days")).alias("calls_per_day"), "avg_duration_seconds", "revenue",
    )


def tier_summary(customers: DataFrame) -> DataFrame:
    """Customers, calls and revenue per customer tier."""
    agg = customers.groupBy("customer_type").agg(
        F.count("*").alias("customers"),
        F.sum("total_calls").alias("calls"),
        F.sum(exact_money(F.col("total_revenue"))).alias("_rev"),
    )
    return agg.select(
        "customer_type", "customers", "calls", F.col("_rev").cast("double").alias("revenue"),
        (F.col("_rev").cast("double") / F.col("calls")).alias("revenue_per_call"),
    )


# Flat reports ---------------------------------------------------------------------


def customer_monthly_usage(calls: DataFrame) -> DataFrame:
    """Per customer and yyyy-MM: calls, minutes, data and revenue."""
    rows = calls.where(F.col("customer_id").isNotNull())
    return rows.groupBy("customer_id", year_month(F.col("call_timestamp")).alias("month")).agg(
        F.count("*").alias("calls"),
        (F.sum(exact_money(F.col("call_duration_seconds"))).cast("double") / 60).alias("minutes"),
        money_sum(F.col("data_usage_mb")).alias("data_mb"),
        money_sum(F.col("revenue_naira")).alias("revenue"),
    )


def tower_signal_report(calls: DataFrame) -> DataFrame:
    """Per (folded) tower: calls, mean signal, invalid readings, poor share."""
    agg = calls.groupBy(folded_tower(F.col("tower_id")).alias("tower_id")).agg(
        F.count("*").alias("calls"),
        exact_mean(F.col("signal_strength_dbm")).alias("mean_signal"),
        F.count_if(F.col("signal_valid") == F.lit(False)).alias("invalid_signals"),
        F.count_if(F.col("signal_quality") == F.lit("Poor")).alias("poor_calls"),
    )
    return agg.withColumn("poor_share", F.col("poor_calls") / F.col("calls"))


def roaming_share(calls: DataFrame) -> DataFrame:
    """Share of roaming calls among calls with a readable flag, per network."""
    agg = calls.groupBy("network_type").agg(
        F.count("*").alias("calls"),
        F.count("roaming").alias("known"),
        F.count_if(F.col("roaming")).alias("roaming_calls"),
    )
    return agg.withColumn(
        "roaming_share", F.when(F.col("known") > 0, F.col("roaming_calls") / F.col("known"))
    )


def phone_sharing(calls: DataFrame) -> DataFrame:
    """Normalised numbers used by two or more customers."""
    rows = calls.where(F.col("customer_id").isNotNull() & F.col("phone_number").isNotNull())
    agg = rows.groupBy("phone_number").agg(
        F.count_distinct("customer_id").alias("customers"),
        F.count("*").alias("calls"),
        F.max("phone_valid").alias("phone_valid"),
    )
    return agg.where(F.col("customers") >= 2)


def high_value_customers_report(calls: DataFrame) -> DataFrame:
    """Per customer with a flagged call: calls, flagged calls, share, revenue."""
    flag = F.col("high_value_customer")
    agg = calls.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count("*").alias("calls"),
        F.count_if(flag).alias("high_value_calls"),
        money_sum(F.when(flag, F.col("revenue_naira"))).alias("high_value_revenue"),
    )
    return agg.where(F.col("high_value_calls") > 0).select(
        "customer_id", "calls", "high_value_calls",
        (F.col("high_value_calls") / F.col("calls")).alias("high_value_share"), "high_value_revenue",
    )


def content_conflicts(df: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Per key: distinct contents (``versions``) and rows, pre-counted by content.

    Rows are first counted per full content (a map-side combined aggregate,
    so heavy repeats shrink before any shuffle); the second grouping sees one
    row per distinct content.
    """
    return df.groupBy(key, *columns).agg(F.count("*").alias("_n"))


def raw_call_id_conflicts(raw: DataFrame) -> DataFrame:
    """Raw call ids whose rows differ in content (re-rated records)."""
    others = [c for c in RAW_NAMES if c != "call_id"]
    versions = content_conflicts(raw.where(F.col("call_id").isNotNull()), "call_id", others)
    agg = versions.groupBy("call_id").agg(
        F.count("*").alias("versions"),
        F.sum("_n").alias("rows"),
        F.count_distinct("revenue_naira").alias("revenue_values"),
    )
    return agg.where(F.col("versions") > 1)


def landed_key_check(landed: DataFrame) -> DataFrame:
    """Landed call ids that are null or held by several rows, and whether those rows are identical."""
    others = [c for c in landed.columns if c != "call_id"]
    versions = content_conflicts(landed, "call_id", others)
    agg = versions.groupBy("call_id").agg(F.count("*").alias("_versions"), F.sum("_n").alias("occurrences"))
    return agg.where(F.col("call_id").isNull() | (F.col("occurrences") > 1)).select(
        "call_id", "occurrences", (F.col("_versions") == 1).alias("identical")
    )


# Jobs over a folder of tables ------------------------------------------------------


def _star(spark, tables_dir) -> Star:
    """A star whose calls are not stored: these reports read them once and need no dimension of their members."""
    return warehouse.build_star(etl.described_calls(spark, tables_dir))


def customer_calls_job(spark: SparkSession, tables_dir: str, customer: str = DEFAULT_CUSTOMER) -> DataFrame:
    return calls_of_customer(etl.enriched_calls(spark, tables_dir), customer)


def top_customers_job(spark: SparkSession, tables_dir: str, month: int = 4, k: int = 10) -> DataFrame:
    return top_customers(_star(spark, tables_dir), month, k)


def top_customers_by_month_job(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return top_customers_by_month(_star(spark, tables_dir), k)


def daily_traffic_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_traffic(_star(spark, tables_dir))


def network_monthly_revenue_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return network_monthly_revenue(_star(spark, tables_dir))


def hourly_traffic_by_period_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hourly_traffic_by_period(_star(spark, tables_dir))


def weekend_usage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weekend_usage(_star(spark, tables_dir))


def tier_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tier_summary(warehouse.customer_dimension(spark, tables_dir))


def customer_monthly_usage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_monthly_usage(etl.described_calls(spark, tables_dir))


def tower_signal_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tower_signal_report(etl.described_calls(spark, tables_dir))


def roaming_share_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return roaming_share(etl.described_calls(spark, tables_dir))


def phone_sharing_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return phone_sharing(etl.described_calls(spark, tables_dir))


def high_value_customers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return high_value_customers_report(etl.enriched_calls(spark, tables_dir))


def raw_call_id_conflicts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return raw_call_id_conflicts(read_raw_records(spark, tables_dir))


def landed_key_check_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landed_key_check(read_landed(spark, tables_dir).select(LANDED_NAMES))


# Data quality trend -------------------------------------------------------------------


def daily_data_quality(raw: DataFrame) -> DataFrame:
    """Per call date of the raw batch: rows and the defects the batch job repairs or drops.

    Rows whose call time does not parse are grouped under a null date, so
    every raw row is counted once.  A daily view shows when a switch starts
    sending bad phones, signals, flags or durations.
    """
    day = F.to_date(parse_call_time(F.col("call_timestamp")))
    phone = normalize_phone(F.col("phone_number"))

    def unreadable(c: str) -> Column:
        return F.col(c).isNotNull() & to_flag(F.col(c)).isNull()

    return raw.groupBy(day.alias("call_date")).agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("customer_id").isNull() | F.col("phone_number").isNull()).alias("missing_keys"),
        F.count_if(F.col("phone_number").isNotNull() & ~phone_is_valid(phone)).alias("invalid_phones"),
        F.count_if(signal_is_valid(F.col("signal_strength_dbm")) == F.lit(False)).alias("invalid_signals"),
        F.count_if(F.col("signal_strength_dbm").isNull()).alias("missing_signals"),
        F.count_if(F.col("call_duration_seconds") < 0).alias("negative_durations"),
        F.count_if(unreadable("call_success") | unreadable("roaming")).alias("unreadable_flags"),
    )


def daily_data_quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_data_quality(read_raw_records(spark, tables_dir))
