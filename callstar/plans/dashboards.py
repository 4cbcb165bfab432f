"""Stored reports for the finance, customer service and network operations teams.

All read the call fact with its dimensions.  Calls are counted per month,
hour or customer before anything is compared or put in order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callstar.functions import exact_money
from callstar.plans import warehouse
from callstar.plans.landed import publish_table
from callstar.plans.warehouse import UNKNOWN_TOWER, Star
from callstar.session import saved, scratch_path

ALL_TIERS = "All"
RECENT_DAYS = 30
FINANCE_TABLE = "reports.finance_dashboard"
CUSTOMER_SERVICE_TABLE = "reports.customer_service_dashboard"


def finance_dashboard(star: Star) -> DataFrame:
    """Per month and customer tier, and per month over all tiers: customers, calls, revenue, its change and the year to date.

    Customers are summed per month first, so counting distinct ones is
    counting rows.  The change is against the calendar month before, and
    null if that month or its revenue is missing.
    """
    facts = star.facts_with({"date_sk": ["year_num", "month_num"], "customer_sk": ["customer_id"]})
    month = ["year_num", "month_num"]
    customers = facts.groupBy(*month, "customer_id").agg(
        F.count("*").alias("_calls"), F.sum(exact_money(F.col("revenue_naira"))).alias("_revenue")
    ).join(star.customer.select("customer_id", F.array("customer_type", F.lit(ALL_TIERS)).alias("_tiers")), "customer_id")
    tiers = customers.select(*month, F.explode("_tiers").alias("customer_type"), "_calls", "_revenue")
    totals = tiers.groupBy(*month, "customer_type").agg(F.count("*").alias("active_customers"), F.sum("_calls").alias("calls"), F.sum("_revenue").alias("_revenue"))
    # Only a few rows per month are left to put in order.
    months = totals.withColumn("_month", F.col("year_num") * 12 + F.col("month_num"))
    in_order = Window.partitionBy("customer_type").orderBy("_month")
    this_year = Window.partitionBy("customer_type", "year_num").orderBy("month_num")
    revenue = F.col("_revenue")
    change = F.when(F.lag("_month").over(in_order) == F.col("_month") - 1, revenue - F.lag("_revenue").over(in_order))
    return months.select(
        *month, "customer_type", "active_customers", "calls", revenue.cast("double").alias("revenue"),
        (revenue.cast("double") / F.col("active_customers")).alias("revenue_per_customer"),
        change.cast("double").alias("revenue_change"), F.sum("_revenue").over(this_year).cast("double").alias("revenue_to_date"),
    )


def _most_frequent(usage: DataFrame, value: str, name: str) -> DataFrame:
    """Per customer the non-null ``value`` with most calls, the smaller text on a tie."""
    counts = usage.where(F.col(value).isNotNull()).groupBy("customer_id", value).agg(F.sum("_calls").alias("_n"))
    # Of each count the smallest text, then the one with the highest count.
    smallest = counts.groupBy("customer_id", "_n").agg(F.min(value).alias(name))
    return smallest.groupBy("customer_id").agg(F.max_by(name, "_n").alias(name))


def customer_service_dashboard(star: Star, as_of: dt.date | None = None) -> DataFrame:
    """Per customer: tier, last call, main phone, home tower, and the calls of the 30 days that end with ``as_of``.

    ``as_of`` is the latest call date if not given; later calls are left
    out everywhere.  The fact is read once, into counts per customer, phone
    and tower, from which everything else follows.
    """
    facts = star.facts_with(
        {"customer_sk": ["customer_id"], "phone_sk": ["phone_number", "phone_valid"], "tower_sk": ["tower_id"]},
        optional=("phone_sk", "tower_sk"),
    )
    day = F.to_date("call_timestamp")
    if as_of is None:
        as_of = star.facts_with({}).agg(F.max(day)).first()[0]
    recent = day > F.date_sub(F.lit(as_of), RECENT_DAYS)
    phone = F.when(F.col("phone_valid"), F.col("phone_number"))
    tower = F.when(F.col("tower_id") != UNKNOWN_TOWER, F.col("tower_id"))
    usage = saved(facts.where(day <= F.lit(as_of)).groupBy("customer_id", phone.alias("_phone"), tower.alias("_tower_id")).agg(
        F.count("*").alias("_calls"), F.max("call_timestamp").alias("_last"), F.count_if(recent).alias("_recent"),
        F.count_if(recent & ~F.col("call_success")).alias("_failed"),
        F.sum(F.when(recent, exact_money(F.col("revenue_naira")))).alias("_revenue"),
    ), "customer-usage")
    customers = usage.groupBy("customer_id").agg(
        F.max("_last").alias("last_call"), F.sum("_recent").alias("recent_calls"), F.sum("_failed").alias("recent_failed_calls"),
        F.sum("_revenue").cast("double").alias("recent_revenue"))
    return (
        customers.join(star.customer.select("customer_id", "customer_type"), "customer_id")
        .join(_most_frequent(usage, "_phone", "main_phone"), "customer_id", "left")
        .join(_most_frequent(usage, "_tower_id", "home_tower"), "customer_id", "left")
        .select("customer_id", "customer_type", "last_call", "main_phone", "home_tower", "recent_calls", "recent_failed_calls", "recent_revenue")
    )


def network_operations_report(star: Star) -> DataFrame:
    """Per tower and network type: calls, failed calls and their share, data volume and the busiest hour.

    Over a star with ``fold_towers`` no call is missing: those of null and
    invalid towers stand under the tower that needs repair.
    """
    facts = star.facts_with({"tower_sk": ["tower_id"], "network_type_sk": ["network_type"]}, optional=("tower_sk", "network_type_sk"))
    group = ["tower_id", "network_type"]
    hours = facts.groupBy(*group, "time_sk").agg(
        F.count("*").alias("_calls"), F.count("call_success").alias("_known"), F.count_if(~F.col("call_success")).alias("_failed"),
        F.sum(exact_money(F.col("data_usage_mb"))).alias("_data"))
    towers = hours.groupBy(*group).agg(
        F.sum("_calls").alias("calls"), F.sum("_known").alias("_known"), F.sum("_failed").alias("failed_calls"),
        F.sum("_data").cast("double").alias("data_mb"), F.max(F.struct("_calls", (-F.col("time_sk")).alias("_earliest"), "time_sk")).getField("time_sk").alias("busy_hour"))
    share = F.when(F.col("_known") > 0, F.col("failed_calls") / F.col("_known"))
    return towers.join(star.tower.select("tower_id", "tower_status"), "tower_id", "left").select(
        *group, "tower_status", "calls", "failed_calls", share.alias("failed_share"), "data_mb", "busy_hour")


# Jobs over a folder of tables ------------------------------------------------------


def _published(report: DataFrame, table: str) -> DataFrame:
    """``report`` stored as ``table`` in place of its earlier rows, and read back."""
    spark = report.sparkSession
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {table.split('.')[0]}")
    publish_table(spark, report, table, scratch_path(spark, table))
    return spark.table(table)


def finance_dashboard_job(spark: SparkSession, tables_dir: str, table: str = FINANCE_TABLE) -> DataFrame:
    return _published(finance_dashboard(warehouse.star_from_tables(spark, tables_dir)[1]), table)


def customer_service_dashboard_job(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None,
                                   table: str = CUSTOMER_SERVICE_TABLE) -> DataFrame:
    return _published(customer_service_dashboard(warehouse.star_from_tables(spark, tables_dir)[1], as_of), table)


def network_operations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return network_operations_report(warehouse.star_from_tables(spark, tables_dir, fold_towers=True)[1])
