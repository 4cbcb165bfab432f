"""Towers that stopped carrying calls although nobody reported a fault."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callstar.plans import etl
from callstar.plans.warehouse import UNKNOWN_TOWER, Star, build_star
from callstar.session import saved


def silent_towers(star: Star) -> DataFrame:
    """Per tower its longest unbroken run of days without a call, and what its usual traffic would have brought.

    A tower is watched from its first call to the last day on which any tower
    carried one.  Calls without a known tower only help to find that day.
    Calls are counted per tower and day first, so that what is put in order
    is a list of days, however busy the tower.
    """
    facts = star.facts_with({"tower_sk": ["tower_id"]}, optional=("tower_sk",))
    daily = saved(
        facts.groupBy("tower_id", F.to_date("call_timestamp").alias("_day")).agg(F.count("*").alias("_calls")), "tower-days"
    )
    end = F.lit(daily.agg(F.max("_day")).first()[0]).cast("date")
    following = F.lead("_day").over(Window.partitionBy("tower_id").orderBy("_day"))
    # After its last call a tower is silent up to the end, that day included.
    gap = F.datediff(F.coalesce(following, F.date_add(end, 1)), "_day") - 1
    days = daily.where(F.col("tower_id") != UNKNOWN_TOWER).withColumn("_silent", gap)
    towers = days.groupBy("tower_id").agg(
        F.sum("_calls").alias("calls"),
        F.max("_silent").alias("silent_days"),
        F.max(F.struct("_silent", (-F.unix_date("_day")).alias("_before"))).getField("_before").alias("_before"),
        F.min("_day").alias("_first"), F.max("_day").alias("_last"),
    )
    watched = F.datediff(end, "_first") + 1
    return towers.select(
        "tower_id", "calls", "silent_days",
        F.when(F.col("silent_days") > 0, F.date_from_unix_date(1 - F.col("_before"))).alias("silent_from"),
        (F.col("silent_days") * F.col("calls") / watched).alias("missed_calls"),
        F.datediff(end, "_last").alias("days_since_last_call"),
    )


def silent_towers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silent_towers(build_star(etl.described_calls(spark, tables_dir)))
