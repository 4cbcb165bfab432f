"""Calls that run at the same time: the peak load of towers, and numbers in use at two places."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callstar.operators.sweep import changes, with_open
from callstar.plans import etl
from callstar.plans.warehouse import UNKNOWN_TOWER, folded_tower
from callstar.session import saved


def running_calls(calls: DataFrame, tower: Column, *others: str) -> DataFrame:
    """The calls that take up time at a known tower: tower_id, ``others``, begins, ends and n.

    A call runs up to its start plus its duration, to the microsecond.  Rows
    with one call id and the same tower, times and ``others`` are one call;
    those without a call id count each.
    """
    seconds = F.col("call_duration_seconds")
    begins, length = F.col("call_timestamp"), F.greatest(seconds.cast("decimal(18,6)"), F.lit("0.000001").cast("decimal(18,6)"))
    found = calls.where(seconds > 0).withColumns({"tower_id": tower, "begins": begins}).where(F.col("tower_id") != UNKNOWN_TOWER)
    same = found.groupBy("call_id", "tower_id", *others, "begins", seconds).agg(F.count("*").alias("_rows"))
    zero = F.lit(0)
    return same.select(
        "tower_id", *others, "begins", (F.col("begins") + F.make_dt_interval(zero, zero, zero, length)).alias("ends"),
        F.when(F.col("call_id").isNull(), F.col("_rows")).otherwise(1).cast("bigint").alias("n"),
    )


def tower_peak_load(calls: DataFrame) -> DataFrame:
    """Per tower and day on which a call runs: the most calls at one moment, and when that was first so."""
    running = saved(running_calls(calls, folded_tower(F.col("tower_id"))), "running-calls")
    last_day = F.to_date(F.col("ends") - F.expr("interval 1 microsecond"))
    # Every day begins with a moment of its own, so calls from the day before count from midnight on.
    spans = running.select("tower_id", F.to_date("begins").alias("_first"), last_day.alias("_last")).distinct()
    midnights = spans.select("tower_id", F.explode(F.sequence("_first", "_last")).alias("_day")).distinct().select(
        "tower_id", F.col("_day").cast("timestamp_ntz").alias("moment"), F.lit(0).cast("bigint").alias("change"))
    moments = changes(running, "tower_id").select("tower_id", "moment", "change").unionByName(midnights)
    load = with_open(moments, ["tower_id"], "open").where("open > 0")
    clock = F.hour("moment") * 3600 + F.minute("moment") * 60 + F.extract(F.lit("second"), F.col("moment"))
    most = F.max(F.struct("open", (-clock).alias("_earliest"), "moment"))
    return load.groupBy("tower_id", F.to_date("moment").alias("call_date")).agg(most.alias("_most")).select(
        "tower_id", "call_date", F.col("_most.open").alias("peak_calls"), F.col("_most.moment").alias("peak_start"))


def simultaneous_number_use(calls: DataFrame) -> DataFrame:
    """Valid phone numbers with calls that begin while another of the number runs at a different tower.

    A call clashes if more calls of its number than of its number and tower
    are open once it has begun; no pair of calls is ever formed.
    """
    tower = F.upper(F.trim(folded_tower(F.col("tower_id"))))
    running = running_calls(calls.where("phone_valid"), tower, "phone_number")
    moments = saved(changes(running, "phone_number", "tower_id"), "number-changes")
    anywhere = with_open(moments, ["phone_number"], "_anywhere")
    both = with_open(anywhere, ["phone_number", "tower_id"], "_here")
    return both.where("begun > 0 and _anywhere > _here").groupBy("phone_number").agg(
        F.sum("begun").alias("clashing_calls"), F.min("moment").alias("first_clash"), F.max("moment").alias("last_clash"))


# Jobs over a folder of tables ------------------------------------------------------


def tower_peak_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tower_peak_load(etl.described_calls(spark, tables_dir))


def simultaneous_number_use_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return simultaneous_number_use(etl.described_calls(spark, tables_dir))
