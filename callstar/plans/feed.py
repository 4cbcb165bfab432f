"""Jobs over the delivered CSV lines: scan, quarantine, checks and delivery reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callstar.functions import parse_call_time
from callstar.schema import RAW_NAMES
from callstar.sources import feed
from callstar.sources.tables import read_feed_lines


def late_arrivals(lines: DataFrame) -> DataFrame:
    """Per accepted file: records, parsed records, records of earlier days and the worst delay."""
    records = feed.parsed_records(lines)
    day = feed.file_date(F.col("file_name"))
    call_day = F.to_date(parse_call_time(F.col("call_timestamp")))
    late_by = F.datediff(day, call_day)
    per_file = records.groupBy("file_name").agg(
        F.count("*").alias("rows"),
        F.count(call_day).alias("parsed_rows"),
        F.count_if(late_by > 0).alias("late_rows"),
        F.max(F.when(late_by > 0, late_by)).cast("int").alias("max_days_late"),
    )
    accepted = feed.file_headers(lines).where(F.size("missing_columns") == 0).select("file_name")
    out = accepted.join(per_file, "file_name", "left")
    return out.select(
        "file_name",
        day.alias("file_date"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("rows", "parsed_rows", "late_rows")],
        "max_days_late",
    )


def resent_records(lines: DataFrame) -> DataFrame:
    """Records delivered two or more times with identical content, and where.

    Copies are first counted per content and file (map-side combined), so a
    record resent thousands of times is a handful of rows before the final
    grouping.
    """
    records = feed.parsed_records(lines, keep=("arrived_at",))
    per_file = records.groupBy(*RAW_NAMES, "file_name", "arrived_at").agg(F.count("*").alias("_n"))
    arrival = F.struct("arrived_at", "file_name")
    groups = per_file.groupBy(*RAW_NAMES).agg(
        F.sum("_n").alias("copies"),
        F.count("*").alias("files"),
        F.min(arrival).getField("file_name").alias("first_file"),
        F.max(arrival).getField("file_name").alias("last_file"),
    )
    return groups.where(F.col("copies") >= 2).select("call_id", "copies", "files", "first_file", "last_file")


def call_id_conflicts(lines: DataFrame) -> DataFrame:
    """Call ids delivered with differing content (corrections to merge)."""
    records = feed.parsed_records(lines, keep=("arrived_at",)).where(F.col("call_id").isNotNull())
    others = [c for c in RAW_NAMES if c != "call_id"]
    contents = records.groupBy("call_id", *others).agg(
        F.count("*").alias("_n"), F.min("arrived_at").alias("_first"), F.max("arrived_at").alias("_last")
    )
    per_id = contents.groupBy("call_id").agg(
        F.count("*").alias("versions"),
        F.sum("_n").alias("rows"),
        F.min("_first").alias("first_arrived"),
        F.max("_last").alias("last_arrived"),
    )
    return per_id.where(F.col("versions") > 1)


# Jobs over a folder of tables ----------------------------------------------------


def csv_scan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.parsed_records(read_feed_lines(spark, tables_dir))


def csv_quarantine_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.quarantined_lines(read_feed_lines(spark, tables_dir))


def feed_input_check_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.input_check(read_feed_lines(spark, tables_dir))


def late_arrivals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_arrivals(read_feed_lines(spark, tables_dir))


def resent_records_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return resent_records(read_feed_lines(spark, tables_dir))


def feed_call_id_conflicts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return call_id_conflicts(read_feed_lines(spark, tables_dir))
