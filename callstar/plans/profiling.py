"""Profiles of the raw call record batch, as the exploration before cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from callstar.operators import duplicates, profile
from callstar.plans import etl
from callstar.sources.tables import read_raw_records

CATEGORY_COLUMNS = ("call_success", "roaming", "call_type", "network_type")
INTERNATIONAL_LENGTH = 14  # +234 and ten digits


def preview_job(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    return profile.preview(read_raw_records(spark, tables_dir), n, first_key="call_id")


def shape_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.shape(read_raw_records(spark, tables_dir))


def columns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.columns_profile(read_raw_records(spark, tables_dir))


def nulls_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.null_counts(read_raw_records(spark, tables_dir))


def missing_pct_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.missing_share(read_raw_records(spark, tables_dir))


def duplicate_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicates.duplicate_summary(read_raw_records(spark, tables_dir))


def duplicate_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicates.duplicate_copies(read_raw_records(spark, tables_dir))


def value_counts_job(spark: SparkSession, tables_dir: str, column: str = "call_type") -> DataFrame:
    return profile.value_counts(read_raw_records(spark, tables_dir), column)


def category_profile_job(spark: SparkSession, tables_dir: str, columns=CATEGORY_COLUMNS) -> DataFrame:
    return profile.category_profile(read_raw_records(spark, tables_dir), columns)


def negative_durations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.negative_values(read_raw_records(spark, tables_dir), "call_duration_seconds")


def length_histogram_job(spark: SparkSession, tables_dir: str, stage: str = "raw") -> DataFrame:
    if stage not in ("raw", "clean"):
        raise ValueError("stage is 'raw' or 'clean'")
    source = read_raw_records(spark, tables_dir) if stage == "raw" else etl.cleaned_calls(spark, tables_dir)
    return profile.length_histogram(source, "phone_number")


def length_filter_job(spark: SparkSession, tables_dir: str, n: int = INTERNATIONAL_LENGTH) -> DataFrame:
    return profile.values_of_length(read_raw_records(spark, tables_dir), "phone_number", n)


def coerce_flag_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.flag_counts(etl.validate(read_raw_records(spark, tables_dir)), "signal_valid")
