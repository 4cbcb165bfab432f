"""The cleaning, validation and enrichment pipeline in its two presets.

``batch`` is the daily job: the call time is parsed after de-duplication
and unparseable rows are dropped; the month is a name.  ``notebook`` is the
exploratory variant: the time is parsed first and must parse (or the run
fails), null times are kept, the month is a number, the flag is named
``high_value_customers`` and the signal bands sit higher.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callstar.functions import BATCH_SIGNAL_BANDS, KNOWN_TIME_LAYOUTS, NOTEBOOK_SIGNAL_BANDS, parse_call_time
from callstar.operators.clean import (
    bad_timestamp_rows,
    deduplicate,
    drop_missing_keys,
    fill_defaults,
    fill_with,
    normalize_fields,
    parse_timestamps,
    signal_median,
)
from callstar.operators.features import add_features
from callstar.operators.quantiles import exact_quantiles
from callstar.operators.validate import add_validity_flags, validation_counts
from callstar.schema import CLEAN_NAMES, ENRICHED_NAMES
from callstar.session import saved
from callstar.sources.tables import read_raw_records

log = logging.getLogger(__name__)

HIGH_VALUE_QUANTILE = 0.8


@dataclass(frozen=True)
class Preset:
    """Choices that differ between the batch job and the notebook variant."""

    name: str
    month_as_number: bool
    flag_name: str
    bands: tuple


BATCH = Preset("batch", month_as_number=False, flag_name="high_value_customer", bands=BATCH_SIGNAL_BANDS)
NOTEBOOK = Preset("notebook", month_as_number=True, flag_name="high_value_customers", bands=NOTEBOOK_SIGNAL_BANDS)


def filled(raw: DataFrame) -> DataFrame:
    """Rows with both keys, their gaps filled; the median signal is that of these rows."""
    keyed = drop_missing_keys(raw)
    median, _ = signal_median(keyed)
    return fill_with(fill_defaults(keyed), "signal_strength_dbm", median)


def clean(raw: DataFrame) -> DataFrame:
    """Batch cleaning in its fixed order.

    Drop keyless rows; fill duration, data and tower; fill the signal with
    the exact median of the rows left; drop exact duplicates; parse the call
    time and drop rows without one; normalise flags, case and phones.
    """
    return normalize_fields(parse_timestamps(deduplicate(filled(raw)))).select(CLEAN_NAMES)


def recovered(raw: DataFrame, layouts: tuple[str, ...] = KNOWN_TIME_LAYOUTS) -> DataFrame:
    """Cleaned rows that :func:`clean` drops only because their time is in another of ``layouts``.

    ``time_format`` names the layout that was used.
    """
    text = F.col("call_timestamp")
    used = F.coalesce(*[F.when(parse_call_time(text, (layout,)).isNotNull(), F.lit(layout)) for layout in layouts])
    lost = deduplicate(filled(raw)).where(parse_call_time(text).isNull()).withColumn("time_format", used)
    read = lost.where(F.col("time_format").isNotNull()).withColumn("call_timestamp", parse_call_time(text, layouts))
    return normalize_fields(read).select(*CLEAN_NAMES, "time_format")


def validate(raw: DataFrame) -> DataFrame:
    """Cleaned rows with the phone and signal validity flags."""
    return add_validity_flags(clean(raw))


def revenue_threshold(validated: DataFrame) -> tuple[float | None, int]:
    """Exact 0.8 quantile of non-null revenue and the number of values."""
    (threshold,), n = exact_quantiles(validated, "revenue_naira", [HIGH_VALUE_QUANTILE])
    return threshold, n


def _features(validated: DataFrame, threshold: float | None, preset: Preset) -> DataFrame:
    return add_features(
        validated, threshold, month_as_number=preset.month_as_number, flag_name=preset.flag_name, bands=preset.bands
    )


def enrich(validated: DataFrame, preset: Preset = BATCH) -> DataFrame:
    """Add the feature columns; the threshold comes from the same rows.

    The validated rows feed both the quantile and the output, so they are
    stored once instead of being cleaned twice.
    """
    kept = saved(validated, "validated-calls")
    threshold, _ = revenue_threshold(kept)
    log.info("high-value threshold: %s", threshold)
    return _features(kept, threshold, preset)


def described(raw: DataFrame) -> DataFrame:
    """The batch job's rows without the per-call value flag, which alone needs a pass over all revenues."""
    rows = _features(validate(raw), None, BATCH)
    return rows.select([c for c in ENRICHED_NAMES if c != BATCH.flag_name])


def enriched(raw: DataFrame) -> DataFrame:
    """The batch job's output rows: 13 cleaned columns, 2 flags, 6 features."""
    return enrich(validate(raw)).select(ENRICHED_NAMES)


def notebook_enriched(raw: DataFrame, drop_bad_timestamps: bool = False) -> DataFrame:
    """The notebook variant.

    The call time is parsed first.  If any non-null time does not parse the
    run fails before anything else runs, unless ``drop_bad_timestamps``
    removes those rows first.  Null times are kept.  Duplicates compare the
    parsed time.  A missing call_type or network_type column is skipped.
    """
    if drop_bad_timestamps:
        ts = F.col("call_timestamp")
        raw = raw.where(ts.isNull() | parse_call_time(ts).isNotNull())
    elif bad_timestamp_rows(raw).limit(1).count() > 0:
        raise ValueError("call_timestamp holds text that is not yyyy-MM-dd HH:mm:ss")
    parsed = parse_timestamps(raw, drop_unparsed=False)
    flagged = add_validity_flags(normalize_fields(deduplicate(filled(parsed))))
    out = enrich(flagged, NOTEBOOK)
    names = [n for n in CLEAN_NAMES if n in out.columns]
    return out.select(
        names
        + ["phone_valid", "signal_valid", "call_duration_minutes", "call_month", "call_hour",
           "day_of_week", NOTEBOOK.flag_name, "signal_quality"]
    )


# Jobs over a folder of tables ------------------------------------------------


def cleaned_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned raw call records."""
    return clean(read_raw_records(spark, tables_dir))


def recovered_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calls that other known time formats would add to the cleaned records."""
    return recovered(read_raw_records(spark, tables_dir))


def validated_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned records with validity flags; logs the invalid counts."""
    out = saved(validate(read_raw_records(spark, tables_dir)), "validated-calls")
    counts = validation_counts(out).first()
    log.info("invalid phones: %d, invalid signals: %d", counts["invalid_phones"], counts["invalid_signals"])
    return out


def validation_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total rows, valid and invalid phones and invalid signals."""
    return validation_counts(validate(read_raw_records(spark, tables_dir)))


def enriched_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The enriched records the batch job lands."""
    return enriched(read_raw_records(spark, tables_dir))


def described_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The enriched records without the per-call value flag."""
    return described(read_raw_records(spark, tables_dir))


def notebook_calls(spark: SparkSession, tables_dir: str, drop_bad_timestamps: bool = True) -> DataFrame:
    """The notebook variant over the raw batch, bad time text removed first."""
    return notebook_enriched(read_raw_records(spark, tables_dir), drop_bad_timestamps)


def signal_median_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The median used to fill missing signals and how many readings it covers."""
    keyed = drop_missing_keys(read_raw_records(spark, tables_dir))
    median, _ = signal_median(keyed)
    return keyed.agg(
        F.lit(median).cast("double").alias("median_signal"),
        F.count("signal_strength_dbm").alias("non_null_signals"),
    )


def revenue_threshold_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The high-value threshold, the revenue values behind it and calls above it."""
    validated = saved(validate(read_raw_records(spark, tables_dir)).select("revenue_naira"), "revenues")
    threshold, n = revenue_threshold(validated)
    above = F.col("revenue_naira") > F.lit(threshold).cast("double")
    return validated.agg(
        F.lit(threshold).cast("double").alias("threshold"),
        F.lit(n).cast("bigint").alias("revenue_rows"),
        F.count_if(F.coalesce(above, F.lit(False))).alias("high_value_calls"),
    )
