"""Derived time, revenue and signal columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callstar.functions import BATCH_SIGNAL_BANDS, day_name, duration_minutes, month_name, signal_band


def high_value_flag(revenue, threshold: float | None):
    """True when revenue is strictly above the threshold; null revenue is false."""
    if threshold is None:
        return F.lit(False)
    return F.coalesce(revenue > F.lit(threshold), F.lit(False))


def add_features(
    df: DataFrame,
    threshold: float | None,
    *,
    month_as_number: bool = False,
    hour_type: str = "int",
    flag_name: str = "high_value_customer",
    bands=BATCH_SIGNAL_BANDS,
) -> DataFrame:
    """Add minutes, month, hour, weekday, the per-call value flag and signal band."""
    ts = F.col("call_timestamp")
    month = F.month(ts).cast(hour_type) if month_as_number else month_name(ts)
    return df.withColumns(
        {
            "call_duration_minutes": duration_minutes(F.col("call_duration_seconds")),
            "call_month": month,
            "call_hour": F.hour(ts).cast(hour_type),
            "day_of_week": day_name(ts),
            flag_name: high_value_flag(F.col("revenue_naira"), threshold),
            "signal_quality": signal_band(F.col("signal_strength_dbm"), bands),
        }
    )
