"""Validity flags; rows are flagged, never dropped."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callstar.functions import phone_is_valid, signal_is_valid

log = logging.getLogger(__name__)


def add_validity_flags(df: DataFrame) -> DataFrame:
    """Add ``phone_valid`` (11 ASCII digits) and ``signal_valid`` (-120..-30)."""
    return df.withColumns(
        {
            "phone_valid": phone_is_valid(F.col("phone_number")),
            "signal_valid": signal_is_valid(F.col("signal_strength_dbm")),
        }
    )


def validation_counts(df: DataFrame) -> DataFrame:
    """One row of totals; a null signal flag is not counted as invalid."""
    return df.agg(
        F.count("*").alias("total_rows"),
        F.count_if(F.col("phone_valid")).alias("valid_phones"),
        F.count_if(~F.col("phone_valid")).alias("invalid_phones"),
        F.count_if(F.col("signal_valid") == F.lit(False)).alias("invalid_signals"),
    )
