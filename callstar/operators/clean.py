"""Cleaning steps for raw call records, each a DataFrame -> DataFrame.

Their order matters: the signal median is taken after the key drop but
before de-duplication, and duplicates are compared after the default fills
but before text normalisation (so ``voice`` and ``VOICE`` both survive).
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callstar.functions import normalize_phone, parse_call_time, title_case, to_flag
from callstar.operators.quantiles import exact_quantiles

log = logging.getLogger(__name__)

KEY_COLUMNS = ("customer_id", "phone_number")
ZERO_FILLED = ("call_duration_seconds", "data_usage_mb")
UNKNOWN_TOWER = "UNKNOWN"


def drop_missing_keys(df: DataFrame, keys=KEY_COLUMNS) -> DataFrame:
    """Drop rows whose customer or phone is null."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return df.where(cond)


def fill_defaults(df: DataFrame, zero_filled=ZERO_FILLED, tower_default: str = UNKNOWN_TOWER) -> DataFrame:
    """Null duration and data become 0; a null tower becomes ``UNKNOWN``."""
    cols = {c: F.coalesce(F.col(c), F.lit(0.0)) for c in zero_filled}
    cols["tower_id"] = F.coalesce(F.col("tower_id"), F.lit(tower_default))
    return df.withColumns(cols)


def signal_median(df: DataFrame, column: str = "signal_strength_dbm") -> tuple[float | None, int]:
    """Exact median of the non-null readings (mean of the middle two when even)."""
    (median,), n = exact_quantiles(df, column, [0.5])
    return median, n


def fill_with(df: DataFrame, column: str, value) -> DataFrame:
    """Replace nulls of ``column`` with a constant (nothing to do for None)."""
    if value is None:
        return df
    return df.withColumn(column, F.coalesce(F.col(column), F.lit(value).cast("double")))


def deduplicate(df: DataFrame) -> DataFrame:
    """Keep one row of each group equal in every column, null equal to null.

    Spark plans this as a hash aggregate with a map-side partial step, so a
    value repeated millions of times collapses before the shuffle.
    """
    return df.dropDuplicates()


def parse_timestamps(df: DataFrame, column: str = "call_timestamp", drop_unparsed: bool = True) -> DataFrame:
    """Parse the call time; with ``drop_unparsed`` drop null or bad rows."""
    out = df.withColumn(column, parse_call_time(F.col(column)))
    return out.where(F.col(column).isNotNull()) if drop_unparsed else out


def bad_timestamp_rows(df: DataFrame, column: str = "call_timestamp") -> DataFrame:
    """Rows whose non-null call time text does not parse."""
    return df.where(F.col(column).isNotNull() & parse_call_time(F.col(column)).isNull())


def normalize_fields(df: DataFrame) -> DataFrame:
    """Flags to booleans, call type title case, network upper case, phone digits.

    A missing ``call_type`` or ``network_type`` column is left out.
    """
    cols = {
        "call_success": to_flag(F.col("call_success")),
        "roaming": to_flag(F.col("roaming")),
        "phone_number": normalize_phone(F.col("phone_number")),
    }
    if "call_type" in df.columns:
        cols["call_type"] = title_case(F.col("call_type"))
    if "network_type" in df.columns:
        cols["network_type"] = F.upper(F.col("network_type"))
    return df.withColumns(cols)
