"""Signal strength validity and quality bands."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SIGNAL_MIN_DBM = -120
SIGNAL_MAX_DBM = -30

# Quality bands as (label, lowest dBm included), strongest first.
BATCH_SIGNAL_BANDS = (("Excellent", -70), ("Good", -90), ("Fair", -110))
NOTEBOOK_SIGNAL_BANDS = (("Excellent", -40), ("Good", -70), ("Fair", -100))
WEAKEST_BAND = "Poor"
MISSING_BAND = "Unknown"


def signal_is_valid(col: Column, low: float = SIGNAL_MIN_DBM, high: float = SIGNAL_MAX_DBM) -> Column:
    """True inside [low, high], false outside, null for a null reading."""
    return col.between(low, high)


def signal_band(col: Column, bands=BATCH_SIGNAL_BANDS) -> Column:
    """Label a reading with the first band whose floor it reaches.

    Validity is ignored: a reading above the valid range is still the top band.
    """
    expr = F.when(col.isNull(), F.lit(MISSING_BAND))
    for label, floor in bands:
        expr = expr.when(col >= floor, F.lit(label))
    return expr.otherwise(F.lit(WEAKEST_BAND))
