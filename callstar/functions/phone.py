"""Phone number normalisation and validity."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

COUNTRY_CODE = "234"  # Nigeria; a leading country code becomes the trunk 0
NATIONAL_DIGITS = 11


def normalize_phone(col: Column, country_code: str = COUNTRY_CODE) -> Column:
    """Keep ASCII digits only, then turn a leading country code into ``0``.

    Text without digits becomes the empty string; null stays null.
    """
    digits = F.regexp_replace(col, "[^0-9]", "")
    return F.regexp_replace(digits, f"^{country_code}", "0")


def phone_is_valid(col: Column, digits: int = NATIONAL_DIGITS) -> Column:
    """True for exactly ``digits`` ASCII digits; null or anything else is false."""
    return F.coalesce(col.rlike(rf"\A[0-9]{{{digits}}}\z"), F.lit(False))
