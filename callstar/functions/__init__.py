"""Column expressions (Column -> Column), all built from Spark's own functions."""

from callstar.functions.flags import to_flag
from callstar.functions.money import exact_money, money_sum
from callstar.functions.phone import normalize_phone, phone_is_valid
from callstar.functions.signal import (
    BATCH_SIGNAL_BANDS,
    NOTEBOOK_SIGNAL_BANDS,
    signal_band,
    signal_is_valid,
)
from callstar.functions.text import title_case
from callstar.functions.timefmt import (
    CALL_TIME_LAYOUT,
    KNOWN_TIME_LAYOUTS,
    date_key,
    day_name,
    duration_minutes,
    month_name,
    parse_call_time,
    year_month,
)

__all__ = [
    "BATCH_SIGNAL_BANDS",
    "CALL_TIME_LAYOUT",
    "KNOWN_TIME_LAYOUTS",
    "NOTEBOOK_SIGNAL_BANDS",
    "date_key",
    "day_name",
    "duration_minutes",
    "exact_money",
    "money_sum",
    "month_name",
    "normalize_phone",
    "parse_call_time",
    "phone_is_valid",
    "signal_band",
    "signal_is_valid",
    "title_case",
    "to_flag",
    "year_month",
]
