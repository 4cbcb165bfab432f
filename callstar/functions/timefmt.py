"""Call time parsing and calendar features."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# The one call time layout accepted unless a job names others.
CALL_TIME_LAYOUT = "yyyy-MM-dd HH:mm:ss"
# Layouts in which switches are known to write call times.
KNOWN_TIME_LAYOUTS = (CALL_TIME_LAYOUT, "yyyy-MM-dd'T'HH:mm:ss", "dd/MM/yyyy HH:mm")


def _parse_layout(col: Column, layout: str) -> Column:
    text = layout.replace("'", "")

    def part(letters: str) -> Column:
        return F.substring(col, text.index(letters) + 1, len(letters))

    seconds = part("ss") if "ss" in text else F.lit("0")
    return F.when(
        col.rlike(r"\A" + re.sub("[yMdHms]", lambda _: r"\d", re.escape(text)) + r"\z"),
        F.try_make_timestamp_ntz(
            *[part(p).cast("int") for p in ("yyyy", "MM", "dd", "HH", "mm")], seconds.cast("decimal(16,6)")
        ),
    )


def parse_call_time(col: Column, layouts: tuple[str, ...] = (CALL_TIME_LAYOUT,)) -> Column:
    """Parse zero-padded time text as a zoneless timestamp, by the first layout that it fits.

    The whole text must match and name a real calendar date and time;
    anything else gives null.  A layout without seconds means second 0.
    Building the value from its parts keeps the session time zone (and its
    daylight-saving gaps) out of the result.
    """
    return F.coalesce(*[_parse_layout(col, layout) for layout in layouts])


def duration_minutes(seconds: Column) -> Column:
    """Seconds / 60 to two decimals, rounding half to even on the scaled value."""
    return F.rint(seconds / 60 * 100) / 100


def month_name(ts: Column) -> Column:
    """Full English month name (``April``)."""
    return F.date_format(ts, "MMMM")


def day_name(ts: Column) -> Column:
    """Full English day name (``Monday``)."""
    return F.date_format(ts, "EEEE")


def date_key(ts: Column) -> Column:
    """Integer date key yyyyMMdd of a date or timestamp."""
    return (F.year(ts) * 10000 + F.month(ts) * 100 + F.dayofmonth(ts)).cast("int")


def year_month(ts: Column) -> Column:
    """Calendar month as ``yyyy-MM`` text."""
    return F.date_format(ts, "yyyy-MM")
