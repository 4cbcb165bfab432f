"""Column lists and types of the call record tables."""

from __future__ import annotations

# The 13 columns of a raw call record batch, in landing-table order, with the
# Spark type each is read as.  Flags and times stay text until cleaned.
RAW_COLUMNS: list[tuple[str, str]] = [
    ("call_id", "string"),
    ("customer_id", "string"),
    ("phone_number", "string"),
    ("tower_id", "string"),
    ("call_type", "string"),
    ("call_duration_seconds", "double"),
    ("data_usage_mb", "double"),
    ("signal_strength_dbm", "double"),
    ("call_timestamp", "string"),
    ("call_success", "string"),
    ("revenue_naira", "double"),
    ("network_type", "string"),
    ("roaming", "string"),
]
RAW_NAMES = [n for n, _ in RAW_COLUMNS]
NUMERIC_RAW = [n for n, t in RAW_COLUMNS if t == "double"]

# Types of the same 13 columns once cleaned.
CLEAN_COLUMNS: list[tuple[str, str]] = [
    (n, {"call_timestamp": "timestamp_ntz", "call_success": "boolean", "roaming": "boolean"}.get(n, t))
    for n, t in RAW_COLUMNS
]
CLEAN_NAMES = [n for n, _ in CLEAN_COLUMNS]

VALIDITY_COLUMNS = [("phone_valid", "boolean"), ("signal_valid", "boolean")]

# Derived columns of the enriched (landed) records, batch layout.
FEATURE_COLUMNS = [
    ("call_duration_minutes", "double"),
    ("call_month", "string"),
    ("call_hour", "int"),
    ("day_of_week", "string"),
    ("high_value_customer", "boolean"),
    ("signal_quality", "string"),
]
ENRICHED_COLUMNS = CLEAN_COLUMNS + VALIDITY_COLUMNS + FEATURE_COLUMNS
ENRICHED_NAMES = [n for n, _ in ENRICHED_COLUMNS]

# The landed call table as an earlier load stored it (notebook layout).
LANDED_COLUMNS = CLEAN_COLUMNS + VALIDITY_COLUMNS + [
    ("call_duration_minutes", "double"),
    ("call_month", "bigint"),
    ("call_hour", "bigint"),
    ("day_of_week", "string"),
    ("high_value_customers", "boolean"),
    ("signal_quality", "string"),
]
LANDED_NAMES = [n for n, _ in LANDED_COLUMNS]


def ddl(columns: list[tuple[str, str]]) -> str:
    """A DDL schema string for a column list."""
    return ", ".join(f"{n} {t}" for n, t in columns)
