"""DuckDB SQL stating what the raw-batch profiles return."""

from callstar.plans.etl_sql import CLEANED_CTE

RAW_COLUMN_NAMES = (
    "call_id", "customer_id", "phone_number", "tower_id", "call_type", "call_duration_seconds", "data_usage_mb",
    "signal_strength_dbm", "call_timestamp", "call_success", "revenue_naira", "network_type", "roaming",
)
_ALL = ", ".join(RAW_COLUMN_NAMES)

PREVIEW_SQL = f"""
SELECT {_ALL} FROM cdr_raw
ORDER BY call_id ASC NULLS LAST, {", ".join(c + " ASC NULLS FIRST" for c in RAW_COLUMN_NAMES[1:])}
LIMIT 5"""

PROFILE_SHAPE_SQL = "SELECT count(*) AS row_count, CAST(13 AS INTEGER) AS column_count FROM cdr_raw"

PROFILE_COLUMNS_SQL = " UNION ALL ".join(
    f"SELECT CAST({i + 1} AS INTEGER) AS position, '{c}' AS column_name, "
    f"'{'double' if c in ('call_duration_seconds', 'data_usage_mb', 'signal_strength_dbm', 'revenue_naira') else 'string'}'"
    f" AS data_type, count({c}) AS non_null FROM cdr_raw"
    for i, c in enumerate(RAW_COLUMN_NAMES)
)

PROFILE_NULLS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count FROM cdr_raw"
    for c in RAW_COLUMN_NAMES
)

PROFILE_MISSING_PCT_SQL = f"""
WITH n AS (SELECT {" + ".join(f"count(*) FILTER (WHERE {c} IS NULL)" for c in RAW_COLUMN_NAMES)} AS nulls,
                  count(*) AS rows FROM cdr_raw)
SELECT nulls AS null_cells, rows * 13 AS total_cells,
       CASE WHEN rows > 0 THEN round_even(nulls * 100.0 / (rows * 13), 2) END AS missing_pct FROM n"""

DUPLICATE_COUNT_SQL = f"""
WITH g AS (SELECT {_ALL}, count(*) AS n FROM cdr_raw GROUP BY ALL)
SELECT coalesce(sum(n - 1), 0) AS duplicate_rows, count(*) FILTER (WHERE n > 1) AS duplicate_groups FROM g"""

DUPLICATE_ROWS_SQL = f"""
WITH g AS (SELECT {_ALL}, count(*) AS n FROM cdr_raw GROUP BY ALL)
SELECT {_ALL} FROM g, range(n) r(i) WHERE n > 1"""

VALUE_COUNTS_SQL = """
SELECT call_type AS value, count(*) AS count FROM cdr_raw WHERE call_type IS NOT NULL
GROUP BY call_type ORDER BY count DESC, value ASC"""

CATEGORY_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS value, count(*) AS count FROM cdr_raw WHERE {c} IS NOT NULL GROUP BY {c}"
    for c in ("call_success", "roaming", "call_type", "network_type")
)

NEGATIVE_DURATIONS_SQL = f"SELECT {_ALL} FROM cdr_raw WHERE call_duration_seconds < 0"

LENGTH_HISTOGRAM_SQL = """
SELECT CAST(length(phone_number) AS INTEGER) AS length, count(*) AS count FROM cdr_raw
WHERE phone_number IS NOT NULL GROUP BY 1"""

CLEAN_LENGTH_HISTOGRAM_SQL = CLEANED_CTE + """
SELECT CAST(length(phone_number) AS INTEGER) AS length, count(*) AS count FROM cleaned
WHERE phone_number IS NOT NULL GROUP BY 1"""

LENGTH_FILTER_SQL = "SELECT phone_number FROM cdr_raw WHERE length(phone_number) = 14"

COERCE_FLAG_SQL = CLEANED_CTE + """
SELECT coalesce(signal_valid, false) AS flag, count(*) AS count FROM validated GROUP BY 1"""
