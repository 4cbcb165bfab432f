"""DuckDB SQL stating what the landed-table merge and conformance jobs return."""

from callstar.plans.feed_sql import _PARSED_TS, FEED_CTE

_LANDED = (
    "call_id, customer_id, phone_number, tower_id, call_type, call_duration_seconds, data_usage_mb, "
    "signal_strength_dbm, call_timestamp, call_success, revenue_naira, network_type, roaming, phone_valid, "
    "signal_valid, call_duration_minutes, call_month, call_hour, day_of_week, high_value_customers, signal_quality"
)
_COMPARED = [c.strip() for c in _LANDED.split(",") if c.strip() != "high_value_customers"]

UPDATES_CTE = FEED_CTE + f"""
, src AS (
  SELECT * FROM scanned
  WHERE call_id IS NOT NULL AND customer_id IS NOT NULL AND phone_number IS NOT NULL AND {_PARSED_TS} IS NOT NULL
), latest AS (
  SELECT * FROM src
  QUALIFY row_number() OVER (PARTITION BY call_id ORDER BY arrived_at DESC, file_name DESC, line_no DESC) = 1
), cut AS (
  SELECT quantile_cont(revenue_naira, 0.8) AS t FROM cdr_landed
), norm AS (
  SELECT call_id, customer_id,
         regexp_replace(regexp_replace(phone_number, '[^0-9]', '', 'g'), '^234', '0') AS phone_number,
         coalesce(tower_id, 'UNKNOWN') AS tower_id,
         array_to_string(list_transform(regexp_extract_all(call_type, '\\p{{L}}+|\\P{{L}}+'),
             lambda w: CASE WHEN regexp_matches(w, '^\\p{{L}}') THEN upper(w[1]) || lower(w[2:]) ELSE w END), '')
           AS call_type,
         coalesce(call_duration_seconds, 0.0) AS call_duration_seconds,
         coalesce(data_usage_mb, 0.0) AS data_usage_mb, signal_strength_dbm,
         {_PARSED_TS} AS call_timestamp,
         CASE WHEN lower(call_success) IN ('yes', 'true', '1', 'y') THEN true
              WHEN lower(call_success) IN ('no', 'false', '0', 'n') THEN false END AS call_success,
         revenue_naira, upper(network_type) AS network_type,
         CASE WHEN lower(roaming) IN ('yes', 'true', '1', 'y') THEN true
              WHEN lower(roaming) IN ('no', 'false', '0', 'n') THEN false END AS roaming
  FROM latest
), upd AS (
  SELECT *, coalesce(regexp_full_match(phone_number, '[0-9]{{11}}'), false) AS phone_valid,
         signal_strength_dbm BETWEEN -120 AND -30 AS signal_valid,
         round_even(call_duration_seconds / 60 * 100, 0) / 100 AS call_duration_minutes,
         CAST(month(call_timestamp) AS BIGINT) AS call_month, CAST(hour(call_timestamp) AS BIGINT) AS call_hour,
         dayname(call_timestamp) AS day_of_week,
         coalesce(revenue_naira > (SELECT t FROM cut), false) AS high_value_customers,
         CASE WHEN signal_strength_dbm IS NULL THEN 'Unknown' WHEN signal_strength_dbm >= -40 THEN 'Excellent'
              WHEN signal_strength_dbm >= -70 THEN 'Good' WHEN signal_strength_dbm >= -100 THEN 'Fair'
              ELSE 'Poor' END AS signal_quality
  FROM norm
), merged AS (
  SELECT {_LANDED} FROM cdr_landed WHERE call_id IS NULL OR call_id NOT IN (SELECT call_id FROM upd)
  UNION ALL
  SELECT {_LANDED} FROM upd
)
"""

LANDED_UPSERT_SQL = UPDATES_CTE + "SELECT * FROM merged"

LANDED_CHANGE_SUMMARY_SQL = UPDATES_CTE + f"""
, matched AS (
  SELECT u.call_id, bool_or({" OR ".join(f"l.{c} IS DISTINCT FROM u.{c}" for c in _COMPARED)}) AS differs
  FROM upd u JOIN cdr_landed l ON l.call_id = u.call_id GROUP BY u.call_id
)
SELECT count(*) FILTER (WHERE m.differs IS NULL) AS inserted,
       count(*) FILTER (WHERE m.differs) AS updated,
       count(*) FILTER (WHERE NOT m.differs) AS unchanged,
       (SELECT count(*) FROM merged) AS rows_after
FROM upd u LEFT JOIN matched m ON m.call_id = u.call_id"""

_CHECKS = {
    "call_id": "NOT regexp_full_match(call_id, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')",
    "customer_id": "length(customer_id) > 255",
    "tower_id": "length(tower_id) > 255",
    "phone_number": "length(phone_number) > 20",
    "call_type": "length(call_type) > 10",
    "network_type": "length(network_type) > 10",
    "day_of_week": "length(day_of_week) > 10",
    "signal_quality": "length(signal_quality) > 10",
    "signal_strength_dbm": "NOT (round(signal_strength_dbm) BETWEEN -2147483648 AND 2147483647)",
    "call_month": "NOT (round(call_month) BETWEEN -2147483648 AND 2147483647)",
    "call_hour": "NOT (round(call_hour) BETWEEN -2147483648 AND 2147483647)",
    "revenue_naira": "NOT (abs(round(revenue_naira, 2)) < 100000000)",
}

CONFORM_SCHEMA_SQL = " UNION ALL ".join(
    f"SELECT call_id, '{c}' AS column_name, CAST({c} AS VARCHAR) AS value FROM cdr_landed "
    f"WHERE {c} IS NOT NULL AND {cond}"
    for c, cond in _CHECKS.items()
)

_CONFORMED = ", ".join(
    f"CASE WHEN {c} IS NULL OR {_CHECKS[c]} THEN NULL ELSE {value} END AS {c}" if c in _CHECKS else c
    for c in (name.strip() for name in _LANDED.split(","))
    for value in [{
        "call_id": "lower(call_id)",
        "signal_strength_dbm": "CAST(round(signal_strength_dbm) AS INTEGER)",
        "call_month": "CAST(call_month AS INTEGER)",
        "call_hour": "CAST(call_hour AS INTEGER)",
        "revenue_naira": "CAST(CAST(revenue_naira AS VARCHAR) AS DECIMAL(10,2))",
    }.get(c, c)]
)

LANDING_TABLE_SQL = f"""
WITH conformed AS (SELECT DISTINCT {_CONFORMED} FROM cdr_landed)
SELECT * FROM conformed WHERE call_id IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY call_id) = 1"""
