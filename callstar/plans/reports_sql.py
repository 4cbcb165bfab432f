"""DuckDB SQL stating what the flat (enriched-table) reports return."""

from callstar.plans.etl_sql import CLEANED_CTE

CUSTOMER_MONTHLY_USAGE_SQL = CLEANED_CTE + """
SELECT customer_id, strftime(call_timestamp, '%Y-%m') AS month, count(*) AS calls,
       CAST(sum(CAST(call_duration_seconds AS DECIMAL(20,6))) AS DOUBLE) / 60 AS minutes,
       CAST(sum(CAST(data_usage_mb AS DECIMAL(20,6))) AS DOUBLE) AS data_mb,
       CAST(sum(CAST(revenue_naira AS DECIMAL(20,6))) AS DOUBLE) AS revenue
FROM enriched WHERE customer_id IS NOT NULL GROUP BY 1, 2"""

TOWER_SIGNAL_REPORT_SQL = CLEANED_CTE + """
SELECT CASE WHEN tower_id IS NULL OR tower_id LIKE 'INVALID%' THEN 'UNKNOWN' ELSE tower_id END AS tower_id,
       count(*) AS calls, avg(signal_strength_dbm) AS mean_signal,
       count(*) FILTER (WHERE signal_valid = false) AS invalid_signals, count(*) FILTER (WHERE signal_quality = 'Poor') AS poor_calls,
       count(*) FILTER (WHERE signal_quality = 'Poor') / count(*) AS poor_share
FROM enriched GROUP BY 1"""

ROAMING_SHARE_SQL = CLEANED_CTE + """
SELECT network_type, count(*) AS calls, count(roaming) AS known, count(*) FILTER (WHERE roaming) AS roaming_calls,
       CASE WHEN count(roaming) > 0 THEN count(*) FILTER (WHERE roaming) / count(roaming) END AS roaming_share
FROM enriched GROUP BY network_type"""

PHONE_SHARING_SQL = CLEANED_CTE + """
SELECT phone_number, count(DISTINCT customer_id) AS customers, count(*) AS calls, bool_or(phone_valid) AS phone_valid
FROM enriched WHERE customer_id IS NOT NULL AND phone_number IS NOT NULL
GROUP BY phone_number HAVING count(DISTINCT customer_id) >= 2"""

HIGH_VALUE_CUSTOMERS_SQL = CLEANED_CTE + """
SELECT customer_id, count(*) AS calls, count(*) FILTER (WHERE high_value_customer) AS high_value_calls,
       count(*) FILTER (WHERE high_value_customer) / count(*) AS high_value_share,
       CAST(sum(CAST(CASE WHEN high_value_customer THEN revenue_naira END AS DECIMAL(20,6))) AS DOUBLE) AS high_value_revenue
FROM enriched WHERE customer_id IS NOT NULL
GROUP BY customer_id HAVING count(*) FILTER (WHERE high_value_customer) > 0"""

RAW_CALL_ID_CONFLICTS_SQL = """
WITH contents AS (
  SELECT call_id, customer_id, phone_number, tower_id, call_type, call_duration_seconds, data_usage_mb,
         signal_strength_dbm, call_timestamp, call_success, revenue_naira, network_type, roaming, count(*) AS n
  FROM cdr_raw WHERE call_id IS NOT NULL
  GROUP BY ALL
)
SELECT call_id, count(*) AS versions, sum(n) AS rows, count(DISTINCT revenue_naira) AS revenue_values
FROM contents GROUP BY call_id HAVING count(*) > 1"""

LANDED_KEY_CHECK_SQL = """
WITH contents AS (
  SELECT *, count(*) AS n FROM cdr_landed GROUP BY ALL
)
SELECT call_id, sum(n) AS occurrences, count(*) = 1 AS identical
FROM contents GROUP BY call_id HAVING call_id IS NULL OR sum(n) > 1"""

DAILY_DATA_QUALITY_SQL = r"""
WITH r AS (
  SELECT *, CAST(CASE WHEN regexp_full_match(call_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                      THEN try_strptime(call_timestamp, '%Y-%m-%d %H:%M:%S') END AS DATE) AS call_date,
         regexp_replace(regexp_replace(phone_number, '[^0-9]', '', 'g'), '^234', '0') AS phone
  FROM cdr_raw
)
SELECT call_date, count(*) AS rows,
       count(*) FILTER (WHERE customer_id IS NULL OR phone_number IS NULL) AS missing_keys,
       count(*) FILTER (WHERE phone_number IS NOT NULL AND NOT regexp_full_match(phone, '[0-9]{11}')) AS invalid_phones,
       count(*) FILTER (WHERE NOT (signal_strength_dbm BETWEEN -120 AND -30)) AS invalid_signals,
       count(*) FILTER (WHERE signal_strength_dbm IS NULL) AS missing_signals,
       count(*) FILTER (WHERE call_duration_seconds < 0) AS negative_durations,
       count(*) FILTER (WHERE (call_success IS NOT NULL
                               AND lower(call_success) NOT IN ('yes', 'true', '1', 'y', 'no', 'false', '0', 'n'))
                           OR (roaming IS NOT NULL
                               AND lower(roaming) NOT IN ('yes', 'true', '1', 'y', 'no', 'false', '0', 'n')))
         AS unreadable_flags
FROM r GROUP BY call_date"""
