"""DuckDB SQL stating what the cleaning, validation and enrichment jobs return.

The statements read tables registered under their own names and are used
by the tests as an independent statement of each job's result.  Each is one
query: a chain of CTEs ending in the job's output.
"""

# Cleaned rows of cdr_raw (batch order: key drop, fills with the exact
# median, de-duplication, strict time parse, flag/case/phone normalisation).
_NORMALIZED = r"""call_id, customer_id,
         regexp_replace(regexp_replace(phone_number, '[^0-9]', '', 'g'), '^234', '0') AS phone_number,
         tower_id,
         array_to_string(list_transform(regexp_extract_all(call_type, '\p{L}+|\P{L}+'),
             lambda w: CASE WHEN regexp_matches(w, '^\p{L}') THEN upper(w[1]) || lower(w[2:]) ELSE w END), '')
           AS call_type,
         call_duration_seconds, data_usage_mb, signal_strength_dbm, call_timestamp,
         CASE WHEN lower(call_success) IN ('yes', 'true', '1', 'y') THEN true
              WHEN lower(call_success) IN ('no', 'false', '0', 'n') THEN false END AS call_success,
         revenue_naira, upper(network_type) AS network_type,
         CASE WHEN lower(roaming) IN ('yes', 'true', '1', 'y') THEN true
              WHEN lower(roaming) IN ('no', 'false', '0', 'n') THEN false END AS roaming"""

CLEANED_CTE = r"""
WITH keyed AS (
  SELECT * FROM cdr_raw WHERE customer_id IS NOT NULL AND phone_number IS NOT NULL
), signal_median AS (
  SELECT quantile_cont(signal_strength_dbm, 0.5) AS m FROM keyed
), filled AS (
  SELECT call_id, customer_id, phone_number, coalesce(tower_id, 'UNKNOWN') AS tower_id, call_type,
         coalesce(call_duration_seconds, 0.0) AS call_duration_seconds,
         coalesce(data_usage_mb, 0.0) AS data_usage_mb,
         coalesce(signal_strength_dbm, (SELECT m FROM signal_median)) AS signal_strength_dbm,
         call_timestamp, call_success, revenue_naira, network_type, roaming
  FROM keyed
), deduped AS (
  SELECT DISTINCT * FROM filled
), parsed AS (
  SELECT * REPLACE (
    CASE WHEN regexp_full_match(call_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
         THEN try_strptime(call_timestamp, '%Y-%m-%d %H:%M:%S') END AS call_timestamp)
  FROM deduped
), cleaned AS (
  SELECT """ + _NORMALIZED + r"""
  FROM parsed WHERE call_timestamp IS NOT NULL
), validated AS (
  SELECT *, coalesce(regexp_full_match(phone_number, '[0-9]{11}'), false) AS phone_valid,
         signal_strength_dbm BETWEEN -120 AND -30 AS signal_valid
  FROM cleaned
), revenue_cut AS (
  SELECT quantile_cont(revenue_naira, 0.8) AS t, count(revenue_naira) AS n FROM validated
), enriched AS (
  SELECT *, round_even(call_duration_seconds / 60 * 100, 0) / 100 AS call_duration_minutes,
         monthname(call_timestamp) AS call_month,
         CAST(hour(call_timestamp) AS INTEGER) AS call_hour,
         dayname(call_timestamp) AS day_of_week,
         coalesce(revenue_naira > (SELECT t FROM revenue_cut), false) AS high_value_customer,
         CASE WHEN signal_strength_dbm IS NULL THEN 'Unknown'
              WHEN signal_strength_dbm >= -70 THEN 'Excellent'
              WHEN signal_strength_dbm >= -90 THEN 'Good'
              WHEN signal_strength_dbm >= -110 THEN 'Fair' ELSE 'Poor' END AS signal_quality
  FROM validated
)
"""

CLEANED_CALLS_SQL = CLEANED_CTE + "SELECT * FROM cleaned"

RECOVERED_CALLS_SQL = CLEANED_CTE + r"""
, reread AS (
  SELECT d.* EXCLUDE (call_timestamp), t.call_timestamp, t.time_format
  FROM deduped d, LATERAL (
    SELECT CASE WHEN regexp_full_match(d.call_timestamp, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}')
                THEN try_strptime(d.call_timestamp, '%Y-%m-%dT%H:%M:%S')
                WHEN regexp_full_match(d.call_timestamp, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}')
                THEN try_strptime(d.call_timestamp, '%d/%m/%Y %H:%M') END AS call_timestamp,
           CASE WHEN contains(d.call_timestamp, 'T') THEN 'yyyy-MM-dd''T''HH:mm:ss' ELSE 'dd/MM/yyyy HH:mm' END AS time_format
  ) t
)
SELECT """ + _NORMALIZED + ", time_format FROM reread WHERE call_timestamp IS NOT NULL"
VALIDATED_CALLS_SQL = CLEANED_CTE + "SELECT * FROM validated"
ENRICHED_CALLS_SQL = CLEANED_CTE + "SELECT * FROM enriched"
VALIDATION_SUMMARY_SQL = CLEANED_CTE + """
SELECT count(*) AS total_rows, count(*) FILTER (WHERE phone_valid) AS valid_phones,
       count(*) FILTER (WHERE NOT phone_valid) AS invalid_phones, count(*) FILTER (WHERE signal_valid = false) AS invalid_signals
FROM validated"""
SIGNAL_MEDIAN_SQL = CLEANED_CTE + """
SELECT (SELECT m FROM signal_median) AS median_signal, count(signal_strength_dbm) AS non_null_signals FROM keyed"""
REVENUE_THRESHOLD_SQL = CLEANED_CTE + """
SELECT (SELECT t FROM revenue_cut) AS threshold, (SELECT n FROM revenue_cut) AS revenue_rows,
       count_if(revenue_naira > (SELECT t FROM revenue_cut)) AS high_value_calls
FROM validated"""

# The enriched rows as a CSV folder reads them back: empty text becomes null.
CSV_READ_BACK_SQL = CLEANED_CTE + """
SELECT * REPLACE (
  nullif(call_id, '') AS call_id, nullif(customer_id, '') AS customer_id, nullif(phone_number, '') AS phone_number,
  nullif(tower_id, '') AS tower_id, nullif(call_type, '') AS call_type, nullif(network_type, '') AS network_type)
FROM enriched"""

# The notebook variant with unparseable call-time text removed first: times
# parsed before anything else (nulls kept), duplicates compared on the
# parsed time, month as a number, the flag named high_value_customers and
# signal floors -40, -70, -100.
NOTEBOOK_CALLS_SQL = r"""
WITH parsed AS (
  SELECT * REPLACE (
    CASE WHEN regexp_full_match(call_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
         THEN try_strptime(call_timestamp, '%Y-%m-%d %H:%M:%S') END AS call_timestamp),
    call_timestamp AS ts_text
  FROM cdr_raw
), usable AS (
  SELECT * EXCLUDE (ts_text) FROM parsed WHERE ts_text IS NULL OR call_timestamp IS NOT NULL
), keyed AS (
  SELECT * FROM usable WHERE customer_id IS NOT NULL AND phone_number IS NOT NULL
), signal_median AS (
  SELECT quantile_cont(signal_strength_dbm, 0.5) AS m FROM keyed
), filled AS (
  SELECT call_id, customer_id, phone_number, coalesce(tower_id, 'UNKNOWN') AS tower_id, call_type,
         coalesce(call_duration_seconds, 0.0) AS call_duration_seconds,
         coalesce(data_usage_mb, 0.0) AS data_usage_mb,
         coalesce(signal_strength_dbm, (SELECT m FROM signal_median)) AS signal_strength_dbm,
         call_timestamp, call_success, revenue_naira, network_type, roaming
  FROM keyed
), deduped AS (
  SELECT DISTINCT * FROM filled
), cleaned AS (
  SELECT call_id, customer_id,
         regexp_replace(regexp_replace(phone_number, '[^0-9]', '', 'g'), '^234', '0') AS phone_number,
         tower_id,
         array_to_string(list_transform(regexp_extract_all(call_type, '\p{L}+|\P{L}+'),
             lambda w: CASE WHEN regexp_matches(w, '^\p{L}') THEN upper(w[1]) || lower(w[2:]) ELSE w END), '')
           AS call_type,
         call_duration_seconds, data_usage_mb, signal_strength_dbm, call_timestamp,
         CASE WHEN lower(call_success) IN ('yes', 'true', '1', 'y') THEN true
              WHEN lower(call_success) IN ('no', 'false', '0', 'n') THEN false END AS call_success,
         revenue_naira, upper(network_type) AS network_type,
         CASE WHEN lower(roaming) IN ('yes', 'true', '1', 'y') THEN true
              WHEN lower(roaming) IN ('no', 'false', '0', 'n') THEN false END AS roaming
  FROM deduped
), validated AS (
  SELECT *, coalesce(regexp_full_match(phone_number, '[0-9]{11}'), false) AS phone_valid,
         signal_strength_dbm BETWEEN -120 AND -30 AS signal_valid
  FROM cleaned
), revenue_cut AS (
  SELECT quantile_cont(revenue_naira, 0.8) AS t FROM validated
)
SELECT *, round_even(call_duration_seconds / 60 * 100, 0) / 100 AS call_duration_minutes,
       CAST(month(call_timestamp) AS INTEGER) AS call_month,
       CAST(hour(call_timestamp) AS INTEGER) AS call_hour,
       dayname(call_timestamp) AS day_of_week,
       coalesce(revenue_naira > (SELECT t FROM revenue_cut), false) AS high_value_customers,
       CASE WHEN signal_strength_dbm IS NULL THEN 'Unknown'
            WHEN signal_strength_dbm >= -40 THEN 'Excellent'
            WHEN signal_strength_dbm >= -70 THEN 'Good'
            WHEN signal_strength_dbm >= -100 THEN 'Fair' ELSE 'Poor' END AS signal_quality
FROM validated"""
