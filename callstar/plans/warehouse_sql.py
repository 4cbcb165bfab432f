"""DuckDB SQL stating what the star schema tables and star reports hold.

Builds on the enriched-calls CTE chain; run-date columns of the customer
and date dimensions are left out because they carry the run's clock.
"""

from callstar.plans.etl_sql import CLEANED_CTE

STAR_CTE = CLEANED_CTE + r"""
, d_call_type AS (
  SELECT row_number() OVER (ORDER BY call_type) AS call_type_sk, call_type, count(*) AS total_calls
  FROM enriched WHERE call_type IS NOT NULL GROUP BY call_type
), d_network_type AS (
  SELECT row_number() OVER (ORDER BY network_type) AS network_type_sk, network_type, count(*) AS "count"
  FROM enriched WHERE network_type IS NOT NULL GROUP BY network_type
), d_customer AS (
  SELECT row_number() OVER (ORDER BY customer_id) AS customer_sk, customer_id,
         CASE WHEN count(revenue_naira) > 0 AND sum(CAST(revenue_naira AS DECIMAL(20,6))) > 800 * count(revenue_naira) THEN 'Premium'
              WHEN count(revenue_naira) > 0 AND sum(CAST(revenue_naira AS DECIMAL(20,6))) > 300 * count(revenue_naira) THEN 'Standard'
              ELSE 'Basic' END AS customer_type,
         count(*) AS total_calls,
         CAST(sum(CAST(revenue_naira AS DECIMAL(20,6))) AS DOUBLE) AS total_revenue,
         count(DISTINCT phone_number) AS phone_count,
         DATE '9999-12-31' AS expiry_date, true AS is_current
  FROM enriched WHERE customer_id IS NOT NULL GROUP BY customer_id
), d_tower AS (
  SELECT row_number() OVER (ORDER BY tower_id) AS tower_sk, tower_id,
         CASE WHEN tower_id = 'UNKNOWN' THEN 'needs_repair' ELSE 'Active' END AS tower_status
  FROM (SELECT DISTINCT CASE WHEN tower_id IS NULL OR tower_id LIKE 'INVALID%' THEN 'UNKNOWN' ELSE tower_id END AS tower_id
        FROM enriched)
), d_phone AS (
  SELECT row_number() OVER (ORDER BY phone_number, phone_valid) AS phone_sk, phone_number, phone_valid,
         count(*) AS total_calls_from_phone,
         CAST(sum(CAST(revenue_naira AS DECIMAL(20,6))) AS DOUBLE) AS total_revenue_from_phone
  FROM enriched WHERE phone_number IS NOT NULL GROUP BY phone_number, phone_valid
), d_time AS (
  SELECT CAST(h AS INTEGER) AS time_sk, lpad(CAST(h AS VARCHAR), 2, '0') || ':00:00' AS time_value,
         CAST(h AS INTEGER) AS hour_24,
         CAST(CASE WHEN h = 0 THEN 12 WHEN h <= 12 THEN h ELSE h - 12 END AS INTEGER) AS hour_12,
         CASE WHEN h < 12 THEN 'AM' ELSE 'PM' END AS am_pm,
         CASE WHEN h BETWEEN 6 AND 11 THEN 'Morning' WHEN h BETWEEN 12 AND 17 THEN 'Afternoon'
              WHEN h BETWEEN 18 AND 21 THEN 'Evening' ELSE 'Night' END AS time_period,
         h BETWEEN 8 AND 17 AS is_business_hours
  FROM range(24) t(h)
), d_date AS (
  SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_sk, d AS full_date,
         CAST(dayofweek(d) AS INTEGER) AS day_of_week, dayname(d) AS day_name,
         CAST(day(d) AS INTEGER) AS day_of_month, CAST(dayofyear(d) AS INTEGER) AS day_of_year,
         CAST(weekofyear(d) AS INTEGER) AS week_of_year, CAST(month(d) AS INTEGER) AS month_num,
         monthname(d) AS month_name, CAST(quarter(d) AS INTEGER) AS quarter_num,
         CAST(year(d) AS INTEGER) AS year_num, dayofweek(d) IN (0, 6) AS is_weekend, false AS is_holiday,
         CAST(year(d) AS INTEGER) AS fiscal_year, CAST(quarter(d) AS INTEGER) AS fiscal_quarter
  FROM (SELECT CAST(g AS DATE) AS d FROM generate_series(DATE '2024-01-01', DATE '2024-12-31', INTERVAL 1 DAY) s(g))
), fact_rows AS (
  SELECT e.call_id, c.customer_sk, t.tower_sk, n.network_type_sk, p.phone_sk, ct.call_type_sk,
         dd.date_sk, CAST(hour(e.call_timestamp) AS INTEGER) AS time_sk,
         e.call_duration_seconds, e.revenue_naira, e.data_usage_mb, e.signal_strength_dbm,
         e.call_timestamp, e.call_success, e.roaming, e.tower_id AS landed_tower_id
  FROM enriched e
  JOIN d_date dd ON CAST(strftime(e.call_timestamp, '%Y%m%d') AS INTEGER) = dd.date_sk
  LEFT JOIN d_customer c ON e.customer_id = c.customer_id
  LEFT JOIN d_call_type ct ON e.call_type = ct.call_type
  LEFT JOIN d_network_type n ON e.network_type = n.network_type
  LEFT JOIN d_phone p ON e.phone_number = p.phone_number
  LEFT JOIN d_tower t ON coalesce(e.tower_id, 'UNKNOWN') = t.tower_id
  WHERE e.customer_id IS NOT NULL
), fact AS (
  SELECT row_number() OVER (ORDER BY call_timestamp NULLS FIRST, call_id NULLS FIRST, customer_sk NULLS FIRST,
           tower_sk NULLS FIRST, network_type_sk NULLS FIRST, phone_sk NULLS FIRST, call_type_sk NULLS FIRST,
           date_sk NULLS FIRST, time_sk NULLS FIRST, call_duration_seconds NULLS FIRST, revenue_naira NULLS FIRST,
           data_usage_mb NULLS FIRST, signal_strength_dbm NULLS FIRST, call_success NULLS FIRST, roaming NULLS FIRST) AS call_sk,
         call_id, customer_sk, tower_sk, network_type_sk, phone_sk, call_type_sk, date_sk, time_sk,
         call_duration_seconds, revenue_naira, data_usage_mb, signal_strength_dbm, call_timestamp, call_success, roaming
  FROM fact_rows
), star AS (
  SELECT f.*, d.full_date, d.month_num, d.month_name, d.is_weekend FROM fact f JOIN d_date d USING (date_sk)
)
"""

DIM_CALL_TYPE_SQL = STAR_CTE + "SELECT * FROM d_call_type"
DIM_NETWORK_TYPE_SQL = STAR_CTE + "SELECT * FROM d_network_type"
DIM_CUSTOMER_SQL = STAR_CTE + "SELECT * FROM d_customer"
DIM_TOWER_SQL = STAR_CTE + "SELECT * FROM d_tower"
DIM_PHONE_SQL = STAR_CTE + "SELECT * FROM d_phone"
DIM_TIME_SQL = STAR_CTE + "SELECT * FROM d_time"
DIM_DATE_SQL = STAR_CTE + "SELECT * FROM d_date"
FACT_CALL_DETAILS_SQL = STAR_CTE + "SELECT * FROM fact"

TOP_CUSTOMERS_SQL = STAR_CTE + """
SELECT c.customer_id, s.month_name, count(*) AS calls,
       CAST(sum(CAST(s.revenue_naira AS DECIMAL(20,6))) AS DOUBLE) AS revenue
FROM star s JOIN d_customer c USING (customer_sk)
WHERE s.month_num = 4
GROUP BY c.customer_id, s.month_name
ORDER BY revenue DESC NULLS FIRST, customer_id ASC
LIMIT 10"""

TOP_CUSTOMERS_BY_MONTH_SQL = STAR_CTE + """
, per_month AS (
  SELECT s.month_num, s.month_name, c.customer_id, count(*) AS calls,
         CAST(sum(CAST(s.revenue_naira AS DECIMAL(20,6))) AS DOUBLE) AS revenue
  FROM star s JOIN d_customer c USING (customer_sk)
  GROUP BY s.month_num, s.month_name, c.customer_id
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY month_num ORDER BY revenue DESC NULLS FIRST, customer_id) AS INTEGER) AS rank
  FROM per_month
)
SELECT month_num, month_name, rank, customer_id, calls, revenue FROM ranked WHERE rank <= 10"""

DAILY_TRAFFIC_SQL = STAR_CTE + """
SELECT s.full_date, ct.call_type, count(*) AS calls, count(*) FILTER (WHERE s.call_success) AS successful_calls,
       CAST(sum(CAST(s.call_duration_seconds AS DECIMAL(20,6))) AS DOUBLE) AS duration_seconds,
       CAST(sum(CAST(s.data_usage_mb AS DECIMAL(20,6))) AS DOUBLE) AS data_mb,
       CAST(sum(CAST(s.revenue_naira AS DECIMAL(20,6))) AS DOUBLE) AS revenue
FROM star s JOIN d_call_type ct USING (call_type_sk)
GROUP BY s.full_date, ct.call_type"""

NETWORK_MONTHLY_REVENUE_SQL = STAR_CTE + """
, per AS (
  SELECT s.month_num, n.network_type, count(*) AS calls, sum(CAST(s.revenue_naira AS DECIMAL(20,6))) AS rev
  FROM star s JOIN d_network_type n USING (network_type_sk)
  GROUP BY s.month_num, n.network_type
)
SELECT month_num, network_type, calls, CAST(rev AS DOUBLE) AS revenue,
       CASE WHEN sum(rev) OVER (PARTITION BY month_num) <> 0 AND rev IS NOT NULL
            THEN CAST(rev AS DOUBLE) / CAST(sum(rev) OVER (PARTITION BY month_num) AS DOUBLE) END AS revenue_share
FROM per"""

HOURLY_TRAFFIC_BY_PERIOD_SQL = STAR_CTE + """
SELECT t.time_period, t.is_business_hours, count(*) AS calls,
       CAST(sum(CAST(f.revenue_naira AS DECIMAL(20,6))) AS DOUBLE) AS revenue,
       avg(f.call_duration_seconds) AS avg_duration_seconds
FROM fact f JOIN d_time t USING (time_sk)
GROUP BY t.time_period, t.is_business_hours"""

WEEKEND_USAGE_SQL = STAR_CTE + """
SELECT s.is_weekend, ct.call_type, count(*) AS calls, count(DISTINCT s.date_sk) AS days,
       count(*) / count(DISTINCT s.date_sk) AS calls_per_day,
       avg(s.call_duration_seconds) AS avg_duration_seconds,
       CAST(sum(CAST(s.revenue_naira AS DECIMAL(20,6))) AS DOUBLE) AS revenue
FROM star s JOIN d_call_type ct USING (call_type_sk)
GROUP BY s.is_weekend, ct.call_type"""

TIER_SUMMARY_SQL = STAR_CTE + """
SELECT customer_type, count(*) AS customers, sum(total_calls) AS calls,
       CAST(sum(CAST(total_revenue AS DECIMAL(20,6))) AS DOUBLE) AS revenue,
       CAST(sum(CAST(total_revenue AS DECIMAL(20,6))) AS DOUBLE) / sum(total_calls) AS revenue_per_call
FROM d_customer GROUP BY customer_type"""

FACT_UNMATCHED_TOWERS_SQL = STAR_CTE + """
SELECT landed_tower_id AS tower_id, count(*) AS fact_rows FROM fact_rows WHERE tower_sk IS NULL GROUP BY landed_tower_id"""

CALLS_OUTSIDE_CALENDAR_SQL = STAR_CTE + """
SELECT strftime(call_timestamp, '%Y-%m') AS month, count(*) AS calls,
       CAST(sum(CAST(revenue_naira AS DECIMAL(20,6))) AS DOUBLE) AS revenue
FROM enriched
WHERE customer_id IS NOT NULL AND call_timestamp IS NOT NULL
  AND (call_timestamp < TIMESTAMP '2024-01-01' OR call_timestamp >= TIMESTAMP '2025-01-01')
GROUP BY 1"""

CUSTOMER_CALLS_SQL = STAR_CTE + """
SELECT * FROM enriched WHERE customer_id = 'CU00000042'
  AND call_timestamp BETWEEN TIMESTAMP '2024-04-01 00:00:00' AND TIMESTAMP '2024-04-30 00:00:00'"""
