"""DuckDB SQL stating what the teams' stored reports hold."""

from callstar.plans.warehouse_sql import STAR_CTE

FINANCE_DASHBOARD_SQL = STAR_CTE + """
, facts AS (
  SELECT dd.year_num, dd.month_num, c.customer_id, c.customer_type, CAST(f.revenue_naira AS DECIMAL(20,6)) AS revenue
  FROM fact f JOIN d_customer c USING (customer_sk) JOIN d_date dd USING (date_sk)
), months AS (
  SELECT year_num, month_num, coalesce(customer_type, 'All') AS customer_type,
         count(DISTINCT customer_id) AS active_customers, count(*) AS calls, sum(revenue) AS revenue
  FROM facts GROUP BY GROUPING SETS ((year_num, month_num, customer_type), (year_num, month_num))
)
SELECT m.year_num, m.month_num, m.customer_type, m.active_customers, m.calls, CAST(m.revenue AS DOUBLE) AS revenue,
       CAST(m.revenue AS DOUBLE) / m.active_customers AS revenue_per_customer,
       CAST(m.revenue - b.revenue AS DOUBLE) AS revenue_change,
       CAST((SELECT sum(y.revenue) FROM months y WHERE y.customer_type = m.customer_type AND y.year_num = m.year_num
             AND y.month_num <= m.month_num) AS DOUBLE) AS revenue_to_date
FROM months m LEFT JOIN months b
  ON b.customer_type = m.customer_type AND b.year_num * 12 + b.month_num = m.year_num * 12 + m.month_num - 1"""

CUSTOMER_SERVICE_DASHBOARD_SQL = STAR_CTE + """
, facts AS (
  SELECT f.*, c.customer_id, c.customer_type, CASE WHEN p.phone_valid THEN p.phone_number END AS phone,
         CASE WHEN t.tower_id <> 'UNKNOWN' THEN t.tower_id END AS tower,
         CAST(f.call_timestamp AS DATE) > (SELECT max(CAST(call_timestamp AS DATE)) FROM fact) - 30 AS recent
  FROM fact f JOIN d_customer c USING (customer_sk) LEFT JOIN d_phone p USING (phone_sk) LEFT JOIN d_tower t USING (tower_sk)
), phones AS (
  SELECT customer_id, phone FROM facts WHERE phone IS NOT NULL GROUP BY customer_id, phone
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, phone) = 1
), towers AS (
  SELECT customer_id, tower FROM facts WHERE tower IS NOT NULL GROUP BY customer_id, tower
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, tower) = 1
)
SELECT f.customer_id, f.customer_type, max(f.call_timestamp) AS last_call, any_value(p.phone) AS main_phone,
       any_value(t.tower) AS home_tower, count(*) FILTER (WHERE recent) AS recent_calls,
       count(*) FILTER (WHERE recent AND NOT call_success) AS recent_failed_calls,
       CAST(sum(CAST(revenue_naira AS DECIMAL(20,6))) FILTER (WHERE recent) AS DOUBLE) AS recent_revenue
FROM facts f LEFT JOIN phones p USING (customer_id) LEFT JOIN towers t USING (customer_id)
GROUP BY f.customer_id, f.customer_type"""

NETWORK_OPERATIONS_SQL = STAR_CTE + """
, facts AS (
  SELECT f.*, n.network_type, CASE WHEN landed_tower_id IS NULL OR landed_tower_id LIKE 'INVALID%' THEN 'UNKNOWN'
                                   ELSE landed_tower_id END AS tower_id
  FROM fact_rows f LEFT JOIN d_network_type n USING (network_type_sk)
), hours AS (
  SELECT tower_id, network_type, time_sk FROM facts GROUP BY tower_id, network_type, time_sk
  QUALIFY row_number() OVER (PARTITION BY tower_id, network_type ORDER BY count(*) DESC, time_sk) = 1
)
SELECT f.tower_id, f.network_type, any_value(t.tower_status) AS tower_status, count(*) AS calls,
       count(*) FILTER (WHERE NOT call_success) AS failed_calls,
       CASE WHEN count(call_success) > 0 THEN count(*) FILTER (WHERE NOT call_success) / count(call_success) END AS failed_share,
       CAST(sum(CAST(data_usage_mb AS DECIMAL(20,6))) AS DOUBLE) AS data_mb, any_value(h.time_sk) AS busy_hour
FROM facts f JOIN d_tower t ON t.tower_id = f.tower_id
JOIN hours h ON h.tower_id = f.tower_id AND h.network_type IS NOT DISTINCT FROM f.network_type
GROUP BY f.tower_id, f.network_type"""
