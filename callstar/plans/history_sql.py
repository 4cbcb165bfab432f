"""DuckDB SQL stating each customer's tier periods."""

from callstar.plans.etl_sql import CLEANED_CTE

TIER_HISTORY_SQL = CLEANED_CTE + """
, days AS (SELECT DISTINCT customer_id, CAST(call_timestamp AS DATE) AS day FROM enriched WHERE customer_id IS NOT NULL)
, totals AS (
  SELECT d.customer_id, d.day, count(*) AS calls, sum(CAST(e.revenue_naira AS DECIMAL(20,6))) AS revenue, count(e.revenue_naira) AS n
  FROM days d JOIN enriched e ON e.customer_id = d.customer_id AND e.call_timestamp < d.day + INTERVAL 1 DAY
  GROUP BY d.customer_id, d.day
), tiers AS (
  SELECT *, CASE WHEN n > 0 AND revenue > 800 * n THEN 'Premium' WHEN n > 0 AND revenue > 300 * n THEN 'Standard' ELSE 'Basic' END AS tier
  FROM totals
), numbered AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY day) - row_number() OVER (PARTITION BY customer_id, tier ORDER BY day) AS island
  FROM tiers
), periods AS (
  SELECT customer_id, tier, min(day) AS first_day, max(calls) AS calls, arg_max(struct_pack(r := revenue), day) AS last
  FROM numbered GROUP BY customer_id, tier, island
)
SELECT customer_id, tier AS customer_type, first_day AS effective_date,
       CAST(coalesce(lead(first_day) OVER w - INTERVAL 1 DAY, DATE '9999-12-31') AS DATE) AS expiry_date,
       lead(first_day) OVER w IS NULL AS is_current, calls AS total_calls, CAST(last.r AS DOUBLE) AS total_revenue
FROM periods WINDOW w AS (PARTITION BY customer_id ORDER BY first_day)"""
