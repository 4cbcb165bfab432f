"""DuckDB SQL stating line outcomes and restated months; past states of the landed table are rebuilt month by month."""

from callstar.plans.feed_sql import _PARSED_TS, FEED_CTE

_KEYED = "call_id IS NOT NULL AND customer_id IS NOT NULL AND phone_number IS NOT NULL"

LINE_OUTCOMES_SQL = FEED_CTE + f"""
, judged AS (
  SELECT *, CASE WHEN NOT ({_KEYED}) THEN 'missing_key' WHEN {_PARSED_TS} IS NULL THEN 'unreadable_time' END AS problem FROM scanned
), placed AS (
  SELECT *, row_number() OVER (PARTITION BY problem, call_id ORDER BY arrived_at DESC, file_name DESC, line_no DESC) AS place FROM judged
), outcomes AS (
  SELECT file_name, coalesce(problem, CASE WHEN place = 1 THEN 'landed' ELSE 'superseded' END) AS outcome, revenue_naira FROM placed
  UNION ALL
  SELECT file_name, CASE WHEN is_empty THEN 'empty' WHEN NOT file_ok THEN 'missing_columns' ELSE 'field_count' END, NULL
  FROM shaped WHERE is_empty OR NOT file_ok OR NOT well_formed
)
SELECT file_name, outcome, count(*) AS lines, CAST(sum(CAST(revenue_naira AS DECIMAL(20,6))) AS DOUBLE) AS revenue
FROM outcomes GROUP BY file_name, outcome"""

REVENUE_RESTATEMENT_SQL = FEED_CTE + f"""
, src AS (SELECT *, {_PARSED_TS} AS ts FROM scanned WHERE {_KEYED} AND {_PARSED_TS} IS NOT NULL)
, months AS (
  SELECT DISTINCT date_trunc('month', ts) AS month FROM (SELECT ts FROM src UNION ALL SELECT call_timestamp FROM cdr_landed) WHERE ts IS NOT NULL
), moments AS (
  SELECT month, 'close' AS stage, CAST(month + INTERVAL 1 MONTH + INTERVAL 1 DAY AS TIMESTAMP) AS moment FROM months
  UNION ALL SELECT month, 'now', TIMESTAMP '9999-01-01' FROM months
), merged AS (
  SELECT m.month, m.stage, s.call_id, s.ts, s.revenue_naira FROM moments m JOIN src s ON s.arrived_at <= m.moment
  QUALIFY row_number() OVER (PARTITION BY m.month, m.stage, s.call_id ORDER BY s.arrived_at DESC, s.file_name DESC, s.line_no DESC) = 1
), state AS (
  SELECT * FROM merged
  UNION ALL
  SELECT m.month, m.stage, l.call_id, l.call_timestamp, l.revenue_naira FROM moments m, cdr_landed l
  WHERE NOT EXISTS (SELECT 1 FROM merged g WHERE g.month = m.month AND g.stage = m.stage AND g.call_id = l.call_id)
), held AS (SELECT DISTINCT month, call_id FROM state WHERE stage = 'close' AND call_id IS NOT NULL)
, counted AS (
  SELECT s.month, s.stage, coalesce(CAST(s.revenue_naira AS DECIMAL(20,6)), 0) AS revenue,
         s.stage = 'now' AND s.call_id IS NOT NULL AND h.call_id IS NULL AS late
  FROM state s LEFT JOIN held h ON h.month = s.month AND h.call_id = s.call_id WHERE date_trunc('month', s.ts) = s.month
)
SELECT strftime(month, '%Y-%m') AS month,
       count(*) FILTER (WHERE stage = 'close') AS calls_at_close,
       CAST(coalesce(sum(revenue) FILTER (WHERE stage = 'close'), 0) AS DOUBLE) AS revenue_at_close,
       count(*) FILTER (WHERE stage = 'now') AS calls_now,
       CAST(coalesce(sum(revenue) FILTER (WHERE stage = 'now'), 0) AS DOUBLE) AS revenue_now,
       count(*) FILTER (WHERE late) AS late_calls,
       CAST(coalesce(sum(revenue) FILTER (WHERE late), 0) AS DOUBLE) AS late_revenue
FROM counted GROUP BY month"""
