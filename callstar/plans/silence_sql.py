"""DuckDB SQL stating the silent days of each tower, by listing every watched day."""

from callstar.plans.warehouse_sql import STAR_CTE

SILENT_TOWERS_SQL = STAR_CTE + """
, ending AS (SELECT CAST(max(call_timestamp) AS DATE) AS last_day FROM fact)
, calls AS (
  SELECT t.tower_id, CAST(f.call_timestamp AS DATE) AS day FROM fact f JOIN d_tower t USING (tower_sk) WHERE t.tower_id <> 'UNKNOWN'
), towers AS (
  SELECT tower_id, count(*) AS calls, min(day) AS first_day, max(day) AS last_call FROM calls GROUP BY tower_id
), watched AS (
  SELECT tower_id, CAST(unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS DATE) AS day FROM towers, ending
), silent AS (
  SELECT tower_id, day, day - CAST(row_number() OVER (PARTITION BY tower_id ORDER BY day) AS INTEGER) AS run
  FROM (SELECT * FROM watched EXCEPT SELECT * FROM calls)
), longest AS (
  SELECT tower_id, count(*) AS days, min(day) AS since FROM silent GROUP BY tower_id, run
  QUALIFY row_number() OVER (PARTITION BY tower_id ORDER BY count(*) DESC, min(day)) = 1
)
SELECT tower_id, calls, CAST(coalesce(days, 0) AS INTEGER) AS silent_days, since AS silent_from,
       coalesce(days, 0) * calls / (last_day - first_day + 1) AS missed_calls,
       CAST(last_day - last_call AS INTEGER) AS days_since_last_call
FROM towers LEFT JOIN longest USING (tower_id), ending"""
