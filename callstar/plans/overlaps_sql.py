"""DuckDB SQL stating which calls run at the same time, by comparing calls in pairs."""

from callstar.plans.etl_sql import CLEANED_CTE

_RUNNING = """
, known AS (
  SELECT *, CASE WHEN tower_id IS NULL OR tower_id LIKE 'INVALID%' THEN 'UNKNOWN' ELSE tower_id END AS tower
  FROM enriched WHERE call_duration_seconds > 0
), running AS (
  SELECT call_id, {tower} AS tower, {others} call_timestamp AS begins,
         call_timestamp + to_microseconds(CAST(round(call_duration_seconds * 1000000) AS BIGINT)) AS ends, row_number() OVER () AS place
  FROM known WHERE tower <> 'UNKNOWN' {where}
), counted AS (
  SELECT * FROM running QUALIFY call_id IS NULL
      OR row_number() OVER (PARTITION BY call_id, tower, {others} begins, ends ORDER BY place) = 1
)
"""

TOWER_PEAK_LOAD_SQL = CLEANED_CTE + _RUNNING.format(tower="tower", others="", where="") + """
, days AS (
  SELECT DISTINCT tower, unnest(generate_series(CAST(begins AS DATE), CAST(ends - INTERVAL 1 MICROSECOND AS DATE), INTERVAL 1 DAY)) AS day
  FROM counted
), moments AS (
  SELECT tower, CAST(day AS TIMESTAMP) AS moment FROM days UNION SELECT tower, begins FROM counted
), loads AS (
  SELECT m.tower, m.moment, count(*) AS calls
  FROM moments m JOIN counted c ON c.tower = m.tower AND c.begins <= m.moment AND m.moment < c.ends
  GROUP BY m.tower, m.moment
)
SELECT tower AS tower_id, CAST(moment AS DATE) AS call_date, calls AS peak_calls, moment AS peak_start
FROM loads QUALIFY row_number() OVER (PARTITION BY tower, CAST(moment AS DATE) ORDER BY calls DESC, moment) = 1"""

SIMULTANEOUS_NUMBER_USE_SQL = CLEANED_CTE + _RUNNING.format(
    tower="upper(trim(tower))", others="phone_number,", where="AND phone_valid") + """
SELECT phone_number, count(*) AS clashing_calls, min(begins) AS first_clash, max(begins) AS last_clash
FROM counted a WHERE EXISTS (
  SELECT 1 FROM counted b
  WHERE b.phone_number = a.phone_number AND b.tower <> a.tower AND b.begins <= a.begins AND a.begins < b.ends)
GROUP BY phone_number"""
