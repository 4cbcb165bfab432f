"""DuckDB SQL stating what the delivered-CSV jobs return (same CSV rules)."""

from callstar.plans.profiling_sql import RAW_COLUMN_NAMES

_FIELD = '"(?:[^"]|"")*"|[^,"][^,]*|'
_SHAPE = f"(?:{_FIELD})(?:,(?:{_FIELD}))*"
_NUMERIC = ("call_duration_seconds", "data_usage_mb", "signal_strength_dbm", "revenue_naira")
_TOKENS = "('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'None')"


def _fields(text: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({text}, '{_SHAPE}') THEN list_transform("
        f"regexp_extract_all(',' || {text}, ',({_FIELD})', 1), "
        "lambda f: CASE WHEN starts_with(f, '\"') THEN replace(f[2:length(f) - 1], '\"\"', '\"') ELSE f END) END"
    )


def _bound(name: str) -> str:
    v = f"CASE WHEN list_position(header, '{name}') > 0 THEN fields[list_position(header, '{name}')] END"
    v = f"CASE WHEN ({v}) IN {_TOKENS} THEN NULL ELSE ({v}) END"
    if name in _NUMERIC:
        return f"CASE WHEN regexp_full_match({v}, '-?[0-9]+(\\.[0-9]+)?') THEN CAST({v} AS DOUBLE) END AS {name}"
    return f"{v} AS {name}"


_REQUIRED = "[" + ", ".join(f"'{n}'" for n in sorted(RAW_COLUMN_NAMES)) + "]"

FEED_CTE = f"""
WITH lines AS (
  SELECT file_name, line_no, line, arrived_at,
         CASE WHEN suffix(line, chr(13)) THEN line[1:length(line) - 1] ELSE line END AS text
  FROM cdr_feed_lines
), headers AS (
  SELECT file_name, {_fields("h")} AS header
  FROM (SELECT file_name, regexp_replace(text, '^' || chr(65279), '') AS h FROM lines WHERE line_no = 1)
), classified AS (
  SELECT l.file_name, l.line_no, l.line, l.arrived_at, l.text, h.header, {_fields("l.text")} AS fields,
         l.text = '' AS is_empty,
         list_filter({_REQUIRED}, lambda n: NOT list_contains(coalesce(h.header, []), n)) AS missing_columns
  FROM lines l LEFT JOIN headers h USING (file_name) WHERE l.line_no > 1
), shaped AS (
  SELECT *, len(missing_columns) = 0 AS file_ok, coalesce(len(fields) = len(header), false) AS well_formed
  FROM classified
), scanned AS (
  SELECT file_name, CAST(line_no AS INTEGER) AS line_no, arrived_at,
         {", ".join(_bound(n) for n in RAW_COLUMN_NAMES)}
  FROM shaped WHERE NOT is_empty AND file_ok AND well_formed
)
"""

_RAW = ", ".join(RAW_COLUMN_NAMES)

CSV_SCAN_SQL = FEED_CTE + f"SELECT file_name, line_no, {_RAW} FROM scanned"

CSV_QUARANTINE_SQL = FEED_CTE + """
SELECT file_name, CAST(line_no AS INTEGER) AS line_no, line,
       CASE WHEN NOT file_ok THEN 'missing_columns' ELSE 'field_count' END AS reason
FROM shaped WHERE NOT is_empty AND (NOT file_ok OR NOT well_formed)"""

FEED_INPUT_CHECK_SQL = FEED_CTE + f"""
, files AS (SELECT file_name, min(arrived_at) AS arrived_at FROM cdr_feed_lines GROUP BY file_name)
, body AS (
  SELECT file_name, count(*) AS data_lines, count(*) FILTER (WHERE NOT well_formed) AS malformed_lines
  FROM shaped WHERE NOT is_empty GROUP BY file_name
)
SELECT f.file_name, f.arrived_at,
       list_sort(list_filter({_REQUIRED}, lambda n: NOT list_contains(coalesce(h.header, []), n))) AS missing_columns,
       coalesce(b.data_lines, 0) AS data_lines, coalesce(b.malformed_lines, 0) AS malformed_lines,
       len(list_filter({_REQUIRED}, lambda n: NOT list_contains(coalesce(h.header, []), n))) = 0
         AND coalesce(b.data_lines, 0) > 0 AS passed
FROM files f LEFT JOIN body b USING (file_name) LEFT JOIN headers h USING (file_name)"""

_PARSED_TS = (
    "CASE WHEN regexp_full_match(call_timestamp, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}') "
    "THEN try_strptime(call_timestamp, '%Y-%m-%d %H:%M:%S') END"
)

LATE_ARRIVALS_SQL = FEED_CTE + f"""
, rows AS (
  SELECT file_name, CAST({_PARSED_TS} AS DATE) AS call_day,
         CAST(strptime(regexp_extract(file_name, '(\\d{{8}})', 1), '%Y%m%d') AS DATE) AS file_date
  FROM scanned
), per_file AS (
  SELECT file_name, count(*) AS rows, count(call_day) AS parsed_rows,
         count(*) FILTER (WHERE call_day < file_date) AS late_rows,
         CAST(max(CASE WHEN call_day < file_date THEN file_date - call_day END) AS INTEGER) AS max_days_late
  FROM rows GROUP BY file_name
)
SELECT h.file_name, CAST(strptime(regexp_extract(h.file_name, '(\\d{{8}})', 1), '%Y%m%d') AS DATE) AS file_date,
       coalesce(p.rows, 0) AS rows, coalesce(p.parsed_rows, 0) AS parsed_rows,
       coalesce(p.late_rows, 0) AS late_rows, p.max_days_late
FROM headers h LEFT JOIN per_file p USING (file_name)
WHERE len(list_filter({_REQUIRED}, lambda n: NOT list_contains(coalesce(h.header, []), n))) = 0"""

RESENT_RECORDS_SQL = FEED_CTE + f"""
SELECT call_id, count(*) AS copies, count(DISTINCT file_name) AS files,
       arg_min(file_name, (arrived_at, file_name)) AS first_file,
       arg_max(file_name, (arrived_at, file_name)) AS last_file
FROM scanned GROUP BY {_RAW} HAVING count(*) >= 2"""

FEED_CALL_ID_CONFLICTS_SQL = FEED_CTE + f"""
, contents AS (
  SELECT {_RAW}, min(arrived_at) AS a0, max(arrived_at) AS a1, count(*) AS n
  FROM scanned WHERE call_id IS NOT NULL GROUP BY {_RAW}
)
SELECT call_id, count(*) AS versions, sum(n) AS rows, min(a0) AS first_arrived, max(a1) AS last_arrived
FROM contents GROUP BY call_id HAVING count(*) > 1"""

FEED_STREAM_INGEST_SQL = FEED_CTE + f"""
SELECT file_name, line_no, arrived_at, {_RAW} FROM scanned WHERE call_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY call_id ORDER BY arrived_at DESC, file_name DESC, line_no DESC) = 1"""

TOWER_HOURLY_STREAM_SQL = FEED_CTE + f"""
, latest AS (
  SELECT * FROM scanned WHERE call_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY call_id ORDER BY arrived_at DESC, file_name DESC, line_no DESC) = 1
), timed AS (SELECT *, {_PARSED_TS} AS ts FROM latest)
SELECT tower_id, date_trunc('hour', ts) AS window_start, count(*) AS calls,
       CAST(sum(CAST(revenue_naira AS DECIMAL(20,6))) AS DOUBLE) AS revenue
FROM timed WHERE ts IS NOT NULL GROUP BY tower_id, date_trunc('hour', ts)"""

FEED_DAILY_LOAD_SQL = FEED_CTE + """
, files AS (SELECT file_name, min(arrived_at) AS arrived_at FROM cdr_feed_lines GROUP BY file_name)
, loaded AS (SELECT file_name, count(*) AS n FROM scanned GROUP BY file_name)
, held AS (SELECT file_name, count(*) AS n FROM shaped WHERE NOT is_empty AND (NOT file_ok OR NOT well_formed)
           GROUP BY file_name)
SELECT f.file_name, f.arrived_at,
       CASE WHEN coalesce(len(list_filter(""" + _REQUIRED + """,
                 lambda n: NOT list_contains(coalesce(h.header, []), n))) = 0, false) THEN 'loaded' ELSE 'rejected' END
         AS status,
       coalesce(l.n, 0) AS rows_loaded, coalesce(q.n, 0) AS lines_quarantined
FROM files f LEFT JOIN headers h USING (file_name) LEFT JOIN loaded l USING (file_name) LEFT JOIN held q USING (file_name)"""
