"""DuckDB SQL stating the members of the star's dimensions after the deliveries are merged."""

from callstar.plans.landed_sql import UPDATES_CTE

_TOWER = "CASE WHEN tower_id IS NULL OR tower_id LIKE 'INVALID%' THEN 'UNKNOWN' ELSE tower_id END"
_MEMBERS = {
    "dim.call_type": "call_type", "dim.network_type": "network_type", "dim.customer": "customer_id", "dim.tower": _TOWER,
    "dim.phone": "phone_number",
}


def _all_members(table: str) -> str:
    return " UNION ALL ".join(
        f"SELECT '{name}' AS table_name, {member} AS member, count(*) AS calls FROM {table} GROUP BY 1, 2 HAVING member IS NOT NULL"
        for name, member in _MEMBERS.items())


WAREHOUSE_MEMBERS_SQL = UPDATES_CTE + f"""
, before AS (SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY member) AS sk FROM ({_all_members("cdr_landed")}))
, after AS ({_all_members("merged")})
, highest AS (SELECT table_name, max(sk) AS top FROM before GROUP BY table_name)
, added AS (
  SELECT a.*, h.top + row_number() OVER (PARTITION BY a.table_name ORDER BY a.member) AS sk
  FROM after a ANTI JOIN before b ON a.table_name = b.table_name AND a.member = b.member JOIN highest h ON h.table_name = a.table_name
)
SELECT b.table_name, b.member, b.sk AS member_sk, coalesce(a.calls, 0) AS calls, false AS is_new
FROM before b LEFT JOIN after a ON a.table_name = b.table_name AND a.member = b.member
UNION ALL SELECT table_name, member, sk, calls, true FROM added"""
