"""DuckDB SQL stating what the batch job lands from delivered files."""

from callstar.plans.etl_sql import CSV_READ_BACK_SQL
from callstar.plans.feed_sql import FEED_CTE
from callstar.schema import RAW_NAMES

# The batch statement, with the files' records in place of the raw table.
DELIVERED_FILES_SQL = (
    f"WITH cdr_raw AS ({FEED_CTE} SELECT {', '.join(RAW_NAMES)} FROM scanned), "
    + CSV_READ_BACK_SQL.split("WITH", 1)[1]
)
