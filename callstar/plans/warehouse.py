"""The star schema: seven dimensions, one call fact table, and its audits.

All tables derive from the enriched (landed) call records.  Surrogate keys
are gap-free ranks 1..N in byte order of the natural key, numbered over range
partitions, never by one window over the whole table.  The fact keeps one
row per call with a customer whose date lies in the calendar.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callstar.functions import date_key, exact_money, money_sum
from callstar.operators.audits import check_foreign_keys, check_primary_keys, check_unique
from callstar.operators.keys import number_rows
from callstar.plans import etl
from callstar.session import saved, scratch_path

log = logging.getLogger(__name__)

CALENDAR_START = dt.date(2024, 1, 1)
CALENDAR_END = dt.date(2024, 12, 31)
UNKNOWN_TOWER = "UNKNOWN"
INVALID_TOWER_PREFIX = "INVALID"

# Customer tiers by mean revenue per call, strict lower bounds, highest first.
CUSTOMER_TIERS = (("Premium", 800), ("Standard", 300))
BASE_TIER = "Basic"
OPEN_END_DATE = dt.date(9999, 12, 31)

FACT_COLUMNS = [
    "call_sk", "call_id", "customer_sk", "tower_sk", "network_type_sk", "phone_sk", "call_type_sk",
    "date_sk", "time_sk", "call_duration_seconds", "revenue_naira", "data_usage_mb",
    "signal_strength_dbm", "call_timestamp", "call_success", "roaming",
]
DIMENSION_KEYS = ["customer_sk", "tower_sk", "network_type_sk", "phone_sk", "call_type_sk", "date_sk", "time_sk"]


@dataclass(frozen=True)
class Calendar:
    """The date range of the date dimension; calls outside it leave the fact."""

    start: dt.date = CALENDAR_START
    end: dt.date = CALENDAR_END

    def contains(self, ts: Column) -> Column:
        return (ts >= F.lit(self.start)) & (ts < F.lit(self.end + dt.timedelta(days=1)))


class Star:
    """The eight warehouse tables over the enriched calls.

    Tables are built on first use, so a report that needs two dimensions
    does not build all seven.  ``facts(keys)`` gives the fact rows with only
    the named keys looked up and without the call sequence number, which
    reports never read and which costs a range shuffle of the whole fact.
    """

    def __init__(self, calls: DataFrame | None, calendar: Calendar | None = None, as_of: dt.datetime | None = None,
                 tables: dict[str, DataFrame] | None = None, fold_towers: bool = False):
        self.calls = calls
        self.fold_towers = fold_towers
        self.calendar = calendar or Calendar()
        self.as_of = as_of
        self._tables = dict(tables or {})

    @classmethod
    def from_tables(cls, tables: dict[str, DataFrame]) -> "Star":
        """A star over already stored tables, keyed by name as in ``TABLE_ATTRS``."""
        return cls(None, tables=tables)

    def _get(self, name: str, build) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = build()
        return self._tables[name]

    @property
    def call_type(self) -> DataFrame:
        return self._get("dim.call_type", lambda: dim_call_type(self.calls))

    @property
    def network_type(self) -> DataFrame:
        return self._get("dim.network_type", lambda: dim_network_type(self.calls))

    @property
    def customer(self) -> DataFrame:
        return self._get("dim.customer", lambda: dim_customer(self.calls, self.as_of))

    @property
    def tower(self) -> DataFrame:
        return self._get("dim.tower", lambda: dim_tower(self.calls))

    @property
    def phone(self) -> DataFrame:
        return self._get("dim.phone", lambda: dim_phone(self.calls))

    @property
    def time(self) -> DataFrame:
        return self._get("dim.time", lambda: dim_time(self.calls.sparkSession))

    @property
    def date(self) -> DataFrame:
        return self._get("dim.date", lambda: dim_date(self.calls.sparkSession, self.calendar, self.as_of))

    @property
    def fact(self) -> DataFrame:
        return self._get("fact.call_details", lambda: fact_call_details(self.facts(LOOKUP_KEYS)))

    def dims(self, keys) -> dict[str, DataFrame]:
        return {k: getattr(self, LOOKUPS[k][0]) for k in keys}

    def facts(self, keys=(), keep_natural: bool = False) -> DataFrame:
        """Fact rows (no ``call_sk``) with the given lookup keys resolved.

        With ``keep_natural`` the landed natural columns stay beside the keys.
        """
        if "fact.call_details" in self._tables and not keep_natural:
            return self._tables["fact.call_details"]
        rows = fact_rows_with_keys(self.calls, self.dims(keys), self.calendar, keys, self.fold_towers)
        if keep_natural:
            return rows
        return rows.select([c for c in FACT_COLUMNS[1:] if c in rows.columns])

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, attr) for name, attr in TABLE_ATTRS.items()}

    def facts_with(self, attrs: dict[str, list[str]], optional: tuple[str, ...] = ()) -> DataFrame:
        """Fact rows joined to the dimensions whose keys ``attrs`` names.

        ``attrs`` maps a fact key (``customer_sk``, ``date_sk`` ...) to the
        dimension columns wanted; facts whose key is null drop out, as in an
        inner join, unless the key is ``optional``.  Over a freshly built
        star the calls still hold the natural keys, so a dimension is joined
        (on its natural key) only for attributes that the calls lack; over
        stored tables the fact joins each dimension on its surrogate key.
        """
        stored = self.calls is None or "fact.call_details" in self._tables
        rows = self.facts() if stored else dated_calls(self.calls, self.calendar, self.fold_towers)
        for key, cols in attrs.items():
            how = "left" if key in optional else "inner"
            if key in LOOKUPS and not stored:
                attr, natural, dim_col = LOOKUPS[key]
                if key not in optional:
                    rows = rows.where(F.col(natural).isNotNull())
                extra = [c for c in cols if c not in (dim_col, *rows.columns)]
                if extra:
                    rows = rows.join(getattr(self, attr).select(F.col(dim_col).alias(natural), *extra), natural, how)
                if dim_col in cols and natural != dim_col:
                    rows = rows.withColumn(dim_col, F.col(natural))
                continue
            extra = [c for c in cols if c != key]
            dim = getattr(self, DIMENSION_OF[key]).select(key, *extra)
            small = F.broadcast(dim) if key in BOUNDED_KEYS else dim
            rows = rows.drop(*extra).join(small, key, how)
        return rows


TABLE_ATTRS = {
    "dim.call_type": "call_type",
    "dim.network_type": "network_type",
    "dim.customer": "customer",
    "dim.tower": "tower",
    "dim.phone": "phone",
    "dim.time": "time",
    "dim.date": "date",
    "fact.call_details": "fact",
}


# Dimensions -----------------------------------------------------------------


def _count_members(calls: DataFrame, column: str, count_name: str) -> DataFrame:
    return calls.where(F.col(column).isNotNull()).groupBy(column).agg(F.count("*").alias(count_name))


def dim_call_type(calls: DataFrame) -> DataFrame:
    """One row per call type with its call count."""
    return DIMENSIONS["dim.call_type"].numbered(calls)


def dim_network_type(calls: DataFrame) -> DataFrame:
    """One row per network type; the count column is named ``count``."""
    return DIMENSIONS["dim.network_type"].numbered(calls)


def customer_tier(revenue_total: Column, revenue_rows: Column) -> Column:
    """Tier from the exact mean revenue per call (total / rows > bound)."""
    expr = None
    for label, bound in CUSTOMER_TIERS:
        cond = (revenue_rows > 0) & (revenue_total > F.lit(bound) * revenue_rows)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(BASE_TIER))


def _customer_members(calls: DataFrame) -> DataFrame:
    agg = calls.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count("*").alias("total_calls"),
        F.sum(exact_money(F.col("revenue_naira"))).alias("_revenue"),
        F.count("revenue_naira").alias("_revenue_rows"),
        F.count_distinct("phone_number").alias("phone_count"),
    )
    return agg.select(
        "customer_id", customer_tier(F.col("_revenue"), F.col("_revenue_rows")).alias("customer_type"), "total_calls",
        F.col("_revenue").cast("double").alias("total_revenue"), "phone_count")


def dim_customer(calls: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Per customer: tier, calls, revenue, distinct phones and validity columns."""
    run_date = F.lit(as_of.date()) if as_of else F.current_date()
    run_time = F.lit(as_of).cast("timestamp") if as_of else F.current_timestamp()
    return DIMENSIONS["dim.customer"].numbered(calls).select(
        "*", run_date.alias("effective_date"), F.lit(OPEN_END_DATE).alias("expiry_date"), F.lit(True).alias("is_current"),
        run_time.alias("created_date"))


def folded_tower(tower: Column) -> Column:
    """Null and ``INVALID…`` tower ids fold into ``UNKNOWN``."""
    return F.when(tower.isNull() | tower.startswith(INVALID_TOWER_PREFIX), F.lit(UNKNOWN_TOWER)).otherwise(tower)


def _tower_members(calls: DataFrame) -> DataFrame:
    towers = calls.select(folded_tower(F.col("tower_id")).alias("tower_id")).distinct()
    status = F.when(F.col("tower_id") == UNKNOWN_TOWER, "needs_repair").otherwise("Active")
    return towers.select("tower_id", status.alias("tower_status"))


def dim_tower(calls: DataFrame) -> DataFrame:
    """Distinct towers; the folded ``UNKNOWN`` tower needs repair."""
    return DIMENSIONS["dim.tower"].numbered(calls)


def _phone_members(calls: DataFrame) -> DataFrame:
    return calls.where(F.col("phone_number").isNotNull() & F.col("phone_valid").isNotNull()).groupBy(
        "phone_number", "phone_valid"
    ).agg(
        F.count("*").alias("total_calls_from_phone"),
        money_sum(F.col("revenue_naira")).alias("total_revenue_from_phone"),
    )


def dim_phone(calls: DataFrame) -> DataFrame:
    """Per phone number and validity flag: calls and revenue."""
    return DIMENSIONS["dim.phone"].numbered(calls)


@dataclass(frozen=True)
class Dimension:
    """A dimension whose members come from the calls: its key, natural columns and one row per member."""

    key: str
    natural: tuple[str, ...]
    members: Callable[[DataFrame], DataFrame]

    def numbered(self, calls: DataFrame) -> DataFrame:
        """The members with keys 1..N in byte order of the natural columns."""
        members = self.members(calls)
        return number_rows(members, list(self.natural), self.key).select(self.key, *members.columns)


DIMENSIONS = {
    "dim.call_type": Dimension("call_type_sk", ("call_type",), lambda calls: _count_members(calls, "call_type", "total_calls")),
    "dim.network_type": Dimension("network_type_sk", ("network_type",), lambda calls: _count_members(calls, "network_type", "count")),
    "dim.customer": Dimension("customer_sk", ("customer_id",), _customer_members),
    "dim.tower": Dimension("tower_sk", ("tower_id",), _tower_members),
    "dim.phone": Dimension("phone_sk", ("phone_number", "phone_valid"), _phone_members),
}


# Hours of each period of the day, inclusive; other hours are Night.
DAY_PERIODS = (("Morning", 6, 11), ("Afternoon", 12, 17), ("Evening", 18, 21))
NIGHT = "Night"
BUSINESS_HOURS = (8, 17)


def dim_time(spark: SparkSession) -> DataFrame:
    """24 rows, one per hour, with clock, period and business-hour attributes."""
    h = F.col("id").cast("int")
    period = None
    for label, lo, hi in DAY_PERIODS:
        cond = h.between(lo, hi)
        period = F.when(cond, F.lit(label)) if period is None else period.when(cond, F.lit(label))
    return spark.range(24).select(
        h.alias("time_sk"),
        F.format_string("%02d:00:00", h).alias("time_value"),
        h.alias("hour_24"),
        F.when(h == 0, 12).when(h <= 12, h).otherwise(h - 12).cast("int").alias("hour_12"),
        F.when(h < 12, "AM").otherwise("PM").alias("am_pm"),
        period.otherwise(F.lit(NIGHT)).alias("time_period"),
        h.between(*BUSINESS_HOURS).alias("is_business_hours"),
    )


def dim_date(spark: SparkSession, calendar: Calendar = Calendar(), as_of: dt.datetime | None = None) -> DataFrame:
    """One row per calendar day with its parts; day_of_week has Sunday as 0."""
    days = (calendar.end - calendar.start).days + 1
    d = F.date_add(F.lit(calendar.start), F.col("id").cast("int"))
    dow = (F.dayofweek(F.col("full_date")) - 1).cast("int")
    run_time = F.lit(as_of).cast("timestamp") if as_of else F.current_timestamp()
    fd = F.col("full_date")
    return spark.range(days).select(d.alias("full_date")).select(
        date_key(fd).alias("date_sk"),
        fd,
        dow.alias("day_of_week"),
        F.date_format(fd, "EEEE").alias("day_name"),
        F.dayofmonth(fd).alias("day_of_month"),
        F.dayofyear(fd).alias("day_of_year"),
        F.weekofyear(fd).alias("week_of_year"),
        F.month(fd).alias("month_num"),
        F.date_format(fd, "MMMM").alias("month_name"),
        F.quarter(fd).alias("quarter_num"),
        F.year(fd).alias("year_num"),
        dow.isin(0, 6).alias("is_weekend"),
        F.lit(False).alias("is_holiday"),
        F.year(fd).alias("fiscal_year"),
        F.quarter(fd).alias("fiscal_quarter"),
        run_time.alias("created_date"),
    )


# Fact -------------------------------------------------------------------------


# Lookup key -> (dimension attribute, fact column, dimension column).
LOOKUPS = {
    "customer_sk": ("customer", "customer_id", "customer_id"),
    "call_type_sk": ("call_type", "call_type", "call_type"),
    "network_type_sk": ("network_type", "network_type", "network_type"),
    "phone_sk": ("phone", "phone_number", "phone_number"),
    "tower_sk": ("tower", "_tower", "tower_id"),
}
LOOKUP_KEYS = tuple(LOOKUPS)
DIMENSION_OF = {**{k: v[0] for k, v in LOOKUPS.items()}, "date_sk": "date", "time_sk": "time"}
# Keys of generated dimensions whose size the calendar fixes (366 days, 24 hours).
BOUNDED_KEYS = ("date_sk", "time_sk")


def dated_calls(calls: DataFrame, calendar: Calendar = Calendar(), fold_towers: bool = False) -> DataFrame:
    """The calls that have a fact: with a customer and inside the calendar, with date_sk and time_sk.

    ``_tower`` is the tower to look up.  A null tower is looked up as
    ``UNKNOWN``; an ``INVALID…`` one is null, or ``UNKNOWN`` too if
    ``fold_towers`` says so.
    """
    ts, tower = F.col("call_timestamp"), F.coalesce(F.col("tower_id"), F.lit(UNKNOWN_TOWER))
    looked_up = folded_tower(tower) if fold_towers else F.when(~tower.startswith(INVALID_TOWER_PREFIX), tower)
    return calls.where(F.col("customer_id").isNotNull() & calendar.contains(ts)).withColumns(
        {"date_sk": date_key(ts), "time_sk": F.hour(ts).cast("int"), "_tower": looked_up}
    )


def fact_rows_with_keys(calls: DataFrame, dims: dict[str, DataFrame], calendar: Calendar = Calendar(),
                        keys=LOOKUP_KEYS, fold_towers: bool = False) -> DataFrame:
    """The calls of ``dated_calls``, looked up in each dimension.

    ``dims`` maps each wanted key (``customer_sk`` ...) to its dimension.
    Natural columns are kept next to the keys; a tower that matches nothing
    gets a null key.  The date and hour keys are computed: the date
    dimension covers every calendar day and the time dimension every hour,
    so the lookup is the calendar filter itself.  Spark chooses each join by
    the measured size of the dimension and splits skewed keys.
    """
    rows = dated_calls(calls, calendar, fold_towers)
    for key in keys:
        _, left_col, right_col = LOOKUPS[key]
        small = dims[key].select(F.col(right_col).alias(left_col), key)
        rows = rows.join(small, left_col, "left")
    return rows.drop("_tower")


def fact_order() -> list[Column]:
    """The order in which facts are numbered: by time, call id, then every other column."""
    return [F.col("call_timestamp"), F.col("call_id")] + [
        F.col(c).asc_nulls_first() for c in FACT_COLUMNS[2:] if c != "call_timestamp"
    ]


def fact_call_details(keyed_rows: DataFrame) -> DataFrame:
    """Number the looked-up calls 1..N in the order of ``fact_order``."""
    # Numbering samples its rows first; stored, they are looked up once and not twice.
    facts = saved(keyed_rows.select(FACT_COLUMNS[1:]), "fact-rows")
    return number_rows(facts, fact_order(), "call_sk").select(FACT_COLUMNS)


def build_star(calls: DataFrame, calendar: Calendar = Calendar(), as_of: dt.datetime | None = None,
               fold_towers: bool = False) -> Star:
    """The star over the enriched calls.

    With ``fold_towers`` facts of invalid towers get the key of ``UNKNOWN``.

    Nothing is cached here: calls from ``etl.enriched`` are cheap projections
    over its kept validated rows, and stored calls are read with only the
    columns each table needs.
    """
    return Star(calls, calendar, as_of, fold_towers=fold_towers)


# Audits -------------------------------------------------------------------------


def primary_key_audit(calls: DataFrame, star: Star) -> DataFrame:
    """Null or repeated landed call ids and surrogate keys of all eight tables."""
    t = star.tables()
    keys = {("call_detail_records", "call_id"): calls}
    for name, key in [
        ("dim.call_type", "call_type_sk"), ("dim.network_type", "network_type_sk"),
        ("dim.customer", "customer_sk"), ("dim.tower", "tower_sk"), ("dim.phone", "phone_sk"),
        ("dim.time", "time_sk"), ("dim.date", "date_sk"), ("fact.call_details", "call_sk"),
    ]:
        keys[(name, key)] = t[name]
    return check_primary_keys(keys)


def foreign_key_audit(star: Star) -> DataFrame:
    """Fact keys that no dimension row holds."""
    return check_foreign_keys(
        star.fact,
        {
            "customer_sk": star.customer, "tower_sk": star.tower, "date_sk": star.date,
            "time_sk": star.time, "call_type_sk": star.call_type,
            "network_type_sk": star.network_type, "phone_sk": star.phone,
        },
    )


# Storage ------------------------------------------------------------------------

NAMESPACES = ("dim", "fact", "reports")


def write_star(spark: SparkSession, star: Star, folder: str) -> dict[str, str]:
    """Write the eight tables to ``folder``; returns table name -> path."""
    paths = {}
    for name, df in star.tables().items():
        paths[name] = f"{folder.rstrip('/')}/{name}"
        if name == "fact.call_details":
            write_fact_layout(df, paths[name])
        else:
            df.write.parquet(paths[name])
    return paths


def publish_star(spark: SparkSession, star: Star, warehouse_dir: str,
                 check: Callable[[Star], None] | None = None) -> dict[str, str]:
    """Replace the eight catalog tables by ``star``; returns table name -> path.

    All rows are first written to a new folder and read back by ``check``.
    If it raises, the tables in place are left as they are; only then are
    they pointed at the new folder.
    """
    paths = write_star(spark, star, f"{warehouse_dir.rstrip('/')}/build-{uuid.uuid4().hex}")
    if check:
        check(Star.from_tables({name: spark.read.parquet(path) for name, path in paths.items()}))
    for ns in NAMESPACES:
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {ns} LOCATION '{warehouse_dir.rstrip('/')}/{ns}.db'")
    for name, path in paths.items():
        if spark.catalog.tableExists(name):
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
        else:
            spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{path}'")
        if name == "fact.call_details":
            point_days(spark, name, path)
        spark.catalog.refreshTable(name)
    return paths


def point_days(spark: SparkSession, table: str, folder: str, days: list[int] | None = None) -> None:
    """Make the day folders in ``folder`` those of catalog table ``table``.

    With ``days`` only these are replaced, and the others stay where they
    are.  A day without a folder leaves the table.  No file is touched: the
    catalog knows where each of the calendar's days lies.
    """
    stored = {int(r[0].split("=")[1]) for r in spark.sql(f"SHOW PARTITIONS {table}").collect()}
    old = stored if days is None else stored & set(days)
    new = [r["date_sk"] for r in spark.read.parquet(folder).select("date_sk").distinct().collect()]
    if old:
        spark.sql(f"ALTER TABLE {table} DROP " + ", ".join(f"PARTITION (date_sk={day})" for day in sorted(old)))
    if new:
        places = " ".join(f"PARTITION (date_sk={day}) LOCATION '{folder}/date_sk={day}'" for day in sorted(new))
        spark.sql(f"ALTER TABLE {table} ADD {places}")
    spark.catalog.refreshTable(table)


def laid_out_fact(fact: DataFrame) -> DataFrame:
    """Sort each task's rows by day, then by the dimension keys.

    The fact arrives range-partitioned by call time, so each task already
    holds a contiguous slice of days; sorting inside the task (no shuffle)
    groups rows per day and keeps the key columns' Parquet min/max
    statistics tight, so filters on them skip row groups.
    """
    return fact.sortWithinPartitions("date_sk", *[k for k in DIMENSION_KEYS if k != "date_sk"])


FACT_ROWS_PER_FILE = 5_000_000


def write_fact_layout(fact: DataFrame, path: str, max_rows_per_file: int = FACT_ROWS_PER_FILE) -> None:
    """Write the fact partitioned by ``date_sk`` (one folder per day).

    Inside a day rows are sorted by the dimension keys (customer first), so
    the files' value ranges let key filters skip row groups.
    """
    (
        laid_out_fact(fact).write.mode("overwrite")
        .option("maxRecordsPerFile", max_rows_per_file)
        .partitionBy("date_sk").parquet(path)
    )


def read_fact_layout(spark: SparkSession, path: str) -> DataFrame:
    """Read the laid-out fact back with its columns in table order."""
    return spark.read.parquet(path).select(FACT_COLUMNS)


def folders_read(rows: DataFrame) -> set[str]:
    """The folders of the data files that Spark will open for ``rows``, a plain read with filters.

    Taken from the read's own tasks, each of which holds the files it was given.
    """
    found = set()
    for task in rows._jdf.queryExecution().toRdd().partitions():
        found |= {file.toPath().getParent().getName() for file in task.files()}
    return found


def layout_pruning(stored: DataFrame, first: int, last: int) -> DataFrame:
    """Per day folder of the stored fact: its rows, whether a filter from ``first`` to ``last`` keeps it, and whether it is read."""
    day = F.col("date_sk")
    read = folders_read(stored.where(day.between(first, last)))
    return stored.groupBy(day).agg(F.count("*").alias("fact_rows")).select(
        day, "fact_rows", day.between(first, last).alias("in_range"),
        F.concat(F.lit("date_sk="), day.cast("string")).isin(sorted(read)).alias("was_read"))


# Jobs over a folder of tables -------------------------------------------------------


def star_from_tables(spark: SparkSession, tables_dir: str, as_of: dt.datetime | None = None,
                     fold_towers: bool = False) -> tuple[DataFrame, Star]:
    calls = saved(etl.described_calls(spark, tables_dir), "described-calls")  # read by each of the eight tables
    return calls, build_star(calls, as_of=as_of, fold_towers=fold_towers)


def call_type_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dim_call_type(etl.described_calls(spark, tables_dir))


def network_type_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dim_network_type(etl.described_calls(spark, tables_dir))


def customer_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dim_customer(etl.described_calls(spark, tables_dir))


def tower_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dim_tower(etl.described_calls(spark, tables_dir))


def phone_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dim_phone(etl.described_calls(spark, tables_dir))


def call_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star_from_tables(spark, tables_dir)[1].fact


def primary_key_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    calls, star = star_from_tables(spark, tables_dir)
    return primary_key_audit(calls, star)


def tower_unique_check(spark: SparkSession, tables_dir: str, column: str = "tower_id") -> DataFrame:
    return check_unique(dim_tower(etl.described_calls(spark, tables_dir)), column)


def foreign_key_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return foreign_key_audit(star_from_tables(spark, tables_dir)[1])


def unmatched_towers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed tower ids whose fact rows get no tower key."""
    star = star_from_tables(spark, tables_dir)[1]
    rows = star.facts(["tower_sk"], keep_natural=True)
    return rows.where(F.col("tower_sk").isNull()).groupBy("tower_id").agg(F.count("*").alias("fact_rows"))


def calls_outside_calendar(spark: SparkSession, tables_dir: str, calendar: Calendar = Calendar()) -> DataFrame:
    """Landed calls with a customer that the calendar drops, per month."""
    calls = etl.described_calls(spark, tables_dir)
    ts = F.col("call_timestamp")
    outside = calls.where(F.col("customer_id").isNotNull() & ts.isNotNull() & ~calendar.contains(ts))
    return outside.groupBy(F.date_format(ts, "yyyy-MM").alias("month")).agg(
        F.count("*").alias("calls"), money_sum(F.col("revenue_naira")).alias("revenue")
    )


def fact_layout(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Write the fact laid out by day and read it back."""
    fact = call_fact(spark, tables_dir)
    target = path or scratch_path(spark, "fact_call_details")
    write_fact_layout(fact, target)
    return read_fact_layout(spark, target)


def fact_layout_pruning(spark: SparkSession, tables_dir: str, first: int = 20240401, last: int = 20240430) -> DataFrame:
    """Store the fact by day and show which day folders a filter on the date key reads."""
    return layout_pruning(fact_layout(spark, tables_dir), first, last)


def warehouse_build(spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Build, audit and publish the star; one row per table with its size.

    Fails, and leaves earlier tables in place, when an audit finds a violation other than the known null tower
    keys (which pass the foreign key check by design).
    """
    calls, star = star_from_tables(spark, tables_dir)

    def audit(stored: Star) -> None:
        bad_keys = primary_key_audit(calls, stored).where(F.col("table_name") != "call_detail_records")
        problems = (
            bad_keys.count(),
            check_unique(stored.tower, "tower_id").count(),
            foreign_key_audit(stored).count(),
        )
        if any(problems):
            raise RuntimeError(f"warehouse audit failed (primary, unique, foreign): {problems}")

    publish_star(spark, star, warehouse_dir or scratch_path(spark, "warehouse"), audit)
    parts = [spark.table(n).agg(F.lit(n).alias("table_name"), F.count("*").alias("row_count")) for n in star.tables()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
