"""Bringing the stored star schema up to date with new deliveries, without a rebuild.

Deliveries are merged into the landed table, and the star follows: members
that are known keep their surrogate keys, new ones get the next, and only the
day folders whose calls changed are written again.  Everything new is written
beside the tables in place and audited there.  Then the facts are replaced,
the dimensions, and last the landed table.  A run that stopped half-way is
repeated in full, because until then the landed table still lacks its deliveries.
"""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callstar.functions import date_key
from callstar.operators.audits import check_foreign_keys, check_primary_keys
from callstar.operators.keys import keep_numbers, number_rows
from callstar.plans import landed
from callstar.plans.warehouse import (
    DIMENSIONS,
    FACT_COLUMNS,
    LOOKUPS,
    OPEN_END_DATE,
    Calendar,
    build_star,
    fact_order,
    fact_rows_with_keys,
    folded_tower,
    point_days,
    publish_star,
    write_fact_layout,
)
from callstar.session import saved, scratch_path, stored
from callstar.sources.tables import read_feed_lines, read_landed

log = logging.getLogger(__name__)

FACT = "fact.call_details"
LANDED_TABLE = "cdr_landed_current"


class Changes(NamedTuple):
    """Ids and times of the landed rows that a merge takes away, and the rows it puts in their place."""

    gone: DataFrame
    new: DataFrame

    def days(self) -> list[int]:
        """The date keys they touch: at most the days of the calendar."""
        both = self.gone.select("call_timestamp").unionByName(self.new.select("call_timestamp"))
        keys = both.where("call_timestamp IS NOT NULL").select(date_key(F.col("call_timestamp")).alias("day")).distinct()
        return sorted(r["day"] for r in keys.collect())


def changed_rows(current: DataFrame, updates: DataFrame) -> Changes:
    """The rows of the call ids that ``updates`` really change.

    Ids delivered again with the content that is landed already are left
    out, so repeating a merge changes nothing.
    """
    content = F.xxhash64(*landed.COMPARED)
    delivered = current.join(updates.select("call_id"), "call_id", "left_semi")
    both = delivered.select("call_id", content.alias("_content"), F.lit(1).alias("_old")).unionByName(
        updates.select("call_id", content.alias("_content"), F.lit(0).alias("_old")))
    same = F.count_if(F.col("_old") == 1) == F.count_if(F.col("_old") == 0)
    changed = saved(both.groupBy("call_id", "_content").agg((~same).alias("_differs")).where("_differs").select("call_id").distinct(), "changed-ids")
    gone = current.select("call_id", "call_timestamp").join(changed, "call_id", "left_semi")
    # Stored, because the days, the facts that stay and the new facts are all told from them.
    return Changes(saved(gone, "replaced-calls"), saved(updates.join(changed, "call_id", "left_semi"), "changed-calls"))


def updated_dimension(name: str, calls: DataFrame) -> DataFrame:
    """The stored dimension ``name`` with the members and totals of ``calls``; known members keep their keys.

    A member without calls left stays, with totals of 0.
    """
    dimension, before = DIMENSIONS[name], calls.sparkSession.table(name)
    natural = list(dimension.natural)
    rows = keep_numbers(dimension.members(calls), before.select(dimension.key, *natural), natural, dimension.key)
    totals = [c for c, kind in rows.dtypes if kind == "bigint" and c != dimension.key]
    rows = rows.fillna(0, totals)
    if name == "dim.tower":
        rows = rows.fillna("Active", ["tower_status"])
    if name == "dim.customer":
        known = before.select(dimension.key, "effective_date", "created_date")
        rows = rows.fillna("Basic", ["customer_type"]).join(known, dimension.key, "left").withColumns({
            "effective_date": F.coalesce("effective_date", F.current_date()), "expiry_date": F.lit(OPEN_END_DATE),
            "is_current": F.lit(True), "created_date": F.coalesce("created_date", F.current_timestamp())})
    return rows.select(before.columns)


def updated_facts(changes: Changes, days: list[int], dimensions: dict[str, DataFrame], calendar: Calendar) -> DataFrame:
    """All facts of ``days`` after the changes; new ones are numbered after the highest."""
    before = changes.new.sparkSession.table(FACT)
    stay = before.where(F.col("date_sk").isin(days)).join(changes.gone.select("call_id").distinct(), "call_id", "left_anti")
    lookups = {key: dimensions[f"dim.{attr}"] for key, (attr, _, _) in LOOKUPS.items()}
    new = saved(fact_rows_with_keys(changes.new, lookups, calendar).select(FACT_COLUMNS[1:]), "new-facts")
    highest = before.agg(F.max("call_sk")).first()[0] or 0
    numbered = number_rows(new, fact_order(), "call_sk").withColumn("call_sk", F.col("call_sk") + F.lit(highest))
    return saved(stay.select(FACT_COLUMNS).unionByName(numbered.select(FACT_COLUMNS)), "updated-days")


def audit(facts: DataFrame, dimensions: dict[str, DataFrame]) -> None:
    """Fail if a surrogate key is null or repeated, or a fact's key has no dimension row."""
    tables = {(FACT, "call_sk"): facts, **{(n, DIMENSIONS[n].key): df for n, df in dimensions.items()}}
    problems = (
        check_primary_keys(tables).count(),
        check_foreign_keys(facts, {DIMENSIONS[n].key: df for n, df in dimensions.items()}).count(),
    )
    if any(problems):
        raise RuntimeError(f"warehouse audit failed (primary, foreign): {problems}")


def update_warehouse(lines: DataFrame, landed_table: str = LANDED_TABLE, calendar: Calendar = Calendar()) -> list[int]:
    """Merge delivered ``lines`` into ``landed_table`` and the published star; returns the date keys written again."""
    spark = lines.sparkSession
    current = spark.table(landed_table)
    updates = saved(landed.delivered_updates(lines, current), "delivered-updates")
    changes = changed_rows(current, updates)
    days = changes.days()
    if changes.new.isEmpty():
        log.info("the deliveries change nothing")
        return []
    # Written where the tables will find them, so that publishing copies nothing.
    folders = {name: scratch_path(spark, name) for name in (*DIMENSIONS, landed_table)}
    merged = stored(landed.merge_landed(current, updates), folders[landed_table])
    dimensions = {name: stored(updated_dimension(name, merged), folders[name]) for name in DIMENSIONS}
    facts = updated_facts(changes, days, dimensions, calendar)
    untouched = spark.table(FACT).where(~F.col("date_sk").isin(days)).select(FACT_COLUMNS)
    audit(untouched.unionByName(facts), dimensions)
    folder = scratch_path(spark, FACT)
    write_fact_layout(facts.repartitionByRange("date_sk", "customer_sk"), folder)
    point_days(spark, FACT, folder, days)
    for name, place in folders.items():
        landed.point_table(spark, name, place)
    return days


def member_report(calls: DataFrame, first_new: dict[str, int]) -> DataFrame:
    """Every member of the call dimensions: its key, its calls in ``calls``, and whether its key is ``first_new`` or later."""
    spark, out = calls.sparkSession, None
    towers = calls.withColumn("tower_id", folded_tower(F.col("tower_id")))
    for name, dimension in DIMENSIONS.items():
        member = dimension.natural[0]
        counts = (towers if name == "dim.tower" else calls).groupBy(member).agg(F.count("*").alias("_calls"))
        rows = spark.table(name).join(counts, member, "left").select(
            F.lit(name).alias("table_name"), F.col(member).alias("member"), F.col(dimension.key).alias("member_sk"),
            F.coalesce("_calls", F.lit(0)).alias("calls"), (F.col(dimension.key) >= first_new[name]).alias("is_new"))
        out = rows if out is None else out.unionByName(rows)
    return out


def warehouse_daily_update(spark: SparkSession, tables_dir: str, landed_table: str = LANDED_TABLE) -> DataFrame:
    """Publish the star of ``cdr_landed``, update it with all deliveries and report every member."""
    start = read_landed(spark, tables_dir)
    landed.publish_table(spark, start, landed_table, scratch_path(spark, landed_table))
    publish_star(spark, build_star(start), scratch_path(spark, "warehouse"))
    first_new = {name: (spark.table(name).agg(F.max(d.key)).first()[0] or 0) + 1 for name, d in DIMENSIONS.items()}
    update_warehouse(read_feed_lines(spark, tables_dir), landed_table)
    return member_report(spark.table(landed_table), first_new)
