"""Gap-free global row numbers without a single-partition window.

``row_number() over (order by k)`` with no partition clause moves every row
to one task.  Here rows are range-partitioned on the ordering (balanced by
sampling), sorted inside each partition and written out with their place in
it.  That place plus the count of rows in earlier partitions is the global
number.  Only one count per partition is ever brought together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callstar.session import saved

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def _cols(cols) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def number_rows(df: DataFrame, order_by, name: str) -> DataFrame:
    """Append ``name`` (bigint 1..N) following the total order ``order_by``.

    Rows equal in every ordering column take consecutive numbers in an
    unspecified order.  Numbers stay fixed if executors are lost, because the
    numbered rows are stored.
    """
    order = _cols(order_by)
    place = F.monotonically_increasing_id()
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = saved(ranged.select("*", place.alias("_place")), "numbered-rows")
    part = F.shiftright("_place", _ROW_BITS)
    sizes = placed.groupBy(part.alias("_part")).agg(F.count("*").alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    # One row per partition: a bounded table, broadcast to every task.
    numbered = placed.withColumn("_part", part).join(F.broadcast(offsets), "_part")
    local = F.col("_place") - F.shiftleft("_part", _ROW_BITS)
    return numbered.withColumn(name, F.col("_offset") + local + 1).drop("_part", "_offset", "_place")


def keep_numbers(rows: DataFrame, numbered: DataFrame, natural: list[str], name: str) -> DataFrame:
    """``rows`` with ``name``: the number that ``numbered`` gives their ``natural`` columns, or the next free ones.

    New rows are numbered from the highest number on, in order of the natural
    columns.  Rows that only ``numbered`` has stay, with nulls elsewhere.
    ``natural`` columns hold no nulls and are unique on both sides.
    """
    highest = numbered.agg(F.max(name)).first()[0] or 0
    # Stored, because it is read several times and ``rows`` may be a costly aggregate.
    joined = saved(rows.join(numbered.select(name, *natural), natural, "full"), "kept-numbers")
    known = joined.where(F.col(name).isNotNull())
    new = number_rows(joined.where(F.col(name).isNull()).drop(name), natural, name)
    return known.unionByName(new.withColumn(name, F.col(name) + F.lit(highest)))
