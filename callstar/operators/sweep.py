"""How many intervals are open at each moment, without pairing intervals.

Every interval adds one where it begins and takes one away where it ends, so
running sums of these changes count the open ones.  A running sum over a key
with very many changes is cut into days: each day is summed by itself and
starts from the balance that the days before it left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def changes(intervals: DataFrame, *keys: str) -> DataFrame:
    """Per ``keys`` and ``moment``: ``begun`` intervals and the ``change`` in the number of open ones.

    ``intervals`` has ``begins``, ``ends`` (exclusive) and ``n``, how many of them there are.
    """
    begins = intervals.select(*keys, F.col("begins").alias("moment"), F.col("n").alias("begun"), F.col("n").alias("change"))
    ends = intervals.select(*keys, F.col("ends").alias("moment"), F.lit(0).cast("bigint").alias("begun"), (-F.col("n")).alias("change"))
    return begins.unionByName(ends).groupBy(*keys, "moment").agg(F.sum("begun").alias("begun"), F.sum("change").alias("change"))


def with_open(moments: DataFrame, keys: list[str], name: str) -> DataFrame:
    """``moments`` with ``name``: how many intervals of the same ``keys`` are open once the moment's changes are made.

    ``keys`` hold no nulls.
    """
    dated = moments.withColumn("_day", F.to_date("moment"))
    days = dated.groupBy(*keys, "_day").agg(F.sum("change").alias("_net"))
    earlier = Window.partitionBy(*keys).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select(*keys, "_day", F.coalesce(F.sum("_net").over(earlier), F.lit(0)).alias("_carried"))
    # Moments that are equal share one balance, as the window's range ends with the last of them.
    within = Window.partitionBy(*keys, "_day").orderBy("moment")
    summed = dated.withColumn("_within", F.sum("change").over(within))
    return summed.join(carried, [*keys, "_day"]).withColumn(name, F.col("_carried") + F.col("_within")).drop("_day", "_carried", "_within")
