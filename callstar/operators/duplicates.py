"""Duplicate groups and re-expansion of counted rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callstar.session import shuffle_partitions

# Copies one task emits for one group before the rest are spread to others.
COPIES_PER_TASK = 100_000


def counted_rows(df: DataFrame, count_name: str = "_copies") -> DataFrame:
    """One row per distinct row with its number of copies (null equals null)."""
    return df.groupBy(*df.columns).agg(F.count("*").alias(count_name))


def repeat_rows(df: DataFrame, count_col: str, chunk: int = COPIES_PER_TASK) -> DataFrame:
    """Emit every row ``count_col`` times, then drop the count column.

    A group counted in the millions would otherwise be written out by one
    task.  Counts are cut into chunks of at most ``chunk`` copies; the
    chunks are hash-spread over the shuffle partitions and each task
    expands only its own chunks.
    """
    cols = [c for c in df.columns if c != count_col]
    cnt = F.col(count_col)
    chunks = df.withColumn("_chunk", F.explode(F.sequence(F.lit(0), F.floor((cnt - 1) / chunk).cast("int"))))
    spread = chunks.repartition(shuffle_partitions(df.sparkSession), F.xxhash64(*cols, "_chunk"))
    size = F.least(F.lit(chunk), cnt - F.col("_chunk") * chunk).cast("int")
    return spread.withColumn("_copy", F.explode(F.sequence(F.lit(1), size))).select(cols)


def duplicate_copies(df: DataFrame) -> DataFrame:
    """Every copy of every row that occurs more than once."""
    groups = counted_rows(df).where(F.col("_copies") > 1)
    return repeat_rows(groups, "_copies")


def duplicate_summary(df: DataFrame) -> DataFrame:
    """Surplus copies (rows minus distinct rows) and groups with repeats."""
    groups = counted_rows(df)
    return groups.agg(
        F.coalesce(F.sum(F.col("_copies") - 1), F.lit(0)).cast("bigint").alias("duplicate_rows"),
        F.count_if(F.col("_copies") > 1).alias("duplicate_groups"),
    )
