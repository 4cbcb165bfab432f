"""Key audits: primary key, unique and foreign key checks as DataFrames.

Each check groups by the key first (map-side combined, so a hot key is one
row per task before the shuffle) and reports only violating values.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def repeated_or_null_keys(df: DataFrame, column: str) -> DataFrame:
    """``key_value`` (text, null for the null group) and ``occurrences``."""
    counts = df.groupBy(F.col(column).alias("_k")).agg(F.count("*").alias("occurrences"))
    return counts.where(F.col("_k").isNull() | (F.col("occurrences") > 1)).select(
        F.col("_k").cast("string").alias("key_value"), "occurrences"
    )


def check_primary_keys(keys: dict[tuple[str, str], DataFrame]) -> DataFrame:
    """Null or repeated values of each (table name, key column) -> table."""
    parts = [
        repeated_or_null_keys(df, column).select(
            F.lit(table).alias("table_name"), F.lit(column).alias("key_column"), "key_value", "occurrences"
        )
        for (table, column), df in keys.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Repeated non-null values of ``column``; nulls never violate."""
    counts = df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("_k")).agg(
        F.count("*").alias("occurrences")
    )
    return counts.where(F.col("occurrences") > 1).select(F.col("_k").cast("string").alias("key_value"), "occurrences")


def check_foreign_keys(fact: DataFrame, relations: dict[str, DataFrame]) -> DataFrame:
    """Fact key values absent from their dimension; null keys pass.

    ``relations`` maps a fact column to the dimension holding the same-named
    key.  The fact is read once: its keys are unfolded into (column, value)
    pairs and counted (map-side combined, so a hot key is one row per task),
    then one anti join against all dimension keys finds the orphans.
    """
    pairs = F.explode(
        F.array(*[
            F.struct(F.lit(c).alias("key_column"), F.col(c).cast("bigint").alias("key_value"))
            for c in relations
        ])
    )
    used = (
        fact.select(pairs.alias("_p")).select("_p.*").where(F.col("key_value").isNotNull())
        .groupBy("key_column", "key_value").agg(F.count("*").alias("fact_rows"))
    )
    keys = reduce(
        DataFrame.unionByName,
        [
            dim.select(F.lit(c).alias("key_column"), F.col(c).cast("bigint").alias("key_value"))
            for c, dim in relations.items()
        ],
    ).distinct()
    return used.join(keys, ["key_column", "key_value"], "left_anti").select(
        "key_column", "key_value", "fact_rows"
    )
