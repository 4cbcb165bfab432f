"""Data profiles of a table, each one Spark pass returning a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col_list(df: DataFrame) -> list[str]:
    return list(df.columns)


def preview(df: DataFrame, n: int = 5, first_key: str | None = None) -> DataFrame:
    """First n rows by ``first_key`` (nulls last), then every other column (nulls first)."""
    key = first_key or df.columns[0]
    order = [F.col(key).asc_nulls_last()] + [F.col(c).asc_nulls_first() for c in df.columns if c != key]
    return df.orderBy(*order).limit(n)


def shape(df: DataFrame) -> DataFrame:
    """Row count and column count."""
    return df.agg(F.count("*").alias("row_count"), F.lit(len(df.columns)).cast("int").alias("column_count"))


def _per_column(df: DataFrame, agg: dict[str, Column], value_name: str, with_type: bool = False) -> DataFrame:
    """One aggregate per column in a single pass, turned into one row per column."""
    row = df.agg(*[expr.alias(f"_{i}") for i, expr in enumerate(agg.values())])
    items = []
    for i, name in enumerate(agg):
        fields = [F.lit(i + 1).alias("position"), F.lit(name).alias("column_name")]
        if with_type:
            fields.append(F.lit(df.schema[name].dataType.simpleString()).alias("data_type"))
        fields.append(F.col(f"_{i}").cast("bigint").alias(value_name))
        items.append(F.struct(*fields))
    return row.select(F.explode(F.array(*items)).alias("_c")).select("_c.*")


def columns_profile(df: DataFrame) -> DataFrame:
    """Position, name, Spark type and non-null count of each column."""
    return _per_column(df, {c: F.count(F.col(c)) for c in _col_list(df)}, "non_null", with_type=True)


def null_counts(df: DataFrame) -> DataFrame:
    """Null count per column."""
    return _per_column(df, {c: F.count_if(F.col(c).isNull()) for c in _col_list(df)}, "null_count").drop("position")


def missing_share(df: DataFrame) -> DataFrame:
    """Null cells, all cells and their ratio in percent (2 decimals, half even)."""
    cols = _col_list(df)
    nulls = sum((F.col(c).isNull().cast("long") for c in cols), F.lit(0).cast("long"))
    agg = df.agg(F.sum(nulls).alias("_nulls"), F.count("*").alias("_rows"))
    total = F.col("_rows") * len(cols)
    return agg.select(
        F.coalesce(F.col("_nulls"), F.lit(0)).cast("bigint").alias("null_cells"),
        total.cast("bigint").alias("total_cells"),
        F.when(total > 0, F.bround(F.col("_nulls") * 100.0 / total, 2)).alias("missing_pct"),
    )


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Frequency of each non-null value as text, most frequent first."""
    v = F.col(column).cast("string")
    counts = df.where(F.col(column).isNotNull()).groupBy(v.alias("value")).agg(F.count("*").alias("count"))
    return counts.orderBy(F.col("count").desc(), F.col("value").asc())


def category_profile(df: DataFrame, columns) -> DataFrame:
    """Value frequencies of several columns in one pass; absent names are skipped."""
    present = [c for c in columns if c in df.columns]
    if not present:
        return df.sparkSession.createDataFrame([], "column_name string, value string, count bigint")
    pairs = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in present])
    )
    cells = df.select(pairs.alias("_p")).select("_p.*").where(F.col("value").isNotNull())
    return cells.groupBy("column_name", "value").agg(F.count("*").alias("count"))


def length_histogram(df: DataFrame, column: str) -> DataFrame:
    """Frequency of text lengths of non-null values (empty text is length 0)."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(F.length(F.col(column)).cast("int").alias("length"))
        .agg(F.count("*").alias("count"))
    )


def values_of_length(df: DataFrame, column: str, n: int) -> DataFrame:
    """The values of ``column`` that are exactly n characters long."""
    return df.where(F.length(F.col(column)) == n).select(column)


def negative_values(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is below zero."""
    return df.where(F.col(column) < 0)


def flag_counts(df: DataFrame, column: str) -> DataFrame:
    """Counts of a nullable flag collapsed to true/false (null is false)."""
    flag = F.coalesce(F.col(column), F.lit(False))
    return df.groupBy(flag.alias("flag")).agg(F.count("*").alias("count"))
