"""Reading the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callstar.functions.text import MISSING_TOKENS
from callstar.schema import NUMERIC_RAW, RAW_COLUMNS, RAW_NAMES

_NUMBER = r"\A\s*-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?\s*\z"


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` (one Parquet dataset) under ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def missing_raw_columns(df: DataFrame) -> list[str]:
    """Raw column names the frame lacks, in ascending order."""
    have = set(df.columns)
    return sorted(n for n in RAW_NAMES if n not in have)


def bind_raw_columns(df: DataFrame) -> DataFrame:
    """Select the 13 raw columns by name with their raw types.

    Fails if any is absent, so a wrong input stops the job before anything
    is written.
    """
    missing = missing_raw_columns(df)
    if missing:
        raise ValueError(f"raw call records lack columns: {', '.join(missing)}")
    return df.select([F.col(n).cast(t).alias(n) for n, t in RAW_COLUMNS])


def read_raw_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw call record batch ``cdr_raw``, bound by column name."""
    return bind_raw_columns(read_table(spark, tables_dir, "cdr_raw"))


def read_landed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed call table ``cdr_landed``."""
    return read_table(spark, tables_dir, "cdr_landed")


def read_feed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The delivered CSV lines ``cdr_feed_lines``, one row per text line."""
    return read_table(spark, tables_dir, "cdr_feed_lines")


def read_raw_csv(spark: SparkSession, path: str) -> DataFrame:
    """A raw call record batch from headered CSV text.

    Every field is read as text and bound by header name; the usual missing
    tokens (empty, NA, N/A, NULL, null, NaN, nan, None) become null, and the
    numeric columns keep only text that is a number.  Flags and times stay
    text for the cleaning steps.  A missing path or column fails the read.
    """
    df = spark.read.options(
        header="true", escape='"', inferSchema="false", mode="PERMISSIVE",
        ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false",
    ).csv(path)
    missing = missing_raw_columns(df)
    if missing:
        raise ValueError(f"raw call records lack columns: {', '.join(missing)}")
    cols = []
    for name in RAW_NAMES:
        value = F.when(~F.col(name).isin(*MISSING_TOKENS), F.col(name))
        if name in NUMERIC_RAW:
            value = F.when(value.rlike(_NUMBER), value.cast("double"))
        cols.append(value.alias(name))
    return df.select(cols)
