"""Reading the text tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from callstar.sources.tables import read_table

# Words are runs of characters other than space, tab, line feed, vertical tab, form feed and carriage return.
WORD = r"[^\x20\x09-\x0D]+"


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``documents``: doc_id, text, lang, source, n_chars."""
    return read_table(spark, tables_dir, "documents")
