"""Readers and writers: Parquet tables, delivered CSV lines, CSV and JDBC sinks."""
