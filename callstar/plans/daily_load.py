"""Incremental, exactly-once loading of delivered CSV files into a raw table.

Each run takes the files that arrived up to the run time and are not yet
in the load log, parses them with the feed rules and writes, in order:
the accepted rows, the quarantined lines, and last the log entries.  All
three go to folders named by the run's load id, and readers only see
loads whose log entries exist, so the log write commits the load.  A run
that stops midway leaves an uncommitted folder; the next run recomputes
the same load id (one past the last committed) and replaces it.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callstar.schema import RAW_COLUMNS, ddl
from callstar.session import scratch_path
from callstar.sources import feed
from callstar.sources.tables import read_feed_lines

LOG_SCHEMA = (
    "file_name string, arrived_at timestamp_ntz, status string, rows_loaded bigint, "
    "lines_quarantined bigint, load_id bigint"
)
RAW_SCHEMA = "file_name string, line_no int, " + ddl(RAW_COLUMNS) + ", load_id bigint"
QUARANTINE_SCHEMA = "file_name string, line_no int, line string, reason string, load_id bigint"


@dataclass(frozen=True)
class LoadFolders:
    root: str

    @property
    def log(self) -> str:
        return f"{self.root}/load_log"

    @property
    def raw(self) -> str:
        return f"{self.root}/raw_records"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(path) if _exists(spark, path) else spark.createDataFrame([], schema)


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.schema("x int").parquet(path).schema
        return True
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return False
        raise


def load_log(spark: SparkSession, folders: LoadFolders) -> DataFrame:
    return _read(spark, folders.log, LOG_SCHEMA)


def committed(spark: SparkSession, folders: LoadFolders, path: str, schema: str) -> DataFrame:
    """Rows of ``path`` whose file is logged by the load that wrote them."""
    loads = load_log(spark, folders).select("load_id", "file_name")
    return _read(spark, path, schema).join(loads, ["load_id", "file_name"], "left_semi")


def raw_table(spark: SparkSession, folders: LoadFolders) -> DataFrame:
    """The loaded raw records (committed loads only)."""
    return committed(spark, folders, folders.raw, RAW_SCHEMA).drop("load_id")


def log_entries(new_files: DataFrame, batch: DataFrame, records: DataFrame, bad: DataFrame) -> DataFrame:
    """One log row per new file, in one partition, so that all entries of a load appear at once.

    Only the finished rows are brought together; the lines are counted where they are.
    """
    headers = feed.file_headers(batch).select("file_name", (F.size("missing_columns") == 0).alias("_ok"))
    rows = records.groupBy("file_name").agg(F.count("*").alias("rows_loaded"))
    held = bad.groupBy("file_name").agg(F.count("*").alias("lines_quarantined"))
    entries = new_files.join(headers, "file_name", "left").join(rows, "file_name", "left").join(held, "file_name", "left")
    return entries.select(
        "file_name",
        "arrived_at",
        F.when(F.coalesce(F.col("_ok"), F.lit(False)), "loaded").otherwise("rejected").alias("status"),
        F.coalesce(F.col("rows_loaded"), F.lit(0)).cast("bigint").alias("rows_loaded"),
        F.coalesce(F.col("lines_quarantined"), F.lit(0)).cast("bigint").alias("lines_quarantined"),
    ).repartition(1)


def run_load(lines: DataFrame, folders: LoadFolders, run_time: dt.datetime) -> int:
    """Load every file that arrived by ``run_time`` and is not logged yet.

    Returns the number of files loaded (0 when there is nothing new; then
    nothing is written).
    """
    spark = lines.sparkSession
    log = load_log(spark, folders)
    files = lines.where(F.col("arrived_at") <= F.lit(run_time).cast("timestamp_ntz")).groupBy("file_name").agg(
        F.min("arrived_at").alias("arrived_at")
    )
    new_files = files.join(log.select("file_name"), "file_name", "left_anti").persist()
    if new_files.isEmpty():
        new_files.unpersist()
        return 0
    load_id = (log.agg(F.max("load_id")).first()[0] or 0) + 1
    batch = lines.join(new_files.select("file_name"), "file_name", "left_semi").persist()
    records = feed.parsed_records(batch)
    bad = feed.quarantined_lines(batch)
    target = f"load_id={load_id}"
    records.write.mode("overwrite").parquet(f"{folders.raw}/{target}")
    bad.write.mode("overwrite").parquet(f"{folders.quarantine}/{target}")
    log_entries(new_files, batch, records, bad).write.mode("overwrite").parquet(f"{folders.log}/{target}")
    n = new_files.count()
    batch.unpersist()
    new_files.unpersist()
    return n


def arrival_run_times(lines: DataFrame, runs: int = 4) -> list[dt.datetime]:
    """Run times spread over the arrivals (quantiles of arrival), ending at the last one."""
    qs = [i / runs for i in range(1, runs)]
    row = lines.agg(
        F.percentile_approx(F.col("arrived_at"), qs).alias("q"), F.max("arrived_at").alias("last")
    ).first()
    if row["last"] is None:
        return []
    return list(row["q"]) + [row["last"]]


def feed_daily_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every delivery over a few runs (the last one repeated) and return the load log."""
    lines = read_feed_lines(spark, tables_dir)
    folders = LoadFolders(scratch_path(spark, "feed_daily_load"))
    times = arrival_run_times(lines)
    for t in times + times[-1:]:
        run_load(lines, folders, t)
    return load_log(spark, folders).drop("load_id")
