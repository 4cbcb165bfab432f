"""Streaming ingest of delivered CSV lines, keeping the latest version per call id.

A file-stream source reads delivered line files from a landing folder.
Each micro-batch is parsed with the batch CSV rules and written with
``foreachBatch`` into folders keyed by the batch id, replaced on replay, so
with the query's checkpoint every line lands exactly once even across
restarts.  A file's header may reach a later micro-batch than some of its
lines: headers are kept as state, and lines waiting for theirs are parked
and parsed in the batch where the header arrives.  Each batch passes on only
the lines that still wait, in one of two folders taken in turn, so a replay
finds what its predecessor left and parsed lines are not kept.

The latest version of each call id is the maximum by (arrival, file name,
line) over everything written, which does not depend on how lines were
grouped into micro-batches.  ``hourly_tower_traffic`` states the hourly
tower counts over those latest versions as a batch query; the stream in
``callstar.streaming.hourly`` maintains the same counts incrementally.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from callstar.functions import money_sum, parse_call_time
from callstar.schema import RAW_COLUMNS, RAW_NAMES, ddl
from callstar.session import scratch_path
from callstar.sources import feed
from callstar.sources.tables import table_path

LINE_SCHEMA = "line_id bigint, file_name string, line_no int, line string, arrived_at timestamp_ntz"
RECORD_SCHEMA = (
    "file_name string, line_no int, arrived_at timestamp_ntz, " + ddl(RAW_COLUMNS) + ", batch_id bigint"
)
QUARANTINE_SCHEMA = "file_name string, line_no int, line string, reason string, batch_id bigint"
STATE_LINE_SCHEMA = LINE_SCHEMA + ", batch_id bigint"


@dataclass(frozen=True)
class StreamFolders:
    """Where the stream keeps its progress, state and output (a shared file system)."""

    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"

    @property
    def records(self) -> str:
        return f"{self.root}/records"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def headers(self) -> str:
        return f"{self.root}/headers"

    def waiting(self, batch_id: int) -> str:
        """Lines without a header after this batch; the batch after the next replaces them."""
        return f"{self.root}/waiting/{'odd' if batch_id % 2 else 'even'}"


def _read(spark: SparkSession, path: str, schema: str, upto: int | None = None) -> DataFrame:
    df = spark.read.schema(schema).parquet(path)
    return df if upto is None else df.where(F.col("batch_id") <= upto)


def _write(df: DataFrame, path: str, batch_id: int) -> None:
    df.drop("batch_id").write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def process_batch(lines: DataFrame, batch_id: int, folders: StreamFolders) -> None:
    """Parse one micro-batch; replaying the same batch id rewrites the same folders."""
    spark = lines.sparkSession
    lines = lines.select(*[c.split()[0] for c in LINE_SCHEMA.split(", ")])
    _write(lines.where(F.col("line_no") == 1), folders.headers, batch_id)
    headers = _read(spark, folders.headers, STATE_LINE_SCHEMA, upto=batch_id).drop("batch_id")
    body = lines.where(F.col("line_no") > 1)
    if batch_id > 0:
        body = body.unionByName(spark.read.schema(LINE_SCHEMA).parquet(folders.waiting(batch_id - 1)))
    known = headers.select("file_name")
    # The stored headers are few, so Spark sends them to the lines and no line is shuffled.
    ready = body.join(known, "file_name", "left_semi")
    body.join(known, "file_name", "left_anti").write.mode("overwrite").parquet(folders.waiting(batch_id))
    records = feed.parsed_records(ready, keep=("arrived_at",), header_lines=headers)
    _write(records.withColumn("batch_id", F.lit(batch_id)), folders.records, batch_id)
    _write(feed.quarantined_lines(ready, header_lines=headers).withColumn("batch_id", F.lit(batch_id)), folders.quarantine, batch_id)


def start_ingest(spark: SparkSession, source_dir: str, folders: StreamFolders, file_glob: str | None = None,
                 max_files_per_trigger: int | None = None, available_now: bool = True,
                 recursive: bool = False) -> StreamingQuery:
    """Start the ingest stream over delivered line files in ``source_dir``.

    ``recursive`` also reads files in sub-folders (one per switch, say).
    """
    reader = spark.readStream.schema(LINE_SCHEMA)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = (
        reader.parquet(source_dir).writeStream
        .foreachBatch(lambda df, bid: process_batch(df, bid, folders))
        .option("checkpointLocation", folders.checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def latest_versions(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    """Per call id, the delivered version with the latest arrival, file name, line."""
    records = _read(spark, folders.records, RECORD_SCHEMA).where(F.col("call_id").isNotNull())
    cols = ["file_name", "line_no", "arrived_at", *RAW_NAMES]
    best = records.groupBy("call_id").agg(
        F.max_by(F.struct(*cols), F.struct("arrived_at", "file_name", "line_no")).alias("_r")
    )
    return best.select("_r.*")


def quarantine_table(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    return _read(spark, folders.quarantine, QUARANTINE_SCHEMA).drop("batch_id")


def hourly_tower_traffic(latest: DataFrame) -> DataFrame:
    """Calls and revenue per tower (null its own group) and call hour."""
    ts = parse_call_time(F.col("call_timestamp"))
    rows = latest.withColumn("_ts", ts).where(F.col("_ts").isNotNull())
    return rows.groupBy("tower_id", F.window("_ts", "1 hour").start.alias("window_start")).agg(
        F.count("*").alias("calls"), money_sum(F.col("revenue_naira")).alias("revenue")
    )


# Jobs over a folder of tables ------------------------------------------------------


def _run(spark: SparkSession, tables_dir: str) -> StreamFolders:
    folders = StreamFolders(scratch_path(spark, "feed_stream"))
    # A stream takes a plain path for a folder only; a pattern also matches a table stored as one file.
    query = start_ingest(spark, table_path(tables_dir, "cdr_feed_line[s]"), folders)
    query.awaitTermination()
    return folders


def feed_stream_ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_versions(spark, _run(spark, tables_dir))


def tower_hourly_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the deliveries, stream the records into hourly deltas, sum them."""
    from callstar.streaming import hourly

    folders = _run(spark, tables_dir)
    hourly.start_hourly(spark, folders).awaitTermination()
    return hourly.hourly_table(spark, folders)
