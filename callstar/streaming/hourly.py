"""Hourly traffic per tower as a stream over the ingested records.

A record replaced by a later version must stop counting in its old hour
and count in the new one, and no record is ever too late, so a windowed
streaming aggregation (which only adds, and drops late rows once a
watermark passes) cannot express it.  Instead each micro-batch is reduced
to the newest version per call id and joined to the versions counted
before.  A newer one takes its predecessor out of its hour and counts in its
own; a record that was read before is not newer and changes nothing.

Every micro-batch writes two folders that a replay replaces: the versions it
counted, and what they change per tower and hour.  The hourly table is the
exact sum of the changes, so it reads no call records.

The versions are merged as they pile up: every eighth batch stores the newest
version per call id of the last eight batches in one folder, every 64th batch
that of the last 64, and so on.  A batch therefore reads a few folders however
many batches came before, replaced versions drop out, and each version is
rewritten only once per level.  Which folders a batch reads and writes follows
from its number alone, so a replay repeats exactly the same step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from callstar.functions import exact_money, parse_call_time
from callstar.streaming.ingest import RECORD_SCHEMA, StreamFolders

MERGED_BATCHES = 8
_VERSION = "struct<arrived_at: timestamp_ntz, file_name: string, line_no: int>"
_COUNTED = "struct<tower_id: string, window_start: timestamp_ntz, revenue: decimal(20,6)>"
COUNTED_SCHEMA = f"call_id string, version {_VERSION}, counted {_COUNTED}, replaced {_COUNTED}"
CHANGE_SCHEMA = (
    "tower_id string, window_start timestamp_ntz, calls bigint, revenue decimal(38,6), revenue_rows bigint, batch_id bigint"
)


def _hour(ts: Column) -> Column:
    """The full hour of a time; null for null, so a correction without a readable time still replaces its predecessor."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))


def newly_counted(records: DataFrame, before: DataFrame) -> DataFrame:
    """The newest version per call id of ``records`` where it is newer than those in ``before``.

    ``replaced`` holds what the call counted as until now, null for a new call.
    """
    counted = F.struct(
        "tower_id", _hour(parse_call_time(F.col("call_timestamp"))).alias("window_start"),
        exact_money(F.col("revenue_naira")).alias("revenue"),
    )
    versions = records.where(F.col("call_id").isNotNull()).select(
        "call_id", F.struct("arrived_at", "file_name", "line_no").alias("version"), counted.alias("counted")
    )
    newest = versions.groupBy("call_id").agg(F.max("version").alias("version"), F.max_by("counted", "version").alias("counted"))
    known = before.join(newest.select("call_id"), "call_id", "left_semi").groupBy("call_id").agg(
        F.max("version").alias("_version"), F.max_by("counted", "version").alias("replaced")
    )
    joined = newest.join(known, "call_id", "left")
    return joined.where(F.col("_version").isNull() | (F.col("version") > F.col("_version"))).drop("_version")


def hourly_changes(counted: DataFrame) -> DataFrame:
    """Calls and revenue that newly counted versions add to and take from each tower and hour."""
    signed = F.array(
        F.struct(F.lit(1).alias("sign"), F.col("counted").alias("call")),
        F.struct(F.lit(-1).alias("sign"), F.col("replaced").alias("call")),
    )
    rows = counted.select(F.inline(signed)).where(F.col("call.window_start").isNotNull())
    return rows.groupBy("call.tower_id", "call.window_start").agg(
        F.sum("sign").alias("calls"),
        F.sum(F.when(F.col("sign") > 0, F.col("call.revenue")).otherwise(-F.col("call.revenue"))).cast("decimal(38,6)").alias("revenue"),
        F.sum(F.when(F.col("call.revenue").isNotNull(), F.col("sign")).otherwise(0)).alias("revenue_rows"),
    )


def version_folders(batches: int) -> list[str]:
    """The folders that together hold the counted versions of the first ``batches`` batches.

    Each is named for its first batch and the number of batches merged in it.
    """
    size = 1
    while size * MERGED_BATCHES <= batches:
        size *= MERGED_BATCHES
    names, first = [], 0
    while first < batches:
        while first + size > batches:
            size //= MERGED_BATCHES
        names.append(f"from_{first}_batches_{size}")
        first += size
    return names


def _versions(spark: SparkSession, root: str, names: list[str]) -> DataFrame:
    if not names:
        return spark.createDataFrame([], COUNTED_SCHEMA)
    return spark.read.schema(COUNTED_SCHEMA).parquet(*[f"{root}/{name}" for name in names])


def count_batch(records: DataFrame, batch_id: int, folders: StreamFolders) -> None:
    """Count one micro-batch; a replay of the same batch id rewrites the same folders."""
    spark = records.sparkSession
    versions, changes = f"{folders.root}/hourly_versions", f"{folders.root}/hourly_changes"
    earlier, here = version_folders(batch_id), f"from_{batch_id}_batches_1"
    before = _versions(spark, versions, earlier).select("call_id", "version", "counted")
    newly_counted(records, before).write.mode("overwrite").parquet(f"{versions}/{here}")
    hourly_changes(_versions(spark, versions, [here])).write.mode("overwrite").parquet(f"{changes}/batch_id={batch_id}")
    after = version_folders(batch_id + 1)
    if after[-1] != here:  # this batch completes a group: its folders become one
        group = [name for name in earlier if name not in after] + [here]
        newest = _versions(spark, versions, group).groupBy("call_id").agg(
            F.max("version").alias("version"), F.max_by("counted", "version").alias("counted")
        )
        newest.write.mode("overwrite").parquet(f"{versions}/{after[-1]}")


def start_hourly(spark: SparkSession, folders: StreamFolders, available_now: bool = True) -> StreamingQuery:
    """Stream the ingested records into hourly changes."""
    writer = (
        spark.readStream.schema(RECORD_SCHEMA).parquet(folders.records).writeStream
        .foreachBatch(lambda records, batch_id: count_batch(records, batch_id, folders))
        .option("checkpointLocation", f"{folders.root}/_hourly_checkpoint")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def hourly_table(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    """Calls and revenue per tower and hour: the exact sum of all changes."""
    changes = spark.read.schema(CHANGE_SCHEMA).parquet(f"{folders.root}/hourly_changes")
    total = changes.groupBy("tower_id", "window_start").agg(
        F.sum("calls").alias("calls"), F.sum("revenue").alias("_revenue"), F.sum("revenue_rows").alias("_revenue_rows")
    )
    return total.where(F.col("calls") > 0).select(
        "tower_id", "window_start", "calls", F.when(F.col("_revenue_rows") > 0, F.col("_revenue").cast("double")).alias("revenue")
    )
