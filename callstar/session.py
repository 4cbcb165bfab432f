"""Session helpers: the shared checkpoint folder and tables kept in it."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Spark reads ``spark.checkpoint.dir`` into the context at start-up; a
    session may also have been given one with ``setCheckpointDir``.  Jobs
    that cut lineage or keep state need it, and on a cluster it must be a
    shared file system, so it is never invented here.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        sc.setCheckpointDir(conf)
        return sc.getCheckpointDir() or conf
    raise RuntimeError(
        "no checkpoint folder: set spark.checkpoint.dir to a shared location"
    )


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the checkpoint root for a written table."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet under the shared checkpoint folder, and read back.

    Later steps read only the columns they need, nothing is held in memory,
    and a lost executor repeats none of the work before this point.  The
    folder stays until the cluster cleans its checkpoint location, since the
    result is read lazily.
    """
    return stored(df, scratch_path(df.sparkSession, name))


def stored(df: DataFrame, folder: str) -> DataFrame:
    """``df`` written once as Parquet to the new ``folder``, and read back."""
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's shuffle partition count."""
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def scale_settings(executor_cores_total: int, input_bytes: int) -> dict[str, str]:
    """Settings for a large cluster, sized from the cores and the input volume.

    Shuffle partitions target about 200 MB each (and at least three per
    core), files are split at 256 MB, adaptive execution coalesces small
    partitions and splits skewed join partitions (a key holding a large
    share of rows, such as a bulk corporate account), and broadcasts are
    left to measured sizes.
    """
    partitions = max(3 * executor_cores_total, input_bytes // (200 * 1024 * 1024))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(200 * 1024 * 1024),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
        "spark.sql.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
        "spark.sql.optimizer.dynamicPartitionPruning.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        # Context-level: remove checkpoint files once their DataFrames are gone, and let
        # the cleaner free shuffle files and broadcasts of finished jobs every few minutes.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.cleaner.periodicGC.interval": "5min",
    }
