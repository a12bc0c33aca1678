"""Size estimates for partitioning and broadcast decisions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, octet_length

from dimwright.session import get_shuffle_partitions

BYTES_PER_TASK = 64 * 2**20

_UNKNOWN_BYTES = 2**63 - 1


def estimate_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for a DataFrame. For a scan, this is the file size."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def input_bytes(rows: DataFrame) -> int:
    """Return the total size of a DataFrame's inputs, treating unknown sizes as very large."""
    scans = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(int(scans.apply(i).stats().sizeInBytes()) for i in range(scans.size()))


def text_bytes(text: str) -> Column:
    """Return an aggregate that estimates the in-memory size of rows with a key and a string.

    The optimizer's estimate is unsuitable: it uses compressed file sizes and a fixed string length.
    """
    return coalesce(F.sum(octet_length(text) + 64), lit(0))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's auto-broadcast join threshold in bytes."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def clamp_partition_count(spark: SparkSession, wanted: int) -> int:
    """Raise ``wanted`` to at least the core count, then cap it at the shuffle partition count."""
    return min(
        get_shuffle_partitions(spark),
        max(spark.sparkContext.defaultParallelism, wanted),
    )


def estimate_partition_count(rows: DataFrame) -> int:
    """Estimate a partition count for layouts that persist across sessions: buckets and state.

    The count scales with input size up to Spark's bucket limit, and may exceed the session's
    shuffle partition count.
    """
    spark = rows.sparkSession
    if (size_bytes := input_bytes(rows)) >= _UNKNOWN_BYTES:
        return get_shuffle_partitions(spark)
    max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    return min(
        max_buckets, max(clamp_partition_count(spark, 1), size_bytes // BYTES_PER_TASK)
    )


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work.

    Larger inputs already have enough splits and are not shuffled.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    if rows.isStreaming or input_bytes(rows) >= num_cores * BYTES_PER_TASK:
        return rows
    return rows.repartition(num_cores)
