"""Session settings sized for the data a run reads.

Partitions should fit comfortably in executor memory: scan splits and
shuffle partitions are sized from the bytes a run reads, and adaptive
execution then merges small shuffle partitions and splits skewed ones.
Every day boundary of the lake is a UTC day, so the session time zone is
UTC.
"""

from __future__ import annotations

import math

from pyspark.sql import SparkSession

MIB = 1024 * 1024
TARGET_PARTITION_BYTES = 256 * MIB
MIN_SHUFFLE_PARTITIONS = 200


def scale_settings(input_bytes: int, target_partition_bytes: int = TARGET_PARTITION_BYTES) -> dict[str, str]:
    """SQL settings for a run that reads about ``input_bytes`` of Parquet.

    The shuffle partition count is the input size over the target partition
    size, 200 at least; it is an upper bound that adaptive
    execution coalesces down to the target once it sees how much each
    shuffle really holds (dedup and day totals are combined map-side, so
    their shuffles carry far less than the input).
    """
    wanted = math.ceil(max(input_bytes, 0) / target_partition_bytes)
    partitions = max(wanted, MIN_SHUFFLE_PARTITIONS)
    return {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.parquet.filterPushdown": "true",
        "spark.sql.sources.partitionOverwriteMode": "static",
    }


def apply_scale_settings(spark: SparkSession, input_bytes: int, **kwargs) -> dict[str, str]:
    """Set :func:`scale_settings` on a running session and return them."""
    settings = scale_settings(input_bytes, **kwargs)
    for key, value in settings.items():
        spark.conf.set(key, value)
    return settings
