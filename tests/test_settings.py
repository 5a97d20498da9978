"""Session settings sized from the input."""

from __future__ import annotations

from quotelake.plans.settings import MIB, scale_settings

TIB = 1024 * 1024 * MIB


def test_small_runs_keep_the_floor_of_shuffle_partitions():
    settings = scale_settings(500 * MIB)
    assert settings["spark.sql.shuffle.partitions"] == "200"
    assert settings["spark.sql.session.timeZone"] == "UTC"
    assert settings["spark.sql.adaptive.enabled"] == "true"


def test_partitions_grow_with_the_input():
    assert scale_settings(1 * TIB)["spark.sql.shuffle.partitions"] == "4096"
    assert scale_settings(100 * TIB)["spark.sql.shuffle.partitions"] == "409600"
    wide = scale_settings(1 * TIB, target_partition_bytes=1024 * MIB)
    assert wide["spark.sql.shuffle.partitions"] == "1024"
    assert wide["spark.sql.files.maxPartitionBytes"] == str(1024 * MIB)
