"""Session settings for running the jobs on a cluster, sized to the input volume.

Apply them when building the session (``SparkSession.builder.config(map=...)``);
the library itself never changes a session it is given.
"""

from __future__ import annotations

import math

TARGET_PARTITION_BYTES = 256 * 1024 * 1024


def cluster_settings(input_bytes: int, executor_cores_total: int) -> dict[str, str]:
    """Settings for a job reading about ``input_bytes`` on ``executor_cores_total`` cores.

    * shuffle partitions: input / 256 MiB, at least twice the cores, so each
      reducer holds a partition that fits in memory without spilling much;
    * file splits of 256 MiB for the scans;
    * AQE with partition coalescing and skew-join splitting, so a hot symbol's
      partition is split at runtime and small dimensions are broadcast only
      after their size is measured;
    * the RocksDB state store, as streaming state (the latest delivery per bar)
      grows with the bar history;
    * the session time zone pinned to UTC (the jobs do not depend on it, but
      logs and ad-hoc queries then agree).
    """
    partitions = max(2 * executor_cores_total, math.ceil(input_bytes / TARGET_PARTITION_BYTES))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(TARGET_PARTITION_BYTES),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(TARGET_PARTITION_BYTES),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
    }
