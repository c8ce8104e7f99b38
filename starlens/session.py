"""Runtime settings that suit these jobs on large clusters.

All of them are SQL settings that can be changed on a running session. Adaptive execution
sizes shuffle partitions from the data actually produced, turns joins into broadcasts when a
side turns out small, and splits skewed partitions of sort-merge joins, which is what the
per-sale lookups rely on when one product or customer holds a large share of the sales.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Target size of one shuffle partition after adaptive coalescing, and of one file split.
PARTITION_BYTES = 128 * 1024 * 1024


def large_scale_settings(shuffle_partitions: int) -> dict[str, str]:
    """Settings for a cluster; ``shuffle_partitions`` is the upper bound before coalescing
    (about total shuffle bytes / 128 MB, e.g. tens of thousands for tens of terabytes)."""
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(PARTITION_BYTES),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(2 * PARTITION_BYTES),
        "spark.sql.files.maxPartitionBytes": str(PARTITION_BYTES),
        "spark.sql.shuffle.partitions": str(int(shuffle_partitions)),
    }


def apply_settings(spark: SparkSession, settings: dict[str, str]) -> None:
    for key, value in settings.items():
        spark.conf.set(key, value)
