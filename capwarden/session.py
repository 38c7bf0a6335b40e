"""Session settings for running the warehouse on a cluster.

The jobs never depend on these settings for their results; they size the
shuffle and turn on the adaptive features the plans rely on for speed.
"""

from __future__ import annotations

TARGET_PARTITION_BYTES = 128 * 1024 * 1024


def cluster_conf(total_cores: int, input_bytes: int, checkpoint_dir: str | None = None) -> dict:
    """Spark settings for ``total_cores`` executor cores reading about ``input_bytes`` of extracts.

    Shuffle partitions are sized so each holds about 128 MB of the input (at
    least two per core), adaptive execution coalesces small ones and splits
    skewed ones at run time, and zone-less timestamps stay zone-less.
    """
    partitions = max(2 * total_cores, -(-input_bytes // TARGET_PARTITION_BYTES))
    conf = {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(TARGET_PARTITION_BYTES),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(TARGET_PARTITION_BYTES),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(2 * TARGET_PARTITION_BYTES),
        "spark.sql.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.parquet.filterPushdown": "true",
        "spark.ui.enabled": "false",
    }
    if checkpoint_dir:
        conf["spark.checkpoint.dir"] = checkpoint_dir
    return conf
