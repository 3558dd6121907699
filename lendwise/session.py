"""Session settings the jobs are designed around.

``configure`` only sets what the session was not explicitly given, so a
cluster's own configuration always wins.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED = {
    # re-plan at run time: coalesce small shuffle partitions, split skewed join partitions,
    # and turn joins into broadcasts when a side turns out small
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    # dates are parsed and formatted in UTC
    "spark.sql.session.timeZone": "UTC",
    # fitted tables are written as Parquet; read them back with their real size
    "spark.sql.autoBroadcastJoinThreshold": "32m",
}


def configure(spark: SparkSession, shuffle_partitions: int | None = None) -> SparkSession:
    """Apply the recommended settings that are unset; optionally size shuffles for the data.

    For very large inputs pass ``shuffle_partitions`` of about input bytes / 128 MB;
    adaptive execution then merges the partitions that turn out small.
    """
    explicit = spark.conf.getAll
    for key, value in RECOMMENDED.items():
        if key not in explicit:
            spark.conf.set(key, value)
    if shuffle_partitions:
        spark.conf.set("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return spark
