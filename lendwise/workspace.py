"""Shared working folders for fitted tables, stage outputs and stream checkpoints.

Every job gets its own folder under the cluster's checkpoint directory
(``spark.checkpoint.dir``), which must be shared storage on a cluster. A
session without one gets a temporary folder in local mode and an error on a
cluster, where each executor would write to its own disk.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint directory; set to a fresh local folder if unset in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise ValueError("set spark.checkpoint.dir to a folder on storage that all executors share")
        configured = tempfile.mkdtemp(prefix="lendwise-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


class Workspace:
    """A run-private folder: ``<root>/lendwise-<name>-<uuid>``.

    ``materialize`` writes a DataFrame as Parquet and reads it back, which cuts
    lineage (so a lost executor recomputes from files, not from the source) and
    gives the planner the real size of fitted tables, so small ones are
    broadcast by Spark's own size check and large ones are shuffled.
    """

    def __init__(self, spark: SparkSession, root: str | None = None, name: str = "run"):
        self.spark = spark
        base = root or checkpoint_root(spark)
        self.root = f"{base.rstrip('/')}/lendwise-{name}-{uuid.uuid4().hex[:12]}"

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def materialize(self, df: DataFrame, name: str) -> DataFrame:
        target = self.path("fitted", name)
        df.write.mode("overwrite").parquet(target)
        return self.spark.read.parquet(target)


def locate(spark: SparkSession, uri: str):
    """File system and path of ``uri``; a plain path is looked up on the default file system, as writers do."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(uri)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def path_exists(spark: SparkSession, uri: str) -> bool:
    store, path = locate(spark, uri)
    return store.exists(path)


def mark(spark: SparkSession, uri: str) -> None:
    """Write an empty file that says that what belongs to it is complete."""
    store, path = locate(spark, uri)
    store.create(path, True).close()
