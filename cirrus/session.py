"""Session settings and working folders shared by the jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"
SHUFFLE_SETTING = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
PART_BYTES = 16 << 20


def read_in_small_parts(spark: SparkSession) -> SparkSession:
    """Let a task read 16 MB of stored files instead of Spark's 128 MB, unless the session has its own setting.

    A stored observation takes about 20 bytes but some 200 in memory, and the aggregates that look for
    the latest version of a day or for repeated rows hold all rows that a task reads. With 128 MB that
    is more than a gigabyte for each task.
    """
    if spark.conf.get(SPLIT_SETTING) == "134217728b":
        spark.conf.set(SPLIT_SETTING, f"{PART_BYTES}b")
    return spark


def shuffle_in_small_parts(spark: SparkSession, stored_bytes: int) -> None:
    """Let shuffles start with at least one partition for every 16 MB of a stored table.

    A task also holds the rows that a shuffle brings it. With a fixed number of partitions they
    would grow with the table. Adaptive execution joins small partitions again. The number is only raised.
    """
    least = int(spark.conf.get("spark.sql.shuffle.partitions"))
    wanted = max(least, -(-stored_bytes // PART_BYTES))
    if wanted > int(spark.conf.get(SHUFFLE_SETTING, None) or least):
        spark.conf.set(SHUFFLE_SETTING, str(wanted))


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session clock to UTC: every stored instant and derived date is UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep tables between steps write below it, so their output
    survives the loss of an executor. The setting is read, never invented here.
    """
    sc = spark.sparkContext
    root = (sc.getConf().get("spark.checkpoint.dir", None)
            or spark.conf.get("spark.checkpoint.dir", None)
            or sc.getCheckpointDir())
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs that keep state need a shared folder")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def work_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder below the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/cirrus-work/{name}-{uuid.uuid4().hex[:12]}"
