"""Session settings the library relies on, and its shared work folder."""

from __future__ import annotations

import re
import tempfile

from pyspark.sql import SparkSession

# Settings that the analyses assume: UTC timestamps, adaptive execution with skew
# splitting, and no web UI for batch runs.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def local_session(app: str = "enrolscope", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session with the recommended settings, for trials and tests."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    It is the session's ``spark.checkpoint.dir``.  Only when a local session names none is
    a fresh local folder created and set; on a cluster, where no local folder is shared,
    that is an error.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not configured:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="enrolscope-")
        spark.conf.set("spark.checkpoint.dir", configured)
        spark.sparkContext.setCheckpointDir(configured)
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique path under the work folder for one run's output."""
    import uuid

    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


class TableSpool:
    """Writes loop state as Parquet tables under one new folder of the work folder.

    Iterative algorithms write each round's state and read it back, which cuts the
    plan completely: unlike a checkpoint, the re-read table carries no trace of the
    plan that produced it, so planning time stays flat over hundreds of rounds, and a
    lost executor never recomputes an earlier round.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = scratch_path(spark, name)
        self._n = 0

    def save(self, df, label: str = "t", partition_by: str | None = None):
        path = f"{self.root}/{self._n:05d}-{label}"
        self._n += 1
        df.write.mode("overwrite").parquet(path, partitionBy=partition_by)
        return self.spark.read.parquet(path)
