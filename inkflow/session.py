"""Session settings the jobs rely on, and the shared folder for intermediate state."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

PACIFIC = "America/Los_Angeles"
LOOKBACK_SECONDS = 7 * 24 * 3600


def pin_utc(spark: SparkSession) -> None:
    """Jobs format instants as UTC; wall-clock values are computed zone-free."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def bound_batches(spark: SparkSession, size: int = 4 << 20) -> None:
    """Hand texts to Python workers in batches of about ``size`` bytes, whatever the length of the texts.

    Spark's own bound is 64 MB, which each task holds several times over.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(size))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    The setting must name storage that every executor can reach.  Without it, a
    folder in the warehouse is used, which all executors share as well.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/inkflow-checkpoints"
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the checkpoint root for one job's state."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any storage that Spark can reach."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


def table_path(tables: str, name: str) -> str:
    """Location of a named input table under a folder of parquet tables."""
    return os.path.join(tables, f"{name}.parquet")


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` once as parquet under the checkpoint folder and read it back.

    Cuts the lineage like a reliable checkpoint but computes the plan a single
    time (a checkpoint of an unpersisted plan computes it twice), which matters
    when the plan has side effects such as storing blobs.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)
