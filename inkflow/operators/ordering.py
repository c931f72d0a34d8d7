"""Order-dependent operators that stay balanced when one group holds much of the data.

Window functions partitioned by a group put the whole group into one task.  A
shared mailbox can own a large share of all documents, so ranking here uses a
range partitioning over (group, order): a hot group is spread over many
partitions, each partition is numbered locally, and per-(group, partition)
counts turn local numbers into positions.  The numbered rows are stored once, as
a second run of the range partitioning may cut elsewhere.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inkflow.session import materialize


def rank_within(df: DataFrame, group: list[str], order: list[Column], name: str = "position",
                partitions: int | None = None) -> DataFrame:
    """Add a 1-based, gap-free ``name`` per ``group`` following ``order``.

    ``order`` must make rows unique within a group (end it with a key) so the
    numbering is deterministic and survives task retries.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_keys = [F.col(g) for g in group] + list(order)
    ranged = materialize(df.repartitionByRange(n, *sort_keys).sortWithinPartitions(*sort_keys)
                         .withColumn("_mid", F.monotonically_increasing_id())
                         .withColumn("_pid", F.spark_partition_id()), "ranked")
    blocks = ranged.groupBy(*group, "_pid").agg(
        F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    joined = ranged.join(blocks.select(*group, "_pid", "_first", "_offset"), [*group, "_pid"])
    pos = (F.col("_offset") + F.col("_mid") - F.col("_first") + 1).cast("int")
    return joined.withColumn(name, pos).drop("_mid", "_pid", "_first", "_offset")


def take_while(df: DataFrame, group: list[str], order: list[str], keep: Column) -> DataFrame:
    """Per group, rows in ``order`` up to (not including) the first row where ``keep`` fails.

    The first failing position per group is an aggregate (combined map-side),
    then rows are kept by comparing their order key with it; no group is sorted
    in one task.
    """
    key = F.struct(*[F.col(c) for c in order])
    marked = df.withColumn("_key", key).withColumn("_ok", F.coalesce(keep, F.lit(False)))
    first_miss = (marked.where(~F.col("_ok")).groupBy(*group)
                  .agg(F.min("_key").alias("_stop")))
    joined = marked.join(first_miss, group, "left")
    return (joined.where(F.col("_stop").isNull() | (F.col("_key") < F.col("_stop")))
            .drop("_key", "_ok", "_stop"))
