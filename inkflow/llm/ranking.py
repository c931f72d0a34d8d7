"""Ranks within groups of any size, without gathering a group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inkflow.session import materialize

#: Rows that are equal in group and order are ranked in this many parts.
PARTS = 1024


def spread_ranks(rows: DataFrame, group: str, order: str, key: str) -> DataFrame:
    """``rows`` with ``rank``, gapless from 0 in each group, by ``order`` and then by a hash of ``key``.

    Counts per (group, order, part) are summed instead of the rows themselves, so one task holds at most
    the distinct ``order`` values of a group, the parts of one such value, or the rows of one part.
    ``group`` and ``order`` must not be null.
    """
    rows = rows.withColumn("part", F.pmod(F.xxhash64(key), F.lit(PARTS)).cast("int"))
    parts = rows.groupBy(group, order, "part").agg(F.count("*").alias("rows"))
    values = parts.groupBy(group, order).agg(F.sum("rows").alias("rows"))
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    values = values.select(group, order, F.coalesce(
        F.sum("rows").over(before.partitionBy(group).orderBy(order)), F.lit(0)).alias("before_value"))
    parts = parts.select(group, order, "part", F.coalesce(
        F.sum("rows").over(before.partitionBy(group, order).orderBy("part")), F.lit(0)).alias("before_part"))
    starts = parts.join(values, [group, order]).select(
        group, order, "part", (F.col("before_value") + F.col("before_part")).alias("start"))
    place = F.row_number().over(Window.partitionBy(group, order, "part").orderBy(key)) - 1
    return (rows.withColumn("place", place).join(starts, [group, order, "part"])
            .withColumn("rank", F.col("start") + F.col("place")).drop("part", "place", "start"))


def sorted_ranks(rows: DataFrame, group: str, *order: str | Column) -> DataFrame:
    """``rows`` with ``rank`` (gapless from 0 in each group, by ``order``), ``group_size`` and ``group_rank``.

    For orders in which nearly all rows differ. The rows are sorted over all partitions by group and order
    and stored once; a rank is the row's place in its partition and the group's rows in earlier ones, so a
    group of any size is spread over many tasks. ``group_rank`` numbers the groups in ascending order from
    0. ``group`` must not be null.
    """
    stored = materialize(
        rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
        .withColumn("stored_at", F.monotonically_increasing_id()), "sorted")
    stored = stored.withColumn("stored_part", F.shiftright("stored_at", 33))
    parts = stored.groupBy("stored_part", group).agg(F.count("*").alias("rows"), F.min("stored_at").alias("first_at"))
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(group)
    parts = parts.select(
        "stored_part", group, "first_at", F.sum("rows").over(whole).alias("group_size"),
        F.coalesce(F.sum("rows").over(before.partitionBy(group).orderBy("stored_part")), F.lit(0)).alias("rows_before"),
        F.min("stored_part").over(whole).alias("begins_in"))
    # Groups are numbered by the partition in which they begin, then within it.
    groups = parts.where("stored_part = begins_in")
    begun = groups.groupBy("begins_in").agg(F.count("*").alias("begun")).select(
        "begins_in", F.coalesce(F.sum("begun").over(before.orderBy("begins_in")), F.lit(0)).alias("groups_before"))
    numbers = groups.join(begun, "begins_in").select(
        group, (F.col("groups_before") + F.row_number().over(Window.partitionBy("begins_in").orderBy(group)) - 1).alias("group_rank"))
    parts = parts.join(numbers, group).drop("begins_in")
    return (stored.join(parts, ["stored_part", group])
            .withColumn("rank", F.col("rows_before") + F.col("stored_at") - F.col("first_at"))
            .drop("stored_part", "stored_at", "first_at", "rows_before"))
