"""Database tables over JDBC: parallel reads split by key, truncating overwrite, append."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def key_range_predicates(column: str, parts: int) -> list[str]:
    """WHERE clauses that split a text key into ``parts`` disjoint ranges covering every value.

    Cut points are four hex digits, which spreads 40-character hex ids evenly; any
    other text still falls into exactly one range, and nulls go to the first.
    """
    if not 1 <= parts <= 1 << 16:
        raise ValueError(f"parts must be from 1 to {1 << 16}, not {parts}")
    cuts = [f"{(i << 16) // parts:04x}" for i in range(1, parts)]
    if not cuts:
        return ["1 = 1"]
    preds = [f"{column} < '{cuts[0]}' OR {column} IS NULL"]
    preds += [f"{column} >= '{lo}' AND {column} < '{hi}'" for lo, hi in zip(cuts, cuts[1:])]
    preds.append(f"{column} >= '{cuts[-1]}'")
    return preds


def scan_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None,
              key: str | None = None, parts: int = 4) -> DataFrame:
    """Read a whole table; with ``key``, one task per key range reads in parallel."""
    props = dict(properties or {})
    if key:
        return spark.read.jdbc(url, table, predicates=key_range_predicates(key, parts),
                               properties=props)
    return spark.read.jdbc(url, table, properties=props)


def jdbc_overwrite(df: DataFrame, url: str, table: str, properties: dict | None = None,
                   column_types: str | None = None) -> None:
    """Replace the table's rows, truncating so the table and its key are kept."""
    writer = df.write.option("truncate", "true")
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    writer.jdbc(url, table, mode="overwrite", properties=dict(properties or {}))


def jdbc_append(df: DataFrame, url: str, table: str, properties: dict | None = None) -> None:
    """Append rows, matching columns by name."""
    df.write.jdbc(url, table, mode="append", properties=dict(properties or {}))
