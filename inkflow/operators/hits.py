"""Search hits: typed reads, the export window, one row per document, manifest rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inkflow.functions.clock import epoch_to_wall_clock, wall_clock_text
from inkflow.functions.names import object_key
from inkflow.functions.numbers import digits_epoch
from inkflow.session import LOOKBACK_SECONDS, PACIFIC

SIGNED = "signed"


def implied_status(c: Column | str = "status") -> Column:
    """The search asked for signed documents, so a missing status reads as signed."""
    return F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit(SIGNED))


def typed_hits(hits: DataFrame) -> DataFrame:
    """Hits with digits-only epochs as bigint (else null) and the implied status."""
    return (hits.withColumn("created", digits_epoch("created"))
            .withColumn("updated", digits_epoch("updated"))
            .withColumn("status", implied_status("status")))


def filter_signed(hits: DataFrame, status: str = SIGNED) -> DataFrame:
    """Rows whose status (missing read as signed) equals ``status`` exactly."""
    return hits.where(implied_status() == status)


def in_window(updated: Column, end: Column | int, lookback: int = LOOKBACK_SECONDS) -> Column:
    """``end - lookback < updated < end``; both bounds strict, null is outside."""
    end_c = end if isinstance(end, Column) else F.lit(end)
    return (updated > end_c - F.lit(lookback)) & (updated < end_c)


def filter_time_window(hits: DataFrame, end: Column | int, column: str = "updated",
                       lookback: int = LOOKBACK_SECONDS) -> DataFrame:
    """Keep rows whose digits-only epoch ``column`` lies strictly inside the window."""
    return hits.where(in_window(digits_epoch(column), end, lookback))


def semi_join_owners(hits: DataFrame, owners: DataFrame, column: str = "requested_owner") -> DataFrame:
    """Hits searched for one of ``owners.email``; an owner listed twice repeats nothing."""
    return hits.join(owners.select(F.col("email").alias(column)).distinct(), column, "left_semi")


TIEBREAK_COLUMNS = ["user_id", "owner", "document_name", "original_filename", "created", "status",
                    "requested_owner"]


def latest_order(updated: Column) -> Column:
    # min_by key: greatest updated first (unparseable lowest), then latest fetch,
    # then smallest load_date, page, pos; the remaining columns, non-null values
    # first, break ties between rows that differ only there.
    tiebreak = []
    for c in TIEBREAK_COLUMNS:
        tiebreak += [F.col(c).isNull(), F.col(c)]
    return F.struct(
        F.coalesce(-updated, F.lit(2**63 - 1).cast("bigint")).alias("u"),
        (-F.unix_micros(F.col("fetched_at"))).alias("f"),
        F.col("load_date"), F.col("page"), F.col("pos"), *tiebreak,
    )


def latest_per_document(hits: DataFrame, key: str = "id") -> DataFrame:
    """One current row per document among repeated landings.

    An aggregation rather than a window: each task keeps one candidate per id
    before the shuffle, so repeated landings collapse map-side.
    """
    updated = digits_epoch("updated")
    cols = [c for c in hits.columns if c != key]
    row = F.struct(*[F.col(c) for c in cols], updated.alias("_updated"))
    picked = hits.groupBy(key).agg(F.min_by(row, latest_order(updated)).alias("r"))
    out = picked.select(key, *[F.col("r")[c].alias(c) for c in cols], F.col("r._updated").alias("_updated"))
    return out.withColumn("updated", F.col("_updated")).drop("_updated")


def manifest_columns(tz: str = PACIFIC) -> list[Column]:
    """Hit (with bigint epochs) to manifest columns: wall-clock text and the archive key."""
    return [
        F.col("id"),
        F.col("user_id").alias("owner_id"),
        F.col("document_name"),
        wall_clock_text(epoch_to_wall_clock(F.col("created"), tz)).alias("created"),
        wall_clock_text(epoch_to_wall_clock(F.col("updated"), tz)).alias("updated"),
        F.col("original_filename"),
        object_key(F.col("owner"), F.col("updated"), F.col("document_name"), tz).alias("s3_id"),
    ]
