"""Key checks and the two load semantics: upsert (latest wins) and insert-only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class KeyViolation(RuntimeError):
    """Rows about to be written break a key or reference; nothing was written."""


def key_violations(df: DataFrame, key: str = "id") -> DataFrame:
    """Keys that are null or carry two different rows (identical repeats are one row).

    Columns: key, ``rows`` (distinct rows for the key).
    """
    distinct_rows = df.distinct()
    return (distinct_rows.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
            .where(F.col(key).isNull() | (F.col("rows") > 1)))


def orphan_references(child: DataFrame, parent: DataFrame, fk: str, pk: str = "id") -> DataFrame:
    """Child rows whose non-null ``fk`` equals no parent ``pk``; a null reference passes."""
    keys = parent.select(F.col(pk).alias(fk))
    return new_rows(child.where(F.col(fk).isNotNull()), keys, fk)


def require_no_rows(violations: DataFrame, what: str) -> None:
    """Raise :class:`KeyViolation` when ``violations`` is non-empty (reads at most one row)."""
    if violations.limit(1).count():
        raise KeyViolation(f"{what}: rows violate the key; nothing written")


def upsert(target: DataFrame, staged: DataFrame, key: str = "id") -> DataFrame:
    """Target rows whose key is not staged, plus every staged row as it stands.

    A matched key takes all staged values, nulls included; nothing is deleted.
    """
    kept = target.join(staged.select(key).distinct(), key, "left_anti")
    return kept.unionByName(staged.select(*target.columns))


def new_rows(batch: DataFrame, target: DataFrame, key: str = "id") -> DataFrame:
    """Batch rows whose key the target lacks; existing rows are never updated.

    The target grows without bound, so its keys are first reduced to those that the batch has.
    """
    present = target.select(key).join(batch.select(key).distinct(), key, "left_semi")
    return batch.join(present, key, "left_anti")


def replace_older(batch: DataFrame, target: DataFrame, version: str, key: str = "id") -> DataFrame:
    """Batch rows that a merge by version takes: the target lacks the key, or holds it with an older or no ``version``."""
    held = target.select(key, F.col(version).alias("held_version"), F.lit(True).alias("is_held"))
    held = held.join(batch.select(key).distinct(), key, "left_semi")
    newer = F.col("is_held").isNull() | F.col("held_version").isNull() | (F.col(version) > F.col("held_version"))
    return batch.join(held, key, "left").where(newer).drop("held_version", "is_held")


def load_blockers(fresh: DataFrame, known_owners: DataFrame) -> DataFrame:
    """Ids that block the load of their date, and why: (dataloader, id, reason, details).

    ``fresh`` holds distinct manifest rows that are not stored yet.  An id blocks
    its date when it is null, when its rows differ (details: the columns that do)
    or when it names an owner unknown by that date (details: those owners).
    ``known_owners`` holds (id, since), the first date each user exists.
    """
    columns = sorted(c for c in fresh.columns if c not in ("id", "dataloader"))
    filled = {c: F.count(c) for c in columns}
    differs = [F.when((F.min(c) != F.max(c)) | ((filled[c] > 0) & (filled[c] < F.count(F.lit(1)))), F.lit(c))
               for c in columns]
    different = (fresh.groupBy("dataloader", "id").agg(F.array_compact(F.array(*differs)).alias("details"))
                 .where(F.col("id").isNull() | (F.size("details") > 0))
                 .select("dataloader", "id", F.when(F.col("id").isNull(), F.lit("null id"))
                         .otherwise(F.lit("different rows")).alias("reason"), "details"))
    named = fresh.where(F.col("owner_id").isNotNull()).select("dataloader", "id", "owner_id")
    since = (known_owners.select(F.col("id").alias("owner_id"), "since")
             .join(named.select("owner_id").distinct(), "owner_id", "left_semi"))
    unknown = (named.join(since, "owner_id", "left")
               .where(F.col("since").isNull() | (F.col("since") > F.col("dataloader")))
               .groupBy("dataloader", "id").agg(F.sort_array(F.collect_set("owner_id")).alias("details"))
               .select("dataloader", "id", F.lit("unknown owner").alias("reason"), "details"))
    return different.unionByName(unknown)
