"""Bring the document table level with everything the searches have landed.

Daily runs export the documents signed in the last days, and loads never touch a
stored document.  A document that surfaced late is therefore missing, and one that
changed after its load is stale.  A resync looks at all runs at once, stores the
bytes of each document that is new or newer, and commits the table in one step.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkflow.functions.clock import epoch_to_wall_clock
from inkflow.functions.names import object_key
from inkflow.functions.numbers import digits_epoch
from inkflow.operators.hits import filter_signed, latest_per_document
from inkflow.operators.merge import orphan_references, replace_older
from inkflow.plans.export import archive_documents, hits_of_exportable_owners_all_runs
from inkflow.plans.inputs import Inputs
from inkflow.plans.loads import default_now
from inkflow.plans.users import staged_snapshots
from inkflow.schemas import DOCUMENT_COLUMNS
from inkflow.session import materialize, scratch_path
from inkflow.sources.tables import VersionedTable


def latest_versions(inputs: Inputs) -> DataFrame:
    """Every exportable owner's signed documents as rows of the document table (without ``added``), each in its latest version."""
    signed = filter_signed(hits_of_exportable_owners_all_runs(inputs)).where(digits_epoch("updated").isNotNull())
    return latest_per_document(signed).select(
        "id", F.col("user_id").alias("owner_id"), "document_name",
        epoch_to_wall_clock(digits_epoch("created")).alias("created"), epoch_to_wall_clock("updated").alias("updated"),
        "original_filename", object_key("owner", "updated", "document_name").alias("s3_id"))


def known_users(inputs: Inputs) -> DataFrame:
    """Ids of all users that the user table or any retained snapshot holds."""
    return inputs.user_dim.select("id").unionByName(staged_snapshots(inputs).select("id")).distinct()


def refusals(versions: DataFrame, users: DataFrame) -> DataFrame:
    """(id, s3_id, reason) of the versions that cannot be stored: no key, a key that another one has, or an unknown owner."""
    shared = versions.groupBy("s3_id").agg(F.count(F.lit(1)).alias("claims")).where("s3_id is not null and claims > 1")
    rows = versions.select("id", "s3_id", "owner_id")
    reasons = [
        (rows.where(F.col("s3_id").isNull()), "null key"),
        (rows.join(shared, "s3_id", "left_semi"), "shared key"),
        (orphan_references(rows, users, "owner_id"), "unknown owner")]
    every = None
    for found, reason in reasons:
        found = found.select("id", "s3_id", F.lit(reason).alias("reason"))
        every = found if every is None else every.unionByName(found)
    return every.groupBy("id", "s3_id").agg(F.min("reason").alias("reason"))


def resync_documents(spark, tables: str, now: datetime | None = None, folder: str | None = None) -> DataFrame:
    """Add the documents that every run's window missed, replace those that changed after loading; the whole table.

    The table lies under ``folder`` and starts as the given document table.  Documents
    that should have been added or replaced but could not are listed in ``left_out``
    there, with the reason: a missing or shared archive key, an unknown owner, or a
    download that is missing or unusable.  A second run finds nothing to change.
    """
    inputs = Inputs(spark, tables)
    root = folder or scratch_path(spark, "resync")
    table = VersionedTable(f"{root}/document")
    if not table.versions(spark):
        table.commit(inputs.document_dim.select(*DOCUMENT_COLUMNS))
    documents = table.read(spark)
    versions = materialize(latest_versions(inputs), "latest-versions")
    changed = materialize(replace_older(versions, documents, "updated"), "changed-documents")
    refused = refusals(versions, known_users(inputs)).join(changed.select("id"), "id", "left_semi")
    refused = materialize(refused, "refused-documents")
    outcome = archive_documents(changed.join(refused.select("id"), "id", "left_anti"), inputs.blobs, f"{root}/store")
    failed = outcome.where(F.col("error").isNotNull()).select("id", "s3_id", F.col("error").alias("reason"))
    refused.unionByName(failed).write.mode("overwrite").parquet(f"{root}/left_out")

    stored = outcome.where(F.col("error").isNull()).select("id")
    if stored.limit(1).count():
        added = F.lit(now or default_now(inputs.hits_date(None))).cast("timestamp")
        rows = changed.join(stored, "id", "left_semi").withColumn("added", added).select(*DOCUMENT_COLUMNS)
        kept = documents.join(stored, "id", "left_anti")
        table.commit(kept.unionByName(rows))
    return table.read(spark)
