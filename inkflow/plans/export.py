"""Contract export: which documents of exportable owners to archive, and the manifest.

For a run date ``d`` the window ends at the Pacific midnight starting ``d`` and
reaches back seven days (strict on both sides).  Owners are the flagged members
of the latest extraction at or before ``d``.  Selection happens on metadata
first; bytes are attached last, so only selected documents touch the blob store.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inkflow.functions.clock import local_midnight_epoch, midnight_epoch
from inkflow.functions.names import object_key
from inkflow.functions.numbers import digits_epoch
from inkflow.operators.hits import (
    filter_signed,
    in_window,
    latest_per_document,
    manifest_columns,
    semi_join_owners,
)
from inkflow.operators.members import exportable_emails, flag_exportable
from inkflow.operators.merge import KeyViolation, new_rows
from inkflow.plans.inputs import Inputs
from inkflow.schemas import MANIFEST_COLUMNS
from inkflow.session import LOOKBACK_SECONDS, PACIFIC, materialize
from inkflow.sources.blobs import attach_blobs, blob_error, selected_blobs, store_blobs
from inkflow.sources.manifest import replace_dates
from inkflow.sources.pages import member_records


def exportable_owners(pages: DataFrame, allow_list: DataFrame, snapshot_date: str | None) -> DataFrame:
    """Distinct emails flagged for export in one extraction, exactly as recorded."""
    recs = member_records(pages.where(F.col("load_date") == F.lit(snapshot_date)))
    flagged = flag_exportable(recs.select("email").distinct(), allow_list)
    return exportable_emails(flagged)


def export_candidates(hits: DataFrame, owners: DataFrame, run_date: str,
                      lookback: int = LOOKBACK_SECONDS, tz: str = PACIFIC) -> DataFrame:
    """The run's signed hits of exportable owners inside the window, one row per id.

    An id seen several times takes its row with the greatest ``updated``;
    ``updated`` is returned as bigint epoch seconds.
    """
    end = local_midnight_epoch(run_date, tz)
    day = hits.where(F.col("load_date") == run_date)
    picked = filter_signed(semi_join_owners(day, owners)).where(
        in_window(digits_epoch("updated"), end, lookback))
    return latest_per_document(picked)


def snapshot_of(run_date: Column, snapshot_dates: list[str]) -> Column:
    """The latest extraction date at or before ``run_date``, as a column expression.

    ``snapshot_dates`` are the distinct extraction dates (one per calendar day at most).
    """
    known = F.array(*[F.lit(d) for d in snapshot_dates]).cast("array<string>")
    return F.array_max(F.filter(known, lambda snap: snap <= run_date))


def snapshot_dates(inputs: Inputs) -> list[str]:
    """Distinct extraction dates; bounded by the calendar, not by the data volume."""
    rows = inputs.member_pages.select("load_date").distinct().collect()
    return sorted(r["load_date"] for r in rows)


def exportable_by_snapshot(inputs: Inputs) -> DataFrame:
    """(snapshot, email): emails flagged for export in each extraction."""
    recs = (member_records(inputs.member_pages)
            .select(F.col("load_date").alias("snapshot"), "email").distinct())
    flagged = flag_exportable(recs, inputs.allow_list)
    return flagged.where(F.col("toexport") & F.col("email").isNotNull()).select("snapshot", "email")


def hits_of_exportable_owners_all_runs(inputs: Inputs, dates: list[str] | None = None,
                                       hits: DataFrame | None = None) -> DataFrame:
    """Every run's hits (or those of ``dates``) whose requested owner was exportable for that run.

    ``hits`` are taken instead of the input table's where given.
    """
    hits = inputs.search_hits if hits is None else hits
    hits = hits if dates is None else hits.where(F.col("load_date").isin(dates))
    snap = snapshot_of(F.col("load_date"), snapshot_dates(inputs))
    owners = exportable_by_snapshot(inputs).withColumnRenamed("email", "requested_owner")
    return (hits.withColumn("snapshot", snap)
            .join(owners, ["snapshot", "requested_owner"], "left_semi").drop("snapshot"))


def candidates_all_runs(inputs: Inputs, lookback: int = LOOKBACK_SECONDS, tz: str = PACIFIC,
                        dates: list[str] | None = None, hits: DataFrame | None = None) -> DataFrame:
    """:func:`export_candidates` for every run date (or those of ``dates``) at once, keyed by (load_date, id).

    Each run's window ends at its own Pacific midnight.
    """
    picked = (filter_signed(hits_of_exportable_owners_all_runs(inputs, dates, hits))
              .where(in_window(digits_epoch("updated"), midnight_epoch(F.col("load_date"), tz),
                               lookback)))
    keyed = picked.withColumn("_run_id", F.concat_ws("|", "load_date", "id"))
    return latest_per_document(keyed, key="_run_id").drop("_run_id")


def pending_archive(candidates: DataFrame, documents: DataFrame, tz: str = PACIFIC) -> DataFrame:
    """Candidates not yet in the document table, with the object key each belongs under."""
    fresh = new_rows(candidates, documents)
    return fresh.select(
        "id", "owner", "updated",
        object_key(F.col("owner"), F.col("updated"), F.col("document_name"), tz).alias("s3_id"))


def export_selection(inputs: Inputs, run_date: str, lookback: int = LOOKBACK_SECONDS) -> DataFrame:
    owners = exportable_owners(inputs.member_pages, inputs.allow_list, inputs.snapshot_for(run_date))
    return export_candidates(inputs.search_hits, owners, run_date, lookback)


def has_key(owner: str = "owner", updated: str = "updated", name: str = "document_name"):
    """Whether a document gets an object key; tested on the key's inputs so filters on it
    never re-evaluate the key (and its Python file-name step)."""
    return F.col(owner).isNotNull() & F.col(updated).isNotNull() & F.col(name).isNotNull()


def manifest_rows(candidates: DataFrame, run_date: str, tz: str = PACIFIC) -> DataFrame:
    """Candidates (bigint ``updated``) as manifest rows of ``run_date``, with ``keyed``."""
    typed = candidates.withColumn("created", digits_epoch("created"))
    return typed.select(*manifest_columns(tz), F.lit(run_date).alias("dataloader"),
                        has_key().alias("keyed"))


def archivable(rows: DataFrame, blobs: DataFrame) -> DataFrame:
    """Manifest rows with a usable download and a key, with the bytes attached."""
    with_bytes = attach_blobs(rows, blobs)
    return with_bytes.where(F.col("error").isNull() & F.col("keyed")).drop("keyed")


def shared_keys(rows: DataFrame) -> DataFrame:
    """Per run date, non-null object keys that two or more distinct documents would overwrite."""
    return (rows.where(F.col("s3_id").isNotNull()).groupBy("dataloader", "s3_id")
            .agg(F.sort_array(F.collect_set("id")).alias("ids"))
            .where(F.size("ids") > 1))


def archive_documents(docs: DataFrame, blobs: DataFrame, store_root: str) -> DataFrame:
    """Store each document's download under its key; one outcome per distinct (id, s3_id).

    Content is read only from the files that hold a selected download, in a
    single pass that both judges and stores it.  One file of downloads may hold
    very many small documents, so they are dealt to all cores before they are stored.
    """
    cores = docs.sparkSession.sparkContext.defaultParallelism
    docs = materialize(docs.select("id", "s3_id").distinct(), "archive-documents")
    error = blob_error(F.col("http_status"), F.col("content"), F.lit(True))
    outcome = docs.sparkSession.createDataFrame([], "id string, s3_id string, stored_bytes bigint, error string")
    for found in selected_blobs(docs.where(F.col("s3_id").isNotNull()), blobs):
        judged = found.select("id", "s3_id", F.when(error.isNull(), F.col("content")).alias("content"), error.alias("error"))
        outcome = outcome.unionByName(store_blobs(judged.repartition(cores, "s3_id"), store_root))
    rest = docs.join(outcome.select("id", "s3_id"), ["id", "s3_id"], "left_anti").select(
        "id", "s3_id", F.lit(None).cast("bigint").alias("stored_bytes"),
        F.when(F.col("s3_id").isNull(), F.lit("null key")).otherwise(F.lit("missing")).alias("error"))
    return outcome.unionByName(rest)


def archive_and_list(rows: DataFrame, dates: list[str], blobs: DataFrame, root: str) -> DataFrame:
    """Archive the selections of some run dates and write their outcomes and manifests.

    ``rows`` are materialised manifest rows.  Runs overlap, so a document chosen
    on several dates is stored once; where two documents own one key on different
    dates, the later date's bytes stay, as after one run a day.  Failed documents
    are left out of the manifest (the next overlapping run retries them).
    """
    last = rows.groupBy("s3_id").agg(F.max_by("id", F.struct("dataloader", "id")).alias("id"))
    replaced = rows.select("id", "s3_id").distinct().join(last, ["id", "s3_id"], "left_anti")
    overwritten = replaced.where(F.col("s3_id").isNotNull())
    passes = [overwritten] if overwritten.limit(1).count() else []
    keyless = rows.where(F.col("s3_id").isNull()).select("id", "s3_id")
    passes.append(last.where(F.col("s3_id").isNotNull()).select("id", "s3_id").unionByName(keyless))
    outcome = None
    for docs in passes:
        done = archive_documents(docs, blobs, f"{root}/store")
        outcome = done if outcome is None else outcome.unionByName(done)
    same = rows["id"].eqNullSafe(outcome["id"]) & rows["s3_id"].eqNullSafe(outcome["s3_id"])
    judged = materialize(rows.join(outcome, same).select(rows["*"], "stored_bytes", "error"), "export-outcome")
    listed = judged.where(F.col("error").isNull()).select(*MANIFEST_COLUMNS, "dataloader")
    replace_dates(judged.select("id", "s3_id", "stored_bytes", "error", "dataloader"), f"{root}/outcomes", dates, "parquet")
    replace_dates(listed, f"{root}/manifests", dates)
    return listed


def contract_export(inputs: Inputs, run_date: str, root: str) -> DataFrame:
    """Select, archive and write one run's manifest under ``root``; returns the manifest rows.

    Refuses to store anything when two selected documents share a key, and
    replaces only ``manifests/dataloader=<d>``.
    """
    selected = manifest_rows(export_selection(inputs, run_date), run_date).drop("keyed")
    rows = materialize(selected, "export-selection")
    if shared_keys(rows).limit(1).count():
        raise KeyViolation(f"run {run_date}: two documents share one object key; nothing stored")
    return archive_and_list(rows, [run_date], inputs.blobs, root)


def export_runs(inputs: Inputs, dates: list[str], root: str) -> tuple[DataFrame, set[str]]:
    """The exports of several run dates at once: their manifest rows, and the dates that were refused.

    A date is refused, and stores nothing, when two of its documents share a key.
    """
    chosen = candidates_all_runs(inputs, dates=dates).withColumn("created", digits_epoch("created"))
    rows = materialize(chosen.select(*manifest_columns(), F.col("load_date").alias("dataloader")),
                       "export-selection")
    refused = {r["dataloader"] for r in shared_keys(rows).select("dataloader").distinct().collect()}
    accepted = [d for d in dates if d not in refused]
    return archive_and_list(rows.where(F.col("dataloader").isin(accepted)), accepted, inputs.blobs, root), refused


# Jobs over a folder of input tables.

def pending_archive_job(spark, tables: str, run_date: str | None = None) -> DataFrame:
    """Signed documents of exportable owners in the run's window not yet stored, with their keys."""
    inputs = Inputs(spark, tables)
    d = inputs.hits_date(run_date)
    return pending_archive(export_selection(inputs, d), inputs.document_dim)
