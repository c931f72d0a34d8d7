"""Reports over landed search hits and downloaded blobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inkflow.functions.clock import (
    day_key,
    epoch_to_wall_clock,
    key_text,
    local_midnight_epoch,
    midnight_epoch,
    wall_clock_text,
)
from inkflow.functions.names import object_key, sanitize_filename
from inkflow.functions.numbers import digits_epoch
from inkflow.operators.blobs import blob_status
from inkflow.operators.hits import (
    SIGNED,
    filter_signed,
    implied_status,
    in_window,
    latest_per_document,
    manifest_columns,
    semi_join_owners,
    typed_hits,
)
from inkflow.operators.merge import new_rows
from inkflow.operators.ordering import rank_within, take_while
from inkflow.plans.export import candidates_all_runs, exportable_owners
from inkflow.plans.inputs import Inputs
from inkflow.session import LOOKBACK_SECONDS, PACIFIC
from inkflow.sources.blobs import attach_blobs

HIT_COLUMNS = ["id", "user_id", "owner", "document_name", "original_filename", "created", "updated",
               "status", "requested_owner", "page", "pos", "fetched_at", "load_date"]


def read_search_hits(spark, tables: str) -> DataFrame:
    """Landed hits with typed epochs and the status the search implied; repeats kept."""
    return typed_hits(Inputs(spark, tables).search_hits).select(*HIT_COLUMNS)


def signed_in_window(spark, tables: str, run_date: str | None = None,
                     lookback: int = LOOKBACK_SECONDS) -> DataFrame:
    """One run's signed hits updated strictly inside the window before its Pacific midnight."""
    inputs = Inputs(spark, tables)
    d = inputs.hits_date(run_date)
    end = local_midnight_epoch(d)
    day = filter_signed(inputs.search_hits.where(F.col("load_date") == d))
    updated = digits_epoch("updated")
    return day.where(in_window(updated, end, lookback)).select(
        "id", "requested_owner", updated.alias("updated"))


def hits_of_exportable_owners(spark, tables: str, run_date: str | None = None) -> DataFrame:
    """One run's hit rows searched for an owner exportable in the latest extraction at or before it."""
    inputs = Inputs(spark, tables)
    d = inputs.hits_date(run_date)
    owners = exportable_owners(inputs.member_pages, inputs.allow_list, inputs.snapshot_for(d))
    day = inputs.search_hits.where(F.col("load_date") == d)
    return semi_join_owners(day, owners).select("id", "requested_owner", "page", "pos")


def newest_first(hits_of_run: DataFrame) -> DataFrame:
    """Per requested owner, distinct ids ranked by greatest updated (nulls last), then id."""
    per_doc = hits_of_run.groupBy("requested_owner", "id").agg(
        F.max(digits_epoch("updated")).alias("updated"))
    return rank_within(per_doc, ["requested_owner"],
                       [F.col("updated").desc_nulls_last(), F.col("id").asc()])


def order_newest_first(spark, tables: str, run_date: str | None = None) -> DataFrame:
    """Rank each owner's documents in one run, most recently updated first."""
    inputs = Inputs(spark, tables)
    d = inputs.hits_date(run_date)
    ranked = newest_first(inputs.search_hits.where(F.col("load_date") == d))
    return ranked.select("requested_owner", "id", "updated", "position")


def paginate_hits(spark, tables: str, run_date: str | None = None, per_page: int = 30) -> DataFrame:
    """Cut each owner's newest-first documents into 1-based pages of ``per_page``."""
    ranked = order_newest_first(spark, tables, run_date)
    p = F.col("position") - 1
    return ranked.select(
        "requested_owner", "id",
        (F.floor(p / per_page) + 1).cast("int").alias("page"),
        (p % per_page + 1).cast("int").alias("slot"))


def take_while_in_window(spark, tables: str, run_date: str | None = None,
                         lookback: int = LOOKBACK_SECONDS) -> DataFrame:
    """Per owner, signed hits in landing order up to the first one outside the window."""
    inputs = Inputs(spark, tables)
    d = inputs.hits_date(run_date)
    end = local_midnight_epoch(d)
    day = filter_signed(inputs.search_hits.where(F.col("load_date") == d)).distinct()
    typed = day.withColumn("updated", digits_epoch("updated"))
    kept = take_while(typed, ["requested_owner"], ["page", "pos", "id"],
                      in_window(F.col("updated"), end, lookback))
    return kept.select("requested_owner", "id", "page", "pos", "updated")


def latest_hits(inputs: Inputs) -> DataFrame:
    """One current row per document, status implied."""
    latest = latest_per_document(inputs.search_hits)
    return latest.withColumn("status", implied_status("status"))


def latest_hit_per_document(spark, tables: str) -> DataFrame:
    """Reduce repeated landings to one current row per document."""
    return latest_hits(Inputs(spark, tables)).select(
        "id", "user_id", "owner", "document_name", "updated", "status", "load_date", "fetched_at")


def _signed_latest(inputs: Inputs) -> DataFrame:
    return latest_hits(inputs).where(F.col("status") == SIGNED)


def daily_signed_volume(spark, tables: str) -> DataFrame:
    """Signed documents and distinct owners per Pacific calendar day of signing."""
    docs = _signed_latest(Inputs(spark, tables)).where(F.col("updated").isNotNull())
    day = epoch_to_wall_clock("updated").cast("date")
    return (docs.groupBy(day.alias("day"))
            .agg(F.count("id").alias("documents"), F.countDistinct("user_id").alias("owners")))


def owner_document_counts(inputs: Inputs) -> DataFrame:
    docs = _signed_latest(inputs).where(F.col("user_id").isNotNull())
    return docs.groupBy("user_id").agg(F.count("id").alias("n"))


def top_owners(spark, tables: str, k: int = 10) -> DataFrame:
    """The k owners with the most signed documents, ranked by count then user_id."""
    counts = owner_document_counts(Inputs(spark, tables))
    top = counts.orderBy(F.col("n").desc(), F.col("user_id").asc()).limit(k)
    # The ranking window sees at most k rows.
    rank = F.row_number().over(Window.orderBy(F.col("n").desc(), F.col("user_id").asc()))
    return top.select("user_id", "n", rank.cast("int").alias("rank"))


def approx_distinct_owners(spark, tables: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct owners and documents per run date."""
    hits = Inputs(spark, tables).search_hits
    return hits.groupBy("load_date").agg(
        F.approx_count_distinct("user_id", rsd).cast("double").alias("owners"),
        F.approx_count_distinct("id", rsd).cast("double").alias("documents"))


def signing_latency_quantiles(spark, tables: str, accuracy: int = 10000) -> DataFrame:
    """Per owner, approximate median and 90th percentile of seconds from creating to signing."""
    docs = _signed_latest(Inputs(spark, tables)).where(F.col("user_id").isNotNull())
    created = digits_epoch("created")
    lat = docs.select("user_id", (F.col("updated") - created).alias("latency")).where(
        F.col("latency") >= 0)
    q = F.percentile_approx("latency", [0.5, 0.9], accuracy)
    return (lat.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("user_id", "n", F.col("q")[0].cast("bigint").alias("p50"),
                    F.col("q")[1].cast("bigint").alias("p90")))


def hit_quarantine(spark, tables: str) -> DataFrame:
    """Landed hits with unusable times or owner: one row per (row, reason)."""
    hits = Inputs(spark, tables).search_hits
    reasons = F.array(
        F.when(digits_epoch("updated").isNull(), F.lit("bad updated")),
        F.when(digits_epoch("created").isNull(), F.lit("bad created")),
        F.when(F.col("owner").isNull() | F.col("user_id").isNull(), F.lit("no owner")),
    )
    return (hits.select("load_date", "id", "page", "pos", F.explode(reasons).alias("reason"))
            .where(F.col("reason").isNotNull()))


def late_arrivals(spark, tables: str, lookback: int = LOOKBACK_SECONDS) -> DataFrame:
    """Document versions first seen only after leaving the window of the run that saw them."""
    hits = Inputs(spark, tables).search_hits
    versions = (hits.select("id", digits_epoch("updated").alias("updated"), "load_date")
                .where(F.col("updated").isNotNull())
                .groupBy("id", "updated").agg(F.min("load_date").alias("first_seen")))
    end = midnight_epoch(F.col("first_seen"))
    return (versions.where(F.col("updated") <= end - lookback)
            .select("id", "updated", "first_seen",
                    F.floor((end - F.col("updated")) / 86400).cast("bigint").alias("days_late")))


def resent_documents(spark, tables: str) -> DataFrame:
    """Owners with one document name signed as several distinct documents."""
    hits = filter_signed(Inputs(spark, tables).search_hits).where(
        F.col("user_id").isNotNull() & F.col("document_name").isNotNull())
    per_doc = hits.groupBy("user_id", "document_name", "id").agg(
        F.min(digits_epoch("updated")).alias("lo"), F.max(digits_epoch("updated")).alias("hi"))
    return (per_doc.groupBy("user_id", "document_name")
            .agg(F.count("id").alias("n"), F.min("lo").alias("first_updated"),
                 F.max("hi").alias("last_updated"))
            .where(F.col("n") >= 2))


def local_wall_clock(spark, tables: str) -> DataFrame:
    """Distinct epochs of the hits as Pacific wall clock and its text forms."""
    hits = Inputs(spark, tables).search_hits
    epochs = (hits.select(F.explode(F.array(digits_epoch("created"), digits_epoch("updated")))
                          .alias("epoch"))
              .where(F.col("epoch").isNotNull()).distinct())
    local = epoch_to_wall_clock("epoch")
    return epochs.select("epoch", local.alias("local"), wall_clock_text(local).alias("manifest_text"),
                         key_text(local).alias("key_text"), day_key(local).alias("day_key"))


def object_keys(spark, tables: str) -> DataFrame:
    """The archive key of every distinct searched document version."""
    hits = Inputs(spark, tables).search_hits
    versions = (hits.select("id", "owner", digits_epoch("updated").alias("updated"), "document_name")
                .where(F.col("updated").isNotNull()).distinct())
    return versions.withColumn("s3_id", object_key("owner", "updated", "document_name"))


def project_manifest_rows(spark, tables: str, run_date: str | None = None) -> DataFrame:
    """One run's distinct hit rows with readable epochs as manifest rows."""
    inputs = Inputs(spark, tables)
    d = inputs.hits_date(run_date)
    rows = (inputs.search_hits.where(F.col("load_date") == d).distinct()
            .withColumn("created", digits_epoch("created"))
            .withColumn("updated", digits_epoch("updated"))
            .where(F.col("created").isNotNull() & F.col("updated").isNotNull()))
    return rows.select(*manifest_columns(PACIFIC))


def sanitize_filenames(spark, tables: str) -> DataFrame:
    """The safe file name of every distinct document name in hits and manifests."""
    inputs = Inputs(spark, tables)
    names = (inputs.search_hits.select("document_name")
             .unionByName(inputs.manifests.select("document_name"))
             .where(F.col("document_name").isNotNull()).distinct())
    return names.withColumn("safe_name", sanitize_filename("document_name"))


def fetch_document_blobs(spark, tables: str) -> DataFrame:
    """Each searched document's downloaded bytes (length, md5) or why there are none."""
    inputs = Inputs(spark, tables)
    ids = inputs.search_hits.select("id").distinct()
    return attach_blobs(ids, inputs.blobs).select("id", "bytes", "md5", "error")


def blob_integrity(spark, tables: str) -> DataFrame:
    """Every downloaded blob classified as a usable PDF or not."""
    blobs = Inputs(spark, tables).blobs
    return blobs.select(
        "doc_id", F.coalesce(F.octet_length("content"), F.lit(0)).cast("bigint").alias("bytes"),
        blob_status(F.col("http_status"), F.col("content")).alias("status"))


def archive_bytes_by_owner(spark, tables: str) -> DataFrame:
    """Per owner: signed documents, how many have a usable PDF, their bytes, how many lack a blob."""
    inputs = Inputs(spark, tables)
    docs = _signed_latest(inputs).where(F.col("user_id").isNotNull()).select("id", "user_id")
    blobs = inputs.blobs.select(
        F.col("doc_id").alias("id"),
        (blob_status(F.col("http_status"), F.col("content")) == "ok").alias("usable"),
        F.coalesce(F.octet_length("content"), F.lit(0)).alias("size"),
        F.lit(True).alias("present"))
    j = docs.join(blobs, "id", "left")
    return j.groupBy("user_id").agg(
        F.count("id").alias("documents"),
        F.count(F.when(F.col("usable"), 1)).alias("usable"),
        F.coalesce(F.sum(F.when(F.col("usable"), F.col("size"))), F.lit(0)).cast("bigint").alias("bytes"),
        F.count(F.when(F.col("present").isNull(), 1)).alias("missing"))


def export_selection_all_runs(spark, tables: str) -> DataFrame:
    """Every run's export selection before blobs: (load_date, id, owner, updated, s3_id)."""
    c = candidates_all_runs(Inputs(spark, tables))
    return c.select("load_date", "id", "owner", "updated",
                    object_key("owner", "updated", "document_name").alias("s3_id"))


def object_key_collisions(spark, tables: str) -> DataFrame:
    """Keys two different documents of one run would overwrite in each other.

    One aggregation per (run, key); the key's inputs, not the key, decide
    whether it exists, so the file-name UDF runs once per row.
    """
    c = candidates_all_runs(Inputs(spark, tables)).where(
        F.col("owner").isNotNull() & F.col("document_name").isNotNull())
    keyed = c.select("load_date", "id", object_key("owner", "updated", "document_name").alias("s3_id"))
    per_key = keyed.groupBy("load_date", "s3_id").agg(F.sort_array(F.collect_set("id")).alias("ids"))
    return (per_key.where(F.size("ids") >= 2)
            .select("load_date", "s3_id", "ids", F.size("ids").cast("bigint").alias("n")))


def missed_documents(spark, tables: str, lookback: int = LOOKBACK_SECONDS) -> DataFrame:
    """Signed documents of exportable owners the runs saw but never selected and never stored.

    A seen id is selected when one of its rows lay inside its own run's window,
    so one aggregation over the seen rows decides it.
    """
    from inkflow.plans.export import hits_of_exportable_owners_all_runs

    inputs = Inputs(spark, tables)
    seen = filter_signed(hits_of_exportable_owners_all_runs(inputs)).withColumn(
        "_u", digits_epoch("updated"))
    selected = in_window(F.col("_u"), midnight_epoch(F.col("load_date")), lookback)
    per_id = seen.groupBy("id").agg(
        F.min("requested_owner").alias("requested_owner"), F.max("_u").alias("updated"),
        F.max(F.coalesce(selected, F.lit(False))).alias("_selected"))
    return new_rows(per_id.where(~F.col("_selected")).drop("_selected"), inputs.document_dim)
