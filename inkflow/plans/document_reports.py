"""Reports over the manifests, the document table and the user table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkflow.functions.clock import epoch_to_wall_clock, parse_wall_clock, wall_clock_text, wall_clock_to_epoch
from inkflow.functions.numbers import digits_epoch
from inkflow.operators.merge import load_blockers, new_rows, orphan_references
from inkflow.operators.ordering import rank_within
from inkflow.plans.inputs import Inputs
from inkflow.plans.loads import fresh_rows, owners_always_known
from inkflow.schemas import MANIFEST_COLUMNS
from inkflow.session import PACIFIC


def manifest_for_date(spark, tables: str, load_date: str | None = None) -> DataFrame:
    """One load date's manifest rows, repeats kept, without the date column."""
    inputs = Inputs(spark, tables)
    d = inputs.manifest_date(load_date)
    return inputs.manifests.where(F.col("dataloader") == d).select(*MANIFEST_COLUMNS)


def parse_manifest_times(spark, tables: str) -> DataFrame:
    """Manifest wall-clock text as zone-free timestamps, null when the text does not fit."""
    m = Inputs(spark, tables).manifests
    return m.select("id", "dataloader", parse_wall_clock("created").alias("created_ts"),
                    parse_wall_clock("updated").alias("updated_ts"))


def new_documents(spark, tables: str, load_date: str | None = None) -> DataFrame:
    """One manifest date's ids the document table does not hold yet."""
    inputs = Inputs(spark, tables)
    d = inputs.manifest_date(load_date)
    ids = inputs.manifests.where(F.col("dataloader") == d).select("id").distinct()
    return new_rows(ids, inputs.document_dim)


def orphan_documents(spark, tables: str) -> DataFrame:
    """Manifest rows whose non-null owner is not a known user."""
    inputs = Inputs(spark, tables)
    rows = inputs.manifests.select("dataloader", "id", "owner_id").distinct()
    return orphan_references(rows, inputs.user_dim, "owner_id").select("dataloader", "id", "owner_id")


def duplicate_keys(spark, tables: str) -> DataFrame:
    """Per load date, ids that are null or on more than one row, with how many rows differ."""
    m = Inputs(spark, tables).manifests
    # Grouping by every column counts each distinct row once, nulls equal.
    per_row = m.groupBy(*m.columns).agg(F.count(F.lit(1)).alias("c"))
    per_id = per_row.groupBy("dataloader", "id").agg(
        F.sum("c").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
    return per_id.where(F.col("id").isNull() | (F.col("rows") > 1)).select(
        "dataloader", "id", F.col("rows").cast("bigint"), F.col("distinct_rows").cast("bigint"))


def manifest_quarantine(spark, tables: str) -> DataFrame:
    """Manifest rows a load would store with unreadable times or no usable key, per reason."""
    m = Inputs(spark, tables).manifests
    key = F.col("s3_id")
    bad_key = ~key.startswith("contracts/") | F.array_contains(F.split(key, "/"), "..")
    reasons = F.array(
        F.when(parse_wall_clock("created").isNull(), F.lit("bad created")),
        F.when(parse_wall_clock("updated").isNull(), F.lit("bad updated")),
        F.when(key.isNull(), F.lit("no key")),
        F.when(key.isNotNull() & bad_key, F.lit("bad key")),
    )
    return (m.select("dataloader", "id", F.explode(reasons).alias("reason"))
            .where(F.col("reason").isNotNull()))


def manifest_repeat_counts(spark, tables: str) -> DataFrame:
    """How often each document was re-exported across overlapping manifest dates."""
    m = Inputs(spark, tables).manifests
    return m.groupBy("id").agg(
        F.countDistinct("dataloader").alias("dates"), F.min("dataloader").alias("first_date"),
        F.max("dataloader").alias("last_date"), F.countDistinct("updated").alias("versions"),
        F.count(F.lit(1)).alias("rows"))


def reconcile_loads(manifests: DataFrame, documents: DataFrame, users: DataFrame) -> DataFrame:
    """Per manifest date: rows, ids, stored and new ids, key and owner violations, loadable."""
    stored = documents.select("id").distinct().withColumn("_stored", F.lit(True))
    per_row = manifests.groupBy(*manifests.columns).agg(F.count(F.lit(1)).alias("c"))
    per_id = per_row.groupBy("dataloader", "id").agg(
        F.sum("c").alias("c"), F.count(F.lit(1)).alias("variants"))
    orphans = (orphan_references(manifests.select("dataloader", "id", "owner_id"), users, "owner_id")
               .select("dataloader", "id").distinct().withColumn("_orphan", F.lit(True)))
    j = per_id.join(stored, "id", "left").join(orphans, ["dataloader", "id"], "left")
    has_id = F.col("id").isNotNull()
    out = j.groupBy("dataloader").agg(
        F.sum("c").cast("bigint").alias("rows"),
        F.count(F.when(has_id, 1)).alias("ids"),
        F.count(F.when(has_id & F.col("_stored").isNotNull(), 1)).alias("stored"),
        F.count(F.when(has_id & F.col("_stored").isNull(), 1)).alias("new_ids"),
        F.count(F.when(has_id & (F.col("variants") > 1), 1)).alias("key_violations"),
        F.count(F.when(has_id & F.col("_orphan").isNotNull(), 1)).alias("owner_violations"))
    return out.withColumn("loadable", (F.col("key_violations") == 0) & (F.col("owner_violations") == 0))


def document_load_reconciliation(spark, tables: str) -> DataFrame:
    """What a load of each manifest date would do, and whether anything blocks it."""
    inputs = Inputs(spark, tables)
    return reconcile_loads(inputs.manifests, inputs.document_dim, inputs.user_dim)


def owner_activity_summary(spark, tables: str) -> DataFrame:
    """Per user: stored documents owned and when the first and last were signed."""
    inputs = Inputs(spark, tables)
    per_owner = inputs.document_dim.where(F.col("owner_id").isNotNull()).groupBy("owner_id").agg(
        F.count(F.lit(1)).alias("documents"), F.min("updated").alias("first_updated"),
        F.max("updated").alias("last_updated"))
    users = inputs.user_dim.select("id", "status", "subscription_type")
    j = users.join(per_owner, users["id"] == per_owner["owner_id"], "left")
    return j.select("id", "status", "subscription_type",
                    F.coalesce("documents", F.lit(0)).cast("bigint").alias("documents"),
                    "first_updated", "last_updated")


def monthly_volume_by_subscription(spark, tables: str) -> DataFrame:
    """Stored documents per signing month and the owner's subscription type."""
    inputs = Inputs(spark, tables)
    docs = inputs.document_dim.where(F.col("updated").isNotNull())
    month = F.format_string("%04d-%02d", F.year("updated"), F.month("updated"))
    # Pre-aggregate per (month, owner) so the join sees one row per pair.
    per_owner = docs.groupBy(month.alias("month"), "owner_id").agg(F.count(F.lit(1)).alias("c"))
    users = inputs.user_dim.select(F.col("id").alias("owner_id"), "subscription_type")
    j = per_owner.join(users, "owner_id", "left")
    return j.groupBy("month", "subscription_type").agg(
        F.sum("c").cast("bigint").alias("documents"), F.countDistinct("owner_id").alias("owners"))


def documents_of_blocked_owners(spark, tables: str) -> DataFrame:
    """Stored documents whose owner is banned or inactive."""
    inputs = Inputs(spark, tables)
    blocked = inputs.user_dim.where((F.col("banned") == "True") | (F.col("status") == "inactive")).select(
        F.col("id").alias("owner_id"), "status", "banned")
    return inputs.document_dim.join(blocked, "owner_id").select("id", "owner_id", "status", "banned", "updated")


def audit_sample(spark, tables: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible stratified sample: per owner, round(fraction * n) rows (at least one).

    Rows are ordered by a seeded hash of the id within each owner, so the same
    seed and input give the same sample and every row is equally likely.
    """
    docs = Inputs(spark, tables).document_dim
    stratum = F.coalesce(F.col("owner_id"), F.lit("\u0000null"))
    keyed = docs.withColumn("_stratum", stratum).withColumn("_r", F.xxhash64(F.lit(seed), "id"))
    sizes = keyed.groupBy("_stratum").agg(F.count(F.lit(1)).alias("_n"))
    take = F.least(F.col("_n"), F.greatest(F.lit(1), F.round(F.col("_n") * fraction)))
    ranked = rank_within(keyed, ["_stratum"], [F.col("_r"), F.col("id")], name="_rank")
    return (ranked.join(sizes, "_stratum").where(F.col("_rank") <= take)
            .select("id", "owner_id", "document_name", "updated", "s3_id"))


def _shift_kind(reading):
    epoch = wall_clock_to_epoch(reading)
    hour_later = epoch_to_wall_clock(epoch + 3600)
    return (F.when(reading.isNull(), F.lit(None))
            .when(epoch.isNull(), F.lit("gap"))
            .when(hour_later == reading, F.lit("repeated")))


def ambiguous_wall_clock_documents(spark, tables: str) -> DataFrame:
    """Stored document times Pacific wall clock shows twice (autumn) or never (spring)."""
    docs = Inputs(spark, tables).document_dim
    cells = F.array(F.struct(F.lit("created").alias("column"), F.col("created").alias("value")),
                    F.struct(F.lit("updated").alias("column"), F.col("updated").alias("value")))
    ex = docs.select("id", F.explode(cells).alias("c")).select("id", "c.column", "c.value")
    return ex.withColumn("kind", _shift_kind(F.col("value"))).where(F.col("kind").isNotNull())


def wall_clock_round_trip(spark, tables: str) -> DataFrame:
    """Manifest time text parses back to the stored reading; the instant it names, if any."""
    docs = Inputs(spark, tables).document_dim
    u = docs.select("updated").where(F.col("updated").isNotNull()).distinct()
    text = wall_clock_text("updated")
    return u.select("updated", text.alias("text"), parse_wall_clock(text).alias("parsed"),
                    wall_clock_to_epoch("updated").alias("instant_seconds"),
                    (parse_wall_clock(text) == F.col("updated")).alias("same"))


def superseded_documents(spark, tables: str) -> DataFrame:
    """Stored documents that later changed while their row keeps the first version."""
    inputs = Inputs(spark, tables)
    from_manifests = inputs.manifests.select("id", parse_wall_clock("updated").alias("v"))
    from_hits = inputs.search_hits.select("id", epoch_to_wall_clock(digits_epoch("updated"), PACIFIC).alias("v"))
    versions = from_manifests.unionByName(from_hits).where(F.col("v").isNotNull()).distinct()
    stored = inputs.document_dim.select("id", F.col("updated").alias("stored_updated"))
    later = versions.join(stored, "id").where(F.col("v") > F.col("stored_updated"))
    return later.groupBy("id", "stored_updated").agg(
        F.max("v").alias("latest_updated"), F.count(F.lit(1)).alias("versions"))


def stored_orphan_documents(spark, tables: str) -> DataFrame:
    """Stored documents whose non-null owner is in no user row: the target's foreign key, audited."""
    inputs = Inputs(spark, tables)
    return orphan_references(inputs.document_dim, inputs.user_dim, "owner_id").select("id", "owner_id", "updated")


def load_violations(spark, tables: str) -> DataFrame:
    """Per manifest date, each id that blocks its load and why, judged against the tables as they stand."""
    inputs = Inputs(spark, tables)
    return load_blockers(fresh_rows(inputs.manifests, inputs.document_dim), owners_always_known(inputs.user_dim))
