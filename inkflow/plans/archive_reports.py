"""Reports that compare the archive's objects with the documents that should be in it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkflow.plans.hit_reports import object_keys
from inkflow.plans.inputs import Inputs
from inkflow.sources.blobs import blob_error


def archive_reconciliation(spark, tables: str) -> DataFrame:
    """Stored documents whose object is missing or empty, and objects that no document points to.

    An object stored after the latest load may still await its own and is not reported.
    """
    inputs = Inputs(spark, tables)
    documents = inputs.document_dim.select("id", "s3_id")
    objects = inputs.table("archive_objects").select("s3_id", "size", "stored_at")
    held = documents.join(objects.withColumn("held", F.lit(True)), "s3_id", "left")
    kind = F.when(F.col("held").isNull(), F.lit("missing")).when(F.col("size") == 0, F.lit("empty"))
    findings = held.select(kind.alias("kind"), "id", "s3_id", "size").where(F.col("kind").isNotNull())
    last_load = inputs.document_dim.agg(F.max("added")).scalar()
    unreferenced = (objects.where(F.col("stored_at") <= last_load).join(documents, "s3_id", "left_anti")
                    .select(F.lit("unreferenced").alias("kind"), F.lit(None).cast("string").alias("id"),
                            "s3_id", "size"))
    return findings.unionByName(unreferenced)


def blob_store_audit(spark, tables: str) -> DataFrame:
    """Per archived object and document that claims its key: do the stored bytes match the download?

    A document claims a key through the document table, a manifest or its search
    hits.  Where the bytes are another document's, ``holder`` names it.
    """
    inputs = Inputs(spark, tables)
    claims = (inputs.document_dim.select("s3_id", "id")
              .unionByName(inputs.manifests.select("s3_id", "id"))
              .unionByName(object_keys(spark, tables).select("s3_id", "id"))
              .where(F.col("s3_id").isNotNull() & F.col("id").isNotNull()).distinct())
    objects = inputs.table("archive_objects").select("s3_id", F.lower("md5").alias("stored"))
    counted = objects.join(claims.groupBy("s3_id").agg(F.count(F.lit(1)).alias("claims")), "s3_id", "left")
    usable = (inputs.blobs.where(blob_error(F.col("http_status"), F.col("content"), F.lit(True)).isNull())
              .select(F.col("doc_id").alias("id"), F.md5("content").alias("digest")))
    holders = usable.groupBy(F.col("digest").alias("stored")).agg(F.min("id").alias("other"))
    judged = (counted.join(claims, "s3_id", "left").join(usable, "id", "left").join(holders, "stored", "left"))
    status = (F.when(F.col("id").isNull(), F.lit("unclaimed"))
              .when(F.col("stored").isNull(), F.lit("no digest"))
              .when(F.col("digest").isNull(), F.lit("no blob"))
              .when(F.col("stored") == F.col("digest"), F.lit("match"))
              .when(F.col("other").isNotNull(), F.lit("overwritten"))
              .otherwise(F.lit("changed")))
    return (judged.withColumn("status", status)
            .select("s3_id", "id", F.coalesce("claims", F.lit(0)).cast("bigint").alias("claims"), "status",
                    F.when(F.col("status") == "overwritten", F.col("other")).alias("holder")))
