"""Jobs over the given tables: the laws they keep and the writes they make."""


import pytest
from pyspark.sql import functions as F
from inkflow.plans import document_reports, export, hit_reports


def test_pending_archive_is_subset_of_window_and_not_stored(spark, tables):
    folder = tables("sf0.01")
    pending = export.pending_archive_job(spark, folder)
    window = hit_reports.signed_in_window(spark, folder).select("id").distinct()
    assert pending.join(window, "id", "left_anti").count() == 0
    stored = spark.read.parquet(f"{folder}/document_dim.parquet").select("id")
    assert pending.join(stored, "id", "left_semi").count() == 0
    assert pending.groupBy("id").count().where("count > 1").count() == 0


def test_take_while_is_subset_of_window(spark, tables):
    folder = tables("sf0.01")
    kept = hit_reports.take_while_in_window(spark, folder).select("id", "requested_owner")
    window = hit_reports.signed_in_window(spark, folder).select("id", "requested_owner")
    assert kept.join(window, ["id", "requested_owner"], "left_anti").count() == 0


def test_audit_sample_sizes(spark, tables):
    folder = tables("sf0.01")
    sample = document_reports.audit_sample(spark, folder, fraction=0.1, seed=5)
    again = document_reports.audit_sample(spark, folder, fraction=0.1, seed=5)
    assert sorted(r["id"] for r in sample.collect()) == sorted(r["id"] for r in again.collect())
    docs = spark.read.parquet(f"{folder}/document_dim.parquet")
    sizes = {r["owner_id"]: r["count"] for r in docs.groupBy("owner_id").count().collect()}
    taken = {r["owner_id"]: r["count"] for r in sample.groupBy("owner_id").count().collect()}
    for owner, n in sizes.items():
        want = min(n, max(1, int(0.1 * n + 0.5)))
        assert taken.get(owner, 0) == want


def test_approx_distinct_within_five_percent(spark, tables):
    folder = tables("sf0.01")
    est = {r["load_date"]: r for r in hit_reports.approx_distinct_owners(spark, folder).collect()}
    hits = spark.read.parquet(f"{folder}/search_hits.parquet")
    exact = hits.groupBy("load_date").agg(F.countDistinct("user_id").alias("o"), F.countDistinct("id").alias("d"))
    for r in exact.collect():
        assert abs(est[r["load_date"]]["owners"] - r["o"]) <= 0.05 * r["o"]
        assert abs(est[r["load_date"]]["documents"] - r["d"]) <= 0.05 * r["d"]


def test_latency_quantiles_near_exact_ranks(spark, tables):
    import math

    folder = tables("sf0.01")
    q = {r["user_id"]: r for r in hit_reports.signing_latency_quantiles(spark, folder).collect()}
    latest = hit_reports.latest_hits(hit_reports.Inputs(spark, folder))
    lat = (latest.where((F.col("status") == "signed") & F.col("user_id").isNotNull())
           .select("user_id", (F.col("updated") - F.col("created").cast("bigint")).alias("l"))
           .where("l >= 0").collect())
    per = {}
    for r in lat:
        per.setdefault(r["user_id"], []).append(r["l"])
    for owner, values in per.items():
        values.sort()
        n = len(values)
        for key, p in (("p50", 0.5), ("p90", 0.9)):
            ranks = [i + 1 for i, v in enumerate(values) if v == q[owner][key]]
            assert ranks and min(abs(k - math.ceil(p * n)) for k in ranks) <= 0.01 * n + 1
