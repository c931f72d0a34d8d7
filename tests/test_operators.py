"""Operators checked against brute-force versions on small, skewed inputs."""

import random

from pyspark.sql import functions as F

from inkflow.operators.merge import key_violations, new_rows, orphan_references, upsert
from inkflow.operators.ordering import rank_within, take_while


def _skewed_rows(n=400, seed=3):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        owner = "hot" if rng.random() < 0.4 else f"o{rng.randint(0, 12)}"
        updated = rng.choice([None, rng.randint(0, 50)])
        rows.append((owner, f"id{i:04d}", updated, rng.randint(1, 4), rng.randint(1, 30)))
    return rows


def test_rank_within_matches_sorting(spark):
    rows = _skewed_rows()
    df = spark.createDataFrame(rows, "owner string, id string, updated int, page int, pos int")
    got = {(r["owner"], r["id"]): r["position"] for r in rank_within(
        df, ["owner"], [F.col("updated").desc_nulls_last(), F.col("id").asc()], partitions=7).collect()}
    expected = {}
    for owner in {r[0] for r in rows}:
        mine = [r for r in rows if r[0] == owner]
        mine.sort(key=lambda r: (r[2] is None, -(r[2] or 0), r[1]))
        for pos, r in enumerate(mine, 1):
            expected[(owner, r[1])] = pos
    assert got == expected


def test_take_while_matches_a_scan(spark):
    rows = _skewed_rows(seed=11)
    df = spark.createDataFrame(rows, "owner string, id string, updated int, page int, pos int")
    keep = (F.col("updated") > 10) & (F.col("updated") < 45)
    got = sorted(tuple(r) for r in take_while(df, ["owner"], ["page", "pos", "id"], keep).collect())
    expected = []
    for owner in {r[0] for r in rows}:
        mine = sorted((r for r in rows if r[0] == owner), key=lambda r: (r[3], r[4], r[1]))
        for r in mine:
            if r[2] is None or not 10 < r[2] < 45:
                break
            expected.append(r)
    assert got == sorted(expected)


def test_window_cases(spark):
    # start 100, end 200, scan order = pos
    cases = [([199, 150, 101, 100], [199, 150, 101]), ([200, 150], []), ([190, 100, 150], [190])]
    for updates, expected in cases:
        df = spark.createDataFrame([("o", f"d{i}", u, 1, i) for i, u in enumerate(updates)],
                                   "owner string, id string, updated int, page int, pos int")
        keep = (F.col("updated") > 100) & (F.col("updated") < 200)
        got = [r["updated"] for r in take_while(df, ["owner"], ["page", "pos", "id"], keep).orderBy("pos").collect()]
        assert got == expected


def test_upsert_replaces_whole_rows_and_keeps_the_rest(spark):
    target = spark.createDataFrame([("a", "old"), ("z", "keep")], "id string, v string")
    staged = spark.createDataFrame([("a", None), ("b", "new")], "id string, v string")
    once = upsert(target, staged)
    twice = upsert(once, staged)
    expected = {("a", None), ("b", "new"), ("z", "keep")}
    assert {tuple(r) for r in once.collect()} == expected
    assert {tuple(r) for r in twice.collect()} == expected


def test_key_violations_and_orphans(spark):
    df = spark.createDataFrame([("a", "x"), ("a", "x"), ("b", "x"), ("b", "y"), (None, "z")], "id string, v string")
    assert {r["id"] for r in key_violations(df).collect()} == {"b", None}
    child = spark.createDataFrame([("d1", "u1"), ("d2", "u9"), ("d3", None)], "id string, owner_id string")
    parent = spark.createDataFrame([("u1",)], "id string")
    assert [r["id"] for r in orphan_references(child, parent, "owner_id").collect()] == ["d2"]


def test_new_rows_never_updates_existing(spark):
    target = spark.createDataFrame([("d1", 1)], "id string, updated int")
    batch = spark.createDataFrame([("d1", 5), ("d2", 2)], "id string, updated int")
    assert [tuple(r) for r in new_rows(batch, target).collect()] == [("d2", 2)]


def test_audit_sample_takes_the_right_number_from_every_owner(spark, tables):
    from collections import Counter

    from inkflow.plans import document_reports

    documents = spark.read.parquet(tables("sf0.1") + "/document_dim.parquet")
    sizes = {r["owner_id"]: r["count"] for r in documents.groupBy("owner_id").count().collect()}
    first, second = (document_reports.audit_sample(spark, tables("sf0.1")).collect() for _ in range(2))
    assert Counter(r["owner_id"] for r in first) == {k: min(n, max(1, int(0.01 * n + 0.5))) for k, n in sizes.items()}
    assert sorted(r["id"] for r in first) == sorted(r["id"] for r in second)


def test_a_pdf_may_end_in_any_amount_of_white_space(spark):
    from inkflow.operators.blobs import blob_status

    rows = [(n, b"%PDF-1.4 text %%EOF" + b"\n" * n) for n in (0, 1, *range(1018, 1026), 5000)]
    df = spark.createDataFrame(rows, "n int, content binary")
    got = {r["n"]: r["s"] for r in df.select("n", blob_status(F.lit(200), F.col("content")).alias("s")).collect()}
    assert set(got.values()) == {"ok"}, got


def test_text_with_a_final_newline_is_no_number_or_time(spark):
    from inkflow.functions.clock import epoch_to_utc, parse_wall_clock
    from inkflow.functions.numbers import digits_epoch, signed_integer

    df = spark.createDataFrame([("12\n", "02-20-2024 10:00:00\n", 10**18)], "n string, t string, far long")
    assert tuple(df.select(digits_epoch("n"), signed_integer("n"), parse_wall_clock("t"), epoch_to_utc("far")).first()) == (None,) * 4
