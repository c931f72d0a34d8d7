"""Safe names and object keys of every real name, against a plain Python version of the layout."""

import datetime as dt
from zoneinfo import ZoneInfo

import pytest

from inkflow.plans import document_reports, hit_reports

_LA = ZoneInfo("America/Los_Angeles")


def safe_names(spark, folder):
    """The safe form of every name; its rules are tested on written pairs in test_functions."""
    return {r["document_name"]: r["safe_name"] for r in hit_reports.sanitize_filenames(spark, folder).collect()}


def key(owner, updated, name, safe):
    if owner is None or updated is None or name is None:
        return None
    local = dt.datetime.fromtimestamp(updated, tz=_LA)
    return f"contracts/{owner}/{local.strftime('%m-%d-%YT%H-%M-%S')}/{safe[name]}.pdf"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_object_keys_match_python(spark, tables, scale):
    safe = safe_names(spark, tables(scale))
    rows = hit_reports.object_keys(spark, tables(scale)).collect()
    assert rows
    for r in rows:
        assert r["s3_id"] == key(r["owner"], r["updated"], r["document_name"], safe)


def test_pending_archive_keys_match_python(spark, tables):
    rows = {r["id"]: r for r in hit_reports.latest_hit_per_document(spark, tables("sf0.01")).collect()}
    from inkflow.plans import export

    safe = safe_names(spark, tables("sf0.01"))
    for r in export.pending_archive_job(spark, tables("sf0.01")).collect():
        assert r["s3_id"] == key(r["owner"], r["updated"], rows[r["id"]]["document_name"], safe)


def test_ambiguous_and_gap_readings(spark):
    df = spark.createDataFrame(
        [("a", dt.datetime(2023, 11, 5, 1, 15), dt.datetime(2024, 3, 10, 2, 30)),
         ("b", dt.datetime(2023, 11, 5, 0, 59, 59), dt.datetime(2023, 11, 5, 2, 0)),
         ("c", dt.datetime(2024, 3, 10, 1, 59, 59), None)],
        "id string, created timestamp_ntz, updated timestamp_ntz")
    kind = document_reports._shift_kind
    got = {(r["id"], c): r[c] for r in df.select("id", kind(df["created"]).alias("created"),
                                                   kind(df["updated"]).alias("updated")).collect()
           for c in ("created", "updated")}
    assert got == {("a", "created"): "repeated", ("a", "updated"): "gap", ("b", "created"): None,
                   ("b", "updated"): None, ("c", "created"): None, ("c", "updated"): None}


def _digits(text):
    if text is None:
        return None
    t = text.strip(" ")
    return int(t) if t.isdigit() and t.isascii() else None


def _wall(epoch):
    return dt.datetime.fromtimestamp(epoch, tz=_LA).strftime("%m-%d-%Y %H:%M:%S")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_project_manifest_rows_match_python(spark, tables, scale):
    from collections import Counter

    folder = tables(scale)
    got = Counter(tuple(r) for r in hit_reports.project_manifest_rows(spark, folder).collect())
    safe = safe_names(spark, folder)
    hits = spark.read.parquet(f"{folder}/search_hits.parquet")
    d = max(r["load_date"] for r in hits.select("load_date").distinct().collect())
    want = Counter()
    for r in {tuple(x) for x in hits.where(hits.load_date == d).collect()}:
        row = dict(zip(hits.columns, r))
        c, u = _digits(row["created"]), _digits(row["updated"])
        if c is None or u is None:
            continue
        want[(row["id"], row["user_id"], row["document_name"], _wall(c), _wall(u), row["original_filename"],
              key(row["owner"], u, row["document_name"], safe))] += 1
    assert got == want
