"""The blob store audit against a plain Python version, and table creation on a half-filled store."""

import hashlib
import uuid

from inkflow.plans.archive_reports import blob_store_audit
from inkflow.plans.hit_reports import object_keys
from inkflow.plans.inputs import Inputs
from inkflow.sources.catalogue import create_tables, describe_tables


def test_audit_matches_a_plain_version(spark, tables):
    folder = tables("odd")
    inputs = Inputs(spark, folder)
    claimed = {}
    for source in (inputs.document_dim, inputs.manifests, object_keys(spark, folder)):
        for r in source.select("s3_id", "id").collect():
            if r["s3_id"] is not None and r["id"] is not None:
                claimed.setdefault(r["s3_id"], set()).add(r["id"])
    digests = {b["doc_id"]: hashlib.md5(b["content"]).hexdigest() for b in inputs.blobs.collect()
               if b["content"] and b["http_status"] in (None, 200)}
    want = set()
    for o in inputs.table("archive_objects").collect():
        ids = claimed.get(o["s3_id"], set())
        stored = o["md5"] and o["md5"].lower()
        for i in ids or {None}:
            others = sorted(k for k, v in digests.items() if v == stored and k != i)
            status = ("unclaimed" if i is None else "no digest" if o["md5"] is None
                      else "no blob" if i not in digests else "match" if digests[i] == stored
                      else "overwritten" if others else "changed")
            want.add((o["s3_id"], i, len(ids), status, others[0] if status == "overwritten" else None))
    got = [tuple(r) for r in blob_store_audit(spark, folder).collect()]
    assert len(got) == len(set(got)) and set(got) == want


def test_existing_tables_keep_their_rows(spark, scratch):
    database = "store_" + uuid.uuid4().hex[:8]
    spark.sql(f"CREATE DATABASE {database} LOCATION '{scratch}'")
    create_tables(spark, database, scratch, ["document"])
    spark.sql(f"INSERT INTO {database}.document (id, owner_id) VALUES ('d1', 'u1')")
    create_tables(spark, database, scratch)
    create_tables(spark, database, scratch)
    rows = describe_tables(spark, database).collect()
    assert {(r["table_name"], r["rows"]) for r in rows} == {("user", 0), ("temp_user", 0), ("document", 1)}
    assert [r["column_name"] for r in rows if r["refers_to"] == "user.id"] == ["owner_id"]
    assert sum(r["primary_key"] for r in rows) == 3
