"""Laws of the jobs that write: snapshots, archives, exports, JDBC staging."""

import hashlib
import os
from inkflow.plans import export
from inkflow.plans.inputs import Inputs


def _rows(df, cols):
    rows = [tuple(r) for r in df.select(*cols).collect()]
    return sorted(rows, key=lambda r: tuple((v is None, str(v)) for v in r))


def test_documents_of_one_file_are_stored_by_all_cores(spark, scratch, monkeypatch):
    """The downloads are made up for the test."""
    tasks, store = [], export.store_blobs
    monkeypatch.setattr(export, "store_blobs", lambda docs, root: tasks.append(docs.rdd.getNumPartitions()) or store(docs, root))
    rows = [(f"d{k}", 200, b"content %d" % k) for k in range(40)]
    spark.createDataFrame(rows, "doc_id string, http_status int, content binary").coalesce(1).write.parquet(f"{scratch}/one-file")
    docs = spark.createDataFrame([(r[0], f"key/{r[0]}") for r in rows], "id string, s3_id string")
    outcome = export.archive_documents(docs, spark.read.parquet(f"{scratch}/one-file"), f"file://{scratch}/one-store").collect()
    assert {(r["id"], r["stored_bytes"], r["error"]) for r in outcome} == {(i, len(content), None) for i, _, content in rows}
    assert tasks == [spark.sparkContext.defaultParallelism]
