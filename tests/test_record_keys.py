"""Keys of member records against a plain walk through the JSON."""

import json
from collections import defaultdict

import pytest

from inkflow.schemas import KNOWN_MEMBER_KEYS
from inkflow.sources.pages import member_record_keys

KINDS = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null", int: "number", float: "number"}


def walked(pages):
    found = defaultdict(lambda: [0, set()])

    def walk(date, prefix, record):
        for key, value in record.items():
            entry = found[date, prefix + key]
            entry[0] += 1
            entry[1].add(KINDS[type(value)])
            if isinstance(value, dict):
                walk(date, f"{prefix}{key}.", value)

    for date, body in pages:
        try:
            page = json.loads(body)
        except ValueError:
            continue
        data = page.get("data") if isinstance(page, dict) else None
        for record in data if isinstance(data, list) else []:
            if isinstance(record, dict):
                walk(date, "", record)
    return {(d, p, n, tuple(sorted(kinds)), p in KNOWN_MEMBER_KEYS) for (d, p), (n, kinds) in found.items()}


def keys(pages):
    return {(r["load_date"], r["path"], r["records"], tuple(r["types"]), r["known"]) for r in member_record_keys(pages).collect()}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_landed_pages_list_every_key(spark, tables, scale):
    pages = spark.read.parquet(f"{tables(scale)}/member_pages.parquet")
    assert keys(pages) == walked([(r["load_date"], r["body"]) for r in pages.collect()])


def test_deep_and_odd_records_are_walked_in_full(spark):
    bodies = [
        '{"data": [{"id": "1", "Id": 2, "a": {"b": {"c": {"d": 1.5}}, "e": []}}, {"a": null}, {"a": {}}, null, 7, [1]]}',
        '{"data": {"id": 1}}', '{"data": null}', '{"other": []}', '[{"id": 1}]', '{"data": [{"id": 1}', "", '{"data": [{"id": true}]}']
    pages = spark.createDataFrame([("d", body) for body in bodies] + [("e", None)], "load_date string, body string")
    assert keys(pages) == walked([("d", body) for body in bodies])
    assert keys(pages.limit(0)) == set()
