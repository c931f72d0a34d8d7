"""Member flattening, CSV and manifest round trips, blob archive and JDBC staging."""

import datetime as dt
import json
import os


from inkflow.operators.members import flag_exportable, flatten_members
from inkflow.schemas import USER_CSV, USER_CSV_COLUMNS
from inkflow.sources.csv import read_users_csv, write_users_csv
from inkflow.sources.pages import member_records, parse_page_envelopes, quarantine_pages

# Member pages made up for the test.
RECORDS = [
    {"id": "m1", "email": "a@x.example", "banned": False, "created_at": 1640995200, "last_login": None,
     "subscription": {"status": "active", "type": "team"}},
    {"id": "m2", "email": None, "banned": True, "last_login": None, "subscription": None},
    {"id": "m3", "email": "A@x.example", "created_at": 1, "banned": False,
     "last_login": {"last_login": "1700000000", "created_at": 1600000000, "ip": "192.0.2.1",
                    "application": "web", "user_agent": "ua"},
     "subscription": {"status": "expired", "type": "personal"}, "locale": "de-DE"},
]


def _pages(spark):
    good = json.dumps({"data": RECORDS, "meta": {"pagination": {"total_pages": 3}}})
    rows = [("20240301", 1, dt.datetime(2024, 3, 1, 8), good),
            ("20240301", 2, dt.datetime(2024, 3, 1, 8), '{"data": [{"id": "m4"'),
            ("20240301", 3, dt.datetime(2024, 3, 1, 8), '{"error": "rate limited"}')]
    return spark.createDataFrame(rows, "load_date string, page int, fetched_at timestamp, body string")


def test_envelopes_and_quarantine(spark):
    pages = _pages(spark)
    env = {r["page"]: r for r in parse_page_envelopes(pages).collect()}
    assert (env[1]["valid"], env[1]["n_records"], env[1]["total_pages"]) == (True, 3, 3)
    assert (env[2]["valid"], env[2]["total_pages"]) == (False, None)
    assert env[3]["valid"] is False
    reasons = {r["page"]: r["reason"] for r in quarantine_pages(pages).collect()}
    assert reasons == {2: "not json", 3: "no data"}


def test_flatten_rules(spark):
    flat = {r["id"]: r for r in flatten_members(member_records(_pages(spark))).collect()}
    m1, m2, m3 = flat["m1"], flat["m2"], flat["m3"]
    assert (m1["last_login"], m1["created_at"], m1["last_login_datetime"], m1["created_at_datetime"]) == (
        0, 1640995200, None, None)
    assert (m2["last_login"], m2["created_at"], m2["subscription_status"], m2["banned"]) == (0, 0, None, "True")
    assert m3["created_at"] == 1600000000 and m3["last_login"] == 1700000000
    assert m3["last_login_datetime"] == dt.datetime(2023, 11, 14, 22, 13, 20)
    assert m3["ip"] == "192.0.2.1" and m1["ip"] is None


def test_flag_is_exact(spark):
    members = spark.createDataFrame([("a@x.example",), ("A@x.example",), (None,)], "email string")
    allow = spark.createDataFrame([("a@x.example",), ("a@x.example",), (" A@x.example",)], "email string")
    got = {r["email"]: r["toexport"] for r in flag_exportable(members, allow).collect()}
    assert got == {"a@x.example": True, "A@x.example": False, None: False}


def test_users_csv_round_trip_keeps_text(spark, scratch):
    # Names made up for the test: commas, quotes, newlines, outer spaces, non-ASCII.
    odd = ['  Dawid "abb" Abberly ', "Line\nbreak, comma", "Zoë Ørsted", "", "plain"]
    rows = [tuple([f"id{i}", name] + ["x"] * (len(USER_CSV_COLUMNS) - 2)) for i, name in enumerate(odd)]
    df = spark.createDataFrame(rows, USER_CSV)
    path = os.path.join(scratch, "users")
    write_users_csv(df, path)
    back = {r["id"]: r["full_name"] for r in read_users_csv(spark, path).collect()}
    assert back == {f"id{i}": (name if name else None) for i, name in enumerate(odd)}


def test_key_range_predicates_cover_every_key_once():
    import re

    from inkflow.sources.jdbc import key_range_predicates

    def holds(pred, key):
        # Evaluate the generated WHERE clause for one key, as SQL would compare text.
        for part in pred.split(" OR "):
            conds = part.split(" AND ")
            ok = True
            for c in conds:
                if c == "1 = 1":
                    continue
                if c.endswith("IS NULL"):
                    ok = ok and key is None
                    continue
                op, bound = re.match(r"id (<|>=) '(.+)'", c).groups()
                ok = ok and key is not None and (key < bound if op == "<" else key >= bound)
            if ok:
                return True
        return False

    keys = [None, "", "0", "00ff", "7a", "8", "f", "ff", "zz", "A1", "é"]
    for parts in (1, 2, 3, 4, 7, 16):
        preds = key_range_predicates("id", parts)
        assert len(preds) == parts
        for k in keys:
            assert sum(holds(p, k) for p in preds) == 1, (parts, k, preds)
