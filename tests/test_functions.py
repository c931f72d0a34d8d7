"""Column functions on small hand-made rows, including odd ones."""

import datetime as dt

import pytest

from inkflow.functions import (
    digits_epoch,
    epoch_to_wall_clock,
    key_text,
    local_midnight_epoch,
    midnight_epoch,
    parse_wall_clock,
    sanitize_filename,
    signed_integer,
    text_flag,
    wall_clock_text,
    wall_clock_to_epoch,
)

NAMES = [
    ("Lease Agreement.v2", "Lease_Agreement_v2"),
    ("a/b\\c:d", "a_b_c_d"),
    ("A&B #1 (final)", "AB_1_(final)"),
    ("Résumé", "Resume"),
    ("Łódź ß", "odz_"),
    ("ﬁle½", "file12"),
    ("a b", "a b"),
    ("wait…", "wait..."),
    ("a／b", "ab"),
    ("契約書", ""),
    ("x" * 70, "x" * 61),
    ("&" * 10 + "y" * 60, "y" * 51),
    ("", ""),
    (None, None),
]


def test_sanitize_filename_vectors(spark):
    df = spark.createDataFrame(NAMES, "name string, expected string")
    got = df.select("expected", sanitize_filename("name").alias("safe")).collect()
    for row in got:
        assert row["safe"] == row["expected"]


def test_sanitize_filename_output_alphabet(spark):
    import re
    import random

    rng = random.Random(7)
    alphabet = "aZ09 ._-()<>:\"/\\|?*&#é …／契ﬁ½"
    names = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 90))) for _ in range(300)]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    for row in df.select(sanitize_filename("name").alias("s")).collect():
        assert re.fullmatch(r"[-_.() A-Za-z0-9]{0,61}", row["s"])


TIMES = [
    (1719835200, "07-01-2024T05-00-00"),
    (1710064799, "03-10-2024T01-59-59"),
    (1710064800, "03-10-2024T03-00-00"),
    (1730622600, "11-03-2024T01-30-00"),
    (1730626200, "11-03-2024T01-30-00"),
]


@pytest.mark.parametrize("session_zone", ["UTC", "Europe/Berlin", "America/Los_Angeles"])
def test_wall_clock_text_ignores_session_zone(spark, session_zone):
    spark.conf.set("spark.sql.session.timeZone", session_zone)
    try:
        df = spark.createDataFrame(TIMES, "e bigint, expected string")
        rows = df.select("expected", key_text(epoch_to_wall_clock("e")).alias("k")).collect()
        assert [r["k"] for r in rows] == [r["expected"] for r in rows]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


@pytest.mark.parametrize("text", [wall_clock_text, key_text])
def test_clock_text_converts_the_time_zone_once(spark, text):
    df = spark.range(1).select(text(epoch_to_wall_clock("id")).alias("t"))
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("convert_timezone") == 1


def test_parse_wall_clock_is_strict(spark):
    df = spark.createDataFrame(
        [("07-01-2024 05:00:00",), ("bad",), ("13-01-2024 00:00:00",), ("7-1-2024 05:00:00",),
         ("02-30-2024 05:00:00",), ("2024-02-20 10:00:00",), ("07-01-2024 24:00:00",), (None,)], "t string")
    got = [r["p"] for r in df.select(parse_wall_clock("t").alias("p")).collect()]
    assert got == [dt.datetime(2024, 7, 1, 5, 0, 0)] + [None] * 7


def test_wall_clock_to_epoch_gap_and_overlap(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 11, 3, 1, 30),), (dt.datetime(2024, 3, 10, 2, 30),), (dt.datetime(2024, 7, 1, 5, 0),)],
        "t timestamp_ntz")
    got = [r["e"] for r in df.select(wall_clock_to_epoch("t").alias("e")).collect()]
    assert got == [1730622600, None, 1719835200]


def test_text_round_trip_of_manifest_times(spark):
    df = spark.createDataFrame([(1730626200,), (1710064800,)], "e bigint")
    local = epoch_to_wall_clock("e")
    rows = df.select(wall_clock_text(local).alias("t"), parse_wall_clock(wall_clock_text(local)).alias("p"),
                     local.alias("l")).collect()
    assert rows[0]["t"] == "11-03-2024 01:30:00"
    assert all(r["p"] == r["l"] for r in rows)


def test_midnights(spark):
    assert local_midnight_epoch("20240301") == 1709280000
    assert local_midnight_epoch("20241104") == 1730707200
    df = spark.createDataFrame([("20240301",), ("20241104",), ("2024-03-01",)], "d string")
    got = [r["e"] for r in df.select(midnight_epoch("d").alias("e")).collect()]
    assert got == [1709280000, 1730707200, None]


def test_number_and_flag_reads(spark):
    df = spark.createDataFrame(
        [(" 17 ", "-5", "True"), ("1e3", " -5 ", "FALSE"), ("", "n/a", "yes"), (None, "99999999999999999999", None),
         ("2024-03-01T00:00:00Z", "+5", "true ")],
        "a string, b string, c string")
    rows = df.select(digits_epoch("a").alias("a"), signed_integer("b").alias("b"), text_flag("c").alias("c")).collect()
    assert [tuple(r) for r in rows] == [(17, -5, True), (None, -5, False), (None, None, None),
                                         (None, None, None), (None, None, None)]


def test_text_forms_keep_null(spark):
    from inkflow.functions import day_key

    df = spark.createDataFrame([(None,)], "e bigint")
    local = epoch_to_wall_clock("e")
    row = df.select(wall_clock_text(local).alias("a"), key_text(local).alias("b"), day_key(local).alias("c")).first()
    assert tuple(row) == (None, None, None)
