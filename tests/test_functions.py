"""Timestamp parsing and payload helpers on small rows built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from eventkeep.functions import (
    encode_delimited,
    format_utc_seconds,
    parse_timestamp_lenient,
    parse_timestamp_strict,
    utc_date,
    utc_truncate,
)
from eventkeep.functions.timestamps import timestamp_form

D = dt.datetime

# (text, strict result, lenient result)
CASES = [
    ("2021-03-04 05:06:07", D(2021, 3, 4, 5, 6, 7), D(2021, 3, 4, 5, 6, 7)),
    ("2021-03-04T05:06:07", D(2021, 3, 4, 5, 6, 7), D(2021, 3, 4, 5, 6, 7)),
    ("2021-03-04 05:06:07.891", None, D(2021, 3, 4, 5, 6, 7)),
    ("2021-03-04T05:06:07+02:00", None, D(2021, 3, 4, 5, 6, 7)),
    ("2021-3-4 5:6:7", None, D(2021, 3, 4, 5, 6, 7)),
    (" 2021-03-04 05:06:07", None, D(2021, 3, 4, 5, 6, 7)),
    ("2021-02-30 00:00:00", None, D(2021, 3, 2)),
    ("2021-13-01 00:00:00", None, D(2022, 1, 1)),
    ("2021-03-00 00:00:00", None, D(2021, 2, 28)),
    ("2021-03-04 24:00:00", None, D(2021, 3, 5)),
    ("2021-03-04 23:59:60", None, D(2021, 3, 5)),
    ("2024-05-36 07:03:09", None, D(2024, 6, 5, 7, 3, 9)),
    ("2021-03-04", None, None),
    ("2021-03-04 05:06", None, None),
    ("04/03/2021 05:06:07", None, None),
    ("2021-03-04 05:06:071", None, None),
    ("2021-03-04 05:06:07\n", None, D(2021, 3, 4, 5, 6, 7)),
    ("", None, None),
    (None, None, None),
]


@pytest.fixture(scope="module")
def parsed(spark):
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(CASES)], "i int, t string")
    rows = df.select(
        "i",
        parse_timestamp_strict("t").alias("strict"),
        parse_timestamp_lenient("t").alias("lenient"),
        timestamp_form("t").alias("form"),
    ).collect()
    return {r["i"]: r for r in rows}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_strict_and_lenient(parsed, i):
    text, strict, lenient = CASES[i]
    assert parsed[i]["strict"] == strict, text
    assert parsed[i]["lenient"] == lenient, text


def test_forms(parsed):
    assert parsed[0]["form"] == "space"
    assert parsed[1]["form"] == "T"
    assert parsed[2]["form"] == "lenient"
    assert parsed[12]["form"] == "invalid"
    assert parsed[len(CASES) - 1]["form"] == "missing"


def test_parsing_ignores_session_time_zone(spark):
    df = spark.createDataFrame([("2024-03-10 02:30:00",)], "t string")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        secs = df.select(F.unix_seconds(parse_timestamp_lenient("t"))).first()[0]
        text = df.select(format_utc_seconds(parse_timestamp_lenient("t"))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert secs == int(D(2024, 3, 10, 2, 30, tzinfo=dt.timezone.utc).timestamp())
    assert text == "2024-03-10 02:30:00"


def test_utc_calendar_helpers(spark):
    df = spark.createDataFrame([(D(1969, 12, 31, 23, 59, 59, 500000),), (D(2024, 6, 5, 7, 3, 9, 999),)], "ts timestamp")
    rows = df.select(utc_date("ts").alias("d"), utc_truncate("ts", 3600).alias("h"), format_utc_seconds("ts").alias("s")).collect()
    assert rows[0]["d"] == dt.date(1969, 12, 31) and rows[0]["h"] == D(1969, 12, 31, 23)
    assert rows[0]["s"] == "1969-12-31 23:59:59"
    assert rows[1]["s"] == "2024-06-05 07:03:09" and rows[1]["h"] == D(2024, 6, 5, 7)


def test_encode_round_trip(spark):
    from eventkeep.operators.records import with_validation

    rows = [("user_id:7", D(2024, 6, 5, 7, 3, 9), "click"), ("ü;x", D(2024, 6, 5), "e"), ("a", D(2024, 1, 1), None)]
    df = spark.createDataFrame(rows, "user_id string, time timestamp, event string")
    enc = df.select(encode_delimited("user_id", "time", "event").alias("value"))
    back = with_validation(enc.withColumn("text", F.col("value").cast("string")), text="text").collect()
    assert back[0]["user_id"] == "user_id:7" and back[0]["time"] == rows[0][1] and back[0]["event"] == "click"
    assert back[2]["value"] is None
