"""Record rules on payloads built here, including malformed ones made up for the test."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from eventkeep.operators.records import conform, validate, with_validation
from eventkeep.functions.text import add_suffix, decode_utf8

T = "2021-03-04 05:06:07"

# (payload, stored event, error)
PAYLOADS = [
    (f"a;{T};click", "click event", None),
    (f"a;{T};click;extra", "click event", None),
    (f"a;{T}; click ", " click  event", None),
    (f"a;{T};;x", " event", None),
    (f'a;{T};"x;y"', '"x event', None),
    (f"a;{T};it's", "it's event", None),
    (f"a;{T};", None, "missing_field"),
    (f"a;{T}", None, "missing_field"),
    (f"a,{T},click", None, "missing_field"),
    ("", None, "missing_field"),
    (";;;", None, "missing_field"),
    ("a;never;click", None, "bad_timestamp"),
    (f";{T};click", None, "empty_key"),
    (None, None, "null_payload"),
    (";never", None, "missing_field"),
    (";never;x", None, "bad_timestamp"),
]


@pytest.fixture(scope="module")
def checked(spark):
    df = spark.createDataFrame([(i, p[0]) for i, p in enumerate(PAYLOADS)], "i int, value string")
    out = with_validation(df).withColumn("stored", F.when(F.col("error").isNull(), add_suffix("event")))
    return {r["i"]: r for r in out.collect()}


@pytest.mark.parametrize("i", range(len(PAYLOADS)))
def test_payload_rules(checked, i):
    payload, stored, error = PAYLOADS[i]
    assert checked[i]["error"] == error, payload
    assert checked[i]["stored"] == stored, payload


def test_empty_payload_fields(checked):
    empty = checked[9]
    assert empty["user_id"] == "" and empty["time_text"] is None and empty["event"] is None


def test_fail_mode_stops_the_job(spark):
    df = with_validation(spark.createDataFrame([(0, 1, "a;never;x")], "partition int, offset long, value string"))
    with pytest.raises(Exception, match="bad_timestamp"):
        validate(df, "fail").count()
    assert validate(df, "tag").where("error = 'bad_timestamp'").count() == 1


def test_decode_replaces_invalid_bytes(spark):
    # Byte strings made up for the test, with invalid UTF-8 sequences.
    samples = [b"caf\xe9_1\xff", b"\xe2\x82", b"x\xf0\x9f\x98", b"ok", None]
    df = spark.createDataFrame([(s,) for s in samples], "v binary")
    got = [r[0] for r in df.select(decode_utf8("v")).collect()]
    assert got == [None if s is None else s.decode("utf-8", errors="replace") for s in samples]


def test_conform_binds_by_name(spark):
    df = spark.createDataFrame([("click", "u", "2024-01-01 00:00:00", 1)], "event string, user_id string, time string, extra int")
    out = conform(df)
    assert out.columns == ["user_id", "time", "event"]
    assert str(out.schema["time"].dataType) == "TimestampType()"
    with pytest.raises(ValueError):
        conform(df.drop("event"))
