"""While a batch is written to several tables, the cache holds what is written and not the payloads."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from eventkeep.operators.messages import parsed_messages
from eventkeep.schema import ENVELOPE
from eventkeep.streaming import landing

MESSAGES = 2000
PAYLOAD = 2000


@pytest.fixture
def lines(spark):
    """Made up for the test: events with a long further field, which the record rules ignore."""
    further = F.repeat(F.sha2(F.col("id").cast("string"), 256), PAYLOAD // 64)
    line = F.concat(F.lit("u"), F.col("id"), F.lit(";2024-06-01 00:00:00;click;"), further)
    return spark.range(MESSAGES).select("id", F.when(F.col("id") > 0, line).otherwise(F.lit("broken")).alias("line"))


@pytest.fixture
def parsed(lines):
    values = {"value": F.col("line").cast("binary"), "topic": F.lit("t"), "partition": F.lit(0), "offset": F.col("id")}
    others = {"key": F.lit(None).cast("binary"), "timestamp": F.lit(dt.datetime(2024, 6, 1)), "timestampType": F.lit(0)}
    return parsed_messages(lines.withColumns(values | others).select(*ENVELOPE.names))


def _cached_bytes(spark) -> int:
    return sum(info.memSize() + info.diskSize() for info in spark.sparkContext._jsc.sc().getRDDStorageInfo())


def test_landed_lines(spark, lines, monkeypatch):
    tables, found, before = landing.LandingTables.in_database(f"t_{uuid.uuid4().hex[:10]}"), [], _cached_bytes(spark)
    latest = landing.last_write_wins

    def measured(rows, *args, **options):
        found.append((rows.count(), _cached_bytes(spark) - before))
        return latest(rows, *args, **options)

    monkeypatch.setattr(landing, "last_write_wins", measured)
    landing.create(spark, tables)
    numbered = {"file_path": F.lit("drop.txt"), "line_number": F.col("id") + 1, "landed_at": F.lit(dt.datetime(2024, 6, 1))}
    landing.ingest_lines(lines.withColumns(numbered).drop("id"), tables)
    (rows, size), = found
    assert rows == MESSAGES - 1 and 0 < size < 200 * MESSAGES
    assert [r["line"] for r in landing.read_quarantine(spark, tables).collect()] == ["broken"]
