"""Windows closed by a watermark, over an archive read one file at a time."""

from __future__ import annotations

import datetime as dt
import os

from eventkeep.operators.messages import parsed_messages
from eventkeep.plans.topic_reports import redelivered
from eventkeep.schema import ENVELOPE
from eventkeep.sources.topic import Topic, read_topic
from eventkeep.streaming.aggregates import watermarked_hourly_counts
from eventkeep.streaming.runner import start


def _message(offset: int, time: str, arrived: str, event: str = "e"):
    """An envelope made up for the test."""
    value = f"u;{time};{event}".encode()
    return (None, bytearray(value), "t", 0, offset, dt.datetime.fromisoformat(arrived), 0)


def test_late_events_are_dropped_and_wrong_clocks_do_no_harm(spark, tmp_path):
    files = [
        # The second sender's clock is far ahead.
        [_message(0, "2024-06-01 00:10:00", "2024-06-01 00:10:01"), _message(1, "9999-01-01 00:00:00", "2024-06-01 00:20:00")],
        # Within the delay of two hours, so it still counts; the watermark moves on to 04:00.
        [_message(2, "2024-06-01 00:30:00", "2024-06-01 01:30:00"), _message(3, "2024-06-01 06:00:00", "2024-06-01 06:00:01")],
        # The window of 00:00 is written and closed in the batch after the one that moved the watermark.
        [_message(6, "2024-06-01 06:30:00", "2024-06-01 06:30:01")],
        # Too late for it.
        [_message(4, "2024-06-01 00:40:00", "2024-06-01 06:10:00"), _message(5, "2024-06-01 12:00:00", "2024-06-01 12:00:01")],
    ]
    for i, rows in enumerate(files):
        folder = f"{tmp_path}/archive/{i}"
        spark.createDataFrame(rows, ENVELOPE).coalesce(1).write.parquet(folder)
        for name in os.listdir(folder):
            os.utime(f"{folder}/{name}", (1_700_000_000 + i, 1_700_000_000 + i))
    topic = Topic("t", archive=f"{tmp_path}/archive/*", options={"maxFilesPerTrigger": "1"})
    counts = watermarked_hourly_counts(parsed_messages(read_topic(spark, topic, stream=True)), "2 hours")
    start(counts, "late_events", f"{tmp_path}/checkpoint", sink="parquet", path=f"{tmp_path}/out")
    found = {r["window_start"].hour: r["messages"] for r in spark.read.parquet(f"{tmp_path}/out").collect()}
    assert found == {0: 3, 6: 2}


def test_redelivered_messages_compare_contents(spark):
    one, two = _message(1, "2024-06-01 00:00:00", "2024-06-01 00:00:01"), _message(2, "2024-06-01 00:00:00", "2024-06-01 00:00:01")
    changed = _message(2, "2024-06-01 00:00:00", "2024-06-01 00:00:01", "other")
    single = _message(3, "2024-06-01 00:00:00", "2024-06-01 00:00:01")
    rows = redelivered(spark.createDataFrame([one, one, one, two, changed, single], ENVELOPE)).collect()
    assert sorted((r["offset"], r["copies"], r["same_content"]) for r in rows) == [(1, 3, True), (2, 2, False)]
