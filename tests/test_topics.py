"""Topics as folders and URIs, messages of several topics, restarts, and what is exported."""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import functions as F
from eventkeep.schema import ENVELOPE
from eventkeep.sources import store
from eventkeep.sources.topic import Topic, publish, range_options, read_topic
from eventkeep.streaming import archive

NOON = dt.datetime(2024, 6, 1, 12)


def _envelopes(spark, rows):
    """Made-up messages from ``(topic, partition, offset, payload)``."""
    return spark.createDataFrame([(None, p.encode(), t, n, o, NOON, 0) for t, n, o, p in rows], ENVELOPE)


def _event(user, second=0, event="click"):
    return f"{user};2024-06-01 12:00:{second:02d};{event}"


def test_stream_reads_an_archive_folder_by_path_and_by_uri(spark, tmp_path):
    folder = f"{tmp_path}/topic.parquet"
    _envelopes(spark, [("t", 0, i, _event("a", i)) for i in range(30)]).repartition(3).write.parquet(folder)
    for i, path in enumerate((folder, f"file://{folder}")):
        got = archive.subscribe(spark, Topic("t", archive=path), f"{tmp_path}/out{i}", f"{tmp_path}/ckpt{i}")
        assert got.count() == read_topic(spark, Topic("t", archive=path)).count() == 30


def test_published_offsets_have_no_gaps(spark, tmp_path):
    topic = Topic("t", archive=f"{tmp_path}/topic")
    for _ in range(2):
        publish(spark.range(100).repartition(5).select(F.col("id").cast("string").cast("binary").alias("value")), topic, 3)
    spans = read_topic(spark, topic).groupBy("partition").agg(F.min("offset"), F.max("offset"), F.count("*"), F.count_distinct("offset"))
    for _, first, last, n, distinct in spans.collect():
        assert (first, last + 1, distinct) == (0, n, n)


def test_a_broker_is_asked_for_ranges_of_named_partitions_only():
    options = range_options(Topic("t", servers="broker:9092"), {1: (5, 9), 0: (None, None)})
    assert json.loads(options["assign"]) == {"t": [0, 1]}
    assert json.loads(options["startingOffsets"]) == {"t": {"0": -2, "1": 5}}
    assert json.loads(options["endingOffsets"]) == {"t": {"0": -1, "1": 9}}
    assert "subscribe" not in options
