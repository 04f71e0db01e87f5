"""Enriching streamed events with what the keyed table holds of their users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventkeep.operators.keyed import latest_before
from eventkeep.operators.messages import valid_events
from eventkeep.sources.store import current_rows
from eventkeep.sources.topic import Topic, read_topic
from eventkeep.streaming.runner import start

ENRICHED = "partition int, offset long, user_id string, time timestamp, event string, prev_time timestamp, prev_event string"


def enrich_batch(events: DataFrame, versioned: DataFrame) -> DataFrame:
    """Valid events with their user's latest stored event before them, as ``prev_time`` and ``prev_event``.

    Only the versions of users in ``events`` are reduced to current rows.
    """
    users = events.select("user_id").distinct()
    history = current_rows(versioned.join(users, "user_id", "left_semi"))
    return latest_before(events, history, ["event"])


def enrich_stream(
    spark: SparkSession, topic: Topic, versioned: DataFrame, path: str, checkpoint: str, trigger: dict | None = None
) -> DataFrame:
    """Stream the topic's valid events, enriched, into a Parquet folder; return what it holds.

    Every event is looked up by its own time, so neither late arrival nor the cut into
    micro-batches matters. Copies of a message, from the archive or a repeated batch, are
    equal rows and are dropped on reading.
    """

    def batch(df: DataFrame, batch_id: int) -> None:
        events = valid_events(df).drop("timestamp").distinct()
        enrich_batch(events, versioned).write.mode("append").parquet(path)

    start(read_topic(spark, topic, stream=True), "enrich_events", checkpoint, batch=batch, trigger=trigger)
    rows = spark.read.schema(ENRICHED).parquet(path)
    return rows.select("partition", "offset", "user_id", "time", "event", "prev_time", "prev_event").distinct()
