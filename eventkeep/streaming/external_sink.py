"""Streaming the topic into an external store, each valid event an upsert by user and time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventkeep.functions.text import add_suffix
from eventkeep.operators.keyed import last_write_wins
from eventkeep.operators.messages import accepted, parsed_messages, rejected, to_write
from eventkeep.schema import KEY_COLUMNS
from eventkeep.sources import quarantine
from eventkeep.sources.external import WRITE_TIME, EventStore, write_time
from eventkeep.sources.topic import Topic, read_topic
from eventkeep.streaming.runner import start


def store_rows(parsed: DataFrame) -> DataFrame:
    """What valid messages write: the last message of every key, with its write time.

    Earlier messages of a key would be overwritten at once, so they are not sent.
    """
    return _latest(parsed.where(F.col("error").isNull()))


def _latest(valid: DataFrame) -> DataFrame:
    rows = valid.select("user_id", "time", add_suffix("event").alias("event"), write_time().alias(WRITE_TIME))
    return last_write_wins(rows, KEY_COLUMNS, [WRITE_TIME], keep_version=True)


def send_batch(parsed: DataFrame, batch_id: int, target: EventStore, quarantine_table: str) -> None:
    """Upsert a batch's valid messages and quarantine the others; repeating it changes nothing."""
    messages = to_write(parsed.withColumn("batch_id", F.lit(batch_id).cast("long")), "batch_id").persist()
    try:
        target.upsert(_latest(accepted(messages)))
        quarantine.append(rejected(messages), quarantine_table)
    finally:
        messages.unpersist()


def stream_to_store(
    spark: SparkSession,
    topic: Topic,
    target: EventStore,
    quarantine_table: str,
    checkpoint: str,
    reset: bool = False,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Send the topic to ``target`` as one streaming query, from the earliest offset.

    The store's table and the quarantine are created if absent and emptied when ``reset``, which
    belongs with a new ``checkpoint``; with a used one the query goes on where it stopped.
    """
    target.create(spark, reset)
    quarantine.create(spark, quarantine_table, reset)
    parsed = parsed_messages(read_topic(spark, topic, stream=True))

    def batch(df: DataFrame, batch_id: int) -> None:
        send_batch(df, batch_id, target, quarantine_table)

    return start(parsed, "to_external_store", checkpoint, batch=batch, trigger=trigger)
