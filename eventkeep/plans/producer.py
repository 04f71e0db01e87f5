"""Generating and publishing the sample event series, and ingesting what was published.

A publish request asks for ``n`` messages starting at ``start_time``: message ``i`` (1 to
n) is user ``user_id:<i>`` at ``start_time + (i + 10)`` minutes with event
``event_number_<i>``. Requests are expanded in chunks, so a very large request is
generated by many tasks rather than one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventkeep.functions.text import encode_delimited
from eventkeep.plans import inputs
from eventkeep.sources import store
from eventkeep.sources.topic import Topic, publish
from eventkeep.streaming import ingest
from eventkeep.workspace import run_database, run_dir

# Messages generated per task-sized chunk of a request.
CHUNK = 100_000

# Offset of the first message's time from the series start, in minutes.
FIRST_OFFSET_MINUTES = 10


def generated_series(runs: DataFrame, chunk: int = CHUNK) -> DataFrame:
    """One row per (run_id, i): the series each request asks for. n = 0 gives no rows."""
    n = F.col("message_count")
    chunks = runs.where(n > 0).select(
        "run_id",
        "topic",
        "start_time",
        "message_count",
        F.explode(F.sequence(F.lit(0), F.ceil(n / chunk).cast("int") - 1)).alias("_chunk"),
    )
    spread = chunks.repartition("run_id", "_chunk")
    lo = F.col("_chunk") * chunk + 1
    hi = F.least(F.col("message_count"), (F.col("_chunk") + 1) * chunk)
    rows = spread.select("run_id", "topic", "start_time", F.explode(F.sequence(lo, hi)).alias("i"))
    minutes = F.make_dt_interval(F.lit(0), F.lit(0), F.col("i") + FIRST_OFFSET_MINUTES)
    return rows.select(
        F.col("run_id").cast("long"),
        F.col("i").cast("int"),
        F.col("topic"),
        F.concat(F.lit("user_id:"), F.col("i").cast("string")).alias("user_id"),
        (F.col("start_time") + minutes).alias("time"),
        F.concat(F.lit("event_number_"), F.col("i").cast("string")).alias("event"),
    )


def encoded_messages(series: DataFrame) -> DataFrame:
    """Messages for a series: run_id, seq, topic, key (user id bytes) and value bytes."""
    return series.select(
        "run_id",
        F.col("i").alias("seq"),
        "topic",
        F.encode("user_id", "UTF-8").alias("key"),
        encode_delimited("user_id", "time", "event").alias("value"),
    )


def publish_series(runs: DataFrame, archive: str, partitions: int = 16) -> DataFrame:
    """Publish every requested series to the archive folder; return the messages sent."""
    messages = encoded_messages(generated_series(runs))
    publish(messages.select("key", "value", "topic"), Topic("published", archive=archive), partitions)
    return messages.select("run_id", "seq", "topic", "value")


# ---------------------------------------------------------------- jobs over a data folder


def synthetic_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return generated_series(inputs.producer_runs(spark, data_dir)).select("run_id", "i", "user_id", "time", "event")


def publish_generated_events(spark: SparkSession, data_dir: str) -> DataFrame:
    archive = run_dir(spark, "publish") + "/topic"
    return publish_series(inputs.producer_runs(spark, data_dir), archive)


def republish_and_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every request (repeats included) and ingest the topics into a fresh table."""
    base = run_dir(spark, "republish")
    runs = inputs.producer_runs(spark, data_dir)
    publish_series(runs, base + "/topic")
    names = sorted(r["topic"] for r in runs.select("topic").distinct().collect())
    tables = ingest.IngestTables.in_database(run_database(spark, "republish"))
    if names:
        ingest.ingest(spark, Topic(",".join(names), archive=base + "/topic"), tables, base + "/checkpoint", reset=True)
    else:
        ingest.bootstrap(spark, tables, reset=True)
    return store.scan(spark, tables.store)
