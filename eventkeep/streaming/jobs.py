"""Streaming jobs over a data folder: the topic archive in it is read as a stream.

Each run writes under a new folder of the session's checkpoint directory (see
:mod:`eventkeep.workspace`) and returns what its sink holds when the available input has
been processed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventkeep.operators.messages import parsed_messages
from eventkeep.plans import inputs
from eventkeep.sources import store
from eventkeep.sources.external import StandInStore
from eventkeep.sources.topic import read_topic
from eventkeep.streaming import aggregates, archive, enrichment, external_sink, ingest, recovery
from eventkeep.streaming.copies import drop_copies
from eventkeep.streaming.row_sink import BatchFileWriter, write_rows
from eventkeep.streaming.runner import start
from eventkeep.schema import EVENT
from eventkeep.workspace import run_database, run_dir
from pyspark.sql import types as T


def _ingest_run(spark: SparkSession, data_dir: str, job: str) -> ingest.IngestTables:
    tables = ingest.IngestTables.in_database(run_database(spark, job))
    checkpoint = run_dir(spark, job) + "/checkpoint"
    ingest.ingest(spark, inputs.topic(data_dir), tables, checkpoint, reset=True)
    return tables


def stream_ingest_to_keyed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into a fresh keyed table and read the table back in topic order."""
    tables = _ingest_run(spark, data_dir, "ingest")
    return store.scan(spark, tables.store, order=store.TOPIC_ORDER)


def quarantine_invalid_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ingest and read back its quarantine table (valid rows went to the store)."""
    tables = _ingest_run(spark, data_dir, "quarantine")
    return ingest.read_quarantine(spark, tables.quarantine).drop("topic")


def event_counts_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running counts per event-time hour and event; the final state after all input."""
    base = run_dir(spark, "event_counts")
    parsed = parsed_messages(read_topic(spark, inputs.topic(data_dir), stream=True))
    return aggregates.run_update_aggregate(
        spark, aggregates.hourly_event_counts(parsed), ["window_start", "event"], base + "/out", base + "/checkpoint", "event_counts_hourly"
    ).select("window_start", "event", "messages")


def broker_throughput_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running throughput per partition and broker minute; the final state after all input."""
    base = run_dir(spark, "throughput")
    parsed = parsed_messages(read_topic(spark, inputs.topic(data_dir), stream=True))
    return aggregates.run_update_aggregate(
        spark, aggregates.minute_throughput(parsed), ["partition", "minute"], base + "/out", base + "/checkpoint", "broker_throughput"
    ).select("partition", "minute", "messages", "payload_bytes", "invalid")


def windowed_counts_with_watermark(spark: SparkSession, data_dir: str, delay: str = "2 hours") -> DataFrame:
    """Hourly counts per event closed by a watermark, appended to Parquet as windows close."""
    base = run_dir(spark, "watermarked")
    parsed = parsed_messages(read_topic(spark, inputs.topic(data_dir), stream=True))
    counts = aggregates.watermarked_hourly_counts(parsed, delay)
    start(counts, "watermarked_counts", base + "/checkpoint", sink="parquet", path=base + "/out")
    return spark.read.parquet(base + "/out")


def archive_topic_to_files(spark: SparkSession, data_dir: str) -> DataFrame:
    base = run_dir(spark, "archive")
    return archive.archive_topic(spark, inputs.topic(data_dir), base + "/archive", base + "/checkpoint")


def topic_stream_source(spark: SparkSession, data_dir: str) -> DataFrame:
    base = run_dir(spark, "subscribe")
    return archive.subscribe(spark, inputs.topic(data_dir), base + "/out", base + "/checkpoint")


ROW_SINK_SCHEMA = T.StructType(
    [T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType())] + list(EVENT.fields)
)


def foreach_row_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hand each valid message to a file-saving writer, then read what it saved."""
    base = run_dir(spark, "row_sink")
    parsed = parsed_messages(read_topic(spark, inputs.topic(data_dir), stream=True))
    rows = drop_copies(parsed.where(F.col("error").isNull()).select("topic", *ROW_SINK_SCHEMA.names)).drop("topic")
    write_rows(rows, BatchFileWriter(base + "/rows", ROW_SINK_SCHEMA), "row_sink", base + "/checkpoint")
    return spark.read.schema(ROW_SINK_SCHEMA).parquet(base + "/rows").select(*ROW_SINK_SCHEMA.names)


def external_store_upsert_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all of the topic's valid messages into a stand-in for the external store at once; return its rows."""
    target = StandInStore(run_database(spark, "export") + ".user_events")
    target.create(spark, reset=True)
    target.upsert(external_sink.store_rows(parsed_messages(inputs.envelopes(spark, data_dir))))
    return target.rows(spark)


def stream_to_external_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into an emptied stand-in for the external store; return its rows."""
    database = run_database(spark, "to_store")
    target = StandInStore(f"{database}.user_events")
    checkpoint = run_dir(spark, "to_store") + "/checkpoint"
    external_sink.stream_to_store(spark, inputs.topic(data_dir), target, f"{database}.quarantine", checkpoint, reset=True)
    return target.rows(spark)


def enrich_with_stored_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic's events, each with its user's latest stored event before it."""
    base = run_dir(spark, "enrich")
    versioned = inputs.event_store(spark, data_dir)
    return enrichment.enrich_stream(spark, inputs.topic(data_dir), versioned, base + "/out", base + "/checkpoint")


def reprocess_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic, then run its quarantine through the parser for comma-separated payloads."""
    tables = _ingest_run(spark, data_dir, "reprocess")
    return recovery.reprocess(spark, tables.store, tables.quarantine)
