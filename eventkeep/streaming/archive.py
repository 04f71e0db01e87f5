"""Archiving the topic into a Parquet folder partitioned by the broker day, and reading a
subscription back as a bounded table.

The archive is written with ``foreachBatch``: each batch drops its own copies and then,
with an anti-join against the archive restricted to the days the batch touches, the
messages already archived. A batch replayed after a failure therefore adds nothing
twice, and no streaming state grows with the topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from eventkeep.functions.timestamps import utc_date
from eventkeep.schema import ENVELOPE
from eventkeep.sources.topic import Topic, read_if_present, read_topic
from eventkeep.streaming.runner import start

ARCHIVE = StructType([*ENVELOPE.fields, StructField("day", DateType())])

ARCHIVE_KEY = ["topic", "partition", "offset"]


def archive_batch(batch: DataFrame, path: str) -> None:
    """Append a batch of envelopes to the archive, skipping messages already there."""
    spark = batch.sparkSession
    fresh = batch.withColumn("day", utc_date("timestamp")).dropDuplicates(ARCHIVE_KEY)
    existing = read_if_present(spark, path, ARCHIVE)
    if existing is not None:
        # A batch holds few broker days; as literals they prune the archive's folders.
        days = [row["day"] for row in fresh.select("day").distinct().collect()]
        seen = existing.where(F.col("day").isin(days)).select(*ARCHIVE_KEY, "day")
        fresh = fresh.join(seen, [*ARCHIVE_KEY, "day"], "left_anti")
    fresh.write.mode("append").partitionBy("day").parquet(path)


def archive_topic(spark: SparkSession, topic: Topic, path: str, checkpoint: str, trigger: dict | None = None) -> DataFrame:
    """Continuously archive the topic's envelopes to ``path``; return the archive."""
    stream = read_topic(spark, topic, stream=True)
    start(stream, "archive_" + topic.name.replace(",", "_"), checkpoint, batch=lambda df, _: archive_batch(df, path), trigger=trigger)
    return spark.read.parquet(path).select(*ENVELOPE.names, "day")


def subscribe(spark: SparkSession, topic: Topic, path: str, checkpoint: str, dedupe: bool = True, trigger: dict | None = None) -> DataFrame:
    """Read the topic as an unbounded table from the earliest offset into a Parquet sink
    at ``path``; return what the stream delivered, one row per (topic, partition, offset).

    Copies are identical rows and are dropped when the table is read, so the stream keeps no
    state however long the topic is."""
    stream = read_topic(spark, topic, stream=True)
    start(stream, "subscribe_" + topic.name.replace(",", "_"), checkpoint, sink="parquet", path=path, trigger=trigger)
    delivered = spark.read.schema(ENVELOPE).parquet(path)
    return delivered.distinct() if dedupe else delivered
