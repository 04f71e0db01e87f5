"""Running aggregates over the topic stream.

Counts are kept in streaming state and emitted in update mode: every micro-batch appends
the windows it changed, tagged with the batch id, and readers keep each window's latest
row. Late events therefore update old windows instead of being dropped. The watermarked
variant closes windows instead and drops events that arrive after the watermark.

Archive copies of a message must count once. On a broker every (partition, offset) is
unique and ``dedupe=False`` skips the work; on an archive, copies are removed with one bit
of streaming state per message (see :mod:`eventkeep.streaming.copies`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventkeep.functions.timestamps import utc_truncate
from eventkeep.operators.keyed import last_write_wins
from eventkeep.streaming.copies import MESSAGE, drop_copies
from eventkeep.streaming.runner import start


def hourly_event_counts(parsed: DataFrame, dedupe: bool = True) -> DataFrame:
    """Valid messages per event-time hour (UTC) and event name, without a watermark."""
    valid = parsed.where(F.col("error").isNull()).select(
        *MESSAGE, utc_truncate("time", 3600).alias("window_start"), "event"
    )
    messages = drop_copies(valid) if dedupe else valid
    return messages.groupBy("window_start", "event").agg(F.count(F.lit(1)).alias("messages"))


def minute_throughput(parsed: DataFrame, dedupe: bool = True) -> DataFrame:
    """Messages, payload bytes and invalid messages per partition and broker-time minute."""
    sized = parsed.select(
        *MESSAGE, utc_truncate("timestamp", 60).alias("minute"), F.octet_length("value").alias("size"), "error"
    )
    messages = drop_copies(sized) if dedupe else sized
    return messages.groupBy("partition", "minute").agg(
        F.count(F.lit(1)).alias("messages"),
        F.coalesce(F.sum("size"), F.lit(0)).cast("long").alias("payload_bytes"),
        F.count(F.col("error")).alias("invalid"),
    )


def watermarked_hourly_counts(parsed: DataFrame, delay: str = "2 hours") -> DataFrame:
    """Hourly event-time windows per event, closed by a watermark ``delay`` behind the
    greatest event time seen; events older than the watermark are dropped. Windows still open
    at the end of the input have no row yet. An event dated after its arrival at the broker
    counts at its arrival, so that a wrong clock neither loses it nor closes windows early.

    Copies are removed with the event time in the de-duplication key, so that state is
    also released by the watermark.
    """
    # A sender's clock may run ahead: an event later than its broker time does not move the watermark.
    timely = F.least("time", "timestamp")
    valid = parsed.where(F.col("error").isNull()).withColumn("time", timely).withWatermark("time", delay)
    distinct = valid.dropDuplicates(["topic", "partition", "offset", "time"])
    counts = distinct.groupBy(F.window("time", "1 hour"), "event").agg(F.count(F.lit(1)).alias("messages"))
    return counts.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "event",
        "messages",
    )


def run_update_aggregate(spark: SparkSession, aggregate: DataFrame, keys: list[str], path: str, checkpoint: str, name: str, trigger: dict | None = None) -> DataFrame:
    """Run an aggregate in update mode into a Parquet folder; return its final state."""

    def batch(df: DataFrame, batch_id: int) -> None:
        df.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(path)

    start(aggregate, name, checkpoint, batch=batch, trigger=trigger, output_mode="update")
    return final_state(spark, path, keys)


def final_state(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """Latest row per key of an update-mode output folder."""
    return last_write_wins(spark.read.parquet(path), keys, ["batch_id"])
