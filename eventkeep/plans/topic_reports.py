"""Reports over the message topic: parsing stages, validation, duplicates, lateness, skew.

Each report has a DataFrame function (taking envelopes) and a job function of
``(spark, data_dir)`` that reads the archived topic. Messages count once per
(partition, offset) even when the archive holds copies; aggregates that copies cannot
change (maxima, minima, distinct counts) skip that de-duplication and its exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventkeep.functions.text import add_suffix, decode_utf8
from eventkeep.functions.timestamps import (
    form_from_fields,
    lenient_from_fields,
    seconds_between,
    strict_from_fields,
    utc_truncate,
)
from eventkeep.operators.keyed import clustered_layout, last_write_wins, position_desc
from eventkeep.operators.messages import one_per_offset, parsed_messages, valid_events
from eventkeep.operators.records import conform, decode_envelope, validate
from eventkeep.plans import inputs
from eventkeep.plans.defaults import HOT_KEY_SHARE, LATE_THRESHOLD_SECONDS
from eventkeep.workspace import run_dir


# ---------------------------------------------------------------- parsing stages


def decoded_envelopes(envelopes: DataFrame) -> DataFrame:
    """Every envelope, copies kept, with the payload as text: value, topic, partition, offset."""
    return decode_envelope(envelopes)


def delimited_fields(envelopes: DataFrame) -> DataFrame:
    """Payload fields per message: partition, offset, user_id, time_text, event."""
    return one_per_offset(
        parsed_messages(envelopes).select("partition", "offset", "user_id", "time_text", "event")
    )


def parsed_times(envelopes: DataFrame, strict: bool) -> DataFrame:
    """Time text and its parse per message with a time field: partition, offset, time_text, time."""
    fields = parsed_messages(envelopes).where(F.col("time_text").isNotNull())
    parse = strict_from_fields("time_text", F.col("time_fields")) if strict else lenient_from_fields(F.col("time_fields"))
    return one_per_offset(fields.select("partition", "offset", "time_text", parse.alias("time")))


def validation(envelopes: DataFrame, mode: str = "tag") -> DataFrame:
    """The first broken record rule per message (null when valid): partition, offset, error."""
    checked = one_per_offset(parsed_messages(envelopes).select("partition", "offset", "error"))
    return validate(checked, mode)


def suffixed_events(envelopes: DataFrame) -> DataFrame:
    """The stored form of each valid message's event: partition, offset, event."""
    valid = valid_events(envelopes)
    return one_per_offset(valid.select("partition", "offset", add_suffix("event").alias("event")))


def typed_events(envelopes: DataFrame) -> DataFrame:
    """Valid messages bound to the event record (user_id, time, event), one row per message."""
    valid = one_per_offset(valid_events(envelopes).select("partition", "offset", "user_id", "time", "event"))
    return conform(valid)


def latest_per_key(envelopes: DataFrame) -> DataFrame:
    """One row per (user_id, time): the valid message with the greatest (partition, offset).

    Copies of a message cannot change a maximum, so no separate de-duplication is needed.
    """
    valid = valid_events(envelopes).select("user_id", "time", "event", "partition", "offset")
    return last_write_wins(valid, ["user_id", "time"], ["partition", "offset"], keep_version=True)


# ---------------------------------------------------------------- data quality


def validation_outcomes(envelopes: DataFrame) -> DataFrame:
    """Messages per topic partition and outcome ('ok' or the error code)."""
    checked = one_per_offset(parsed_messages(envelopes).select("partition", "offset", "error"))
    return checked.groupBy("partition", F.coalesce("error", F.lit("ok")).alias("outcome")).agg(
        F.count(F.lit(1)).alias("messages")
    )


def invalid_messages(envelopes: DataFrame) -> DataFrame:
    """Messages that break a record rule, with raw bytes: partition, offset, timestamp, key, value, error."""
    bad = parsed_messages(envelopes).where(F.col("error").isNotNull())
    return one_per_offset(bad.select("partition", "offset", "timestamp", "key", "value", "error"))


def redelivered(envelopes: DataFrame) -> DataFrame:
    """(topic, partition, offset) held more than once, with copies and whether all are equal.

    Only keys are counted at first; contents are compared for the repeated ones alone.
    """
    key = ["topic", "partition", "offset"]
    repeated = envelopes.groupBy(*key).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
    content = F.struct(*[F.col(c) for c in envelopes.columns if c not in key])
    compared = envelopes.join(repeated, key).groupBy(*key, "copies").agg(F.min(content).alias("_lo"), F.max(content).alias("_hi"))
    return compared.select(*key, "copies", F.col("_lo").eqNullSafe(F.col("_hi")).alias("same_content"))


def producer_retries(envelopes: DataFrame) -> DataFrame:
    """Same (key, value) stored at several offsets of one partition: producer retries."""
    msgs = one_per_offset(
        envelopes.where(F.col("value").isNotNull()).select("partition", "offset", "key", "value", "timestamp")
    )
    grouped = msgs.groupBy("partition", "key", "value").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        (F.unix_millis(F.max("timestamp")) - F.unix_millis(F.min("timestamp"))).alias("span_ms"),
    )
    return grouped.where(F.col("messages") > 1)


def overwritten_keys(envelopes: DataFrame) -> DataFrame:
    """Keys written by several valid messages with different events, first and last event."""
    valid = one_per_offset(valid_events(envelopes).select("user_id", "time", "event", "partition", "offset"))
    version = F.struct("partition", "offset")
    grouped = valid.groupBy("user_id", "time").agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_distinct("event").alias("distinct_events"),
        F.min_by("event", version).alias("first_event"),
        F.max_by("event", version).alias("last_event"),
    )
    return grouped.where(F.col("distinct_events") >= 2)


def late_arrivals(envelopes: DataFrame, threshold_seconds: int = LATE_THRESHOLD_SECONDS) -> DataFrame:
    """Valid messages that reached the broker more than ``threshold_seconds`` after their time."""
    lateness = seconds_between("timestamp", "time")
    late = valid_events(envelopes).withColumn("lateness_seconds", lateness).where(
        F.col("lateness_seconds") > threshold_seconds
    )
    return one_per_offset(late.select("partition", "offset", "user_id", "time", "timestamp", "lateness_seconds"))


def hot_keys(envelopes: DataFrame, min_share: float = HOT_KEY_SHARE) -> DataFrame:
    """Users whose share of valid messages is at least ``min_share``.

    The total is a scalar subquery over the same per-user counts, so Spark reuses their
    exchange instead of computing the messages twice.
    """
    valid = one_per_offset(valid_events(envelopes).select("partition", "offset", "user_id"))
    per_user = valid.groupBy("user_id").agg(F.count(F.lit(1)).alias("messages"))
    total = per_user.select(F.sum("messages")).scalar()
    return per_user.withColumn("share", F.col("messages") / total).where(F.col("share") >= min_share)


def time_forms(envelopes: DataFrame) -> DataFrame:
    """Messages per partition and time text form: space, T, lenient, invalid or missing."""
    form = form_from_fields("time_text", F.col("time_fields"))
    forms = one_per_offset(parsed_messages(envelopes).select("partition", "offset", form.alias("form")))
    return forms.groupBy("partition", "form").agg(F.count(F.lit(1)).alias("messages"))


def partition_profile(envelopes: DataFrame) -> DataFrame:
    """Per topic partition: volume, keyed volume, offset and time range, and share of its topic.

    The share divides by a window over the per-partition rows, which are few.
    """
    msgs = envelopes.select("topic", "partition", "offset", "key", "timestamp").distinct()
    per_partition = msgs.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count("key").alias("keyed"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )
    topic_total = F.sum("messages").over(Window.partitionBy("topic"))
    return per_partition.withColumn("share", F.col("messages") / topic_total)


# ---------------------------------------------------------------- approximate


def distinct_users_hourly(envelopes: DataFrame, rsd: float | None = None) -> DataFrame:
    """Distinct users per event-time hour, as a DOUBLE estimate.

    By default the count is exact: distinct (hour, user) pairs are formed with a map-side
    combined aggregation and then counted per hour, so every row is within any relative
    error bound. With ``rsd`` a HyperLogLog++ sketch per hour is used instead; it ships one
    small sketch per hour and task, which pays off when an hour holds very many users, but
    at small counts a single register collision can exceed a few percent.
    A distinct count ignores copies, so messages are not de-duplicated first.
    """
    valid = valid_events(envelopes).select(utc_truncate("time", 3600).alias("window_start"), "user_id")
    if rsd is not None:
        return valid.groupBy("window_start").agg(
            F.approx_count_distinct("user_id", rsd).cast("double").alias("users_estimate")
        )
    pairs = valid.distinct()
    return pairs.groupBy("window_start").agg(F.count(F.lit(1)).cast("double").alias("users_estimate"))


def lateness_percentiles(envelopes: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of arrival delay per partition.

    The percentile sketch merges partial results, so a partition holding a large share of
    the topic is still aggregated map-side first.
    """
    valid = one_per_offset(
        valid_events(envelopes).select("partition", "offset", seconds_between("timestamp", "time").alias("lateness"))
    )
    q = F.percentile_approx("lateness", [0.5, 0.9, 0.99], accuracy)
    return valid.groupBy("partition").agg(F.count(F.lit(1)).alias("messages"), q.alias("_q")).select(
        "partition",
        "messages",
        F.col("_q")[0].cast("long").alias("p50"),
        F.col("_q")[1].cast("long").alias("p90"),
        F.col("_q")[2].cast("long").alias("p99"),
    )


# ---------------------------------------------------------------- jobs over a data folder


def envelope_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    return decoded_envelopes(inputs.envelopes(spark, data_dir, None))


def parse_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    return delimited_fields(inputs.envelopes(spark, data_dir))


def parse_timestamp_multi(spark: SparkSession, data_dir: str) -> DataFrame:
    return parsed_times(inputs.envelopes(spark, data_dir), strict=True)


def parse_timestamp_lenient_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return parsed_times(inputs.envelopes(spark, data_dir), strict=False)


def validate_records(spark: SparkSession, data_dir: str, mode: str = "tag") -> DataFrame:
    return validation(inputs.envelopes(spark, data_dir), mode)


def event_suffix(spark: SparkSession, data_dir: str) -> DataFrame:
    return suffixed_events(inputs.envelopes(spark, data_dir))


def typed_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    return typed_events(inputs.envelopes(spark, data_dir))


def last_write_wins_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_per_key(inputs.envelopes(spark, data_dir))


def validation_error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation_outcomes(inputs.envelopes(spark, data_dir))


def redelivered_message_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return redelivered(inputs.envelopes(spark, data_dir, None))


def producer_retry_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return producer_retries(inputs.envelopes(spark, data_dir))


def overwritten_keys_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return overwritten_keys(inputs.envelopes(spark, data_dir))


def late_arrival_report(spark: SparkSession, data_dir: str, threshold_seconds: int = LATE_THRESHOLD_SECONDS) -> DataFrame:
    return late_arrivals(inputs.envelopes(spark, data_dir), threshold_seconds)


def hot_key_share(spark: SparkSession, data_dir: str, min_share: float = HOT_KEY_SHARE) -> DataFrame:
    return hot_keys(inputs.envelopes(spark, data_dir), min_share)


def time_format_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return time_forms(inputs.envelopes(spark, data_dir))


def partition_skew_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return partition_profile(inputs.envelopes(spark, data_dir, None))


def approx_distinct_users_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_users_hourly(inputs.envelopes(spark, data_dir))


def approx_lateness_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return lateness_percentiles(inputs.envelopes(spark, data_dir))


def clustered_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest row per key with each row's position in its user, written clustered by user
    (newest first) under the run folder and read back."""
    latest = latest_per_key(inputs.envelopes(spark, data_dir)).select("user_id", "time", "event")
    path = run_dir(spark, "clustered") + "/events"
    clustered_layout(position_desc(latest), "user_id", "time").write.parquet(path)
    return spark.read.parquet(path)


def quarantine_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid messages per sender and error: the key names the sender, or else the payload."""
    invalid = parsed_messages(inputs.envelopes(spark, data_dir)).where(F.col("error").isNotNull())
    key = decode_utf8("key")
    named = F.when(F.col("time_text").isNotNull() & (F.col("user_id") != ""), F.col("user_id"))
    sender = F.when(key.isNotNull() & (key != ""), key).otherwise(named)
    messages = one_per_offset(invalid.select("partition", "offset", sender.alias("user_id"), "error"))
    return messages.groupBy("user_id", "error").agg(F.count("*").alias("messages"))
