"""Topic messages: selecting one topic, parsing payloads, and one row per (partition, offset).

An archived topic can hold the same message more than once (redelivery); such copies are
identical rows, so any one of them stands for the message. Parsing happens before the
de-duplication, and callers project and filter before it too, so the shuffle that removes
copies carries only the columns a report needs, never the raw payloads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventkeep.functions.text import decode_utf8
from eventkeep.operators.records import with_validation
from eventkeep.schema import EVENT

MESSAGE_KEY = ["partition", "offset"]

#: Bits of a number.
_BITS = 64


def of_topic(envelopes: DataFrame, topic: str | None) -> DataFrame:
    """Envelopes of one topic (all topics when ``topic`` is None); pushed down to the scan."""
    return envelopes if topic is None else envelopes.where(F.col("topic") == F.lit(topic))


def parsed_messages(envelopes: DataFrame, topic: str | None = None, strict: bool = False) -> DataFrame:
    """Envelopes of ``topic`` with the payload decoded, split, parsed and checked.

    Keeps every envelope column (``value`` stays bytes) and adds ``text``, ``user_id``,
    ``time_text``, ``event``, ``time`` and ``error``. Copies are not removed here; see
    :func:`one_per_offset`.
    """
    decoded = of_topic(envelopes, topic).withColumn("text", decode_utf8("value"))
    return with_validation(decoded, text="text", strict=strict)


def valid_events(envelopes: DataFrame, topic: str | None = None) -> DataFrame:
    """Valid messages as ``(user_id, time, event, partition, offset, timestamp)``, copies kept."""
    return parsed_messages(envelopes, topic).where(F.col("error").isNull()).select(
        "user_id", "time", "event", "partition", "offset", "timestamp"
    )


def to_write(parsed: DataFrame, *keep: str) -> DataFrame:
    """What an ingest writes of parsed messages, to be cached while it writes several tables.

    A valid message keeps its event, an invalid one its raw bytes and error, as the struct
    ``rejected``; ``keep`` names columns that both keep. A task reads a cached partition as a
    whole, so payloads and intermediate fields of valid messages would make it several times
    larger. See :func:`accepted` and :func:`rejected`.
    """
    is_valid = F.col("error").isNull()
    event = [F.when(is_valid, F.col(f.name)).alias(f.name) for f in EVENT.fields]
    raw = F.when(~is_valid, F.struct("timestamp", "key", "value", "error")).alias("rejected")
    return parsed.select("topic", *MESSAGE_KEY, *keep, *event, raw)


def accepted(written: DataFrame) -> DataFrame:
    """The valid ones of the messages that :func:`to_write` gives."""
    return written.where(F.col("rejected").isNull()).drop("rejected")


def rejected(written: DataFrame) -> DataFrame:
    """The invalid ones of the messages that :func:`to_write` gives, with their bytes and error."""
    return written.where(F.col("rejected").isNotNull()).select("*", "rejected.*").drop("rejected")


def one_per_offset(df: DataFrame) -> DataFrame:
    """One row per message: drops archive copies.

    Copies of a message are identical rows, so every column derived from a message is the
    same in all its copies and a plain ``distinct`` keeps one row per (partition, offset).
    It plans as a hash aggregate on those columns, combined map-side, where de-duplicating
    on the key alone would need a sort-based ``first`` of every other column. ``df`` must
    hold only columns derived from the message (and its key columns). Project and filter
    before calling this so the exchange moves as little as possible.
    """
    return df.distinct()


def distinct_offsets(messages: DataFrame, *keys: str) -> DataFrame:
    """``(*keys, offset)`` of every message once, where ``keys`` (by default the partition) tell its log.

    Neighbouring offsets are collected as the bits of one number: a log is mostly gapless, and
    one entry per message would take a task far more memory than the compressed offsets it reads.
    """
    log = keys or ("partition",)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("offset").bitwiseAND(F.lit(_BITS - 1)).cast("int"))
    blocks = messages.groupBy(*log, F.shiftright("offset", _BITS.bit_length() - 1).alias("_block")).agg(
        # A null offset stays one row.
        F.coalesce(F.bit_or(bit), F.lit(1)).alias("_held")
    )
    places = blocks.withColumn("_place", F.explode(F.sequence(F.lit(0), F.lit(_BITS - 1))))
    held = places.where(F.getbit("_held", "_place") == 1)
    return held.select(*log, (F.col("_block") * _BITS + F.col("_place")).alias("offset"))
