"""Giving quarantined messages a second chance with a corrected parser."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventkeep.functions.text import add_suffix, decode_utf8
from eventkeep.operators.records import with_validation
from eventkeep.schema import DELIMITER
from eventkeep.sources import maintenance, quarantine, store
from eventkeep.workspace import run_dir

Correction = Callable[[Column], Column]


def commas_as_delimiters(text: Column) -> Column:
    """The payload of a sender that separates fields by commas; null where this does not apply."""
    return F.when(~text.contains(DELIMITER), F.replace(text, F.lit(","), F.lit(DELIMITER)))


def recheck(quarantined: DataFrame, correction: Correction = commas_as_delimiters) -> DataFrame:
    """Quarantined messages with ``error`` as the corrected payload gives it.

    ``user_id``, ``time`` and ``event`` (with its suffix) are set where that is null. A message that
    the correction does not apply to keeps its error.
    """
    corrected = quarantined.withColumn("text", correction(decode_utf8("value")))
    checked = with_validation(corrected.withColumnRenamed("error", "old_error"), "text")
    error = F.when(F.col("text").isNull(), F.col("old_error")).otherwise(F.col("error"))
    events = {"user_id": F.col("user_id"), "time": F.col("time"), "event": add_suffix("event")}
    valid = F.col("error").isNull()
    return checked.withColumn("error", error).select(
        *quarantined.columns, *(F.when(valid, value).alias(name) for name, value in events.items())
    )


def reprocess(
    spark: SparkSession, store_table: str, quarantine_table: str, correction: Correction = commas_as_delimiters
) -> DataFrame:
    """Store the quarantined messages that can now be read and leave the others in quarantine.

    A recovered event keeps its message's batch, partition and offset as its version, so a later
    message of the topic still wins. The keyed table is written first: stopped in between, the next
    run stores the same versions again, which changes nothing.

    Returns one row per message that was quarantined: ``partition, offset, error, user_id, time,
    event, is_current``; the last tells whether the event is what the keyed table now shows.
    """
    path = run_dir(spark, "reprocess") + "/checked"
    recheck(quarantine.read(spark, quarantine_table), correction).write.parquet(path)
    checked = spark.read.parquet(path)
    recovered = checked.where(F.col("error").isNull())
    if not recovered.isEmpty():
        store.upsert_versions(recovered, store_table)
        readable = recovered.select(*quarantine.MESSAGE)
        errors = checked.where(F.col("error").isNotNull()).select(*quarantine.MESSAGE, F.col("error").alias("new_error"))

        def unreadable(rows: DataFrame) -> DataFrame:
            rest = rows.dropDuplicates(quarantine.MESSAGE).join(readable, quarantine.MESSAGE, "left_anti")
            return rest.join(errors, quarantine.MESSAGE, "left").withColumn("error", F.coalesce("new_error", "error"))

        maintenance.rewrite(spark, quarantine_table, unreadable)
    current = store.scan(spark, store_table, keep_version=True, order=store.TOPIC_ORDER)
    shown = current.select("user_id", "time", "partition", "offset", F.lit(True).alias("shown"))
    return checked.join(shown, ["user_id", "time", "partition", "offset"], "left").select(
        "partition", "offset", "error", "user_id", "time", "event", F.coalesce("shown", F.lit(False)).alias("is_current")
    )
