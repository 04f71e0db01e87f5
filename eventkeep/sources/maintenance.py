"""Rewriting a keyed or quarantine table in place while readers and writers go on.

The new contents are written to a new folder, rows that others append meanwhile are carried over,
and then the catalog points the table to that folder in one step. Readers see the old files or the
new ones, never a part, and a rewrite that is interrupted leaves the table as it was. The old files
stay for queries that still read them; remove them when none does. A batch must not be writing at
the moment of the last step.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventkeep.functions.text import decode_utf8
from eventkeep.operators.keyed import clustered_layout, last_write_wins
from eventkeep.schema import KEY_COLUMNS, STORE, VERSION_COLUMNS
from eventkeep.sources.store import BATCH_ORDER


def rewrite(spark: SparkSession, table: str, change: Callable[[DataFrame], DataFrame]) -> None:
    """Replace the rows of a Parquet table by ``change`` of them (see module doc)."""

    def files() -> set[str]:
        spark.catalog.refreshTable(table)
        return set(spark.table(table).inputFiles())

    schema, seen = spark.table(table).schema, files()
    if not seen:
        return
    database, _, name = table.rpartition(".")
    home = spark.catalog.getDatabase(database or spark.catalog.currentDatabase()).locationUri
    folder = f"{home.rstrip('/')}/{name}-{uuid.uuid4().hex}"
    change(spark.read.schema(schema).parquet(*seen)).select(*schema.names).write.parquet(folder)
    while added := files() - seen:
        spark.read.schema(schema).parquet(*added).write.mode("append").parquet(folder)
        seen |= added
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{folder}'")
    spark.catalog.refreshTable(table)


def compact(spark: SparkSession, table: str, horizon: int | None, order: list[str] = BATCH_ORDER) -> None:
    """Remove superseded versions of batches up to ``horizon``, the last one known to be complete.

    Of those each key keeps its latest version in ``order``, the order that the table is read in;
    later batches may be redone, so they keep all theirs and supersede nothing. Rows are laid out by
    user, newest first, which lets a read of one user skip the other files.
    """

    def compacted(rows: DataFrame) -> DataFrame:
        complete = F.col("batch_id") <= F.lit(horizon).cast("long")
        latest = last_write_wins(rows.where(complete), KEY_COLUMNS, order, keep_version=True).select(*STORE.names)
        open_rows = rows.where(~F.coalesce(complete, F.lit(False))).select(*STORE.names).distinct()
        return clustered_layout(latest.unionByName(open_rows))

    rewrite(spark, table, compacted)


def tombstones(messages: DataFrame) -> DataFrame:
    """``(user_id, erased_until)``: users whose erasure the topic asks for, by a key without a value."""
    asked = messages.where(F.col("value").isNull() & (F.octet_length("key") > 0))
    return asked.groupBy(decode_utf8("key").alias("user_id")).agg(F.max("timestamp").alias("erased_until"))


def erase_users(spark: SparkSession, table: str, messages: DataFrame) -> None:
    """Carry out the erasures that ``messages`` (topic envelopes) ask for.

    Every version of a named user goes if its message reached the broker no later than the user's
    latest tombstone, or is no longer retained and therefore older.
    """
    asked = tombstones(messages)
    arrivals = messages.select("partition", "offset", "timestamp").distinct()

    def spared(rows: DataFrame) -> DataFrame:
        named = rows.join(asked, "user_id")
        later = named.join(arrivals, ["partition", "offset"]).where(F.col("timestamp") > F.col("erased_until"))
        others = rows.join(asked, "user_id", "left_anti")
        return others.select(*STORE.names).unionByName(later.select(*STORE.names))

    rewrite(spark, table, spared)
