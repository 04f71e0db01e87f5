"""Landed text files into a keyed table, in one batch or as a file stream.

Both ways call :func:`ingest_lines`, which appends the valid lines' events with their
version ``(landed_at, file_path, line_number)`` and the invalid lines to a quarantine.
Readers keep the latest version of each ``(user_id, time)``, so drops may be ingested
together, one after the other or twice: the table reads the same.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from eventkeep.operators.keyed import last_write_wins
from eventkeep.plans.landing import LINE_KEY, LINE_VERSION, checked_lines, line_events
from eventkeep.schema import EVENT, KEY_COLUMNS, LANDED_LINE
from eventkeep.sources.landing import raw_batch_lines, read_landing, stream_landing
from eventkeep.streaming.runner import start

STORED = T.StructType(EVENT.fields + [LANDED_LINE[c] for c in LINE_VERSION])
REJECTED = T.StructType([LANDED_LINE[c] for c in (*LINE_KEY, "line")] + [T.StructField("error", T.StringType())])


@dataclass(frozen=True)
class LandingTables:
    """Catalog tables the file ingest writes: the keyed store and the quarantine."""

    store: str
    quarantine: str

    @classmethod
    def in_database(cls, database: str, prefix: str = "landed") -> "LandingTables":
        return cls(f"{database}.{prefix}_events", f"{database}.{prefix}_quarantine")


def create(spark: SparkSession, tables: LandingTables) -> None:
    """Create the two tables and their databases where they are absent."""
    for table, schema in ((tables.store, STORED), (tables.quarantine, REJECTED)):
        if "." in table:
            spark.sql(f"CREATE DATABASE IF NOT EXISTS {table.rsplit('.', 1)[0]}")
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({columns}) USING parquet")


def ingest_lines(lines: DataFrame, tables: LandingTables) -> None:
    """Upsert the events of numbered lines and quarantine the lines that break a rule."""
    # Only what is written is cached: a task reads a cached partition as a whole.
    raw = F.when(F.col("error").isNotNull(), F.col("line")).alias("line")
    checked = checked_lines(lines).select(*LINE_VERSION, *EVENT.names, raw, "error").persist()
    try:
        latest = last_write_wins(line_events(checked), KEY_COLUMNS, LINE_VERSION, keep_version=True)
        latest.select(*STORED.names).write.insertInto(tables.store)
        checked.where(F.col("error").isNotNull()).select(*REJECTED.names).write.insertInto(tables.quarantine)
    finally:
        checked.unpersist()


def ingest_folder(spark: SparkSession, folder: str, tables: LandingTables) -> None:
    """Ingest all files under ``folder`` in one batch."""
    create(spark, tables)
    ingest_lines(read_landing(spark, folder), tables)


def ingest_stream(
    spark: SparkSession,
    folder: str,
    tables: LandingTables,
    checkpoint: str,
    files_per_batch: int | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Ingest the files under ``folder`` that ``checkpoint`` has not seen, as a file stream.

    Files must appear whole (moved into the folder), since each is read once. The default
    trigger takes what has landed and returns; ``files_per_batch`` bounds a micro-batch.
    """
    create(spark, tables)

    def batch(df: DataFrame, batch_id: int) -> None:
        ingest_lines(raw_batch_lines(df), tables)

    return start(stream_landing(spark, folder, files_per_batch), "landed_files", checkpoint, batch=batch, trigger=trigger)


def scan(spark: SparkSession, tables: LandingTables) -> DataFrame:
    """The keyed table's current contents: the latest line of each (user_id, time)."""
    spark.catalog.refreshTable(tables.store)
    return last_write_wins(spark.table(tables.store), KEY_COLUMNS, LINE_VERSION)


def read_quarantine(spark: SparkSession, tables: LandingTables) -> DataFrame:
    """Quarantined lines, each once however often its file was ingested."""
    spark.catalog.refreshTable(tables.quarantine)
    return spark.table(tables.quarantine).dropDuplicates(LINE_KEY)
