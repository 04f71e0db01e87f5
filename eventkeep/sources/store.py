"""The keyed per-user event table: bootstrap, versioned upsert, scan and snapshot.

Parquet tables have no primary key and no ``MERGE``, so an upsert appends rows together
with their version columns ``(batch_id, partition, offset)`` and every read keeps the
latest version of each ``(user_id, time)``. Writing a batch again with the same batch id
appends identical rows and changes nothing a reader sees. Writes cost the size of the
batch; for read-heavy use, :func:`write_snapshot` materialises the current rows once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventkeep.operators.keyed import clustered_layout, last_write_wins, position_desc
from eventkeep.schema import KEY_COLUMNS, STORE, VERSION_COLUMNS

# Orders in which versions of a key compete. Batch order lets a later batch win; topic
# order lets the later message of the topic win whatever batch carried it, so a table
# ingested in one batch or in many micro-batches reads the same.
BATCH_ORDER = VERSION_COLUMNS
TOPIC_ORDER = ["partition", "offset", "batch_id"]

_DDL = ", ".join(f"`{f.name}` {f.dataType.simpleString().upper()}" for f in STORE.fields)


def bootstrap(spark: SparkSession, table: str, reset: bool = False) -> None:
    """Create the table's database and the table if absent; drop it first when ``reset``.

    The table is managed, so dropping it also removes its files. A reset table must be
    fed from a new stream checkpoint, since batch ids restart with the checkpoint.
    """
    if "." in table:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {table.rsplit('.', 1)[0]}")
    if reset:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({_DDL}) USING parquet")


def versioned_rows(events: DataFrame, batch_id: int | None = None) -> DataFrame:
    """Rows in the stored layout: the event plus version columns.

    ``events`` carries ``user_id, time, event, partition, offset`` (and ``batch_id`` unless
    one is given). Within the batch only the latest row per key is kept.
    """
    if batch_id is not None:
        events = events.withColumn("batch_id", F.lit(batch_id).cast("long"))
    rows = events.select(*STORE.names)
    return last_write_wins(rows, KEY_COLUMNS, VERSION_COLUMNS, keep_version=True).select(*STORE.names)


def append_versions(rows: DataFrame, table: str) -> None:
    """Append rows that already carry version columns to the table."""
    rows.select(*[F.col(f.name).cast(f.dataType) for f in STORE.fields]).write.insertInto(table)


def upsert(events: DataFrame, table: str, batch_id: int) -> None:
    """Upsert one batch: later writes of a key replace earlier ones on every read."""
    append_versions(versioned_rows(events, batch_id), table)


def upsert_versions(events: DataFrame, table: str) -> None:
    """Upsert events that carry their own ``batch_id`` (one or several batches)."""
    append_versions(versioned_rows(events), table)


def current_rows(versioned: DataFrame, keep_version: bool = False, order: list[str] = BATCH_ORDER) -> DataFrame:
    """One row per (user_id, time) of a versioned table: the latest version in ``order`` wins."""
    return last_write_wins(versioned, KEY_COLUMNS, order, keep_version=keep_version)


def scan(spark: SparkSession, table: str, keep_version: bool = False, order: list[str] = BATCH_ORDER) -> DataFrame:
    """The table's current contents, including files written since the session last read it."""
    spark.catalog.refreshTable(table)
    return current_rows(spark.table(table), keep_version=keep_version, order=order)


def as_of(versioned: DataFrame, batch_id: int) -> DataFrame:
    """The table as it stood after ``batch_id``: later and part-written batches are ignored.

    The batch filter is applied before the aggregation, so it reaches the Parquet scan.
    """
    return current_rows(versioned.where(F.col("batch_id") <= F.lit(batch_id)))


def with_position(current: DataFrame) -> DataFrame:
    """Current rows plus ``pos``: 1 for each user's newest row, then 2, 3, ..."""
    return position_desc(current, "user_id", "time", "pos")


def write_snapshot(current: DataFrame, path: str, partitions: int | None = None) -> None:
    """Write current rows (with ``pos``) as a compact Parquet table clustered by user.

    Files keep each user's rows together, newest first; a very active user spans several
    consecutive files instead of one.
    """
    laid_out = clustered_layout(with_position(current), "user_id", "time", partitions)
    laid_out.select("user_id", "time", "event", "pos").write.mode("errorifexists").parquet(path)
