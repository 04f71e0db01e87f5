"""An external wide-column store with a table keyed by ``((user_id), time)``.

The store's primary key makes every insert an upsert, and of two writes of a key the one with the
later write time stays. Every row is sent with a write time made from its message's place in the
topic, so the last message wins whatever batch carries it, and a batch sent again changes nothing.

:class:`WideColumnStore` reaches the store through its Spark connector, which must be on the
classpath. :class:`StandInStore` keeps the same rule in a catalog table where no store is at hand.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventkeep.operators.keyed import last_write_wins
from eventkeep.schema import KEY_COLUMNS

CONNECTOR_FORMAT = "org.apache.spark.sql.cassandra"
WRITE_TIME = "write_time"
_OFFSET_BITS = 44


def write_time() -> Column:
    """A number that orders messages by ``(partition, offset)``."""
    return F.shiftleft(F.col("partition").cast("long"), _OFFSET_BITS) + F.col("offset")


class EventStore(Protocol):
    """What a stream needs of a store; rows are ``(user_id, time, event, write_time)``."""

    def create(self, spark: SparkSession, reset: bool = False) -> None: ...

    def upsert(self, rows: DataFrame) -> None: ...


@dataclass(frozen=True)
class WideColumnStore:
    """A table of the store; ``catalog`` is the Spark catalog configured for its connector."""

    catalog: str
    keyspace: str
    table: str
    host: str | None = None
    replication: int = 1

    def statements(self, reset: bool = False) -> list[str]:
        """SQL that creates the keyspace and the table if absent, the table anew when ``reset``."""
        keyspace = f"{self.catalog}.{self.keyspace}"
        drop = [f"DROP TABLE IF EXISTS {keyspace}.{self.table}"] if reset else []
        return [
            f"CREATE DATABASE IF NOT EXISTS {keyspace} "
            f"WITH DBPROPERTIES (class='SimpleStrategy', replication_factor='{self.replication}')",
            *drop,
            f"CREATE TABLE IF NOT EXISTS {keyspace}.{self.table} (user_id STRING, time TIMESTAMP, event STRING) "
            "USING cassandra PARTITIONED BY (user_id) TBLPROPERTIES (clustering_key='time.desc')",
        ]

    def create(self, spark: SparkSession, reset: bool = False) -> None:
        for statement in self.statements(reset):
            spark.sql(statement)

    def options(self) -> dict[str, str]:
        host = {"spark.cassandra.connection.host": self.host} if self.host else {}
        return {"keyspace": self.keyspace, "table": self.table, "writetime": WRITE_TIME, **host}

    def upsert(self, rows: DataFrame) -> None:
        rows.write.format(CONNECTOR_FORMAT).options(**self.options()).mode("append").save()


@dataclass(frozen=True)
class StandInStore:
    """A catalog table with the store's key and upsert rule: the latest write time of a key stays."""

    table: str

    def create(self, spark: SparkSession, reset: bool = False) -> None:
        if "." in self.table:
            spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.table.rsplit('.', 1)[0]}")
        if reset:
            spark.sql(f"DROP TABLE IF EXISTS {self.table}")
        columns = f"user_id STRING, time TIMESTAMP, event STRING, {WRITE_TIME} BIGINT"
        spark.sql(f"CREATE TABLE IF NOT EXISTS {self.table} ({columns}) USING parquet")

    def upsert(self, rows: DataFrame) -> None:
        rows.select("user_id", "time", "event", WRITE_TIME).write.insertInto(self.table)

    def rows(self, spark: SparkSession) -> DataFrame:
        """What the store holds: one row per key."""
        spark.catalog.refreshTable(self.table)
        return last_write_wins(spark.table(self.table), KEY_COLUMNS, [WRITE_TIME])
