"""The keyed table: resetting it, and the order in which a snapshot's files hold its rows."""

from __future__ import annotations

import uuid

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from eventkeep.sources import store


def _events(spark, users, rows):
    at = F.timestamp_seconds(F.lit(1_700_000_000) + F.col("id"))
    user = F.when(F.col("id") % 3 == 0, "hot").otherwise(F.concat(F.lit("user"), F.col("id") % users))
    return spark.range(rows).select(
        user.alias("user_id"), at.alias("time"), F.lit("e").alias("event"), F.lit(0).alias("partition"), F.col("id").alias("offset")
    )


def test_reset_empties_a_table_that_holds_rows_and_creation_keeps_them(spark):
    table = f"t_{uuid.uuid4().hex[:10]}.events"
    store.bootstrap(spark, table)
    store.upsert(_events(spark, 5, 30), table, 0)
    store.bootstrap(spark, table)
    assert store.scan(spark, table).count() == 30
    store.bootstrap(spark, table, reset=True)
    assert store.scan(spark, table).count() == 0
    store.upsert(_events(spark, 5, 7), table, 0)
    assert store.scan(spark, table).count() == 7


def test_snapshot_files_hold_each_user_together_newest_first(spark, tmp_path):
    store.write_snapshot(_events(spark, 40, 3000).select("user_id", "time", "event"), f"{tmp_path}/snapshot", partitions=6)
    files = sorted((tmp_path / "snapshot").glob("part-*.parquet"))
    assert len(files) > 3
    rows = [r for f in files for r in pq.read_table(f).to_pylist()]
    keys = [(r["user_id"], -r["time"].timestamp()) for r in rows]
    assert len(rows) == 3000 and keys == sorted(keys)
    assert [r["pos"] for r in rows if r["user_id"] == "hot"] == list(range(1, 1001))
