"""Keyed-table operators against brute-force versions on rows built here."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from eventkeep.operators.keyed import last_write_wins, position_desc, previous_in_group, top_newest
from eventkeep.sources.store import as_of, current_rows

BASE = dt.datetime(2024, 6, 1)


def _events(spark, n=3000, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        # one hot user holds about a third of the rows; times spread over a few hours
        user = "hot" if rnd.random() < 0.33 else f"u{rnd.randrange(40)}"
        t = BASE + dt.timedelta(seconds=rnd.randrange(6 * 3600))
        rows.append((user, t, f"e{rnd.randrange(5)}", rnd.randrange(3), rnd.randrange(4), i))
    rows.append((" hot", BASE, None, 9, 0, 10**6))
    return spark.createDataFrame(rows, "user_id string, time timestamp, event string, batch_id long, partition int, offset long")


def test_last_write_wins_is_idempotent_and_order_free(spark):
    df = _events(spark)
    once = current_rows(df, keep_version=True)
    twice = current_rows(once.unionByName(df.orderBy(F.rand(1))), keep_version=True)
    assert sorted(once.collect()) == sorted(twice.collect())
    w = Window.partitionBy("user_id", "time").orderBy(F.desc("batch_id"), F.desc("partition"), F.desc("offset"))
    brute = df.withColumn("r", F.row_number().over(w)).where("r = 1").drop("r")
    assert sorted(once.collect()) == sorted(brute.select(*once.columns).collect())
    assert once.where(F.col("event").isNull()).count() == 1


def test_as_of_ignores_later_batches(spark):
    df = _events(spark)
    got = as_of(df, 1)
    brute = current_rows(df.where("batch_id <= 1"))
    assert sorted(got.collect()) == sorted(brute.collect())


def test_positions_match_row_number(spark):
    cur = current_rows(_events(spark))
    got = position_desc(cur, chunk_seconds=600)
    brute = cur.withColumn("pos", F.row_number().over(Window.partitionBy("user_id").orderBy(F.desc("time"))))
    assert sorted(got.collect()) == sorted(brute.select(*got.columns).collect())


def test_previous_matches_lag(spark):
    cur = current_rows(_events(spark))
    got = previous_in_group(cur, ["event"], chunk_seconds=600)
    w = Window.partitionBy("user_id").orderBy("time")
    brute = cur.withColumn("prev_time", F.lag("time").over(w)).withColumn("prev_event", F.lag("event").over(w))
    assert sorted(got.collect()) == sorted(brute.select(*got.columns).collect())


def test_top_newest(spark):
    cur = current_rows(_events(spark))
    got = top_newest(cur, 3)
    assert got.groupBy("user_id").count().where("count > 3").count() == 0
    hot = [r["time"] for r in got.where("user_id = 'hot'").orderBy("rank").collect()]
    assert hot == sorted([r["time"] for r in cur.where("user_id = 'hot'").collect()], reverse=True)[:3]
