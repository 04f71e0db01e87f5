"""Copies of a message count once, whichever micro-batches bring them."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from eventkeep.operators.messages import distinct_offsets
from eventkeep.schema import ENVELOPE
from eventkeep.streaming.copies import BLOCK, drop_copies
from eventkeep.streaming.row_sink import _filesystem
from eventkeep.streaming.runner import start


def _message(partition, offset):
    # Made up for the test: every fifth payload is null, and times reach far into the future.
    value = None if offset % 5 == 0 else f"u{offset}".encode()
    at = None if offset % 7 == 0 else dt.datetime(2024, 11, 3, 5, 30) + dt.timedelta(days=offset % 900000, microseconds=offset % 997)
    return None, value, "t", partition, offset, at, 0


def test_copies_in_other_batches_are_dropped_and_columns_survive(spark, tmp_path):
    rnd = random.Random(1)
    offsets = [0, 1, BLOCK - 1, BLOCK, 3 * BLOCK + 5, 8_000_000_000] + rnd.sample(range(2, 2 * BLOCK), 300)
    messages = [_message(p, o) for p in (0, 1) for o in offsets]
    for part in range(4):  # Each file is a micro-batch; messages are in several of them, or twice in one.
        chosen = messages if part == 3 else rnd.choices(messages, k=400)
        frame = spark.createDataFrame(chosen, ENVELOPE).coalesce(1)
        frame.write.parquet(f"{tmp_path}/in/{part}")
    stream = spark.readStream.schema(ENVELOPE).option("maxFilesPerTrigger", 1).parquet(f"{tmp_path}/in/*")
    columns = ["topic", "partition", "offset", "value", "timestamp", "size"]
    sized = stream.withColumn("size", F.octet_length("value")).select(*columns)
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")  # An hour that comes twice is in the data.
    try:
        start(drop_copies(sized), "copies", f"{tmp_path}/checkpoint", path=f"{tmp_path}/out")
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    got = spark.read.parquet(f"{tmp_path}/out")
    expected = spark.read.schema(ENVELOPE).parquet(f"{tmp_path}/in/*").distinct()
    expected = expected.withColumn("size", F.octet_length("value")).select(*columns)
    assert got.count() == len(messages)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    assert got.schema == expected.schema


def test_state_is_a_few_entries_for_many_messages(spark, tmp_path):
    spark.range(100_000).select(F.lit("t").alias("topic"), F.lit(0).alias("partition"), F.col("id").alias("offset")).write.parquet(
        f"{tmp_path}/in"
    )
    stream = spark.readStream.schema("topic string, partition int, offset long").parquet(f"{tmp_path}/in")
    query = start(drop_copies(stream), "dense", f"{tmp_path}/checkpoint", path=f"{tmp_path}/out")
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == -(-100_000 // BLOCK)


def test_row_writer_takes_the_names_spark_gives_folders(tmp_path):
    assert _filesystem(f"file:{tmp_path}")[1] == str(tmp_path)
    fs, path = _filesystem("s3a://bucket/folder?region=eu-west-1")
    assert (fs.type_name, path) == ("s3", "bucket/folder")


def test_distinct_offsets_are_those_of_the_messages(spark):
    rnd = random.Random(2)
    dense, sparse = range(1000, 1200), [rnd.randrange(1 << 62) for _ in range(200)]
    rows = [(t, p, o) for t in ("t", "u") for p in (0, 1, None) for o in [0, 63, 64, None, *dense, *sparse] if rnd.random() < 0.8]
    messages = spark.createDataFrame(rows + rows[::2], "topic string, partition int, offset long").repartition(5)
    assert sorted(map(str, distinct_offsets(messages, "topic", "partition").collect())) == sorted(
        map(str, messages.distinct().collect())
    )
    assert sorted(map(str, distinct_offsets(messages).collect())) == sorted(map(str, messages.drop("topic").distinct().collect()))


def _shuffled_rows(node) -> int:
    """Rows written to all exchanges of a plan that has run."""
    kind = node.getClass().getSimpleName()
    if kind == "AdaptiveSparkPlanExec":
        return _shuffled_rows(node.executedPlan())
    if kind.endswith("QueryStageExec"):
        return _shuffled_rows(node.plan())
    written = node.metrics().get("shuffleRecordsWritten")
    children = node.children()
    below = sum(_shuffled_rows(children.apply(i)) for i in range(children.size()))
    return below + (written.get().value() if written.isDefined() else 0)
