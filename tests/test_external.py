"""Streaming into an external store and enriching events: results, repeats, resets and hot users."""

import datetime as dt
import random
import uuid

import pytest
from compare import data_dir, diff

from eventkeep.operators.keyed import latest_before
from eventkeep.operators.messages import parsed_messages
from eventkeep.plans import reference_sql
from eventkeep.sources.external import StandInStore, WideColumnStore
from eventkeep.sources.topic import Topic, read_topic
from eventkeep.streaming import enrichment, external_sink, jobs


@pytest.mark.parametrize(
    "job, sql",
    [
        (jobs.stream_to_external_store, reference_sql.INGESTED_TABLE),
        (jobs.external_store_upsert_export, reference_sql.INGESTED_TABLE),
        (jobs.enrich_with_stored_event, reference_sql.EVENTS_WITH_PREDECESSOR),
    ],
)
def test_jobs_match_reference(spark, job, sql):
    assert diff(job(spark, data_dir("sf0.01")), sql, data_dir("sf0.01")) is None


def _split_archive(spark, folder):
    """The sample topic in several files, each read in a batch of its own."""
    source = spark.read.parquet(data_dir("sf0.001") + "/topic_messages.parquet")
    for i, part in enumerate(source.randomSplit([1.0, 1.0, 1.0], seed=6)):
        part.coalesce(1).write.parquet(f"{folder}/archive/file{i}")
    return Topic("activity.events", archive=f"{folder}/archive/*", options={"maxFilesPerTrigger": "1"})


def test_store_takes_repeats_restarts_and_resets(spark, tmp_path):
    name = f"t_{uuid.uuid4().hex[:10]}"
    target, bad = StandInStore(f"{name}.events"), f"{name}.bad"
    topic = _split_archive(spark, tmp_path)
    external_sink.stream_to_store(spark, topic, target, bad, f"{tmp_path}/one")
    first = sorted(target.rows(spark).collect())
    assert diff(target.rows(spark), reference_sql.INGESTED_TABLE, data_dir("sf0.001")) is None
    written = spark.table(target.table).count()
    external_sink.stream_to_store(spark, topic, target, bad, f"{tmp_path}/one")
    assert spark.table(target.table).count() == written  # went on where it stopped
    messages = parsed_messages(read_topic(spark, topic))
    external_sink.send_batch(messages, 0, target, bad)
    assert sorted(target.rows(spark).collect()) == first
    external_sink.stream_to_store(spark, Topic("none", archive=topic.archive), target, bad, f"{tmp_path}/two", reset=True)
    assert target.rows(spark).isEmpty() and spark.table(bad).isEmpty()


def test_connector_statements_and_options():
    target = WideColumnStore("stores", "activity", "events", host="db1")
    create, table = target.statements()
    assert "stores.activity " in create and "IF NOT EXISTS" in table and "time.desc" in table
    assert target.statements(reset=True)[1] == "DROP TABLE IF EXISTS stores.activity.events"
    assert target.options()["writetime"] == "write_time" and target.options()["spark.cassandra.connection.host"] == "db1"


def test_micro_batches_enrich_alike(spark, tmp_path):
    topic = _split_archive(spark, tmp_path)
    versioned = spark.read.parquet(data_dir("sf0.001") + "/event_store.parquet")
    rows = enrichment.enrich_stream(spark, topic, versioned, f"{tmp_path}/out", f"{tmp_path}/ckpt")
    assert diff(rows, reference_sql.EVENTS_WITH_PREDECESSOR, data_dir("sf0.001")) is None


def test_latest_before_equals_a_lookup(spark):
    random.seed(9)
    start = dt.datetime(2024, 6, 1)

    def when():
        return start + dt.timedelta(seconds=random.choice([random.randrange(60), random.randrange(400_000)]))

    users = ["hot"] * 6 + ["a", "b"]
    history = {(random.choice(users), when()): random.choice(["x", "y", None]) for _ in range(400)}
    events = [(i, random.choice([*users, None, "new"]), when()) for i in range(400)]
    stored = spark.createDataFrame([(u, t, e) for (u, t), e in history.items()], "user_id string, time timestamp, event string")
    found = latest_before(spark.createDataFrame(events, "id int, user_id string, time timestamp"), stored, ["event"]).collect()
    assert len(found) == len(events)
    for row in found:
        before = max((t for u, t in history if u == row["user_id"] and t < row["time"]), default=None)
        assert (row["prev_time"], row["prev_event"]) == (before, history.get((row["user_id"], before)))
