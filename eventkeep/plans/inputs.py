"""Input tables of a data folder, read with fixed schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventkeep.plans.defaults import INGEST_TOPIC
from eventkeep.schema import ENVELOPE, LANDED_LINE, OFFSET_LOG, STORE
from eventkeep.sources.tables import read_table, table_path
from eventkeep.sources.topic import Topic, read_topic


def topic(data_dir: str, name: str = INGEST_TOPIC) -> Topic:
    """The archived topic ``name`` in ``data_dir``."""
    return Topic(name, archive=table_path(data_dir, "topic_messages"))


def envelopes(spark: SparkSession, data_dir: str, name: str | None = INGEST_TOPIC) -> DataFrame:
    """Archived envelopes of topic ``name`` (all topics when None), copies included."""
    if name is None:
        return read_table(spark, data_dir, "topic_messages", ENVELOPE)
    return read_topic(spark, topic(data_dir, name))


def event_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "event_store", STORE)


def offset_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "offset_commits", OFFSET_LOG)


def landed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landed_lines", LANDED_LINE)


def producer_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "producer_runs")
