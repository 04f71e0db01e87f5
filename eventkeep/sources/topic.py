"""The message topic: subscribe (as a stream or a bounded batch) and publish.

A topic is read either from a broker with Spark's Kafka source, or from an archive of its
envelopes in Parquet (for offline runs and replays). Both give the same seven envelope
columns, so everything downstream is shared.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window
from pyspark.sql.types import StructType

from eventkeep.schema import ENVELOPE


@dataclass(frozen=True)
class Topic:
    """Where a topic lives.

    ``servers`` selects a broker (``kafka.bootstrap.servers``); otherwise ``archive`` is a
    Parquet file or folder of envelopes. ``options`` pass through to the reader.
    """

    name: str  # one topic, or several separated by commas
    servers: str | None = None
    archive: str | None = None
    options: dict[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if (self.servers is None) == (self.archive is None):
            raise ValueError("a topic needs exactly one of servers or archive")


def kafka_options(topic: Topic, starting: str = "earliest") -> dict[str, str]:
    """Reader options that subscribe to the topic on its broker."""
    return {
        "kafka.bootstrap.servers": topic.servers or "",
        "subscribe": topic.name,
        "startingOffsets": starting,
        **topic.options,
    }


#: Offsets ``[start, end)`` to read by partition; None stands for the earliest and the latest message.
Ranges = Mapping[int, tuple[int | None, int | None]]


def range_options(topic: Topic, ranges: Ranges) -> dict[str, str]:
    """Batch reader options that read only ``ranges`` of one topic from its broker."""
    starts = {str(p): -2 if start is None else start for p, (start, _) in ranges.items()}
    ends = {str(p): -1 if end is None else end for p, (_, end) in ranges.items()}
    return {
        "kafka.bootstrap.servers": topic.servers or "",
        "assign": json.dumps({topic.name: sorted(ranges)}),
        "startingOffsets": json.dumps({topic.name: starts}),
        "endingOffsets": json.dumps({topic.name: ends}),
        **topic.options,
    }


def read_ranges(spark: SparkSession, topic: Topic, ranges: Ranges) -> DataFrame:
    """The messages of one topic within ``ranges``, as a bounded batch; other partitions are not read.

    On an archive the bounds are filters on ``partition`` and ``offset`` that reach the scan.
    """
    if topic.servers is not None and ranges:
        return spark.read.format("kafka").options(**range_options(topic, ranges)).load().select(*ENVELOPE.names)
    if topic.servers is not None:
        return spark.createDataFrame([], ENVELOPE)
    within = F.lit(False)
    for partition, (start, end) in sorted(ranges.items()):
        bounds = [F.col("partition") == partition]
        bounds += [F.col("offset") >= start] if start is not None else []
        bounds += [F.col("offset") < end] if end is not None else []
        within = within | reduce(lambda a, b: a & b, bounds)
    return read_topic(spark, topic).where(within)


def _is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` names a single file, on whatever file system it lies."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = where.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    return files.exists(where) and files.getFileStatus(where).isFile()


def read_if_present(spark: SparkSession, path: str, schema: StructType) -> DataFrame | None:
    """The Parquet folder, or None if there is none yet; any other error is raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def _archive_reader(spark: SparkSession, topic: Topic, stream: bool):
    reader = (spark.readStream if stream else spark.read).schema(ENVELOPE).options(**topic.options)
    path = topic.archive or ""
    if stream and _is_file(spark, path):
        # A file source watches folders; a single archived file is read through a glob
        # filter on its folder.
        folder, name = path.rsplit("/", 1)
        return reader.option("pathGlobFilter", name), folder
    return reader, path


def read_topic(spark: SparkSession, topic: Topic, stream: bool = False, starting: str = "earliest") -> DataFrame:
    """The topic's envelopes with the fixed envelope schema, from ``starting``.

    With ``stream=True`` this is an unbounded table; a new checkpoint starts at the
    earliest retained message and a reused checkpoint resumes where it stopped. Other
    topics of an archive never appear.
    """
    if topic.servers is not None:
        reader = spark.readStream if stream else spark.read
        df = reader.format("kafka").options(**kafka_options(topic, starting)).load()
        return df.select(*ENVELOPE.names)
    reader, path = _archive_reader(spark, topic, stream)
    names = [n.strip() for n in topic.name.split(",")]
    return reader.parquet(path).where(F.col("topic").isin(names))


def publish(messages: DataFrame, topic: Topic, partitions: int = 16) -> None:
    """Append messages (``value`` bytes, optional ``key`` bytes) to the topic.

    A ``topic`` column, when present, overrides ``topic.name`` per message.

    On a broker this is Spark's Kafka sink. Offline, envelopes are appended to the archive
    folder: keyed messages go to partition ``pmod(hash(key), partitions)`` and unkeyed ones
    take turns; in each topic and partition, offsets follow the archive's last one without gaps.
    """
    has_key = "key" in messages.columns
    if topic.servers is not None:
        cols = (["key"] if has_key else []) + ["value"] + (["topic"] if "topic" in messages.columns else [])
        (
            messages.select(*cols)
            .write.format("kafka")
            .option("kafka.bootstrap.servers", topic.servers)
            .option("topic", topic.name)
            .options(**topic.options)
            .save()
        )
        return
    spark = messages.sparkSession
    path = topic.archive or ""
    key = F.col("key") if has_key else F.lit(None).cast("binary")
    order = F.monotonically_increasing_id()
    partition = F.when(key.isNotNull(), F.pmod(F.hash(key), F.lit(partitions))).otherwise(F.pmod(order, F.lit(partitions)))
    new = messages.select(
        key.alias("key"),
        F.col("value").cast("binary").alias("value"),
        (F.col("topic") if "topic" in messages.columns else F.lit(topic.name)).alias("topic"),
        partition.cast("int").alias("partition"),
        order.alias("_order"),
    )
    number = F.row_number().over(Window.partitionBy("topic", "partition").orderBy("_order"))
    archived = read_if_present(spark, path, ENVELOPE)
    if archived is None:
        first = F.lit(0)
    else:
        # One row per topic partition.
        ends = archived.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("_next"))
        new = new.join(F.broadcast(ends), ["topic", "partition"], "left")
        first = F.coalesce("_next", F.lit(0))
    envelopes = new.withColumns(
        {
            "offset": (first + number - 1).cast("long"),
            "timestamp": F.current_timestamp(),
            "timestampType": F.lit(1),
        }
    )
    envelopes.select(*ENVELOPE.names).write.mode("append").parquet(path)
