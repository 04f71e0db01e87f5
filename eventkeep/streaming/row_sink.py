"""Handing every row of a stream to a user-supplied writer on the executors.

Spark calls ``open(partition_id, epoch_id)`` once per partition and micro-batch, then
``process(row)`` per row and ``close(error)``. :class:`BatchFileWriter` is a writer that
saves what it receives: one Parquet file per (batch, partition), written under a
temporary name and moved into place on success, so a retried batch replaces its own
earlier output instead of adding to it.
"""

from __future__ import annotations

import sys
import uuid

import pyarrow as pa
import pyarrow.fs as pafs
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from eventkeep.streaming.runner import BOUNDED

# The writer runs in Python workers on the executors; shipping this module by value means
# they need pyarrow and pyspark, but not this library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _filesystem(folder: str) -> tuple[pafs.FileSystem, str]:
    """Arrow's file system for a folder named as Spark names it."""
    scheme, colon, rest = folder.partition(":")
    if scheme in ("s3a", "s3n"):  # Names that only Hadoop has for the same store.
        return pafs.FileSystem.from_uri("s3:" + rest)
    if scheme == "file" and colon and not rest.startswith("//"):
        return pafs.FileSystem.from_uri("file://" + rest)
    return pafs.FileSystem.from_uri(folder)


def _arrow_type(dt: T.DataType) -> pa.DataType:
    mapping = {
        T.StringType: pa.string(),
        T.IntegerType: pa.int32(),
        T.LongType: pa.int64(),
        T.TimestampType: pa.timestamp("us", tz="UTC"),
        T.BinaryType: pa.binary(),
        T.DoubleType: pa.float64(),
        T.BooleanType: pa.bool_(),
        T.DateType: pa.date32(),
    }
    return mapping[type(dt)]


class BatchFileWriter:
    """Saves the rows it receives, one Parquet file per (batch, partition).

    Rows are buffered and written in chunks of ``chunk_rows``, so memory stays bounded
    whatever the partition's size.
    """

    def __init__(self, folder: str, schema: T.StructType, chunk_rows: int = 10000) -> None:
        self.folder = folder.rstrip("/")
        self.schema = schema
        self.chunk_rows = chunk_rows

    def open(self, partition_id: int, epoch_id: int) -> bool:
        self.fs, root = _filesystem(self.folder)
        directory = f"{root}/batch={epoch_id}"
        self.fs.create_dir(directory, recursive=True)
        self.target = f"{directory}/part-{partition_id:05d}.parquet"
        self.staging = f"{directory}/.part-{partition_id:05d}-{uuid.uuid4().hex}.inprogress"
        self.arrow_schema = pa.schema([(f.name, _arrow_type(f.dataType)) for f in self.schema.fields])
        self.writer = pq.ParquetWriter(self.staging, self.arrow_schema, filesystem=self.fs)
        self.buffer: list[Row] = []
        return True

    def _flush(self) -> None:
        if self.buffer:
            columns = {f.name: [r[f.name] for r in self.buffer] for f in self.schema.fields}
            self.writer.write_table(pa.table(columns, schema=self.arrow_schema))
            self.buffer = []

    def process(self, row: Row) -> None:
        self.buffer.append(row)
        if len(self.buffer) >= self.chunk_rows:
            self._flush()

    def close(self, error: BaseException | None) -> None:
        if error is not None:
            self.writer.close()
            self.fs.delete_file(self.staging)
            return
        self._flush()
        self.writer.close()
        self.fs.move(self.staging, self.target)


def write_rows(stream: DataFrame, writer, name: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Hand every row of ``stream`` to ``writer`` (a ForeachWriter-like object or function)."""
    trigger = trigger or BOUNDED
    query = (
        stream.writeStream.queryName(name)
        .option("checkpointLocation", checkpoint)
        .foreach(writer)
        .trigger(**trigger)
        .start()
    )
    if trigger.get("availableNow") or trigger.get("once"):
        query.awaitTermination()
    return query
