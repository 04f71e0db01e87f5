"""Dropping archive copies from a message stream, in state of one bit per offset.

An archive can hold a message more than once, and the copies may arrive in different
micro-batches. Offsets of a partition are dense, so the messages already seen are kept as
one bitmap per block of :data:`BLOCK` offsets: a full block takes a few dozen bytes once
compressed, where de-duplicating on the offset keeps one state entry per message for ever.
Blocks are spread over the tasks, so a busy partition does not end in one of them.
"""

from __future__ import annotations

import sys
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

# The state function runs in Python workers, which need not have this library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Offsets per bitmap.
BLOCK = 1 << 15

MESSAGE = ["topic", "partition", "offset"]


def _first_of_each(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Rows of one block whose offset has not been seen, in this batch or an earlier one."""
    start = key[2] * BLOCK
    seen = np.zeros(BLOCK, dtype=bool)
    if state.exists:
        seen = np.unpackbits(np.frombuffer(zlib.decompress(state.get[0]), dtype=np.uint8)).astype(bool)
    for rows in chunks:
        places = rows["offset"].to_numpy() - start
        fresh = ~seen[places] & ~rows["offset"].duplicated().to_numpy()
        seen[places] = True
        yield rows[fresh].drop(columns="_block")
    state.update((zlib.compress(np.packbits(seen).tobytes()),))


def _as_text(field: T.StructField) -> bool:
    """Whether a column must travel as text: pandas would round numbers beside nulls, and
    times where the session's clock is put back."""
    return field.name not in MESSAGE and not isinstance(field.dataType, (T.StringType, T.BinaryType))


def drop_copies(stream: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset) of a stream, whichever micro-batch brings it.

    Copies are identical, so the first to arrive stands for the message. Other columns may
    be of any simple type; select only those needed, since rows pass through Python.
    """
    fields = stream.schema.fields
    packed = [
        (F.unix_micros(f.name) if isinstance(f.dataType, T.TimestampType) else F.col(f.name)).cast("string").alias(f.name)
        if _as_text(f)
        else F.col(f.name)
        for f in fields
    ]
    travelling = T.StructType([T.StructField(f.name, T.StringType() if _as_text(f) else f.dataType) for f in fields])
    blocks = stream.select(*packed, F.floor(F.col("offset") / BLOCK).alias("_block"))
    first = blocks.groupBy("topic", "partition", "_block").applyInPandasWithState(
        _first_of_each, travelling, "seen binary", "append", GroupStateTimeout.NoTimeout
    )
    return first.select(
        *[
            F.timestamp_micros(F.col(f.name).cast("long")).alias(f.name)
            if isinstance(f.dataType, T.TimestampType)
            else F.col(f.name).cast(f.dataType)
            for f in fields
        ]
    )
