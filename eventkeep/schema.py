"""Schemas shared by every operator.

They are stated once here and passed to readers explicitly, so no job infers a schema.
"""

from pyspark.sql import types as T

# Message envelope as a broker source delivers it (and as the archive stores it).
ENVELOPE = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# The event record every valid message becomes.
EVENT = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("time", T.TimestampType()),
        T.StructField("event", T.StringType()),
    ]
)

# Version columns that decide which write of a key is the latest.
VERSION_COLUMNS = ["batch_id", "partition", "offset"]

# The keyed table as stored: the event plus its version columns.
STORE = T.StructType(
    list(EVENT.fields)
    + [
        T.StructField("batch_id", T.LongType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
    ]
)

# Checkpoint offset log, one row per micro-batch and topic partition.
OFFSET_LOG = T.StructType(
    [
        T.StructField("query_name", T.StringType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("start_offset", T.LongType()),
        T.StructField("end_offset", T.LongType()),
        T.StructField("logged_at", T.TimestampType()),
        T.StructField("committed_at", T.TimestampType()),
    ]
)

# Lines read from landed text files.
LANDED_LINE = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("line_number", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)

# Quarantined messages keep their raw bytes and the reason they were rejected.
QUARANTINE = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("error", T.StringType()),
    ]
)

KEY_COLUMNS = ["user_id", "time"]

# Suffix the store appends to every event name.
EVENT_SUFFIX = " event"

# Field delimiter of the payload text.
DELIMITER = ";"

# Validation outcomes, in the order in which they are checked; the first that applies wins.
ERROR_CODES = ["null_payload", "missing_field", "bad_timestamp", "empty_key"]
