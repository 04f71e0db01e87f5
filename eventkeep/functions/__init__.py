"""Column expressions: text decoding, payload fields, timestamp parsing and UTC calendar helpers.

Each function takes and returns a :class:`pyspark.sql.Column`, built from Spark's own
functions only, so it runs inside whole-stage code generation on the executors.
"""

from eventkeep.functions.text import (
    add_suffix,
    decode_utf8,
    encode_delimited,
    payload_fields,
)
from eventkeep.functions.timestamps import (
    format_utc_seconds,
    parse_timestamp_lenient,
    parse_timestamp_strict,
    seconds_between,
    utc_date,
    utc_truncate,
)

__all__ = [
    "add_suffix",
    "decode_utf8",
    "encode_delimited",
    "payload_fields",
    "format_utc_seconds",
    "parse_timestamp_lenient",
    "parse_timestamp_strict",
    "seconds_between",
    "utc_date",
    "utc_truncate",
]
