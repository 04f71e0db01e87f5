"""Payload text: decoding bytes, splitting fields, suffixing and encoding events."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventkeep.functions.timestamps import format_utc_seconds
from eventkeep.schema import DELIMITER, EVENT_SUFFIX


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_utf8(value: str | Column) -> Column:
    """Decode UTF-8 bytes to text, replacing each maximal invalid byte sequence with U+FFFD.

    A plain cast to string would keep invalid bytes inside the string; ``make_valid_utf8``
    applies the Unicode standard's recommended substitution. Null stays null.
    """
    return F.make_valid_utf8(_col(value).cast("string"))


def payload_fields(text: str | Column, delimiter: str = DELIMITER) -> Column:
    """Split payload text into its fields, as an array.

    Trailing delimiters are removed first, so ``"a;b;"`` has two fields and ``""`` has one
    empty field. Nothing is trimmed, and there is no quoting or escaping. The delimiter must
    be a single character.
    """
    if len(delimiter) != 1:
        raise ValueError("payload_fields needs a single-character delimiter")
    pattern = "\\" + delimiter if not delimiter.isalnum() else delimiter
    return F.split(F.rtrim(_col(text), F.lit(delimiter)), pattern, -1)


def add_suffix(event: str | Column, suffix: str = EVENT_SUFFIX) -> Column:
    """Append the store's suffix to an event name: ``"click"`` becomes ``"click event"``."""
    return F.concat(_col(event), F.lit(suffix))


def encode_delimited(
    user_id: str | Column,
    time: str | Column,
    event: str | Column,
    delimiter: str = DELIMITER,
) -> Column:
    """Serialise an event as UTF-8 bytes ``user;yyyy-MM-dd HH:mm:ss;event``.

    The time is rendered in UTC whatever the session time zone. Any null field makes the
    payload null (``concat`` semantics), so no field is silently shifted.
    """
    return F.encode(
        F.concat(
            _col(user_id),
            F.lit(delimiter),
            format_utc_seconds(_col(time)),
            F.lit(delimiter),
            _col(event),
        ),
        "UTF-8",
    )
