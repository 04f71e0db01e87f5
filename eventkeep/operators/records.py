"""From message envelopes to validated event records.

The chain is ``decode_envelope`` -> ``parse_delimited`` -> ``validate``; ``conform`` binds
the result to the event record type. Every step is a projection, so the chain fuses into
one generated stage and works the same on batch and streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventkeep.functions.text import decode_utf8, payload_fields
from eventkeep.functions.timestamps import LENIENT_PATTERN, lenient_from_fields, strict_from_fields, time_fields
from eventkeep.schema import DELIMITER, EVENT

FIELD_NAMES = ("user_id", "time_text", "event")


def decode_envelope(df: DataFrame, keep: Sequence[str] = ("topic", "partition", "offset")) -> DataFrame:
    """Decode the payload bytes to text and keep the given envelope columns.

    ``value`` becomes a UTF-8 string with invalid bytes replaced by U+FFFD; null stays null.
    """
    return df.select(decode_utf8("value").alias("value"), *keep)


def parse_delimited(
    df: DataFrame,
    text: str = "value",
    names: Sequence[str] = FIELD_NAMES,
    delimiter: str = DELIMITER,
) -> DataFrame:
    """Add one column per payload field, plus ``_fields``, the number of fields found.

    Trailing delimiters are dropped before splitting, later fields are ignored and nothing
    is trimmed. A null text gives null fields and a null count.
    """
    parts = payload_fields(F.col(text), delimiter)
    added = {name: F.get(parts, i) for i, name in enumerate(names)}
    added["_fields"] = F.size(parts)
    return df.withColumns(added)


def first_error(text: Column, fields: Column, time_ok: Column, user_id: Column) -> Column:
    """The first record rule a message breaks, or null when it is valid.

    Rules, in order: the payload is present; it has at least three fields; the time text
    parses (``time_ok``); the user id is not empty.
    """
    return (
        F.when(text.isNull(), F.lit("null_payload"))
        .when(fields < 3, F.lit("missing_field"))
        .when(~F.coalesce(time_ok, F.lit(False)), F.lit("bad_timestamp"))
        .when(user_id == "", F.lit("empty_key"))
    )


def with_validation(df: DataFrame, text: str = "value", strict: bool = False) -> DataFrame:
    """Split and parse the payload text and add ``time`` and ``error``.

    ``time`` is the lenient parse of the second field (the strict one when ``strict``).
    Columns added: ``user_id``, ``time_text``, ``event``, ``time_fields`` (the numbers of
    the time text), ``time``, ``error``.
    """
    split = parse_delimited(df, text).withColumn("time_fields", time_fields("time_text"))
    fields = F.col("time_fields")
    parsed = split.withColumn(
        "time", strict_from_fields("time_text", fields) if strict else lenient_from_fields(fields)
    )
    # The lenient parse succeeds exactly when its pattern matches, so validity needs one
    # regular-expression test. Filters on ``error`` are pushed into the scan, and this
    # keeps them from re-evaluating the whole timestamp computation there.
    time_ok = F.col("time").isNotNull() if strict else F.col("time_text").rlike(LENIENT_PATTERN)
    return parsed.withColumn(
        "error", first_error(F.col(text), F.col("_fields"), time_ok, F.col("user_id"))
    ).drop("_fields")


def validate(df: DataFrame, mode: str = "tag", context: Sequence[str] = ("partition", "offset")) -> DataFrame:
    """Apply the record rules to a DataFrame produced by :func:`with_validation`.

    ``mode="tag"`` returns the rows unchanged, with ``error`` telling why a row is invalid.
    ``mode="fail"`` stops the job at the first invalid row with an error naming it; the
    check sits in a filter so that column pruning cannot skip it.
    """
    if mode == "tag":
        return df
    if mode != "fail":
        raise ValueError(f"unknown validation mode {mode!r}; use 'tag' or 'fail'")
    where = [F.lit("invalid record: "), F.col("error")]
    for name in context:
        if name in df.columns:
            where += [F.lit(f" {name}="), F.col(name).cast("string")]
    check = F.assert_true(F.col("error").isNull(), F.concat(*where))
    return df.where(check.isNull())


def conform(df: DataFrame, schema: T.StructType = EVENT) -> DataFrame:
    """Bind rows to a record type: exactly the schema's columns, by name, in order, cast.

    A missing column is an error rather than a column of nulls.
    """
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"columns missing for the record type: {missing}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
