"""Timestamp parsing and UTC calendar arithmetic.

All functions here are independent of ``spark.sql.session.timeZone``: they work on epoch
seconds and calendar dates, never on wall-clock rendering in the session's zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The lenient parser accepts this prefix: optional blanks, a four-digit year, then month,
# day, hour, minute and second of one or two digits, with a space or 'T' between date and
# time. Anything after the seconds (fractions, zone offsets, words) is ignored.
LENIENT_PATTERN = (
    r"^[ \t]*(\d{4})-(\d{1,2})-(\d{1,2})[ T][ \t]*(\d{1,2}):(\d{1,2}):(\d{1,2})(?!\d)"
)

# The strict parser accepts exactly yyyy-MM-dd HH:mm:ss or yyyy-MM-dd'T'HH:mm:ss.
STRICT_PATTERN = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}\z"

SECONDS_PER_DAY = 86400


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def time_fields(text: str | Column) -> Column:
    """The six numbers of the lenient prefix as ``array<int>`` (empty when it does not match).

    Parsing first materialises this array in its own column (see
    :func:`eventkeep.operators.records.with_validation`), so the regular expression runs
    once per row however many fields are read from it.
    """
    matched = F.regexp_extract(_col(text), LENIENT_PATTERN, 0)
    return F.transform(F.regexp_extract_all(matched, F.lit(r"(\d+)"), 1), lambda x: x.cast("int"))


def _fields(arr: Column) -> list[Column]:
    return [F.get(arr, i) for i in range(6)]


def _epoch_seconds(y: Column, mo: Column, d: Column, h: Column, mi: Column, s: Column) -> Column:
    """Seconds since the epoch of 1 January of year y plus the other fields as offsets.

    Months, days, hours, minutes and seconds are added to 00:00:00 UTC on 1 January, so
    out-of-range values roll over (day 36 of May is 5 June, hour 24 the next midnight).
    """
    first_of_month = F.add_months(F.make_date(y, F.lit(1), F.lit(1)), mo - 1)
    days = F.unix_date(F.date_add(first_of_month, d - 1)).cast("long")
    return (
        days * SECONDS_PER_DAY
        + h.cast("long") * 3600
        + mi.cast("long") * 60
        + s.cast("long")
    )


def _lenient(fields: Column) -> Column:
    y, mo, d, h, mi, s = _fields(fields)
    return F.when(y.isNotNull(), F.timestamp_seconds(_epoch_seconds(y, mo, d, h, mi, s)))


def lenient_from_fields(fields: Column) -> Column:
    """The lenient timestamp from :func:`time_fields`, or null when there are none.

    The fields are bound once through a one-element ``transform``: when the optimizer
    inlines this expression (for example into a filter pushed to the scan), the regular
    expression behind ``fields`` still runs once per row rather than once per field.
    """
    return F.transform(F.array(fields), _lenient)[0]


def strict_from_fields(text: str | Column, fields: Column) -> Column:
    """The strict timestamp from the text and its :func:`time_fields`, or null."""
    t = _col(text)
    y, mo, d, h, mi, s = _fields(fields)
    first_of_month = F.add_months(F.make_date(y, F.lit(1), F.lit(1)), mo - 1)
    real_day = F.dayofmonth(F.date_add(first_of_month, d - 1)) == d
    valid = (
        t.rlike(STRICT_PATTERN)
        & mo.between(1, 12)
        & (d >= 1)
        & real_day
        & (h <= 23)
        & (mi <= 59)
        & (s <= 59)
    )
    return F.when(valid, F.timestamp_seconds(_epoch_seconds(y, mo, d, h, mi, s)))


def parse_timestamp_lenient(text: str | Column) -> Column:
    """Parse time text leniently, as a lenient ``SimpleDateFormat`` does.

    Accepts unpadded fields and leading blanks, ignores trailing text and rolls overflowing
    fields forward. Returns a TIMESTAMP (UTC instant, whole seconds) or null.
    """
    return lenient_from_fields(time_fields(text))


def parse_timestamp_strict(text: str | Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` or ``yyyy-MM-dd'T'HH:mm:ss`` exactly, in UTC.

    The whole text must match, with two-digit fields, a real calendar date and a clock
    between 00:00:00 and 23:59:59; anything else gives null.
    """
    return strict_from_fields(text, time_fields(text))


def timestamp_form(text: str | Column) -> Column:
    """Which form a time text has: 'space' or 'T' (strict), 'lenient', 'invalid', or 'missing'."""
    t = _col(text)
    return form_from_fields(t, time_fields(t))


def form_from_fields(text: str | Column, fields: Column) -> Column:
    """:func:`timestamp_form` from the text and its already extracted fields."""
    t = _col(text)
    strict = strict_from_fields(t, fields)
    return (
        F.when(t.isNull(), F.lit("missing"))
        .when(strict.isNotNull() & (F.substring(t, 11, 1) == "T"), F.lit("T"))
        .when(strict.isNotNull(), F.lit("space"))
        .when(lenient_from_fields(fields).isNotNull(), F.lit("lenient"))
        .otherwise(F.lit("invalid"))
    )


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / SECONDS_PER_DAY).cast("int"))


def utc_truncate(ts: str | Column, seconds: int) -> Column:
    """Truncate a timestamp down to a multiple of ``seconds`` since the epoch (UTC).

    ``seconds=3600`` gives the UTC hour and ``60`` the minute. Sub-second parts are dropped.
    """
    secs = F.unix_seconds(_col(ts))
    return F.timestamp_seconds(secs - F.pmod(secs, F.lit(seconds)))


def seconds_between(later: str | Column, earlier: str | Column) -> Column:
    """Whole seconds from ``earlier`` to ``later``, rounded down (negative when earlier is later)."""
    micros = F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))
    return F.floor(micros / 1_000_000).cast("long")


def format_utc_seconds(ts: str | Column) -> Column:
    """Render a timestamp as ``yyyy-MM-dd HH:mm:ss`` in UTC, without fraction."""
    secs = F.unix_seconds(_col(ts))
    of_day = F.pmod(secs, F.lit(SECONDS_PER_DAY))

    def two(x: Column) -> Column:
        return F.lpad(x.cast("string"), 2, "0")

    return F.concat(
        utc_date(ts).cast("string"),
        F.lit(" "),
        two(F.floor(of_day / 3600)),
        F.lit(":"),
        two(F.floor(F.pmod(of_day, F.lit(3600)) / 60)),
        F.lit(":"),
        two(F.pmod(of_day, F.lit(60))),
    )
