"""Jobs over landed lines: file hygiene, quarantine, and the keyed table they produce.

Lines are cleaned (one leading byte-order mark on line 1 and one trailing carriage
return removed), blank lines are skipped, and the rest follow the same record rules as
topic messages. Among valid lines, the one with the greatest
``(landed_at, file_path, line_number)`` wins each ``(user_id, time)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventkeep.functions.text import add_suffix
from eventkeep.operators.keyed import last_write_wins
from eventkeep.operators.records import with_validation
from eventkeep.plans import inputs
from eventkeep.sources.landing import BOM, cleaned, is_blank

LINE_KEY = ["file_path", "line_number"]
LINE_VERSION = ["landed_at", "file_path", "line_number"]


def checked_lines(lines: DataFrame) -> DataFrame:
    """Distinct non-blank lines, cleaned and checked: adds user_id, time, event, error."""
    distinct = lines.dropDuplicates(LINE_KEY)
    clean = distinct.withColumn("_clean", cleaned(F.col("line"), F.col("line_number")))
    return with_validation(clean.where(~is_blank(F.col("_clean"))), text="_clean")


def quarantined_lines(lines: DataFrame) -> DataFrame:
    """Lines that break a record rule: file_path, line_number, raw line, error."""
    return checked_lines(lines).where(F.col("error").isNotNull()).select(*LINE_KEY, "line", "error")


def line_events(checked: DataFrame) -> DataFrame:
    """The valid lines' events as stored (suffixed), each with the version of its line."""
    valid = checked.where(F.col("error").isNull())
    return valid.select("user_id", "time", add_suffix("event").alias("event"), *LINE_VERSION)


def keyed_from_lines(lines: DataFrame) -> DataFrame:
    """The keyed table the valid lines produce: latest line per (user_id, time), suffixed."""
    return last_write_wins(line_events(checked_lines(lines)), ["user_id", "time"], LINE_VERSION)


def file_hygiene(lines: DataFrame) -> DataFrame:
    """Per file: landings, distinct lines, blank lines, BOM, CRLF lines, first landing."""
    landings = lines.where(F.col("line_number") == 1).groupBy("file_path").agg(
        F.count(F.lit(1)).alias("landings")
    )
    distinct = lines.dropDuplicates(LINE_KEY)
    # Joined files can carry a mark in front of any line, so every line is read as a first one here.
    clean = cleaned(F.col("line"), F.lit(1))
    stats = distinct.groupBy("file_path").agg(
        F.count_distinct("line_number").alias("lines"),
        F.count(F.when(is_blank(clean), 1)).alias("blank_lines"),
        F.coalesce(F.max((F.col("line_number") == 1) & F.startswith("line", F.lit(BOM))), F.lit(False)).alias("has_bom"),
        F.count(F.when(F.endswith("line", F.lit("\r")), 1)).alias("crlf_lines"),
        F.min("landed_at").alias("first_landed"),
    )
    return stats.join(landings, "file_path", "left").select(
        "file_path",
        F.coalesce("landings", F.lit(0)).cast("long").alias("landings"),
        "lines",
        "blank_lines",
        "has_bom",
        "crlf_lines",
        "first_landed",
    )


# ---------------------------------------------------------------- jobs over a data folder


def landed_line_hygiene(spark: SparkSession, data_dir: str) -> DataFrame:
    return file_hygiene(inputs.landed_lines(spark, data_dir))


def landed_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return quarantined_lines(inputs.landed_lines(spark, data_dir))
