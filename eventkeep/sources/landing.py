"""Landed text files: reading a landing folder as numbered lines, and cleaning lines.

Lines are read with Spark's text source (``\\n`` as the only separator, so carriage
returns stay visible). Line numbers are rebuilt without collecting a file in one task:
rows are numbered within each file split, and a small per-split table carries how many
lines earlier splits of the same file hold. ``landed_at`` is the file's modification time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventkeep.schema import LANDED_LINE

# Byte-order mark a file may start with.
BOM = "\ufeff"


def number_lines(raw: DataFrame) -> DataFrame:
    """Add 1-based line numbers to text rows that carry their split's file and start.

    ``raw`` has ``value``, ``file_path``, ``block_start``, ``landed_at`` and ``_row``, a
    ``monotonically_increasing_id`` taken in the scan, so rows of one split are consecutive.
    """
    splits = raw.groupBy("file_path", "block_start").agg(
        F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    earlier = Window.partitionBy("file_path").orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    numbered = raw.join(splits, ["file_path", "block_start"])
    return numbered.select(
        "file_path",
        (F.col("_before") + F.col("_row") - F.col("_first") + 1).alias("line_number"),
        F.col("value").alias("line"),
        "landed_at",
    )


def _raw_lines(df: DataFrame) -> DataFrame:
    return df.select(
        "value",
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.monotonically_increasing_id().alias("_row"),
    )


def read_landing(spark: SparkSession, folder: str) -> DataFrame:
    """All lines of the text files under ``folder``: file_path, line_number, line, landed_at."""
    text = spark.read.format("text").option("lineSep", "\n").option("recursiveFileLookup", "true").load(folder)
    return number_lines(_raw_lines(text)).select(*LANDED_LINE.names)


def stream_landing(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """The landing folder as a file stream of raw text rows; number them per micro-batch
    with :func:`raw_batch_lines` (each file lies in one micro-batch)."""
    reader = spark.readStream.format("text").option("lineSep", "\n").option("recursiveFileLookup", "true")
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(folder).select("value", "_metadata")


def raw_batch_lines(batch: DataFrame) -> DataFrame:
    """Numbered lines of one micro-batch of :func:`stream_landing`."""
    return number_lines(_raw_lines(batch)).select(*LANDED_LINE.names)


def cleaned(line: Column, line_number: Column) -> Column:
    """The line without one leading byte-order mark (first line only) and one trailing CR."""
    no_bom = F.when(
        (line_number == 1) & F.startswith(line, F.lit(BOM)), F.substring(line, 2, 1 << 30)
    ).otherwise(line)
    return F.regexp_replace(no_bom, "\r\\z", "")


def is_blank(text: Column) -> Column:
    """Empty or only spaces and tabs."""
    return text.rlike("^[ \t]*\\z")
