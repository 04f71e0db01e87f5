"""Shared plumbing of the training-data operators: intermediate tables and document columns."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventkeep.workspace import run_dir

#: The characters that separate words, as a regular expression class.
WHITESPACE = r"[\x20\x09-\x0D]"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new table in the shared folder and read it back.

    The result has no lineage behind it but files, so a lost executor costs a re-read and
    a loop over it does not grow its plan.
    """
    path = run_dir(df.sparkSession, f"llm/{name}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores before it until no column of ``df`` is called so."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def id_and_text(docs: DataFrame) -> DataFrame:
    """Only ``doc_id`` and ``text`` of the documents; a null text reads as the empty one."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text"))


def text_or_empty() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


def training_split(doc_id: Column, folds: int, held_out: int) -> Column:
    """True for the documents whose ``crc32`` of the id's text leaves ``held_out`` modulo ``folds``."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == held_out, F.lit(False))


def slices(batches: Iterator[pa.RecordBatch], max_bytes: int = 4 << 20) -> Iterator[tuple[list, list[bytes]]]:
    """Ids and UTF-8 texts of ``(doc_id, text)`` batches, in slices of about ``max_bytes`` of text.

    A text longer than that is a slice of its own.
    """
    for batch in batches:
        ids = batch.column(0).to_pylist()
        texts = batch.column(1).cast(pa.large_binary())
        taken_ids, taken, size = [], [], 0
        for doc_id, text in zip(ids, texts):
            raw = text.as_py()
            if taken and size + len(raw) > max_bytes:
                yield taken_ids, taken
                taken_ids, taken, size = [], [], 0
            taken_ids.append(doc_id)
            taken.append(raw)
            size += len(raw)
        if taken:
            yield taken_ids, taken
