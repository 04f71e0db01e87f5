"""From raw documents to packed training windows, one stage after the other.

``STAGES`` names the stages in order. Each takes ``(spark, docs, data_dir)`` and returns what it
keeps of ``docs``, with the same columns; the last returns the packed pieces. Every stage is
written to the shared folder and read back, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventkeep.llm import exact_dedup, packing, pii, quality, queries, simhash
from eventkeep.llm.tables import documents, stored


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose quality score reaches the threshold; rows without an id are judged as well."""
    model = quality.learn(docs, queries.learned_labels(spark, data_dir, "quality"))
    return quality.keep_good(docs, model, queries.GOOD_FROM)


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of every group of equal texts."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of every group of linked fingerprints."""
    return simhash.drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_DISTANCE)


def hide_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with pseudonyms for personal data in their texts."""
    return pii.pseudonymise(docs, queries.pseudonym_key(spark), count_as=None)


def pack_windows(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of all documents in pieces, each with its training window and place there."""
    tokenizer = queries.tokenizer_json("word_bpe_49k.json")
    return packing.pack_documents(docs, tokenizer, queries.END_ID, queries.WINDOW_TOKENS)


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", drop_copies),
    ("SimHash near-dedup", drop_near_copies),
    ("pseudonyms", hide_personal_data),
    ("packing", pack_windows),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
