"""The training-data operators applied to the tables of a data folder.

Every function takes ``(spark, data_dir)`` and returns its operator's full result over the whole
table. Texts, token ids and spans are reduced to counts and checksums here, so that results can
be compared without carrying the texts.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventkeep.llm import (
    alignment,
    bpe,
    exact_dedup,
    katz,
    languages,
    packing,
    passages,
    periodic,
    pii,
    quality,
    simhash,
    toxicity,
    vectors,
)
from eventkeep.llm.tables import WHITESPACE, documents, id_and_text, text_or_empty, training_split

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
PASSAGE_WORDS = 50
COSINE = 0.95
WINDOW_TOKENS = 4096
END_ID = 2
#: The setting that holds the secret of the pseudonyms; one secret keeps equal values linked across runs.
KEY_SETTING = "eventkeep.pseudonym.key"


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """The content of a tokenizer file in ``folder``, by default the one ``TOKENIZER_DIR`` names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def tokenizer_json(name: str, folder: str | None = None) -> str:
    return tokenizer_file(name, folder).decode()


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    return exact_dedup.find_copies(documents(spark, data_dir))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    groups = simhash.group_near_duplicates(documents(spark, data_dir), SHINGLE_WORDS, MAX_DISTANCE)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    encoded = bpe.encode_documents(documents(spark, data_dir), tokenizer_json("byte_bpe_50k.json"))
    return encoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    pieces = packing.pack_documents(documents(spark, data_dir), tokenizer_json("word_bpe_49k.json"), END_ID, WINDOW_TOKENS)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def pseudonym_key(spark: SparkSession) -> str:
    """The session's secret; a random one where none is set, which links values within one run only."""
    return spark.conf.get(KEY_SETTING, None) or secrets.token_hex(32)


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    marked = pii.pseudonymise(documents(spark, data_dir), pseudonym_key(spark))
    return marked.select("doc_id", "text", "n_pseudonyms")


#: Labels of one document in five are never learned from, to measure accuracy on.
LABEL_FOLDS = 5
TOXIC_FROM, GOOD_FROM = 0.5, 0.3


def learned_labels(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Labels to learn from: ``(doc_id, label)``, without the held-out fold."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~training_split(F.col("doc_id"), LABEL_FOLDS, 0))
    return labels.where(F.col(name).isNotNull()).select(F.col("doc_id").cast("long").alias("doc_id"), F.col(name).alias("label"))


def _predictions(scores: DataFrame, threshold: float) -> DataFrame:
    held_out = training_split(F.col("doc_id"), LABEL_FOLDS, 0)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document; the class prior is the share of toxic labels among those learned from."""
    docs, labels = documents(spark, data_dir), learned_labels(spark, data_dir, "toxic")
    share = labels.agg(F.avg("label")).first()[0] or 0.0
    weights = toxicity.train(docs, labels.where("label = 1"), min(max(share, 1e-4), 0.5))
    return _predictions(toxicity.score(docs, weights), TOXIC_FROM)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = documents(spark, data_dir)
    model = quality.learn(docs, learned_labels(spark, data_dir, "quality"))
    return _predictions(quality.score(docs, model), GOOD_FROM)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    found = passages.remove_repeats(documents(spark, data_dir), PASSAGE_WORDS)
    kept = F.coalesce(F.sha2("kept_text", 256), "words_hash")
    return found.select("doc_id", "n_words", "n_removed", kept.alias("kept_sha256"))


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return vectors.find_similar(spark.read.parquet(f"{data_dir}/embeddings.parquet"), COSINE)


#: Language models learn from all documents but one in seven.
MODEL_FOLDS, MODEL_HELD_OUT = 7, 2


def katz_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = documents(spark, data_dir)
    held_out = training_split(F.col("doc_id"), MODEL_FOLDS, MODEL_HELD_OUT)
    model = katz.train(id_and_text(docs).where(~held_out))
    if model is None:  # With no text to learn from, every token is the one unseen word, and certain.
        words = F.size(F.filter(F.split(text_or_empty(), WHITESPACE + "+"), lambda w: w != ""))
        none, certain = F.lit(0).cast("long"), F.lit(0.0)
        return docs.select(
            "doc_id",
            held_out.alias("held_out"),
            (words + 1).cast("long").alias("n_tokens"),
            none.alias("n_known"),
            none.alias("train_tokens"),
            certain.alias("base_score"),
            certain.alias("score"),
        )
    return katz.score(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


#: Runs of fewer words than this are ordinary repetition.
RUN_WORDS = 12


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Per document: the number of periodic runs, the longest one, and checksums of all runs and of the collapsed text."""
    found = periodic.collapse_runs(docs, RUN_WORDS)
    ranked = F.transform("runs", lambda r: F.struct(r["length"], (-r["start"]).alias("start"), (-r["period"]).alias("period")))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), "")
    longest = found.withColumns({"longest": F.array_max(ranked), "runs_sha256": F.sha2(listed, 256)})
    return longest.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.period")).alias("period"),
        F.expr("longest.length * 1000 div -longest.period").alias("exponent_milli"),
        "runs_sha256",
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language; one document in five is never learned from."""
    docs = documents(spark, data_dir)
    held_out = training_split(F.col("doc_id"), LABEL_FOLDS, 0)
    profiles = languages.train(docs.where(F.col("doc_id").isNotNull() & ~held_out))
    found = languages.identify(docs, profiles)
    return found.select("doc_id", held_out.alias("held_out"), F.col("lang").alias("lang_pred"), "score")


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align a byte-level and a piece tokenizer over all documents; the groups are kept as checksums."""
    found = alignment.align_documents(
        documents(spark, data_dir),
        tokenizer_json("byte_bpe_50k.json"),
        tokenizer_file("piece_bpe_32k.model"),
        lambda groups: F.when(groups == "", "").otherwise(F.sha2(groups, 256)),
    )
    return found.withColumnRenamed("groups", "groups_sha256")
