"""Exact de-duplication: group by a 128-bit content hash, then compare bytes inside the groups."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventkeep.llm.tables import WHITESPACE, free_name, id_and_text, stored, text_or_empty


def without_whitespace(text: Column) -> Column:
    return F.regexp_replace(text, WHITESPACE + "+", "")


def find_copies(docs: DataFrame, content_hash: Callable[[Column], Column] = F.md5) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are copies when they are identical without white space. The longest original text
    of a group stays, then the smallest id. ``content_hash`` finds the groups; the texts
    under a hash are then compared byte for byte, so a collision never joins two texts.

    Null texts count as empty. Rows that share id and text are marked alike; a row without an
    id stays only when no copy with an id is as long. An empty table gives an empty result.
    """
    normal = id_and_text(docs).select("doc_id", F.length("text").alias("chars"), without_whitespace(F.col("text")).alias("normal"))
    hashed = normal.withColumn("hash", content_hash(F.col("normal")))
    digests = stored(hashed.select("doc_id", "chars", "hash", F.sha2("normal", 256).alias("text_sha256")), "digests")
    # Whole texts are grouping keys here: copies collapse before the shuffle.
    texts = hashed.groupBy("hash", "normal").agg(F.min("doc_id").alias("variant"))
    clashing = stored(texts.groupBy("hash").agg(F.count("*").alias("texts")).where("texts > 1").select("hash"), "clashes")
    if clashing.isEmpty():
        members = digests.withColumn("variant", F.lit(None).cast("long"))
    else:
        apart = hashed.join(clashing, "hash", "left_semi").join(texts, ["hash", "normal"]).select("doc_id", "hash", "variant")
        apart = apart.distinct().withColumnsRenamed({"doc_id": "id", "hash": "h"})
        same = digests["doc_id"].eqNullSafe(apart["id"]) & (digests["hash"] == apart["h"])
        members = digests.join(apart, same, "left").drop("id", "h")
    # Nulls order first, so a row with an id wins over one without.
    first = F.struct(F.col("chars"), (-F.col("doc_id")).alias("rank"))
    groups = stored(
        members.groupBy("hash", "variant")
        .agg(F.count("*").alias("group_size"), F.max(first).alias("first"))
        .where("group_size > 1")
        .select(F.col("hash").alias("h"), F.col("variant").alias("v"), "group_size", (-F.col("first.rank")).alias("longest")),
        "copy_groups",
    )
    same_group = (members["hash"] == groups["h"]) & members["variant"].eqNullSafe(groups["v"])
    keep_id = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("longest"))
    return members.join(groups, same_group, "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"),
        "text_sha256",
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """The documents that stay, with all their columns; of rows with the same id and text, one."""
    kept = find_copies(docs).where("kept").select(F.col("doc_id").alias("kept_id"), F.col("text_sha256").alias("kept_text"))
    kept = stored(kept, "kept")
    digest = free_name(docs, "digest")
    marked = docs.withColumn(digest, F.sha2(without_whitespace(text_or_empty()), 256))
    same = marked["doc_id"].eqNullSafe(kept["kept_id"]) & (marked[digest] == kept["kept_text"])
    rest = marked.join(kept, same, "left_semi")
    if not kept.groupBy("kept_id", "kept_text").count().where("count > 1").isEmpty():
        rest = rest.dropDuplicates(["doc_id", digest])
    return rest.drop(digest)
