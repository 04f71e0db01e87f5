"""SimHash near-duplicates, found by hashing balls of fingerprints that meet in the middle.

Two fingerprints ``d`` bits apart have a common neighbour within ``d / 2`` bits of both, so
every fingerprint emits all its variants within that radius and equal variants bring the pairs
together. Members of one such bucket are at most ``2 * (d // 2)`` bits apart, so they are linked
to the bucket's smallest member instead of pairwise.

An odd ``d`` leaves one bit that the radius does not cover. Of the two halves of the bits, one
holds at most ``d // 2`` of the ``d`` differences: there, every fingerprint emits its half as it
is and all variants of it within the radius, and pairs that meet are verified by their distance.
Only fingerprints that are not connected yet are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventkeep.llm.components import connected_components
from eventkeep.llm.tables import id_and_text, slices, stored

HASH_SEED = 42
#: Fingerprints whose variants one task lists; each has up to 65 of them at a radius of one bit.
FINGERPRINTS_PER_TASK = 1 << 15
_BITS = 64
_STEP = 1 << 16


def fingerprint(text: bytes, shingle_words: int) -> int:
    """The 64-bit SimHash of a text's word shingles: a bit is set if over half of them set it."""
    words = text.lower().split()
    if not words:
        return 0
    columns = [words[i:] for i in range(min(shingle_words, len(words)))]
    shingles = map(b" ".join, zip(*columns))
    total = len(words) - len(columns) + 1
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles), "<u8", total)
    votes = np.zeros(_BITS, np.int64)
    for start in range(0, total, _STEP):
        part = hashes[start : start + _STEP]
        votes += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    bits = np.packbits(votes * 2 > total, bitorder="little")
    return int(bits.view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``(doc_id, fp)``, the fingerprint as a signed long. ASCII letters are lower-cased."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in slices(batches):
            found = [fingerprint(text, shingle_words) for text in texts]
            yield pa.record_batch({"doc_id": pa.array(ids, pa.int64()), "fp": pa.array(found, pa.int64())})

    return id_and_text(docs).mapInArrow(hashed, "doc_id long, fp long")


def _spread(fps: DataFrame) -> DataFrame:
    """The fingerprints over enough tasks: a few small files of them grow by their variants."""
    tasks = max(fps.sparkSession.sparkContext.defaultParallelism, fps.count() // FINGERPRINTS_PER_TASK + 1)
    return fps.repartition(tasks, "fp")


def _masks(bits: range, radius: int) -> Column:
    """All values with at most ``radius`` of the given bits set, as one literal array."""
    values = [sum(1 << b for b in chosen) for r in range(radius + 1) for chosen in combinations(bits, r)]
    return F.array(*(F.lit(v - (1 << _BITS) if v >> (_BITS - 1) else v).cast("long") for v in values))


def _variants(fps: DataFrame, bits: range, radius: int) -> DataFrame:
    return fps.withColumn("mask", F.explode(_masks(bits, radius))).withColumn("key", F.col("key").bitwiseXOR(F.col("mask"))).drop("mask")


def _ball_links(fps: DataFrame, radius: int) -> DataFrame:
    """Links from fingerprints to the smallest one sharing a variant within ``radius`` bits."""
    balls = _variants(fps.withColumn("key", F.col("fp")), range(_BITS), radius)
    met = balls.groupBy("key").agg(F.min("fp").alias("first"), F.max("fp").alias("last")).where("first <> last")
    return balls.join(met, "key").where("fp <> first").select(F.col("fp").alias("a"), F.col("first").alias("b"))


def _half_links(fps: DataFrame, distance: int) -> DataFrame:
    """Verified links at up to ``distance`` bits between fingerprints of different ``part``."""
    found = None
    for low in (0, _BITS // 2):
        half = range(low, low + _BITS // 2)
        keep = ((1 << _BITS // 2) - 1) << low
        kept_bits = F.lit(keep - (1 << _BITS) if keep >> (_BITS - 1) else keep).cast("long")
        plain = fps.withColumn("key", F.col("fp").bitwiseAND(kept_bits))
        near = _variants(plain, half, distance // 2)
        parts = near.groupBy("key").agg(F.min("part").alias("p"), F.max("part").alias("q")).where("p <> q").select("key")
        mixed = stored(near.join(parts, "key", "left_semi"), "half_variants")
        right = plain.select("key", F.col("fp").alias("b"), F.col("part").alias("part_b"))
        close = F.bit_count(F.col("fp").bitwiseXOR(F.col("b"))) <= distance
        links = mixed.join(right, "key").where((F.col("part") != F.col("part_b")) & close).select(F.col("fp").alias("a"), "b")
        found = links if found is None else found.unionByName(links)
    return found


def group_near_duplicates(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """``(doc_id, fp, component_id)``: the smallest id reachable over links of at most ``max_distance`` bits.

    Equal fingerprints are one node, however many documents share it. Null and blank texts
    have the fingerprint zero and link like any other. Rows without an id get the component of
    their text and never name one, unless the whole component has no id. Repeated rows are
    answered once each; an empty table gives an empty result.
    """
    marked = stored(fingerprints(docs, shingle_words), "fingerprints")
    nodes = stored(marked.groupBy("fp").agg(F.min("doc_id").alias("smallest")), "nodes")
    fps = _spread(nodes.select("fp"))
    links = stored(_ball_links(fps, max_distance // 2).distinct(), "ball_links")
    if max_distance % 2:
        parts = connected_components(links).withColumnsRenamed({"node": "fp", "component": "part"})
        parted = stored(fps.join(parts, "fp", "left").select("fp", F.coalesce("part", "fp").alias("part")), "parts")
        links = links.unionByName(_half_links(_spread(parted), max_distance))
    parts = connected_components(links).withColumnsRenamed({"node": "fp", "component": "part"})
    grouped = nodes.join(parts, "fp", "left").withColumn("part", F.coalesce("part", "fp"))
    grouped = stored(grouped, "grouped")
    first = grouped.groupBy("part").agg(F.min("smallest").alias("component_id"))
    labels = stored(grouped.join(first, "part").select("fp", "component_id"), "labels")
    return marked.join(labels, "fp").select("doc_id", "fp", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """One document of every group, the one with the smallest id, with all its columns.

    Rows without an id stay only where no row of their group has one, and then all do.
    """
    groups = group_near_duplicates(docs, shingle_words, max_distance)
    kept = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("kept_id")).distinct()
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["kept_id"]), "left_semi")
