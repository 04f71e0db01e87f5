"""Repeated passages, found by doubling: windows repeated at one length alone are extended.

A repeated passage of ``window`` words repeats windows of half that length first. In every run
of ``window`` words at least one of them is chosen by its content alone (the smallest hash of the
run), so both copies of a passage choose the same one, and only about one word in fourteen starts
a chosen window. Chosen windows that occur in several documents survive; the windows of twice the
length around them are the only ones compared at full length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventkeep.llm.tables import WHITESPACE, id_and_text, slices, stored

#: Odd multipliers of the two rolling hashes.
_BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
_ROWS = 1 << 18


def window_hashes(words: list[bytes], length: int, base: int) -> np.ndarray:
    """A 64-bit hash of every run of ``length`` words, by start; empty if there is none."""
    total = len(words) - length + 1
    if total < 1:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    powers, inverses = _powers(base, len(words)), _powers(pow(base, -1, 1 << 64), total)
    sums = np.concatenate([np.zeros(1, np.uint64), np.add.accumulate(hashes * powers)])
    # Dividing by the power of the start makes equal runs equal wherever they stand.
    found = (sums[length:] - sums[:total]) * inverses
    return found ^ (found >> np.uint64(29))


def _powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count, base, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


def chosen_starts(hashes: np.ndarray, run: int) -> np.ndarray:
    """Starts of the smallest hash in every ``run`` consecutive ones, the first of equals."""
    if len(hashes) < run:
        return np.zeros(0, np.int64)
    views = np.lib.stride_tricks.sliding_window_view(hashes, run)
    return np.unique(views.argmin(axis=1) + np.arange(len(views)))


def _seeds(docs: DataFrame, window: int) -> DataFrame:
    """``(doc_id, start, seed)`` of the chosen half-length windows."""
    half = window // 2

    def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in slices(batches):
            for doc_id, text in zip(ids, texts):
                hashes = window_hashes(text.split(), half, _BASES[0])
                starts = chosen_starts(hashes, window - half + 1)
                if len(starts):
                    columns = [np.full(len(starts), doc_id, np.int64), starts, hashes[starts].view(np.int64)]
                    yield pa.record_batch([pa.array(c) for c in columns], ["doc_id", "start", "seed"])

    return docs.mapInArrow(_merged(chosen), "doc_id long, start long, seed long")


def _merged(rows):
    """Fewer, larger batches of what ``rows`` yields per document."""

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in rows(batches):
            waiting.append(batch)
            size += batch.num_rows
            if size >= _ROWS:
                yield from pa.Table.from_batches(waiting).combine_chunks().to_batches()
                waiting, size = [], 0
        if waiting:
            yield from pa.Table.from_batches(waiting).combine_chunks().to_batches()

    return merged


def _full_windows(candidates: DataFrame, window: int) -> DataFrame:
    """``(doc_id, start, h1, h2)`` of all windows around the surviving half-length ones."""
    reach = window - window // 2

    def extended(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text, survivors in zip(*(batch.column(i) for i in range(3))):
                words = text.as_py().encode().split()
                hashes = [window_hashes(words, window, base) for base in _BASES]
                around = np.array(survivors.as_py())[:, None] - np.arange(reach + 1)
                starts = np.unique(around[(around >= 0) & (around < len(hashes[0]))])
                columns = [np.full(len(starts), doc_id.as_py(), np.int64), starts, *(h[starts].view(np.int64) for h in hashes)]
                yield pa.record_batch([pa.array(c) for c in columns], ["doc_id", "start", "h1", "h2"])

    return candidates.mapInArrow(_merged(extended), "doc_id long, start long, h1 long, h2 long")


def remove_repeats(docs: DataFrame, window: int = 50) -> DataFrame:
    """What is left of each text without passages that an earlier document has.

    Returns ``doc_id, n_words, n_removed, kept_text`` and ``words_hash``, the SHA-256 of all words
    joined by one space. A word goes if some run of ``window`` words over it also starts in a
    document with a smaller id. ``kept_text`` holds the remaining words, joined by one space, and
    is null where nothing was removed. Whole copies of a text are
    settled first, by their hash: their first document stands for all, and every other one loses
    all its words if it has at least ``window``.

    Null texts have no words. Rows without an id are neither a source nor changed. Rows that
    share an id are one document: their texts should be equal.
    """
    texts = id_and_text(docs).withColumn("words", F.trim(F.regexp_replace("text", WHITESPACE + "+", " ")))
    spaces = F.length("words") - F.length(F.replace("words", F.lit(" "), F.lit("")))
    n_words = F.when(F.col("words") == "", 0).otherwise(spaces + 1).cast("long")
    counted = stored(texts.select("doc_id", n_words.alias("n_words"), F.sha2("words", 256).alias("words_hash")), "word_counts")
    long = counted.where(F.col("doc_id").isNotNull() & (F.col("n_words") >= window))
    firsts = stored(long.groupBy("words_hash").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1"), "firsts")
    copies = stored(long.join(firsts, "words_hash").where("doc_id > first").select("doc_id").distinct(), "copies")

    readable = id_and_text(docs).where("doc_id is not null")
    seeds = stored(_seeds(readable, window), "seeds").join(copies, "doc_id", "left_anti")
    several = seeds.groupBy("seed").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a < b").select("seed")
    survivors = seeds.join(several, "seed").groupBy("doc_id").agg(F.collect_set("start").alias("survivors"))
    candidates = readable.join(stored(survivors, "survivors"), "doc_id").select("doc_id", "text", "survivors")
    windows = stored(_full_windows(candidates, window), "windows")
    sources = windows.groupBy("h1", "h2").agg(F.min("doc_id").alias("source"), F.max("doc_id").alias("last")).where("source < last")
    repeated = windows.join(stored(sources, "sources"), ["h1", "h2"]).where("doc_id > source")
    removals = stored(repeated.groupBy("doc_id").agg(F.collect_set("start").alias("starts")), "removals")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, kept = [], []
            for text, starts in zip(batch.column("text"), batch.column("starts")):
                words = text.as_py().encode().split()
                edges = np.zeros(len(words) + 1, np.int64)
                at = np.array(starts.as_py(), np.int64)
                np.add.at(edges, at, 1)
                np.add.at(edges, at + window, -1)
                stays = edges[:-1].cumsum() == 0
                removed.append(len(words) - int(stays.sum()))
                kept.append(b" ".join(w for w, s in zip(words, stays) if s).decode())
            columns = [batch.column("doc_id"), pa.array(removed, pa.int64()), pa.array(kept, pa.string())]
            yield pa.record_batch(columns, ["doc_id", "n_removed", "kept_text"])

    changed = readable.join(removals, "doc_id").select("doc_id", "text", "starts")
    changed = changed.mapInArrow(cut, "doc_id long, n_removed long, kept_text string")
    whole = copies.select(F.col("doc_id").alias("copy_id"))
    is_copy = F.col("copy_id").isNotNull()
    return (
        counted.join(whole, counted["doc_id"] == whole["copy_id"], "left")
        .join(changed, "doc_id", "left")
        .select(
            "doc_id",
            "n_words",
            F.when(is_copy, F.col("n_words")).otherwise(F.coalesce("n_removed", F.lit(0))).alias("n_removed"),
            F.when(is_copy, "").otherwise(F.col("kept_text")).alias("kept_text"),
            "words_hash",
        )
    )
