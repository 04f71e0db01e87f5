"""Language identification by rank-order profiles of letter n-grams.

A profile lists the most frequent n-grams of a language, one to three characters of a word or its
borders, in the order of their frequency. A text's own most frequent n-grams are compared with
every profile by how far each is out of place there; the nearest profile names the language.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventkeep.llm.tables import id_and_text, slices, text_or_empty

#: N-grams in a profile, and of a text that are compared with it.
PROFILE = 400
UNKNOWN = "und"
_WORD = regex.compile(r"\p{L}[\p{L}\p{M}]*")
_BITS = 21  # enough for every code point, so three fit a long
_COUNTED = 500_000


def _words(text: bytes) -> list[str]:
    return _WORD.findall(text.decode().lower())


def ngrams(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of words as numbers, with the word that each comes from."""
    line = np.frombuffer(f" {' '.join(words)} ".encode("utf-32-le"), "<u4").astype(np.int64)
    gap = line == ord(" ")
    owner = np.cumsum(gap) - 1
    pairs = line[:-1] << _BITS | line[1:]
    triples, within = pairs[:-1] << _BITS | line[2:], ~gap[1:-1]
    grams = np.concatenate([line[~gap], pairs, triples[within]])
    # A pair or triple that starts at a border belongs to the word after it.
    return grams, np.concatenate([owner[~gap], owner[:-1], owner[:-2][within]])


@dataclass
class Profiles:
    """Languages in order, all their n-grams in order, and each one's rank per language."""

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray

    def nearest(self, words: list[str]) -> tuple[str, float]:
        """The language of words and how near they are to its profile, from 0 to 1."""
        if not words or not self.languages:
            return UNKNOWN, 0.0
        grams, counts = np.unique(ngrams(words)[0], return_counts=True)
        grams = grams[np.argsort(-counts, kind="stable")[:PROFILE]]
        at = np.minimum(np.searchsorted(self.grams, grams), len(self.grams) - 1)
        out_of_place = np.abs(self.ranks[at] - np.arange(len(grams))[:, None])
        out_of_place[self.grams[at] != grams] = PROFILE
        distances = np.minimum(out_of_place, PROFILE).sum(axis=0)
        best = int(np.argmin(distances))
        return self.languages[best], 1 - float(distances[best]) / (PROFILE * len(grams))


def train(docs: DataFrame) -> Profiles:
    """Profiles of all languages in ``docs(text, lang)``, counted over every text with a language.

    Their number is that of the distinct languages, which is small whatever the corpus holds.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, Counter[str]] = defaultdict(Counter)
        for languages, texts in slices(batches):
            for language, text in zip(languages, texts):
                found[language].update(_words(text))
            if sum(map(len, found.values())) > _COUNTED:
                yield from _rows(found)
                found.clear()
        yield from _rows(found)

    def _rows(found: dict[str, Counter[str]]) -> Iterator[pa.RecordBatch]:
        for language, words in found.items():
            if words:
                grams, owner = ngrams(list(words))
                # The border after the last word starts nothing.
                times = np.append(np.fromiter(words.values(), np.int64, len(words)), 0)
                grams, at = np.unique(grams, return_inverse=True)
                counts = np.bincount(at, times[owner]).astype(np.int64)
                yield pa.record_batch([pa.array([language] * len(grams)), pa.array(grams), pa.array(counts)], ["lang", "gram", "n"])

    texts = docs.where("lang is not null").select("lang", text_or_empty().alias("text"))
    counts = texts.mapInArrow(counted, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    by_count = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = counts.withColumn("rank", F.row_number().over(by_count)).where(F.col("rank") <= PROFILE).select("lang", "gram", "rank").collect()
    languages = sorted({row["lang"] for row in top})
    grams = np.unique(np.array([row["gram"] for row in top], np.int64))
    ranks = np.full((len(grams), len(languages)), PROFILE)
    for row in top:
        ranks[np.searchsorted(grams, row["gram"]), languages.index(row["lang"])] = row["rank"] - 1
    return Profiles(languages, grams, ranks)


def identify(docs: DataFrame, profiles: Profiles) -> DataFrame:
    """``(doc_id, lang, score)`` of every whole text.

    A text without a letter, null ones included, is ``und`` with a score of 0, and so is every
    text where no profile was learned. Of equally near languages the first by name is taken.
    Every row is answered, repeated or not; an empty table gives an empty result.
    """

    def identified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, texts in slices(batches):
            found = [profiles.nearest(_words(text)) for text in texts]
            names, scores = zip(*found)
            columns = {"doc_id": pa.array(doc_ids, pa.int64()), "lang": pa.array(names, pa.string()), "score": pa.array(scores)}
            yield pa.record_batch(columns)

    return id_and_text(docs).mapInArrow(identified, "doc_id long, lang string, score double")
