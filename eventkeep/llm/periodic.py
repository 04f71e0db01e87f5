"""Periodic runs of words: stretches that repeat themselves, found and collapsed.

A run of period ``q`` is a stretch whose words ``q`` apart are equal and which no neighbouring
word extends. Its start and the place one period later begin the same words, as far as the run
goes, with different words before them: a maximal pair. The other way round, two neighbouring
places where the same words begin are a run's pair exactly when they are no further apart than
those words reach and have different words before them.

Places are sorted by what begins there. Neighbours that share their first words form nested
intervals, a tree that is built from its leaves: every interval lists its places in text order,
each of the class of its left word. When two intervals join, only the smaller one's places
are looked up in the larger, so a text costs little more than its sorting.
"""

from __future__ import annotations

from bisect import bisect, insort
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from eventkeep.llm.tables import id_and_text, slices

Run = tuple[int, int, int]


def _numbered(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """The words of all texts as numbers, and where each text starts.

    A word has one number per text. A number of its own stands before every text and after
    the last, so that nothing repeats across texts or beyond an end.
    """
    fresh = count(1)
    codes = [next(fresh)]
    starts = []
    for words in texts:
        numbers = defaultdict(fresh.__next__)
        starts.append(len(codes))
        codes += map(numbers.__getitem__, words)
        codes.append(next(fresh))
    return np.array(codes), np.array(starts)


def _pair_ranks(ranks: np.ndarray, step: int) -> np.ndarray:
    """Ranks, from 1, of every place by its own rank and then by that ``step`` words later."""
    later = np.zeros_like(ranks)
    later[: len(ranks) - step] = ranks[step:]
    return np.unique(ranks * (ranks.max() + 1) + later, return_inverse=True)[1] + 1


def _repeated(codes: np.ndarray, words: int) -> np.ndarray:
    """True where ``words`` words begin that begin elsewhere as well."""
    ranks, length = codes, 1
    while 2 * length <= words:
        ranks, length = _pair_ranks(ranks, length), 2 * length
    if length < words:
        ranks = _pair_ranks(ranks, words - length)
    return np.bincount(ranks)[ranks] > 1


def _sorted_places(codes: np.ndarray) -> np.ndarray:
    """All places in the order of what begins there."""
    ranks, length = _pair_ranks(codes, 1), 2
    while ranks.max() < len(ranks):
        ranks, length = _pair_ranks(ranks, length), 2 * length
    return np.argsort(ranks)


def _shared(codes: list[int], places: list[int], least: int) -> list[int]:
    """How many words every place shares with the next one in ``places``; 0 if fewer than ``least``."""
    following = dict(zip(places, places[1:]))
    lengths, length, last = {}, 0, -1
    for place in sorted(following):
        other = following[place]
        # What begins one word later shares one word less, at least, if its neighbour is listed too.
        length = length - 1 if place == last + 1 and length > least else 0
        while codes[place + length] == codes[other + length]:
            length += 1
        lengths[place], last = length, place
    return [n if n >= least else 0 for n in map(lengths.__getitem__, places[:-1])] + [0]


def _join(a: list[int], b: list[int], length: int, codes: list[int], found: list[Run]) -> list[int]:
    """The places of two intervals together; adds the runs that begin at a place of each.

    ``length`` words are shared by the places of both, more by those of one.
    """
    small, large = sorted((a, b), key=len)
    before = -1
    for place, after in zip(small, [*small[1:], len(codes)]):
        at = bisect(large, place)
        pairs = []
        if at and large[at - 1] > before:
            pairs.append((large[at - 1], place))
        if at < len(large) and large[at] < after:
            pairs.append((place, large[at]))
        for first, second in pairs:
            if second - first <= length and codes[first - 1] != codes[second - 1]:
                found.append((first, second - first + length, second - first))
        before = place
    if 8 * len(small) > len(large):
        return sorted(large + small)
    for place in small:
        insort(large, place)
    return large


def find_runs(codes: np.ndarray, min_length: int) -> list[Run]:
    """``(start, length, period)`` of all runs of at least ``min_length`` numbers, in order.

    The first and the last number must occur nowhere else.
    """
    least = (min_length + 1) // 2
    places = _sorted_places(codes)
    places = places[_repeated(codes, least)[places]].tolist()
    words, found, growing = codes.tolist(), [], []
    for place, shared in zip(places, _shared(words, places, least)):
        interval = [place]
        while growing and growing[-1][0] >= shared:
            length, others = growing.pop()
            interval = _join(others, interval, length, words, found)
        if shared:
            growing.append((shared, interval))
    return sorted(run for run in found if run[1] >= min_length)


def runs_of_texts(texts: list[list[bytes]], min_length: int) -> list[list[Run]]:
    """The runs of every text, by word number. Texts without repeated words cost one look."""
    codes, starts = _numbered(texts)
    repeated = np.concatenate([[0], np.cumsum(_repeated(codes, (min_length + 1) // 2))])
    ends = np.append(starts[1:], len(codes))
    chosen = np.flatnonzero(repeated[ends] > repeated[starts]).tolist()
    found: list[list[Run]] = [[] for _ in texts]
    if chosen:
        codes, starts = _numbered([texts[i] for i in chosen])
        for start, length, period in find_runs(codes, min_length):
            at = int(np.searchsorted(starts, start, side="right")) - 1
            found[chosen[at]].append((start - int(starts[at]), length, period))
    return found


def collapsed(words: list[bytes], runs: list[Run]) -> bytes:
    """The words, joined by spaces, without those that a run contains after its first period."""
    if not runs:
        return b" ".join(words)
    kept, end = [], 0
    for start, stop in sorted((start + period, start + length) for start, length, period in runs):
        kept += words[end:start]
        end = max(end, stop)
    return b" ".join(kept + words[end:])


def collapse_runs(docs: DataFrame, min_length: int = 12) -> DataFrame:
    """``(doc_id, runs, collapsed)``: every text's periodic runs, and the text without their repetitions.

    ``runs`` are ``(start, length, period)`` in words, by start, then period; a run has two periods
    and ``min_length`` words at least. Null and empty texts have none and collapse to an empty
    text. Every row is answered, repeated or not; an empty table gives an empty result.
    """
    run = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, texts in slices(batches):
            words = [text.split() for text in texts]
            runs = runs_of_texts(words, min_length)
            columns = {
                "doc_id": pa.array(doc_ids, pa.int64()),
                "runs": pa.array([[dict(zip(run.names, r)) for r in rs] for rs in runs], pa.list_(run)),
                "collapsed": pa.array(map(collapsed, words, runs), pa.binary()).cast(pa.string()),
            }
            yield pa.record_batch(columns)

    schema = "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return id_and_text(docs).mapInArrow(find, schema)
