"""Periodic runs against every stretch tried in turn."""

import random

import numpy as np
import pytest

from odd_documents import TEXTS, documents

from eventkeep.llm import periodic, queries


def _plain_runs(words, min_length):
    """All runs, by extending every pair of equal words and keeping each stretch's smallest period."""
    found = {}
    for period in range(len(words) // 2, 0, -1):
        start = 0
        for i in range(period, len(words) + 1):
            if i == len(words) or words[i] != words[i - period]:
                if i - start >= max(min_length, 2 * period):
                    found[start, i - start] = period
                start = i - period + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def _plain_collapsed(words, runs):
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


@pytest.mark.parametrize("min_length", [2, 5, 12])
def test_runs_match_all_stretches(min_length):
    random.seed(min_length)
    texts = [[random.choice("ab") for _ in range(random.randint(0, 60))] for _ in range(150)]
    texts += [[random.choice("abcdef") for _ in range(9)] * random.randint(1, 6) for _ in range(100)]
    texts += [list("a" * n) for n in range(30)] + [list("ab" * n + "a" * n + "ba" * n) for n in range(12)]
    texts += [list("row x same old words again " * 5), []]
    found = periodic.runs_of_texts([[w.encode() for w in text] for text in texts], min_length)
    for text, runs in zip(texts, found):
        assert runs == _plain_runs(text, min_length), text


def test_long_periodic_texts_finish():
    words = [b"again"] * 200_000
    assert periodic.runs_of_texts([words], 12) == [[(0, 200_000, 1)]]
    lines = [w for i in range(20_000) for w in (b"%d" % i, *b"the same six words every time".split())]
    assert periodic.runs_of_texts([lines], 12) == [[]]


def test_documents_are_collapsed(spark):
    song = "la " * 20 + "di da\tdum " * 9 + "end"
    texts = TEXTS + [(50, song), (51, song), (51, song), (52, "one two three")]
    rows = periodic.collapse_runs(documents(spark, texts)).collect()
    assert len(rows) == len(texts)
    wanted = sorted((str(i), _plain_collapsed(w := (t or "").split(), r := _plain_runs(w, 12)), r) for i, t in texts if t != TEXTS[8][1])
    assert sorted((str(r[0]), r[2], [tuple(x) for x in r[1]]) for r in rows if r[0] != 9) == wanted
    longest = {r["doc_id"]: r for r in queries.periodic_runs(documents(spark, texts)).collect()}
    assert longest[50][1:6] == (2, 20, 27, 3, 9000) and longest[52][1:6] == (0, None, None, None, None)
    assert periodic.collapse_runs(documents(spark, [])).isEmpty()


def test_words_of_different_texts_are_apart():
    codes, starts = periodic._numbered([[b"a", b"b"], [], [b"a"]])
    assert len(np.unique(codes)) == len(codes) == 7 and starts.tolist() == [1, 4, 5]
