"""The model's distributions sum to one, and its counts and baseline are those of the texts."""

import math

import numpy as np

from eventkeep.llm import katz
from eventkeep.llm.tables import id_and_text

DOCS = [
    (1, "the cat sat on the mat"),
    (2, "the dog sat on the cat"),
    (3, "A dog\tand a cat"),
    (4, ""),
    (5, None),
    (6, "the cat sat on the mat"),
]


def _probabilities(model, history: int) -> float:
    """Sum over all words, and the class of unseen ones, of the probability after ``history``."""
    words = [katz._RARE, *model.dictionary.ids.values()]
    gains = {r["key"]: r["score"] for r in model.values.collect()}
    gains |= dict(zip(model.dictionary.pairs.tolist(), model.dictionary.gains.tolist()))
    total = 0.0
    for word in words:
        key = history << 20 | word
        total += 10 ** (model.dictionary.log_p[word] + model.dictionary.backoff[history] + gains.get(key, 0.0))
    return total


def test_distributions_sum_to_one_after_every_word(spark):
    model = katz.train(id_and_text(spark.createDataFrame(DOCS, "doc_id long, text string")))
    for history in model.dictionary.ids.values():
        assert math.isclose(_probabilities(model, history), 1.0, rel_tol=1e-6)


def test_scores_unseen_and_empty_texts(spark):
    model = katz.train(id_and_text(spark.createDataFrame(DOCS, "doc_id long, text string")))
    new = [(1, "the cat sat on the mat"), (2, "xyzzy plugh"), (3, None), (4, "MAT the on sat cat the")]
    rows = {r["doc_id"]: r for r in katz.score(spark.createDataFrame(new, "doc_id long, text string"), model).collect()}
    assert [rows[i]["n_tokens"] for i in (1, 2, 3, 4)] == [7, 3, 1, 7]
    assert [rows[i]["n_known"] for i in (1, 2, 3, 4)] == [7, 1, 1, 7]
    assert rows[1]["score"] > rows[4]["score"]
    assert all(np.isfinite(r["score"]) for r in rows.values())
    words = "the cat sat on the mat the dog sat on the cat a dog and a cat the cat sat on the mat".split()
    end = math.log10((6 + 1) / (len(words) + 6 + len(set(words)) + 1 + 1))
    assert math.isclose(rows[3]["base_score"], end)


def test_words_outside_the_dictionary_keep_their_pairs(spark, monkeypatch):
    docs = spark.createDataFrame(DOCS + [(7, "mat the on xyzzy cat dog"), (8, "xyzzy plugh mat")], "doc_id long, text string")
    texts, found = id_and_text(spark.createDataFrame(DOCS, "doc_id long, text string")), []
    for most in (katz._MAX_WORDS, 6):
        monkeypatch.setattr(katz, "_MAX_WORDS", most)
        model = katz.train(texts)
        found.append((len(model.dictionary.ids), sorted(map(tuple, katz.score(docs, model).collect()))))
    (all_words, wanted), (few_words, scores) = found
    assert few_words < all_words
    np.testing.assert_allclose(scores, wanted, rtol=1e-9)


def test_nothing_is_learned_from_nothing(spark):
    assert katz.train(spark.createDataFrame([], "doc_id long, text string")) is None


def test_training_writes_few_bytes_for_every_pair(spark, monkeypatch, tmp_path):
    draws = np.random.default_rng(1).zipf(1.3, (300, 1000)) % 50_000
    texts = [(i, " ".join(f"w{n}" for n in row)) for i, row in enumerate(draws.tolist())]  # Made-up words.
    pairs = len({pair for row in draws.tolist() for pair in zip(row, row[1:])})
    monkeypatch.setattr("eventkeep.workspace.base_dir", lambda _: str(tmp_path))
    katz.train(id_and_text(spark.createDataFrame(texts, "doc_id long, text string")))
    assert sum(file.stat().st_size for file in tmp_path.rglob("*.parquet")) < 10 * pairs
