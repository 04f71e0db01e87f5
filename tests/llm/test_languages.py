"""Languages are told apart on held-out texts, and profiles count whole texts."""

from collections import Counter

import numpy as np

from odd_documents import COLUMNS, TEXTS, documents

from eventkeep.llm import languages

# Made-up sentences.
WORDS = {
    "en": "the and with that from this have which would there house water through night right every small".split(),
    "de": "der und mit dass von dies haben welche würde dort haus wasser durch nacht recht jede klein".split(),
    "es": "el y con que desde esto tienen cual sería allí casa agua por noche derecho cada pequeño".split(),
}


def _texts(spark, random, size):
    rows = []
    for i in range(size):
        lang = list(WORDS)[i % 3]
        text = " ".join(random.choice(WORDS[lang], 12)).title()
        rows.append((i, text, lang, len(text), "own", 7, "own", "own"))
    return spark.createDataFrame(rows, COLUMNS)


def test_held_out_texts_get_their_language(spark):
    random = np.random.default_rng(2)
    learned, others = _texts(spark, random, 90), _texts(spark, random, 60)
    found = {r["doc_id"]: r for r in languages.identify(others, languages.train(learned)).collect()}
    assert [found[i]["lang"] for i in range(60)] == [list(WORDS)[i % 3] for i in range(60)]
    assert all(0 < r["score"] <= 1 for r in found.values())


def test_odd_texts_have_a_defined_language(spark):
    texts = TEXTS + [(70, "123 ... ²½ \x00"), (71, "ÀÉ")]
    profiles = languages.train(documents(spark, texts))
    rows = languages.identify(documents(spark, texts), profiles).collect()
    assert len(rows) == len(texts)
    found = {r["doc_id"]: (r["lang"], r["score"]) for r in rows if r["doc_id"] is not None}
    assert all(found[i] == ("und", 0.0) for i in (3, 4, 5, 70)) and found[71][0] == found[9][0] == "en"
    nothing = languages.train(documents(spark, []))
    assert {r["lang"] for r in languages.identify(documents(spark, texts), nothing).collect()} == {"und"}
    assert languages.identify(documents(spark, []), profiles).isEmpty()


def test_profiles_rank_all_ngrams(spark):
    text = "Abc ab, abba. a-b"
    profiles = languages.train(spark.createDataFrame([(1, text, "xx"), (2, text, None), (3, None, "xx")], "doc_id long, text string, lang string"))
    counts = Counter()
    for word in " abc  ab  abba  a  b ".split("  "):
        word = f" {word.strip()} "
        counts.update(word[i : i + n] for n in (1, 2, 3) for i in range(len(word) - n + 1) if word[i : i + n] != " ")
    found = {"".join(chr(g >> s & (1 << 21) - 1) for s in (42, 21, 0)).strip("\x00"): r for g, (r,) in zip(profiles.grams.tolist(), profiles.ranks)}
    assert found.keys() == counts.keys()
    assert sorted(counts.values(), reverse=True) == [counts[g] for g in sorted(found, key=found.get)]
