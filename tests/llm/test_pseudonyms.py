"""Pseudonyms in very long texts, in more formats, and beside columns of any name."""

import re
import time

from pyspark.sql import functions as F

from eventkeep.llm import pii, queries
from odd_documents import documents


def _texts(spark, texts, key="secret"):
    return [r["text"] for r in pii.pseudonymise(documents(spark, list(enumerate(texts))), key).orderBy("doc_id").collect()]


def test_very_long_texts_finish(spark):
    # Made-up texts that are long runs of one format's characters.
    size = 100_000
    texts = ["a@b" + "." * size, "a@" + "b." * size + "com", "7" * size, "ab" * size, "12 " * size, "1234 5678 " * 10_000, "0" + "-1" * size]
    start = time.monotonic()
    found = _texts(spark, texts)
    assert time.monotonic() - start < 120
    assert found[0] == texts[0] and found[1] != texts[1] and found[3] != texts[3]
    assert [len(t) for t in found] == [len(t) for t in texts]


def test_more_formats(spark):
    # Made-up personal data.
    texts = ["born 29/02/1984 or 30/02/1984", "1984-02-29", "call (017) 555-7713, 0171 555 7713", "f" * 132, "see 12/26 and 3/4, (12) items"]
    found = _texts(spark, texts)
    day, month, year = re.fullmatch(r"born (\d\d)/(\d\d)/(\d{4}) or 30/02/1984", found[0]).groups()
    assert f"{year}-{month}-{day}" == found[1] != texts[1]
    assert re.fullmatch(r"call \(0\d\d\) \d{3}-\d{4}, 0\d{3} \d{3} \d{4}", found[2]) and "7713" not in found[2]
    assert re.fullmatch("[0-9a-f]{132}", found[3]) and found[3] != texts[3]
    assert found[4] == texts[4]


def test_own_columns_stay(spark):
    docs = documents(spark, [(1, "mail jo@example.com")]).withColumns({n: F.lit("own") for n in ("new", "_new", "_found", "n_pseudonyms")})
    row = pii.pseudonymise(docs, "k", count_as=None).first()
    assert row["new"] == row["_new"] == row["_found"] == row["n_pseudonyms"] == "own" and "jo@" not in row["text"]


def test_a_run_without_a_key_has_its_own(spark):
    assert queries.pseudonym_key(spark) != queries.pseudonym_key(spark)
