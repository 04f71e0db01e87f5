"""Each operator against a plain version of its rule, on rows with nulls, repeats and odd texts."""

import hashlib
import re
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from odd_documents import TEXTS, documents

from eventkeep.llm import bpe, exact_dedup, packing, passages, pii, quality, queries, simhash, toxicity, vectors
from eventkeep.llm.components import connected_components

WHITE = re.compile("[\x20\x09-\x0d]+")


def _rows(df):
    return {row["doc_id"]: row for row in df.collect() if row["doc_id"] is not None}


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 120)] + [(7, 7), (None, 1)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 120)}


def test_copies_keep_the_longest_text_even_when_hashes_collide(spark):
    for content_hash in (exact_dedup.F.md5, lambda text: exact_dedup.F.substr(text, exact_dedup.F.lit(1), exact_dedup.F.lit(1))):
        rows = exact_dedup.find_copies(documents(spark), content_hash).collect()
        assert len(rows) == len(TEXTS)
        groups = defaultdict(list)
        for doc_id, text in TEXTS:
            groups[hashlib.sha256(WHITE.sub("", text or "").encode()).hexdigest()].append((-len(text or ""), doc_id is None, doc_id))
        for row in rows:
            group = groups[row["text_sha256"]]
            assert (row["keep_id"], row["group_size"]) == (min(group)[2], len(group))
            assert row["kept"] == (row["doc_id"] == row["keep_id"])
    assert sorted(r["doc_id"] or 0 for r in exact_dedup.drop_copies(documents(spark)).collect()) == [0, 2, 5, 6, 7, 8, 9]


def test_fingerprints_link_up_to_the_distance(spark):
    texts = [(i, " ".join(f"w{j if j != i else -j}" for j in range(300))) for i in range(60)] + TEXTS
    rows = simhash.group_near_duplicates(documents(spark, texts), 3, 3).collect()
    assert len(rows) == len(texts)
    prints = sorted({r["fp"] for r in rows})
    group = {p: p for p in prints}
    for _ in prints:
        for a in prints:
            group[a] = min(group[b] for b in prints if ((a ^ b) & (1 << 64) - 1).bit_count() <= 3)
    smallest = defaultdict(list)
    for r in rows:
        smallest[group[r["fp"]]] += [r["doc_id"]] if r["doc_id"] is not None else []
    assert all(r["component_id"] == min(smallest[group[r["fp"]]], default=None) for r in rows)
    words = ["a", "b", "c", "d"]
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(2)]
    assert simhash.fingerprint(b"A b\tC  d", 3) & (1 << 64) - 1 == hashes[0] & hashes[1]


def test_passages_go_from_the_later_document(spark):
    rows = _rows(passages.remove_repeats(documents(spark), 50))
    assert rows[6]["n_removed"] == 0 and rows[6]["kept_text"] is None
    assert (rows[7]["n_removed"], rows[7]["kept_text"]) == (60, "Another start another end")
    assert rows[3]["n_words"] == rows[4]["n_words"] == rows[5]["n_words"] == 0


@pytest.mark.parametrize("text", ["a  b", "a  b     c", "!!!'s 's \x1c \x85", "<|endoftext|> \n\n x", "́a ́", " ", ""])
def test_fragments_encode_as_the_whole_text(text):
    content = queries.tokenizer_json("byte_bpe_50k.json")
    whole, tokens = Tokenizer.from_str(content), bpe.token_bytes(content)
    ids = bpe.encoder(bpe.FragmentEncoder, content).encode([bpe.cut_pattern(tokens).findall(text.encode())])[0]
    expected = whole.encode(text, add_special_tokens=False).ids
    assert np.frombuffer(ids, "<u4").tolist() == expected
    assert bpe.decode(ids, tokens) == whole.decode(expected, skip_special_tokens=False)


def test_windows_hold_every_id_once(spark):
    content = queries.tokenizer_json("word_bpe_49k.json")
    rows = packing.pack_documents(documents(spark), content, 2, 64).collect()
    tokenizer = Tokenizer.from_str(content)
    wanted = sorted((tokenizer.encode(t or "", add_special_tokens=False).ids + [2] for _, t in TEXTS), key=str)
    assert sum(r["length"] for r in rows) == sum(map(len, wanted))
    sequences = defaultdict(list)
    for r in rows:
        assert len(r["ids"]) == 4 * r["length"]
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for pieces in sequences.values():
        pieces.sort()
        assert [o for o, _ in pieces] == [sum(n for _, n in pieces[:i]) for i in range(len(pieces))]
        assert sum(n for _, n in pieces) <= 64
    six = b"".join(bytes(r["ids"]) for r in sorted(rows, key=lambda r: r["start"]) if r["doc_id"] == 6)
    assert np.frombuffer(six, "<u4").tolist() == tokenizer.encode(TEXTS[5][1], add_special_tokens=False).ids + [2]


def test_pseudonyms_keep_formats_and_links(spark):
    # Made-up personal data.
    texts = [
        (1, "card 4111 1111 1111 1111, mail jo.90@mail.example.com"),
        (2, "4111111111111111 and 4111111111111112; 1984-02-29, 2024-02-30"),
        (3, "10.1.2.3 is not 999.1.2.3, call +1 (017) 555-7713"),
        (4, None),
    ]
    rows = _rows(pii.pseudonymise(documents(spark, texts), "secret"))
    card = re.search(r"card ([\d ]+),", rows[1]["text"])[1]
    assert card.replace(" ", "") == rows[2]["text"][:16] != "4111111111111111"
    assert "4111111111111112" in rows[2]["text"] and "2024-02-30" in rows[2]["text"] and "1984-02-29" not in rows[2]["text"]
    assert "@mail.example.com" in rows[1]["text"] and "jo.90" not in rows[1]["text"]
    assert "999.1.2.3" in rows[3]["text"] and "10.1.2.3" not in rows[3]["text"] and "555-7713" not in rows[3]["text"]
    assert [rows[i]["n_pseudonyms"] for i in (1, 2, 3, 4)] == [2, 2, 2, 0] and rows[4]["text"] is None
    assert rows[3]["n_chars"] == len(rows[3]["text"])
    values = spark.range(1000).select(exact_dedup.F.lpad("id", 3, "0").alias("v"))
    assert values.select(pii.permute(exact_dedup.F.col("v"), (pii.DIGITS,), "k")).distinct().count() == 1000


def test_cards_are_found_beside_other_numbers(spark):
    # Made-up texts around card numbers that are published for tests.
    cases = [
        ("4111 1111 1111 1111 123", r"\d{4} \d{4} \d{4} \d{4} 123", 1),
        ("4111111111111111 12/26", r"\d{16} 12/26", 1),
        ("5 4111111111111111", r"5 \d{16}", 1),
        ("12 35 4111 1111 1111 1111 77", r"12 35 \d{4} \d{4} \d{4} \d{4} 77", 1),
        # With the 34 before it, the card number is a valid longer one.
        ("12 34 4111 1111 1111 1111 77", r"12 \d\d \d{4} \d{4} \d{4} \d{4} 77", 1),
        ("4111111111111111 4111111111111111", r"(\d{16}) \1", 2),
        ("4111111111111111 10.1.2.3", r"\d{16} [\d.]+", 2),
        ("12345 1984-02-29 4111111111111111", r"12345 \d{4}-\d\d-\d\d \d{16}", 2),
        ("4111111111111112 12/26", "4111111111111112 12/26", 0),
    ]
    rows = _rows(pii.pseudonymise(documents(spark, [(i, text) for i, (text, _, _) in enumerate(cases)]), "secret"))
    for i, (text, wanted, number) in enumerate(cases):
        assert re.fullmatch(wanted, rows[i]["text"]) and rows[i]["n_pseudonyms"] == number, (text, rows[i])
        assert not number or "4111" not in rows[i]["text"]


def test_similar_vectors_match_all_cosines(spark):
    random = np.random.default_rng(3)
    base = random.normal(size=(40, 24))
    found = np.concatenate([base, base + 0.04 * random.normal(size=base.shape), base[:5]])
    rows = [(i, v.tolist()) for i, v in enumerate(found)]
    odd = [(200, None), (201, [0.0] * 24), (202, [float("nan")] * 24), (203, [None] * 24), (204, []), (205, [1.0, 2.0])]
    got = vectors.find_similar(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"), 0.95).collect()
    unit = found / np.linalg.norm(found, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    answers = {r["vec_id"]: r for r in got}
    assert [answers[i]["n_links"] for i in range(len(found))] == links.tolist()
    assert all(answers[i]["n_links"] == 0 and answers[i]["kept"] for i, _ in odd)
    assert all(answers[40 + i]["component_id"] == i for i in range(40))


@pytest.mark.parametrize("dimensions, rows", [(64, 50_000), (64, 30_000_000), (8, 100_000), (8, 30_000_000), (3, 100_000)])
def test_similar_vectors_share_filters_in_tables_of_any_size(dimensions, rows):
    random = np.random.default_rng(4)
    filters = vectors.CapFilters(dimensions, rows)
    missed = 0
    for _ in range(1000):
        a, b = np.linalg.qr(random.normal(size=(dimensions, 2)))[0].T
        first, second = filters.of(a), filters.of(0.95 * a + np.sqrt(1 - 0.95**2) * b)
        assert len(set(first.tolist())) == vectors.FILTERS_PER_VECTOR
        missed += not np.intersect1d(first, second).size
    assert missed <= 1


def test_classifiers_tell_held_out_rows_apart(spark):
    random = np.random.default_rng(1)
    words = [f"{a}{b}" for a in "bcdfgh" for b in ("ano", "ello", "irt", "uppa")]
    # Made-up texts: toxic ones hold an invented insult, bad ones shout.
    texts, toxic, bad = [], [], []
    for i in range(600):
        chosen = random.choice(words, 30).tolist()
        toxic.append(i % 5 == 0)
        bad.append(i % 3 == 0)
        text = " ".join(chosen + ["grubbler"] * toxic[-1])
        texts.append((i, " ".join(w.upper() + "!!" for w in text.split()) if bad[-1] else text))
    docs = documents(spark, texts + [(900, None), (901, "")])
    known = spark.createDataFrame([(i,) for i in range(300) if toxic[i]], "doc_id long")
    scores = _rows(toxicity.score(docs, toxicity.train(docs, known, 0.2)))
    assert np.mean([(scores[i]["score"] >= 0.5) == toxic[i] for i in range(300, 600)]) > 0.97
    labels = spark.createDataFrame([(i, int(not bad[i])) for i in range(300)], "doc_id long, label int")
    scores = _rows(quality.score(docs, quality.learn(docs, labels)))
    assert np.mean([(scores[i]["score"] >= 0.3) == (not bad[i]) for i in range(300, 600)]) > 0.97
    assert all(0 <= scores[i]["score"] <= 1 for i in (900, 901))


def test_empty_tables_give_empty_results(spark):
    none = documents(spark, [])
    results = [
        exact_dedup.find_copies(none),
        simhash.group_near_duplicates(none, 3, 3),
        passages.remove_repeats(none),
        pii.pseudonymise(none, "k"),
        packing.pack_documents(none, queries.tokenizer_json("word_bpe_49k.json"), 2),
        toxicity.score(none, toxicity.train(none, none.select("doc_id"), 0.1)),
        quality.score(none, quality.learn(none, none.selectExpr("doc_id", "1 as label"))),
        vectors.find_similar(spark.createDataFrame([], "vec_id long, embedding array<float>")),
    ]
    assert all(df.isEmpty() for df in results)
