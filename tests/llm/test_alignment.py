"""The alignment of two tokenizers against one worked out from whole texts and plain counters."""

import os
import random
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from odd_documents import TEXTS, documents

from eventkeep.llm import alignment, bpe, queries

# Made-up texts with special tokens' strings, byte fallbacks and characters that pieces write for others.
ODD = ["<s> a</s><|endoftext|> <0x0A>", "a;\r\n  b \r c)\r", "no ▁ way", " ", "  ", "\n", "\r", "\r\r x", "\x00 \x1c\x85　 z ", "é \U0001f600 漢字"]


def _model() -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def _plain(texts):
    """``(n_a, n_b, n_groups, n_links, n_best, count_sum, groups)`` of each text, from byte ranges."""
    content = queries.tokenizer_json("byte_bpe_50k.json")
    first = Tokenizer.from_str(content)
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_proto=_model())
    a_bytes, b_bytes = bpe.token_bytes(content), alignment.piece_bytes(_model())
    found, counts = [], Counter()
    for text in texts:
        a, b = (first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)) if text else ([], [])
        whole = (" " + (text or "")).encode()
        if not text or b"".join(a_bytes[i] for i in a) != whole or b"".join(b_bytes[i] for i in b) != whole:
            found.append(([], []))
            continue
        ranges = []
        for ids, names in ((a, a_bytes), (b, b_bytes)):
            end = 0
            ranges.append([(i, end, end := end + len(names[i])) for i in ids])
        links = [(i, j) for i, s, e in ranges[0] for j, t, f in ranges[1] if s < f and t < e]
        cuts = sorted({e for _, _, e in ranges[0]} & {e for _, _, e in ranges[1]})
        groups = [
            [[i for i, s, e in side if start <= s and e <= end] for side in ranges] for start, end in zip([0, *cuts], cuts)
        ]
        found.append((groups, links))
        counts.update(set(links))
    best = defaultdict(int)
    for (a, _), count in counts.items():
        best[a] = max(best[a], count)
    return [
        (
            sum(len(a) for a, _ in groups),
            sum(len(b) for _, b in groups),
            len(groups),
            len(links),
            sum(counts[link] == best[link[0]] for link in links),
            sum(counts[link] for link in links),
            ";".join("|".join(",".join(map(str, ids)) for ids in group) for group in groups),
        )
        for groups, links in found
    ]


def _aligned(spark, texts):
    rows = alignment.align_documents(documents(spark, texts), queries.tokenizer_json("byte_bpe_50k.json"), _model()).collect()
    return sorted((r["doc_id"] is None, r["doc_id"] or 0, *r[1:]) for r in rows)


def test_alignment_matches_byte_ranges(spark, monkeypatch):
    random.seed(5)
    words = ["the", "token", "été", "naive;", "\n", "\r", "  ", "x)", "\t", "1234567", "internationalisation", "<s>"]
    mixed = [" ".join(random.choices(words, k=random.randint(1, 60))).replace("x) ", "x)") for _ in range(60)]
    texts = TEXTS + [(100 + i, t) for i, t in enumerate(ODD + mixed)]
    wanted = sorted((i is None, i or 0, *row) for (i, _), row in zip(texts, _plain([t for _, t in texts])))
    assert _aligned(spark, texts) == wanted
    # Small runs, and few merged at a time, change nothing.
    monkeypatch.setattr(alignment, "FAN_IN", 2)
    assert _aligned(spark, texts) == wanted


def test_runs_of_few_documents_merge_to_the_same_counts():
    runs = [alignment.packed_counts(*map(alignment.np.array, zip(*sorted(c.items())))) for c in ({5: 1, 9: 2}, {5: 3}, {1: 1, 9: 1})]
    pairs, counts = alignment.unpacked_counts(alignment.merge_counts(runs))
    assert dict(zip(pairs.tolist(), counts.tolist())) == {1: 1, 5: 4, 9: 3}


@pytest.mark.parametrize("texts", [[], [(1, None)], [(1, ""), (1, "")]])
def test_no_tokens_give_zeros(spark, texts):
    assert _aligned(spark, texts) == [(False, 1, 0, 0, 0, 0, 0, 0, "")] * len(texts)
