"""Byte-pair encoding and decoding by forced boundaries.

A merge only ever makes a token of the vocabulary, so between two bytes that stand side by side
in no token there is always a cut. A text is split at such pairs, each distinct fragment is
encoded once by the tokenizer itself, and the ids of the fragments are joined. Candidates for
cuts are the places where white space follows another character: there the tokenizer's own
word splitting starts afresh, so a fragment reads the same alone as in its text.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from eventkeep.llm.tables import id_and_text, slices

_WHITE = b" \t\n\x0b\x0c\r"
#: Fragments whose ids a Python worker remembers, in each of two generations.
REMEMBERED = 900_000


def byte_alphabet() -> dict[str, int]:
    """The printable character that byte-level vocabularies write for each byte, and its byte."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    moved = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(moved)}


def token_bytes(tokenizer_json: str) -> list[bytes]:
    """The bytes of every token by id; special tokens stand for their own text."""
    spec = json.loads(tokenizer_json)
    alphabet = byte_alphabet()
    special = {t["id"]: t["content"].encode() for t in spec["added_tokens"]}
    by_id = {i: special.get(i) or bytes(alphabet[c] for c in t) for t, i in spec["model"]["vocab"].items()} | special
    return [by_id.get(i, b"") for i in range(max(by_id) + 1)]


def cut_pattern(vocabulary: Iterable[bytes]) -> re.Pattern:
    """Matches the fragments of a text's bytes: white space and what follows, up to the next cut.

    There is no cut between two bytes that stand side by side in some token.
    """
    inside = {pair for token in vocabulary for pair in zip(token, token[1:])}
    white = b"[" + re.escape(_WHITE) + b"]"
    other = b"[^" + re.escape(_WHITE) + b"]"
    uncut = []
    for after in _WHITE:
        before = bytes(sorted(a for a, b in inside if b == after and a not in _WHITE))
        if before:
            uncut.append(b"(?<=[" + re.escape(before) + b"])" + re.escape(bytes([after])))
    across = b"(?:(?:" + b"|".join(uncut) + b")" + white + b"*" + other + b"*)*" if uncut else b""
    return re.compile(white + b"*" + other + b"+" + across + b"|" + white + b"+")


class FragmentEncoder:
    """Encodes fragments with a tokenizer and remembers the ids of those seen lately."""

    def __init__(self, tokenizer_json: str, remembered: int = REMEMBERED):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._remembered = remembered
        self._recent: dict[bytes, bytes] = {}
        self._older: dict[bytes, bytes] = {}

    def encode(self, texts: list[list[bytes]]) -> list[bytes]:
        """The ids of each text's fragments, as little-endian unsigned 32-bit integers."""
        if len(self._recent) > self._remembered:
            self._older, self._recent = self._recent, {}
        recent, older = self._recent, self._older
        found = [list(map(recent.get, fragments)) for fragments in texts]
        unseen = {f for fragments, ids in zip(texts, found) for f, i in zip(fragments, ids) if i is None}
        recent.update((f, older[f]) for f in unseen & older.keys())
        new = list(unseen - older.keys())
        recent.update(zip(new, self._encode_new([f.decode() for f in new])))
        return [
            b"".join([recent[f] if i is None else i for f, i in zip(fragments, ids)])
            for fragments, ids in zip(texts, found)
        ]


    def _encode_new(self, fragments: list[str]) -> list[bytes]:
        found = self._tokenizer.encode_batch_fast(fragments, add_special_tokens=False)
        return [np.array(e.ids, "<u4").tobytes() for e in found]


class WordEncoder(FragmentEncoder):
    """For tokenizers that drop white space: new words are encoded as one text and told apart by place."""

    def _encode_new(self, fragments: list[str]) -> list[bytes]:
        if not fragments:
            return []
        found = self._tokenizer.encode(" ".join(fragments), add_special_tokens=False)
        ids = np.array(found.ids, "<u4")
        ends = np.cumsum([len(f) + 1 for f in fragments])
        starts = np.fromiter((start for start, _ in found.offsets), np.int64, len(ids))
        cuts = np.searchsorted(starts, ends).tolist()
        return [ids[a:b].tobytes() for a, b in zip([0, *cuts], cuts)]


@lru_cache(maxsize=1)
def encoder(kind: type[FragmentEncoder], tokenizer_json: str) -> FragmentEncoder:
    """This Python worker's encoder, kept from task to task with what it remembers."""
    return kind(tokenizer_json)


def decode(ids: bytes, tokens: list[bytes]) -> str:
    """The text of ids; bytes that are no valid UTF-8 become U+FFFD."""
    return b"".join(map(tokens.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


def encode_documents(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """``(doc_id, ids, decoded)``: every text's token ids (binary, see above) and their text.

    ``tokenizer_json`` is the content of a byte-level BPE tokenizer file. Null texts are
    encoded as empty ones and have no ids; every row is answered, repeated or not.
    """

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = token_bytes(tokenizer_json)
        pattern, fragments = cut_pattern(tokens), encoder(FragmentEncoder, tokenizer_json)
        for doc_ids, texts in slices(batches):
            ids = fragments.encode([pattern.findall(t) for t in texts])
            columns = {
                "doc_id": pa.array(doc_ids, pa.int64()),
                "ids": pa.array(ids, pa.binary()),
                "decoded": pa.array([decode(i, tokens) for i in ids], pa.string()),
            }
            yield pa.record_batch(columns)

    return id_and_text(docs).mapInArrow(encoded, "doc_id long, ids binary, decoded string")
