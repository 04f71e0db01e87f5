"""Alignment of two tokenizers over a corpus: which tokens cover the same bytes, and how often.

A byte-level BPE tokenizer and a piece tokenizer cut the same bytes in different places. Their
tokens fall into groups that begin and end together, and every two tokens that share a byte are
linked. How many documents hold a pair linked tells which piece translates a token best.

Pairs are counted externally. The task that reads the texts gathers its pair-document records,
sorts them by the first tokenizer's ids, and writes them as compressed runs, one per radix of
those ids. A k-way heap merge of the runs counts every pair; as all pairs of an id come in a row,
its highest count is known when the id ends. The records then stream past the counts once more,
and what each pair adds is summed per document. Only counted pairs are merged, never records, so
a token that stands in every document adds one entry per run.
"""

from __future__ import annotations

import heapq
import itertools
import math
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from operator import itemgetter

import numpy as np
import pyarrow as pa
import sentencepiece
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventkeep.llm.bpe import FragmentEncoder, cut_pattern, token_bytes
from eventkeep.llm.tables import id_and_text, slices, stored

#: Parts that the first tokenizer's ids are dealt to, by their lowest digits.
PARTS = 32
#: Links gathered before their runs are written, and runs merged at a time.
RUN_LINKS = 1_500_000
FAN_IN = 64
_RUN_DOCS = 1 << 16
#: Fragments whose ids a Python worker remembers, in each of two generations.
_REMEMBERED = 300_000
#: The mark of the second tokenizer's ids, and the bits of an id.
_SECOND = np.uint32(1 << 31)
#: Stands before the ids of a fragment that one of the tokenizers does not spell out again.
_ODD = (1 << 31) - 1
_ID = (1 << 23) - 1
#: No piece holds a line feed, so what follows one reads as in the middle of a text.
_BARRIER = "\n"


class PairEncoder(FragmentEncoder):
    """Encodes fragments with both tokenizers: the first one's ids, then the second's with a mark.

    The strings of special tokens are ordinary text.
    """

    def __init__(self, tokenizer_json: str, piece_model: bytes):
        super().__init__(tokenizer_json, _REMEMBERED)
        self._tokenizer.encode_special_tokens = True
        self._pieces = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        self._before = len(self._pieces.encode(_BARRIER))
        self.names = token_bytes(tokenizer_json), piece_bytes(piece_model)

    def _encode_new(self, fragments: list[str]) -> list[bytes]:
        # The piece model puts a space before every text. It stands for a fragment's own first
        # one; other fragments, and a lone space, are read behind a barrier instead.
        behind = [not f.startswith(" ") or f == " " for f in fragments]
        seconds = self._pieces.encode([_BARRIER + f if b else f[1:] for f, b in zip(fragments, behind)], num_threads=1)
        seconds = [ids[self._before :] if b else ids for ids, b in zip(seconds, behind)]
        firsts = [e.ids for e in self._tokenizer.encode_batch_fast(fragments, add_special_tokens=False)]
        written = [f.encode() for f in fragments]
        spelled = [_spelled(written, ids, names) for ids, names in zip((firsts, seconds), self.names)]
        odd = [[] if a and b else [_ODD] for a, b in zip(*spelled)]
        # All ids go into one array, which is then cut: most fragments have only two or three.
        parts = list(itertools.chain.from_iterable(zip(odd, firsts, seconds)))
        sizes = np.fromiter(map(len, parts), np.int64, len(parts))
        ids = np.fromiter(itertools.chain.from_iterable(parts), np.uint32, sizes.sum())
        ids |= np.repeat(np.tile(np.array([0, 0, _SECOND], np.uint32), len(fragments)), sizes)
        raw, ends = ids.astype("<u4").tobytes(), (4 * np.cumsum(sizes)[2::3]).tolist()
        return [raw[start:end] for start, end in zip([0, *ends], ends)]


def _spelled(fragments: list[bytes], ids: list[list[int]], names: list[bytes]) -> list[bool]:
    """Whether the tokens of each fragment spell it."""
    return [b"".join([names[i] for i in own]) == fragment for fragment, own in zip(fragments, ids)]


def piece_bytes(piece_model: bytes) -> list[bytes]:
    """The bytes of every token of a sentencepiece model by id."""
    model = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
    pieces = ((model.id_to_piece(i), model.is_byte(i)) for i in range(model.get_piece_size()))
    return [bytes([int(p[3:5], 16)]) if is_byte else p.replace("▁", " ").encode() for p, is_byte in pieces]


class Aligner:
    """Aligns whole texts. A text is cut where neither tokenizer has a token across."""

    def __init__(self, tokenizer_json: str, piece_model: bytes):
        self._encoder = PairEncoder(tokenizer_json, piece_model)
        self._names = self._encoder.names
        self._sizes = [np.array([len(name) for name in names]) for names in self._names]
        self._fragments = cut_pattern(itertools.chain(*self._names)).findall
        self._most = max(map(len, self._names))
        # Every id with each mark behind it, in eight bytes that end in zeros.
        self._written = np.array([f"{i}{mark}".encode() for mark in ",|;" for i in range(self._most)], "S8").view(np.int64)

    def of(self, texts: list[bytes]) -> Iterator[tuple[int, int, int, bytes, str]]:
        """Per text: numbers of first tokens, of second ones and of groups, the links and the groups.

        A link is ``a << 32 | b``, one for every two tokens with a byte in common. Groups read
        ``a1,a2|b1;a3|b2,b3``. Empty texts and texts that the tokens do not spell have none.
        """
        whole = [b" " + text if text else b"" for text in texts]
        for text, ids in zip(whole, self._encoder.encode([self._fragments(text) for text in whole])):
            both = np.frombuffer(ids, "<u4")
            odd = both == _ODD
            if any_odd := odd.any():
                both = both[~odd]
            second = both >= _SECOND
            a, b = both[~second].astype(np.int64), (both[second] ^ _SECOND).astype(np.int64)
            # Fragments that are all spelled spell the text; with others among them, look at the whole.
            known = not any_odd or all(
                b"".join(map(names.__getitem__, own.tolist())) == text for names, own in zip(self._names, (a, b))
            )
            yield self._aligned(a, b) if text and known else (0, 0, 0, b"", "")

    def _aligned(self, a: np.ndarray, b: np.ndarray) -> tuple[int, int, int, bytes, str]:
        a_ends, b_ends = np.cumsum(self._sizes[0][a]), np.cumsum(self._sizes[1][b])
        ending = np.zeros(a_ends[-1] + 1, np.int8)
        ending[a_ends] = 1
        ending[b_ends] += 2
        # Between two neighbouring ends of either kind lies one token of each: a link.
        kind = ending[np.flatnonzero(ending)]
        a_ending, b_ending, together = kind & 1, kind >> 1, kind == 3
        i, j = np.cumsum(a_ending, dtype=np.int64) - a_ending, np.cumsum(b_ending, dtype=np.int64) - b_ending
        a_last, b_last = i[together], j[together]
        # Every group lists its first tokens, then its second ones.
        a_place = np.arange(len(a)) + np.repeat(np.append(0, b_last[:-1] + 1), np.diff(a_last, prepend=-1))
        b_place = np.arange(len(b)) + np.repeat(a_last + 1, np.diff(b_last, prepend=-1))
        written = np.empty(len(a) + len(b), np.int64)
        written[a_place], written[b_place] = a, b
        written[a_place[a_last]] += self._most
        written[b_place[b_last]] += 2 * self._most
        groups = self._written[written].tobytes().translate(None, b"\0")[:-1].decode()
        return len(a), len(b), len(a_last), (a[i] << 32 | b[j]).astype("<i8").tobytes(), groups


@lru_cache(maxsize=1)
def _aligner(tokenizer_json: str, piece_model: bytes) -> Aligner:
    """This Python worker's aligner, kept from task to task with what it remembers."""
    return Aligner(tokenizer_json, piece_model)


def packed_counts(pairs: np.ndarray, counts: np.ndarray) -> bytes:
    """Sorted pairs with their counts, compressed; neighbouring pairs differ by little."""
    return zstandard.compress(np.diff(pairs, prepend=0).astype("<i8").tobytes() + counts.astype("<i8").tobytes(), 1)


def unpacked_counts(run: bytes) -> tuple[np.ndarray, np.ndarray]:
    both = np.frombuffer(zstandard.decompress(run), "<i8")
    return np.cumsum(both[: len(both) // 2]), both[len(both) // 2 :]


def merge_counts(runs: Iterable[bytes]) -> bytes:
    """One run out of many: a heap merge in the order of the pairs that adds up equal ones."""

    def entries(run: bytes) -> Iterator[tuple[int, int]]:
        pairs, counts = unpacked_counts(run)
        for start in range(0, len(pairs), 4096):
            yield from zip(pairs[start : start + 4096].tolist(), counts[start : start + 4096].tolist())

    merged = itertools.groupby(heapq.merge(*map(entries, runs)), itemgetter(0))
    found = np.fromiter(((pair, sum(map(itemgetter(1), same))) for pair, same in merged), np.dtype("i8,i8"))
    return packed_counts(found["f0"], found["f1"])


def _runs(links: list[bytes]) -> Iterator[tuple[int, bytes, bytes]]:
    """``(part, counts, records)`` of the links of consecutive documents, each part sorted by pair.

    The records are the documents of every pair in turn, by place, and how often each holds it.
    """
    doc = np.repeat(np.arange(len(links)), [len(x) // 8 for x in links])
    pair = np.frombuffer(b"".join(links), "<i8")
    # Ids have 23 bits at most, so both and the document's place fit one number.
    held, times = np.unique((pair >> 32 << 40) | (pair & _ID) << 16 | doc, return_counts=True)
    pair, doc = held >> 40 << 32 | (held >> 16 & _ID), held & (_RUN_DOCS - 1)
    part = (pair >> 32) % PARTS
    for number in np.unique(part).tolist():
        chosen = part == number
        pairs, counts = np.unique(pair[chosen], return_counts=True)
        records = doc[chosen].astype("<u2").tobytes() + times[chosen].astype("<u4").tobytes()
        yield number, packed_counts(pairs, counts), zstandard.compress(records, 1)


_DOCUMENT = "row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string"
_RUN = "slice long, part int, counts binary, records binary"


def _read(docs: DataFrame, tokenizer_json: str, piece_model: bytes) -> DataFrame:
    """One row per document and one per run, told apart by ``row`` and ``slice`` being null."""
    names = [column.split()[0] for column in f"{_DOCUMENT}, {_RUN}".split(", ")]
    kinds = [*[pa.int64()] * 6, pa.string(), pa.int64(), pa.int32(), pa.binary(), pa.binary()]

    def batch(columns: dict[str, list]) -> pa.RecordBatch:
        rows = len(next(iter(columns.values())))
        return pa.record_batch([pa.array(columns.get(n, [None] * rows), k) for n, k in zip(names, kinds)], names)

    def runs(piece: int, links: list[bytes]) -> Iterator[pa.RecordBatch]:
        if any(links):
            for part, counts, records in _runs(links):
                yield batch({"slice": [piece], "part": [part], "counts": [counts], "records": [records]})

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(tokenizer_json, piece_model)
        piece = TaskContext.get().partitionId() << 20
        waiting, size = [], 0
        # Every word of a slice is an object for a while, so slices are small.
        for doc_ids, texts in slices(batches, 1 << 20):
            rows = []
            for doc_id, found in zip(doc_ids, aligner.of(texts)):
                if len(waiting) == _RUN_DOCS or size > 8 * RUN_LINKS:
                    yield from runs(piece, waiting)
                    piece, waiting, size = piece + 1, [], 0
                row = piece * _RUN_DOCS + len(waiting)
                n_a, n_b, n_groups, links, groups = found
                rows.append((row, doc_id, n_a, n_b, n_groups, len(links) // 8, groups))
                waiting.append(links)
                size += len(links)
            yield batch(dict(zip(names, map(list, zip(*rows)))))
        yield from runs(piece, waiting)

    return id_and_text(docs).mapInArrow(read, f"{_DOCUMENT}, {_RUN}")


def count_pairs(runs: DataFrame) -> DataFrame:
    """``(part, totals)``: in how many documents every pair is linked, one merged run per part.

    At most about ``FAN_IN`` runs are merged at once; what they give is merged in turn.
    """

    def merge(key: tuple, rows: pa.Table) -> pa.Table:
        merged = merge_counts(run.as_py() for run in rows.column("counts"))
        columns = [pa.array([key[1].as_py()], pa.int64()), pa.array([key[0].as_py()], pa.int32()), pa.array([merged], pa.binary())]
        return pa.table(columns, ["slice", "part", "counts"])

    runs = runs.select("slice", "part", "counts")
    while (most := _most_runs(runs)) > 1:
        group = F.pmod(F.xxhash64("slice"), F.lit(math.ceil(most / FAN_IN))).alias("group")
        merged = runs.groupBy("part", group).applyInArrow(merge, "slice long, part int, counts binary")
        runs = stored(merged, "merged_runs")
    return runs.select("part", F.col("counts").alias("totals"))


def _most_runs(runs: DataFrame) -> int:
    return runs.groupBy("part").count().agg(F.max("count")).first()[0] or 0


def _contributions(runs: DataFrame, totals: DataFrame) -> DataFrame:
    """``(row, n_best, count_sum)``: what the pairs of one run add to each of its documents."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed, pairs, counts, best = None, None, None, None
            for piece, own, records, all_counts in zip(*(batch.column(n) for n in ("slice", "counts", "records", "totals"))):
                if all_counts.as_py() != packed:
                    packed = all_counts.as_py()
                    pairs, counts = unpacked_counts(packed)
                    first = np.flatnonzero(np.diff(pairs >> 32, prepend=-1))
                    highest = np.maximum.reduceat(counts, first)
                    best = counts == np.repeat(highest, np.diff(first, append=len(pairs)))
                own_pairs, n_docs = unpacked_counts(own.as_py())
                at = np.repeat(np.searchsorted(pairs, own_pairs), n_docs)
                raw = zstandard.decompress(records.as_py())
                docs, times = np.frombuffer(raw, "<u2", len(at)), np.frombuffer(raw, "<u4", len(at), 2 * len(at))
                # Sums stay below 2**53, so doubles hold them exactly.
                found = np.unique(docs).astype(np.int64)
                sums = [np.bincount(docs, times * value[at])[found].astype(np.int64) for value in (best, counts)]
                yield pa.record_batch([pa.array(piece.as_py() * _RUN_DOCS + found), *map(pa.array, sums)], ["row", "n_best", "count_sum"])

    # The runs of a part may be many: they are dealt to several tasks, each with the part's totals.
    shares = math.ceil(max(_most_runs(runs), 1) / FAN_IN)
    dealt = runs.withColumn("share", F.pmod(F.xxhash64("slice"), F.lit(shares)))
    copies = totals.withColumn("share", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shares - 1).cast("long"))))
    together = dealt.join(copies, ["part", "share"]).select("slice", "counts", "records", "totals")
    return together.mapInArrow(add, "row long, n_best long, count_sum long")


def align_documents(
    docs: DataFrame, tokenizer_json: str, piece_model: bytes, groups_as: Callable[[Column], Column] = lambda groups: groups
) -> DataFrame:
    """One row per document: ``doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups``.

    ``tokenizer_json`` is the content of a byte-level BPE tokenizer file, ``piece_model`` that of
    a sentencepiece model; the first reads every text with a space before it, which the second
    adds itself. ``n_best`` counts the links whose pair no other pair of the same first id
    exceeds, ``count_sum`` adds up the pairs' numbers of documents. ``groups`` is the alignment
    (see :meth:`Aligner.of`), stored as ``groups_as`` turns it, to spare the room of whole texts.

    Null and empty texts, and texts that a tokenizer cannot spell out again, have no tokens: their
    numbers are 0 and their groups empty. Every row is answered and counted, repeated or without
    an id; an empty table gives an empty result.
    """
    read = _read(docs, tokenizer_json, piece_model).withColumn("groups", groups_as(F.col("groups")))
    table = stored(read, "aligned")
    runs = table.where("slice is not null").select("slice", "part", "counts", "records")
    added = _contributions(runs, count_pairs(runs)).groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    documents = table.where("row is not null").select("row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups")
    zero = F.lit(0).cast("long")
    return documents.join(added, "row", "left").select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        F.coalesce("n_best", zero).alias("n_best"),
        F.coalesce("count_sum", zero).alias("count_sum"),
        "groups",
    )
