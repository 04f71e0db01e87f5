"""Packing token sequences into windows by Karmarkar-Karp multiway differencing.

Documents are cut at the window size; full pieces are windows of their own. What is left of
each document is packed in groups of neighbouring documents: every piece starts as a partial
partition with one filled window, and the two partitions with the largest difference between
their fullest and emptiest windows are merged, full against empty, until one partition of
near-equal windows is left. If its fullest window exceeds the capacity, the group is packed
again with one window more.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import count

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from eventkeep.llm.bpe import WordEncoder, encoder
from eventkeep.llm.tables import id_and_text, slices

SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
#: Pieces packed together; a group wastes less than one window.
GROUP = 1024
#: Sequence ids of one input partition start at its number times this.
_STRIDE = 1 << 36
_ID_BYTES = 4


def differencing(lengths: list[int], windows: int) -> list[tuple[int, list[int]]]:
    """``(-total, members)`` of the non-empty windows after multiway differencing, fullest first."""
    order = count()
    heap = [(-n, next(order), [(-n, [i])]) for i, n in enumerate(lengths)]
    heapq.heapify(heap)
    while len(heap) > 1:
        a, b = heapq.heappop(heap)[2], heapq.heappop(heap)[2]
        free = windows - len(a)
        # The fullest of b go to empty windows, the others to the emptiest of a, least to fullest.
        overlap = b[free:]
        for k, (total, members) in enumerate(overlap, 1):
            other, others = a[-k]
            a[-k] = (other + total, others + members)
        a += b[:free]
        a.sort()
        emptiest = a[-1][0] if len(a) == windows else 0
        heapq.heappush(heap, (a[0][0] - emptiest, next(order), a))
    return heap[0][2] if heap else []


def pack(lengths: list[int], capacity: int) -> list[list[int]]:
    """Indices of ``lengths`` (each at most ``capacity``) per window."""
    windows = -(-sum(lengths) // capacity)
    while True:
        packed = differencing(lengths, windows)
        if not packed or -packed[0][0] <= capacity:
            return [members for _, members in packed]
        # Half of what the excess asks for, so that the count is not overshot.
        windows += max(1, windows * (-packed[0][0] - capacity) // (2 * capacity))


def pack_documents(docs: DataFrame, tokenizer_json: str, end_id: int, capacity: int = 4096) -> DataFrame:
    """Cut every tokenised document into pieces and give each a sequence and an offset in it.

    One row per piece: ``doc_id``, ``start`` (the document's ids before it), ``length``, ``ids``
    (little-endian unsigned 32-bit), ``doc_tokens`` (with ``end_id``, which closes every
    document), ``sequence_id`` and ``offset``. Packing stays inside each partition of the input,
    so nothing is shuffled; a retried task numbers its sequences as before.

    ``tokenizer_json`` must drop white space and case, so that words are encoded alone. Null and blank
    texts are one piece holding ``end_id``. Repeated rows are packed once each.
    """
    end = end_id.to_bytes(_ID_BYTES, "little")

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(WordEncoder, tokenizer_json)
        sequence = count(TaskContext.get().partitionId() * _STRIDE)
        waiting: list[tuple] = []
        for doc_ids, texts in slices(batches):
            full = []
            for doc_id, ids in zip(doc_ids, words.encode([_words(t) for t in texts])):
                ids += end
                total = len(ids) // _ID_BYTES
                for start in range(0, total, capacity):
                    piece = ids[start * _ID_BYTES : (start + capacity) * _ID_BYTES]
                    if len(piece) == capacity * _ID_BYTES:
                        full.append((doc_id, start, capacity, piece, total, next(sequence), 0))
                    else:
                        waiting.append((doc_id, start, len(piece) // _ID_BYTES, piece, total))
            yield _rows(full)
            while len(waiting) >= GROUP:
                yield _windows(waiting[:GROUP], capacity, sequence)
                del waiting[:GROUP]
        yield _windows(waiting, capacity, sequence)

    return id_and_text(docs).mapInArrow(packed, SCHEMA)


def _words(text: bytes) -> list[bytes]:
    """Words in lower case, as the tokenizer reads them, unless a special token may stand among them."""
    return (text if b"<|" in text else text.lower()).split()


def _windows(pieces: list[tuple], capacity: int, sequence: Iterator[int]) -> pa.RecordBatch:
    rows = []
    for members in pack([piece[2] for piece in pieces], capacity):
        number, offset = next(sequence), 0
        for i in members:
            rows.append((*pieces[i], number, offset))
            offset += pieces[i][2]
    return _rows(rows)


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    names = [column.split()[0] for column in SCHEMA.split(", ")]
    types = [pa.binary() if name == "ids" else pa.int64() for name in names]
    columns = zip(*rows) if rows else [[] for _ in names]
    return pa.record_batch([pa.array(list(c), t) for c, t in zip(columns, types)], names)
