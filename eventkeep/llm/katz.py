"""Language-model scoring with Katz backoff.

Counts of words and of word pairs are discounted by Good-Turing; what the discounts free after a
word is spread over the words never seen there, in proportion to their own probability, by a
weight that makes every distribution sum to one.

Every word keeps its own pairs. The most frequent words, up to ``2**20``, are also in a
dictionary, which can be sent to every task; the others are known by their hashes and joined from
tables. All unseen words together have the probability that Good-Turing leaves for them.

The logarithm of a token's probability is evaluated by recursion: the shorter history's value,
plus the history's backoff weight, plus a gain if the pair was seen. For words of the dictionary
the first two are looked up where the text is read, and so are the gains of the most frequent
pairs. Everything else grows with the corpus: pairs are dealt to parts by key, both for counting
and for scoring, and travel as compressed arrays, because most of them occur only once.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventkeep.llm.tables import id_and_text, slices, stored
from eventkeep.workspace import run_dir

_ID_BITS = 20
#: Ids of the dictionary: any word outside it, then the end of a text, then words, frequent ones first.
_RARE, _END, _FIRST = 1, 2, 3
_MAX_WORDS = (1 << _ID_BITS) - _FIRST
#: Good-Turing discounts counts up to this one; larger counts are trusted.
_RELIABLE = 5
#: The code of a word outside the dictionary, and its key, is its hash with the sign bit set.
_HASH_SEED = 42
_SIGN = -(1 << 63)
#: Keys of pairs are positive; those with a word outside the dictionary are hashes with this bit set.
_HASHED = 1 << 62
_TURN = 21
#: Different words that a task counts before it sends their counts on.
_COUNTED = 1 << 18
#: Bytes of text whose pairs are sent together.
_SLICE = 2 << 20
#: Tokens of the training text to a part.
_PART_TOKENS = 1 << 22
#: Pairs after a word share a part, except after the words with ids below this one.
_SPREAD = 1 << 10
#: What a part is told for a document, or knows for a key.
_SUMS = ("known", "base", "score")


def discounts(seen_times: dict[int, int]) -> list[float]:
    """Good-Turing factors for counts 0 to ``_RELIABLE`` from the number of items by count.

    Where a corpus is too small for a ratio between 0 and 1, half a count is taken instead.
    """
    n = [seen_times.get(r, 0) for r in range(_RELIABLE + 2)]
    tail = (_RELIABLE + 1) * n[_RELIABLE + 1] / n[1] if n[1] else 1.0
    factors = [0.0]
    for r in range(1, _RELIABLE + 1):
        ratio = (r + 1) * n[r + 1] / (r * n[r]) if n[r] else 0.0
        factor = (ratio - tail) / (1 - tail) if tail < 1 else 0.0
        factors.append(factor if 0 < factor < 1 else (r - 0.5) / r)
    return factors


def _discounted(count: Column, factors: list[float]) -> Column:
    """``count`` times its factor."""
    reliable = count * F.element_at(F.array(*map(F.lit, factors)), F.least(count, F.lit(_RELIABLE)).cast("int") + 1)
    return F.when(count > _RELIABLE, count.cast("double")).otherwise(reliable)


def _discounted_array(count: np.ndarray, factors: list[float]) -> np.ndarray:
    return count * np.array([*factors, 1.0])[np.minimum(count, _RELIABLE + 1)]


def _times(counts: DataFrame) -> dict[int, int]:
    rows = counts.where(F.col("count") <= _RELIABLE + 1).groupBy("count").agg(F.count("*").alias("n")).collect()
    return {row["count"]: row["n"] for row in rows}


def packed(values: np.ndarray) -> bytes:
    """Eight-byte numbers, compressed: all their first bytes, then all their second bytes, and so on."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8).T)
    return len(values).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def unpacked(data: bytes, kind: type = np.int64) -> np.ndarray:
    size = int.from_bytes(data[:8], "little")
    planes = np.frombuffer(pa.decompress(data[8:], size * 8, "zstd"), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, -1).T).view(kind).reshape(-1)


def dealt(keys: np.ndarray, parts: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each part that has some of ``keys``, with their places in order."""
    first = keys >> _ID_BITS
    dealt_by = np.where((first < _SPREAD) | (keys >= _HASHED), keys, first).view(np.uint64)
    part = (dealt_by * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)) % np.uint64(parts)
    order = np.argsort(part, kind="stable")
    found, starts = np.unique(part[order], return_index=True)
    yield from zip(found.tolist(), np.split(order, starts[1:]))


@dataclass
class Words:
    """The dictionary's words by their hashes, in order, and their ids."""

    hashes: np.ndarray
    ids: np.ndarray

    def neighbours(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Codes of all neighbouring tokens, and the number of the text that each pair is in.

        The end of a text stands before and after its words. A code is a word's id or, outside the
        dictionary, its hash.
        """
        found: defaultdict[bytes, int] = defaultdict()
        found.default_factory = found.__len__
        tokens = []
        for text in texts:
            words = [b"", *text.lower().split(), b""]
            tokens.append(np.fromiter(map(found.__getitem__, words), np.int32, len(words)))
        codes = np.fromiter((_hash(word) for word in found), np.int64, len(found))
        at = np.minimum(np.searchsorted(self.hashes, codes), len(self.hashes) - 1)
        codes = np.where(self.hashes[at] == codes, self.ids[at], codes)
        first, second = (codes[np.concatenate([x[part] for x in tokens])] for part in (slice(None, -1), slice(1, None)))
        return first, second, np.repeat(np.arange(len(texts), dtype=np.int32), [len(x) - 1 for x in tokens])


def _hash(word: bytes) -> int:
    return (xxhash.xxh64_intdigest(word, _HASH_SEED) | 1 << 63) - (1 << 64)


@dataclass
class Gains:
    """What seen pairs of the dictionary's words add to a text's score.

    ``after`` holds, by the first word's id, the logarithm of what its discounted counts are
    multiplied by, less its backoff weight.
    """

    factors: list[float]
    after: np.ndarray
    log_p: np.ndarray

    def of(self, first: np.ndarray, second: np.ndarray, count: np.ndarray) -> np.ndarray:
        return np.log10(_discounted_array(count, self.factors)) + self.after[first] - self.log_p[second]


@dataclass
class Dictionary:
    """Frequent words and, by id, their logarithmic probability, backoff weight and baseline.

    ``pairs`` holds the keys of frequent pairs in order, and ``gains`` what each adds.
    """

    words: Words
    log_p: np.ndarray
    backoff: np.ndarray
    base: np.ndarray
    pairs: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    gains: np.ndarray = field(default_factory=lambda: np.zeros(0))

    @property
    def ids(self) -> dict[int, int]:
        """Ids by the words' hashes."""
        return dict(zip(self.words.hashes.tolist(), self.words.ids.tolist()))

    def gained(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """What each of ``keys`` adds if it is frequent, and which ones are."""
        if not len(self.pairs):
            return np.zeros(len(keys)), np.zeros(len(keys), bool)
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        found = self.pairs[at] == keys
        return np.where(found, self.gains[at], 0.0), found


def pair_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Keys of pairs of codes, as :func:`_pair_key` gives them."""
    turned = second << _TURN | (second.view(np.uint64) >> np.uint64(64 - _TURN)).view(np.int64)
    return np.where((first < 0) | (second < 0), (first ^ turned) & (_HASHED - 1) | _HASHED, first << _ID_BITS | second)


def _pair_key(first: Column, second: Column) -> Column:
    turned = F.shiftleft(second, _TURN).bitwiseOR(F.shiftrightunsigned(second, 64 - _TURN))
    hashed = first.bitwiseXOR(turned).bitwiseAND(F.lit(_HASHED - 1)).bitwiseOR(F.lit(_HASHED))
    return F.when((first < 0) | (second < 0), hashed).otherwise(F.shiftleft(first, _ID_BITS).bitwiseOR(second))


@dataclass
class Model:
    """A trained model: the dictionary, the other values by part, and the size of the training text.

    ``pairs`` has the counted pairs of every part, and ``rare`` the values of keys with a word
    outside the dictionary.
    """

    dictionary: Dictionary
    gains: Gains
    pairs: DataFrame
    rare: DataFrame
    parts: int
    tokens: int

    @property
    def values(self) -> DataFrame:
        """``(key, known, base, score)``: what an occurrence of each key adds to a text's sums."""
        gains = self.gains

        def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for first, second, count in _pairs_of(batches):
                own = (first >= 0) & (second >= 0)
                gain = gains.of(first[own], second[own], count[own])
                none = np.zeros(len(gain))
                yield _batch(key=pair_keys(first[own], second[own]), known=none, base=none, score=gain)

        return self.pairs.mapInArrow(read, self.rare.schema).unionByName(self.rare)


def _batch(**columns: np.ndarray | list) -> pa.RecordBatch:
    return pa.record_batch([pa.array(values) for values in columns.values()], list(columns))


def _pairs_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The arrays ``first``, ``second`` and ``count`` of every row."""
    for batch in batches:
        for row in zip(*(batch.column(name) for name in ("first", "second", "count"))):
            yield tuple(unpacked(value.as_py()) for value in row)


def count_words(texts: DataFrame) -> DataFrame:
    """``(word, count)`` over all texts; the end of a text is the empty word."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[bytes] = Counter()
        for _, slice_texts in slices(batches):
            for text in slice_texts:
                found.update(text.lower().split())
            found[b""] += len(slice_texts)
            if len(found) > _COUNTED:
                yield _rows(found)
                found.clear()
        yield _rows(found)

    def _rows(found: Counter[bytes]) -> pa.RecordBatch:
        return pa.record_batch([pa.array(found.keys(), pa.binary()), pa.array(found.values(), pa.int64())], ["word", "count"])

    return texts.mapInArrow(counted, "word binary, count long").groupBy("word").agg(F.sum("count").alias("count"))


_PAIRS = "part int, first binary, second binary, count binary"


def count_pairs(texts: DataFrame, words: Words, parts: int) -> DataFrame:
    """Neighbouring codes and their counts, as packed arrays with a row per part.

    ``times`` tells how many pairs occur once, twice and so on, up to the first count that is not
    discounted.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, slice_texts in slices(batches, _SLICE):
            first, second, _ = words.neighbours(slice_texts)
            keys, first, second, count = _summed(first, second, np.ones(len(first)))
            for part, at in dealt(keys, parts):
                yield _row(part, first[at], second[at], count[at])

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = list(_pairs_of(batches))
        if found:
            _, first, second, count = _summed(*map(np.concatenate, zip(*found)))
            times = np.bincount(np.minimum(count, _RELIABLE + 2), minlength=_RELIABLE + 3)[: _RELIABLE + 2]
            row = _row(0, first, second, count)
            yield pa.record_batch([*row.columns[1:], pa.array([times.tolist()])], ["first", "second", "count", "times"])

    def _summed(first: np.ndarray, second: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, ...]:
        keys, at, same = np.unique(pair_keys(first, second), return_index=True, return_inverse=True)
        return keys, first[at], second[at], np.bincount(same, count).astype(np.int64)

    def _row(part: int, *arrays: np.ndarray) -> pa.RecordBatch:
        columns = [pa.array([part], pa.int32()), *(pa.array([packed(x)], pa.binary()) for x in arrays)]
        return pa.record_batch(columns, ["part", "first", "second", "count"])

    found = texts.mapInArrow(counted, _PAIRS).repartitionById(parts, "part")
    return found.mapInArrow(merged, "first binary, second binary, count binary, times array<long>")


def _least_count(words: DataFrame, total: int) -> int:
    """The smallest count that no more words exceed than the dictionary holds beside the end of a text."""
    left = _MAX_WORDS - 1
    certain = total // left + 1
    times = words.groupBy(F.least("count", F.lit(certain)).alias("count")).agg(F.count("*").alias("n")).collect()
    for count, n in sorted(map(tuple, times), reverse=True):
        left -= n
        if left < 0:
            return count
    return 0


def train(texts: DataFrame) -> Model | None:
    """Learn from ``(doc_id, text)``; nothing can be learned from no texts.

    The counts are kept in a table partitioned by the length of the n-gram.
    """
    spark, root = texts.sparkSession, run_dir(texts.sparkSession, "llm/ngrams")
    count_words(texts).write.parquet(f"{root}/order=1")
    words = spark.read.schema("word binary, count long").parquet(f"{root}/order=1")
    total, distinct = words.agg(F.sum("count"), F.count("*")).first()
    if not total:
        return None
    factors = discounts(_times(words))
    mass = _discounted(F.col("count"), factors) / total
    is_frequent = (F.col("count") > _least_count(words, total)) | (F.col("word") == F.lit(b""))
    in_words = words.agg(F.sum(mass)).first()[0]
    unseen = max(1 - in_words, 0.5 / total)

    code = F.xxhash64("word").bitwiseOR(F.lit(_SIGN))
    frequent = words.where(is_frequent).select(code.alias("code"), "count", mass.alias("p")).toArrow().sort_by([("count", "descending")])
    hashes, size, whole = frequent["code"].to_numpy(), _FIRST + len(frequent), in_words + unseen
    p, base = np.ones(size), np.zeros(size)
    p[_RARE] = unseen / whole
    p[_FIRST:] = frequent["p"].to_numpy() / whole
    base[_FIRST:] = np.log10(frequent["count"].to_numpy() + 1.0) - math.log10(total + distinct + 1)
    ids = np.arange(_FIRST, size)
    end = int(np.flatnonzero(hashes == _hash(b""))[0])
    p[_END], base[_END], ids[end] = p[ids[end]], base[ids[end]], _END
    order = np.argsort(hashes)
    dictionary = Dictionary(Words(hashes[order], ids[order]), np.log10(p), np.zeros(size), base)

    parts = max(spark.sparkContext.defaultParallelism, total // _PART_TOKENS)
    pairs = stored(count_pairs(texts, dictionary.words, 2 * parts), "pair_counts")
    times = np.sum([row["times"] for row in pairs.select("times").collect()], axis=0)
    factors = discounts(dict(enumerate(times.tolist())))
    pairs = pairs.drop("times")

    def rare_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for first, second, count in _pairs_of(batches):
            rare = (first < 0) | (second < 0)
            known = np.where(second < 0, 0.0, p[np.maximum(second, 0)])
            yield _batch(first=first[rare], second=second[rare], count=count[rare], lower=known[rare])

    def own_histories(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for first, second, count in _pairs_of(batches):
            own = (first >= 0) & (second >= 0)
            found, at = np.unique(first[own], return_inverse=True)
            if len(found):
                values = count[own], _discounted_array(count[own], factors), p[second[own]]
                n, mass, lower = (np.bincount(at, x) for x in values)
                yield _batch(first=found, n=n.astype(np.int64), mass=mass, lower=lower)

    by_hash = words.where(~is_frequent).select(code.alias("second"), (mass / whole).alias("lower"))
    rare = pairs.mapInArrow(rare_pairs, "first long, second long, count long, lower double")
    after = rare.where("second >= 0").unionByName(rare.where("second < 0").drop("lower").join(by_hash, "second"))
    after = stored(after, "rare_pairs").withColumn("mass", _discounted(F.col("count"), factors))
    histories = pairs.mapInArrow(own_histories, "first long, n long, mass double, lower double")
    histories = histories.unionByName(after.select("first", F.col("count").alias("n"), "mass", "lower"))
    histories = histories.groupBy("first").agg(*(F.sum(name).alias(name) for name in ("n", "mass", "lower")))
    left, free = 1 - F.col("lower"), 1 - F.col("mass") / F.col("n")
    # Where every word was seen, or nothing was discounted, the seen words share everything.
    spread = (left > 1e-9) & (free > 1e-12)
    scale = -F.log10(F.when(spread, F.col("n")).otherwise(F.col("mass")))
    backoff = F.when(spread, F.log10(free / left)).otherwise(-12.0)
    histories = stored(histories.select("first", scale.alias("scale"), backoff.alias("backoff")), "histories")
    of_ids, of_hashes = histories.where("first >= 0").toArrow(), histories.where("first < 0")
    scales = np.zeros(size)
    for array, name in ((scales, "scale"), (dictionary.backoff, "backoff")):
        array[of_ids["first"].to_numpy()] = of_ids[name].to_numpy()
    gains = Gains(factors, scales - dictionary.backoff, dictionary.log_p)

    # Few pairs can be this frequent: no more than the dictionary has words.
    if total > _MAX_WORDS:

        def frequent_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for first, second, count in _pairs_of(batches):
                often = (count > total / _MAX_WORDS) & (first >= 0) & (second >= 0)
                first, second, count = first[often], second[often], count[often]
                yield _batch(key=pair_keys(first, second), score=gains.of(first, second, count))

        found = pairs.mapInArrow(frequent_pairs, "key long, score double").toArrow().sort_by("key")
        dictionary.pairs, dictionary.gains = (found.column(i).to_numpy() for i in range(2))

    zero = F.lit(0.0)
    after = after.join(histories.select("first", (F.col("scale") - F.col("backoff")).alias("after")), "first")
    gain = F.log10("mass") + F.col("after") - F.log10("lower")
    of_pairs = after.select(_pair_key(F.col("first"), F.col("second")).alias("key"), zero.alias("known"), zero.alias("base"), gain.alias("score"))
    of_words = words.where(~is_frequent).withColumn("first", code).join(of_hashes, "first").select(
        F.col("first").alias("key"),
        F.lit(1.0).alias("known"),
        F.log10(F.col("count") + 1).alias("base"),
        (F.log10(mass) - math.log10(unseen) + F.col("backoff")).alias("score"),
    )
    # A word outside the dictionary counts as unseen until its own row corrects that.
    dictionary.base[_RARE] = -math.log10(total + distinct + 1)
    return Model(dictionary, gains, pairs, of_pairs.unionByName(of_words), parts, total)


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``(doc_id, n_tokens, n_known, base_score, score)`` of every whole text, in log10.

    ``base_score`` is the add-one unigram baseline. Null texts are empty: they have one token,
    their end. Rows that share an id are summed as one document; null ids form one as well.
    """
    dictionary, gains, parts = model.dictionary, model.gains, model.parts
    # A row has the keys that some documents ask for, with each key's document, or it has known
    # values: of pairs by their counts, of other keys as they are.
    columns = ("keys", "docs", "sums", "first", "second", "count")
    asked = f"part int, ids array<long>, {', '.join(f'{name} binary' for name in columns)}"

    def _row(part: int, ids: list | None = None, **arrays: np.ndarray) -> pa.RecordBatch:
        data = [pa.array([packed(arrays[name]) if name in arrays else None], pa.binary()) for name in columns]
        return pa.record_batch([pa.array([part], pa.int32()), pa.array([ids], pa.list_(pa.int64())), *data], ["part", "ids", *columns])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, texts in slices(batches, _SLICE):
            first, second, docs = dictionary.words.neighbours(texts)
            keys, outside = pair_keys(first, second), second < 0
            gained, frequent = dictionary.gained(keys)
            before, word = np.where(first < 0, _RARE, first), np.where(outside, _RARE, second)
            lower = dictionary.log_p[word] + dictionary.backoff[before] + gained
            sums = [np.bincount(docs, x, len(texts)) for x in (np.ones(len(docs)), ~outside, dictionary.base[word], lower)]
            yield _row((doc_ids[0] or 0) % parts, doc_ids, sums=np.concatenate(sums))
            keys, docs = np.concatenate([keys[~frequent], second[outside]]), np.concatenate([docs[~frequent], docs[outside]])
            order = np.argsort(keys)
            keys, docs = keys[order], docs[order]
            for part, at in dealt(keys, parts):
                owners, own = np.unique(docs[at], return_inverse=True)
                yield _row(part, [doc_ids[i] for i in owners.tolist()], keys=np.diff(keys[at], prepend=0), docs=own.astype(np.int64))

    def by_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("key").to_numpy()
            sums = np.stack([batch.column(name).to_numpy() for name in _SUMS])
            for part, at in dealt(keys, parts):
                yield _row(part, keys=np.diff(keys[at], prepend=0), sums=sums[:, at].reshape(-1))

    def pairs_by_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for first, second, count in _pairs_of(batches):
            own = (first >= 0) & (second >= 0)
            first, second, count = first[own], second[own], count[own]
            for part, at in dealt(pair_keys(first, second), parts):
                yield _row(part, first=first[at], second=second[at], count=count[at])

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        questions, pairs, others = [], [], []
        for row in (row for batch in batches for row in batch.to_pylist()):
            if row["first"] is not None:
                first, second, count = (unpacked(row[name]) for name in ("first", "second", "count"))
                pairs.append((pair_keys(first, second), gains.of(first, second, count)[None]))
            elif row["ids"] is None:
                others.append((np.cumsum(unpacked(row["keys"])), unpacked(row["sums"], np.float64).reshape(len(_SUMS), -1)))
            elif row["keys"] is None:
                yield _sums(row["ids"], unpacked(row["sums"], np.float64).reshape(4, -1))
            else:
                questions.append(row)
        known = [_in_order(found) for found in (pairs, others) if found]
        for row in questions:
            wanted, docs, size = np.cumsum(unpacked(row["keys"])), unpacked(row["docs"]), len(row["ids"])
            sums = np.zeros((4, size))
            for keys, values in known:
                at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
                found = keys[at] == wanted
                for total, value in zip(sums[-len(values) :], values):
                    total += np.bincount(docs[found], value[at[found]], size)
            yield _sums(row["ids"], sums)

    def _in_order(found: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        keys, values = np.concatenate([x[0] for x in found]), np.concatenate([x[1] for x in found], axis=1)
        found.clear()
        order = np.argsort(keys)
        return keys[order], values[:, order]

    def _sums(ids: list, sums: np.ndarray | list[np.ndarray]) -> pa.RecordBatch:
        return pa.record_batch([pa.array(ids, pa.int64()), *(pa.array(x, pa.float64()) for x in sums)], ["doc_id", "tokens", *_SUMS])

    rows = id_and_text(docs).mapInArrow(read, asked)
    rows = rows.union(model.pairs.mapInArrow(pairs_by_part, asked)).union(model.rare.mapInArrow(by_part, asked))
    found = rows.repartitionById(parts, "part").mapInArrow(summed, "doc_id long, tokens double, known double, base double, score double")
    return found.groupBy("doc_id").agg(
        F.round(F.sum("tokens")).cast("long").alias("n_tokens"),
        F.round(F.sum("known")).cast("long").alias("n_known"),
        F.sum("base").alias("base_score"),
        F.sum("score").alias("score"),
    )
