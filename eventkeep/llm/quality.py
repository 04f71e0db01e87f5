"""Document quality from random-indexing word vectors and a small neural network.

Every word has a fixed sparse random index vector, and its word vector is the sum of the index
vectors found beside it. A document is the mean of its words' unit vectors. A two-layer network
turns that into a probability, with a temperature set on held-back rows so that the probabilities
mean what they say.

Words that several labelled documents use have their vectors in a table, summed over every
document of the corpus. Any other word is rare among the texts that can be learned from; its vector
is summed where it stands, over the document at hand, so no two words ever share one. A word is a
run of letters, as written, or of symbols; numbers are told apart by their length.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventkeep.llm.tables import free_name, id_and_text, slices, stored, text_or_empty

#: Bound of the labelled sample that the network is fitted on, and of the words in the table.
MAX_LABELLED = 20000
MAX_WORDS = 1 << 15
DIMENSIONS = 48
_REMEMBERED = 300_000
_CHUNK = 1 << 20
_TOKEN = re.compile(r"[^\W\d_]+|\d+|(?:[^\w\s]|_)+")
#: An index vector is the sum of one row of each part, chosen by 12 bits of the word's hash.
_PARTS, _PART_BITS = 3, 12


class Codes(dict):
    """Hashes of words, worked out once per word. No word has the code 0, which stands for a border."""

    def __missing__(self, word: str) -> int:
        if len(self) > _REMEMBERED:
            self.clear()
        name = "0" * len(word) if word[0].isdigit() else word
        self[word] = code = xxhash.xxh64_intdigest(name) >> 1 or 1
        return code

    def of(self, text: bytes) -> np.ndarray:
        words = _TOKEN.findall(text.decode())
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))


def _index_parts() -> np.ndarray:
    """Sparse random vectors of 1 and -1, the same in every run."""
    random = np.random.default_rng(7)
    parts = np.zeros((_PARTS, 1 << _PART_BITS, DIMENSIONS), np.float32)
    for row in parts.reshape(-1, DIMENSIONS):
        row[random.choice(DIMENSIONS, 2, replace=False)] = random.choice([-1, 1], 2)
    return parts


_INDEX = _index_parts()
#: Where each row of a part has its two entries; those of -1 are counted ``DIMENSIONS`` further on.
_ENTRIES = np.nonzero(np.concatenate([_INDEX > 0, _INDEX < 0], axis=2))[2].reshape(_PARTS, -1, 2).transpose(0, 2, 1)


def add_neighbours(sums: np.ndarray, words: np.ndarray, beside: np.ndarray) -> None:
    """Add the index vectors of the codes ``beside`` to the rows ``words`` of ``sums``, by their few entries."""
    inside = beside != 0
    rows, beside, width = words[inside] * 2 * DIMENSIONS, beside[inside], 2 * DIMENSIONS
    entries = [rows + slots[beside >> i * _PART_BITS & (1 << _PART_BITS) - 1] for i, part in enumerate(_ENTRIES) for slots in part]
    times = np.bincount(np.concatenate(entries), minlength=len(sums) * width).reshape(-1, width)
    sums += times[:, :DIMENSIONS]
    sums -= times[:, DIMENSIONS:]


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


@dataclass
class Words:
    """The table of word vectors: codes in order and their unit vectors."""

    codes: np.ndarray
    vectors: np.ndarray

    def find(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of codes in the table, and which ones are there."""
        if not len(self.codes):
            return np.zeros(len(codes), np.int64), np.zeros(len(codes), bool)
        at = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
        return at, self.codes[at] == codes

    def pooled(self, codes: np.ndarray) -> np.ndarray:
        """The mean vector of a text's words; zeros for a text without any."""
        at, known = self.find(codes)
        places, counts = np.unique(at[known], return_counts=True)
        total = counts @ self.vectors[places] if len(places) else np.zeros(DIMENSIONS)
        others = np.flatnonzero(~known)
        if len(others):
            _, words, counts = np.unique(codes[others], return_inverse=True, return_counts=True)
            sums = np.zeros((len(counts), DIMENSIONS))
            beside = np.concatenate([[0], codes, [0]])
            add_neighbours(sums, np.concatenate([words, words]), np.concatenate([beside[others], beside[others + 2]]))
            total = total + counts @ _unit(sums)
        return total / max(len(codes), 1)


def labelled_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(label, text)`` of at most ``MAX_LABELLED`` documents, chosen by a hash of their ids."""
    known = labels.where("doc_id is not null and label is not null").groupBy("doc_id").agg(F.max("label").alias("label"))
    chosen = stored(known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_LABELLED), "labelled")
    # The sample's size is bounded, so it can be broadcast.
    texts = id_and_text(docs).join(F.broadcast(chosen), "doc_id")
    return stored(texts.select(F.col("label").cast("double"), "text"), "labelled_texts")


def word_vectors(docs: DataFrame, sample: DataFrame) -> Words:
    """Vectors of the words that most texts of the sample use, two at least, from all documents."""

    def used(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = Codes()
        for _, texts in slices(batches):
            found, counts = np.unique(np.concatenate([np.unique(codes.of(text)) for text in texts]), return_counts=True)
            yield pa.record_batch([pa.array(found), pa.array(counts)], ["code", "texts"])

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, sums = Codes(), np.zeros((len(words.codes), DIMENSIONS), np.float64)
        for _, texts in slices(batches):
            line = np.concatenate([part for text in texts for part in ([0], codes.of(text))] + [[0]]).astype(np.int64)
            for start in range(1, len(line) - 1, _CHUNK):
                stop = min(start + _CHUNK, len(line) - 1)
                at, known = words.find(line[start:stop])
                places = np.flatnonzero(known) + start
                add_neighbours(sums, at[known], line[places - 1])
                add_neighbours(sums, at[known], line[places + 1])
        rows = np.flatnonzero(np.abs(sums).sum(axis=1))
        for start in range(0, len(rows), 4096):
            part = rows[start : start + 4096]
            yield pa.record_batch([pa.array(part), pa.array(sums[part].tolist(), pa.list_(pa.float64()))], ["word", "sums"])

    counts = sample.mapInArrow(used, "code long, texts long").groupBy("code").agg(F.sum("texts").alias("texts")).where("texts > 1")
    chosen = counts.orderBy(F.desc("texts"), "code").limit(MAX_WORDS).toArrow().column("code").to_numpy()
    words = Words(np.sort(chosen), np.zeros((len(chosen), DIMENSIONS)))
    parts = id_and_text(docs).mapInArrow(summed, "word long, sums array<double>")
    totals = parts.groupBy("word").agg(*(F.sum(F.col("sums")[i]).alias(f"d{i}") for i in range(DIMENSIONS))).toArrow()
    if totals.num_rows:
        columns = [column.to_numpy() for column in totals.columns]
        words.vectors[columns[0]] = np.stack(columns[1:], axis=1)
    return Words(words.codes, _unit(words.vectors).astype(np.float32))


@dataclass
class Network:
    """A hidden layer of tanh units and a logistic output, sharpened or softened by ``temperature``."""

    mean: np.ndarray
    scale: np.ndarray
    hidden: np.ndarray
    output: np.ndarray
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        return _with_bias(np.tanh(_with_bias((x - self.mean) / self.scale) @ self.hidden)) @ self.output

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        return _sigmoid(self.logits(x) / self.temperature)


def _with_bias(x: np.ndarray) -> np.ndarray:
    return np.hstack([x, np.ones((len(x), 1))])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -60, 60)))


def fit_network(x: np.ndarray, y: np.ndarray, units: int = 24, epochs: int = 60, rate: float = 0.01) -> Network:
    """Fit on four fifths of the rows and set the temperature on the rest."""
    random = np.random.default_rng(11)
    order = random.permutation(len(x))
    held, used = order[: len(x) // 5], order[len(x) // 5 :]
    net = Network(
        x[used].mean(axis=0),
        x[used].std(axis=0) + 1e-6,
        random.normal(0, 1 / np.sqrt(x.shape[1]), (x.shape[1] + 1, units)),
        np.zeros(units + 1),
    )
    moments = [[np.zeros_like(p), np.zeros_like(p)] for p in (net.hidden, net.output)]
    step = 0
    for _ in range(epochs):
        for rows in np.array_split(random.permutation(used), max(1, len(used) // 128)):
            step += 1
            inputs = _with_bias((x[rows] - net.mean) / net.scale)
            hidden = np.tanh(inputs @ net.hidden)
            error = (_sigmoid(_with_bias(hidden) @ net.output) - y[rows]) / len(rows)
            to_output = _with_bias(hidden).T @ error + 1e-4 * net.output
            to_hidden = inputs.T @ (np.outer(error, net.output[:-1]) * (1 - hidden**2)) + 1e-4 * net.hidden
            for weights, gradient, (m, s) in zip((net.hidden, net.output), (to_hidden, to_output), moments):
                m += 0.1 * (gradient - m)
                s += 0.001 * (gradient**2 - s)
                weights -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)
    if len(held):
        logits = net.logits(x[held])

        def loss(temperature: float) -> float:
            return float(np.mean(np.logaddexp(0, logits / temperature) - y[held] * logits / temperature))

        net.temperature = float(min(np.geomspace(0.25, 8, 61), key=loss))
    return net


@dataclass
class Model:
    """Word vectors and a network, or a constant score where one class is missing."""

    words: Words
    network: Network | float

    def scores(self, texts: list[np.ndarray]) -> np.ndarray:
        if isinstance(self.network, float):
            return np.full(len(texts), self.network)
        return self.network.probabilities(np.array([self.words.pooled(codes) for codes in texts]))


def learn(docs: DataFrame, labels: DataFrame) -> Model:
    """A model from all documents and ``labels(doc_id, label)`` of 0 and 1.

    Of a document labelled twice the greater label counts. Repeated rows are learned from as often
    as they stand there. Without labels of both kinds, the score is the only one's, or 1.
    """
    sample = labelled_texts(docs, labels)
    words = word_vectors(docs, sample)

    def vectorised(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = Codes()
        for given, texts in slices(batches):
            means = [words.pooled(codes.of(text)).tolist() for text in texts]
            yield pa.record_batch([pa.array(given), pa.array(means, pa.list_(pa.float64()))], ["label", "x"])

    rows = sorted(sample.mapInArrow(vectorised, "label double, x array<double>").collect())
    y = np.array([row["label"] for row in rows])
    if len(set(y)) < 2:
        return Model(words, float(y[0]) if len(y) else 1.0)
    return Model(words, fit_network(np.array([row["x"] for row in rows]), y))


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``(doc_id, score)``: the probability that each whole text is good.

    Null texts count as empty. Every row is answered, repeated or not; an empty table gives an
    empty result.
    """
    return with_score(id_and_text(docs), model, "score").select("doc_id", "score")


def with_score(docs: DataFrame, model: Model, name: str) -> DataFrame:
    """``docs`` with every row's score in a new column, so that no join by id is needed."""

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codes = Codes()
        for texts in batches:
            yield pd.Series(model.scores([codes.of(text.encode()) for text in texts]))

    return docs.withColumn(name, scored(text_or_empty()))


def keep_good(docs: DataFrame, model: Model, threshold: float) -> DataFrame:
    """The documents whose score reaches ``threshold``, with their own columns."""
    name = free_name(docs, "score")
    return with_score(docs, model, name).where(F.col(name) >= threshold).drop(name)
