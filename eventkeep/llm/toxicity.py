"""Toxicity by non-negative positive-unlabelled learning.

Only confirmed toxic documents are trusted; everything else is unlabelled and holds toxic
documents too, in the share of the class prior. The classifier minimises the corrected risk
``prior * R+(toxic) + max(0, R-(unlabelled) - prior * R-(toxic))``: the second part estimates
the risk on clean documents, and where it would turn negative (the model explains away
unlabelled text it has memorised) training steps back instead.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventkeep.llm.tables import id_and_text, slices, stored

#: Bounds of the sample that the classifier is fitted on.
MAX_TOXIC, MAX_UNLABELLED, MAX_FEATURES = 4000, 16000, 1024
#: Standard deviations by which a feature must be more frequent in toxic documents.
MIN_GAIN = 4
_WORD = re.compile(r"[^\W\d_]+")
_STEM = 5


def features(text: str) -> set[str]:
    """The lower-cased words of a text and, marked with ``-``, the first letters of the longer ones."""
    words = set(_WORD.findall(text.lower()))
    return words | {w[:_STEM] + "-" for w in words if len(w) > _STEM}


def fit_weights(
    toxic: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 600, rate: float = 0.05, decay: float = 1e-4
) -> np.ndarray:
    """Weights of a linear classifier with the logistic loss; the last one is the bias."""
    toxic, unlabelled = (np.hstack([x, np.ones((len(x), 1))]).astype(np.float32) for x in (toxic, unlabelled))
    weights = np.zeros(toxic.shape[1], np.float32)
    weights[-1] = np.log(prior / (1 - prior))
    moment, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        on_toxic, on_unlabelled = toxic @ weights, unlabelled @ weights
        as_toxic = toxic.T @ (_sigmoid(on_toxic) - 1) / len(toxic)
        clean_risk = np.logaddexp(0, on_unlabelled).mean() - prior * np.logaddexp(0, on_toxic).mean()
        as_clean = unlabelled.T @ _sigmoid(on_unlabelled) / len(unlabelled) - prior * toxic.T @ _sigmoid(on_toxic) / len(toxic)
        gradient = prior * as_toxic + as_clean if clean_risk >= 0 else -as_clean
        gradient[:-1] += decay * weights[:-1]
        moment = 0.9 * moment + 0.1 * gradient
        square = 0.999 * square + 0.001 * gradient**2
        weights -= rate * (moment / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return weights


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -60, 60)))


def train(docs: DataFrame, toxic_ids: DataFrame, prior: float) -> dict[str, float]:
    """Feature weights (the bias under the empty string) from documents and the ids of toxic ones.

    The fit uses at most ``MAX_TOXIC`` and ``MAX_UNLABELLED`` documents, taken in the order of a
    hash of their ids, and at most the ``MAX_FEATURES`` features that tell them apart best. Without
    toxic documents every score is the prior.
    """
    ids = docs.select(F.col("doc_id").cast("long").alias("doc_id")).where("doc_id is not null")
    order = F.xxhash64("doc_id")
    toxic = toxic_ids.select("doc_id").distinct().orderBy(order, "doc_id").limit(MAX_TOXIC).withColumn("toxic", F.lit(True))
    # The unlabelled side is drawn from all documents: the class prior holds for them.
    chosen = toxic.unionByName(ids.distinct().orderBy(order, "doc_id").limit(MAX_UNLABELLED).withColumn("toxic", F.lit(False)))

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sorted(features(text)) for text in batch.column("text").to_pylist()]
            yield pa.record_batch({"toxic": batch.column("toxic"), "found": pa.array(found, pa.list_(pa.string()))})

    # The sample's size is bounded above, so it can be broadcast.
    sampled = id_and_text(docs).join(F.broadcast(stored(chosen, "sample_ids")), "doc_id").select("toxic", "text")
    sample = stored(sampled.mapInArrow(listed, "toxic boolean, found array<string>"), "sample")
    counts = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    bias = float(np.log(prior / (1 - prior)))
    if len(counts) < 2:
        return {"": bias}
    in_toxic, in_others = F.count_if("toxic") / counts[True], F.count_if(~F.col("toxic")) / counts[False]
    by_chance = F.sqrt((in_others + 1 / F.lit(counts[True])) / counts[True])
    ranked = (
        sample.select("toxic", F.explode("found").alias("feature"))
        .groupBy("feature")
        .agg(((in_toxic - in_others) / by_chance).alias("gain"))
        .where(F.col("gain") > MIN_GAIN)
        .orderBy(F.desc("gain"), "feature")
        .limit(MAX_FEATURES)
    )
    names = [r["feature"] for r in ranked.collect()]
    if not names:
        return {"": bias}
    rows = sample.select("toxic", F.array_intersect("found", F.lit(names)).alias("found")).collect()
    at = {name: i for i, name in enumerate(names)}
    table = np.zeros((len(rows), len(names)), np.float32)
    for i, row in enumerate(rows):
        table[i, [at[f] for f in row["found"]]] = 1
    is_toxic = np.array([row["toxic"] for row in rows], bool)
    weights = fit_weights(table[is_toxic], table[~is_toxic], prior)
    return dict(zip([*names, ""], map(float, weights)))


def score(docs: DataFrame, weights: dict[str, float]) -> DataFrame:
    """``(doc_id, score)``: the probability that each whole text is toxic. Null texts count as empty."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = weights.keys()
        for ids, texts in slices(batches):
            sums = [weights[""] + sum(weights[f] for f in features(t.decode()) & known) for t in texts]
            yield pa.record_batch({"doc_id": pa.array(ids, pa.int64()), "score": _sigmoid(np.array(sums))})

    return id_and_text(docs).mapInArrow(scored, "doc_id long, score double")
