"""Similar embedding pairs by spherical-cap filters.

A filter is a direction; every vector belongs to the filters that it leans towards most, and
similar vectors share filters. The directions are a product code: the rotated vector is cut in
two blocks, each block has its own random codewords, and every pair of codewords is one
direction. Its score is the sum of two block scores, so the best directions are found from the
best codewords of each block without scoring the others. Vectors meet in their common filters,
where exact cosines decide.

Every vector has the same number of filters, however many there are to choose from, so the
share of links that is found does not fall as the table grows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventkeep.llm.components import connected_components
from eventkeep.llm.tables import stored

#: Filters of every vector; at a cosine of 0.95 a third to a half of them are shared.
FILTERS_PER_VECTOR = 64
#: Unrelated vectors expected in a filter.
VECTORS_PER_FILTER = 64
#: Shorter vectors are embedded in so many dimensions, as blocks of one or two give no choice of directions.
LEAST_DIMENSIONS = 16
#: Vectors of one filter that a task compares at once; fuller filters are split into blocks.
BLOCK = 1024


class CapFilters:
    """Random product directions for ``dimensions``, sized so that ``rows`` vectors spread well."""

    def __init__(self, dimensions: int, rows: int, cosine: float = 0.95):
        random = np.random.default_rng(5)
        # Filters finer than the neighbourhood of a vector would part it from its links.
        neighbourhood = max(1 - cosine**2, 0.0) ** ((dimensions - 1) / 2)
        share = min(0.05, max(VECTORS_PER_FILTER / max(rows, 1), neighbourhood))
        self.codewords = int(np.ceil(np.sqrt(FILTERS_PER_VECTOR / share)))
        size = max(dimensions, LEAST_DIMENSIONS)
        self.rotation = np.linalg.qr(random.normal(size=(size, size)))[0][:dimensions]
        half = (size + 1) // 2
        self.blocks = []
        for length in (half, size - half):
            words = random.normal(size=(self.codewords, length))
            # Each block word has the norm of its share of a standard normal direction.
            self.blocks.append(words / np.linalg.norm(words, axis=1, keepdims=True) * np.sqrt(length))
        # The pair of the i-th and the j-th best codeword has i * j - 1 pairs that are no worse.
        ranks = np.arange(1, min(self.codewords, FILTERS_PER_VECTOR) + 1)
        self.pairs = np.nonzero(np.outer(ranks, ranks) <= FILTERS_PER_VECTOR)

    def of(self, unit: np.ndarray) -> np.ndarray:
        """Numbers of the ``FILTERS_PER_VECTOR`` directions that a unit vector leans towards most."""
        rotated = unit @ self.rotation
        half = self.blocks[0].shape[1]
        numbers, scores = [], []
        for words, part, chosen in zip(self.blocks, (rotated[:half], rotated[half:]), self.pairs):
            found = words @ part
            best = np.argsort(-found)[chosen]
            numbers.append(best)
            scores.append(found[best])
        order = np.argpartition(-(scores[0] + scores[1]), FILTERS_PER_VECTOR - 1)[:FILTERS_PER_VECTOR]
        return numbers[0][order] * self.codewords + numbers[1][order]


def unit_vectors(table: DataFrame) -> DataFrame:
    """``(vec_id, unit)``: vectors scaled to length one as binary doubles, null where that is impossible.

    Null and zero vectors and those with null, infinite or NaN parts have no direction.
    """

    def scaled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = []
            for value in batch.column("embedding").to_pylist():
                x = np.array(value if value and None not in value else [0.0], np.float64)
                largest = np.abs(x).max()
                usable = np.isfinite(largest) and largest > 0
                x = x / largest if usable else x
                units.append((x / np.linalg.norm(x)).tobytes() if usable else None)
            yield pa.record_batch({"vec_id": batch.column("vec_id"), "unit": pa.array(units, pa.binary())})

    columns = table.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    return columns.mapInArrow(scaled, "vec_id long, unit binary")


def _filtered(units: DataFrame, filters: CapFilters) -> DataFrame:
    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [filters.of(np.frombuffer(unit.as_py())) for unit in batch.column("unit")]
            yield pa.record_batch({"vec_id": batch.column("vec_id"), "filters": pa.array(found, pa.list_(pa.int64()))})

    return units.select("vec_id", "unit").mapInArrow(listed, "vec_id long, filters array<long>")


def _compared(pairs: DataFrame, cosine: float) -> DataFrame:
    """Links inside the blocks of each filter; ``pairs(cell, side, vec_id, unit)`` sorted by cell."""

    def links(group: pa.Table) -> pa.Table:
        ids = group.column("vec_id").to_numpy()
        units = np.frombuffer(b"".join(group.column("unit").to_pylist())).reshape(len(ids), -1)
        side = group.column("side").to_numpy()
        left, right = np.flatnonzero(side != 1), np.flatnonzero(side != 0)
        rows, columns = np.nonzero(units[left] @ units[right].T >= cosine)
        a, b = ids[left[rows]], ids[right[columns]]
        different = a != b
        low, high = np.minimum(a, b)[different], np.maximum(a, b)[different]
        unique = np.unique(np.stack([low, high], axis=1), axis=0) if len(low) else np.zeros((0, 2), np.int64)
        return pa.table({"a": unique[:, 0], "b": unique[:, 1]})

    return pairs.groupBy("filter", "i", "j").applyInArrow(links, "a long, b long")


def find_similar(table: DataFrame, cosine: float = 0.95) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` of every vector of ``(vec_id, embedding)``.

    Two vectors are linked if their cosine in double precision is at least ``cosine``. Equal
    directions are compared once and counted as often as they occur. Vectors without a
    direction (see :func:`unit_vectors`) and rows without an id link with nothing; only vectors
    of the same length are compared. Rows that share an id count as one vector each.
    """
    units = stored(unit_vectors(table), "units")
    usable = units.where("unit is not null and vec_id is not null")
    nodes = stored(usable.groupBy("unit").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")), "directions")
    found = None
    for row in nodes.groupBy((F.octet_length("unit") / 8).cast("int").alias("dimensions")).count().collect():
        same = nodes.where(F.octet_length("unit") == row["dimensions"] * 8)
        links = _links(same, CapFilters(row["dimensions"], row["count"], cosine), cosine)
        found = links if found is None else found.unionByName(links)
    if found is None:
        return units.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    links = stored(found.distinct(), "vector_links")
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    copies = nodes.select(F.col("vec_id").alias("b"), "copies")
    others = both.join(copies, "b").groupBy("a").agg(F.sum("copies").alias("others"))
    components = connected_components(links).withColumnsRenamed({"node": "a"})
    answers = nodes.withColumnRenamed("vec_id", "a").join(others, "a", "left").join(components, "a", "left")
    answers = stored(
        answers.select(
            "unit",
            (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"),
            F.coalesce("component", "a").alias("component"),
        ),
        "answers",
    )
    component = F.when(F.col("vec_id").isNotNull(), F.coalesce("component", "vec_id"))
    return units.join(answers, "unit", "left").select(
        "vec_id",
        F.when(F.col("vec_id").isNull(), 0).otherwise(F.coalesce("n_links", F.lit(0))).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"),
    )


def _links(nodes: DataFrame, filters: CapFilters, cosine: float) -> DataFrame:
    """Linked pairs of different directions, once for every filter that they share."""
    members = stored(_filtered(nodes, filters).select("vec_id", F.explode("filters").alias("filter")), "filters")
    sizes = members.groupBy("filter").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"), F.count("*").alias("n"))
    placed = members.join(stored(sizes.where("n > 1"), "filter_sizes"), "filter").join(nodes, "vec_id")
    # A vector of block k meets every other block: its cells are (i, k) for i < k, (k, k) and (k, j) for j > k.
    block = F.pmod(F.xxhash64("vec_id"), "blocks").cast("int")
    cells = placed.withColumn("own", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    side = F.when(F.col("own") == F.col("other"), 2).when(F.col("own") < F.col("other"), 0).otherwise(1)
    cells = cells.select("filter", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), side.alias("side"), "vec_id", "unit")
    return _compared(cells, cosine)
