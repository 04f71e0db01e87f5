"""Keyed-table semantics: last write wins, per-user order, positions and predecessors.

The store is keyed by ``(user_id, time)``: a later write of a key replaces the earlier
one. "Later" is decided by version columns, never by ``time``, which is part of the key.

Per-user windows are split by time chunks so that one very active user does not end up
in a single task: within a chunk the order is local, and a small per-chunk summary
carries counts or last rows from chunk to chunk. A chunk of one hour holds at most 3,600
rows of one user when times are whole seconds and unique per user, as they are in the
keyed table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventkeep.schema import KEY_COLUMNS, VERSION_COLUMNS

CHUNK_SECONDS = 3600


def last_write_wins(
    df: DataFrame,
    keys: Sequence[str] = KEY_COLUMNS,
    version: Sequence[str] = VERSION_COLUMNS,
    keep_version: bool = False,
) -> DataFrame:
    """One row per key: the row with the greatest version, compared column by column.

    Repeated identical rows count once and input order does not matter, so applying it
    twice changes nothing. This is an aggregation, so Spark combines rows map-side before
    the single exchange on the key. Columns: keys, other columns, then the version columns
    when ``keep_version``.
    """
    keys, version = list(keys), list(version)
    others = [c for c in df.columns if c not in keys and c not in version]
    winner = F.max(F.struct(*[F.col(c) for c in version + others])).alias("_winner")
    kept = others + (version if keep_version else [])
    return df.groupBy(*keys).agg(winner).select(*keys, *[F.col(f"_winner.{c}").alias(c) for c in kept])


def _chunk(order: str, chunk_seconds: int):
    return F.floor(F.unix_seconds(F.col(order)) / chunk_seconds)


def position_desc(
    df: DataFrame,
    group: str = "user_id",
    order: str = "time",
    name: str = "pos",
    chunk_seconds: int = CHUNK_SECONDS,
) -> DataFrame:
    """Add the 1-based position of each row within its group, newest ``order`` first.

    Equivalent to ``row_number()`` over the group ordered by ``order`` descending (ties are
    broken arbitrarily), but a hot group is spread over its time chunks: the position is
    the number of rows in newer chunks plus the row's rank inside its chunk.
    """
    chunked = df.withColumn("_chunk", _chunk(order, chunk_seconds))
    inner = Window.partitionBy(group, "_chunk").orderBy(F.col(order).desc())
    counts = chunked.groupBy(group, "_chunk").agg(F.count(F.lit(1)).alias("_n"))
    newer = Window.partitionBy(group).orderBy(F.col("_chunk").desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = counts.select(group, "_chunk", F.coalesce(F.sum("_n").over(newer), F.lit(0)).alias("_before"))
    ranked = chunked.withColumn("_local", F.row_number().over(inner))
    return (
        ranked.join(offsets, [group, "_chunk"])
        .withColumn(name, (F.col("_before") + F.col("_local")).cast("long"))
        .drop("_chunk", "_before", "_local")
    )


def previous_in_group(
    df: DataFrame,
    carry: Sequence[str],
    group: str = "user_id",
    order: str = "time",
    prefix: str = "prev_",
    chunk_seconds: int = CHUNK_SECONDS,
) -> DataFrame:
    """Add, for each row, ``order`` and ``carry`` columns of the previous row of its group.

    The previous row is the one with the greatest ``order`` below this row's (``order`` is
    unique within a group). Equivalent to ``lag`` over the group, computed per time chunk;
    the first row of a chunk takes the last row of the nearest older chunk.
    """
    fields = [order] + [c for c in carry if c != order]
    chunked = df.withColumn("_chunk", _chunk(order, chunk_seconds))
    inner = Window.partitionBy(group, "_chunk").orderBy(F.col(order))
    lagged = chunked.withColumns({f"_lag_{c}": F.lag(c).over(inner) for c in fields})
    last_rows = chunked.groupBy(group, "_chunk").agg(
        F.max_by(F.struct(*[F.col(c) for c in fields]), F.col(order)).alias("_last")
    )
    older = Window.partitionBy(group).orderBy(F.col("_chunk"))
    carried = last_rows.select(group, "_chunk", F.lag("_last").over(older).alias("_carried"))
    joined = lagged.join(carried, [group, "_chunk"])
    first_in_chunk = F.col(f"_lag_{order}").isNull()
    out = joined.withColumns(
        {
            f"{prefix}{c}": F.when(first_in_chunk, F.col(f"_carried.{c}")).otherwise(F.col(f"_lag_{c}"))
            for c in fields
        }
    )
    return out.drop("_chunk", "_carried", *[f"_lag_{c}" for c in fields])


def latest_before(
    events: DataFrame,
    history: DataFrame,
    carry: Sequence[str],
    group: str = "user_id",
    order: str = "time",
    prefix: str = "prev_",
    chunk_seconds: int = CHUNK_SECONDS,
) -> DataFrame:
    """As-of join: every event with the latest row of ``history`` strictly before it in its group.

    Adds that row's ``order`` and ``carry`` columns with a prefix, null where there is none.
    ``history`` has one row per group and ``order``. Both sides are read together in order,
    chunk by chunk, so events are never paired with all rows of their group; a chunk's first
    events take the latest row of the older chunks.
    """
    stored = F.struct(order, *carry)
    own = F.struct(*events.columns)
    none = F.lit(None)
    both = events.select(group, order, own.alias("_event"), none.alias("_stored")).unionByName(
        history.select(group, order, none.alias("_event"), stored.alias("_stored"))
    )
    chunked = both.withColumn("_chunk", _chunk(order, chunk_seconds))
    earlier = Window.partitionBy(group, "_chunk").orderBy(F.unix_micros(order)).rangeBetween(Window.unboundedPreceding, -1)
    within = chunked.withColumn("_within", F.max("_stored").over(earlier)).where(F.col("_event").isNotNull())
    older = Window.partitionBy(group).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunked.groupBy(group, "_chunk").agg(F.max("_stored").alias("_last"))
    carried = chunks.select(F.col(group).alias("_g"), F.col("_chunk").alias("_c"), F.max("_last").over(older).alias("_older"))
    same = F.col(group).eqNullSafe(F.col("_g")) & F.col("_chunk").eqNullSafe(F.col("_c"))
    found = within.join(carried, same).withColumn("_found", F.coalesce("_within", "_older"))
    added = [F.col(f"_found.{c}").alias(f"{prefix}{c}") for c in (order, *carry)]
    return found.select(*(F.col(f"_event.{c}").alias(c) for c in events.columns), *added)


def top_newest(df: DataFrame, k: int, group: str = "user_id", order: str = "time", name: str = "rank") -> DataFrame:
    """The ``k`` rows with the greatest ``order`` per group, ranked from 1 (newest).

    Spark plans the rank filter as a group limit applied before the exchange as well as
    after it, so each map task forwards at most ``k`` rows per group.
    """
    w = Window.partitionBy(group).orderBy(F.col(order).desc())
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= k)


def clustered_layout(df: DataFrame, group: str = "user_id", order: str = "time", partitions: int | None = None) -> DataFrame:
    """Arrange rows so each group's rows are contiguous and newest first, for writing.

    Range partitioning on ``(group, order desc)`` splits a hot group over several
    consecutive partitions instead of one; each partition is then sorted, so files written
    in partition order keep every group together in descending ``order``.
    """
    keys = [F.col(group), F.col(order).desc()]
    parted = df.repartitionByRange(partitions, *keys) if partitions else df.repartitionByRange(*keys)
    return parted.sortWithinPartitions(*keys)
