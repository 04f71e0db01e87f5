"""eventkeep: ingest delimited event messages into a keyed per-user time-series table.

The library turns a message topic (or an archive of it, or landed text files) into a
table keyed by ``(user_id, time)`` where the last write wins, and provides the reports a
data team runs around such an ingest: validation, offsets, lag, skew and per-user
activity.  Every operator is a DataFrame transformation, so the same code serves batch
jobs and Structured Streaming queries.
"""

from eventkeep.schema import ENVELOPE, EVENT, STORE

__all__ = ["ENVELOPE", "EVENT", "STORE"]
