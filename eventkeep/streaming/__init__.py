"""Structured Streaming jobs: the keyed-table ingest, running aggregates, archiving and
the per-row writer. Each runs as a named query with a checkpoint, so a restart resumes
where the last committed micro-batch ended."""
