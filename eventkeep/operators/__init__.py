"""DataFrame operators: record parsing and validation, topic messages, keyed upserts."""
