"""Names of the deployment the jobs run against, used as parameter defaults."""

# Topic the ingest stream subscribes to.
INGEST_TOPIC = "activity.events"

# Name of the ingest streaming query, as recorded in its offset log.
INGEST_QUERY = "activity_ingest"

# Late-arrival threshold for reports, in seconds.
LATE_THRESHOLD_SECONDS = 3600

# Share of valid messages above which a user counts as a hot key.
HOT_KEY_SHARE = 0.01
