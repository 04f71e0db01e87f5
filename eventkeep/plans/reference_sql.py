"""Reference SQL for DuckDB: what each report returns, stated independently of Spark.

Tables are registered as views under their names (``topic_messages``, ``event_store``,
``offset_commits``, ``landed_lines``, ``producer_runs``). Timestamps are returned as UTC
wall-clock ``TIMESTAMP`` values. Tests compare the Spark jobs with these results.

Payload decoding: DuckDB cannot decode invalid UTF-8 with replacement, so such payloads
are rendered with byte escapes and each escaped byte becomes U+FFFD. That equals the
standard replacement when every invalid sequence is a single byte.
"""

# Messages of the ingest topic, one per (partition, offset), decoded, split, parsed and
# checked by the record rules.
CHECKED_MESSAGES = r"""
WITH env AS (
  SELECT *, CASE WHEN value IS NULL THEN NULL
                 ELSE coalesce(try(decode(value)), regexp_replace(value::VARCHAR, '\\x[0-9A-F][0-9A-F]', chr(65533), 'g'))
            END AS text
  FROM topic_messages WHERE topic = 'activity.events'),
msg AS (SELECT DISTINCT * FROM env),
split AS (SELECT *, string_split(rtrim(text, ';'), ';') AS parts FROM msg),
fields AS (
  SELECT *, parts[1] AS user_id, parts[2] AS time_text, parts[3] AS event, len(parts) AS nf,
         regexp_extract(parts[2],
           '^[ \t]*([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})[ T][ \t]*([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})([^0-9]|$)',
           ['y', 'mo', 'd', 'h', 'mi', 's']) AS f
  FROM split),
timed AS (
  SELECT *, CASE WHEN f.y <> '' THEN make_timestamp(TRY_CAST(f.y AS BIGINT), 1, 1, 0, 0, 0) + to_months(TRY_CAST(f.mo AS INT) - 1)
                      + to_days(TRY_CAST(f.d AS INT) - 1) + to_hours(TRY_CAST(f.h AS INT)) + to_minutes(TRY_CAST(f.mi AS INT)) + to_seconds(TRY_CAST(f.s AS INT))
            END AS time
  FROM fields),
checked AS (
  SELECT *, CASE WHEN value IS NULL THEN 'null_payload' WHEN nf < 3 THEN 'missing_field'
                 WHEN time IS NULL THEN 'bad_timestamp' WHEN user_id = '' THEN 'empty_key' END AS error
  FROM timed),
valid AS (SELECT * FROM checked WHERE error IS NULL),
latest AS (
  SELECT user_id, time, event, partition, "offset" FROM valid
  QUALIFY row_number() OVER (PARTITION BY user_id, time ORDER BY partition DESC, "offset" DESC) = 1)
"""

# Current rows of the keyed table: per (user_id, time) the row with the greatest version.
CURRENT_ROWS = r"""
WITH store AS (SELECT DISTINCT user_id, timezone('UTC', time) AS time, event, batch_id, partition, "offset" FROM event_store),
cur AS (
  SELECT user_id, time, event, batch_id FROM store
  QUALIFY row_number() OVER (PARTITION BY user_id, time ORDER BY batch_id DESC, partition DESC, "offset" DESC) = 1),
log AS (SELECT * FROM offset_commits WHERE query_name = 'activity_ingest' AND topic = 'activity.events')
"""

ENVELOPES_DECODED = r"""
SELECT CASE WHEN value IS NULL THEN NULL
            ELSE coalesce(try(decode(value)), regexp_replace(value::VARCHAR, '\\x[0-9A-F][0-9A-F]', chr(65533), 'g'))
       END AS value, topic, partition, "offset"
FROM topic_messages
"""

DELIMITED_FIELDS = CHECKED_MESSAGES + 'SELECT partition, "offset", user_id, time_text, event FROM checked'

LENIENT_TIMES = CHECKED_MESSAGES + 'SELECT partition, "offset", time_text, time FROM checked WHERE time_text IS NOT NULL'

STRICT_TIMES = CHECKED_MESSAGES + r"""
SELECT partition, "offset", time_text,
       CASE WHEN regexp_full_match(time_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN try_strptime(replace(time_text, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS time
FROM checked WHERE time_text IS NOT NULL
"""

VALIDATION = CHECKED_MESSAGES + 'SELECT partition, "offset", error FROM checked'

SUFFIXED_EVENTS = CHECKED_MESSAGES + "SELECT partition, \"offset\", event || ' event' AS event FROM valid"

TYPED_EVENTS = CHECKED_MESSAGES + "SELECT user_id, time, event FROM valid"

LATEST_PER_KEY = CHECKED_MESSAGES + 'SELECT user_id, time, event, partition, "offset" FROM latest'

CLUSTERED_POSITIONS = CHECKED_MESSAGES + """
SELECT user_id, time, event, row_number() OVER (PARTITION BY user_id ORDER BY time DESC) AS pos FROM latest
"""

INGESTED_TABLE = CHECKED_MESSAGES + "SELECT user_id, time, event || ' event' AS event FROM latest"

VALIDATION_OUTCOMES = CHECKED_MESSAGES + """
SELECT partition, coalesce(error, 'ok') AS outcome, count(*) AS messages FROM checked GROUP BY ALL
"""

QUARANTINED_MESSAGES = CHECKED_MESSAGES + """
SELECT partition, "offset", timezone('UTC', timestamp) AS timestamp, key, value, error FROM checked WHERE error IS NOT NULL
"""

REDELIVERED = """
SELECT topic, partition, "offset", count(*) AS copies,
       count(DISTINCT {'k': key, 'v': value, 't': timestamp, 'y': timestampType}) = 1 AS same_content
FROM topic_messages GROUP BY ALL HAVING count(*) > 1
"""

PRODUCER_RETRIES = """
WITH msg AS (SELECT DISTINCT * FROM topic_messages WHERE topic = 'activity.events' AND value IS NOT NULL)
SELECT partition, key, value, count(*) AS messages, min("offset") AS first_offset, max("offset") AS last_offset,
       epoch_ms(max(timestamp)) - epoch_ms(min(timestamp)) AS span_ms
FROM msg GROUP BY ALL HAVING count(*) > 1
"""

OVERWRITTEN_KEYS = CHECKED_MESSAGES + """
SELECT user_id, time, count(*) AS versions, count(DISTINCT event) AS distinct_events,
       arg_min(event, {'p': partition, 'o': "offset"}) AS first_event,
       arg_max(event, {'p': partition, 'o': "offset"}) AS last_event
FROM valid GROUP BY ALL HAVING count(DISTINCT event) >= 2
"""

LATE_ARRIVALS = CHECKED_MESSAGES + """
SELECT partition, "offset", user_id, time, timezone('UTC', timestamp) AS timestamp,
       floor((epoch_us(timestamp) - epoch_us(time)) / 1000000)::BIGINT AS lateness_seconds
FROM valid WHERE floor((epoch_us(timestamp) - epoch_us(time)) / 1000000) > 3600
"""

HOT_KEYS = CHECKED_MESSAGES + """
, per_user AS (SELECT user_id, count(*) AS messages FROM valid GROUP BY ALL)
SELECT user_id, messages, messages / (SELECT sum(messages) FROM per_user) AS share
FROM per_user WHERE messages / (SELECT sum(messages) FROM per_user) >= 0.01
"""

TIME_FORMS = CHECKED_MESSAGES + r"""
, forms AS (
  SELECT partition,
         CASE WHEN time_text IS NULL THEN 'missing'
              WHEN regexp_full_match(time_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}')
                   AND try_strptime(replace(time_text, 'T', ' '), '%Y-%m-%d %H:%M:%S') IS NOT NULL
                THEN CASE WHEN substr(time_text, 11, 1) = 'T' THEN 'T' ELSE 'space' END
              WHEN time IS NOT NULL THEN 'lenient' ELSE 'invalid' END AS form
  FROM checked)
SELECT partition, form, count(*) AS messages FROM forms GROUP BY ALL
"""

PARTITION_PROFILE = """
WITH msg AS (SELECT DISTINCT * FROM topic_messages),
per AS (
  SELECT topic, partition, count(*) AS messages, count(key) AS keyed, min("offset") AS min_offset,
         max("offset") AS max_offset, timezone('UTC', min(timestamp)) AS first_ts, timezone('UTC', max(timestamp)) AS last_ts
  FROM msg GROUP BY ALL)
SELECT *, messages / sum(messages) OVER (PARTITION BY topic) AS share FROM per
"""

DISTINCT_USERS_HOURLY = CHECKED_MESSAGES + """
SELECT date_trunc('hour', time) AS window_start, count(DISTINCT user_id)::DOUBLE AS users_estimate FROM valid GROUP BY ALL
"""

LATENESS_PERCENTILES = CHECKED_MESSAGES + """
, l AS (SELECT partition, floor((epoch_us(timestamp) - epoch_us(time)) / 1000000)::BIGINT AS lateness FROM valid)
SELECT partition, count(*) AS messages,
       list_sort(list(lateness))[ceil(0.5 * count(*))::BIGINT] AS p50,
       list_sort(list(lateness))[ceil(0.9 * count(*))::BIGINT] AS p90,
       list_sort(list(lateness))[ceil(0.99 * count(*))::BIGINT] AS p99
FROM l GROUP BY ALL
"""

HOURLY_EVENT_COUNTS = CHECKED_MESSAGES + """
SELECT date_trunc('hour', time) AS window_start, event, count(*) AS messages FROM valid GROUP BY ALL
"""

MINUTE_THROUGHPUT = CHECKED_MESSAGES + """
SELECT partition, date_trunc('minute', timezone('UTC', timestamp)) AS minute, count(*) AS messages,
       coalesce(sum(octet_length(value)), 0)::BIGINT AS payload_bytes, count(error) AS invalid
FROM checked GROUP BY ALL
"""

SUBSCRIBED_ENVELOPES = """
SELECT DISTINCT key, value, topic, partition, "offset", timezone('UTC', timestamp) AS timestamp, timestampType
FROM topic_messages WHERE topic = 'activity.events'
"""

ARCHIVED_ENVELOPES = """
SELECT DISTINCT key, value, topic, partition, "offset", timezone('UTC', timestamp) AS timestamp, timestampType,
       CAST(timezone('UTC', timestamp) AS DATE) AS day
FROM topic_messages WHERE topic = 'activity.events'
"""

WRITER_ROWS = CHECKED_MESSAGES + 'SELECT partition, "offset", user_id, time, event FROM valid'

# ---------------------------------------------------------------- keyed table

TABLE_SCAN = CURRENT_ROWS + "SELECT user_id, time, event FROM cur"

SNAPSHOT_POSITIONS = CURRENT_ROWS + """
SELECT user_id, time, event, row_number() OVER (PARTITION BY user_id ORDER BY time DESC) AS pos FROM cur
"""

TABLE_AS_OF_LAST_COMMIT = r"""
WITH store AS (SELECT DISTINCT user_id, timezone('UTC', time) AS time, event, batch_id, partition, "offset" FROM event_store
               WHERE batch_id <= (SELECT max(batch_id) FROM offset_commits
                                  WHERE query_name = 'activity_ingest' AND committed_at IS NOT NULL))
SELECT user_id, time, event FROM store
QUALIFY row_number() OVER (PARTITION BY user_id, time ORDER BY batch_id DESC, partition DESC, "offset" DESC) = 1
"""

CHANGED_SINCE_OLDEST_BATCH = CURRENT_ROWS + """
SELECT user_id, time, event, batch_id FROM cur
WHERE batch_id > (SELECT min(batch_id) FROM offset_commits WHERE query_name = 'activity_ingest')
"""

LATEST_TEN_PER_USER = CURRENT_ROWS + """
SELECT user_id, time, event, rank::INT AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY time DESC) AS rank FROM cur) WHERE rank <= 10
"""

DAILY_ACTIVITY = CURRENT_ROWS + """
SELECT user_id, CAST(time AS DATE) AS day, count(*) AS events, count(DISTINCT event) AS distinct_events,
       min(time) AS first_time, max(time) AS last_time
FROM cur GROUP BY ALL
"""

ACTIVITY_SUMMARY = CURRENT_ROWS + """
SELECT user_id, count(*) AS events, count(DISTINCT event) AS distinct_events,
       count(DISTINCT CAST(time AS DATE)) AS active_days, min(time) AS first_time, max(time) AS last_time
FROM cur GROUP BY ALL
"""

TOP_EVENT = CURRENT_ROWS + """
, per AS (SELECT user_id, event, count(*) AS occurrences FROM cur WHERE event IS NOT NULL GROUP BY ALL)
SELECT user_id, event, occurrences FROM per
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY occurrences DESC, encode(event)) = 1
"""

USER_ONE_TIMELINE = CURRENT_ROWS + """
SELECT user_id, time, event, row_number() OVER (ORDER BY time DESC) AS pos FROM cur WHERE user_id = 'user_id:1'
"""

ONE_DAY_RANGE = CURRENT_ROWS + """
SELECT user_id, time, event FROM cur
WHERE time >= TIMESTAMP '2024-06-10 00:00:00' AND time < TIMESTAMP '2024-06-11 00:00:00'
"""

EVENT_GAPS = CURRENT_ROWS + """
SELECT user_id, time, event,
       lag(time) OVER w AS prev_time, lag(event) OVER w AS prev_event,
       (epoch(time) - epoch(lag(time) OVER w))::BIGINT AS gap_seconds
FROM cur WINDOW w AS (PARTITION BY user_id ORDER BY time)
"""

FIRST_SEEN_DAILY = CURRENT_ROWS + """
, firsts AS (SELECT user_id, CAST(min(time) AS DATE) AS day FROM cur GROUP BY ALL),
per AS (SELECT day, count(*) AS new_users FROM firsts GROUP BY ALL)
SELECT day, new_users, sum(new_users) OVER (ORDER BY day)::BIGINT AS cumulative_users FROM per
"""

ENCODED_CURRENT = CURRENT_ROWS + """
SELECT user_id, time, encode(user_id || ';' || strftime(time, '%Y-%m-%d %H:%M:%S') || ';' || event) AS value FROM cur
"""

# ---------------------------------------------------------------- offset log

CONSUMER_LAG = CURRENT_ROWS + """
, ends AS (SELECT partition, max("offset") + 1 AS log_end FROM topic_messages WHERE topic = 'activity.events' GROUP BY ALL),
parts AS (SELECT partition FROM ends UNION SELECT partition FROM log),
committed AS (SELECT partition, end_offset AS committed FROM log
              WHERE batch_id = (SELECT max(batch_id) FROM log WHERE committed_at IS NOT NULL))
SELECT p.partition, log_end, committed, log_end - committed AS lag
FROM parts p LEFT JOIN ends USING (partition) LEFT JOIN committed USING (partition)
"""

RESUME_BACKLOG = CURRENT_ROWS + """
, msg AS (SELECT DISTINCT partition, "offset" FROM topic_messages WHERE topic = 'activity.events'),
points AS (SELECT partition, end_offset AS resume_at FROM log
           WHERE batch_id = (SELECT max(batch_id) FROM log WHERE committed_at IS NOT NULL)),
todo AS (SELECT m.* FROM msg m LEFT JOIN points p USING (partition) WHERE p.resume_at IS NULL OR m."offset" >= p.resume_at)
SELECT t.partition, t."offset",
       EXISTS (SELECT 1 FROM log u WHERE u.committed_at IS NULL AND u.partition = t.partition
               AND t."offset" >= u.start_offset AND t."offset" < u.end_offset) AS pending
FROM todo t
"""

REPLAY_PLAN = CURRENT_ROWS + """
, msg AS (SELECT DISTINCT partition, "offset" FROM topic_messages WHERE topic = 'activity.events'),
points AS (SELECT partition, end_offset AS resume_at FROM log
           WHERE batch_id = (SELECT max(batch_id) FROM log WHERE committed_at IS NOT NULL))
SELECT 'new' AS mode, partition, "offset" FROM msg
UNION ALL
SELECT 'resume' AS mode, m.partition, m."offset" FROM msg m LEFT JOIN points p USING (partition)
WHERE p.resume_at IS NULL OR m."offset" >= p.resume_at
"""

RANGE_AUDIT = """
WITH log AS (SELECT * FROM offset_commits WHERE query_name = 'activity_ingest'),
steps AS (SELECT *, lag(end_offset) OVER (PARTITION BY topic, partition ORDER BY batch_id) AS prev_end FROM log),
per AS (
  SELECT topic, partition, count(*) AS batches, min(start_offset) AS first_start, arg_max(end_offset, batch_id) AS last_end,
         count(*) FILTER (WHERE start_offset > prev_end) AS gaps, count(*) FILTER (WHERE start_offset < prev_end) AS overlaps
  FROM steps GROUP BY ALL),
msg AS (SELECT DISTINCT topic, partition, "offset" FROM topic_messages),
covered AS (
  SELECT m.topic, m.partition, count(*) AS committed_messages FROM msg m
  WHERE EXISTS (SELECT 1 FROM log l WHERE l.committed_at IS NOT NULL AND l.topic = m.topic AND l.partition = m.partition
                AND m."offset" >= l.start_offset AND m."offset" < l.end_offset)
  GROUP BY ALL)
SELECT per.*, coalesce(committed_messages, 0)::BIGINT AS committed_messages
FROM per LEFT JOIN covered USING (topic, partition)
"""

RECONCILIATION = CHECKED_MESSAGES + r"""
, log AS (SELECT * FROM offset_commits WHERE query_name = 'activity_ingest' AND topic = 'activity.events'
          AND committed_at IS NOT NULL),
writes AS (SELECT v.user_id, v.time, v.event || ' event' AS event, l.batch_id, v.partition, v."offset"
           FROM valid v JOIN log l ON v.partition = l.partition AND v."offset" >= l.start_offset AND v."offset" < l.end_offset),
expected AS (SELECT user_id, time, event FROM writes
             QUALIFY row_number() OVER (PARTITION BY user_id, time ORDER BY batch_id DESC, partition DESC, "offset" DESC) = 1),
store AS (SELECT DISTINCT user_id, timezone('UTC', time) AS time, event, batch_id, partition, "offset" FROM event_store),
cur AS (SELECT user_id, time, event FROM store
        QUALIFY row_number() OVER (PARTITION BY user_id, time ORDER BY batch_id DESC, partition DESC, "offset" DESC) = 1)
SELECT coalesce(s.user_id, e.user_id) AS user_id, coalesce(s.time, e.time) AS time,
       CASE WHEN s.user_id IS NULL THEN 'missing' WHEN e.user_id IS NULL THEN 'extra' ELSE 'stale' END AS status,
       s.event AS store_event, e.event AS topic_event
FROM cur s FULL JOIN expected e ON s.user_id = e.user_id AND s.time = e.time
WHERE s.user_id IS NULL OR e.user_id IS NULL OR s.event IS DISTINCT FROM e.event
"""

UPSERTED_TABLE = CHECKED_MESSAGES + r"""
, store AS (SELECT DISTINCT user_id, timezone('UTC', time) AS time, event, batch_id, partition, "offset" FROM event_store),
new_rows AS (SELECT user_id, time, event || ' event' AS event, (SELECT max(batch_id) + 1 FROM event_store) AS batch_id,
                    partition, "offset" FROM valid),
allrows AS (SELECT * FROM store UNION ALL SELECT * FROM new_rows)
SELECT user_id, time, event FROM allrows
QUALIFY row_number() OVER (PARTITION BY user_id, time ORDER BY batch_id DESC, partition DESC, "offset" DESC) = 1
"""

RESUMED_TABLE = CHECKED_MESSAGES + r"""
, log AS (SELECT * FROM offset_commits WHERE query_name = 'activity_ingest' AND topic = 'activity.events'),
last_commit AS (SELECT max(batch_id) AS b FROM log WHERE committed_at IS NOT NULL),
points AS (SELECT partition, end_offset AS resume_at FROM log WHERE batch_id = (SELECT b FROM last_commit)),
pending AS (SELECT * FROM log WHERE committed_at IS NULL AND batch_id > (SELECT b FROM last_commit)),
fresh AS (SELECT v.* FROM valid v LEFT JOIN points p USING (partition) WHERE p.resume_at IS NULL OR v."offset" >= p.resume_at),
new_rows AS (
  SELECT f.user_id, f.time, f.event || ' event' AS event,
         coalesce(u.batch_id, (SELECT max(batch_id) + 1 FROM log)) AS batch_id, f.partition, f."offset"
  FROM fresh f LEFT JOIN pending u ON f.partition = u.partition AND f."offset" >= u.start_offset AND f."offset" < u.end_offset),
store AS (SELECT DISTINCT user_id, timezone('UTC', time) AS time, event, batch_id, partition, "offset" FROM event_store),
allrows AS (SELECT * FROM store UNION ALL SELECT * FROM new_rows)
SELECT user_id, time, event FROM allrows
QUALIFY row_number() OVER (PARTITION BY user_id, time ORDER BY batch_id DESC, partition DESC, "offset" DESC) = 1
"""

# ---------------------------------------------------------------- producer

GENERATED_SERIES = """
SELECT run_id, i::INT AS i, 'user_id:' || i AS user_id, timezone('UTC', start_time) + to_minutes(i + 10) AS time,
       'event_number_' || i AS event
FROM producer_runs, range(1, message_count + 1) t(i)
"""

PUBLISHED_MESSAGES = """
SELECT run_id, i::INT AS seq, topic,
       encode('user_id:' || i || ';' || strftime(timezone('UTC', start_time) + to_minutes(i + 10), '%Y-%m-%d %H:%M:%S')
              || ';event_number_' || i) AS value
FROM producer_runs, range(1, message_count + 1) t(i)
"""

REPUBLISHED_TABLE = """
SELECT DISTINCT 'user_id:' || i AS user_id, timezone('UTC', start_time) + to_minutes(i + 10) AS time,
       'event_number_' || i || ' event' AS event
FROM producer_runs, range(1, message_count + 1) t(i)
"""

# ---------------------------------------------------------------- landed lines

CHECKED_LINES = r"""
WITH d AS (SELECT DISTINCT * FROM landed_lines),
c AS (SELECT *, regexp_replace(CASE WHEN line_number = 1 AND starts_with(line, chr(65279)) THEN substr(line, 2) ELSE line END,
                               '\r$', '') AS clean FROM d),
nb AS (SELECT * FROM c WHERE NOT regexp_full_match(clean, '[ \t]*')),
split AS (SELECT *, string_split(rtrim(clean, ';'), ';') AS parts FROM nb),
fields AS (
  SELECT *, parts[1] AS user_id, parts[2] AS time_text, parts[3] AS event, len(parts) AS nf,
         regexp_extract(parts[2],
           '^[ \t]*([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})[ T][ \t]*([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})([^0-9]|$)',
           ['y', 'mo', 'd', 'h', 'mi', 's']) AS f
  FROM split),
timed AS (
  SELECT *, CASE WHEN f.y <> '' THEN make_timestamp(TRY_CAST(f.y AS BIGINT), 1, 1, 0, 0, 0) + to_months(TRY_CAST(f.mo AS INT) - 1)
                      + to_days(TRY_CAST(f.d AS INT) - 1) + to_hours(TRY_CAST(f.h AS INT)) + to_minutes(TRY_CAST(f.mi AS INT)) + to_seconds(TRY_CAST(f.s AS INT))
            END AS time
  FROM fields),
checked AS (
  SELECT *, CASE WHEN nf < 3 THEN 'missing_field' WHEN time IS NULL THEN 'bad_timestamp'
                 WHEN user_id = '' THEN 'empty_key' END AS error
  FROM timed)
"""

QUARANTINED_LINES = CHECKED_LINES + "SELECT file_path, line_number, line, error FROM checked WHERE error IS NOT NULL"

KEYED_FROM_LINES = CHECKED_LINES + """
SELECT user_id, time, event || ' event' AS event FROM checked WHERE error IS NULL
QUALIFY row_number() OVER (PARTITION BY user_id, time ORDER BY landed_at DESC, file_path DESC, line_number DESC) = 1
"""

FILE_HYGIENE = r"""
WITH d AS (SELECT DISTINCT * FROM landed_lines),
landings AS (SELECT file_path, count(*) AS landings FROM landed_lines WHERE line_number = 1 GROUP BY ALL),
stats AS (
  SELECT file_path, count(DISTINCT line_number) AS lines,
         count(*) FILTER (WHERE regexp_full_match(
             regexp_replace(CASE WHEN line_number = 1 AND starts_with(line, chr(65279)) THEN substr(line, 2) ELSE line END,
                            '\r$', ''), '[ \t]*')) AS blank_lines,
         coalesce(bool_or(line_number = 1 AND starts_with(line, chr(65279))), false) AS has_bom,
         count(*) FILTER (WHERE ends_with(line, chr(13))) AS crlf_lines,
         timezone('UTC', min(landed_at)) AS first_landed
  FROM d GROUP BY ALL)
SELECT s.file_path, coalesce(l.landings, 0)::BIGINT AS landings, lines, blank_lines, has_bom, crlf_lines, first_landed
FROM stats s LEFT JOIN landings l USING (file_path)
"""

# Valid messages with their user's latest stored event strictly before them.
EVENTS_WITH_PREDECESSOR = CHECKED_MESSAGES + r""",
store AS (SELECT DISTINCT user_id, timezone('UTC', time) AS time, event, batch_id, partition, "offset" FROM event_store),
cur AS (
  SELECT user_id, time, event FROM store
  QUALIFY row_number() OVER (PARTITION BY user_id, time ORDER BY batch_id DESC, partition DESC, "offset" DESC) = 1)
SELECT v.partition, v."offset", v.user_id, v.time, v.event, c.time AS prev_time, c.event AS prev_event
FROM valid v ASOF LEFT JOIN cur c ON v.user_id = c.user_id AND v.time > c.time
"""

# Invalid messages checked again with commas as delimiters where they hold no semicolon.
RECHECKED_MESSAGES = CHECKED_MESSAGES + r""",
again AS (
  SELECT partition, "offset", error AS old, CASE WHEN NOT contains(text, ';') THEN replace(text, ',', ';') END AS text
  FROM checked WHERE error IS NOT NULL),
parts2 AS (SELECT *, string_split(rtrim(text, ';'), ';') AS parts FROM again),
fields2 AS (
  SELECT *, regexp_extract(parts[2],
           '^[ \t]*([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})[ T][ \t]*([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})([^0-9]|$)',
           ['y', 'mo', 'd', 'h', 'mi', 's']) AS f
  FROM parts2),
timed2 AS (
  SELECT *, CASE WHEN f.y <> '' THEN make_timestamp(f.y::BIGINT, 1, 1, 0, 0, 0) + to_months(f.mo::INT - 1) + to_days(f.d::INT - 1)
                      + to_hours(f.h::INT) + to_minutes(f.mi::INT) + to_seconds(f.s::INT) END AS t
  FROM fields2),
checked2 AS (
  SELECT partition, "offset", parts, t, CASE WHEN text IS NULL THEN old WHEN len(parts) < 3 THEN 'missing_field'
         WHEN t IS NULL THEN 'bad_timestamp' WHEN parts[1] = '' THEN 'empty_key' END AS error
  FROM timed2),
recovered AS (SELECT partition, "offset", parts[1] AS user_id, t AS time, parts[3] || ' event' AS event FROM checked2 WHERE error IS NULL),
last AS (
  SELECT partition, "offset" FROM (SELECT partition, "offset", user_id, time FROM valid UNION ALL SELECT partition, "offset", user_id, time FROM recovered)
  QUALIFY row_number() OVER (PARTITION BY user_id, time ORDER BY partition DESC, "offset" DESC) = 1)
SELECT c.partition, c."offset", c.error, r.user_id, r.time, r.event, r.user_id IS NOT NULL AND l.partition IS NOT NULL AS is_current
FROM checked2 c LEFT JOIN recovered r USING (partition, "offset") LEFT JOIN last l USING (partition, "offset")
"""

# Versions that stay when those superseded by the last committed batch are removed.
COMPACTED_VERSIONS = r"""
WITH store AS (SELECT DISTINCT user_id, timezone('UTC', time) AS time, event, batch_id, partition, "offset" FROM event_store),
done AS (SELECT max(batch_id) AS horizon FROM offset_commits WHERE query_name = 'activity_ingest' AND committed_at IS NOT NULL)
SELECT user_id, time, event, batch_id, partition, "offset" FROM store, done
QUALIFY horizon IS NULL OR batch_id > horizon OR row_number() OVER (
  PARTITION BY user_id, time, batch_id > horizon ORDER BY batch_id DESC, partition DESC, "offset" DESC) = 1
"""

# Current rows without what users' tombstones erase.
TABLE_AFTER_ERASURE = r"""
WITH msg AS (SELECT DISTINCT key, value, partition, "offset", timestamp FROM topic_messages WHERE topic = 'activity.events'),
asked AS (
  SELECT coalesce(try(decode(key)), regexp_replace(key::VARCHAR, '\\x[0-9A-F][0-9A-F]', chr(65533), 'g')) AS user_id, max(timestamp) AS until
  FROM msg WHERE value IS NULL AND octet_length(key) > 0 GROUP BY 1),
store AS (SELECT DISTINCT user_id, timezone('UTC', time) AS time, event, batch_id, partition, "offset" FROM event_store),
spared AS (
  SELECT s.* FROM store s LEFT JOIN asked a USING (user_id) LEFT JOIN msg m ON m.partition = s.partition AND m."offset" = s."offset"
  WHERE a.until IS NULL OR m.timestamp > a.until)
SELECT user_id, time, event FROM spared
QUALIFY row_number() OVER (PARTITION BY user_id, time ORDER BY batch_id DESC, partition DESC, "offset" DESC) = 1
"""

# Users active on each day and in the seven and thirty days ending with it.
ROLLING_ACTIVE_USERS = CURRENT_ROWS + """,
days AS (SELECT DISTINCT user_id, time::DATE AS day FROM cur)
SELECT d.day, count(DISTINCT u.user_id) FILTER (u.day = d.day) AS users_1d,
       count(DISTINCT u.user_id) FILTER (u.day > d.day - 7) AS users_7d, count(DISTINCT u.user_id) AS users_30d
FROM (SELECT DISTINCT day FROM days) d JOIN days u ON u.day <= d.day AND u.day > d.day - 30
GROUP BY d.day
"""

# Users reaching each step of a checkout, one join per step.
CHECKOUT_FUNNEL = CURRENT_ROWS + """,
s1 AS (SELECT user_id, min(time) AS reached FROM cur WHERE event = 'page_view event' GROUP BY ALL),
s2 AS (SELECT user_id, s1.reached AS previous, min(time) AS reached FROM cur JOIN s1 USING (user_id) WHERE event = 'add_to_cart event' AND time > s1.reached GROUP BY ALL),
s3 AS (SELECT user_id, s2.reached AS previous, min(time) AS reached FROM cur JOIN s2 USING (user_id) WHERE event = 'checkout_start event' AND time > s2.reached GROUP BY ALL),
s4 AS (SELECT user_id, s3.reached AS previous, min(time) AS reached FROM cur JOIN s3 USING (user_id) WHERE event = 'checkout_complete event' AND time > s3.reached GROUP BY ALL)
SELECT 1 AS step, 'page_view event' AS event, count(*) AS users, NULL::DOUBLE AS mean_seconds FROM s1
UNION ALL SELECT 2, 'add_to_cart event', count(*), avg(epoch_us(reached) - epoch_us(previous)) / 1e6 FROM s2
UNION ALL SELECT 3, 'checkout_start event', count(*), avg(epoch_us(reached) - epoch_us(previous)) / 1e6 FROM s3
UNION ALL SELECT 4, 'checkout_complete event', count(*), avg(epoch_us(reached) - epoch_us(previous)) / 1e6 FROM s4
"""

# Offsets to read, per partition, to replay each day of the topic.
DAILY_REPLAY_RANGES = """
WITH msg AS (
  SELECT DISTINCT partition, "offset", timezone('UTC', timestamp)::DATE AS day FROM topic_messages WHERE topic = 'activity.events'),
ranges AS (
  SELECT d.partition, d.day, min(m."offset") AS start_offset,
         coalesce(min(m."offset") FILTER (m.day > d.day), (SELECT max("offset") + 1 FROM msg WHERE partition = d.partition)) AS end_offset
  FROM (SELECT DISTINCT partition, day FROM msg) d JOIN msg m ON m.partition = d.partition AND m.day >= d.day
  GROUP BY d.partition, d.day)
SELECT r.*, count(m."offset") AS messages
FROM ranges r LEFT JOIN msg m ON m.partition = r.partition AND m."offset" >= start_offset AND m."offset" < end_offset
GROUP BY ALL
"""

# Query name -> reference SQL.
BY_QUERY = {
    "envelope_decode": ENVELOPES_DECODED,
    "parse_delimited": DELIMITED_FIELDS,
    "parse_timestamp_lenient": LENIENT_TIMES,
    "parse_timestamp_multi": STRICT_TIMES,
    "validate_records": VALIDATION,
    "event_suffix": SUFFIXED_EVENTS,
    "typed_projection": TYPED_EVENTS,
    "last_write_wins": LATEST_PER_KEY,
    "clustered_order": CLUSTERED_POSITIONS,
    "stream_ingest_to_keyed_table": INGESTED_TABLE,
    "external_store_upsert_export": INGESTED_TABLE,
    "validation_error_summary": VALIDATION_OUTCOMES,
    "quarantine_invalid_messages": QUARANTINED_MESSAGES,
    "redelivered_message_report": REDELIVERED,
    "producer_retry_duplicates": PRODUCER_RETRIES,
    "overwritten_keys_report": OVERWRITTEN_KEYS,
    "late_arrival_report": LATE_ARRIVALS,
    "hot_key_share": HOT_KEYS,
    "time_format_mix": TIME_FORMS,
    "partition_skew_report": PARTITION_PROFILE,
    "approx_distinct_users_hourly": DISTINCT_USERS_HOURLY,
    "approx_lateness_percentiles": LATENESS_PERCENTILES,
    "event_counts_hourly": HOURLY_EVENT_COUNTS,
    "broker_throughput_per_minute": MINUTE_THROUGHPUT,
    "topic_stream_source": SUBSCRIBED_ENVELOPES,
    "archive_topic_to_files": ARCHIVED_ENVELOPES,
    "foreach_row_sink": WRITER_ROWS,
    "table_scan": TABLE_SCAN,
    "compact_store_snapshot": SNAPSHOT_POSITIONS,
    "point_in_time_scan": TABLE_AS_OF_LAST_COMMIT,
    "changed_keys_since_batch": CHANGED_SINCE_OLDEST_BATCH,
    "user_latest_events_topk": LATEST_TEN_PER_USER,
    "user_daily_activity": DAILY_ACTIVITY,
    "user_activity_summary": ACTIVITY_SUMMARY,
    "user_top_event": TOP_EVENT,
    "single_user_timeline": USER_ONE_TIMELINE,
    "time_range_scan": ONE_DAY_RANGE,
    "user_event_gaps": EVENT_GAPS,
    "first_seen_users_daily": FIRST_SEEN_DAILY,
    "encode_delimited": ENCODED_CURRENT,
    "synthetic_events": GENERATED_SERIES,
    "publish_generated_events": PUBLISHED_MESSAGES,
    "republish_and_ingest": REPUBLISHED_TABLE,
    "landed_line_quarantine": QUARANTINED_LINES,
    "file_ingest_to_keyed_table": KEYED_FROM_LINES,
    "file_stream_to_keyed_table": KEYED_FROM_LINES,
    "landed_line_hygiene": FILE_HYGIENE,
    "stream_to_external_store": INGESTED_TABLE,
    "enrich_with_stored_event": EVENTS_WITH_PREDECESSOR,
    "reprocess_quarantine": RECHECKED_MESSAGES,
    "rolling_active_users": ROLLING_ACTIVE_USERS,
    "checkout_funnel": CHECKOUT_FUNNEL,
}
