"""Reports over the keyed table: current rows, snapshots and per-user activity.

The keyed table holds several versions per ``(user_id, time)``; its current rows come
from :func:`eventkeep.sources.store.current_rows` (latest version wins). Filters on key
columns are applied before that aggregation so they reach the Parquet scan, and
aggregates that only need the set of keys (first and last times) skip it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventkeep.functions.text import encode_delimited
from eventkeep.functions.timestamps import seconds_between, utc_date
from eventkeep.operators.keyed import position_desc, previous_in_group, top_newest
from eventkeep.plans import inputs
from eventkeep.plans.defaults import INGEST_QUERY
from eventkeep.sources.store import as_of, current_rows, with_position, write_snapshot
from eventkeep.workspace import run_dir

# Default event-time range of the range scan: one UTC day.
RANGE_FROM = dt.datetime(2024, 6, 10, tzinfo=dt.timezone.utc)
RANGE_TO = dt.datetime(2024, 6, 11, tzinfo=dt.timezone.utc)

# Default number of newest events kept per user.
LATEST_K = 10

# Days over which active users are counted.
ACTIVE_SPANS = (1, 7, 30)

# Stored events from viewing a page to a completed checkout.
CHECKOUT_STEPS = ("page_view event", "add_to_cart event", "checkout_start event", "checkout_complete event")

# Default user of the single-user timeline.
TIMELINE_USER = "user_id:1"


def latest_events(current: DataFrame, k: int = LATEST_K) -> DataFrame:
    """Each user's ``k`` newest rows, ranked 1 (newest) to k."""
    ranked = top_newest(current, k, "user_id", "time", "rank")
    return ranked.select("user_id", "time", "event", F.col("rank").cast("int").alias("rank"))


def daily_activity(current: DataFrame) -> DataFrame:
    """Per user and UTC day: events, distinct non-null events, first and last time."""
    return current.groupBy("user_id", utc_date("time").alias("day")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("event").alias("distinct_events"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
    )


def activity_summary(current: DataFrame) -> DataFrame:
    """Per user: events, distinct non-null events, active UTC days, first and last time."""
    return current.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("event").alias("distinct_events"),
        F.count_distinct(utc_date("time")).alias("active_days"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
    )


def top_event(current: DataFrame) -> DataFrame:
    """Each user's most frequent non-null event; ties go to the smallest event text.

    ``min(struct(-count, event))`` picks the greatest count and then the least text in
    one aggregation, without a per-user window.
    """
    per_event = current.where(F.col("event").isNotNull()).groupBy("user_id", "event").agg(
        F.count(F.lit(1)).alias("n")
    )
    best = per_event.groupBy("user_id").agg(F.min(F.struct((-F.col("n")).alias("neg"), "event")).alias("_b"))
    return best.select("user_id", F.col("_b.event").alias("event"), (-F.col("_b.neg")).alias("occurrences"))


def user_timeline(versioned: DataFrame, user: str = TIMELINE_USER) -> DataFrame:
    """One user's current rows, newest first, with ``pos``.

    The user filter is on the key, so it reaches the scan before the latest version is
    chosen; the position is computed per time chunk, so a very active user is not ranked
    in a single task.
    """
    mine = current_rows(versioned.where(F.col("user_id") == F.lit(user)))
    return position_desc(mine, "user_id", "time", "pos").orderBy(F.col("time").desc())


def in_time_range(versioned: DataFrame, start: dt.datetime = RANGE_FROM, end: dt.datetime = RANGE_TO) -> DataFrame:
    """Current rows with ``start <= time < end``; the range reaches the scan."""
    window = (F.col("time") >= F.lit(start)) & (F.col("time") < F.lit(end))
    return current_rows(versioned.where(window))


def event_gaps(current: DataFrame) -> DataFrame:
    """Each row with the same user's previous row (time, event) and the gap in seconds."""
    prev = previous_in_group(current, ["event"], "user_id", "time", "prev_")
    return prev.select(
        "user_id",
        "time",
        "event",
        "prev_time",
        "prev_event",
        F.when(F.col("prev_time").isNotNull(), seconds_between("time", "prev_time")).alias("gap_seconds"),
    )


def first_seen_daily(versioned: DataFrame) -> DataFrame:
    """Users whose earliest event falls on each UTC day, and the running total.

    A user's earliest time is the same over all versions as over current rows (every
    stored key is current), so the versions are not reduced first. The running total is a
    window over the per-day rows, which are few.
    """
    first = versioned.groupBy("user_id").agg(F.min("time").alias("first_time"))
    per_day = first.groupBy(utc_date("first_time").alias("day")).agg(F.count(F.lit(1)).alias("new_users"))
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return per_day.withColumn("cumulative_users", F.sum("new_users").over(running))


def rolling_active(versioned: DataFrame, spans: Sequence[int] = ACTIVE_SPANS) -> DataFrame:
    """Distinct users active on each day with any activity, and within each span of days ending with it.

    After a day of activity a user counts for the length of the span, or until their next active
    day. Each such stretch adds one user where it begins and takes one away where it ends, so a
    running total over the per-day sums, which are few, gives every count without listing a user
    once per day of the span.
    """
    days = versioned.select("user_id", utc_date("time").alias("day")).distinct()
    following = F.lead("day").over(Window.partitionBy("user_id").orderBy("day"))
    stretches = days.withColumn("following", following)
    begin = F.struct(F.col("day"), F.lit(1).alias("active"), *(F.lit(1).alias(f"span_{n}") for n in spans))
    ends = [
        F.struct(
            F.least(F.date_add("day", n), "following").alias("day"),
            F.lit(0).alias("active"),
            *(F.lit(-1 if n == other else 0).alias(f"span_{other}") for other in spans),
        )
        for n in spans
    ]
    changes = stretches.select(F.inline(F.array(begin, *ends))).groupBy("day").agg(
        F.sum("active").alias("active"), *(F.sum(f"span_{n}").alias(f"span_{n}") for n in spans)
    )
    until = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    totals = changes.select("day", "active", *(F.sum(f"span_{n}").over(until).alias(f"users_{n}d") for n in spans))
    return totals.where(F.col("active") > 0).drop("active")


def funnel(current: DataFrame, steps: Sequence[str] = CHECKOUT_STEPS) -> DataFrame:
    """How many users reach each of ``steps`` in order, and the mean seconds since the step before.

    A step is reached at the user's first event of that name after they reached the one before.
    A user's events are first reduced day by day to the steps they would add for every number of
    steps already done, and the days are then chained. No task holds more than one day of a
    user's events, however active the user is.
    """
    names, nothing = F.array(*map(F.lit, steps)), F.array().cast("array<timestamp>")

    def added(done: int) -> Column:
        def advance(reached: Column, row: Column) -> Column:
            is_next = F.get(names, F.size(reached) + done) == row["event"]
            return F.when(is_next, F.array_append(reached, row["time"])).otherwise(reached)

        return F.aggregate("rows", nothing, advance)

    rows = F.array_sort(F.collect_list(F.struct("time", "event")))
    by_day = current.where(F.col("event").isin(*steps)).groupBy("user_id", utc_date("time").alias("day")).agg(rows.alias("rows"))
    by_day = by_day.select("user_id", F.struct("day", F.array(*map(added, range(len(steps)))).alias("added")).alias("day"))
    days = by_day.groupBy("user_id").agg(F.array_sort(F.collect_list("day")).alias("days"))
    chained = F.aggregate("days", nothing, lambda reached, day: F.concat(reached, F.coalesce(F.get(day["added"], F.size(reached)), nothing)))
    reached = days.select(chained.alias("at"))

    def summary(i: int) -> Column:
        users = F.count(F.get("at", F.lit(i)))
        taken = F.unix_micros(F.get("at", F.lit(i))) - F.unix_micros(F.get("at", F.lit(i - 1))) if i else F.lit(None).cast("long")
        mean = F.avg(taken) / 1e6
        return F.struct(F.lit(i + 1).alias("step"), F.lit(steps[i]).alias("event"), users.alias("users"), mean.alias("mean_seconds"))

    return reached.agg(F.array(*map(summary, range(len(steps)))).alias("steps")).select(F.inline("steps"))


def encoded_current(current: DataFrame) -> DataFrame:
    """Current rows serialised as UTF-8 payloads ``user;time;event``."""
    return current.select("user_id", "time", encode_delimited("user_id", "time", "event").alias("value"))


def last_committed_batch(offset_log: DataFrame, query: str = INGEST_QUERY) -> DataFrame:
    """One-row DataFrame: the greatest batch id of ``query`` with a commit time."""
    return offset_log.where((F.col("query_name") == query) & F.col("committed_at").isNotNull()).agg(
        F.max("batch_id").alias("batch_id")
    )


def changed_since(versioned: DataFrame, since: int) -> DataFrame:
    """Current rows whose winning write came from a batch after ``since``, with that batch id."""
    current = current_rows(versioned, keep_version=True)
    return current.where(F.col("batch_id") > since).select("user_id", "time", "event", "batch_id")


# ---------------------------------------------------------------- jobs over a data folder


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_rows(inputs.event_store(spark, data_dir))


def compact_store_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the snapshot as its own Parquet table under the run folder and read it back."""
    path = run_dir(spark, "snapshot") + "/snapshot"
    write_snapshot(current_rows(inputs.event_store(spark, data_dir)), path)
    return spark.read.parquet(path)


def point_in_time_scan(spark: SparkSession, data_dir: str, batch_id: int | None = None) -> DataFrame:
    """The table after ``batch_id``; by default after the last committed batch."""
    if batch_id is None:
        batch_id = last_committed_batch(inputs.offset_log(spark, data_dir)).first()["batch_id"]
    return as_of(inputs.event_store(spark, data_dir), batch_id)


def changed_keys_since_batch(spark: SparkSession, data_dir: str, since: int | None = None) -> DataFrame:
    """Keys changed after ``since``; by default after the oldest batch in the offset log."""
    if since is None:
        log = inputs.offset_log(spark, data_dir).where(F.col("query_name") == INGEST_QUERY)
        since = log.agg(F.min("batch_id")).first()[0]
    return changed_since(inputs.event_store(spark, data_dir), since)


def user_latest_events_topk(spark: SparkSession, data_dir: str, k: int = LATEST_K) -> DataFrame:
    return latest_events(current_rows(inputs.event_store(spark, data_dir)), k)


def user_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_activity(current_rows(inputs.event_store(spark, data_dir)))


def user_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity_summary(current_rows(inputs.event_store(spark, data_dir)))


def user_top_event(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_event(current_rows(inputs.event_store(spark, data_dir)))


def single_user_timeline(spark: SparkSession, data_dir: str, user: str = TIMELINE_USER) -> DataFrame:
    return user_timeline(inputs.event_store(spark, data_dir), user)


def time_range_scan(spark: SparkSession, data_dir: str, start: dt.datetime = RANGE_FROM, end: dt.datetime = RANGE_TO) -> DataFrame:
    return in_time_range(inputs.event_store(spark, data_dir), start, end)


def user_event_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return event_gaps(current_rows(inputs.event_store(spark, data_dir)))


def first_seen_users_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return first_seen_daily(inputs.event_store(spark, data_dir))


def encode_delimited_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return encoded_current(current_rows(inputs.event_store(spark, data_dir)))


def sessions(current: DataFrame, gap: str = "30 minutes") -> DataFrame:
    """Sessions of each user's events, separated by more than ``gap`` of inactivity.

    Events are joined into runs within each hour first, then the few runs of an hour across
    hours, so that a very active user's events are spread over many tasks.
    """
    single = current.select(
        "user_id",
        F.floor(F.unix_seconds("time") / 3600).alias("hour"),
        F.col("time").alias("session_start"),
        F.col("time").alias("session_end"),
        F.lit(1).cast("long").alias("events"),
        F.col("event").alias("first_event"),
        F.col("event").alias("last_event"),
    )
    return _joined_runs(_joined_runs(single, ["user_id", "hour"], gap), ["user_id"], gap)


def _joined_runs(runs: DataFrame, group: list[str], gap: str) -> DataFrame:
    """Runs of events with those of the same group joined that lie no more than ``gap`` apart."""
    by_time = Window.partitionBy(*group).orderBy("session_start")
    apart = F.col("session_start") > F.lag("session_end").over(by_time) + F.expr(f"INTERVAL {gap}")
    numbered = runs.withColumn("apart", F.coalesce(apart, F.lit(False)).cast("int"))
    numbered = numbered.withColumn("run", F.sum("apart").over(by_time))
    return numbered.groupBy(*group, "run").agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("events").alias("events"),
        F.min_by("first_event", "session_start").alias("first_event"),
        F.max_by("last_event", "session_end").alias("last_event"),
    ).drop("run")


def user_sessions(spark: SparkSession, data_dir: str, gap: str = "30 minutes") -> DataFrame:
    return sessions(current_rows(inputs.event_store(spark, data_dir)), gap)


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users of each weekly cohort (the week of their first event) active in later weeks."""
    current = current_rows(inputs.event_store(spark, data_dir))
    monday = F.date_sub(utc_date("time"), F.weekday(utc_date("time")))
    weeks = current.select("user_id", monday.alias("week")).distinct()
    cohorts = weeks.groupBy("user_id").agg(F.min("week").alias("cohort_week"))
    sizes = cohorts.groupBy("cohort_week").agg(F.count("*").alias("cohort_users"))
    since = (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since")
    active = weeks.join(cohorts, "user_id").groupBy("cohort_week", since).agg(F.count("*").alias("active_users"))
    return active.join(sizes, "cohort_week").select("cohort_week", "weeks_since", "active_users", "cohort_users")


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored key is current, so the versions need not be reduced first."""
    return rolling_active(inputs.event_store(spark, data_dir))


def checkout_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel(current_rows(inputs.event_store(spark, data_dir)))
