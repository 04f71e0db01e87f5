"""Users over rolling days and through the steps of a funnel, on small made-up tables."""

from __future__ import annotations

import datetime as dt
import random

from eventkeep.plans.store_reports import funnel, rolling_active, sessions

START = dt.datetime(2024, 6, 1, 23, 59)


def _versions(spark, rows):
    return spark.createDataFrame([(u, t, e, 0, 0, i) for i, (u, t, e) in enumerate(rows)], "user_id string, time timestamp, event string, batch_id long, partition int, offset long")


def _random_rows(seed, users=12, events="abcx"):
    rng = random.Random(seed)
    found = {(f"u{rng.randrange(users)}", START + dt.timedelta(hours=rng.randrange(0, 1200, 7))) for _ in range(150)}
    return [(user, time, rng.choice([*events, None])) for user, time in sorted(found)]


def test_rolling_users_equal_a_count_over_every_window(spark):
    rows = _random_rows(1)
    active = {(user, time.date()) for user, time, _ in rows}
    got = {r["day"]: tuple(r)[1:] for r in rolling_active(_versions(spark, rows + rows[:9]), (1, 7, 30)).collect()}
    assert set(got) == {day for _, day in active}
    for day, counts in got.items():
        wanted = (len({u for u, d in active if 0 <= (day - d).days < n}) for n in (1, 7, 30))
        assert counts == tuple(wanted)


def test_funnel_equals_a_walk_through_each_users_events(spark):
    steps, rows = ("a", "b", "a", "c"), _random_rows(2)
    reached, taken = [0] * len(steps), [0.0] * len(steps)
    for user in {u for u, _, _ in rows}:
        at, last = 0, None
        for _, time, event in sorted((r for r in rows if r[0] == user), key=lambda r: r[1]):
            if at < len(steps) and event == steps[at]:
                reached[at] += 1
                taken[at] += (time - last).total_seconds() if last else 0
                at, last = at + 1, time
    got = funnel(_versions(spark, rows), steps).orderBy("step").collect()
    assert [(r["step"], r["event"], r["users"]) for r in got] == [(i + 1, s, reached[i]) for i, s in enumerate(steps)]
    assert got[0]["mean_seconds"] is None
    assert all(abs(got[i]["mean_seconds"] - taken[i] / reached[i]) < 1e-6 for i in range(1, len(steps)))


def test_a_funnel_nobody_enters_still_lists_its_steps(spark):
    got = funnel(_versions(spark, []), ("a", "b")).collect()
    assert [tuple(r) for r in got] == [(1, "a", 0, None), (2, "b", 0, None)]


def test_sessions_equal_a_walk_through_each_users_events(spark):
    rnd = random.Random(11)
    start, gap = dt.datetime(2024, 6, 1, 22), dt.timedelta(minutes=30)
    rows = {}
    for user, n in (("busy", 400), ("calm", 40), ("once", 1)):
        at = start
        for i in range(n):  # Distances of exactly the gap, and a microsecond more, are among them.
            rows[user, at] = rnd.choice(["a", "b", None])
            at += rnd.choice([gap, gap + dt.timedelta(microseconds=1), dt.timedelta(minutes=rnd.randrange(1, 50))])
    expected = []
    for (user, at), event in sorted(rows.items(), key=lambda row: row[0]):
        if expected and expected[-1][0] == user and at - expected[-1][2] <= gap:
            expected[-1][2:] = [at, expected[-1][3] + 1, expected[-1][4], event]
        else:
            expected.append([user, at, at, 1, event, event])
    events = spark.createDataFrame([(*key, event) for key, event in rows.items()], "user_id string, time timestamp, event string")
    got = sessions(events).select("user_id", "session_start", "session_end", "events", "first_event", "last_event")
    assert [list(r) for r in got.orderBy("user_id", "session_start").collect()] == expected
