"""Jobs over the sf0.01 tables against their DuckDB reference SQL."""

from __future__ import annotations

import math
import os

import pytest

from compare import data_dir, diff, run_reference
from eventkeep.plans import  reference_sql, topic_reports


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_distinct_users_within_five_percent(spark, scale):
    folder = data_dir(scale)
    if not os.path.isdir(folder):
        pytest.skip(f"{scale} absent")
    _, ref = run_reference(reference_sql.DISTINCT_USERS_HOURLY, folder)
    exact = {r[0]: r[1] for r in ref}
    got = {r[0]: r[1] for r in topic_reports.approx_distinct_users_hourly(spark, folder).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_lateness_percentiles_within_rank_tolerance(spark):
    folder = data_dir("sf0.01")
    lat_sql = reference_sql.CHECKED_MESSAGES + (
        "SELECT partition, floor((epoch_us(timestamp) - epoch_us(time)) / 1000000)::BIGINT FROM valid"
    )
    _, rows = run_reference(lat_sql, folder)
    per: dict[int, list[int]] = {}
    for p, v in rows:
        per.setdefault(p, []).append(v)
    got = {r["partition"]: r for r in topic_reports.approx_lateness_percentiles(spark, folder).collect()}
    assert set(got) == set(per)
    for p, values in per.items():
        values.sort()
        n = len(values)
        assert got[p]["messages"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            exact_rank = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got[p][col]]
            assert ranks and min(abs(r - exact_rank) for r in ranks) <= 0.01 * n
