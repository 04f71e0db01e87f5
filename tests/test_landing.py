"""Reading a landing folder as numbered lines, on files written here."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import functions as F

from eventkeep.plans.landing import keyed_from_lines, quarantined_lines
from eventkeep.sources.landing import cleaned, read_landing
from eventkeep.streaming import landing


def test_line_numbers_survive_split_files(spark, tmp_path):
    folder = tmp_path / "landing"
    (folder / "day").mkdir(parents=True)
    expected = {}
    for f in range(3):
        # Lines made up for the test: valid rows, a CRLF line, a blank line, a bad time.
        lines = [f"user_id:{i % 7};2024-06-0{1 + f} 00:{i % 60:02d}:00;e{i}" for i in range(400)]
        lines[5] = lines[5] + "\r"
        lines[9] = "   "
        lines[11] = "user_id:1;never;x"
        (folder / "day" / f"drop-{f}.txt").write_text("\n".join(lines), encoding="utf-8")
        expected[f"drop-{f}.txt"] = lines
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        rows = read_landing(spark, str(folder)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    got = {}
    for r in rows:
        got.setdefault(os.path.basename(r["file_path"]), {})[r["line_number"]] = r["line"]
    for name, lines in expected.items():
        assert got[name] == {i + 1: line for i, line in enumerate(lines)}


def test_cleaning_and_quarantine(spark):
    # Lines made up for the test, including a byte-order mark and a carriage return.
    rows = [
        ("f", 1, "\ufeffu;2024-06-01 00:00:00;a\r", 1),
        ("f", 2, "u;2024-06-01 00:00:00;b", 1),
        ("f", 2, "u;2024-06-01 00:00:00;b", 1),
        ("f", 3, " \t", 1),
        ("f", 4, "u;2024-06-01 00:00:00", 1),
        ("g", 1, "u;2024-06-01 00:00:00;c", 2),
    ]
    lines = spark.createDataFrame(rows, "file_path string, line_number long, line string, landed_at long").withColumn(
        "landed_at", F.timestamp_seconds("landed_at")
    )
    assert lines.select(cleaned(F.col("line"), F.col("line_number"))).first()[0] == "u;2024-06-01 00:00:00;a"
    bad = quarantined_lines(lines).collect()
    assert [(r["line_number"], r["error"]) for r in bad] == [(4, "missing_field")]
    keyed = keyed_from_lines(lines).collect()
    assert [(r["user_id"], r["event"]) for r in keyed] == [("u", "c event")]


def test_drops_in_turn_together_and_as_a_stream_give_one_table(spark, tmp_path):
    def drop(folder, day, lines, stamp):
        target = tmp_path / folder / day
        target.mkdir(parents=True, exist_ok=True)
        (target / "drop.txt").write_text("\n".join(lines), encoding="utf-8")
        os.utime(target / "drop.txt", (stamp, stamp))

    # Lines made up for the test: the later drop overwrites a key, also with an earlier line number.
    first = ["u;2024-06-01 00:00:00;x", "u;2024-06-01 00:00:00;a", "v;2024-06-01 00:00:00;kept", "broken"]
    second = ["u;2024-06-01 00:00:00;b", "", "w;never;c"]
    tables = {name: landing.LandingTables.in_database(f"land_{uuid.uuid4().hex[:10]}") for name in ("turns", "stream", "once")}
    checkpoint = str(tmp_path / "checkpoint")
    for day, lines, stamp in (("2", second, 2000), ("1", first, 1000)):  # The later file is ingested first.
        drop("all", day, lines, stamp)
        drop(f"only{day}", day, lines, stamp)
        landing.ingest_folder(spark, str(tmp_path / f"only{day}"), tables["turns"])
        landing.ingest_stream(spark, str(tmp_path / "all"), tables["stream"], checkpoint, files_per_batch=1)
    landing.ingest_folder(spark, str(tmp_path / "all"), tables["once"])
    landing.ingest_folder(spark, str(tmp_path / "all"), tables["once"])  # Twice changes nothing.
    for target in tables.values():
        rows = sorted((r["user_id"], r["event"]) for r in landing.scan(spark, target).collect())
        assert rows == [("u", "b event"), ("v", "kept event")]
        rejected = landing.read_quarantine(spark, target).collect()
        assert sorted((r["line_number"], r["line"], r["error"]) for r in rejected) == [
            (3, "w;never;c", "bad_timestamp"),
            (4, "broken", "missing_field"),
        ]
    assert spark.table(tables["stream"].store).count() == 3  # Each file was read once.
