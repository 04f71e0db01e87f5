"""Rewriting tables in place: compaction, erasure and the quarantine's second chance."""

import datetime as dt
import uuid

from compare import data_dir, diff

from eventkeep.plans import inputs, reference_sql
from eventkeep.sources import maintenance, store


def _stored(spark, folder):
    table = f"t_{uuid.uuid4().hex[:10]}.events"
    store.bootstrap(spark, table)
    store.append_versions(inputs.event_store(spark, folder), table)
    return table


def test_rows_added_during_a_rewrite_stay(spark):
    table = _stored(spark, data_dir("sf0.001"))
    late = spark.createDataFrame([("late", dt.datetime(2024, 6, 1), "x event", 9, 0, 1)], store.STORE)

    def change(rows):
        store.append_versions(late, table)
        return rows.limit(3)

    maintenance.rewrite(spark, table, change)
    assert spark.table(table).count() == 4 and spark.table(table).where("user_id = 'late'").count() == 1


def test_tombstones_erase_older_versions(spark):
    folder = data_dir("sf0.01")
    table = _stored(spark, folder)
    for _ in range(2):
        maintenance.erase_users(spark, table, inputs.envelopes(spark, folder))
        assert diff(store.scan(spark, table), reference_sql.TABLE_AFTER_ERASURE, folder) is None
