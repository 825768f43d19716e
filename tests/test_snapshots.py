"""Current-state tables merge in place, year by year, and never lose untouched years."""

import datetime as dt

from moodgauge.plans.snapshots import current_table, merge_latest

JAN, FEB = 1704067200, 1675209600  # 2024-01-01 and 2023-02-01, epoch seconds


def rows(spark, data):
    return spark.createDataFrame(data, "post_id string, created_utc long, collected_at timestamp, score long")


def test_merge_touches_only_the_batch_years(spark):
    t0, t1 = dt.datetime(2024, 3, 1), dt.datetime(2024, 4, 1)
    first = rows(spark, [("a", JAN, t0, 1), ("b", JAN + 5, t0, 2), ("c", FEB, t0, 3)])
    merge_latest(spark, "merge_test", first, "post_id", start_empty=True)
    batch = rows(spark, [("a", JAN, t1, 10), ("b", JAN + 5, dt.datetime(2024, 2, 1), 0), ("d", JAN + 9, t1, 4)])
    merge_latest(spark, "merge_test", batch, "post_id")
    merge_latest(spark, "merge_test", batch, "post_id")
    got = sorted(tuple(r) for r in current_table(spark, "merge_test").collect())
    assert got == [("a", JAN, t1, 10), ("b", JAN + 5, t0, 2), ("c", FEB, t0, 3), ("d", JAN + 9, t1, 4)]


def test_records_without_creation_time_survive_later_batches(spark):
    t0 = dt.datetime(2024, 3, 1)
    for name in ("stub1", "stub2"):
        merge_latest(spark, "stub_test", rows(spark, [(name, None, t0, None)]), "post_id")
    merge_latest(spark, "stub_test", rows(spark, [("a", JAN, t0, 1)]), "post_id")
    assert {r.post_id for r in current_table(spark, "stub_test").collect()} == {"stub1", "stub2", "a"}
