"""Jobs leave the tables and views they promise, and reruns do not double them."""

import os

from moodgauge.config import qualified
from moodgauge.plans import approval, ingest, reports, sentiment
from moodgauge.sources import tables
from moodgauge.sources.scratch import remove_scratch, scratch_made, stored
from tests.conftest import data_dir

D = data_dir("odd")


def test_raw_ingest_rerun_gives_the_same_tables(spark):
    ingest.raw_ingest(spark, D)
    counts = {r.table_name: r.row_count for r in ingest.raw_ingest(spark, D).collect()}
    assert counts == {"posts_bronze": tables.raw_posts(spark, D).count(),
                      "comments_bronze": tables.raw_comments(spark, D).count(),
                      "polls_bronze": tables.polls(spark, D).count()}
    assert spark.table(qualified(spark, "posts_bronze")).schema == tables.raw_posts(spark, D).schema


def test_reports_publish_their_views_and_tables(spark):
    reports.dashboard_table(spark, D)
    reports.approval_change_view(spark, D)
    for view in ("sentiment_approval_view", "method_comparison_view", "approval_change_view"):
        assert spark.table(qualified(spark, view)).count() > 0
    for table in ("posts_scored", "comments_scored", "sentiment_approval_combined", "dashboard_table"):
        assert spark.table(qualified(spark, table)).count() > 0
    for view in ("sentiment_approval_view", "approval_change_view"):
        ordered = [r.week_start_date for r in spark.table(qualified(spark, view)).collect()]
        assert ordered == sorted(ordered)


def test_poll_and_comment_quarantines_are_written(spark):
    checked = approval.poll_validation_quarantine(spark, D)
    assert spark.table(qualified(spark, approval.POLL_QUARANTINE_TABLE)).count() == \
        checked.filter("status = 'quarantined'").count()
    flagged = ingest.raw_validation_quarantine(spark, D)
    quarantine = spark.table(qualified(spark, ingest.COMMENT_QUARANTINE_TABLE))
    assert quarantine.count() == flagged.filter("status = 'quarantined'").count()
    assert "reason" in quarantine.columns and "body" in quarantine.columns


def test_scratch_tables_can_be_removed_early(spark):
    with scratch_made() as made:
        inner = stored(spark.range(3), "inner")
    outer = stored(inner, "outer")
    remove_scratch(spark, made)
    assert len(made) == 1 and not os.path.exists(made[0].removeprefix("file:")) and outer.count() == 3
