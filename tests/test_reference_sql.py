"""Every job with reference SQL returns exactly the rows the SQL states, on clean and odd tables."""

import uuid

import pytest
from pyspark.sql import functions as F

from moodgauge.plans import (approval, collection, community, ingest, model, pollsters, reports, sentiment, snapshots,
                             text_io, threads, words)
from tests.compare import assert_same_rows, duck
from tests.conftest import data_dir

def new_table() -> str:
    return f"current_{uuid.uuid4().hex[:10]}"


def first_load(spark, d):
    prefix = new_table()
    loaded = ingest.raw_ingest_restart(spark, d, prefix=prefix)
    return loaded.withColumn("table_name", F.replace("table_name", F.lit(prefix), F.lit("")))


CASES = {
    "approval_daily": (approval.approval_daily, approval.APPROVAL_DAILY_SQL),
    "poll_validation_quarantine": (approval.poll_validation_quarantine, approval.POLL_VALIDATION_SQL),
    "approval_daily_mean": (approval.approval_daily_mean, approval.APPROVAL_DAILY_MEAN_SQL),
    "approval_weekly_by_party": (approval.approval_weekly_by_party, approval.APPROVAL_WEEKLY_BY_PARTY_SQL),
    "approval_summary": (approval.approval_summary, approval.APPROVAL_SUMMARY_SQL),
    "approval_by_party": (approval.approval_by_party, approval.APPROVAL_BY_PARTY_SQL),
    "approval_by_year": (approval.approval_by_year, approval.APPROVAL_BY_YEAR_SQL),
    "approval_by_party_year": (approval.approval_by_party_year, approval.APPROVAL_BY_PARTY_YEAR_SQL),
    "approval_summary_since": (approval.approval_summary_since, approval.APPROVAL_SUMMARY_SINCE_SQL),
    "approval_by_party_since": (approval.approval_by_party_since, approval.APPROVAL_BY_PARTY_SINCE_SQL),
    "approval_by_year_since": (approval.approval_by_year_since, approval.APPROVAL_BY_YEAR_SINCE_SQL),
    "approval_by_party_year_since": (approval.approval_by_party_year_since, approval.APPROVAL_BY_PARTY_YEAR_SINCE_SQL),
    "html_table_extract": (approval.html_table_extract, approval.HTML_TABLE_EXTRACT_SQL),
    "approval_daily_from_pages": (approval.approval_daily_from_pages, approval.APPROVAL_DAILY_FROM_PAGES_SQL),
    "post_normalize": (sentiment.post_rows, sentiment.POST_NORMALIZE_SQL),
    "comment_normalize": (sentiment.comment_rows, sentiment.COMMENT_NORMALIZE_SQL),
    "scored_posts": (sentiment.scored_posts, sentiment.SCORED_POSTS_SQL),
    "scored_comments": (sentiment.scored_comments, sentiment.SCORED_COMMENTS_SQL),
    "weekly_sentiment": (sentiment.weekly_sentiment, sentiment.WEEKLY_SENTIMENT_SQL),
    "sentiment_approval_combined": (sentiment.sentiment_approval_combined, sentiment.SENTIMENT_APPROVAL_COMBINED_SQL),
    "sentiment_approval_monday": (sentiment.sentiment_approval_monday, sentiment.SENTIMENT_APPROVAL_MONDAY_SQL),
    "sentiment_approval_view": (reports.sentiment_approval_view, reports.SENTIMENT_APPROVAL_VIEW_SQL),
    "method_comparison_view": (reports.method_comparison_view, reports.METHOD_COMPARISON_VIEW_SQL),
    "dashboard_table": (reports.dashboard_table, reports.DASHBOARD_TABLE_SQL),
    "dashboard_series": (reports.dashboard_series, reports.DASHBOARD_SERIES_SQL),
    "approval_change_view": (reports.approval_change_view, reports.APPROVAL_CHANGE_VIEW_SQL),
    "correlation_matrix": (reports.correlation_matrix, reports.CORRELATION_MATRIX_SQL),
    "era_sentiment_summary": (reports.era_sentiment_summary, reports.ERA_SENTIMENT_SUMMARY_SQL),
    "sentiment_category_counts": (reports.sentiment_category_counts, reports.SENTIMENT_CATEGORY_COUNTS_SQL),
    "day_of_week_sentiment": (reports.day_of_week_sentiment, reports.DAY_OF_WEEK_SENTIMENT_SQL),
    "comment_tree_flatten": (threads.comment_tree_flatten, threads.COMMENT_TREE_FLATTEN_SQL),
    "comment_depth_resolve": (threads.comment_depth_resolve, threads.COMMENT_DEPTH_RESOLVE_SQL),
    "thread_sizes": (threads.thread_sizes, threads.THREAD_SIZES_SQL),
    "comment_limit": (threads.comment_limit, threads.COMMENT_LIMIT_SQL),
    "top_comments": (threads.top_comments, threads.TOP_COMMENTS_SQL),
    "orphan_comments": (threads.orphan_comments, threads.ORPHAN_COMMENTS_SQL),
    "current_posts_upsert": (lambda spark, d: snapshots.current_posts_upsert(spark, d, new_table()), snapshots.CURRENT_POSTS_UPSERT_SQL),
    "current_comments_upsert": (lambda spark, d: snapshots.current_comments_upsert(spark, d, new_table()), snapshots.CURRENT_COMMENTS_UPSERT_SQL),
    "duplicate_snapshot_report": (snapshots.duplicate_snapshot_report, snapshots.DUPLICATE_SNAPSHOT_REPORT_SQL),
    "row_counts": (snapshots.row_counts, snapshots.ROW_COUNTS_SQL),
    "comment_community_join": (community.comment_community_join, community.COMMENT_COMMUNITY_JOIN_SQL),
    "comment_engagement_sentiment": (community.comment_engagement_sentiment,
                                     community.COMMENT_ENGAGEMENT_SENTIMENT_SQL),
    "community_weekly_sentiment": (community.community_weekly_sentiment, community.COMMUNITY_WEEKLY_SENTIMENT_SQL),
    "community_activity_weekly": (community.community_activity_weekly, community.COMMUNITY_ACTIVITY_WEEKLY_SQL),
    "community_approval_correlation": (community.community_approval_correlation,
                                       community.COMMUNITY_APPROVAL_CORRELATION_SQL),
    "sentiment_lag_profile": (reports.sentiment_lag_profile, reports.SENTIMENT_LAG_PROFILE_SQL),
    "post_search": (collection.post_search, collection.POST_SEARCH_SQL),
    "date_range_filter": (collection.date_range_filter, collection.DATE_RANGE_FILTER_SQL),
    "recency_filter": (collection.recency_filter, collection.RECENCY_FILTER_SQL),
    "post_limit": (collection.post_limit, collection.POST_LIMIT_SQL),
    "post_collection": (collection.post_collection, collection.POST_COLLECTION_SQL),
    "comments_for_posts": (collection.comments_for_posts, collection.COMMENTS_FOR_POSTS_SQL),
    "comment_collection": (collection.comment_collection, collection.COMMENT_COLLECTION_SQL),
    "raw_ingest": (ingest.raw_ingest, ingest.RAW_INGEST_SQL),
    "raw_ingest_restart": (first_load, ingest.RAW_INGEST_RESTART_SQL),
    "raw_validation_quarantine": (ingest.raw_validation_quarantine, ingest.RAW_VALIDATION_QUARANTINE_SQL),
    "csv_round_trip": (text_io.csv_round_trip, text_io.CSV_ROUND_TRIP_SQL),
    "era_counts": (model.era_counts, model.ERA_COUNTS_SQL),
    "era_feature_rows": (model.era_feature_rows, model.ERA_FEATURE_ROWS_SQL),
    "approval_csv_export": (approval.approval_csv_export, approval.APPROVAL_CSV_EXPORT_SQL),
    "poll_house_effects": (pollsters.poll_house_effects, pollsters.POLL_HOUSE_EFFECTS_SQL),
    "poll_average_trend": (pollsters.poll_average_trend, pollsters.POLL_AVERAGE_TREND_SQL),
    "weekly_trending_words": (words.weekly_trending_words, words.WEEKLY_TRENDING_WORDS_SQL),
    "lexicon_candidates": (words.lexicon_candidates, words.LEXICON_CANDIDATES_SQL),
    "lexicon_accuracy": (words.lexicon_accuracy, words.LEXICON_ACCURACY_SQL),
    "community_author_overlap": (community.community_author_overlap, community.COMMUNITY_AUTHOR_OVERLAP_SQL),
    "reply_tone": (community.reply_tone, community.REPLY_TONE_SQL),
    "sentiment_revisions": (reports.sentiment_revisions, reports.SENTIMENT_REVISIONS_SQL),
    "sentiment_change_sources": (reports.sentiment_change_sources, reports.SENTIMENT_CHANGE_SOURCES_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, name, folder):
    job, sql = CASES[name]
    d = data_dir(folder)
    assert_same_rows(job(spark, d).collect(), duck(sql, d), f"{name} on {folder}")
