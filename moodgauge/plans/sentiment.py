"""Sentiment jobs: scored posts and comments, weekly measures and the combined table.

The scored tables are written once and read back, so the scoring expression runs once per
row however many later steps use the scores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodgauge.functions.sentiment import Lexicon, load_scorer
from moodgauge.operators import alignment, weekly
from moodgauge.operators.normalize import comment_normalize, post_normalize
from moodgauge.plans import sql_parts as sql
from moodgauge.plans.approval import approval_rows
from moodgauge.sources import tables
from moodgauge.sources.catalog import table_overwrite

SCORED_POSTS_TABLE = "posts_scored"
SCORED_COMMENTS_TABLE = "comments_scored"
COMBINED_TABLE = "sentiment_approval_combined"
MONDAY_TABLE = "sentiment_approval_monday"


def post_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twelve clean post columns of every landed post row."""
    return post_normalize(tables.raw_posts(spark, data_dir))


def comment_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten clean comment columns of every real, timed and scored landed comment row."""
    return comment_normalize(tables.raw_comments(spark, data_dir))


def load_lexicon(spark: SparkSession, data_dir: str) -> Lexicon | DataFrame:
    """The landed lexicon, shipped with the plan when small enough, else kept as a table to join."""
    return load_scorer(tables.lexicon(spark, data_dir))


def scored_post_rows(spark: SparkSession, data_dir: str, lexicon: Lexicon | DataFrame | None = None) -> DataFrame:
    """Clean posts with their title scored, as a lazy plan."""
    lexicon = load_lexicon(spark, data_dir) if lexicon is None else lexicon
    return weekly.score_posts(post_normalize(tables.raw_posts(spark, data_dir)), lexicon)


def scored_comment_rows(spark: SparkSession, data_dir: str, lexicon: Lexicon | DataFrame | None = None) -> DataFrame:
    """Clean comments with their body scored, as a lazy plan."""
    lexicon = load_lexicon(spark, data_dir) if lexicon is None else lexicon
    return weekly.score_comments(comment_normalize(tables.raw_comments(spark, data_dir)), lexicon)


def scored_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every post title, write the scored posts table and return it."""
    return table_overwrite(scored_post_rows(spark, data_dir), SCORED_POSTS_TABLE)


def scored_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every comment body, write the scored comments table and return it."""
    return table_overwrite(scored_comment_rows(spark, data_dir), SCORED_COMMENTS_TABLE)


def scored_rows(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Scored posts and comments as lazy plans with one lexicon load, for jobs that read them once."""
    lexicon = load_lexicon(spark, data_dir)
    return scored_post_rows(spark, data_dir, lexicon), scored_comment_rows(spark, data_dir, lexicon)


def write_scored_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write both scored tables with one lexicon load and return them as written."""
    lexicon = load_lexicon(spark, data_dir)
    posts = table_overwrite(scored_post_rows(spark, data_dir, lexicon), SCORED_POSTS_TABLE)
    comments = table_overwrite(scored_comment_rows(spark, data_dir, lexicon), SCORED_COMMENTS_TABLE)
    return posts, comments


def weekly_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly post and comment measures per (calendar year, ISO week)."""
    return weekly.weekly_sentiment(*scored_rows(spark, data_dir))


def sentiment_approval_combined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship: every daily approval reading beside the previous week's sentiment.

    Writes the scored posts and comments tables and the combined table; returns the latter.
    """
    posts, comments = write_scored_tables(spark, data_dir)
    combined = alignment.approval_with_lagged_sentiment(
        approval_rows(spark, data_dir), weekly.weekly_sentiment(posts, comments))
    return table_overwrite(combined, COMBINED_TABLE)


def sentiment_approval_monday(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship alignment on Monday-started weeks, free of year-boundary collisions."""
    combined = alignment.approval_with_monday_sentiment(
        approval_rows(spark, data_dir), weekly.weekly_sentiment_monday(*scored_rows(spark, data_dir)))
    return table_overwrite(combined, MONDAY_TABLE)


# Reference SQL (DuckDB over the landed tables) stating what the jobs above return.
POST_NORMALIZE_SQL = sql.with_ctes(sql.POSTS, f"SELECT {sql.POST_COLUMNS} FROM posts_n")
COMMENT_NORMALIZE_SQL = sql.with_ctes(sql.COMMENTS, f"SELECT {sql.COMMENT_COLUMNS} FROM comments_n")
SCORED_POSTS_SQL = sql.with_ctes(
    *sql.SCORED_POSTS_PARTS, f"SELECT {sql.POST_COLUMNS}, sentiment, sentiment_category, day_of_week FROM p_scored")
SCORED_COMMENTS_SQL = sql.with_ctes(
    *sql.SCORED_COMMENTS_PARTS, f"SELECT {sql.COMMENT_COLUMNS}, sentiment, sentiment_category, day_of_week FROM c_scored")
WEEKLY_SENTIMENT_SQL = sql.with_ctes(*sql.WEEKLY_PARTS, f"SELECT year, week, {sql.WEEKLY_METRICS} FROM weekly")
SENTIMENT_APPROVAL_COMBINED_SQL = sql.with_ctes(*sql.COMBINED_PARTS, f"""SELECT year, week, date, approving, disapproving,
  unsure, party, {sql.WEEKLY_METRICS}, week_start_date, approval_diff FROM combined""")
SENTIMENT_APPROVAL_MONDAY_SQL = sql.with_ctes(
    *sql.APPROVAL_PARTS, *sql.SCORED_POSTS_PARTS, *sql.SCORED_COMMENTS_PARTS,
    sql.side_weekly("wk_p", "p_scored", "post", "posts", sql.MONDAY_KEY),
    sql.side_weekly("wk_c", "c_scored", "comment", "comments", sql.MONDAY_KEY),
    sql.combine_sides("weekly_monday", ["week_start_date"]),
    f"""SELECT a.date, a.approving, a.disapproving, a.unsure, a.party, CAST(date_trunc('week', a.date) AS DATE) AS week_start_date,
  {', '.join('w.' + m.strip() for m in sql.WEEKLY_METRICS.split(','))}, w.sentiment_index - a.approving / 100 AS approval_diff
FROM approval a LEFT JOIN weekly_monday w ON w.week_start_date = CAST(date_trunc('week', a.date) AS DATE)""")
