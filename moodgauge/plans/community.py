"""Community jobs: comment communities, engagement-weighted sentiment, activity and sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodgauge.operators import community, reports, weekly
from moodgauge.operators.normalize import comment_normalize, post_normalize
from moodgauge.operators.snapshots import latest_snapshot
from moodgauge.plans import sql_parts as sql
from moodgauge.plans.approval import approval_rows
from moodgauge.plans.sentiment import load_lexicon
from moodgauge.sources import tables
from moodgauge.sources.scratch import stored


def comment_community_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean comments with the community of every landed row of their post."""
    return community.comment_community_join(comment_normalize(tables.raw_comments(spark, data_dir)),
                                            tables.raw_posts(spark, data_dir))


def comment_engagement_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comment polarity times its score standardised within year and community."""
    rows = community.community_polarity(comment_normalize(tables.raw_comments(spark, data_dir)),
                                        tables.raw_posts(spark, data_dir), load_lexicon(spark, data_dir))
    return community.comment_engagement_sentiment(stored(rows, "community-polarity"))


def community_weekly_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean engagement-weighted sentiment per community and following-week Monday."""
    return community.community_weekly_sentiment(comment_engagement_sentiment(spark, data_dir))


def community_activity_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct new posts and comments per community and Monday-started week."""
    raw_posts = tables.raw_posts(spark, data_dir)
    return community.community_activity_weekly(
        post_normalize(raw_posts), comment_normalize(tables.raw_comments(spark, data_dir)), raw_posts)


def weekly_distinct_authors_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact comments and an approximate count of distinct authors per (year, ISO week)."""
    return community.weekly_distinct_authors_approx(comment_normalize(tables.raw_comments(spark, data_dir)))


def community_score_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of post score per community."""
    return community.community_score_quantiles_approx(post_normalize(tables.raw_posts(spark, data_dir)))


def community_approval_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per community, the correlation of its weekly engagement-weighted sentiment with next week's approval."""
    return reports.community_approval_correlation(community_weekly_sentiment(spark, data_dir),
                                                  approval_rows(spark, data_dir))


def community_author_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many commenters each two communities share."""
    return community.community_author_overlap(comment_normalize(tables.raw_comments(spark, data_dir)),
                                              tables.raw_posts(spark, data_dir))


def reply_tone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per community, the tone of replies to positive, neutral and negative posts and comments."""
    lexicon = load_lexicon(spark, data_dir)
    posts = post_normalize(latest_snapshot(tables.raw_posts(spark, data_dir), "post_id"))
    comments = comment_normalize(latest_snapshot(tables.raw_comments(spark, data_dir), "comment_id"))
    scored = weekly.score_text(comments, "body", lexicon).select("post_id", "comment_id", "parent_id", "sentiment_category")
    return community.reply_tone(weekly.score_text(posts, "title", lexicon), stored(scored, "comment-tones"))


# Reference SQL (DuckDB over the landed tables) stating what the jobs above return.
_JOINED = """joined AS (SELECT c.*, p.subreddit FROM comments_n c LEFT JOIN (SELECT post_id, subreddit FROM raw_posts) p
  ON p.post_id = c.post_id)"""
ENGAGEMENT_PARTS = (sql.COMMENTS, _JOINED, *sql.scored("j", "joined", "body")[:4], """engagement AS (
  SELECT src.post_id, src.comment_id, src.subreddit, src.created_utc, CAST(year(src.created_utc) AS INTEGER) AS year,
         coalesce(sc.s, 0.0) AS polarity,
         CASE WHEN src.subreddit IS NOT NULL AND stddev_samp(src.score) OVER g > 0
              THEN (src.score - avg(src.score) OVER g) / stddev_samp(src.score) OVER g END AS score_z
  FROM j_src src LEFT JOIN (SELECT rid, avg(v) AS s FROM j_hit GROUP BY rid) sc ON sc.rid = src.rid
  WINDOW g AS (PARTITION BY year(src.created_utc), src.subreddit))""")
COMMENT_COMMUNITY_JOIN_SQL = sql.with_ctes(sql.COMMENTS, _JOINED, f"SELECT {sql.COMMENT_COLUMNS}, subreddit FROM joined")
COMMENT_ENGAGEMENT_SENTIMENT_SQL = sql.with_ctes(*ENGAGEMENT_PARTS, """SELECT post_id, comment_id, subreddit, created_utc, year,
  polarity, score_z, polarity * score_z AS sentiment_score FROM engagement""")
COMMUNITY_WEEKLY_SENTIMENT_SQL = sql.with_ctes(*ENGAGEMENT_PARTS, """SELECT CAST(date_trunc('week', created_utc) AS DATE) + 7 AS week,
  subreddit, avg(polarity * score_z) AS sentiment, count(*) AS comments
FROM engagement WHERE subreddit IS NOT NULL GROUP BY ALL""")
COMMUNITY_ACTIVITY_WEEKLY_SQL = sql.with_ctes(sql.POSTS, sql.COMMENTS, _JOINED, """ids AS (
  SELECT DISTINCT subreddit, CAST(date_trunc('week', created_utc) AS DATE) AS week, 'post' AS kind, post_id AS id FROM posts_n
  UNION ALL
  SELECT DISTINCT subreddit, CAST(date_trunc('week', created_utc) AS DATE), 'comment', comment_id FROM joined
  WHERE subreddit IS NOT NULL)""", """SELECT subreddit, week, count(DISTINCT CASE WHEN kind = 'post' THEN id END) AS posts,
  count(DISTINCT CASE WHEN kind = 'comment' THEN id END) AS comments
FROM ids WHERE id IS NOT NULL GROUP BY subreddit, week""")
COMMUNITY_APPROVAL_CORRELATION_SQL = sql.with_ctes(*ENGAGEMENT_PARTS, *sql.APPROVAL_PARTS, """cw AS (
  SELECT CAST(date_trunc('week', created_utc) AS DATE) + 7 AS week, subreddit, avg(polarity * score_z) AS sentiment
  FROM engagement WHERE subreddit IS NOT NULL GROUP BY ALL)""", """wa AS (
  SELECT CAST(date_trunc('week', date) AS DATE) AS week, avg(approving) AS approving FROM approval GROUP BY 1)""",
    """SELECT subreddit, regr_count(sentiment, approving) AS weeks,
  CASE WHEN regr_count(sentiment, approving) >= 2 AND regr_sxx(sentiment, approving) > 0
        AND regr_syy(sentiment, approving) > 0
       THEN regr_sxy(sentiment, approving) / sqrt(regr_sxx(sentiment, approving) * regr_syy(sentiment, approving))
  END AS correlation
FROM cw JOIN wa USING (week) GROUP BY subreddit""")
COMMUNITY_AUTHOR_OVERLAP_SQL = sql.with_ctes(sql.COMMENTS, _JOINED, """places AS (
  SELECT DISTINCT author, subreddit FROM joined WHERE subreddit IS NOT NULL AND author <> 'None')""", """sizes AS (
  SELECT subreddit, count(*) AS n FROM places GROUP BY subreddit)""", """shared AS (
  SELECT a.subreddit AS community_a, b.subreddit AS community_b, count(*) AS n
  FROM places a JOIN places b ON a.author = b.author AND a.subreddit < b.subreddit GROUP BY ALL)""",
    """SELECT community_a, community_b, a.n AS authors_a, b.n AS authors_b, s.n AS shared_authors, s.n / (a.n + b.n - s.n) AS jaccard
FROM shared s JOIN sizes a ON a.subreddit = community_a JOIN sizes b ON b.subreddit = community_b""")
_LATEST = "QUALIFY row_number() OVER (PARTITION BY {0} ORDER BY collected_at DESC) = 1)"
REPLY_TONE_SQL = sql.with_ctes(
    "latest_posts AS (SELECT * FROM raw_posts " + _LATEST.format("post_id"),
    "latest_comments AS (SELECT * FROM raw_comments " + _LATEST.format("comment_id"),
    sql.POSTS.replace("FROM raw_posts", "FROM latest_posts"), *sql.scored("p", "posts_n", "title"),
    sql.COMMENTS.replace("FROM raw_comments", "FROM latest_comments"), *sql.scored("c", "comments_n", "body"), """replies AS (
  SELECT p.subreddit, 'post' AS parent_kind, p.sentiment_category AS parent_category, c.sentiment_category AS reply_category
  FROM c_scored c JOIN p_scored p ON p.post_id = c.post_id AND c.parent_id = 't3_' || c.post_id
  UNION ALL
  SELECT p.subreddit, 'comment', r.sentiment_category, c.sentiment_category
  FROM c_scored c JOIN p_scored p ON p.post_id = c.post_id
  JOIN c_scored r ON r.post_id = c.post_id AND c.parent_id = 't1_' || r.comment_id)""",
    """SELECT *, replies / sum(replies) OVER (PARTITION BY subreddit, parent_kind, parent_category) AS share
FROM (SELECT *, count(*) AS replies FROM replies GROUP BY ALL)""")
