"""The collector's jobs over landed records: select posts, their reply trees, and export CSV folders.

Landed tables replace the live service: searching, windowing and capping are filters and
top-n steps over ``raw_posts``, and a post's comments are its reachable reply tree.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodgauge.config import new_scratch_dir
from moodgauge.operators import filters, limits, threads
from moodgauge.operators.normalize import comment_normalize, post_normalize
from moodgauge.plans import sql_parts as sql
from moodgauge.plans.threads import TREE_PARTS
from moodgauge.sources import csv_io, tables
from moodgauge.sources.scratch import stored

# What the collection jobs search for when the caller names no query. There is no default
# window, cap or list of communities: without them a job keeps everything that matches.
DEFAULT_QUERY = "approval"
DEFAULT_POST_LIMIT = 100
QUERY_COLUMN = "__query"


def all_communities(raw_posts: DataFrame) -> list[str]:
    """Every community of the landed posts, largest first then by name: the order in which a cap is filled."""
    rows = (raw_posts.filter(F.col("subreddit").isNotNull()).groupBy("subreddit").count()
            .orderBy(F.desc("count"), "subreddit").collect())
    return [r.subreddit for r in rows]


def select_posts(raw_posts: DataFrame, communities: list[str] | None, query: str, start=None, end=None,
                 period: str | None = None, as_of=None, n: int | None = None) -> DataFrame:
    """Posts of the communities matching the query, in a start/end window or a recency period, capped at n.

    A start/end window is also applied to the raw epoch seconds, so it reaches the Parquet scan.
    """
    if period is not None and start is not None:
        raise ValueError("a recency period cannot be combined with a start date")
    if period is None:
        raw_posts = filters.epoch_bounds_filter(raw_posts, start, end)
    posts = filters.post_search(post_normalize(raw_posts), communities, query)
    if period is not None:
        posts = filters.recency_filter(posts, period, as_of)
    else:
        posts = filters.date_range_filter(posts, start, end)
    if n is not None:
        posts = limits.post_limit(posts, communities or all_communities(raw_posts), n)
    return posts


def export_groups(df: DataFrame, kind: str, root: str, run_ts: dt.datetime) -> DataFrame:
    """Write one header CSV folder per non-empty query group; return (kind, query, path, row_count).

    ``df`` carries the group's query in ``__query``. All groups are written together, in one pass
    over the rows; each group's folder then gets its own name.
    """
    spark = df.sparkSession
    df = df.filter(F.col(QUERY_COLUMN).isNotNull())
    counts = df.groupBy(QUERY_COLUMN).agg(F.count(F.lit(1)).alias("row_count")).orderBy(QUERY_COLUMN).collect()
    written = [(kind, r[QUERY_COLUMN], csv_io.export_folder(root, kind, r[QUERY_COLUMN], run_ts), r["row_count"]) for r in counts]
    if written:
        csv_io.csv_write_groups(df, QUERY_COLUMN, {query: path for _, query, path, _ in written}, f"{root.rstrip('/')}/{kind}")
    return spark.createDataFrame(written, "kind string, query string, path string, row_count bigint")


def collection_export(spark: SparkSession, data_dir: str, run_ts: dt.datetime | None = None,
                      root: str | None = None) -> DataFrame:
    """Export normalized posts by their search query and comments by the query in their file name."""
    run_ts = run_ts or filters.utc_now()
    root = root or new_scratch_dir(spark, "collection-export")
    posts = post_normalize(tables.raw_posts(spark, data_dir).withColumnRenamed("search_query", QUERY_COLUMN),
                           keep=(QUERY_COLUMN,))
    raw_comments = tables.raw_comments(spark, data_dir).withColumn(
        QUERY_COLUMN, csv_io.query_of_source_file(F.col("source_file")))
    comments = comment_normalize(raw_comments, keep=(QUERY_COLUMN,))
    return export_groups(stored(posts, "posts"), "posts", root, run_ts).unionByName(
        export_groups(stored(comments, "comments"), "comments", root, run_ts))


def post_collection(spark: SparkSession, data_dir: str, communities: list[str] | None = None,
                    query: str = DEFAULT_QUERY, start=None, end=None,
                    period: str | None = None, as_of=None, n: int | None = None,
                    run_ts: dt.datetime | None = None, root: str | None = None) -> DataFrame:
    """The collector's post job; the selection is also exported as a posts CSV folder."""
    raw_posts = tables.raw_posts(spark, data_dir)
    posts = stored(select_posts(raw_posts, communities, query, start, end, period, as_of, n), "posts")
    export_groups(posts.withColumn(QUERY_COLUMN, F.lit(query)), "posts",
                  root or new_scratch_dir(spark, "post-collection"), run_ts or filters.utc_now())
    return posts


def comments_for_posts(spark: SparkSession, data_dir: str, communities: list[str] | None = None,
                       query: str = DEFAULT_QUERY, start=None, end=None,
                       period: str | None = None, as_of=None, n: int | None = None) -> DataFrame:
    """Normalized comments of the posts the post job selects, skipping posts that report no comments."""
    raw_posts = tables.raw_posts(spark, data_dir)
    selected = select_posts(raw_posts, communities, query, start, end, period, as_of, n)
    return threads.comments_for_posts(comment_normalize(tables.raw_comments(spark, data_dir)), selected)


def comment_collection(spark: SparkSession, data_dir: str, communities: list[str] | None = None,
                       query: str = DEFAULT_QUERY, start=None, end=None,
                       period: str | None = None, as_of=None, post_n: int | None = None,
                       n: int | None = None, run_ts: dt.datetime | None = None,
                       root: str | None = None) -> DataFrame:
    """The collector's comment job: selected posts' reachable reply trees, exported; at most n per post if n is given.

    Reachability only depends on a post's own comments, so the tree is walked over the
    comments of the selected posts alone.
    """
    raw_posts = tables.raw_posts(spark, data_dir)
    selected = select_posts(raw_posts, communities, query, start, end, period, as_of, post_n)
    wanted = selected.filter(F.coalesce(F.col("num_comments") != 0, F.lit(True))).select("post_id")
    raw_comments = tables.raw_comments(spark, data_dir).join(wanted, "post_id", "left_semi")
    reachable = threads.comment_tree_flatten(raw_comments).select("post_id", "comment_id")
    comments = comment_normalize(raw_comments).join(reachable, ["post_id", "comment_id"], "left_semi")
    if n is not None:
        comments = limits.comment_limit(comments, n)
    comments = stored(comments, "comments")
    export_groups(comments.withColumn(QUERY_COLUMN, F.lit(query)), "comments",
                  root or new_scratch_dir(spark, "comment-collection"), run_ts or filters.utc_now())
    return comments


def post_search(spark: SparkSession, data_dir: str, communities: list[str] | None = None,
                query: str = DEFAULT_QUERY) -> DataFrame:
    """Clean posts of the communities (all by default) whose title or body holds every query term."""
    raw_posts = tables.raw_posts(spark, data_dir)
    return filters.post_search(post_normalize(raw_posts), communities, query)


def date_range_filter(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Clean posts created from ``start`` to ``end`` inclusive (a date bound is its midnight)."""
    raw = filters.epoch_bounds_filter(tables.raw_posts(spark, data_dir), start, end)
    return filters.date_range_filter(post_normalize(raw), start, end)


def recency_filter(spark: SparkSession, data_dir: str, period: str = "month",
                   as_of=dt.datetime(2024, 11, 30, 12, 0, 0)) -> DataFrame:
    """Clean posts from the last hour, day, week, month or year before ``as_of``, or all."""
    raw_posts = filters.recency_bounds_filter(tables.raw_posts(spark, data_dir), period, as_of)
    return filters.recency_filter(post_normalize(raw_posts), period, as_of)


def post_limit(spark: SparkSession, data_dir: str, communities: list[str] | None = None,
               n: int = DEFAULT_POST_LIMIT) -> DataFrame:
    """Exactly n clean posts (or all there are), by community order, then newest first."""
    raw_posts = tables.raw_posts(spark, data_dir)
    return limits.post_limit(post_normalize(raw_posts), communities or all_communities(raw_posts), n)


# Reference SQL (DuckDB over the landed tables) for the jobs above with their default parameters.
_MATCH = f"""subreddit IN (SELECT subreddit FROM raw_posts WHERE subreddit IS NOT NULL)
  AND (contains(lower(coalesce(title, '')), '{DEFAULT_QUERY}') OR contains(lower(selftext), '{DEFAULT_QUERY}'))"""
_WINDOW = "created_utc <= CAST(now() AS TIMESTAMP)"
_SELECTED = f"selected AS (SELECT * FROM posts_n WHERE {_MATCH} AND {_WINDOW})"

POST_SEARCH_SQL = sql.with_ctes(sql.POSTS, f"SELECT {sql.POST_COLUMNS} FROM posts_n WHERE {_MATCH}")
DATE_RANGE_FILTER_SQL = sql.with_ctes(sql.POSTS, f"SELECT {sql.POST_COLUMNS} FROM posts_n WHERE {_WINDOW}")
RECENCY_FILTER_SQL = sql.with_ctes(sql.POSTS, f"""SELECT {sql.POST_COLUMNS} FROM posts_n
WHERE created_utc BETWEEN TIMESTAMP '2024-11-30 12:00:00' - INTERVAL 1 MONTH AND TIMESTAMP '2024-11-30 12:00:00'""")
POST_LIMIT_SQL = sql.with_ctes(sql.POSTS, """positions AS (
  SELECT subreddit, row_number() OVER (ORDER BY count(*) DESC, subreddit) AS position
  FROM raw_posts WHERE subreddit IS NOT NULL GROUP BY subreddit)""", f"""SELECT {sql.POST_COLUMNS}
FROM posts_n JOIN positions USING (subreddit)
ORDER BY position, created_utc DESC, post_id, score DESC NULLS LAST, num_comments DESC NULLS LAST,
         upvote_ratio DESC NULLS LAST
LIMIT {DEFAULT_POST_LIMIT}""")
POST_COLLECTION_SQL = sql.with_ctes(sql.POSTS, _SELECTED, f"SELECT {sql.POST_COLUMNS} FROM selected")
COMMENTS_FOR_POSTS_SQL = sql.with_ctes(sql.POSTS, sql.COMMENTS, _SELECTED, f"""SELECT {sql.COMMENT_COLUMNS} FROM comments_n
WHERE post_id IN (SELECT post_id FROM selected WHERE num_comments IS NULL OR num_comments <> 0)""")
COMMENT_COLLECTION_SQL = sql.with_ctes(*TREE_PARTS, sql.POSTS, sql.COMMENTS, _SELECTED, f"""
SELECT {sql.COMMENT_COLUMNS} FROM (
  SELECT c.* FROM comments_n c
  WHERE c.post_id IN (SELECT post_id FROM selected WHERE num_comments IS NULL OR num_comments <> 0)
    AND EXISTS (SELECT 1 FROM tree t WHERE t.post_id = c.post_id AND t.comment_id = c.comment_id))""", recursive=True)
