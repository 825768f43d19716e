"""Discussion jobs over landed comments: reply trees, depths, thread shapes, limits, orphans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodgauge.operators import limits, threads
from moodgauge.operators.normalize import comment_normalize
from moodgauge.plans import sql_parts as sql
from moodgauge.sources import tables

DEFAULT_COMMENT_LIMIT = 20
DEFAULT_TOP_K = 5


def comment_tree_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every comment reachable from its post through reply links, with its level."""
    return threads.comment_tree_flatten(tables.raw_comments(spark, data_dir))


def comment_depth_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored depth against the depth recomputed from the reply tree, with a filled depth."""
    raw = tables.raw_comments(spark, data_dir)
    return threads.comment_depth_resolve(raw, threads.comment_tree_flatten(raw))


def thread_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per post: distinct comments, top-level comments, deepest stored depth, distinct authors."""
    return threads.thread_sizes(tables.raw_comments(spark, data_dir))


def comment_limit(spark: SparkSession, data_dir: str, n: int = DEFAULT_COMMENT_LIMIT) -> DataFrame:
    """The first n clean comments of every post, shallowest and earliest first."""
    return limits.comment_limit(comment_normalize(tables.raw_comments(spark, data_dir)), n)


def top_comments(spark: SparkSession, data_dir: str, k: int = DEFAULT_TOP_K) -> DataFrame:
    """The k highest-scoring clean comments with rank, score and a 100-character excerpt."""
    return limits.top_comments(comment_normalize(tables.raw_comments(spark, data_dir)), k)


def orphan_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean comments whose post is in no landed post row, summarised per missing post."""
    return threads.orphan_comments(comment_normalize(tables.raw_comments(spark, data_dir)),
                                   tables.raw_posts(spark, data_dir))


# Reference SQL (DuckDB over the landed tables) stating what the jobs above return.
_LINKS = """links AS (
  SELECT comment_id, s.post_id AS post_id, s.parent_id AS parent_id
  FROM (SELECT comment_id, max({'t': collected_at, 'p': post_id, 'q': parent_id}) AS s0 FROM raw_comments
        WHERE NOT coalesce(is_placeholder, false) AND comment_id IS NOT NULL GROUP BY comment_id),
       LATERAL (SELECT s0.p AS post_id, s0.q AS parent_id) s)"""
_TREE = """tree AS (
  SELECT post_id, comment_id, parent_id, 0 AS level FROM links WHERE parent_id = 't3_' || post_id
  UNION ALL
  SELECT l.post_id, l.comment_id, l.parent_id, t.level + 1 FROM links l
  JOIN tree t ON l.parent_id = 't1_' || t.comment_id AND l.post_id = t.post_id)"""
TREE_PARTS = (_LINKS, _TREE)
COMMENT_TREE_FLATTEN_SQL = sql.with_ctes(*TREE_PARTS, "SELECT post_id, comment_id, parent_id, CAST(level AS INTEGER) AS level FROM tree",
                                         recursive=True)
COMMENT_DEPTH_RESOLVE_SQL = sql.with_ctes(_LINKS, _TREE, """stored AS (
  SELECT comment_id, CAST(max(depth) AS INTEGER) AS stored_depth FROM raw_comments
  WHERE NOT coalesce(is_placeholder, false) AND comment_id IS NOT NULL GROUP BY comment_id)""",
    """SELECT s.comment_id, s.stored_depth, CAST(t.level AS INTEGER) AS resolved_depth,
  s.stored_depth = t.level AS agrees, CAST(coalesce(t.level, s.stored_depth, 0) AS INTEGER) AS filled_depth
FROM stored s LEFT JOIN tree t ON t.comment_id = s.comment_id""", recursive=True)
THREAD_SIZES_SQL = """SELECT post_id, count(DISTINCT comment_id) AS comments,
  count(DISTINCT CASE WHEN starts_with(parent_id, 't3_') THEN comment_id END) AS top_level,
  CAST(max(depth) AS INTEGER) AS max_depth, count(DISTINCT author) AS authors
FROM raw_comments WHERE NOT coalesce(is_placeholder, false) GROUP BY post_id"""
COMMENT_LIMIT_SQL = sql.with_ctes(sql.COMMENTS, f"""SELECT {sql.COMMENT_COLUMNS} FROM (
  SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY depth, created_utc, comment_id, score DESC,
                               body ASC NULLS FIRST) AS rn FROM comments_n)
WHERE rn <= {DEFAULT_COMMENT_LIMIT}""")
TOP_COMMENTS_SQL = sql.with_ctes(sql.COMMENTS, f"""SELECT CAST(row_number() OVER (ORDER BY score DESC, comment_id,
  body ASC NULLS FIRST) AS INTEGER) AS rank, comment_id, score, coalesce(substring(body, 1, 100), '') || '...' AS excerpt
FROM comments_n ORDER BY score DESC, comment_id, body ASC NULLS FIRST LIMIT {DEFAULT_TOP_K}""")
ORPHAN_COMMENTS_SQL = sql.with_ctes(sql.COMMENTS, """SELECT post_id, count(*) AS comment_rows,
  count(DISTINCT comment_id) AS comments, min(created_utc) AS first_created, max(created_utc) AS last_created
FROM comments_n c WHERE NOT EXISTS (SELECT 1 FROM raw_posts p WHERE p.post_id = c.post_id) GROUP BY post_id""")
