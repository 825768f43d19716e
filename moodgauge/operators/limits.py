"""Exact caps: newest posts across communities, first comments per post, top comments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodgauge.functions.text import excerpt

# Spark applies a partial per-group limit before the shuffle (WindowGroupLimit) when a
# ``row_number() <= n`` filter has n at most this threshold; above it we salt instead.
_GROUP_LIMIT_CONF = "spark.sql.optimizer.windowGroupLimitThreshold"
SALT_BUCKETS = 64


def first_n_per_group(df: DataFrame, keys: list[str], order: list[Column], n: int,
                      salt_buckets: int = SALT_BUCKETS) -> DataFrame:
    """The first ``n`` rows of every group in ``order``, exactly.

    A hot group is never handled by one task with all its rows: either Spark's partial
    group limit cuts every map partition to ``n`` rows per group before the shuffle, or
    the group is split into salted sub-groups that are each cut to ``n`` first.
    """
    if n <= 0:
        return df.limit(0)
    threshold = int(df.sparkSession.conf.get(_GROUP_LIMIT_CONF, "1000"))
    rn = "__rn"
    if n > threshold:
        salt = F.pmod(F.xxhash64(*df.columns), F.lit(salt_buckets))
        salted = df.withColumn("__salt", salt)
        w_salt = Window.partitionBy(*keys, "__salt").orderBy(*order)
        df = (salted.withColumn(rn, F.row_number().over(w_salt))
                    .filter(F.col(rn) <= n).drop(rn, "__salt"))
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rn, F.row_number().over(w)).filter(F.col(rn) <= n).drop(rn)


def post_limit(posts: DataFrame, communities: list[str], n: int) -> DataFrame:
    """Exactly ``min(n, available)`` posts: community list order, newest first, then stable tie-breaks.

    A global top-n: each partition keeps its own first ``n`` and only those are merged.
    """
    position = F.array_position(F.array(*[F.lit(c) for c in communities]), F.col("subreddit"))
    kept = posts.filter(F.col("subreddit").isin(list(communities)))
    return kept.orderBy(
        position.asc(), F.col("created_utc").desc(), F.col("post_id").asc(),
        F.col("score").desc_nulls_last(), F.col("num_comments").desc_nulls_last(),
        F.col("upvote_ratio").desc_nulls_last(),
    ).limit(n)


def comment_order() -> list[Column]:
    """Shallowest, earliest, then stable tie-breaks."""
    return [F.col("depth").asc(), F.col("created_utc").asc(), F.col("comment_id").asc(),
            F.col("score").desc(), F.col("body").asc_nulls_first()]


def comment_limit(comments: DataFrame, n: int) -> DataFrame:
    """The first ``n`` comments of every post."""
    return first_n_per_group(comments, ["post_id"], comment_order(), n)


def top_comments(comments: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` highest-scoring comments with rank, score and a 100-character excerpt."""
    order = [F.col("score").desc(), F.col("comment_id").asc(), F.col("body").asc_nulls_first()]
    top = comments.orderBy(*order).limit(k)
    # Only k rows are left, so an unpartitioned window is cheap here.
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        "comment_id", "score", excerpt(F.col("body"), 100).alias("excerpt"),
    )
