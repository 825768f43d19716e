"""Reply trees: reachability and levels, depth repair, thread shapes, comment selection, orphans."""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodgauge.config import ensure_checkpoint_dir
from moodgauge.operators.normalize import not_placeholder


def real_comments(raw_comments: DataFrame) -> DataFrame:
    """Landed comment records that are not placeholders."""
    return raw_comments.filter(not_placeholder())


def reply_links(raw_comments: DataFrame) -> DataFrame:
    """One (post_id, comment_id, parent_id) per comment id, from its latest snapshot."""
    latest = F.max(F.struct("collected_at", "post_id", "parent_id"))
    return (real_comments(raw_comments).filter(F.col("comment_id").isNotNull())
            .groupBy("comment_id").agg(latest.alias("s"))
            .select(F.col("s.post_id").alias("post_id"), "comment_id", F.col("s.parent_id").alias("parent_id")))


# Levels walked between two checkpoints of the reply tree; bounds the lineage of deep trees.
CHECKPOINT_EVERY = 8


def comment_tree_flatten(raw_comments: DataFrame) -> DataFrame:
    """Every comment reachable from its post through reply links, with its level (0 at top).

    Breadth first, one join per level and no depth cap. The child links are shuffled once by (post, parent comment) and
    checkpointed, so each level shuffles only the current frontier. Levels are kept in
    memory (spilling to disk), every few levels are checkpointed to keep lineage short, and
    the finished tree is checkpointed once before the cached levels are released. A comment
    has one parent, so it is reached at most once; chains ending at a missing comment,
    another post or a cycle are never reached.
    """
    spark = raw_comments.sparkSession
    ensure_checkpoint_dir(spark)
    links = reply_links(raw_comments)
    n_parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    children = (links.filter(F.col("parent_id").startswith("t1_"))
                .withColumn("parent_comment", F.substring(F.col("parent_id"), 4, 1 << 30))
                .repartition(n_parts, "post_id", "parent_comment")
                .sortWithinPartitions("post_id", "parent_comment")
                .checkpoint())
    roots = links.filter(F.col("parent_id") == F.concat(F.lit("t3_"), F.col("post_id")))
    level = roots.withColumn("level", F.lit(0)).persist(StorageLevel.MEMORY_AND_DISK)
    cached = [level]
    parts = [level]
    depth = 0
    while not level.isEmpty():
        depth += 1
        frontier = level.select("post_id", F.col("comment_id").alias("parent_comment"), "level")
        level = (children.join(frontier, ["post_id", "parent_comment"], "inner")
                 .select("post_id", "comment_id", "parent_id", (F.col("level") + 1).alias("level")))
        if depth % CHECKPOINT_EVERY == 0:
            level = level.checkpoint()
        else:
            level = level.persist(StorageLevel.MEMORY_AND_DISK)
            cached.append(level)
        parts.append(level)
    tree = reduce(DataFrame.unionByName, parts).select(
        "post_id", "comment_id", "parent_id", F.col("level").cast("int")).checkpoint()
    for df in cached:
        df.unpersist()
    return tree


def comment_depth_resolve(raw_comments: DataFrame, tree: DataFrame) -> DataFrame:
    """Stored depth (largest non-NULL) against the depth recomputed from the reply tree."""
    stored = (real_comments(raw_comments).filter(F.col("comment_id").isNotNull())
              .groupBy("comment_id").agg(F.max("depth").cast("int").alias("stored_depth")))
    resolved = tree.select("comment_id", F.col("level").alias("resolved_depth"))
    return stored.join(resolved, "comment_id", "left").select(
        "comment_id", "stored_depth", "resolved_depth",
        (F.col("stored_depth") == F.col("resolved_depth")).alias("agrees"),
        F.coalesce("resolved_depth", "stored_depth", F.lit(0)).cast("int").alias("filled_depth"),
    )


def thread_sizes(raw_comments: DataFrame) -> DataFrame:
    """Per post: distinct comments, distinct top-level comments, deepest stored depth, distinct authors.

    Distinct counts are planned as a partial aggregation per (post, value) first, so a post
    holding a large share of all comments is pre-reduced on every map task.
    """
    c = real_comments(raw_comments)
    return c.groupBy("post_id").agg(
        F.countDistinct("comment_id").alias("comments"),
        F.countDistinct(F.when(F.col("parent_id").startswith("t3_"), F.col("comment_id"))).alias("top_level"),
        F.max("depth").cast("int").alias("max_depth"),
        F.countDistinct("author").alias("authors"),
    )


def comments_for_posts(comments: DataFrame, selected_posts: DataFrame) -> DataFrame:
    """Comments of the selected posts that report comments; repeated posts do not multiply comments."""
    wanted = selected_posts.filter(F.coalesce(F.col("num_comments") != 0, F.lit(True))).select("post_id")
    return comments.join(wanted, "post_id", "left_semi")


def orphan_comments(comments: DataFrame, raw_posts: DataFrame) -> DataFrame:
    """Comments whose post is in no collected post row, summarised per missing post."""
    orphans = comments.join(raw_posts.select("post_id"), "post_id", "left_anti")
    return orphans.groupBy("post_id").agg(
        F.count(F.lit(1)).alias("comment_rows"),
        F.countDistinct("comment_id").alias("comments"),
        F.min("created_utc").alias("first_created"),
        F.max("created_utc").alias("last_created"),
    )
