"""Community-level measures: comment communities, engagement-weighted sentiment, activity, sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodgauge.functions import dates
from moodgauge.functions.sentiment import Lexicon, add_score
from moodgauge.operators.normalize import MISSING_AUTHOR
from moodgauge.operators.weekly import spread_for_cpu
from moodgauge.sources.scratch import stored


def comment_community_join(comments: DataFrame, raw_posts: DataFrame) -> DataFrame:
    """Each comment with the community of every stored row of its post.

    A post stored k times gives its comments k rows; a comment with no post keeps one row
    with NULL community. A post with a large share of the comments is a skewed join key;
    adaptive execution splits its partition on the comment side.
    """
    return comments.join(raw_posts.select("post_id", "subreddit"), "post_id", "left")


def community_polarity(comments: DataFrame, raw_posts: DataFrame, lexicon: Lexicon | DataFrame) -> DataFrame:
    """Each comment's polarity and score beside the community of every stored row of its post.

    Comments are scored where they are read, and only narrow rows without their text are joined.
    """
    if isinstance(lexicon, Lexicon):
        comments = spread_for_cpu(comments, "comment_id")
    scored = add_score(comments, "body", lexicon, "polarity").select(
        "post_id", "comment_id", "created_utc", "score", "polarity")
    return comment_community_join(scored, raw_posts)


def comment_engagement_sentiment(rows: DataFrame) -> DataFrame:
    """Polarity x score standardised within (calendar year, community), from rows of ``community_polarity``.

    The per-group mean and sample deviation are aggregated first (one small row per year
    and community) and joined back, instead of a window that would sort a whole community
    in one task; ``rows`` are therefore read twice and best written first. NULL community,
    one-row groups and zero deviation give NULL.
    """
    rows = rows.withColumn("year", dates.calendar_year(F.col("created_utc")).cast("int"))
    stats = rows.filter(F.col("subreddit").isNotNull()).groupBy("year", "subreddit").agg(
        F.avg("score").alias("score_mean"), F.stddev_samp("score").alias("score_sd"))
    z = F.try_divide(F.col("score") - F.col("score_mean"), F.col("score_sd"))
    return rows.join(stats, ["year", "subreddit"], "left").select(
        "post_id", "comment_id", "subreddit", "created_utc", "year", "polarity",
        z.alias("score_z"), (F.col("polarity") * z).alias("sentiment_score"),
    )


def community_weekly_sentiment(engagement: DataFrame) -> DataFrame:
    """Mean engagement-weighted sentiment per community and following-week Monday."""
    return (engagement.filter(F.col("subreddit").isNotNull())
            .groupBy(dates.next_week_monday(F.col("created_utc")).alias("week"), "subreddit")
            .agg(F.avg("sentiment_score").alias("sentiment"), F.count(F.lit(1)).alias("comments")))


def community_activity_weekly(posts: DataFrame, comments: DataFrame, raw_posts: DataFrame) -> DataFrame:
    """Distinct new posts and comments per community and Monday-started week.

    Ids are de-duplicated per (community, week, kind) first, so repeated snapshots and
    repeated post rows never reach the counting step twice.
    """
    post_ids = posts.select("subreddit", dates.week_monday(F.col("created_utc")).alias("week"),
                            F.lit("post").alias("kind"), F.col("post_id").alias("id"))
    communities = raw_posts.filter(F.col("subreddit").isNotNull()).select("post_id", "subreddit").distinct()
    comment_ids = comments.join(communities, "post_id", "inner").select(
        "subreddit", dates.week_monday(F.col("created_utc")).alias("week"),
        F.lit("comment").alias("kind"), F.col("comment_id").alias("id"))
    ids = post_ids.unionByName(comment_ids).filter(F.col("id").isNotNull()).distinct()
    return ids.groupBy("subreddit", "week").agg(
        F.count(F.when(F.col("kind") == "post", F.lit(1))).alias("posts"),
        F.count(F.when(F.col("kind") == "comment", F.lit(1))).alias("comments"),
    )


def community_author_overlap(comments: DataFrame, raw_posts: DataFrame) -> DataFrame:
    """For each two communities that share commenters: the authors of each, those of both, and their Jaccard similarity.

    Authors who comment in exactly the same communities are counted together first, so pairs of
    communities are formed once per set of communities, not once per author, however many
    authors there are or however active one is.
    """
    places = (comments.filter(F.col("author") != MISSING_AUTHOR).select("post_id", "author").distinct()
              .join(raw_posts.filter(F.col("subreddit").isNotNull()).select("post_id", "subreddit").distinct(), "post_id"))
    sets = places.groupBy("author").agg(F.sort_array(F.collect_set("subreddit")).alias("members")).groupBy("members").agg(
        F.count(F.lit(1)).alias("authors"))
    rest = sets.select("authors", "members", F.posexplode("members").alias("at", "community_a"))
    # A community beside itself gives the number of its own authors.
    shared = stored(
        rest.select("community_a", F.explode(F.expr("slice(members, at + 1, size(members))")).alias("community_b"), "authors")
        .groupBy("community_a", "community_b").agg(F.sum("authors").alias("shared_authors")), "community-pairs")
    own = shared.filter("community_a = community_b")
    a = own.select("community_a", F.col("shared_authors").alias("authors_a"))
    b = own.select("community_b", F.col("shared_authors").alias("authors_b"))
    either = F.col("authors_a") + F.col("authors_b") - F.col("shared_authors")
    return (shared.filter("community_a <> community_b").join(a, "community_a").join(b, "community_b")
            .select("community_a", "community_b", "authors_a", "authors_b", "shared_authors",
                    (F.col("shared_authors") / either).alias("jaccard")))


def reply_tone(scored_posts: DataFrame, scored_comments: DataFrame) -> DataFrame:
    """Per community and tone of what is replied to, how often replies are positive, neutral or negative.

    A reply answers its post or a comment on the same post; replies to anything else, and those
    whose post is unknown, are left out. ``scored_comments`` are read twice and best written first.
    """
    posts = scored_posts.select("post_id", "subreddit", F.col("sentiment_category").alias("post_category"))
    parents = scored_comments.select("post_id", F.concat(F.lit("t1_"), "comment_id").alias("parent_id"),
                                     F.col("sentiment_category").alias("comment_category"))
    answers_post = F.col("parent_id") == F.concat(F.lit("t3_"), "post_id")
    replies = (scored_comments.join(parents, ["post_id", "parent_id"], "left")
               .filter(answers_post | F.col("comment_category").isNotNull()).join(posts, "post_id"))
    keys = ["subreddit", "parent_kind", "parent_category"]
    counts = replies.groupBy(
        "subreddit", F.when(answers_post, "post").otherwise("comment").alias("parent_kind"),
        F.when(answers_post, F.col("post_category")).otherwise(F.col("comment_category")).alias("parent_category"),
        F.col("sentiment_category").alias("reply_category")).agg(F.count(F.lit(1)).alias("replies"))
    # At most three rows share a window.
    return counts.withColumn("share", F.col("replies") / F.sum("replies").over(Window.partitionBy(*keys)))


def weekly_distinct_authors_approx(comments: DataFrame, log_buckets: int = 12) -> DataFrame:
    """Exact comment count and a HyperLogLog estimate of distinct authors per (year, ISO week).

    With 4096 registers the standard deviation is below 2%; the sketch lists a small week's
    authors outright, so their number is exact. Sketches are merged across tasks.
    """
    author = F.when(F.col("author") != MISSING_AUTHOR, F.col("author"))
    return comments.groupBy(
        dates.calendar_year(F.col("created_utc")).alias("year"),
        dates.iso_week(F.col("created_utc")).alias("week"),
    ).agg(F.count(F.lit(1)).alias("comments"),
          F.hll_sketch_estimate(F.hll_sketch_agg(author, log_buckets)).alias("approx_authors"))


def community_score_quantiles_approx(posts: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of post score per community (mergeable sketches)."""
    q = F.percentile_approx("score", [0.5, 0.9, 0.99], accuracy)
    return posts.groupBy("subreddit").agg(F.count(F.lit(1)).alias("posts"), q.alias("q")).select(
        "subreddit", "posts",
        F.col("q")[0].cast("long").alias("p50"), F.col("q")[1].cast("long").alias("p90"),
        F.col("q")[2].cast("long").alias("p99"))
