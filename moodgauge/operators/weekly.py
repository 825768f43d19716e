"""Row-level scoring of posts and comments, and their weekly sentiment measures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructField, StructType

from moodgauge.functions import dates, metrics
from moodgauge.functions.sentiment import Lexicon, add_score, sentiment_category

METRIC_COLUMNS = [
    "avg_post_sentiment", "avg_post_score", "pct_positive_posts", "pct_negative_posts",
    "avg_comment_sentiment", "avg_comment_score", "pct_positive_comments", "pct_negative_comments",
]
# What ``weekly_sums`` gives per (year, ISO week).
SUMS = StructType([StructField("year", IntegerType()), StructField("week", IntegerType())] + [
    StructField(f"{kind}_{name}", kept) for kind in ("post", "comment")
    for name, kept in (("rows", LongType()), ("sentiment_sum", DoubleType()), ("score_sum", DoubleType()),
                       ("positive", LongType()), ("negative", LongType()))])
WEEKLY_COLUMNS = METRIC_COLUMNS + ["weighted_sentiment", "sentiment_index"]


def spread_for_cpu(df: DataFrame, key: str) -> DataFrame:
    """Hash-spread rows over every core before CPU-heavy work when the input has fewer partitions.

    A small landed file can hold only a few row groups, hence a few scan tasks; a large input
    already has more partitions than cores and is left as it is, so this never adds a
    shuffle at scale. For rows straight from a scan, whose partitions are known without running
    anything; a stream is left alone.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores, F.col(key))


def score_text(df: DataFrame, text_col: str, lexicon: Lexicon | DataFrame,
               spread_key: str | None = None) -> DataFrame:
    """Add ``sentiment`` (32-bit float), ``sentiment_category`` and ``day_of_week``.

    The category is decided on the 32-bit value, as stored. ``lexicon`` is a plan-sized
    :class:`Lexicon`, or a lexicon table too large for that, scored by join.
    """
    if spread_key is not None and isinstance(lexicon, Lexicon):
        df = spread_for_cpu(df, spread_key)
    cols = df.columns
    scored = add_score(df, text_col, lexicon, "__polarity").select(
        *cols, F.col("__polarity").cast("float").alias("sentiment"))
    return scored.withColumns({
        "sentiment_category": sentiment_category(F.col("sentiment")),
        "day_of_week": dates.day_of_week(F.col("created_utc")),
    })


def score_posts(posts: DataFrame, lexicon: Lexicon | DataFrame) -> DataFrame:
    """Scores post titles; the body (selftext) is never scored."""
    return score_text(posts, "title", lexicon, spread_key="post_id")


def score_comments(comments: DataFrame, lexicon: Lexicon | DataFrame) -> DataFrame:
    """Scores comment bodies."""
    return score_text(comments, "body", lexicon, spread_key="comment_id")


def tagged_text(scored_posts: DataFrame, scored_comments: DataFrame, week_key: dict[str, Column]) -> DataFrame:
    """Posts and comments stacked into one narrow table keyed for weekly grouping."""
    def side(df: DataFrame, kind: str) -> DataFrame:
        return df.select(
            *[c.alias(name) for name, c in week_key.items()],
            F.lit(kind).alias("kind"),
            F.col("sentiment").cast("double").alias("sentiment"),
            F.col("score").cast("double").alias("score"),
            F.col("sentiment_category"),
        )
    return side(scored_posts, "post").unionByName(side(scored_comments, "comment"))


def weekly_sums(tagged: DataFrame, keys: list[str]) -> DataFrame:
    """Additive per-week sums of both sides; the measures are ratios of these.

    Additive sums can be merged across batches, which the streaming job relies on.
    """
    def by(kind: str, value: Column) -> Column:
        return F.sum(F.when(F.col("kind") == kind, value))

    tagged = tagged.withColumns({c: F.col(c).cast("double") for c in ("sentiment", "score")})

    def flag(category: str) -> Column:
        return F.when(F.col("sentiment_category") == category, F.lit(1)).otherwise(F.lit(0))

    aggs = []
    for kind in ("post", "comment"):
        aggs += [
            F.count(F.when(F.col("kind") == kind, F.lit(1))).alias(f"{kind}_rows"),
            by(kind, F.col("sentiment")).alias(f"{kind}_sentiment_sum"),
            by(kind, F.col("score")).alias(f"{kind}_score_sum"),
            by(kind, flag("positive")).alias(f"{kind}_positive"),
            by(kind, flag("negative")).alias(f"{kind}_negative"),
        ]
    return tagged.groupBy(*keys).agg(*aggs)


def weekly_measures(sums: DataFrame, keys: list[str]) -> DataFrame:
    """The ten weekly measures from the additive sums; a missing side's measures are 0."""
    def ratio(num: str, den: str) -> Column:
        return F.coalesce(F.try_divide(F.col(num).cast("double"), F.col(den)), F.lit(0.0))

    side = {}
    for kind, plural in (("post", "posts"), ("comment", "comments")):
        side[f"avg_{kind}_sentiment"] = ratio(f"{kind}_sentiment_sum", f"{kind}_rows")
        side[f"avg_{kind}_score"] = ratio(f"{kind}_score_sum", f"{kind}_rows")
        side[f"pct_positive_{plural}"] = ratio(f"{kind}_positive", f"{kind}_rows")
        side[f"pct_negative_{plural}"] = ratio(f"{kind}_negative", f"{kind}_rows")
    out = sums.select(*keys, *[c.alias(n) for n, c in side.items()])
    return out.select(
        *keys, *METRIC_COLUMNS,
        metrics.weighted_sentiment(F.col("avg_post_sentiment"), F.col("avg_post_score"),
                                   F.col("avg_comment_sentiment"), F.col("avg_comment_score")
                                   ).alias("weighted_sentiment"),
        metrics.sentiment_index(F.col("avg_post_sentiment"), F.col("avg_comment_sentiment")).alias("sentiment_index"),
    )


def iso_week_key() -> dict[str, Column]:
    """Calendar year paired with the ISO week number of ``created_utc``."""
    return {"year": dates.calendar_year(F.col("created_utc")), "week": dates.iso_week(F.col("created_utc"))}


def monday_key() -> dict[str, Column]:
    """The Monday after the week of ``created_utc``: the week the text is used to predict."""
    return {"week_start_date": dates.next_week_monday(F.col("created_utc"))}


def weekly_sentiment(scored_posts: DataFrame, scored_comments: DataFrame) -> DataFrame:
    """Per (year, ISO week): four post measures, four comment measures, weighted sentiment, index.

    Both sides go through one aggregation (one shuffle with map-side partial sums) instead
    of two aggregations and a full outer join.
    """
    keys = ["year", "week"]
    sums = weekly_sums(tagged_text(scored_posts, scored_comments, iso_week_key()), keys)
    return weekly_measures(sums, keys)


def weekly_sentiment_monday(scored_posts: DataFrame, scored_comments: DataFrame) -> DataFrame:
    """The same measures per following-week Monday."""
    keys = ["week_start_date"]
    sums = weekly_sums(tagged_text(scored_posts, scored_comments, monday_key()), keys)
    return weekly_measures(sums, keys)
