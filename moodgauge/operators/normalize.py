"""Landed records to the clean post and comment tables, and record validation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodgauge.functions.dates import epoch_to_timestamp
from moodgauge.functions.text import DEFAULT_ORIGIN, absolute_permalink, is_root

MISSING_AUTHOR = "None"


def post_normalize(raw_posts: DataFrame, origin: str = DEFAULT_ORIGIN, keep: tuple[str, ...] = ()) -> DataFrame:
    """The twelve clean post columns; every landed row is kept, repeats and snapshots included.

    ``keep`` names landed columns to carry along after the twelve.
    ``selftext`` is '' for link posts and NULL reads as ''; a missing author becomes 'None';
    the permalink gets the site's origin; ``created_utc`` becomes the UTC wall time.
    """
    return raw_posts.select(
        "subreddit", "post_id", "title",
        F.coalesce(F.col("author"), F.lit(MISSING_AUTHOR)).alias("author"),
        epoch_to_timestamp(F.col("created_utc")).alias("created_utc"),
        "score", "upvote_ratio", "num_comments", "url",
        absolute_permalink(F.col("permalink"), origin).alias("permalink"),
        "is_self",
        F.when(F.col("is_self"), F.coalesce(F.col("selftext"), F.lit(""))).otherwise(F.lit("")).alias("selftext"),
        *keep,
    )


def comment_rules() -> list[tuple[str, Column]]:
    """Validation rules for landed comment records, checked in this order."""
    return [
        ("placeholder", F.coalesce(F.col("is_placeholder"), F.lit(False))),
        ("missing_time", F.col("created_utc").isNull()),
        ("missing_score", F.col("score").isNull()),
        ("bad_parent", ~F.coalesce(F.col("parent_id").startswith("t3_") | F.col("parent_id").startswith("t1_"),
                                   F.lit(False))),
    ]


def first_failing_rule(rules: list[tuple[str, Column]]) -> Column:
    """Name of the first rule whose condition holds, NULL when none does."""
    out = F.lit(None).cast("string")
    for name, failed in reversed(rules):
        out = F.when(failed, F.lit(name)).otherwise(out)
    return out


def validate_comments(raw_comments: DataFrame) -> DataFrame:
    """Every landed comment with ``status`` ('valid'/'quarantined') and the first failing ``reason``."""
    reason = first_failing_rule(comment_rules())
    return raw_comments.withColumns({
        "reason": reason,
        "status": F.when(reason.isNull(), F.lit("valid")).otherwise(F.lit("quarantined")),
    })


def not_placeholder() -> Column:
    """Real comments: ``is_placeholder`` false or unknown, written so the Parquet reader can filter it."""
    return F.col("is_placeholder").isNull() | ~F.col("is_placeholder")


def comment_normalize(raw_comments: DataFrame, origin: str = DEFAULT_ORIGIN, keep: tuple[str, ...] = ()) -> DataFrame:
    """The ten clean comment columns for real comments with a time and a score.

    Placeholders and records without time or score are skipped; repeats and snapshots kept.
    """
    kept = raw_comments.filter(
        not_placeholder() & F.col("created_utc").isNotNull() & F.col("score").isNotNull())
    return normalize_comment_columns(kept, origin, keep)


def normalize_comment_columns(comments: DataFrame, origin: str = DEFAULT_ORIGIN,
                              keep: tuple[str, ...] = ()) -> DataFrame:
    """The ten clean comment columns of comment records (no filtering)."""
    return comments.select(
        "post_id", "comment_id",
        F.coalesce(F.col("author"), F.lit(MISSING_AUTHOR)).alias("author"),
        epoch_to_timestamp(F.col("created_utc")).alias("created_utc"),
        "score", "body",
        absolute_permalink(F.col("permalink"), origin).alias("permalink"),
        "parent_id",
        F.coalesce(is_root(F.col("parent_id")), F.lit(False)).alias("is_root"),
        F.coalesce(F.col("depth"), F.lit(0)).cast("int").alias("depth"),
        *keep,
    )
