"""Bring the sentiment tables up to date after a collection run, scoring only what is new."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodgauge.config import output_database, qualified
from moodgauge.functions import dates
from moodgauge.functions.sentiment import Lexicon
from moodgauge.operators import alignment, weekly
from moodgauge.operators.normalize import comment_normalize, post_normalize
from moodgauge.sources.catalog import table_append, table_overwrite
from moodgauge.sources.scratch import stored

# What tells one collection run's file from another's; kept beside the scored rows as the record of what was loaded.
RUN_COLUMNS = ("source_file", "collected_at")
WEEK = ["year", "week"]


def existing(spark: SparkSession, table: str) -> DataFrame | None:
    """A table of the output database, or None before its first rows."""
    return spark.table(qualified(spark, table)) if spark.catalog.tableExists(f"{output_database(spark)}.{table}") else None


def add_new_rows(raw: DataFrame, table: str, normalize, text_col: str, lexicon: Lexicon | DataFrame) -> DataFrame:
    """Score the rows of collection runs that ``table`` lacks, append them in one commit and return them.

    The table's own runs are the record of what was loaded, so a run that stops before its commit
    leaves nothing behind, and a repeated one finds nothing new.
    """
    held = existing(raw.sparkSession, table)
    if held is not None:
        raw = raw.join(held.select(*RUN_COLUMNS).distinct(), list(RUN_COLUMNS), "left_anti")
    new = stored(weekly.score_text(normalize(raw, keep=RUN_COLUMNS), text_col, lexicon), "new-rows")
    if held is None or not new.isEmpty():
        table_append(new, table)
    return new


def sentiment_update(raw_posts: DataFrame, raw_comments: DataFrame, approval: DataFrame, lexicon: Lexicon | DataFrame,
                     prefix: str = "live_") -> DataFrame:
    """Work new raw records into the scored, weekly and combined tables and report the weeks they change.

    The tables are named ``<prefix>posts_scored``, ``comments_scored``, ``weekly_sentiment`` and
    ``sentiment_approval_combined``; the scored ones also tell each row's collection run. Only new
    records are scored. The weekly measures are added up again from the stored scores, a few narrow
    columns, so they are right even after a run that stopped half-way.

    One row per (year, week) with a new scored row: how many, the week's sentiment index before and
    after, and how many approval readings carry it.
    """
    spark = raw_posts.sparkSession
    posts, comments, weeks, combined = (prefix + name for name in (
        "posts_scored", "comments_scored", "weekly_sentiment", "sentiment_approval_combined"))
    index = F.round("sentiment_index", 10)
    before = existing(spark, weeks)
    if before is not None:
        before = stored(before.select(*WEEK, index.alias("index_before")), "weeks-before")
    new_posts = add_new_rows(raw_posts, posts, post_normalize, "title", lexicon)
    new_comments = add_new_rows(raw_comments, comments, comment_normalize, "body", lexicon)

    after = table_overwrite(weekly.weekly_sentiment(existing(spark, posts), existing(spark, comments)), weeks)
    table_overwrite(alignment.approval_with_lagged_sentiment(approval, after), combined)

    changed = weekly.weekly_sums(weekly.tagged_text(new_posts, new_comments, weekly.iso_week_key()), WEEK).select(
        *WEEK, F.col("post_rows").alias("new_posts"), F.col("comment_rows").alias("new_comments"))
    readings = approval.groupBy(dates.calendar_year(F.col("date")).alias("to_year"), dates.iso_week(F.col("date")).alias("to_week")).agg(
        F.count(F.lit(1)).alias("approval_rows"))
    to_year, to_week = dates.shifted_week(F.col("year"), F.col("week"))
    report = changed.join(after.select(*WEEK, index.alias("index_after")), WEEK)
    report = (report.withColumn("index_before", F.lit(None).cast("double")) if before is None
              else report.join(before, WEEK, "left"))
    return report.withColumns({"to_year": to_year, "to_week": to_week}).join(readings, ["to_year", "to_week"], "left").select(
        *WEEK, "new_posts", "new_comments", "index_before", "index_after",
        F.coalesce("approval_rows", F.lit(0)).cast("long").alias("approval_rows"))
