"""Incremental versions of the daily approval, current posts, comment scoring and weekly sentiment jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType, StringType, StructField, StructType

from moodgauge import schemas
from moodgauge.functions.sentiment import Lexicon
from moodgauge.operators import polls as poll_ops
from moodgauge.operators import weekly
from moodgauge.operators.normalize import normalize_comment_columns, post_normalize, validate_comments
from moodgauge.plans.snapshots import merge_latest
from moodgauge.schemas import APPROVAL_COLUMNS, COMMENT_COLUMNS
from moodgauge.streaming.common import file_stream, read_batches, run, write_batch_once

SCORED_COMMENT_COLUMNS = COMMENT_COLUMNS + ["sentiment", "sentiment_category", "day_of_week"]
WEEK = ["year", "week"]


def approval_stream(spark: SparkSession, polls_dir: str, terms: DataFrame, approval_dir: str,
                    checkpoint_dir: str, trigger: dict | None = None) -> None:
    """Expand landing poll rows to days and append them to the approval table (a Parquet file sink).

    ``terms`` is a static lookup joined to every micro-batch; the file sink's own log makes
    the append exactly-once across restarts.
    """
    polls = file_stream(spark, polls_dir, schemas.POLLS)
    daily = poll_ops.approval_daily(polls, terms)
    writer = daily.writeStream.format("parquet").option("path", approval_dir).outputMode("append")
    run(writer, checkpoint_dir, trigger)


def approval_table(spark: SparkSession, approval_dir: str) -> DataFrame:
    """The streamed approval table; reading through the sink's log sees only committed files."""
    return spark.read.schema(schemas.APPROVAL).parquet(approval_dir).select(*APPROVAL_COLUMNS)


def current_posts_stream(spark: SparkSession, posts_dir: str, table: str, checkpoint_dir: str,
                         trigger: dict | None = None) -> None:
    """Merge every micro-batch of landing posts into the current posts table.

    The merge keeps the later snapshot per post, so it ignores arrival order and an old
    snapshot arriving late, and replaying a batch after a restart changes nothing.
    """
    posts = file_stream(spark, posts_dir, schemas.RAW_POSTS)
    writer = posts.writeStream.foreachBatch(lambda df, _: merge_latest(spark, table, df, "post_id"))
    run(writer, checkpoint_dir, trigger)


def comment_scoring_stream(spark: SparkSession, comments_dir: str, lexicon: Lexicon | DataFrame, scored_dir: str,
                           quarantine_dir: str, checkpoint_dir: str, trigger: dict | None = None) -> None:
    """Validate, normalize and score landing comments; valid rows to the scored table, others quarantined.

    Each micro-batch is checked once, cached, and written to both tables with per-batch
    idempotent writes. Scoring is stateless, so no record is ever too late. The lexicon can be a table
    of any size (see ``load_scorer``).
    """
    raw = file_stream(spark, comments_dir, schemas.RAW_COMMENTS)

    def write(batch: DataFrame, batch_id: int) -> None:
        checked = validate_comments(batch).persist()
        try:
            valid = normalize_comment_columns(checked.filter(F.col("status") == "valid"))
            write_batch_once(weekly.score_comments(valid, lexicon), scored_dir, batch_id)
            write_batch_once(checked.filter(F.col("status") == "quarantined").drop("status"),
                             quarantine_dir, batch_id)
        finally:
            checked.unpersist()

    run(raw.writeStream.foreachBatch(write), checkpoint_dir, trigger)


def scored_comments_table(spark: SparkSession, scored_dir: str) -> DataFrame:
    """The rows written by :func:`comment_scoring_stream` so far."""
    schema = StructType(schemas.COMMENTS.fields + [
        StructField("sentiment", FloatType()), StructField("sentiment_category", StringType()),
        StructField("day_of_week", StringType())])
    return read_batches(spark, scored_dir, schema)


def weekly_sentiment_stream(spark: SparkSession, posts_dir: str, comments_dir: str, lexicon: Lexicon | DataFrame,
                            checkpoint_dir: str, sums_dir: str, trigger: dict | None = None) -> None:
    """Keep the weekly sentiment sums current from both landing streams, late records included.

    Every micro-batch is scored and writes its own additive sums per (year, ISO week). A batch that is
    replayed after a stop replaces its sums and no others, so nothing is lost or counted twice. The
    lexicon can be a table of any size (see ``load_scorer``).
    """
    def texts(df: DataFrame, kind: str, text: str) -> DataFrame:
        return df.select(F.lit(kind).alias("kind"), F.col(text).alias("text"), "created_utc", "score")

    posts = post_normalize(file_stream(spark, posts_dir, schemas.RAW_POSTS))
    raw_comments = file_stream(spark, comments_dir, schemas.RAW_COMMENTS)
    valid = raw_comments.filter(
        ~F.coalesce(F.col("is_placeholder"), F.lit(False))
        & F.col("created_utc").isNotNull() & F.col("score").isNotNull())

    def write(batch: DataFrame, batch_id: int) -> None:
        scored = weekly.score_text(batch, "text", lexicon).withColumns(weekly.iso_week_key())
        write_batch_once(weekly.weekly_sums(scored, WEEK), sums_dir, batch_id)

    both = texts(posts, "post", "title").unionByName(texts(normalize_comment_columns(valid), "comment", "body"))
    run(both.writeStream.foreachBatch(write), checkpoint_dir, trigger)


def weekly_sentiment_table(spark: SparkSession, sums_dir: str) -> DataFrame:
    """The ten weekly measures from the sums of all batches so far."""
    sums = read_batches(spark, sums_dir, weekly.SUMS)
    totals = sums.groupBy(*WEEK).agg(*[F.sum(c).alias(c) for c in sums.columns if c not in WEEK])
    return weekly.weekly_measures(totals, WEEK)
