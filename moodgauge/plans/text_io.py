"""Text jobs: the CSV round trip of clean comments and scoring with a caller's own scorer."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodgauge.config import new_scratch_dir
from moodgauge.functions.sentiment import Lexicon, batch_scorer_udf, python_lexicon_scorer, sentiment_category
from moodgauge.operators.normalize import comment_normalize, post_normalize
from moodgauge.plans import sql_parts as sql
from moodgauge.schemas import COMMENTS
from moodgauge.sources import csv_io, tables


# A CSV folder has at least this many files, so that none is much larger than the rest; more data makes more.
MIN_CSV_FILES = 4


def write_csv_files(rows: DataFrame, folder: str) -> None:
    """Write rows straight from a scan as several collector-dialect CSV files in one new folder."""
    csv_io.csv_write(rows, folder, max(MIN_CSV_FILES, rows.rdd.getNumPartitions()))


def csv_round_trip(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Write clean comments as collector-dialect CSV files in one folder and read the folder back."""
    folder = folder or new_scratch_dir(spark, "comments-csv")
    write_csv_files(comment_normalize(tables.raw_comments(spark, data_dir)), folder)
    return csv_io.csv_folder_scan(spark, folder, COMMENTS)


# A Python scorer looks words up by their hash; this many take about 300 MB in each worker.
MAX_PYTHON_WORDS = 2_000_000


def score_with(df: DataFrame, text_col: str, scorer: Callable[[str], float]) -> DataFrame:
    """Score a text column with a per-text Python scorer, applied in Arrow batches.

    This is the slow path for scorers that only exist in Python; the lexicon rule runs in
    the JVM instead.
    """
    udf = batch_scorer_udf(scorer)
    return (df.withColumn("sentiment", udf(F.col(text_col)))
              .withColumn("sentiment_category", sentiment_category(F.col("sentiment")))
              .withColumn("day_of_week", F.date_format(F.col("created_utc"), "E")))


def custom_scorer_sentiment(spark: SparkSession, data_dir: str, scorer: Callable[[str], float] | None = None,
                            kind: str = "comments") -> DataFrame:
    """Score comment bodies (or post titles) with a caller-supplied scorer instead of the lexicon.

    Without a scorer, the lexicon rule written in plain Python is used, which must agree
    with the JVM scoring of the same texts. Its words travel with the function, up to ``MAX_PYTHON_WORDS``.
    """
    scorer = scorer or python_lexicon_scorer(Lexicon.from_table(tables.lexicon(spark, data_dir), MAX_PYTHON_WORDS))
    if kind == "posts":
        return score_with(post_normalize(tables.raw_posts(spark, data_dir)), "title", scorer)
    return score_with(comment_normalize(tables.raw_comments(spark, data_dir)), "body", scorer)


# Reference SQL (DuckDB over the landed tables): the rows read back, an empty body as NULL.
CSV_ROUND_TRIP_SQL = sql.with_ctes(sql.COMMENTS, """SELECT post_id, comment_id, author, created_utc, score,
  nullif(body, '') AS body, permalink, parent_id, is_root, depth FROM comments_n""")
