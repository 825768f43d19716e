"""Typed readers of the landed Parquet tables.

Every reader declares its schema, so a scan never infers types and Catalyst can prune
columns and push filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodgauge import schemas

_SCHEMAS = {
    "raw_posts": schemas.RAW_POSTS,
    "raw_comments": schemas.RAW_COMMENTS,
    "polls": schemas.POLLS,
    "poll_pages": schemas.POLL_PAGES,
    "terms": schemas.TERMS,
    "lexicon": schemas.LEXICON,
    "pollster_polls": schemas.POLLSTER_POLLS,
    "lexicon_labels": schemas.LEXICON_LABELS,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema."""
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    schema = _SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def raw_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed posts."""
    return read_table(spark, data_dir, "raw_posts")


def raw_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed comments."""
    return read_table(spark, data_dir, "raw_comments")


def polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scraped poll rows."""
    return read_table(spark, data_dir, "polls")


def poll_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetched poll result pages."""
    return read_table(spark, data_dir, "poll_pages")


def terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Terms of office."""
    return read_table(spark, data_dir, "terms")


def lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoring words."""
    return read_table(spark, data_dir, "lexicon")


def pollster_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Polls with the pollster who ran them."""
    return read_table(spark, data_dir, "pollster_polls")


def lexicon_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Texts with the sentiment band a reader gave them."""
    return read_table(spark, data_dir, "lexicon_labels")
