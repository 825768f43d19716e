"""Current-state tables and measures of repeated collection."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodgauge.config import ensure_checkpoint_dir, output_database, qualified
from moodgauge.functions import dates as epochs
from moodgauge.operators import snapshots
from moodgauge.operators.tables import union_all
from moodgauge.sources import tables

CURRENT_POSTS_TABLE = "posts_current"
CURRENT_COMMENTS_TABLE = "comments_current"


# Current-state tables are partitioned by creation year: a batch mostly holds recent
# records, so a merge rewrites the current year (and the years of any late snapshots).
PARTITION_COLUMN = "created_year"


def created_year(created_utc) -> F.Column:
    """Calendar year of the creation time (epoch seconds, UTC): fixed for a record, so a safe partition key.

    Records without a creation time, such as placeholders, have a partition of their own: year 0.
    """
    return F.coalesce(F.year(epochs.epoch_to_timestamp(created_utc)), F.lit(0))


@contextmanager
def dynamic_partition_overwrite(spark: SparkSession):
    """Within the block, an overwrite replaces only the partitions it writes."""
    conf = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(conf, "static")
    spark.conf.set(conf, "dynamic")
    try:
        yield
    finally:
        spark.conf.set(conf, before)


def merge_latest(spark: SparkSession, table: str, incoming: DataFrame, key: str, start_empty: bool = False) -> DataFrame:
    """Merge a batch into a current-state table: a row replaces the stored one only if it is later.

    The table is partitioned by creation year, which never changes for a record. Only the
    years present in the batch are read back (a semi-join on the partition column, which
    dynamic partition pruning turns into a partition filter), merged with the batch,
    checkpointed so the new rows never read the files they replace, and written over just
    those years. Most batches hold recent records, so a merge costs the recent years, not
    the whole table. Applying a batch twice or in another order gives the same table;
    ``start_empty`` ignores whatever the table held before.
    """
    ensure_checkpoint_dir(spark)
    name = qualified(spark, table)
    cols = incoming.columns
    batch = incoming.withColumn(PARTITION_COLUMN, created_year(F.col("created_utc")))
    exists = spark.catalog.tableExists(f"{output_database(spark)}.{table}")
    if exists and not start_empty:
        touched = batch.select(PARTITION_COLUMN).distinct()
        stored = spark.table(name).join(touched, PARTITION_COLUMN, "left_semi")
        merged = snapshots.latest_snapshot(stored.select(*cols).unionByName(incoming), key)
        merged = merged.withColumn(PARTITION_COLUMN, created_year(F.col("created_utc"))).checkpoint()
        with dynamic_partition_overwrite(spark):
            clustered(merged.select(*cols, PARTITION_COLUMN)).write.mode("overwrite").insertInto(name)
    else:
        merged = snapshots.latest_snapshot(incoming, key).withColumn(
            PARTITION_COLUMN, created_year(F.col("created_utc")))
        clustered(merged).write.mode("overwrite").format("parquet").partitionBy(PARTITION_COLUMN).saveAsTable(name)
    return current_table(spark, table)


def clustered(df: DataFrame) -> DataFrame:
    """Gather each year's rows before writing, so a year is a few files, not one per task.

    A rebalance keeps rows of a year together while adaptive execution splits a year too
    large for one task and merges small ones.
    """
    return df.hint("rebalance", PARTITION_COLUMN)


def current_table(spark: SparkSession, table: str) -> DataFrame:
    """A current-state table without its partition column."""
    return spark.table(qualified(spark, table)).drop(PARTITION_COLUMN)


def current_posts_upsert(spark: SparkSession, data_dir: str, table: str = CURRENT_POSTS_TABLE) -> DataFrame:
    """Merge every landed post batch into the current posts table (latest snapshot per post)."""
    return merge_latest(spark, table, tables.raw_posts(spark, data_dir), "post_id")


def current_comments_upsert(spark: SparkSession, data_dir: str, table: str = CURRENT_COMMENTS_TABLE) -> DataFrame:
    """Merge every landed comment batch into the current comments table (latest snapshot per comment)."""
    return merge_latest(spark, table, tables.raw_comments(spark, data_dir), "comment_id")


def duplicate_snapshot_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact copies and later snapshots among the landed post and comment rows."""
    return union_all(
        snapshots.duplicate_report(tables.raw_posts(spark, data_dir), "raw_posts", "post_id"),
        snapshots.duplicate_report(tables.raw_comments(spark, data_dir), "raw_comments", "comment_id"))


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows in each landed table, repeats and placeholders included."""
    return union_all(snapshots.row_count(tables.raw_posts(spark, data_dir), "raw_posts"),
                     snapshots.row_count(tables.raw_comments(spark, data_dir), "raw_comments"))


# Reference SQL (DuckDB over the landed tables) stating what the jobs above return.
CURRENT_POSTS_UPSERT_SQL = """SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY collected_at DESC) AS rn FROM raw_posts) WHERE rn = 1"""
CURRENT_COMMENTS_UPSERT_SQL = """SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY comment_id ORDER BY collected_at DESC) AS rn FROM raw_comments) WHERE rn = 1"""
DUPLICATE_SNAPSHOT_REPORT_SQL = " UNION ALL ".join(f"""SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS rows,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows,
  (SELECT count(DISTINCT {k}) FROM {t}) AS distinct_ids,
  (SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS exact_copies,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) - (SELECT count(DISTINCT {k}) FROM {t}) AS later_snapshots,
  (SELECT count(*) FROM (SELECT {k} FROM (SELECT DISTINCT * FROM {t}) GROUP BY {k} HAVING count(*) > 1)) AS ids_with_snapshots"""
                                                   for t, k in (("raw_posts", "post_id"), ("raw_comments", "comment_id")))
ROW_COUNTS_SQL = """SELECT 'raw_posts' AS table_name, count(*) AS row_count FROM raw_posts
UNION ALL SELECT 'raw_comments', count(*) FROM raw_comments"""
