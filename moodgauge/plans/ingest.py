"""Landing jobs: raw batches to typed bronze tables, and record validation with a quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodgauge.config import output_database, qualified
from moodgauge.operators.normalize import validate_comments
from moodgauge.operators.snapshots import row_count
from moodgauge.operators.tables import union_all
from moodgauge.plans import sql_parts as sql
from moodgauge.schemas import APPROVAL, COMMENTS, POSTS
from moodgauge.sources import tables
from moodgauge.sources.catalog import table_append, table_overwrite
from moodgauge.sources.csv_io import csv_folder_scan

BRONZE_TABLES = {"raw_posts": "posts_bronze", "raw_comments": "comments_bronze", "polls": "polls_bronze"}
COMMENT_QUARANTINE_TABLE = "comments_quarantine"
COLLECTED_TABLES = {"posts": "posts_collected", "comments": "comments_collected", "approval": "approval_collected"}


def file_stamp(source_file) -> F.Column:
    """The ``yyyyMMdd_HHmmss`` run time in a landed file name, as a timestamp (NULL if absent)."""
    stamp = F.regexp_extract(source_file, r"_(\d{8}_\d{6})\.csv$", 1)
    return F.try_to_timestamp(stamp, F.lit("yyyyMMdd_HHmmss"))


def first_batch_name(df: DataFrame, batch_col: str = "source_file") -> str | None:
    """The earliest landed file, by the run time in its name and then by name (one small row)."""
    first = df.select(F.min(F.struct(file_stamp(F.col(batch_col)).alias("t"), F.col(batch_col).alias("f")))
                      .alias("m")).first()
    return None if first is None or first["m"] is None else first["m"]["f"]


def land_batches(df: DataFrame, table: str, batch_col: str | None = "source_file") -> DataFrame:
    """Write a source's batches: the first replaces the table and schema, the rest are appended.

    All later batches go in one append, which leaves the same table as appending them one
    by one; nothing is deduplicated, trimmed or dropped.
    """
    if batch_col is None:
        return table_overwrite(df, table)
    first = first_batch_name(df, batch_col)
    is_first = F.col(batch_col).eqNullSafe(F.lit(first))
    table_overwrite(df.filter(is_first), table)
    table_append(df.filter(~is_first), table)
    return df.sparkSession.table(qualified(df.sparkSession, table))


def raw_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land raw posts, comments and polls as typed managed tables; return each table's row count."""
    landed = [
        land_batches(tables.raw_posts(spark, data_dir), BRONZE_TABLES["raw_posts"]),
        land_batches(tables.raw_comments(spark, data_dir), BRONZE_TABLES["raw_comments"]),
        land_batches(tables.polls(spark, data_dir), BRONZE_TABLES["polls"], None),
    ]
    return union_all(*[row_count(df, name) for df, name in zip(landed, BRONZE_TABLES.values())])


RESTART_TABLES = {"raw_posts": "posts_bronze", "raw_comments": "comments_bronze"}


def file_run_stamp(source_file) -> F.Column:
    """The ``yyyyMMdd_HHmmss`` run stamp of a landed file name; such stamps sort in time order."""
    return F.nullif(F.regexp_extract(source_file, r"_(\d{8}_\d{6})\.csv$", 1), F.lit(""))


def load_new_batches(spark: SparkSession, landed: DataFrame, table: str, landed_until: str | None = None,
                     start_empty: bool = False) -> DataFrame:
    """Append the rows of every landed file the table does not hold yet; return the table.

    A file is a ``source_file`` batch. ``landed_until`` (a ``yyyyMMdd_HHmmss`` stamp) limits
    the run to files stamped no later, as if later ones had not arrived yet. The table's own
    ``source_file`` values are the record of loaded files: a run appends exactly the files it
    lacks in one committed write, so a run that stops before its commit leaves nothing, and
    running again neither skips nor repeats a file. ``start_empty`` begins a new table.
    """
    name = qualified(spark, table)
    arrived = landed
    if landed_until is not None:
        arrived = landed.filter(file_run_stamp(F.col("source_file")) <= F.lit(landed_until))
    if start_empty or not spark.catalog.tableExists(f"{output_database(spark)}.{table}"):
        return table_overwrite(arrived, table)
    loaded = spark.table(name).select(F.col("source_file").alias("__loaded")).distinct()
    new_rows = arrived.join(loaded, arrived["source_file"].eqNullSafe(loaded["__loaded"]), "left_anti")
    table_append(new_rows, table)
    return spark.table(name)


def raw_ingest_restart(spark: SparkSession, data_dir: str, landed_until: str | None = None, prefix: str = "") -> DataFrame:
    """Load the landed post and comment files that the raw tables lack; return each table's files and rows.

    Every call continues where the last one, finished or stopped, has left the tables.
    """
    out = []
    for raw_name, table in RESTART_TABLES.items():
        loaded = load_new_batches(spark, tables.read_table(spark, data_dir, raw_name), prefix + table, landed_until)
        out.append(loaded.agg(F.countDistinct("source_file").alias("files_loaded"),
                              F.count(F.lit(1)).alias("row_count"))
                   .select(F.lit(table).alias("table_name"), "files_loaded", "row_count"))
    return union_all(*out)


def loaded_summary(table: DataFrame, name: str, time_col: str, text_col: str | None) -> DataFrame:
    """One row on a loaded table: its rows, the days they span and the characters of their text."""
    day = F.to_date(F.col(time_col))
    chars = F.coalesce(F.sum(F.length(text_col)), F.lit(0)) if text_col else F.lit(None)
    return table.agg(F.count(F.lit(1)).alias("row_count"), F.min(day).alias("first_day"), F.max(day).alias("last_day"),
                     chars.cast("long").alias("text_chars")).select(F.lit(name).alias("table_name"), "*")


def collected_csv_ingest(spark: SparkSession, posts_folder: str, comments_folder: str, approval_folder: str) -> DataFrame:
    """Load every CSV file of the collector's post and comment folders and of an approval export into typed tables.

    Files of other kinds are ignored. Every record becomes a row, repeats included; an empty field
    is NULL. The tables are replaced, so loading the folders again gives the same tables.
    """
    sources = [("posts", posts_folder, POSTS, "created_utc", "title"),
               ("comments", comments_folder, COMMENTS, "created_utc", "body"),
               ("approval", approval_folder, APPROVAL, "date", None)]
    return union_all(*[
        loaded_summary(table_overwrite(csv_folder_scan(spark, folder, schema), COLLECTED_TABLES[name]), name, time_col, text_col)
        for name, folder, schema, time_col, text_col in sources])


def raw_validation_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every landed comment; quarantined records, with all raw columns and reason, are written."""
    checked = validate_comments(tables.raw_comments(spark, data_dir))
    table_overwrite(checked.filter(F.col("status") == "quarantined").drop("status"), COMMENT_QUARANTINE_TABLE)
    return checked.select("comment_id", "collected_at", "source_file", "status", "reason")


# Reference SQL (DuckDB over the landed tables) stating what the jobs above return.
RAW_INGEST_SQL = """SELECT 'posts_bronze' AS table_name, count(*) AS row_count FROM raw_posts
UNION ALL SELECT 'comments_bronze', count(*) FROM raw_comments
UNION ALL SELECT 'polls_bronze', count(*) FROM polls"""
RAW_INGEST_RESTART_SQL = """SELECT 'posts_bronze' AS table_name, count(DISTINCT source_file) AS files_loaded,
  count(*) AS row_count FROM raw_posts
UNION ALL SELECT 'comments_bronze', count(DISTINCT source_file), count(*) FROM raw_comments"""
RAW_VALIDATION_QUARANTINE_SQL = """SELECT comment_id, collected_at, source_file,
  CASE WHEN reason IS NULL THEN 'valid' ELSE 'quarantined' END AS status, reason
FROM (SELECT *, CASE
    WHEN coalesce(is_placeholder, false) THEN 'placeholder'
    WHEN created_utc IS NULL THEN 'missing_time'
    WHEN score IS NULL THEN 'missing_score'
    WHEN NOT coalesce(starts_with(parent_id, 't3_') OR starts_with(parent_id, 't1_'), false) THEN 'bad_parent'
  END AS reason FROM raw_comments)"""
COLLECTED_CSV_INGEST_SQL = sql.with_ctes(sql.POSTS, sql.COMMENTS, *sql.APPROVAL_PARTS, """SELECT 'posts' AS table_name,
  count(*) AS row_count, CAST(min(created_utc) AS DATE) AS first_day, CAST(max(created_utc) AS DATE) AS last_day,
  CAST(coalesce(sum(length(title)), 0) AS BIGINT) AS text_chars FROM posts_n
UNION ALL SELECT 'comments', count(*), CAST(min(created_utc) AS DATE), CAST(max(created_utc) AS DATE),
  CAST(coalesce(sum(length(body)), 0) AS BIGINT) FROM comments_n
UNION ALL SELECT 'approval', count(*), min(date), max(date), NULL FROM approval""")
