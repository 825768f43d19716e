"""Restartable loading of newly landed raw files into bronze tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from moodgauge.streaming.common import file_stream, read_batches, run, write_batch_once


def load_new_files(spark: SparkSession, landing_dir: str, schema: StructType, table_dir: str,
                   checkpoint_dir: str, trigger: dict | None = None) -> None:
    """Append the rows of every landed file not loaded yet to the table at ``table_dir``.

    The stream's checkpoint is the record of loaded files: it lists each micro-batch's files
    before the batch runs and marks the batch done after it, so a restart re-runs only an
    unfinished batch, and that batch rewrites only its own partition of the table.
    """
    stream = file_stream(spark, landing_dir, schema)
    writer = stream.writeStream.foreachBatch(lambda df, batch_id: write_batch_once(df, table_dir, batch_id))
    run(writer, checkpoint_dir, trigger)


def loaded_table(spark: SparkSession, table_dir: str, schema: StructType) -> DataFrame:
    """The rows loaded so far by :func:`load_new_files`."""
    return read_batches(spark, table_dir, schema)


def load_status(table: DataFrame, table_name: str, file_col: str = "source_file") -> DataFrame:
    """table_name, distinct files loaded and rows in the table."""
    return table.agg(F.countDistinct(file_col).alias("files_loaded"), F.count(F.lit(1)).alias("row_count")).select(
        F.lit(table_name).alias("table_name"), "files_loaded", "row_count")


def with_file_column_last(schema: StructType, file_col: str = "source_file") -> StructType:
    """The landing layout keeps one folder per file, so the file name comes back as the last column."""
    fields = [f for f in schema.fields if f.name != file_col]
    return StructType(fields + [StructField(file_col, schema[file_col].dataType, True)])
