"""Helpers shared by the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

BATCH_COLUMN = "stream_batch"
DEFAULT_TRIGGER = {"availableNow": True}
DEFAULT_FILES_PER_BATCH = 1000


def file_stream(spark: SparkSession, folder: str, schema: StructType,
                files_per_batch: int = DEFAULT_FILES_PER_BATCH) -> DataFrame:
    """An unbounded stream over the Parquet files landing in ``folder``."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(folder)


def run(writer: DataStreamWriter, checkpoint_dir: str, trigger: dict | None = None) -> None:
    """Start a query on its checkpoint; with the default trigger, wait until all landed input is done."""
    trigger = trigger or DEFAULT_TRIGGER
    query = writer.option("checkpointLocation", checkpoint_dir).trigger(**trigger).start()
    if trigger.get("availableNow") or trigger.get("once"):
        query.awaitTermination()


def write_batch_once(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch so that re-running the same batch replaces, not repeats, its rows.

    Rows go to the ``stream_batch=<id>`` partition with dynamic partition overwrite; a batch
    replayed after a failure rewrites exactly its own partition.
    """
    (df.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long"))
       .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(BATCH_COLUMN).parquet(path))


def read_batches(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The rows written by :func:`write_batch_once`, without the batch column; empty before any batch."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    if not folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
