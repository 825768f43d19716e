"""Intermediate tables in the shared folder: written once, read by any executor, removed with the session."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodgauge.config import new_scratch_dir

_watchers: list[list[str]] = []


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new shared folder that Spark deletes when the session's JVM ends."""
    path = new_scratch_dir(spark, purpose)
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    for made in _watchers:
        made.append(path)
    return path


@contextmanager
def scratch_made() -> Iterator[list[str]]:
    """The folders that ``scratch_dir`` makes inside the block, for ``remove_scratch``."""
    made: list[str] = []
    _watchers.append(made)
    try:
        yield made
    finally:
        # By identity: two empty lists are equal.
        _watchers[:] = [w for w in _watchers if w is not made]


def remove_scratch(spark: SparkSession, made: Iterable[str]) -> None:
    """Delete folders collected by ``scratch_made`` before the session ends; nothing may read them any more."""
    for path in made:
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(hadoop_path, True)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once and return the written table.

    Later steps read it instead of computing ``df`` again, and a lost executor costs a read,
    not a recomputation.
    """
    path = scratch_dir(df.sparkSession, purpose) + "/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame, max_rows: int) -> DataFrame:
    """``df``, marked for broadcasting if it has at most ``max_rows`` rows; a larger one is joined by a shuffle.

    ``df`` should be a written table or cheap to count.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df
