"""Repeated and re-collected records: latest snapshots, duplicate measures, table sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_snapshot(df: DataFrame, key: str, version: str = "collected_at") -> DataFrame:
    """One row per key: the row with the greatest ``version``.

    A max over (version, row) is partially aggregated on every map task, so a key with many
    snapshots costs one row per task in the shuffle. Rows equal in key and version are
    identical, so ties do not matter; the result does not depend on row order or repeats.
    """
    cols = df.columns
    best = F.max(F.struct(F.col(version).alias("__v"), *[F.col(c) for c in cols])).alias("__best")
    return df.groupBy(key).agg(best).select(*[F.col(f"__best.{c}").alias(c) for c in cols])


def duplicate_report(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """Rows, distinct rows, distinct ids, exact copies, later snapshots and ids with snapshots.

    Exact repeats are counted while collapsing them (all columns as the grouping key, NULLs
    equal), then versions per id, then totals: three partially aggregated steps.
    """
    versions = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
    per_id = versions.groupBy(key).agg(
        F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("versions"))
    return per_id.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("rows"),
        F.coalesce(F.sum("versions"), F.lit(0)).cast("long").alias("distinct_rows"),
        F.count(F.col(key)).alias("distinct_ids"),
        F.count(F.when(F.col("versions") > 1, F.lit(1))).alias("ids_with_snapshots"),
    ).select(
        F.lit(table_name).alias("table_name"), "rows", "distinct_rows", "distinct_ids",
        (F.col("rows") - F.col("distinct_rows")).alias("exact_copies"),
        (F.col("distinct_rows") - F.col("distinct_ids")).alias("later_snapshots"),
        "ids_with_snapshots",
    )


def row_count(df: DataFrame, table_name: str) -> DataFrame:
    """One row: the table's name and its number of rows."""
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(table_name).alias("table_name"), "row_count")
