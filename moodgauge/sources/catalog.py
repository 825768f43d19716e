"""Catalog writes: overwrite, append, publish views, guarded table reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodgauge.config import output_database, qualified


def table_overwrite(df: DataFrame, table: str, fmt: str = "parquet", **options: str) -> DataFrame:
    """Replace a managed table's rows and schema and return the table as written."""
    spark = df.sparkSession
    name = qualified(spark, table)
    df.write.mode("overwrite").format(fmt).options(**options).saveAsTable(name)
    return spark.table(name)


def table_append(df: DataFrame, table: str, fmt: str = "parquet") -> None:
    """Add rows to a managed table without deduplication."""
    df.write.mode("append").format(fmt).saveAsTable(qualified(df.sparkSession, table))


def table_folder(spark: SparkSession, table: str) -> str:
    """The folder that holds a managed table's files."""
    details = spark.sql(f"DESCRIBE TABLE EXTENDED {qualified(spark, table)}")
    return details.filter("col_name = 'Location'").first()["data_type"]


def view_publish(spark: SparkSession, view: str, select_sql: str) -> DataFrame:
    """Create or replace a named view of the output database and return it.

    The view is defined by SQL over table names, so every read resolves the tables as they
    are then, even after the jobs behind them have rewritten them.
    """
    name = qualified(spark, view)
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {select_sql}")
    return spark.table(name)


def table_scan(spark: SparkSession, table: str) -> DataFrame:
    """Read a table or view of the output database, failing with a clear message if absent."""
    db = output_database(spark)
    if spark.catalog.tableExists(f"{db}.{table}"):
        return spark.table(qualified(spark, table))
    raise LookupError(f"upstream table or view {table!r} does not exist; run the step that builds it first")
