"""CSV in the collector's dialect: header row, quoted fields, doubled quotes, CRLF, UTF-8 with BOM.

Reading takes a declared schema, so no file is inferred, and ``multiLine`` so quoted line
breaks stay inside their field. The writer turns every LF inside a value into CRLF and the
reader turns every CRLF inside a quoted value back into LF; the two are exact inverses, so
written rows read back unchanged. A byte-order mark only ever precedes the header row, which
is skipped, so it never reaches a column name or value.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BOM = "﻿"
READ_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "mode": "PERMISSIVE",
    "encoding": "UTF-8",
}
WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "lineSep": "\r\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def csv_scan(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read one CSV file or folder with a header row and the declared schema."""
    return spark.read.schema(schema).options(**READ_OPTIONS).csv(path)


def csv_folder_scan(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read every ``*.csv`` file under a folder as one table, keeping repeated rows."""
    return (spark.read.schema(schema).options(**READ_OPTIONS)
            .option("pathGlobFilter", "*.csv").option("recursiveFileLookup", "true").csv(folder))


def csv_write(df: DataFrame, folder: str, files: int | None = None, bom: bool = True) -> None:
    """Write header CSV files in the collector's dialect into a new folder.

    Spark writes the header at the top of every file, so prefixing the first column name
    with U+FEFF puts the byte-order mark at the very start of each file.
    """
    out = df.repartition(files) if files else df
    if bom:
        out = with_byte_order_mark(out)
    out.write.mode("errorifexists").options(**WRITE_OPTIONS).csv(folder)


def with_byte_order_mark(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed(df.columns[0], BOM + df.columns[0])


def csv_write_groups(df: DataFrame, group: str, folders: dict[str, str], parent: str) -> None:
    """Write each group of rows, told apart by the column ``group``, as CSV files in its own new folder.

    The groups are written side by side under ``parent`` in one pass and then moved to ``folders``
    on the same file system. A group's rows are gathered first, so that it becomes a few files.
    """
    spark = df.sparkSession
    path = lambda name: spark._jvm.org.apache.hadoop.fs.Path(name)
    files = path(parent).getFileSystem(spark._jsc.hadoopConfiguration())
    taken = [folder for folder in folders.values() if files.exists(path(folder))]
    if taken:
        raise FileExistsError(f"already exported: {taken[0]}")
    together = f"{parent}/groups-{uuid.uuid4().hex[:12]}"
    out = with_byte_order_mark(df.select(*[c for c in df.columns if c != group], group).hint("rebalance", group))
    out.write.partitionBy(group).options(**WRITE_OPTIONS).csv(together)
    names = spark._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils
    for value, folder in folders.items():
        if not files.rename(path(f"{together}/{names.getPartitionPathString(group, value)}"), path(folder)):
            raise OSError(f"could not move an export to {folder}")
    # Only the empty folder and its success marker are left.
    files.delete(path(together), True)


def run_stamp(run_ts: dt.datetime) -> str:
    """``yyyyMMdd_HHmmss`` of a run time, as used in export folder names."""
    return run_ts.strftime("%Y%m%d_%H%M%S")


def export_folder(root: str, kind: str, query: str, run_ts: dt.datetime) -> str:
    """``<root>/<kind>/<query with spaces as underscores>_<kind>_<yyyyMMdd_HHmmss>``."""
    return f"{root.rstrip('/')}/{kind}/{query.replace(' ', '_')}_{kind}_{run_stamp(run_ts)}"


def query_of_source_file(source_file) -> F.Column:
    """The search query in a landed comment file name: text between 'comments/' and '_comments_'."""
    name = F.regexp_extract(source_file, r"comments/(.*)_comments_", 1)
    return F.translate(name, "_", " ")
