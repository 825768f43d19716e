"""Results tables of fetched poll pages to rows of named text cells.

Only flat result tables are handled: the first ``<table>`` element of a page (tag in any
case), its first row as header cells, every later row with ``<td>`` cells as a record.
Everything runs as regular-expression column functions on the page row, so pages are
processed where they are read, with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Header texts of a results table and the column each becomes.
HEADER_COLUMNS = {
    "Start Date": "start_date",
    "End Date": "end_date",
    "Approving": "approving",
    "Disapproving": "disapproving",
    "Unsure/No Data": "unsure",
}
# Entities decoded in cell text; '&amp;' last so '&amp;lt;' stays '&lt;'.
ENTITIES = [("&nbsp;", " "), ("&lt;", "<"), ("&gt;", ">"), ("&amp;", "&")]

_TABLE = r"(?is)<table\b[^>]*>.*?</table\s*>"
_ROW = r"(?is)<tr\b[^>]*>(.*?)</tr\s*>"
_CELL = r"(?is)<t[hd]\b[^>]*>(.*?)</t[hd]\s*>"
_DATA_CELL = r"(?is)<td\b"


def cell_text(raw: Column) -> Column:
    """Tags removed, entities decoded, white space (including no-break space) trimmed."""
    text = F.regexp_replace(raw, r"<[^>]*>", "")
    for entity, char in ENTITIES:
        text = F.replace(text, F.lit(entity), F.lit(char))
    return F.regexp_replace(text, r"^[\s\p{Z}]+|[\s\p{Z}]+$", "")


def html_table_extract(pages: DataFrame, header_columns: dict[str, str] | None = None,
                       keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per data row of each page's first table: page_id, row_index and the named cells.

    Pages with no HTML or no table give no rows; later tables are ignored. A header that
    is absent gives NULL for its column; an empty cell gives ''. ``keep`` names page columns
    carried along after the cells.
    """
    header_columns = header_columns or HEADER_COLUMNS
    table = F.regexp_extract(F.col("html"), _TABLE, 0)
    rows = pages.filter(F.col("html").isNotNull()).select(
        "page_id", *keep, F.regexp_extract_all(table, F.lit(_ROW), F.lit(1)).alias("rows"))
    rows = rows.filter(F.size("rows") > 0).select(
        "page_id", *keep,
        F.transform(F.regexp_extract_all(F.col("rows")[0], F.lit(_CELL), F.lit(1)), cell_text).alias("header"),
        F.filter(F.slice("rows", 2, 1 << 30), lambda r: r.rlike(_DATA_CELL)).alias("data"),
    )
    records = rows.select("page_id", *keep, "header", F.posexplode("data").alias("row_index", "row"))
    cells = F.transform(F.regexp_extract_all(F.col("row"), F.lit(_CELL), F.lit(1)), cell_text)
    records = records.withColumn("cells", cells)
    named = []
    for header, name in header_columns.items():
        pos = F.array_position(F.col("header"), F.lit(header)).cast("int")
        named.append(F.when(pos > 0, F.try_element_at(F.col("cells"), pos)).alias(name))
    return records.select("page_id", F.col("row_index").cast("int").alias("row_index"), *named, *keep)
