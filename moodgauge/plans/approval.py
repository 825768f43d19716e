"""Poll jobs: the daily approval table, poll validation, daily and weekly readings, summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodgauge.operators import polls as ops
from moodgauge.operators import summaries
from moodgauge.plans import sql_parts as sql
from moodgauge.schemas import APPROVAL
from moodgauge.sources import csv_io, html, tables
from moodgauge.sources.catalog import table_folder, table_overwrite

APPROVAL_TABLE = "approval"
POLL_QUARANTINE_TABLE = "polls_quarantine"
EXPORT_TABLE = "approval_export"
# Approval columns and their headings in exported files.
EXPORT_HEADER = {"date": "date", "approving": "Approving", "disapproving": "Disapproving", "unsure": "Unsure/NoData",
                 "party": "party"}


def approval_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily approval rows as a lazy plan over the landed polls and terms."""
    return ops.approval_daily(tables.polls(spark, data_dir), tables.terms(spark, data_dir))


def approval_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the daily approval table; return it as written."""
    return table_overwrite(approval_rows(spark, data_dir), APPROVAL_TABLE)


def approval_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the daily approval rows as CSV files and return what the files hold, with types restored.

    The files are those of a CSV table of the output database, so a new export replaces the last
    one; ``table_folder`` tells where they are.
    """
    rows = approval_rows(spark, data_dir).select(*[F.col(c).alias(heading) for c, heading in EXPORT_HEADER.items()])
    table_overwrite(rows, EXPORT_TABLE, "csv", header="true")
    return csv_io.csv_folder_scan(spark, table_folder(spark, EXPORT_TABLE), APPROVAL)


def poll_validation_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every poll row; write the failing ones with their reason to the quarantine table."""
    checked = ops.validate_polls(tables.polls(spark, data_dir))
    table_overwrite(checked.filter("status = 'quarantined'"), POLL_QUARANTINE_TABLE)
    return checked


def approval_daily_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """One reading per calendar day: poll-days, mean approval and disapproval, distinct parties."""
    return ops.approval_daily_mean(approval_rows(spark, data_dir))


def approval_weekly_by_party(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean approval and poll-days per Monday-started week and party."""
    return ops.approval_weekly_by_party(approval_rows(spark, data_dir))


def approval_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, minimum and maximum approval and disapproval over all poll-days."""
    return summaries.approval_summary(approval_rows(spark, data_dir))


def approval_by_party(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean approval and disapproval per party over poll-days."""
    return summaries.approval_by_party(approval_rows(spark, data_dir))


def approval_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean approval and disapproval per calendar year over poll-days."""
    return summaries.approval_by_year(approval_rows(spark, data_dir))


def approval_by_party_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean approval and disapproval per party and calendar year over poll-days."""
    return summaries.approval_by_party_year(approval_rows(spark, data_dir))


def approval_summary_since(spark: SparkSession, data_dir: str, since=summaries.DEFAULT_SINCE) -> DataFrame:
    """The overall summary for poll-days strictly after ``since``."""
    return summaries.approval_summary_since(approval_rows(spark, data_dir), since)


def approval_by_party_since(spark: SparkSession, data_dir: str, since=summaries.DEFAULT_SINCE) -> DataFrame:
    """Party means for poll-days strictly after ``since``."""
    return summaries.approval_by_party_since(approval_rows(spark, data_dir), since)


def approval_by_year_since(spark: SparkSession, data_dir: str, since=summaries.DEFAULT_SINCE) -> DataFrame:
    """Yearly means for poll-days strictly after ``since``."""
    return summaries.approval_by_year_since(approval_rows(spark, data_dir), since)


def approval_by_party_year_since(spark: SparkSession, data_dir: str, since=summaries.DEFAULT_SINCE) -> DataFrame:
    """Party and year means for poll-days strictly after ``since``."""
    return summaries.approval_by_party_year_since(approval_rows(spark, data_dir), since)


def poll_rows_from_pages(pages: DataFrame) -> DataFrame:
    """Results-table rows of fetched pages as poll rows of the page's term, ratings as numbers.

    An empty cell or text that is not a number gives NULL.
    """
    cells = html.html_table_extract(pages, keep=("term",))

    def number(c: str) -> F.Column:
        # A cast alone would also take "45d" and "NaN".
        return F.when(F.col(c).rlike(r"^[+-]?(\d+(\.\d*)?|\.\d+)$"), F.col(c)).try_cast("double")

    return cells.select(
        "term", "start_date", "end_date",
        number("approving").alias("approving"), number("disapproving").alias("disapproving"),
        number("unsure").alias("unsure"))


def html_table_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of named text cells from the first results table of every fetched poll page."""
    return html.html_table_extract(tables.poll_pages(spark, data_dir))


def approval_daily_from_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily approval built straight from fetched poll pages; written as the approval table."""
    polls = poll_rows_from_pages(tables.poll_pages(spark, data_dir))
    return table_overwrite(ops.approval_daily(polls, tables.terms(spark, data_dir)), APPROVAL_TABLE)


# Reference SQL (DuckDB over the landed tables) stating what the jobs above return.
APPROVAL_DAILY_SQL = sql.with_ctes(*sql.APPROVAL_PARTS, "SELECT date, approving, disapproving, unsure, party FROM approval")

POLL_VALIDATION_SQL = sql.with_ctes(sql.polls_parsed(), """SELECT term, start_date, end_date, start_parsed, end_parsed,
  CASE WHEN reason IS NULL THEN 'valid' ELSE 'quarantined' END AS status, reason
FROM (SELECT *, CASE
    WHEN start_date IS NULL OR trim(start_date) = '' THEN 'missing_start'
    WHEN start_parsed IS NULL THEN 'bad_start'
    WHEN end_date IS NULL OR trim(end_date) = '' THEN 'missing_end'
    WHEN end_parsed IS NULL THEN 'bad_end'
    WHEN end_parsed < start_parsed THEN 'reversed' END AS reason FROM polls_p)""")

APPROVAL_DAILY_MEAN_SQL = sql.with_ctes(*sql.APPROVAL_PARTS, """SELECT date, count(*) AS poll_days,
  avg(approving) AS avg_approving, avg(disapproving) AS avg_disapproving, count(DISTINCT party) AS parties
FROM approval GROUP BY date""")

APPROVAL_WEEKLY_BY_PARTY_SQL = sql.with_ctes(*sql.APPROVAL_PARTS, """SELECT CAST(date_trunc('week', date) AS DATE) AS week,
  party, avg(approving) AS approving, count(*) AS poll_days
FROM approval GROUP BY ALL""")

APPROVAL_CSV_EXPORT_SQL = sql.with_ctes(
    *sql.APPROVAL_PARTS, "SELECT date, approving, disapproving, unsure, nullif(party, '') AS party FROM approval")

_MEANS = "avg(approving) AS avg_approval, avg(disapproving) AS avg_disapproval"
_EXTREMES = ("min(approving) AS min_approval, max(approving) AS max_approval, "
             "min(disapproving) AS min_disapproval, max(disapproving) AS max_disapproval")
_SINCE = "WHERE date > DATE '2009-01-01'"

APPROVAL_SUMMARY_SQL = sql.with_ctes(*sql.APPROVAL_PARTS, f"SELECT {_MEANS}, {_EXTREMES} FROM approval")
APPROVAL_BY_PARTY_SQL = sql.with_ctes(*sql.APPROVAL_PARTS, f"SELECT party, {_MEANS} FROM approval GROUP BY party")
APPROVAL_BY_YEAR_SQL = sql.with_ctes(*sql.APPROVAL_PARTS,
                                     f"SELECT CAST(year(date) AS INTEGER) AS year, {_MEANS} FROM approval GROUP BY 1 ORDER BY 1")
APPROVAL_BY_PARTY_YEAR_SQL = sql.with_ctes(*sql.APPROVAL_PARTS, f"""SELECT party, CAST(year(date) AS INTEGER) AS year, {_MEANS}
FROM approval GROUP BY 1, 2 ORDER BY 1, 2""")
APPROVAL_SUMMARY_SINCE_SQL = sql.with_ctes(*sql.APPROVAL_PARTS, f"SELECT {_MEANS}, {_EXTREMES} FROM approval {_SINCE}")
APPROVAL_BY_PARTY_SINCE_SQL = sql.with_ctes(*sql.APPROVAL_PARTS,
                                            f"SELECT party, {_MEANS} FROM approval {_SINCE} GROUP BY party")
APPROVAL_BY_YEAR_SINCE_SQL = sql.with_ctes(*sql.APPROVAL_PARTS, f"""SELECT CAST(year(date) AS INTEGER) AS year, {_MEANS}
FROM approval {_SINCE} GROUP BY 1 ORDER BY 1""")
APPROVAL_BY_PARTY_YEAR_SINCE_SQL = sql.with_ctes(*sql.APPROVAL_PARTS, f"""SELECT party, CAST(year(date) AS INTEGER) AS year,
  {_MEANS} FROM approval {_SINCE} GROUP BY 1, 2 ORDER BY 1, 2""")

_PAGE_CELLS = """page_rows AS (
  SELECT page_id, term, rows[1] AS header_row, list_filter(rows[2:], lambda r: regexp_matches(r, '(?is)<td\\b')) AS data
  FROM (SELECT page_id, term,
          regexp_extract_all(regexp_extract(html, '(?is)<table\\b[^>]*>.*?</table\\s*>', 0),
                             '(?is)<tr\\b[^>]*>(.*?)</tr\\s*>', 1) AS rows
        FROM poll_pages WHERE html IS NOT NULL)
  WHERE len(rows) > 0)""", """page_cells AS (
  SELECT page_id, term, CAST(i - 1 AS INTEGER) AS row_index,
    list_transform(regexp_extract_all(header_row, '(?is)<t[hd]\\b[^>]*>(.*?)</t[hd]\\s*>', 1),
      lambda c: regexp_replace(replace(replace(replace(replace(regexp_replace(c, '<[^>]*>', '', 'g'),
             '&nbsp;', ' '), '&lt;', '<'), '&gt;', '>'), '&amp;', '&'), '^[\\s\\p{Z}]+|[\\s\\p{Z}]+$', '', 'g')) AS header,
    list_transform(regexp_extract_all(data[i], '(?is)<t[hd]\\b[^>]*>(.*?)</t[hd]\\s*>', 1),
      lambda c: regexp_replace(replace(replace(replace(replace(regexp_replace(c, '<[^>]*>', '', 'g'),
             '&nbsp;', ' '), '&lt;', '<'), '&gt;', '>'), '&amp;', '&'), '^[\\s\\p{Z}]+|[\\s\\p{Z}]+$', '', 'g')) AS cells
  FROM page_rows, LATERAL (SELECT unnest(range(1, len(data) + 1)) AS i))""", """page_table AS (
  SELECT page_id, term, row_index,
    cells[list_position(header, 'Start Date')] AS start_date, cells[list_position(header, 'End Date')] AS end_date,
    cells[list_position(header, 'Approving')] AS approving, cells[list_position(header, 'Disapproving')] AS disapproving,
    cells[list_position(header, 'Unsure/No Data')] AS unsure
  FROM page_cells)"""

HTML_TABLE_EXTRACT_SQL = sql.with_ctes(
    *_PAGE_CELLS, "SELECT page_id, row_index, start_date, end_date, approving, disapproving, unsure FROM page_table")

APPROVAL_DAILY_FROM_PAGES_SQL = sql.with_ctes(*_PAGE_CELLS, """page_polls AS (
  SELECT term, start_date, end_date, TRY_CAST(nullif(approving, '') AS DOUBLE) AS approving,
         TRY_CAST(nullif(disapproving, '') AS DOUBLE) AS disapproving, TRY_CAST(nullif(unsure, '') AS DOUBLE) AS unsure
  FROM page_table)""", sql.polls_parsed("page_polls"), sql.APPROVAL,
    "SELECT date, approving, disapproving, unsure, party FROM approval")
