"""Reporting jobs over the combined table: published views, dashboard, series, changes, correlations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodgauge.config import qualified
from moodgauge.functions import dates
from moodgauge.operators import reports, revisions, weekly
from moodgauge.operators.normalize import comment_normalize, post_normalize
from moodgauge.operators.tables import union_all
from moodgauge.plans import sentiment
from moodgauge.plans.approval import approval_rows
from moodgauge.plans import sql_parts as sql
from moodgauge.sources import tables
from moodgauge.sources.catalog import table_overwrite, table_scan, view_publish

SENTIMENT_VIEW = "sentiment_approval_view"
COMPARISON_VIEW = "method_comparison_view"
CHANGE_VIEW = "approval_change_view"
CHANGE_TABLE = "approval_changes"
DASHBOARD_TABLE = "dashboard_table"
SERIES_TABLE = "dashboard_series"
CORRELATION_TABLE = "correlation_matrix"


def _ordered_select(columns: list[str], table: str) -> str:
    return f"SELECT {', '.join(columns)} FROM {table} ORDER BY week_start_date"


def publish_sentiment_view(spark: SparkSession, combined_table: str = sentiment.COMBINED_TABLE) -> DataFrame:
    """The reporting view over the combined table, ordered by week start."""
    return view_publish(spark, SENTIMENT_VIEW, _ordered_select(reports.VIEW_COLUMNS, qualified(spark, combined_table)))


def publish_comparison_view(spark: SparkSession, combined_table: str = sentiment.COMBINED_TABLE) -> DataFrame:
    """The method-comparison view over the combined table, ordered by week start."""
    return view_publish(spark, COMPARISON_VIEW,
                        _ordered_select(reports.COMPARISON_COLUMNS, qualified(spark, combined_table)))


def publish_change_view(combined: DataFrame) -> DataFrame:
    """Write the changes between the readings of a combined table and publish them ordered by week start."""
    spark = combined.sparkSession
    table_overwrite(reports.approval_change(combined), CHANGE_TABLE)
    return view_publish(spark, CHANGE_VIEW, _ordered_select(["*"], qualified(spark, CHANGE_TABLE)))


def sentiment_approval_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the combined table's eleven reporting columns as a view ordered by week start."""
    sentiment.sentiment_approval_combined(spark, data_dir)
    return publish_sentiment_view(spark)


def method_comparison_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the five-column view comparing index and weighted sentiment with approval."""
    sentiment.sentiment_approval_combined(spark, data_dir)
    return publish_comparison_view(spark)


def publish_views(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Publish both ordered views; return their rows unordered for further work.

    Order is for readers of the views; the jobs built on them aggregate or join, so they
    take the rows without the global sort (a range-partitioning shuffle at scale).
    """
    combined = sentiment.sentiment_approval_combined(spark, data_dir)
    publish_sentiment_view(spark)
    publish_comparison_view(spark)
    return reports.view_rows(combined), reports.comparison_rows(combined)


def dashboard_table(spark: SparkSession, data_dir: str, fan_out: bool = True) -> DataFrame:
    """Write the dashboard table from the two published views and return it."""
    view, comparison = publish_views(spark, data_dir)
    return table_overwrite(reports.dashboard_table(view, comparison, fan_out), DASHBOARD_TABLE)


def dashboard_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard's six chart series as (week start, series, value) rows."""
    view, _ = publish_views(spark, data_dir)
    return reports.dashboard_series(view)


def approval_change_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each reading's change from the previous reading in (week start, date) order.

    The changes are written as a table and the view reads that table.
    """
    return publish_change_view(sentiment.sentiment_approval_combined(spark, data_dir))


def dashboard_refresh(spark: SparkSession, combined_table: str = sentiment.COMBINED_TABLE) -> DataFrame:
    """Rebuild every dashboard view and table from a combined table that an earlier run wrote.

    No text is scored. Returns one row per output with its number of rows and the weeks it spans.
    A missing combined table raises ``LookupError`` before anything is published.
    """
    combined = table_scan(spark, combined_table)
    view = reports.view_rows(combined)
    publish_sentiment_view(spark, combined_table)
    publish_comparison_view(spark, combined_table)
    publish_change_view(combined)
    table_overwrite(reports.dashboard_table(view, reports.comparison_rows(combined), fan_out=False), DASHBOARD_TABLE)
    table_overwrite(reports.dashboard_series(view), SERIES_TABLE)
    table_overwrite(reports.correlation_matrix(view), CORRELATION_TABLE)

    def summary(name: str, kind: str) -> DataFrame:
        rows = spark.table(qualified(spark, name))
        week = F.col("week_start_date") if "week_start_date" in rows.columns else F.lit(None).cast("date")
        return rows.agg(F.count(F.lit(1)).alias("row_count"), F.min(week).alias("first_week"), F.max(week).alias("last_week")
                        ).select(F.lit(name).alias("name"), F.lit(kind).alias("kind"), "*")

    return union_all(*[summary(v, "view") for v in (SENTIMENT_VIEW, COMPARISON_VIEW, CHANGE_VIEW)],
                     *[summary(t, "table") for t in (DASHBOARD_TABLE, SERIES_TABLE, CORRELATION_TABLE)])


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise correlations of approval, sentiment index and the four shares (36 rows)."""
    view, _ = publish_views(spark, data_dir)
    return reports.correlation_matrix(view)


def era_sentiment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings, mean approval and mean lagged sentiment per era of office."""
    combined = sentiment.sentiment_approval_combined(spark, data_dir)
    return reports.era_sentiment_summary(combined, tables.terms(spark, data_dir))


def sentiment_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored posts and comments per sentiment band."""
    return reports.sentiment_category_counts(*sentiment.scored_rows(spark, data_dir))


def day_of_week_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume, mean sentiment and positive share of posts and comments per weekday."""
    return reports.day_of_week_sentiment(*sentiment.scored_rows(spark, data_dir))


def sentiment_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each week's sentiment as known when the week it predicts began, beside its final value."""
    lexicon = sentiment.load_lexicon(spark, data_dir)
    keep = ("collected_at",)
    return revisions.sentiment_revisions(
        weekly.score_posts(post_normalize(tables.raw_posts(spark, data_dir), keep=keep), lexicon),
        weekly.score_comments(comment_normalize(tables.raw_comments(spark, data_dir), keep=keep), lexicon))


def sentiment_change_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each week's change in comment sentiment comes from changed tone and how much from other authors."""
    return revisions.sentiment_change_sources(sentiment.scored_comment_rows(spark, data_dir))


def sentiment_lag_profile(spark: SparkSession, data_dir: str, max_lag: int = 8) -> DataFrame:
    """Correlation of daily approval with the weekly sentiment 0 to 8 weeks before it."""
    lexicon = sentiment.load_lexicon(spark, data_dir)
    keys = {"week_start_date": dates.week_monday(F.col("created_utc"))}
    tagged = weekly.tagged_text(sentiment.scored_post_rows(spark, data_dir, lexicon),
                                sentiment.scored_comment_rows(spark, data_dir, lexicon), keys)
    by_week = weekly.weekly_measures(weekly.weekly_sums(tagged, ["week_start_date"]), ["week_start_date"])
    return reports.sentiment_lag_profile(approval_rows(spark, data_dir), by_week, max_lag)


# Reference SQL (DuckDB over the landed tables) stating what the jobs above return.
_VIEW = ("week_start_date, approving, avg_post_sentiment, avg_comment_sentiment, sentiment_index, weighted_sentiment, "
         "pct_positive_posts, pct_negative_posts, pct_positive_comments, pct_negative_comments, approval_diff")
_DASH = ("a.week_start_date, a.approving, a.sentiment_index * 100 AS sentiment_score, "
         "a.pct_positive_posts * 100 AS positive_posts_pct, a.pct_negative_posts * 100 AS negative_posts_pct, "
         "a.pct_positive_comments * 100 AS positive_comments_pct, a.pct_negative_comments * 100 AS negative_comments_pct")

SENTIMENT_APPROVAL_VIEW_SQL = sql.with_ctes(*sql.COMBINED_PARTS, f"SELECT {_VIEW} FROM combined ORDER BY week_start_date")
METHOD_COMPARISON_VIEW_SQL = sql.with_ctes(*sql.COMBINED_PARTS, """SELECT week_start_date, approving, sentiment_index,
  weighted_sentiment, approval_diff FROM combined ORDER BY week_start_date""")
DASHBOARD_TABLE_SQL = sql.with_ctes(*sql.COMBINED_PARTS, f"""SELECT {_DASH}
FROM combined a JOIN combined b ON a.week_start_date = b.week_start_date""")
DASHBOARD_SERIES_SQL = sql.with_ctes(*sql.COMBINED_PARTS, """SELECT week_start_date, s.series, s.value FROM combined,
  LATERAL (SELECT unnest(['approval_rating', 'sentiment_index_x100', 'positive_posts_pct', 'negative_posts_pct',
                          'positive_comments_pct', 'negative_comments_pct']) AS series,
                  unnest([approving, sentiment_index * 100, pct_positive_posts * 100, pct_negative_posts * 100,
                          pct_positive_comments * 100, pct_negative_comments * 100]) AS value) s""")
APPROVAL_CHANGE_VIEW_SQL = sql.with_ctes(*sql.COMBINED_PARTS, """ordered AS (
  SELECT week_start_date, approving, sentiment_index,
         lag(approving) OVER w AS prev_approving, lag(sentiment_index) OVER w AS prev_index
  FROM combined
  WINDOW w AS (ORDER BY week_start_date NULLS FIRST, date NULLS FIRST, approving NULLS FIRST, sentiment_index NULLS FIRST))""",
    """SELECT week_start_date, approving, sentiment_index * 100 AS sentiment_score, prev_index * 100 AS prev_sentiment_score,
  prev_approving AS prev_approval_rating, approving - prev_approving AS approval_rating_change,
  (sentiment_index - prev_index) * 100 AS sentiment_change
FROM ordered WHERE prev_approving IS NOT NULL ORDER BY week_start_date""")
_VARS = ["approving", "sentiment_index", "pct_positive_posts", "pct_negative_posts", "pct_positive_comments",
         "pct_negative_comments"]
CORRELATION_MATRIX_SQL = sql.with_ctes(*sql.COMBINED_PARTS, "pairs AS (" + "\n  UNION ALL ".join(
    f"""SELECT '{x}' AS row_name, '{y}' AS col_name, regr_count({y}, {x}) AS n, regr_sxx({y}, {x}) AS sxx,
         regr_syy({y}, {x}) AS syy, regr_sxy({y}, {x}) AS sxy FROM combined"""
    for x in _VARS for y in _VARS) + ")", """SELECT row_name, col_name,
  CASE WHEN n >= 2 AND sxx > 0 AND syy > 0 THEN CASE WHEN row_name = col_name THEN 1.0 ELSE sxy / sqrt(sxx * syy) END END
    AS correlation
FROM pairs""")
ERA_SENTIMENT_SUMMARY_SQL = sql.with_ctes(*sql.COMBINED_PARTS, """SELECT t.era, count(*) AS rows,
  avg(c.approving) AS avg_approving, avg(c.sentiment_index) AS avg_sentiment_index, count(c.sentiment_index) AS matched_rows
FROM combined c LEFT JOIN terms t ON c.date >= t.took_office AND (t.left_office IS NULL OR c.date < t.left_office)
GROUP BY t.era""")
_STACKED = """stacked AS (
  SELECT 'post' AS kind, sentiment, sentiment_category, day_of_week FROM p_scored
  UNION ALL SELECT 'comment', sentiment, sentiment_category, day_of_week FROM c_scored)"""
SENTIMENT_CATEGORY_COUNTS_SQL = sql.with_ctes(*sql.SCORED_POSTS_PARTS, *sql.SCORED_COMMENTS_PARTS, _STACKED,
                                              "SELECT kind, sentiment_category, count(*) AS rows FROM stacked GROUP BY ALL")
DAY_OF_WEEK_SENTIMENT_SQL = sql.with_ctes(*sql.SCORED_POSTS_PARTS, *sql.SCORED_COMMENTS_PARTS, _STACKED, """SELECT kind,
  day_of_week, count(*) AS rows, avg(CAST(sentiment AS DOUBLE)) AS avg_sentiment,
  avg(CASE WHEN sentiment_category = 'positive' THEN 1.0 ELSE 0.0 END) AS pct_positive
FROM stacked GROUP BY ALL""")

_PEARSON = """CASE WHEN regr_count({y}, {x}) >= 2 AND regr_sxx({y}, {x}) > 0 AND regr_syy({y}, {x}) > 0
  THEN regr_sxy({y}, {x}) / sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x})) END"""
_OWN_MONDAY = "CAST(date_trunc('week', created_utc) AS DATE) AS week_start_date"
SENTIMENT_LAG_PROFILE_SQL = sql.with_ctes(
    *sql.APPROVAL_PARTS, *sql.SCORED_POSTS_PARTS, *sql.SCORED_COMMENTS_PARTS,
    sql.side_weekly("wk_p", "p_scored", "post", "posts", _OWN_MONDAY),
    sql.side_weekly("wk_c", "c_scored", "comment", "comments", _OWN_MONDAY),
    sql.combine_sides("by_week", ["week_start_date"]),
    """lagged AS (SELECT l.lag, w.week_start_date + 7 * l.lag AS reading_week, w.sentiment_index, w.weighted_sentiment
  FROM by_week w, (SELECT CAST(unnest(range(0, 9)) AS INTEGER) AS lag) l)""",
    f"""SELECT CAST(l.lag AS INTEGER) AS lag, regr_count(l.sentiment_index, a.approving) AS readings,
  {_PEARSON.format(x="a.approving", y="l.sentiment_index")} AS corr_sentiment_index,
  {_PEARSON.format(x="a.approving", y="l.weighted_sentiment")} AS corr_weighted_sentiment
FROM approval a JOIN lagged l ON l.reading_week = CAST(date_trunc('week', a.date) AS DATE)
GROUP BY l.lag""")

_NEXT_MONDAY = "CAST(date_trunc('week', created_utc) AS DATE) + 7"
_KNOWN = f"epoch(collected_at) < epoch(CAST({_NEXT_MONDAY} AS TIMESTAMP)) AS known"
SENTIMENT_REVISIONS_SQL = sql.with_ctes(
    sql.POSTS.replace("SELECT subreddit,", "SELECT collected_at, subreddit,"), *sql.scored("p", "posts_n", "title"),
    sql.COMMENTS.replace("SELECT post_id,", "SELECT collected_at, post_id,"), *sql.scored("c", "comments_n", "body"), f"""sides AS (
  SELECT {_NEXT_MONDAY} AS week, 'post' AS kind, CAST(sentiment AS DOUBLE) AS s, {_KNOWN} FROM p_scored
  UNION ALL SELECT {_NEXT_MONDAY}, 'comment', CAST(sentiment AS DOUBLE), {_KNOWN} FROM c_scored)""",
    """SELECT week, count_if(known) AS known_rows, count(*) AS all_rows,
  CASE WHEN count_if(known) > 0 THEN (coalesce(avg(s) FILTER (known AND kind = 'post'), 0)
    + coalesce(avg(s) FILTER (known AND kind = 'comment'), 0)) / 2 END AS known_index,
  (coalesce(avg(s) FILTER (kind = 'post'), 0) + coalesce(avg(s) FILTER (kind = 'comment'), 0)) / 2 AS final_index
FROM sides GROUP BY week""")
SENTIMENT_CHANGE_SOURCES_SQL = sql.with_ctes(*sql.SCORED_COMMENTS_PARTS, """tones AS (
  SELECT CAST(date_trunc('week', created_utc) AS DATE) AS week, author, avg(CAST(sentiment AS DOUBLE)) AS tone
  FROM c_scored WHERE author <> 'None' GROUP BY ALL)""",
    "means AS (SELECT week, count(*) AS authors, avg(tone) AS tone FROM tones GROUP BY week)", """back AS (
  SELECT a.week, count(*) AS authors, avg(a.tone - b.tone) AS change
  FROM tones a JOIN tones b ON b.week = a.week - 7 AND b.author = a.author GROUP BY a.week)""",
    """SELECT m.week, m.authors, p.authors AS previous_authors, coalesce(b.authors, 0) AS returning_authors,
  round(m.tone - p.tone, 10) AS sentiment_change, round(b.change, 10) AS tone_change,
  round(m.tone - p.tone - b.change, 10) AS turnover_change
FROM means m JOIN means p ON p.week = m.week - 7 LEFT JOIN back b ON b.week = m.week""")
