"""Reporting tables over the combined table: views, dashboard, chart series, changes, correlations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodgauge.functions.metrics import percent_scale

VIEW_COLUMNS = [
    "week_start_date", "approving", "avg_post_sentiment", "avg_comment_sentiment", "sentiment_index",
    "weighted_sentiment", "pct_positive_posts", "pct_negative_posts", "pct_positive_comments",
    "pct_negative_comments", "approval_diff",
]
COMPARISON_COLUMNS = ["week_start_date", "approving", "sentiment_index", "weighted_sentiment", "approval_diff"]
CORRELATION_VARIABLES = [
    "approving", "sentiment_index", "pct_positive_posts", "pct_negative_posts",
    "pct_positive_comments", "pct_negative_comments",
]
# Chart series: name and the expression behind it.
SERIES = [
    ("approval_rating", "approving", 1),
    ("sentiment_index_x100", "sentiment_index", 100),
    ("positive_posts_pct", "pct_positive_posts", 100),
    ("negative_posts_pct", "pct_negative_posts", 100),
    ("positive_comments_pct", "pct_positive_comments", 100),
    ("negative_comments_pct", "pct_negative_comments", 100),
]

# A week of n readings gives n * n rows of the dashboard; so many are written by one task.
DASHBOARD_ROWS_PER_TASK = 2_000_000


def view_rows(combined: DataFrame) -> DataFrame:
    """The eleven reporting columns of the combined table, in no particular order."""
    return combined.select(*VIEW_COLUMNS)


def comparison_rows(combined: DataFrame) -> DataFrame:
    """The five method-comparison columns of the combined table, in no particular order."""
    return combined.select(*COMPARISON_COLUMNS)


def sentiment_approval_view(combined: DataFrame) -> DataFrame:
    """The reporting columns ordered by week start, as published for readers."""
    return view_rows(combined).orderBy("week_start_date")


def method_comparison_view(combined: DataFrame) -> DataFrame:
    """The method-comparison columns ordered by week start, as published for readers."""
    return comparison_rows(combined).orderBy("week_start_date")


def _dashboard_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "week_start_date", "approving",
        percent_scale(F.col("sentiment_index")).alias("sentiment_score"),
        percent_scale(F.col("pct_positive_posts")).alias("positive_posts_pct"),
        percent_scale(F.col("pct_negative_posts")).alias("negative_posts_pct"),
        percent_scale(F.col("pct_positive_comments")).alias("positive_comments_pct"),
        percent_scale(F.col("pct_negative_comments")).alias("negative_comments_pct"),
    )


def dashboard_table(view: DataFrame, comparison: DataFrame, fan_out: bool = True) -> DataFrame:
    """Approval and percent-scaled measures; with ``fan_out`` one row per pair of rows sharing a week start.

    Every output column comes from ``view``, so pairing a view row with each comparison row
    of its week only repeats it. The repeat count is taken from a per-week count (one row
    per week start) and each row is replicated that many times: the same rows as the
    equi-join, without ever forming pairs inside a week. Few readings can make very many rows,
    so rows are dealt to tasks by the size of the result before they are repeated.
    """
    rows = _dashboard_columns(view)
    if not fan_out:
        return rows
    per_week = comparison.filter(F.col("week_start_date").isNotNull()).groupBy("week_start_date").agg(
        F.count(F.lit(1)).alias("__partners"))
    repeated = rows.join(per_week, "week_start_date", "inner")
    total = repeated.agg(F.sum("__partners")).first()[0] or 0
    if total > DASHBOARD_ROWS_PER_TASK:
        repeated = repeated.repartition(1 + total // DASHBOARD_ROWS_PER_TASK)
    return repeated.withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__partners").cast("int")))) \
        .drop("__partners", "__copy")


def dashboard_series(view: DataFrame) -> DataFrame:
    """Six (week_start_date, series, value) rows per view row; NULL values stay as rows."""
    wide = view.select("week_start_date", *[
        (F.col(col) * F.lit(scale)).cast("double").alias(name) for name, col, scale in SERIES])
    return wide.unpivot(["week_start_date"], [name for name, _, _ in SERIES], "series", "value")


def approval_change(combined: DataFrame) -> DataFrame:
    """Each reading's change in approval and sentiment from the reading before it in week order.

    Order: week start, date, approving, sentiment index (NULLs first); readings tied in that
    order agree in every column used, so ties do not matter. Instead of one window over the
    whole table (a single task), readings are collapsed to distinct order keys with counts,
    the previous key is found within each week, and the first key of a week takes the last
    key of the previous week from a per-week summary. Repeats of a key follow an identical
    reading, so they are their own previous reading.
    """
    order = ["date", "approving", "sentiment_index"]
    keys = combined.groupBy("week_start_date", *order).agg(F.count(F.lit(1)).alias("copies"))
    in_week = Window.partitionBy("week_start_date").orderBy(*[F.col(c).asc_nulls_first() for c in order])
    keys = keys.withColumns({
        "__pos": F.row_number().over(in_week),
        "__prev_approving": F.lag("approving").over(in_week),
        "__prev_index": F.lag("sentiment_index").over(in_week),
    })
    last = keys.groupBy("week_start_date").agg(
        F.max(F.struct(*order)).alias("__last"))
    weeks = Window.orderBy(F.col("week_start_date").asc_nulls_first())
    # One row per week start: bounded by the calendar, so a single ordered window is cheap.
    last = last.select(
        "week_start_date",
        F.lag("__last.approving").over(weeks).alias("__week_prev_approving"),
        F.lag("__last.sentiment_index").over(weeks).alias("__week_prev_index"),
    )
    joined = keys.join(last, "week_start_date", "left")
    first_in_week = F.col("__pos") == 1
    prev_approving = F.when(first_in_week, F.col("__week_prev_approving")).otherwise(F.col("__prev_approving"))
    prev_index = F.when(first_in_week, F.col("__week_prev_index")).otherwise(F.col("__prev_index"))
    firsts = joined.select("week_start_date", "approving", "sentiment_index",
                           prev_approving.alias("prev_approving"), prev_index.alias("prev_index"))
    repeats = joined.filter(F.col("copies") > 1).select(
        "week_start_date", "approving", "sentiment_index",
        F.col("approving").alias("prev_approving"), F.col("sentiment_index").alias("prev_index"),
        F.explode(F.sequence(F.lit(2), F.col("copies").cast("int"))).alias("__copy"),
    ).drop("__copy")
    rows = firsts.unionByName(repeats)
    return rows.filter(F.col("prev_approving").isNotNull()).select(
        "week_start_date", "approving",
        percent_scale(F.col("sentiment_index")).alias("sentiment_score"),
        percent_scale(F.col("prev_index")).alias("prev_sentiment_score"),
        F.col("prev_approving").alias("prev_approval_rating"),
        (F.col("approving") - F.col("prev_approving")).alias("approval_rating_change"),
        percent_scale(F.col("sentiment_index") - F.col("prev_index")).alias("sentiment_change"),
    )


def correlation_matrix(df: DataFrame, variables: list[str] | None = None) -> DataFrame:
    """Pairwise Pearson correlations, each over the rows where both values are present.

    One aggregation over the table computes the centred sums of every unordered pair, so an
    empty table has its rows too. NULL when fewer than two rows or a variable is constant over
    them; the diagonal is exactly 1 when defined; the mirror pairs are added at the end.
    """
    variables = variables or CORRELATION_VARIABLES
    pairs = [(x, y) for i, x in enumerate(variables) for y in variables[i:]]
    sums = df.select(*[F.col(v).cast("double").alias(v) for v in variables]).agg(*[
        F.struct(F.lit(x).alias("a"), F.lit(y).alias("b"), F.regr_count(y, x).alias("n"), F.regr_sxx(y, x).alias("sxx"),
                 F.regr_syy(y, x).alias("syy"), F.regr_sxy(y, x).alias("sxy")).alias(f"pair_{i}")
        for i, (x, y) in enumerate(pairs)])
    stats = sums.select(F.inline(F.array(*sums.columns)))
    defined = (F.col("n") >= 2) & (F.col("sxx") > 0) & (F.col("syy") > 0)
    value = F.when(F.col("a") == F.col("b"), F.lit(1.0)).otherwise(F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy")))
    upper = stats.select(F.col("a").alias("row_name"), F.col("b").alias("col_name"),
                         F.when(defined, value).cast("double").alias("correlation"))
    lower = upper.filter(F.col("row_name") != F.col("col_name")).select(
        F.col("col_name").alias("row_name"), F.col("row_name").alias("col_name"), "correlation")
    return upper.unionByName(lower)


def era_of(df: DataFrame, terms: DataFrame, date_col: str, column: str = "era") -> DataFrame:
    """Add the era (or another ``column``) of the term in office on ``date_col``.

    A range condition, so the planner joins by broadcasting the terms table, which it does
    when the table's measured size is under the broadcast threshold (one row per term).
    """
    t = terms.select(F.col("took_office").alias("__from"), F.col("left_office").alias("__to"), column)
    cond = (F.col(date_col) >= F.col("__from")) & (
        F.col("__to").isNull() | (F.col(date_col) < F.col("__to")))
    return df.join(t, cond, "left").drop("__from", "__to")


def era_sentiment_summary(combined: DataFrame, terms: DataFrame) -> DataFrame:
    """Per era: readings, mean approval, mean lagged sentiment index, readings with sentiment."""
    return era_of(combined, terms, "date").groupBy("era").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("approving").alias("avg_approving"),
        F.avg("sentiment_index").alias("avg_sentiment_index"),
        F.count("sentiment_index").alias("matched_rows"),
    )


def stacked_scored(scored_posts: DataFrame, scored_comments: DataFrame) -> DataFrame:
    """Scored posts and comments as one narrow table tagged with their kind."""
    cols = ["sentiment", "sentiment_category", "day_of_week"]
    return (scored_posts.select(F.lit("post").alias("kind"), *cols)
            .unionByName(scored_comments.select(F.lit("comment").alias("kind"), *cols)))


def sentiment_category_counts(scored_posts: DataFrame, scored_comments: DataFrame) -> DataFrame:
    """Rows per kind and sentiment band."""
    return stacked_scored(scored_posts, scored_comments).groupBy("kind", "sentiment_category").agg(
        F.count(F.lit(1)).alias("rows"))


def day_of_week_sentiment(scored_posts: DataFrame, scored_comments: DataFrame) -> DataFrame:
    """Rows, mean sentiment and positive share per kind and weekday."""
    positive = F.when(F.col("sentiment_category") == "positive", F.lit(1.0)).otherwise(F.lit(0.0))
    return stacked_scored(scored_posts, scored_comments).groupBy("kind", "day_of_week").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.col("sentiment").cast("double")).alias("avg_sentiment"),
        F.avg(positive).alias("pct_positive"),
    )


def _pearson(x: str, y: str):
    """Pearson correlation over rows where both are present; NULL below two rows or with no spread."""
    sxx, syy, sxy = F.regr_sxx(F.col(y), F.col(x)), F.regr_syy(F.col(y), F.col(x)), F.regr_sxy(F.col(y), F.col(x))
    return F.when((F.regr_count(F.col(y), F.col(x)) >= 2) & (sxx > 0) & (syy > 0), sxy / F.sqrt(sxx * syy))


def sentiment_lag_profile(approval: DataFrame, weekly_by_monday: DataFrame, max_lag: int = 8) -> DataFrame:
    """How strongly each approval reading follows the sentiment of 0 to ``max_lag`` weeks before.

    ``weekly_by_monday`` has one row per Monday-started week of text (its own week); each week
    is repeated once per lag with the Monday it is compared at, and joined to the poll-days
    of that week, so every lag is one group of a single aggregation.
    """
    lagged = weekly_by_monday.select(
        F.explode(F.sequence(F.lit(0), F.lit(max_lag))).alias("lag"),
        "week_start_date", "sentiment_index", "weighted_sentiment",
    ).withColumn("reading_week", F.date_add(F.col("week_start_date"), F.col("lag") * 7))
    readings = approval.select(F.trunc(F.col("date"), "week").alias("reading_week"), "approving")
    joined = readings.join(lagged, "reading_week", "inner")
    return joined.groupBy("lag").agg(
        F.regr_count(F.col("sentiment_index"), F.col("approving")).alias("readings"),
        _pearson("approving", "sentiment_index").alias("corr_sentiment_index"),
        _pearson("approving", "weighted_sentiment").alias("corr_weighted_sentiment"),
    )


def community_approval_correlation(community_weekly: DataFrame, approval: DataFrame) -> DataFrame:
    """Per community: how its engagement-weighted sentiment tracks the next week's mean approval.

    ``community_weekly`` is keyed by the Monday of the week the text predicts; approval is
    averaged per Monday-started week over its poll-days (one row per calendar week).
    """
    weekly_approval = approval.groupBy(F.trunc(F.col("date"), "week").alias("week")).agg(
        F.avg("approving").alias("approving"))
    joined = community_weekly.join(weekly_approval, "week", "inner")
    return joined.groupBy("subreddit").agg(
        F.regr_count(F.col("sentiment"), F.col("approving")).alias("weeks"),
        _pearson("approving", "sentiment").alias("correlation"),
    )
