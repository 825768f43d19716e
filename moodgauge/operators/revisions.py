"""How weekly sentiment moves: by records collected late, by changed tone, by changed authors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodgauge.functions.dates import next_week_monday, week_monday
from moodgauge.functions.metrics import sentiment_index
from moodgauge.operators.normalize import MISSING_AUTHOR

SECONDS_PER_DAY = 86_400


def sentiment_revisions(scored_posts: DataFrame, scored_comments: DataFrame) -> DataFrame:
    """Per week, the sentiment index of what was collected before the week it predicts began, and of everything.

    Both inputs carry ``collected_at``. One aggregation gives both indexes, and where nothing came
    late they are equal. A side without rows counts as 0.
    """
    def side(df: DataFrame, kind: str) -> DataFrame:
        return df.select(next_week_monday(F.col("created_utc")).alias("week"), F.lit(kind).alias("kind"),
                         F.col("sentiment").cast("double").alias("sentiment"), "collected_at")

    rows = side(scored_posts, "post").unionByName(side(scored_comments, "comment"))
    known = F.unix_timestamp("collected_at") < F.unix_date("week") * SECONDS_PER_DAY

    def index(which: F.Column) -> F.Column:
        means = [F.coalesce(F.avg(F.when(which & (F.col("kind") == kind), F.col("sentiment"))), F.lit(0.0))
                 for kind in ("post", "comment")]
        return F.when(F.count_if(which) > 0, sentiment_index(*means))

    return rows.groupBy("week").agg(
        F.count_if(known).alias("known_rows"), F.count(F.lit(1)).alias("all_rows"),
        index(known).alias("known_index"), index(F.lit(True)).alias("final_index"))


def sentiment_change_sources(scored_comments: DataFrame) -> DataFrame:
    """Split each week's change in comment sentiment into a changed tone of returning authors and a change of authors.

    An author's tone is the mean of their rows in a week, so each counts once. Every tone is also
    sent to the following week as the earlier one, which sets an author's two weeks side by side
    without joining the table to itself.
    """
    tones = (scored_comments.filter(F.col("author") != MISSING_AUTHOR)
             .groupBy(week_monday(F.col("created_utc")).alias("week"), "author")
             .agg(F.avg(F.col("sentiment").cast("double")).alias("tone")))
    nothing = F.lit(None).cast("double")
    sides = tones.select("author", F.inline(F.array(
        F.struct("week", F.col("tone").alias("now"), nothing.alias("before")),
        F.struct(F.date_add("week", 7).alias("week"), nothing.alias("now"), F.col("tone").alias("before")))))
    authors = sides.groupBy("week", "author").agg(F.max("now").alias("now"), F.max("before").alias("before"))
    weeks = authors.groupBy("week").agg(
        F.count("now").alias("authors"), F.count("before").alias("previous_authors"),
        F.count(F.col("now") + F.col("before")).alias("returning_authors"),
        (F.avg("now") - F.avg("before")).alias("change"), F.avg(F.col("now") - F.col("before")).alias("tone_change"))
    rounded = lambda value: F.round(value, 10) + F.lit(0.0)
    return weeks.filter((F.col("authors") > 0) & (F.col("previous_authors") > 0)).select(
        "week", "authors", "previous_authors", "returning_authors", rounded(F.col("change")).alias("sentiment_change"),
        rounded(F.col("tone_change")).alias("tone_change"),
        rounded(F.col("change") - F.col("tone_change")).alias("turnover_change"))
