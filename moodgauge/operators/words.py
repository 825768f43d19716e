"""Which words texts use: rising words per week, and candidates for the lexicon."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodgauge.functions.dates import week_monday
from moodgauge.functions.sentiment import tokens
from moodgauge.sources.scratch import stored

# Stands for "any text" among the words of a text, so that texts are counted along with their words.
ANY_TEXT = ""


def distinct_words(text: Column) -> Column:
    """The different tokens of a text that hold a letter, lower-cased."""
    return F.filter(F.array_distinct(tokens(text)), lambda t: t.rlike(r"\p{L}"))


def weekly_trending_words(comments: DataFrame, k: int = 10) -> DataFrame:
    """Per week, the ``k`` words whose share of comments rose most over the week before.

    The rise is measured by the two-proportion z statistic. Every (week, word) count is also sent
    to the following week as its earlier count, so one aggregation sets both beside each other.
    Weeks whose preceding week has no comments are left out.
    """
    words = comments.select(week_monday(F.col("created_utc")).alias("week"),
                            F.explode(F.array_append(distinct_words(F.col("body")), ANY_TEXT)).alias("word"))
    counts = words.groupBy("week", "word").agg(F.count(F.lit(1)).alias("n"))
    both = counts.select("word", F.inline(F.array(
        F.struct("week", F.col("n").alias("now"), F.lit(0).cast("long").alias("before")),
        F.struct(F.date_add("week", 7).alias("week"), F.lit(0).cast("long").alias("now"), F.col("n").alias("before")))))
    # Written once, as the totals of each week are among its rows.
    pairs = stored(both.groupBy("week", "word").agg(F.sum("now").alias("a"), F.sum("before").alias("b"))
                   .filter("a > 0"), "word-weeks")
    totals = pairs.filter((F.col("word") == ANY_TEXT) & (F.col("b") > 0)).select(
        "week", F.col("a").alias("n"), F.col("b").alias("m"))
    a, b, n, m = (F.col(c) for c in "abnm")
    p = (a + b) / (n + m)
    spread = F.sqrt(p * (1 - p) * (1 / n + 1 / m))
    trend = F.round(F.when(spread > 0, (a / n - b / m) / spread).otherwise(F.lit(0.0)), 6) + F.lit(0.0)
    rise = pairs.filter(F.col("word") != ANY_TEXT).join(totals, "week").withColumn("trend", trend)
    top = Window.partitionBy("week").orderBy(F.desc("trend"), "word")
    return rise.withColumn("rank", F.row_number().over(top)).filter(F.col("rank") <= k).select(
        "week", "rank", "word", a.alias("comments"), b.alias("previous_comments"), "trend")


def lexicon_candidates(texts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """How far each word outside the lexicon leans towards positive (above 0) or negative texts.

    ``texts`` has a ``text`` and its ``sentiment_category``; neutral texts are ignored. The lean is
    the difference of the log shares of positive and of negative texts that hold the word.
    """
    positive, negative = F.col("sentiment_category") == "positive", F.col("sentiment_category") == "negative"
    words = texts.filter(positive | negative).select(
        "sentiment_category", F.explode(F.array_append(distinct_words(F.col("text")), ANY_TEXT)).alias("word"))
    # Written once, as the numbers of all texts are among its rows.
    counts = stored(words.groupBy("word").agg(
        F.count_if(positive).alias("positive_texts"), F.count_if(negative).alias("negative_texts")), "word-bands")
    totals = counts.filter(F.col("word") == ANY_TEXT).select(
        F.col("positive_texts").alias("all_positive"), F.col("negative_texts").alias("all_negative"))
    known = lexicon.select(F.lower("word").alias("word"))
    share = lambda part, whole: F.ln((F.col(part) + 0.5) / (F.col(whole) + 0.5))
    lean = F.round(share("positive_texts", "all_positive") - share("negative_texts", "all_negative"), 6) + F.lit(0.0)
    # ``totals`` is a single row.
    return (counts.filter(F.col("word") != ANY_TEXT).join(known, "word", "left_anti").crossJoin(F.broadcast(totals))
            .select("word", "positive_texts", "negative_texts", lean.alias("orientation")))
