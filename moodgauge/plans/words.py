"""Jobs on the words of posts and comments, and on how well the lexicon scores them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodgauge.config import new_scratch_dir
from moodgauge.functions.sentiment import add_score
from moodgauge.operators import labels, topics, words
from moodgauge.operators.snapshots import latest_snapshot
from moodgauge.plans import sentiment
from moodgauge.plans import sql_parts as sql
from moodgauge.sources import tables
from moodgauge.sources.catalog import table_overwrite

TOPIC_WORDS_TABLE = "topic_words"


def weekly_trending_words(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` words per week whose use in comments rose most over the week before."""
    return words.weekly_trending_words(sentiment.comment_rows(spark, data_dir), k)


def lexicon_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words missing from the lexicon, with how far they lean towards positive or negative texts."""
    posts, comments = sentiment.scored_rows(spark, data_dir)
    texts = posts.select(F.col("title").alias("text"), "sentiment_category").unionByName(
        comments.select(F.col("body").alias("text"), "sentiment_category"))
    return words.lexicon_candidates(texts, tables.lexicon(spark, data_dir))


def lexicon_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall and F1 of the lexicon scorer against hand labels, per kind of text and band."""
    return labels.lexicon_accuracy(tables.lexicon_labels(spark, data_dir), sentiment.load_lexicon(spark, data_dir))


def sentiment_classifier_holdout(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Learn sentiment from hand labels, save the classifier and compare it with the lexicon on held-out texts."""
    return labels.classifier_comparison(tables.lexicon_labels(spark, data_dir), sentiment.load_lexicon(spark, data_dir),
                                        model_dir or new_scratch_dir(spark, "sentiment-classifier"))


def discussion_topics(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The topic and the title's sentiment of every current post; writes each topic's leading words as a table."""
    posts = add_score(latest_snapshot(tables.raw_posts(spark, data_dir), "post_id"), "title", sentiment.load_lexicon(spark, data_dir))
    body = F.when(F.col("is_self"), F.col("selftext"))
    texts = posts.select("post_id", F.col("polarity").cast("float").alias("sentiment"), F.concat_ws(" ", "title", body).alias("text"))
    placed, leading = topics.assign_topics(texts, "text", k)
    table_overwrite(leading, TOPIC_WORDS_TABLE)
    return placed.select("post_id", "topic", "sentiment")


# Reference SQL (DuckDB over the landed tables) stating what the jobs above return. The classifier
# and the topics are learned and have none.
def _words(text: str) -> str:
    tokens = f"""regexp_extract_all(replace(lower(coalesce({text}, '')), '’', ''''), '[\\p{{L}}'']+')"""
    return f"list_filter(list_distinct({tokens}), lambda t: regexp_matches(t, '\\p{{L}}'))"


WEEKLY_TRENDING_WORDS_SQL = sql.with_ctes(sql.COMMENTS, f"""texts AS (
  SELECT CAST(date_trunc('week', created_utc) AS DATE) AS week, {_words('body')} AS words FROM comments_n)""",
    "totals AS (SELECT week, count(*) AS n FROM texts GROUP BY week)",
    "used AS (SELECT week, word, count(*) AS a FROM (SELECT week, unnest(words) AS word FROM texts) GROUP BY ALL)",
    """shares AS (
  SELECT t.week, u.word, u.a, coalesce(v.a, 0) AS b, t.n, s.n AS m, (u.a + coalesce(v.a, 0)) / (t.n + s.n) AS p
  FROM totals t JOIN totals s ON s.week = t.week - 7 JOIN used u ON u.week = t.week
  LEFT JOIN used v ON v.week = s.week AND v.word = u.word)""",
    """trends AS (
  SELECT *, round(CASE WHEN p * (1 - p) > 0 THEN (a / n - b / m) / sqrt(p * (1 - p) * (1 / n + 1 / m)) ELSE 0 END, 6) AS trend
  FROM shares)""", """SELECT week, CAST(row_number() OVER w AS INTEGER) AS rank, word, a AS comments, b AS previous_comments, trend
FROM trends WINDOW w AS (PARTITION BY week ORDER BY trend DESC, word) QUALIFY row_number() OVER w <= 10""")
LEXICON_CANDIDATES_SQL = sql.with_ctes(*sql.SCORED_POSTS_PARTS, *sql.SCORED_COMMENTS_PARTS, """texts AS (
  SELECT title AS text, sentiment_category AS band FROM p_scored WHERE sentiment_category <> 'neutral'
  UNION ALL SELECT body, sentiment_category FROM c_scored WHERE sentiment_category <> 'neutral')""",
    "totals AS (SELECT count_if(band = 'positive') AS p, count_if(band = 'negative') AS n FROM texts)",
    f"""used AS (
  SELECT word, count_if(band = 'positive') AS positive_texts, count_if(band = 'negative') AS negative_texts
  FROM (SELECT band, unnest({_words('text')}) AS word FROM texts) GROUP BY word)""",
    """SELECT word, positive_texts, negative_texts,
  round(ln((positive_texts + 0.5) / (p + 0.5)) - ln((negative_texts + 0.5) / (n + 0.5)), 6) AS orientation
FROM used, totals WHERE word NOT IN (SELECT lower(word) FROM lexicon WHERE word IS NOT NULL)""")
LEXICON_ACCURACY_SQL = sql.with_ctes("""labelled AS (
  SELECT *, TIMESTAMP '2020-01-01' AS created_utc FROM lexicon_labels WHERE band IN ('positive', 'neutral', 'negative'))""",
    *sql.scored("l", "labelled", "text"), """counts AS (
  SELECT kind, b.band, count_if(l.band = b.band) AS labelled, count_if(sentiment_category = b.band) AS predicted,
         count_if(l.band = b.band AND sentiment_category = b.band) AS correct
  FROM l_scored l, (SELECT unnest(['positive', 'neutral', 'negative']) AS band) b GROUP BY ALL)""",
    """SELECT kind, band, labelled, predicted, correct, correct / nullif(predicted, 0) AS precision,
  correct / nullif(labelled, 0) AS recall, 2 * correct / nullif(labelled + predicted, 0) AS f1 FROM counts""")
