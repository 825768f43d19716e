"""Topics of posts whose groups are known. All words are made up for the tests."""

import collections
import random

from pyspark.sql import functions as F

from moodgauge.config import qualified
from moodgauge.operators.topics import assign_topics
from moodgauge.plans import words
from tests.conftest import data_dir


def grouped_posts(sizes):
    draw = random.Random(4)
    rows = []
    for group, size in enumerate(sizes):
        own = [f"{chr(97 + group)}{''.join(draw.choices('klmnoprstu', k=6))}" for _ in range(draw.randint(20, 50))]
        rows += [(group, " ".join(draw.choices(own, k=draw.randint(10, 25))).title()) for _ in range(size)]
    return rows


def share_in_own_topic(rows):
    topics = collections.defaultdict(collections.Counter)
    for r in rows:
        topics[r.topic][r.group] += 1
    return sum(c.most_common(1)[0][1] for c in topics.values()) / len(rows)


def test_posts_of_a_group_share_a_topic(spark):
    for sizes in ([200] * 10, [200, 200, 300, 2500], [250]):
        posts = spark.createDataFrame(grouped_posts(sizes), "group int, text string")
        placed, leading = assign_topics(posts, "text", len(sizes))
        rows = placed.collect()
        assert len(rows) == sum(sizes) and {r.topic for r in rows} <= set(range(len(sizes)))
        assert share_in_own_topic(rows) > 0.9
        assert leading.filter("rank = 1").count() == len({r.topic for r in rows})


def test_texts_without_letters_have_no_topic(spark):
    rows = [(1, None), (2, ""), (3, "12 !?"), (4, "alone"), (5, "two words"), (6, "two words"), (7, "two others")]
    posts = spark.createDataFrame(rows, "id int, text string")
    got = {r.id: r.topic for r in assign_topics(posts, "text", 3)[0].collect()}
    assert {i for i, t in got.items() if t is None} == {1, 2, 3} and len(got) == 7
    for few, expected in ((posts.filter("id in (1, 4)"), {1: None, 4: 0}), (posts.limit(0), {})):
        assert {r.id: r.topic for r in assign_topics(few, "text")[0].collect()} == expected


def test_every_current_post_has_a_row(spark):
    got = words.discussion_topics(spark, data_dir("odd"))
    ids = spark.read.parquet(data_dir("odd") + "/raw_posts.parquet").select("post_id").distinct()
    assert got.count() == ids.count() and got.select("post_id").distinct().count() == ids.count()
    assert got.dtypes == [("post_id", "string"), ("topic", "int"), ("sentiment", "float")]
    assert spark.table(qualified(spark, words.TOPIC_WORDS_TABLE)).filter(F.col("word").isNull()).count() == 0
