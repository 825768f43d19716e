"""CSV exports: one folder per kind and query, named by run time, reading back to their rows."""

import datetime as dt
import os
from collections import Counter

from pyspark.sql import functions as F

from moodgauge import schemas
from moodgauge.operators.normalize import comment_normalize, post_normalize
from moodgauge.plans import collection, sentiment, text_io
from moodgauge.sources import csv_io, tables
from tests.conftest import data_dir

D = data_dir("odd")


def test_collection_export_writes_one_folder_per_query(spark, scratch_dir):
    run_ts = dt.datetime(2027, 1, 5, 6, 7, 8)
    out = {(r.kind, r.query): r for r in collection.collection_export(spark, D, run_ts, scratch_dir).collect()}
    posts = tables.raw_posts(spark, D)
    want_posts = {r.search_query: r["count"] for r in posts.groupBy("search_query").count().collect()}
    assert {q: r.row_count for (k, q), r in out.items() if k == "posts"} == want_posts
    for (kind, query), r in out.items():
        assert r.path == os.path.join(scratch_dir, kind, f"{query.replace(' ', '_')}_{kind}_20270105_060708")
        assert os.path.isdir(r.path)
    name, row = next((q, r) for (k, q), r in out.items() if k == "comments")
    back = csv_io.csv_folder_scan(spark, row.path, schemas.COMMENTS)
    comments = comment_normalize(tables.raw_comments(spark, D).filter(
        csv_io.query_of_source_file(F.col("source_file")) == name))
    want = Counter(tuple(None if (c == "body" and v == "") else v for c, v in zip(comments.columns, r))
                   for r in comments.collect())
    assert Counter(tuple(r) for r in back.collect()) == want


def test_post_collection_exports_its_selection(spark, scratch_dir):
    run_ts = dt.datetime(2027, 1, 5, 6, 7, 8)
    picked = collection.post_collection(spark, D, run_ts=run_ts, root=scratch_dir)
    folder = os.path.join(scratch_dir, "posts", f"{collection.DEFAULT_QUERY}_posts_20270105_060708")
    back = csv_io.csv_folder_scan(spark, folder, schemas.POSTS)
    assert back.count() == picked.count() > 0


def test_custom_scorer_job_agrees_with_the_lexicon_job(spark):
    by_udf = {(r.comment_id, r.body): (r.sentiment, r.sentiment_category)
              for r in text_io.custom_scorer_sentiment(spark, D).collect()}
    by_jvm = {(r.comment_id, r.body): (r.sentiment, r.sentiment_category)
              for r in sentiment.scored_comment_rows(spark, D).collect()}
    assert by_udf == by_jvm


def test_scoring_posts_never_reads_selftext(spark):
    posts = post_normalize(tables.raw_posts(spark, D)).withColumn("title", F.lit(None).cast("string"))
    lex = sentiment.load_lexicon(spark, D)
    from moodgauge.operators import weekly
    assert weekly.score_posts(posts, lex).filter(F.col("sentiment") != 0).count() == 0
