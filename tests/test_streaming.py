"""Incremental jobs over files that land in waves give the batch jobs' results, restarts included."""

import os
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from moodgauge.functions.sentiment import Lexicon, load_scorer
from moodgauge.operators import polls, snapshots
from moodgauge.plans import sentiment
from moodgauge.plans.snapshots import current_table
from moodgauge.sources import tables
from moodgauge.streaming import ingest, jobs
from moodgauge.streaming.common import write_batch_once, read_batches
from tests.compare import normalised
from tests.conftest import data_dir

D = data_dir("odd")


def land(df, folder, parts=2):
    bucket = F.pmod(F.xxhash64(*df.columns), F.lit(parts))
    for i in range(parts):
        df.filter(bucket == i).coalesce(1).write.mode("append").parquet(folder)


def waves(df, col):
    ordered = F.percent_rank().over(Window.orderBy(col))
    ranked = df.withColumn("__r", ordered)
    return ranked.filter("__r <= 0.5").drop("__r"), ranked.filter("__r > 0.5").drop("__r")


def test_streamed_approval_equals_batch_and_survives_restarts(spark, scratch_dir):
    raw = tables.polls(spark, D)
    landing, out, ck = (os.path.join(scratch_dir, x) for x in ("landing", "approval", "ck"))
    for wave in waves(raw, F.xxhash64(*raw.columns)):
        land(wave, landing)
        jobs.approval_stream(spark, landing, tables.terms(spark, D), out, ck)
    jobs.approval_stream(spark, landing, tables.terms(spark, D), out, ck)
    want = normalised(polls.approval_daily(raw, tables.terms(spark, D)).collect())
    assert normalised(jobs.approval_table(spark, out).collect()) == want


def test_streamed_current_posts_take_the_latest_snapshot_whatever_the_order(spark, scratch_dir):
    raw = tables.raw_posts(spark, D)
    landing, ck = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "ck")
    later, earlier = waves(raw, F.col("collected_at").desc())
    for wave in (later, earlier):
        land(wave, landing)
        jobs.current_posts_stream(spark, landing, "posts_current_test", ck)
    got = current_table(spark, "posts_current_test")
    assert normalised(got.collect()) == normalised(snapshots.latest_snapshot(raw, "post_id").collect())


def test_streamed_scoring_equals_batch_scoring_and_quarantines_the_rest(spark, scratch_dir):
    raw = tables.raw_comments(spark, D)
    landing, scored, quarantine, ck = (os.path.join(scratch_dir, x) for x in ("l", "s", "q", "ck"))
    lexicon = Lexicon.from_table(tables.lexicon(spark, D))
    for wave in waves(raw, F.col("collected_at").desc()):
        land(wave, landing, parts=3)
        jobs.comment_scoring_stream(spark, landing, lexicon, scored, quarantine, ck)
    want = sentiment.scored_comment_rows(spark, D, lexicon)
    assert normalised(jobs.scored_comments_table(spark, scored).collect()) == normalised(want.collect())
    assert spark.read.parquet(quarantine).count() == raw.count() - want.count()


@pytest.mark.parametrize("max_words", [20_000, 10])
def test_streamed_weekly_sentiment_equals_batch(spark, scratch_dir, max_words):
    lexicon = load_scorer(tables.lexicon(spark, D), max_words)
    posts_l, comments_l, ck, sums = (os.path.join(scratch_dir, x) for x in ("p", "c", "ck", "sums"))
    for p, c in zip(waves(tables.raw_posts(spark, D), F.col("collected_at")),
                    waves(tables.raw_comments(spark, D), F.col("collected_at"))):
        land(p, posts_l)
        land(c, comments_l)
        jobs.weekly_sentiment_stream(spark, posts_l, comments_l, lexicon, ck, sums)
    got = jobs.weekly_sentiment_table(spark, sums)
    assert normalised(got.collect()) == normalised(sentiment.weekly_sentiment(spark, D).collect())


def test_restartable_loading_never_loses_or_repeats_a_file(spark, scratch_dir):
    raw = tables.raw_posts(spark, D)
    schema = ingest.with_file_column_last(raw.schema)
    landing, table_dir, ck = (os.path.join(scratch_dir, x) for x in ("landing", "table", "ck"))
    for wave in waves(raw, F.col("source_file")):
        wave.repartition("source_file").write.mode("append").partitionBy("source_file").parquet(landing)
        ingest.load_new_files(spark, landing, schema, table_dir, ck)
        ingest.load_new_files(spark, landing, schema, table_dir, ck)
    table = ingest.loaded_table(spark, table_dir, schema)
    assert Counter(tuple(r) for r in table.select(*raw.columns).collect()) == Counter(tuple(r) for r in raw.collect())
    status = ingest.load_status(table, "posts_bronze").first()
    assert status.files_loaded == raw.select("source_file").distinct().count()


def test_a_replayed_batch_replaces_its_own_rows(spark, scratch_dir):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    path = os.path.join(scratch_dir, "t")
    write_batch_once(df, path, 0)
    write_batch_once(df, path, 1)
    write_batch_once(df, path, 1)
    assert read_batches(spark, path, df.schema).count() == 4


def test_file_batches_load_once_over_restarts(spark):
    from moodgauge.plans import ingest as plan_ingest
    raw = tables.raw_comments(spark, D)
    table = "comments_bronze_restart_test"
    first = plan_ingest.load_new_batches(spark, raw, table, landed_until="20150101_000000", start_empty=True)
    assert 0 < first.count() < raw.count()
    plan_ingest.load_new_batches(spark, raw, table)
    again = plan_ingest.load_new_batches(spark, raw, table)
    assert Counter(tuple(r) for r in again.collect()) == Counter(tuple(r) for r in raw.collect())


def test_weekly_sentiment_without_any_record_is_empty(spark, scratch_dir):
    lexicon = Lexicon.from_table(tables.lexicon(spark, D))
    posts_l, comments_l, ck, sums = (os.path.join(scratch_dir, x) for x in ("p", "c", "ck", "sums"))
    land(tables.raw_posts(spark, D).limit(0), posts_l)
    land(tables.raw_comments(spark, D).limit(0), comments_l)
    jobs.weekly_sentiment_stream(spark, posts_l, comments_l, lexicon, ck, sums)
    assert jobs.weekly_sentiment_table(spark, sums).collect() == []
