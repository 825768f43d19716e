"""Column helpers on small hand-written rows, including the awkward ones."""

import datetime as dt
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from moodgauge.functions import dates, metrics, text
from moodgauge.functions.sentiment import Lexicon, lexicon_score, python_lexicon_scorer, sentiment_category

LEX = Lexicon(
    polarity={"good": 0.5, "bad": -0.625, "best": 1.0, "awful": -1.0},
    intensity={"very": 1.5, "extremely": 2.0, "barely": 0.5},
    negators=frozenset({"not", "don't", "never"}),
)


def one(spark, *cols):
    return spark.range(1).select(*cols).first()


def test_calendar_year_with_iso_week(spark):
    r = one(spark, dates.calendar_year(F.lit(dt.date(2024, 12, 30))).alias("y1"),
            dates.iso_week(F.lit(dt.date(2024, 12, 30))).alias("w1"),
            dates.calendar_year(F.lit(dt.date(2021, 1, 1))).alias("y2"),
            dates.iso_week(F.lit(dt.date(2021, 1, 1))).alias("w2"))
    assert (r.y1, r.w1, r.y2, r.w2) == (2024, 1, 2021, 53)


def test_week_start_date_is_not_a_monday(spark):
    assert one(spark, dates.week_start_date(F.lit(2025), F.lit(4)).alias("d")).d == dt.date(2025, 1, 22)


@pytest.mark.parametrize("year, week, expected", [
    (2020, 52, (2021, 1)), (2020, 53, (2021, 2)), (2021, 1, (2021, 2)), (2019, 10, (2019, 11))])
def test_week_shift_on_a_52_week_calendar(spark, year, week, expected):
    y, w = dates.shifted_week(F.lit(year), F.lit(week))
    r = one(spark, y.alias("y"), w.alias("w"))
    assert (r.y, r.w) == expected


def test_next_week_monday(spark):
    r = one(spark, dates.next_week_monday(F.lit("2025-01-20 00:00:00").cast("timestamp_ntz")).alias("a"),
            dates.next_week_monday(F.lit("2025-01-26 23:59:59").cast("timestamp_ntz")).alias("b"),
            dates.week_monday(F.lit(dt.date(2025, 1, 26))).alias("c"))
    assert (r.a, r.b, r.c) == (dt.date(2025, 1, 27), dt.date(2025, 1, 27), dt.date(2025, 1, 20))


def test_epoch_is_utc_wall_time_whatever_the_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        r = one(spark, dates.epoch_to_timestamp(F.lit(1737331200)).alias("t"),
                dates.day_of_week(dates.epoch_to_timestamp(F.lit(1737331200))).alias("d"))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert r.t == dt.datetime(2025, 1, 20, 0, 0, 0) and r.d == "Mon"


@pytest.mark.parametrize("raw, expected", [
    ("12/1/2021", dt.date(2021, 12, 1)), ("1/5/2007", dt.date(2007, 1, 5)), ("2014-08-21", dt.date(2014, 8, 21)),
    ("2/14/14", dt.date(2014, 2, 14)), ("1/5/99", dt.date(1999, 1, 5)), ("3/3/69", dt.date(2069, 3, 3)),
    ("3/3/70", dt.date(1970, 3, 3)), ("  4/8/2016 ", dt.date(2016, 4, 8)), ("2/30/2021", None), ("13/1/2021", None),
    ("2021-1-05", None), ("TBD", None), ("n/a", None), ("", None), ("   ", None), (None, None), ("12/1/2/021", None),
])
def test_poll_date_formats(spark, raw, expected):
    assert one(spark, dates.parse_poll_date(F.lit(raw).cast("string")).alias("d")).d == expected


def test_known_bad_cell_is_repaired_exactly(spark):
    r = one(spark, dates.parse_poll_date(dates.repair_start_date(F.lit("12/1/2/021"))).alias("a"),
            dates.repair_start_date(F.lit(" 12/1/2/021")).alias("b"))
    assert r.a == dt.date(2021, 12, 1) and r.b == " 12/1/2/021"


@pytest.mark.parametrize("value, band", [(0.05, "positive"), (-0.05, "negative"), (0.049, "neutral"),
                                         (0.049999999999999996, "positive"), (0.0, "neutral")])
def test_sentiment_bands_on_the_32_bit_value(spark, value, band):
    assert one(spark, sentiment_category(F.lit(value).cast("float")).alias("c")).c == band


@pytest.mark.parametrize("text_value, expected", [
    (None, 0.0), ("", 0.0), ("[deleted]", 0.0), ("nothing to see", 0.0),
    ("good", 0.5), ("GOOD Good good", 0.5), ("good bad", (0.5 - 0.625) / 2),
    ("very good", 0.75), ("extremely best", 1.0), ("extremely awful", -1.0), ("barely good", 0.25),
    ("not good", -0.25), ("not very good", -0.375), ("never the bad", 0.3125), ("not the very good", 0.75),
    ("I don’t think good", -0.25), ("don’t good", -0.25), ("good.bad", (0.5 - 0.625) / 2),
    ("goodness", 0.0), ("über good", 0.5), ("very\nGood", 0.75),
])
def test_lexicon_rule(spark, text_value, expected):
    got = one(spark, lexicon_score(F.lit(text_value).cast("string"), LEX).alias("s")).s
    assert got == pytest.approx(expected)


words = st.sampled_from(["good", "bad", "best", "awful", "very", "extremely", "barely", "not", "never",
                         "don't", "don’t", "the", "Good", "NOT", "x", "ünïcode", "', ", ".", "\n", "😀"])


@settings(max_examples=40, deadline=None)
@given(st.lists(st.lists(words, max_size=12).map(" ".join), min_size=1, max_size=20))
def test_jvm_scoring_equals_python_scoring(spark, texts):
    rows = [(i, t) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "i int, t string")
    got = {r.i: r.s for r in df.select("i", lexicon_score(F.col("t"), LEX).alias("s")).collect()}
    brute = python_lexicon_scorer(LEX)
    for i, t in rows:
        assert got[i] == pytest.approx(brute(t), abs=1e-12)


def test_text_helpers(spark):
    r = one(spark, text.excerpt(F.lit("a" * 150)).alias("a"), text.excerpt(F.lit(None).cast("string")).alias("b"),
            text.excerpt(F.lit("😀é")).alias("c"), text.is_root(F.lit("t3_abc")).alias("d"),
            text.is_root(F.lit("t3xabc")).alias("e"), text.absolute_permalink(F.lit("/r/x/")).alias("f"))
    assert r.a == "a" * 100 + "..." and r.b == "..." and r.c == "😀é..." and r.d and not r.e
    assert r.f == "https://www.forum.example.org/r/x/"


def test_weighted_sentiment_and_index(spark):
    r = one(spark,
            metrics.weighted_sentiment(F.lit(0.4), F.lit(10.0), F.lit(0.0), F.lit(0.0)).alias("one_sided"),
            metrics.sentiment_index(F.lit(0.4), F.lit(0.0)).alias("halved"),
            metrics.weighted_sentiment(F.lit(0.2), F.lit(5.0), F.lit(0.6), F.lit(-5.0)).alias("zero_weight"))
    assert r.one_sided == pytest.approx(0.4) and r.halved == pytest.approx(0.2) and r.zero_weight == 0.0


def test_join_scoring_of_a_large_lexicon_equals_plan_scoring(spark):
    import os

    from moodgauge.functions.sentiment import load_scorer, score_by_join
    from tests.conftest import data_dir
    d = data_dir("odd")
    lexicon_table = spark.read.parquet(os.path.join(d, "lexicon.parquet"))
    comments = spark.read.parquet(os.path.join(d, "raw_comments.parquet")).select("comment_id", "body")
    assert isinstance(load_scorer(lexicon_table, max_words=10), type(lexicon_table))
    lex = Lexicon.from_table(lexicon_table)
    by_plan = Counter((r.comment_id, round(r.s, 12)) for r in
                      comments.select("comment_id", lexicon_score(F.col("body"), lex).alias("s")).collect())
    by_join = Counter((r.comment_id, round(r.polarity, 12)) for r in
                      score_by_join(comments, "body", lexicon_table).collect())
    assert by_join == by_plan


def test_spreading_only_happens_when_the_input_has_fewer_partitions_than_cores(spark):
    from moodgauge.operators.weekly import spread_for_cpu
    cores = spark.sparkContext.defaultParallelism
    narrow = spark.range(100).coalesce(1)
    wide = spark.range(100).repartition(cores * 2)
    assert spread_for_cpu(narrow, "id").rdd.getNumPartitions() == cores
    assert spread_for_cpu(wide, "id") is wide


def test_small_lexicons_travel_with_the_plan_and_large_ones_are_joined(spark):
    from moodgauge.functions.sentiment import load_scorer
    table = spark.createDataFrame([(f"w{i}", 0.5, None, False) for i in range(30)] + [("x", None, None, None)],
                                  "word string, polarity double, intensity double, is_negator boolean")
    small = load_scorer(table, max_words=30)
    assert isinstance(small, Lexicon) and len(small.polarity) == 30
    assert not isinstance(load_scorer(table, max_words=29), Lexicon)
