"""Pollster leans, learned sentiment, stored dashboards and collected files against plain versions.

All polls, texts and labels here are made up for the tests.
"""

import collections
import datetime as dt
import os
import random

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from moodgauge import schemas
from moodgauge.config import qualified
from moodgauge.functions.sentiment import Lexicon
from moodgauge.operators import labels, pollsters
from moodgauge.plans import community, ingest, reports, sentiment, text_io
from moodgauge.schemas import LEXICON_LABELS, POLLSTER_POLLS
from tests.conftest import data_dir


def polls(spark, rows):
    """Polls of (pollster, first day, days, approving)."""
    start = dt.date(2020, 3, 2)
    text = lambda n: (start + dt.timedelta(days=n)).isoformat()
    return spark.createDataFrame([(i, "T", name, 100, text(first), text(first + days - 1), value, None, None)
                                  for i, (name, first, days, value) in enumerate(rows)], POLLSTER_POLLS)


def adjusted_in_a_loop(rows, rounds=20):
    cells = [(name and name.strip().lower() or None, first + d, value) for name, first, days, value in rows if value is not None
             for d in range(days)]
    leans = collections.defaultdict(float)
    mean = lambda values: sum(values) / len(values)
    for step in range(rounds + 1):
        levels = {day: mean([v - leans[p] for p, d, v in cells if d == day]) for day in {d for _, d, _ in cells}}
        if step < rounds:
            leans.update({name: mean([v - levels[d] for p, d, v in cells if p == name]) for name in {p for p, _, _ in cells} - {None}})
    return levels


def test_house_adjusted_approval_equals_a_plain_loop(spark):
    draw = random.Random(8)
    rows = [(draw.choice(["Alpha", "alpha ", "Beta", "Gamma", None, " "]), draw.randrange(40), draw.randint(1, 6),
             draw.choice([None, *range(30, 60)])) for _ in range(80)]
    rows = [(name, first, days, value and float(value)) for name, first, days, value in rows]
    found = {(r.date - dt.date(2020, 3, 2)).days: r.adjusted_approving for r in pollsters.house_adjusted_approval(polls(spark, rows)).collect()}
    assert found == pytest.approx(adjusted_in_a_loop(rows))
    assert pollsters.house_adjusted_approval(polls(spark, [])).count() == 0


def test_a_single_pollster_has_no_lean(spark):
    alone = polls(spark, [("Solo", 0, 3, 41.0), ("solo", 1, 4, 47.5), ("Solo", 20, 1, 50.0)])
    assert all(r.adjusted_approving == pytest.approx(r.mean_approving) for r in pollsters.house_adjusted_approval(alone).collect())
    assert [(r.pollster, r.polls, r.readings) for r in pollsters.poll_house_effects(alone).collect()] == [("solo", 3, 8)]


def test_classifier_learns_planted_words(spark, scratch_dir):
    draw = random.Random(2)
    words = {"positive": ["sunny", "bright"], "negative": ["grim", "bleak"], "neutral": ["table", "chair"]}
    rows = []
    for i in range(600):
        band = draw.choice(sorted(words))
        rows.append((i, "post", " ".join(["It", draw.choice(words[band]).upper(), draw.choice("abcdef")]), band))
    rows += [(5, "post", None, "positive"), (6, "post", "x", None), (7, "post", "x", "Positive")]
    table = spark.createDataFrame(rows, LEXICON_LABELS)
    compare = lambda df, name: labels.classifier_comparison(df, Lexicon(polarity={"sunny": 1.0}), f"{scratch_dir}/{name}").first()
    result = compare(table, "model")
    assert (result.n_train, result.n_test) == (480, 121)
    assert result.learned_accuracy > 0.95 > result.lexicon_accuracy > result.majority_accuracy
    assert PipelineModel.load(scratch_dir + "/model").transform(table.limit(1)).count() == 1
    assert compare(table.filter("label_id % 5 > 0"), "untested")[2:] == (None, None, None)
    untaught = compare(table.filter("label_id % 5 = 0"), "untaught")
    assert (untaught.n_train, untaught.learned_accuracy, untaught.majority_accuracy) == (0, None, None) and untaught.lexicon_accuracy > 0


def test_dashboard_is_rebuilt_from_the_stored_table_alone(spark):
    with pytest.raises(LookupError, match="no_such_table"):
        reports.dashboard_refresh(spark, "no_such_table")
    d = data_dir("odd")
    combined = sentiment.sentiment_approval_combined(spark, d)
    n = combined.count()
    combined.limit(0).write.mode("overwrite").saveAsTable(qualified(spark, "combined_empty"))
    empty = {r.name: (r.row_count, r.first_week) for r in reports.dashboard_refresh(spark, "combined_empty").collect()}
    assert empty.pop("correlation_matrix") == (36, None) and set(empty.values()) == {(0, None)} and len(empty) == 5
    found = {r.name: r for r in reports.dashboard_refresh(spark).collect()}
    assert {name: r.row_count for name, r in found.items() if name != "approval_change_view"} == {
        "sentiment_approval_view": n, "method_comparison_view": n, "dashboard_table": n, "dashboard_series": 6 * n, "correlation_matrix": 36}
    weeks = combined.agg(F.min("week_start_date"), F.max("week_start_date")).first()
    assert found["dashboard_table"][3:] == tuple(weeks) and found["correlation_matrix"].first_week is None


def test_collected_csv_folders_load_with_awkward_text_and_without_doubling(spark, scratch_dir):
    bodies = ["plain", ' "quoted", and more ', "two\nlines\n", "emoji \U0001f600 ’", "", None, "plain"]
    now = dt.datetime(2024, 5, 6, 7, 8, 9)
    comments = spark.createDataFrame([("p", f"c{i}", "a", now, 1, body, "/r", "t3_p", True, 0) for i, body in enumerate(bodies)], schemas.COMMENTS)
    text_io.write_csv_files(comments, scratch_dir + "/comments")
    os.makedirs(scratch_dir + "/posts")
    with open(scratch_dir + "/posts/a.csv", "w", encoding="utf-8-sig", newline="") as file:
        file.write(",".join(schemas.POST_COLUMNS) + "\r\ns,p1,Title,a,2024-05-06 07:08:09,3,0.5,0,u,l,TRUE,\r\n"
                   "s,p2,Other,a,2024-05-07 07:08:09,3,,0,u,l,False,x\r\n")
    os.makedirs(scratch_dir + "/approval")
    for folder in ("posts", "approval"):
        with open(f"{scratch_dir}/{folder}/notes.txt", "w") as file:
            file.write("not,a,record\n")
    folders = [f"{scratch_dir}/{name}" for name in ("posts", "comments", "approval")]
    first = ingest.collected_csv_ingest(spark, *folders).collect()
    assert ingest.collected_csv_ingest(spark, *folders).collect() == first
    assert [tuple(r) for r in first] == [
        ("posts", 2, dt.date(2024, 5, 6), dt.date(2024, 5, 7), 10),
        ("comments", 7, now.date(), now.date(), sum(len(b or "") for b in bodies)), ("approval", 0, None, None, None)]
    loaded = {r.comment_id: r.body for r in spark.table(qualified(spark, "comments_collected")).collect()}
    assert loaded == {f"c{i}": body or None for i, body in enumerate(bodies)}
    assert [r.is_self for r in spark.table(qualified(spark, "posts_collected")).orderBy("post_id").collect()] == [True, False]


def test_comments_and_posts_are_joined_once(spark):
    plan = community.comment_engagement_sentiment(spark, data_dir("odd"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join ") == 1
